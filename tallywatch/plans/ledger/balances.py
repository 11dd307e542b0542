"""Derive opening and closing balances, and reconcile those reported by the source system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import all_of
from tallywatch.functions.money import (
    carried_balance,
    inflow_amount,
    is_money,
    ledger_balances,
    outflow,
    to_the_cent,
)
from tallywatch.operators.records import deduplicate_by_id, union_by_name
from tallywatch.operators.timeline import Max, NearestNonNull, Sum
from tallywatch.plans.transactions import (
    build_account_timeline,
    select_bookings,
    deduplicate_transactions,
)
from tallywatch.sources.inputs import Inputs, read_accounts, read_transactions


def get_starting_balances(accounts: DataFrame) -> DataFrame:
    """Return `account_id` and the exact `balance` for each account with a valid balance."""
    valid_accounts = accounts.filter(is_money("balance"))
    return deduplicate_by_id(
        valid_accounts, "account_id", to_the_cent("balance").alias("balance")
    )


def compute_ledger_balances(
    transactions: DataFrame, accounts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return valid transactions of known accounts with `ledger_opening` and `ledger_closing`.

    Only outflows affect the running balance, so it equals the starting balance minus cumulative
    outflows. The starting balance is unioned in as the account's first row to avoid a join.
    `extra_columns` lists additional transaction columns to include.
    """
    bookings = select_bookings(
        transactions, "amount", "transaction_type", *extra_columns
    )
    running_totals = build_account_timeline(transactions).before(
        union_by_name(bookings, get_starting_balances(accounts)),
        distinct=True,
        start=Max("balance"),
        spent=Sum(outflow()),
    )
    with_starting_balance = running_totals.filter(F.isnotnull("start"))
    return with_starting_balance.select(
        *bookings.columns, *ledger_balances(F.col("start") - F.col("spent"))
    )


@job
def rebuild_ledger(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Derive each transaction's opening and closing balance from its account's starting balance."""
    ledger = compute_ledger_balances(
        read_transactions(spark, inputs), read_accounts(spark, inputs)
    )
    return ledger.drop("amount", "transaction_type")


def find_balance_mismatches(transactions: DataFrame) -> DataFrame:
    """Return transactions whose reported balance change does not match their amount."""
    has_valid_amounts = all_of(
        map(is_money, ["amount", "opening_balance", "closing_balance"])
    )
    expected_closing = to_the_cent("opening_balance") + inflow_amount() - outflow()
    difference = to_the_cent("closing_balance") - expected_closing
    return deduplicate_transactions(
        transactions.filter(has_valid_amounts & (difference != 0)),
        "account_id",
        expected_closing.cast("double").alias("expected_closing"),
        difference.cast("double").alias("difference"),
    )


@job
def ledger_row_violations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find transactions whose reported opening and closing balances disagree with their amount."""
    return find_balance_mismatches(read_transactions(spark, inputs))


def find_balance_discontinuities(transactions: DataFrame) -> DataFrame:
    """Return transactions whose carried balance is not the account's previous closing balance."""
    reported = transactions.filter(
        is_money("opening_balance") & is_money("closing_balance")
    )
    bookings = select_bookings(
        reported,
        carried_balance("opening_balance", "closing_balance").alias("carried"),
        to_the_cent("closing_balance").alias("closing"),
    )
    with_previous = build_account_timeline(reported).before(
        bookings,
        distinct=True,
        previous_id=NearestNonNull("transaction_id"),
        left_over=NearestNonNull("closing"),
    )
    difference = F.col("carried") - F.col("left_over")
    return with_previous.filter(difference != 0).select(
        "transaction_id",
        "account_id",
        "previous_id",
        difference.cast("double").alias("difference"),
    )


@job
def ledger_chain_breaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find where an account's reported balance does not carry over to its next transaction."""
    return find_balance_discontinuities(read_transactions(spark, inputs))
