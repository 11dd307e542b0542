"""Alerts on transactions with an unusual amount or type."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import is_money, to_the_cent
from tallywatch.operators.records import with_columns_evaluated_once, deduplicate_by_id
from tallywatch.operators.skew import skew_join
from tallywatch.operators.timeline import Sum
from tallywatch.plans.transactions import (
    build_account_timeline,
    select_bookings,
    deduplicate_transactions,
    event_date,
    get_valid_transactions,
)
from tallywatch.rules import CREDIT_WITHDRAWAL_LIMIT, is_credit_withdrawal
from tallywatch.sources.inputs import Inputs, read_accounts, read_transactions
from tallywatch.sources.scratch import materialize


def find_draining_withdrawals(transactions: DataFrame, min_share: float) -> DataFrame:
    """Find withdrawals of at least `min_share` of a positive opening balance.

    Withdrawals that overdraw the account are included.
    """
    amount = to_the_cent("amount")
    opening_balance = to_the_cent("opening_balance")
    is_draining = (
        (F.col("transaction_type") == "withdrawal")
        & (amount > 0)
        & (opening_balance > 0)
        & is_money(amount)
        & is_money(opening_balance)
        & (amount >= opening_balance * Decimal(repr(min_share)))
    )
    return deduplicate_transactions(
        transactions.filter(is_draining),
        "account_id",
        (amount.cast("double") / opening_balance.cast("double")).alias("drained_share"),
        (opening_balance - amount).cast("double").alias("remaining"),
    )


@job
def account_draining_alerts(
    spark: SparkSession, inputs: Inputs, *, min_share: float = 0.9
) -> DataFrame:
    """Detect withdrawals that take nearly all of an account's balance, or more."""
    return find_draining_withdrawals(read_transactions(spark, inputs), min_share)


def find_rare_transaction_types(transactions: DataFrame, max_share: float) -> DataFrame:
    """Find transactions whose type has a share below `max_share` within their account type."""
    type_cols = ["account_type", "transaction_type"]
    with_types = transactions.dropna(subset=type_cols)
    counts = materialize(
        deduplicate_transactions(with_types, *type_cols)
        .groupBy(*type_cols)
        .agg(F.count("*").alias("type_count"))
    )
    totals = counts.groupBy("account_type").agg(F.sum("type_count").alias("total"))
    rare_types = materialize(
        skew_join(counts, totals, "account_type")
        .select(
            *type_cols,
            "type_count",
            (F.col("type_count") / F.col("total")).alias("type_share"),
        )
        .filter(F.col("type_share") < max_share)
    )
    return deduplicate_transactions(
        skew_join(with_types, rare_types, type_cols), *rare_types.columns
    )


@job
def rare_type_alerts(
    spark: SparkSession, inputs: Inputs, *, max_share: float = 0.02
) -> DataFrame:
    """Detect transaction types that are rare for their account type."""
    return find_rare_transaction_types(read_transactions(spark, inputs), max_share)


def find_amount_outliers(
    transactions: DataFrame, min_history: int, min_z_score: float
) -> DataFrame:
    """Find amounts more than `min_z_score` standard deviations above the account's prior mean.

    Sums are computed exactly in integer cents and centred on the integer part of the mean before
    being cast to double. This avoids catastrophic cancellation, so a history of equal amounts has
    exactly zero variance.
    """
    cents = F.col("cents")
    count = F.col("history_count")
    total = F.col("total")
    running_totals = build_account_timeline(transactions).before(
        select_bookings(
            transactions,
            (to_the_cent("amount") * 100).cast("decimal(16,0)").alias("cents"),
        ),
        distinct=True,
        history_count=Sum(F.lit(1)),
        total=Sum(cents),
        squares=Sum(cents * cents),
    )

    above_mean = with_columns_evaluated_once(
        running_totals.filter((count >= min_history) & (cents * count > total)),
        centre=F.call_function("div", total, count),
        rest=(total % count).cast("long"),
    )
    mean_integer = F.col("centre")
    remainder = F.col("rest")
    mean_fraction = remainder / count
    sum_sq_deviations = (F.col("squares") - mean_integer * (total + remainder)).cast(
        "double"
    ) - remainder * mean_fraction
    stddev = F.sqrt(F.try_divide(sum_sq_deviations, count - 1))
    z_score = F.try_divide(
        (cents - mean_integer).cast("double") - mean_fraction, stddev
    )
    return above_mean.filter(z_score > min_z_score).select(
        "transaction_id",
        "account_id",
        "history_count",
        (total.cast("double") / (count * 100)).alias("history_mean"),
        z_score.alias("z_score"),
    )


@job
def amount_deviation_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_history: int = 10,
    min_z_score: float = 3,
) -> DataFrame:
    """Flag amounts far above the account's historical mean."""
    return find_amount_outliers(
        read_transactions(spark, inputs), min_history, min_z_score
    )


def find_structured_withdrawals(
    transactions: DataFrame, accounts: DataFrame, limit: float, min_pieces: int
) -> DataFrame:
    """Find days on which a customer's credit withdrawals, each within `limit`, sum to more."""
    amount = to_the_cent("amount")
    withdrawals = get_valid_transactions(
        transactions.filter(is_credit_withdrawal() & (amount > 0) & (amount <= limit)),
        "account_id",
        event_date(),
        amount.alias("amount"),
    )
    daily_account_totals = withdrawals.groupBy("account_id", "event_date").agg(
        F.count("*").alias("pieces"), F.sum("amount").alias("amount")
    )
    owners = deduplicate_by_id(
        accounts.dropna(subset="customer_id"), "account_id", "customer_id"
    )
    return (
        daily_account_totals.join(owners, "account_id")
        .groupBy("customer_id", "event_date")
        .agg(
            F.sum("pieces").alias("pieces"),
            F.count("*").alias("accounts"),
            F.sum("amount").cast("double").alias("total_amount"),
        )
        .filter((F.col("pieces") >= min_pieces) & (F.col("total_amount") > limit))
    )


@job
def split_withdrawal_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    limit: float = CREDIT_WITHDRAWAL_LIMIT,
    min_pieces: int = 3,
) -> DataFrame:
    """Find customers who evade the credit withdrawal limit with smaller same-day withdrawals."""
    transactions = read_transactions(spark, inputs)
    accounts = read_accounts(spark, inputs)
    return find_structured_withdrawals(transactions, accounts, limit, min_pieces)
