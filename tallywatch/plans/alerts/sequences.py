"""Alerts on patterns in the order and timing of an account's transactions.

None of these uses a self-join. Each is a single pass over a `Timeline`, so a high-volume account
takes time linear in its row count and is distributed across tasks.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import outflow, to_the_cent
from tallywatch.functions.text import has_text, match_name
from tallywatch.functions.times import MICROSECOND, seconds_between
from tallywatch.operators.timeline import Max, NearestNonNull, Timeline, Sum
from tallywatch.plans.transactions import build_account_timeline, select_bookings
from tallywatch.sources.inputs import Inputs, read_transactions


def find_transaction_bursts(
    transactions: DataFrame, period: timedelta, min_count: int
) -> DataFrame:
    """Find transactions whose account has at least `min_count` in the trailing `period`.

    Both ends of the window are inclusive.
    """
    end_offset = timedelta(0)
    before_start_offset = -period - MICROSECOND
    running_totals = build_account_timeline(transactions).before(
        select_bookings(transactions, to_the_cent("amount").alias("amount")),
        distinct=True,
        count_now=Sum(F.lit(1), until=end_offset),
        count_before=Sum(F.lit(1), until=before_start_offset),
        amount_now=Sum("amount", until=end_offset),
        amount_before=Sum("amount", until=before_start_offset),
    )
    return running_totals.select(
        "transaction_id",
        "account_id",
        "event_time",
        (F.col("count_now") - F.col("count_before")).alias("recent_count"),
        (F.col("amount_now") - F.col("amount_before"))
        .cast("double")
        .alias("recent_amount"),
    ).filter(F.col("recent_count") >= min_count)


@job
def velocity_alerts(
    spark: SparkSession, inputs: Inputs, *, minutes: float = 10, min_count: int = 5
) -> DataFrame:
    """Flag transactions that occur in quick succession on one account."""
    return find_transaction_bursts(
        read_transactions(spark, inputs), timedelta(minutes=minutes), min_count
    )


def find_rapid_border_crossings(
    transactions: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Find domestic transactions that follow a foreign one within `max_gap`, or vice versa."""
    with_location = transactions.filter(
        F.isnotnull("is_foreign") & has_text("location")
    )
    previous = NearestNonNull(
        F.struct("transaction_id", "event_time", "is_foreign", "location")
    )
    return (
        build_account_timeline(with_location)
        .before(
            select_bookings(with_location, "is_foreign", "location"),
            distinct=True,
            previous=previous,
        )
        .filter(F.col("is_foreign") != F.col("previous.is_foreign"))
        .filter(F.col("event_time") - F.col("previous.event_time") <= max_gap)
        .select(
            "transaction_id",
            "account_id",
            F.col("previous.transaction_id").alias("previous_id"),
            F.col("previous.location").alias("from_location"),
            F.col("location").alias("to_location"),
            seconds_between("previous.event_time", "event_time").alias("gap_seconds"),
        )
    )


@job
def location_hop_alerts(
    spark: SparkSession, inputs: Inputs, *, minutes: float = 60
) -> DataFrame:
    """Flag accounts with both domestic and foreign transactions within a short time."""
    return find_rapid_border_crossings(
        read_transactions(spark, inputs), timedelta(minutes=minutes)
    )


def find_dormant_reactivations(
    transactions: DataFrame,
    min_dormancy: timedelta,
    outflow_period: timedelta,
    min_outflow: float,
) -> DataFrame:
    """Find transactions that reactivate an account after at least `min_dormancy` of inactivity.

    At least `min_outflow` must leave the account within `outflow_period` of the reactivation.
    """
    running_totals = build_account_timeline(transactions).before(
        select_bookings(transactions, outflow().alias("spent")),
        distinct=True,
        previous_time=Max("event_time"),
        spent_before=Sum("spent", until=-MICROSECOND),
        spent_after=Sum("spent", until=outflow_period),
    )
    gap = F.col("event_time") - F.col("previous_time")
    total_outflow = F.col("spent_after") - F.col("spent_before")
    return running_totals.filter(
        (gap >= min_dormancy) & (total_outflow >= min_outflow)
    ).select(
        "transaction_id",
        "account_id",
        F.col("event_time").alias("woke_at"),
        F.extract(F.lit("DAY"), gap).cast("long").alias("quiet_days"),
        total_outflow.cast("double").alias("outflow"),
    )


@job
def dormant_account_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    quiet_days: float = 60,
    hours: float = 48,
    min_outflow: float = 1000,
) -> DataFrame:
    """Flag dormant accounts that have a large outflow shortly after reactivation."""
    min_dormancy = timedelta(days=quiet_days)
    outflow_period = timedelta(hours=hours)
    return find_dormant_reactivations(
        read_transactions(spark, inputs), min_dormancy, outflow_period, min_outflow
    )


def find_pass_through_deposits(
    transactions: DataFrame, min_deposit: float, max_gap: timedelta, min_share: float
) -> DataFrame:
    """Find large deposits that are mostly moved out by the next withdrawal or transfer.

    That outflow must occur within `max_gap` and be between `min_share` and 100% of the deposit.
    """
    is_deposit = F.col("transaction_type") == "deposit"
    is_candidate = F.col("transaction_type").isin("withdrawal", "transfer") | (
        is_deposit & (to_the_cent("amount") >= min_deposit)
    )
    candidates = select_bookings(
        transactions.filter(is_candidate),
        is_deposit.alias("is_deposit"),
        to_the_cent("amount").alias("amount"),
    )
    # Deposits sort last on timestamp ties, so any outflow after a deposit is strictly later.
    order = ["event_time", "is_deposit", "transaction_id"]
    outflow_struct = F.when(
        ~F.col("is_deposit"), F.struct("transaction_id", "event_time", "amount")
    )
    deposit_amount = F.col("amount")
    outflow_amount = F.col("next.amount")
    return (
        Timeline.of(candidates, ["account_id"], order)
        .after(candidates, distinct=True, next=NearestNonNull(outflow_struct))
        .filter(
            F.col("is_deposit")
            & (F.col("next.event_time") - F.col("event_time") <= max_gap)
        )
        .filter(
            outflow_amount.between(
                deposit_amount * Decimal(repr(min_share)), deposit_amount
            )
        )
        .select(
            F.col("transaction_id").alias("deposit_id"),
            "account_id",
            F.col("next.transaction_id").alias("outflow_id"),
            deposit_amount.cast("double").alias("deposit_amount"),
            outflow_amount.cast("double").alias("outflow_amount"),
            seconds_between("event_time", "next.event_time").alias("gap_seconds"),
        )
    )


@job
def pass_through_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    min_deposit: float = 1000,
    hours: float = 24,
    min_share: float = 0.9,
) -> DataFrame:
    """Find large deposits that are withdrawn or transferred almost in full soon afterwards."""
    transactions = read_transactions(spark, inputs)
    return find_pass_through_deposits(
        transactions, min_deposit, timedelta(hours=hours), min_share
    )


def find_duplicate_charges(transactions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find purchases that repeat the same account, merchant and amount within `max_gap`."""
    is_purchase = (F.col("transaction_type") == "purchase") & has_text("merchant")
    purchases = transactions.filter(is_purchase).withColumns(
        {"merchant_name": match_name("merchant"), "price": to_the_cent("amount")}
    )
    return (
        build_account_timeline(purchases, "merchant_name", "price")
        .before(
            select_bookings(purchases, "merchant_name", "price", "amount"),
            distinct=True,
            previous_id=NearestNonNull("transaction_id"),
            previous_time=NearestNonNull("event_time"),
        )
        .filter(F.col("event_time") - F.col("previous_time") <= max_gap)
        .select(
            "transaction_id",
            "account_id",
            "previous_id",
            "amount",
            seconds_between("previous_time", "event_time").alias("gap_seconds"),
        )
    )


@job
def double_charge_alerts(
    spark: SparkSession, inputs: Inputs, *, minutes: float = 5
) -> DataFrame:
    """Find purchases that were charged again within minutes under a new transaction ID."""
    return find_duplicate_charges(
        read_transactions(spark, inputs), timedelta(minutes=minutes)
    )
