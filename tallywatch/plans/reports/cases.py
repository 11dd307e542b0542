"""Group alerts into episodes, cases and queues for manual review."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import sum_money
from tallywatch.functions.numbers import is_number
from tallywatch.operators.records import first_per_key
from tallywatch.operators.timeline import Max, NearestNonNull, Timeline, Sum
from tallywatch.plans.transactions import (
    BOOKING_ORDER,
    build_account_timeline,
    select_bookings,
    event_date,
    filter_flagged_rows,
    filter_valid_rows,
)
from tallywatch.rules import (
    FLAG_COLUMNS,
    LOW_BALANCE_LIMIT,
    RuleSettings,
    fired_rule_names,
)
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import materialize


def find_low_balance_episodes(transactions: DataFrame, limit: float) -> DataFrame:
    """Return one row per run of an account's consecutive closing balances below `limit`.

    Uses gaps-and-islands grouping: the rows in a run and the recovery row that ends it have the
    same number of preceding balances at or above the limit.
    """
    balances_df = transactions.filter(is_number("closing_balance"))
    is_low = F.col("closing_balance") < limit
    runs = build_account_timeline(balances_df).before(
        select_bookings(balances_df, "closing_balance"),
        distinct=True,
        run_no=Sum((~is_low).cast("int")),
        was_low=NearestNonNull(is_low),
    )
    episodes = (
        runs.filter(is_low | F.col("was_low"))
        .groupBy("account_id", "run_no")
        .agg(
            F.min(F.struct(*BOOKING_ORDER)).alias("first"),
            F.count_if(is_low).alias("transactions"),
            F.min("closing_balance").alias("lowest_balance"),
            F.max(F.when(~is_low, F.col("event_time"))).alias("recovered_at"),
        )
    )
    return episodes.select(
        F.col("first.transaction_id").alias("first_transaction_id"),
        "account_id",
        F.col("first.event_time").alias("started_at"),
        "transactions",
        "lowest_balance",
        "recovered_at",
    )


@job
def low_balance_episodes(
    spark: SparkSession, inputs: Inputs, *, limit: float = LOW_BALANCE_LIMIT
) -> DataFrame:
    """Merge consecutive low-balance alerts into one episode per period below the limit."""
    return find_low_balance_episodes(read_transactions(spark, inputs), limit)


def sessionize_alerts(
    transactions: DataFrame, max_gap: timedelta, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Group each account's alerts into cases, starting a new case when a gap exceeds `max_gap`."""
    alerts = materialize(
        select_bookings(
            filter_flagged_rows(transactions, settings), "amount", *FLAG_COLUMNS
        )
    )
    timeline = Timeline.of(alerts, ["account_id"], BOOKING_ORDER)
    gap = F.col("event_time") - F.col("previous_time")
    with_case_starts = timeline.before(
        alerts, distinct=True, previous_time=Max("event_time")
    ).withColumn(
        "opens", F.when(gap.isNull() | (gap > max_gap), F.col("transaction_id"))
    )
    return (
        timeline.before(with_case_starts, open_case=NearestNonNull("opens"))
        .groupBy(F.coalesce("opens", "open_case").alias("case_id"), "account_id")
        .agg(
            F.min("event_time").alias("opened_at"),
            F.max("event_time").alias("closed_at"),
            F.count("*").alias("alerts"),
            sum_money("amount").cast("double").alias("total_amount"),
            *[F.bool_or(flag).alias(flag) for flag in FLAG_COLUMNS],
        )
        .withColumn("rule_names", fired_rule_names())
        .drop(*FLAG_COLUMNS)
    )


@job
def alert_cases(
    spark: SparkSession,
    inputs: Inputs,
    *,
    hours: float = 24,
    rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Group an account's alerts that occur close together in time into cases."""
    return sessionize_alerts(
        read_transactions(spark, inputs), timedelta(hours=hours), rules
    )


def get_top_daily_alerts(
    transactions: DataFrame, per_day: int, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return each day's top alerts by number of rules fired, then amount, at most one per account.

    Spark applies the rank filter within each task first, so a day's full set of alerts is never
    shuffled to a single partition.
    """
    alerts = filter_valid_rows(filter_flagged_rows(transactions, settings)).select(
        "transaction_id",
        "account_id",
        event_date(),
        sum(F.col(flag).cast("int") for flag in FLAG_COLUMNS).alias("rule_count"),
        "amount",
    )
    sort_key = F.struct(-F.col("rule_count"), -F.col("amount"), "transaction_id")
    top_account_alerts = first_per_key(
        alerts.withColumn("urgency", sort_key),
        ["account_id", "event_date"],
        ["urgency"],
    )
    queue_no = F.row_number().over(Window.partitionBy("event_date").orderBy("urgency"))
    return top_account_alerts.select(
        "event_date",
        queue_no.alias("queue_no"),
        "transaction_id",
        "account_id",
        "rule_count",
        "amount",
    ).filter(F.col("queue_no") <= per_day)


@job
def daily_review_queue(
    spark: SparkSession,
    inputs: Inputs,
    *,
    per_day: int = 10,
    rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Select each day's highest-priority alerts for manual review, at most one per account."""
    return get_top_daily_alerts(read_transactions(spark, inputs), per_day, rules)
