"""Event-time window aggregations, updated incrementally as messages arrive.

Partition lag is unbounded, so windows are never closed. The on-disk state grows by one fingerprint
per record and one aggregate per window, and each batch accesses only its own keys.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import sum_money
from tallywatch.plans.transactions import filter_valid_rows
from tallywatch.schemas import TRANSACTION
from tallywatch.sources.inputs import Inputs
from tallywatch.sources.topics import StreamSettings
from tallywatch.streaming.repeats import fingerprint, drop_local_duplicates
from tallywatch.streaming.runner import StreamingQueryGroup
from tallywatch.streaming.timeliness import is_on_time


def get_distinct_on_time_records(
    valid_df: DataFrame, tolerance: timedelta, *columns: str
) -> DataFrame:
    """Return deduplicated on-time records with `event_time`, `fingerprint` and `columns`."""
    on_time_df = valid_df.filter(is_on_time("event_time", tolerance))
    projected_df = drop_local_duplicates(
        on_time_df.select("event_time", fingerprint(TRANSACTION.schema), *columns)
    )
    return projected_df.dropDuplicates(["fingerprint"])


@job
def stream_hourly_totals(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
    tolerance_hours: float = 2,
) -> DataFrame:
    """Maintain counts and sums per clock hour and transaction type in `hourly_totals`.

    Redeliveries are deduplicated. A message that arrives more than `tolerance_hours` from its event
    time is excluded from the totals and written to `out_of_time_transactions`.
    """
    tolerance = timedelta(hours=tolerance_hours)
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        valid_df = filter_valid_rows(queries.records(TRANSACTION))
        queries.land(
            valid_df.filter(~is_on_time("event_time", tolerance)),
            "out_of_time_transactions",
        )
        totals = (
            get_distinct_on_time_records(
                valid_df, tolerance, "transaction_type", "amount", "is_foreign"
            )
            .groupBy(F.window("event_time", "1 hour"), "transaction_type")
            .agg(*_count_and_sum(), F.count_if("is_foreign").alias("foreign_count"))
            .select(F.col("window.start").alias("hour_start"), "*")
            .drop("window")
        )
        table = queries.keep_current(
            totals, "hourly_totals", ["hour_start", "transaction_type"]
        )
    return table.read()


@job
def stream_velocity_windows(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
    minutes: int = 10,
    slide_minutes: int = 5,
    min_count: int = 5,
    tolerance_hours: float = 2,
) -> DataFrame:
    """Write alerts to `velocity_windows` for accounts with many transactions in a sliding window.

    An alert is written as soon as a window reaches `min_count` transactions and is updated as
    more arrive.
    """
    tolerance = timedelta(hours=tolerance_hours)
    sliding_window = F.window(
        "event_time", f"{minutes} minutes", f"{slide_minutes} minutes"
    )
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        valid_df = filter_valid_rows(queries.records(TRANSACTION))
        alerts = (
            get_distinct_on_time_records(valid_df, tolerance, "account_id", "amount")
            .groupBy("account_id", sliding_window)
            .agg(*_count_and_sum())
            .filter(F.col("transactions") >= min_count)
            .withColumn("window", F.col("window.start"))
            .withColumnRenamed("window", "window_start")
        )
        table = queries.keep_current(
            alerts, "velocity_windows", ["account_id", "window_start"]
        )
    return table.read()


def _count_and_sum() -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        sum_money("amount").cast("double").alias("total_amount"),
    ]
