"""Streaming high-amount thresholds, computed from sketches and histograms instead of raw amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.numbers import is_number
from tallywatch.functions.times import to_micros
from tallywatch.operators.quantiles import log_bin
from tallywatch.operators.skew import skew_join
from tallywatch.plans.reports.sketches import QUANTILE_ACCURACY
from tallywatch.rules import HIGH_AMOUNT_QUANTILE
from tallywatch.schemas import MESSAGE_POSITION, TRANSACTION
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import materialize, materialize_with_metrics
from tallywatch.sources.tables import MicroBatch, KeyedTable
from tallywatch.sources.topics import StreamSettings
from tallywatch.streaming.runner import StreamingQueryGroup

# Gives logarithmic histogram bins with a relative width of 1.1%.
BINS_PER_DOUBLING = 64


@job
def stream_approx_threshold(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
    quantile: float = HIGH_AMOUNT_QUANTILE,
) -> DataFrame:
    """Maintain the high-amount threshold for each arrival date in `daily_thresholds`.

    The state holds one quantile sketch per day; raw amounts are not stored.
    """
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        daily_thresholds = (
            queries.records(TRANSACTION, "amount")
            .filter(is_number("amount"))
            .groupBy(F.col("arrived_at").cast("date").alias("arrival_date"))
            .agg(
                F.count("*").alias("amount_count"),
                F.percentile_approx("amount", quantile, QUANTILE_ACCURACY).alias(
                    "threshold"
                ),
            )
        )
        table = queries.keep_current(
            daily_thresholds, "daily_thresholds", ["arrival_date"]
        )
    return table.read()


def amount_histogram(df: DataFrame) -> DataFrame:
    """Return the count (`amounts`) and maximum (`highest`) per `period` and log bin (`cell`)."""
    amount_bin = log_bin(F.col("amount"), BINS_PER_DOUBLING).alias("cell")
    return df.groupBy("period", amount_bin).agg(
        F.count("*").alias("amounts"), F.max("amount").alias("highest")
    )


def merge_histograms(histograms: DataFrame) -> DataFrame:
    """Merge histogram rows that share a period and bin."""
    return histograms.groupBy("period", "cell").agg(
        F.sum("amounts").alias("amounts"), F.max("highest").alias("highest")
    )


def compute_thresholds_by_period(
    histogram: DataFrame, first_period: int, last_period: int, quantile: float
) -> DataFrame:
    """Compute the effective `threshold` and `history_count` for each period in the inclusive range.

    Both are computed over all earlier periods; a null period precedes all others. The threshold is
    the maximum amount in the bin that contains the quantile. The cost scales with the number of
    periods and bins, not with the number of amounts.
    """
    period = F.col("period")
    clamped = histogram.withColumn(
        "period", F.greatest(period, F.lit(first_period - 1))
    )
    bin_window = Window.partitionBy("cell").orderBy(period)
    cumulative = merge_histograms(clamped.filter(period < last_period)).select(
        "cell",
        F.sum("amounts").over(bin_window).alias("amounts"),
        F.max("highest").over(bin_window).alias("highest"),
        F.sequence(
            period + 1, F.lead(period, default=last_period).over(bin_window)
        ).alias("in_force"),
    )
    period_window = Window.partitionBy(period)
    ranked = cumulative.withColumn("period", F.explode("in_force")).withColumns(
        {
            "history_count": F.sum("amounts").over(period_window),
            "reached": F.sum("amounts").over(period_window.orderBy("cell")),
        }
    )
    return (
        ranked.filter(F.col("reached") / F.col("history_count") >= quantile)
        .groupBy("period", "history_count")
        .agg(F.min("highest").alias("threshold"))
    )


@job
def stream_live_threshold_flags(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
    quantile: float = HIGH_AMOUNT_QUANTILE,
    refresh_minutes: int = 60,
) -> DataFrame:
    """Flag amounts above a periodically refreshed threshold and write them to `live_alerts`.

    The threshold is recomputed every `refresh_minutes` of arrival time from the historical
    transactions and all amounts that arrived earlier, including redeliveries. It is at most 1.1%
    above their exact quantile. Alerts do not depend on batch size if batches follow arrival order.
    """
    period = F.floor(to_micros("arrived_at") / (refresh_minutes * 60_000_000)).alias(
        "period"
    )
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        alerts = queries.batches("live_alerts")
        histogram_table = KeyedTable(
            spark,
            queries.path("amount_histogram"),
            ["period", "cell"],
            merge_histograms,
        )
        if histogram_table.is_empty:
            history = read_transactions(spark, inputs).filter(is_number("amount"))
            histogram_table.upsert(
                amount_histogram(history.withColumn("period", F.lit(None).cast("long")))
            )

        def flag_high_amounts(batch_df: DataFrame, batch: MicroBatch | None) -> None:
            records, period_range = materialize_with_metrics(
                batch_df, first=F.min("period"), last=F.max("period")
            )
            histogram_table.upsert(amount_histogram(records), batch)
            first_period = period_range["first"] or 0
            last_period = period_range["last"] or 0
            thresholds = materialize(
                compute_thresholds_by_period(
                    histogram_table.changes(), first_period, last_period, quantile
                )
            )
            flagged = skew_join(records, thresholds, "period").filter(
                "amount > threshold"
            )
            columns = (
                "transaction_id",
                "account_id",
                "amount",
                "threshold",
                "history_count",
            )
            alerts.append(
                flagged.select(*MESSAGE_POSITION, "arrived_at", *columns), batch
            )

        records = queries.records(TRANSACTION, "transaction_id", "account_id", "amount")
        queries.each_batch(
            records.filter(is_number("amount")).select("*", period),
            "live_alerts",
            flag_high_amounts,
        )
    return alerts.read()
