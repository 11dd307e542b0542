"""High-amount threshold tuning, backtesting and drift detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallywatch.catalog import job
from tallywatch.functions.money import is_money
from tallywatch.functions.numbers import count_edges_below, sum_or_zero
from tallywatch.operators.quantiles import exact_quantile_by, exact_quantiles
from tallywatch.operators.records import union_by_name
from tallywatch.operators.skew import skew_join
from tallywatch.plans.transactions import (
    deduplicate_transactions,
    event_date,
    label_counts,
    get_valid_transactions,
)
from tallywatch.rules import HIGH_AMOUNT_QUANTILE
from tallywatch.schemas import DOUBLE, TRANSACTION, build_schema
from tallywatch.sources.inputs import Inputs, read_messages, read_transactions
from tallywatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_local_df,
)
from tallywatch.sources.sizes import repartition_for_parallelism
from tallywatch.sources.topics import Topics, parse_entity_records

SWEEP_PERCENTILES = tuple(range(50, 100))
DRIFT_QUANTILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95)


def sweep_thresholds(transactions: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Evaluate the high-amount rule with its threshold set at each percentile."""
    percentiles = sorted(set(percentiles))
    amounts, metrics = materialize_with_metrics(
        _select_labelled_amounts(transactions), frauds=F.count_if("is_fraud")
    )
    count, thresholds = exact_quantiles(
        amounts, "amount", [p / 100 for p in percentiles]
    )
    thresholds = thresholds if count else []
    thresholds_df = create_local_df(
        transactions.sparkSession,
        [(step, *pair) for step, pair in enumerate(zip(percentiles, thresholds), 1)],
        build_schema(step=IntegerType(), percentile_no=IntegerType(), threshold=DOUBLE),
    )

    bucket_counts = amounts.groupBy(
        count_edges_below("amount", thresholds).alias("band")
    ).agg(F.count("*").alias("rows"), *label_counts())
    flagged_counts = bucket_counts.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "band"))
    )
    true_positives = sum_or_zero("frauds")
    false_positives = sum_or_zero("honest")
    return (
        thresholds_df.join(flagged_counts, "step", "left")
        .groupBy("percentile_no", "threshold")
        .agg(
            sum_or_zero("rows").alias("flagged"),
            true_positives.alias("true_positives"),
            false_positives.alias("false_positives"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision_rate"
            ),
            F.try_divide(true_positives, F.lit(metrics["frauds"])).alias("recall_rate"),
        )
    )


@job
def amount_threshold_sweep(
    spark: SparkSession,
    inputs: Inputs,
    *,
    percentiles: Sequence[int] = SWEEP_PERCENTILES
) -> DataFrame:
    """Report the high-amount rule's alert count, precision and recall at each percentile."""
    return sweep_thresholds(read_transactions(spark, inputs), percentiles)


def evaluate_trailing_thresholds(
    transactions: DataFrame, days: int, quantile: float
) -> DataFrame:
    """Count daily alerts using the exact quantile of the previous `days` days as the threshold."""
    amounts = materialize(_select_labelled_amounts(transactions, event_date()))
    following_days = F.sequence(
        F.date_add("event_date", 1), F.date_add("event_date", days)
    )
    thresholds = exact_quantile_by(
        amounts, "amount", quantile, "event_date", following_days
    )
    exceeds_threshold = F.col("amount") > F.col("quantile")
    return (
        skew_join(amounts, thresholds, "event_date", "left")
        .groupBy(
            "event_date",
            F.coalesce("value_count", F.lit(0)).alias("history_count"),
            F.col("quantile").alias("threshold"),
        )
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(exceeds_threshold).alias("flagged"),
            F.count_if(exceeds_threshold & F.col("is_fraud")).alias("flagged_frauds"),
        )
    )


@job
def trailing_threshold_backtest(
    spark: SparkSession,
    inputs: Inputs,
    *,
    days: int = 30,
    quantile: float = HIGH_AMOUNT_QUANTILE
) -> DataFrame:
    """Backtest the high-amount rule with a daily threshold computed over a trailing window."""
    return evaluate_trailing_thresholds(
        read_transactions(spark, inputs), days, quantile
    )


def compute_population_stability(
    baseline: DataFrame, recent: DataFrame, quantiles: Sequence[float] = DRIFT_QUANTILES
) -> DataFrame:
    """Compute per-bucket population stability index (PSI) terms between two sets of amounts.

    Bucket edges are the baseline's quantiles. Counts are smoothed by adding 0.5 so that empty
    buckets yield a finite term.
    """
    amounts = materialize(baseline.select("amount"))
    count, edges = exact_quantiles(amounts, "amount", sorted(quantiles))
    bucket = count_edges_below("amount", edges if count else []).alias("bucket_no")
    num_buckets = len(quantiles) + 1
    count_columns = ("baseline_count", "recent_count")

    all_buckets = baseline.sparkSession.range(num_buckets, numPartitions=1)
    bucketed = union_by_name(
        all_buckets.select(F.col("id").cast("int").alias("bucket_no")),
        amounts.select(bucket, F.lit(1).alias("baseline_count")),
        recent.select(bucket, F.lit(1).alias("recent_count")),
    )
    counts, totals = materialize_with_metrics(
        bucketed.groupBy("bucket_no").agg(
            *[sum_or_zero(name).alias(name) for name in count_columns]
        ),
        **{name: F.sum(name) for name in count_columns},
    )
    expected, actual = (
        (F.col(name) + 0.5) / (totals[name] + 0.5 * num_buckets)
        for name in count_columns
    )
    return counts.withColumn("drift", (actual - expected) * F.log(actual / expected))


@job
def amount_drift(
    spark: SparkSession, inputs: Inputs, *, topics: Topics = Topics()
) -> DataFrame:
    """Measure per-bucket amount drift between incoming messages and landed transactions."""
    landed = read_transactions(spark, inputs).filter(is_money("amount"))
    incoming = parse_entity_records(
        repartition_for_parallelism(read_messages(spark, inputs)), TRANSACTION, topics
    )
    valid = incoming.filter(F.isnotnull("transaction_id") & is_money("amount"))
    # Deduplicate on all columns: unlike landed rows, messages with the same ID can differ.
    recent = valid.select(*TRANSACTION.schema.names).distinct()
    return compute_population_stability(
        deduplicate_transactions(landed, "amount"), recent
    )


def _select_labelled_amounts(transactions: DataFrame, *columns: Column) -> DataFrame:
    return get_valid_transactions(transactions, "amount", "is_fraud", *columns).drop(
        "transaction_id"
    )
