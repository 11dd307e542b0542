"""Approximate aggregations using bounded-size sketches with known error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.numbers import is_number
from tallywatch.functions.text import has_text, match_name
from tallywatch.functions.times import parse_time
from tallywatch.operators.records import with_columns_evaluated_once
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.tables import Table, resolve_output_folder

# The relative rank error of a quantile sketch is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Each HyperLogLog sketch has 2^14 registers: 8 KB at most, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_percentiles(
    transactions: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate amount percentiles using one quantile sketch per transaction type."""
    estimates = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        transactions.filter(is_number("amount"))
        .groupBy("transaction_type")
        .agg(F.count("*").alias("amount_count"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile_no", "estimate"))
        .select("transaction_type", "percentile_no", "amount_count", "estimate")
    )


@job
def approx_amount_percentiles(
    spark: SparkSession,
    inputs: Inputs,
    *,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Estimate amount percentiles per transaction type in one pass, for tuning rule thresholds."""
    return estimate_percentiles(read_transactions(spark, inputs), percentiles)


def build_daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of account ids per merchant and day."""
    merchant_transactions = with_columns_evaluated_once(
        transactions.filter(F.isnotnull("account_id") & has_text("merchant")),
        event_date=parse_time("timestamp").cast("date"),
    )
    return (
        merchant_transactions.filter(F.isnotnull("event_date"))
        .groupBy(match_name("merchant").alias("merchant_name"), "event_date")
        .agg(
            F.hll_sketch_agg(F.xxhash64("account_id"), _HLL_LG_CONFIG_K).alias(
                "accounts"
            )
        )
        .withColumn("month_start", F.trunc("event_date", "month"))
    )


def estimate_monthly_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate the distinct account count per merchant and month."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("accounts"))
    return sketches.groupBy("merchant_name", "month_start").agg(
        estimate.alias("accounts_estimate")
    )


@job
def approx_merchant_reach(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Estimate how many accounts a breach at each merchant would affect in a month.

    Daily sketches are written to `merchant_day_sketches`, overwriting the date partitions present
    in the input. They can be merged over any date range without rescanning the transactions.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/merchant_day_sketches"
    sketch_table = Table(spark, path, partition_by="event_date")
    daily_sketches = build_daily_account_sketches(read_transactions(spark, inputs))
    sketch_table.replace_partitions(daily_sketches.hint("rebalance", "event_date"))
    return estimate_monthly_distinct_accounts(sketch_table.read())


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that account for at least `min_share` of a string column's non-null rows.

    A frequent-items sketch yields at most 2 / `min_share` candidates per column, with no false
    negatives. A second pass counts only those, so the long tail of values is never shuffled.
    """
    candidate_columns = {}
    for name in fields:
        (frequent_values,) = (
            df.select(name).dropna().freqItems([name], min_share / 2).first()
        )
        candidate_columns[name] = F.struct(
            F.isnotnull(name).alias("is_filled"),
            F.when(F.col(name).isin(frequent_values), F.col(name)).alias("field_value"),
        )
    counts_df = (
        df.withColumns(candidate_columns)
        .unpivot([], list(fields), "field_name", "cell")
        .filter("cell.is_filled")
        .groupBy("field_name", "cell.field_value")
        .agg(F.count("*").alias("count_estimate"))
        .withColumn(
            "total_rows", F.sum("count_estimate").over(Window.partitionBy("field_name"))
        )
    )
    is_heavy_hitter = F.col("count_estimate") / F.col("total_rows") >= min_share
    return counts_df.filter(F.isnotnull("field_value") & is_heavy_hitter)


@job
def approx_heavy_hitters(
    spark: SparkSession,
    inputs: Inputs,
    *,
    fields: Sequence[str] = ("account_id", "merchant", "location"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the accounts, merchants and locations with a large share of all transactions."""
    return find_heavy_hitters(read_transactions(spark, inputs), fields, min_share)
