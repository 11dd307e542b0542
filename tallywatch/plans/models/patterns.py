"""Frequent itemset mining on the attributes of fraudulent transactions."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.plans.transactions import deduplicate_transactions
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import materialize_with_metrics

ATTRIBUTES = (
    "account_type",
    "is_foreign",
    "is_high_risk_country",
    "location",
    "merchant",
    "transaction_type",
)


def mine_frequent_patterns(
    transactions: DataFrame, min_frauds: int, min_share: float
) -> DataFrame:
    """Return all `column=value` itemsets matching at least `min_frauds` and `min_share` of frauds.

    An itemset can only be frequent if each of its items is (the Apriori property), and a column
    has at most 1 / `min_share` frequent items. Setting all other values to null leaves few distinct
    combinations, and a single cube over these counts every pattern.
    """
    string_columns = {name: F.col(name).cast("string") for name in ATTRIBUTES}
    labelled = transactions.filter(F.isnotnull("is_fraud")).withColumns(string_columns)
    frauds, metrics = materialize_with_metrics(
        deduplicate_transactions(labelled.filter("is_fraud"), *ATTRIBUTES).drop(
            "transaction_id"
        )
    )
    min_support_count = max(
        min_frauds, math.ceil(Decimal(repr(min_share)) * metrics["rows"])
    )
    combination_counts = (
        deduplicate_transactions(
            labelled, "is_fraud", *_mask_infrequent_values(frauds, min_support_count)
        )
        .groupBy(*ATTRIBUTES)
        .agg(F.count_if("is_fraud").alias("frauds"), F.count("*").alias("matches"))
    )
    patterns = combination_counts.cube(*ATTRIBUTES).agg(
        (len(ATTRIBUTES) - F.bit_count(F.grouping_id())).alias("item_count"),
        F.sum("frauds").alias("frauds"),
        F.sum("matches").alias("matches"),
    )
    has_no_null_items = F.size(F.array_compact(F.array(*ATTRIBUTES))) == F.col(
        "item_count"
    )
    is_valid_pattern = has_no_null_items & (F.col("item_count") > 0)
    items = [F.concat(F.lit(f"{name}="), name) for name in ATTRIBUTES]
    return patterns.filter(
        is_valid_pattern & (F.col("frauds") >= min_support_count)
    ).select(
        F.concat_ws(" & ", *items).alias("pattern"),
        "item_count",
        "frauds",
        "matches",
        (F.col("frauds") / F.col("matches")).alias("precision_rate"),
    )


@job
def mine_fraud_patterns(
    spark: SparkSession, inputs: Inputs, *, min_frauds: int = 5, min_share: float = 0.02
) -> DataFrame:
    """Mine attribute combinations that are frequent among frauds, as candidates for new rules."""
    return mine_frequent_patterns(
        read_transactions(spark, inputs), min_frauds, min_share
    )


def _mask_infrequent_values(frauds: DataFrame, min_support_count: int) -> list[Column]:
    """Null out attribute values that are empty or seen in fewer than `min_support_count` frauds."""
    items = frauds.unpivot([], list(ATTRIBUTES), "name", "value").filter("value != ''")
    frequent_items = (
        items.groupBy("name", "value")
        .count()
        .filter(F.col("count") >= min_support_count)
        .collect()
    )
    columns = []
    for name in ATTRIBUTES:
        is_frequent = F.col(name).isin(
            [item.value for item in frequent_items if item.name == name]
        )
        columns.append(F.when(is_frequent, F.col(name)).alias(name))
    return columns
