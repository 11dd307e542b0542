"""Evaluate the standard rules against the fraud labels."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import sum_money
from tallywatch.functions.text import empty_to_null, split_reasons
from tallywatch.plans.transactions import (
    fit_standard_rules,
    scored_transactions,
    get_valid_transactions,
    with_flags,
)
from tallywatch.rules import FLAG_COLUMNS, RULE_NAMES, RuleSettings, fired_rule_names
from tallywatch.sources.inputs import Inputs, read_transactions

# Maps each rule name to its flag column; "any" is the combined flag for all rules.
_FLAGS = {**dict(zip(RULE_NAMES, FLAG_COLUMNS)), "any": "is_flagged"}


def compute_confusion_by_rule(
    transactions: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule and for "any".

    Only labelled rows are counted.
    """
    scored = scored_transactions(transactions, settings, "is_fraud")
    is_fraud = F.col("is_fraud")
    true_positives = F.col("true_positives")

    def build_confusion_matrix(fired: Column) -> Column:
        return F.struct(
            F.count_if(fired & is_fraud).alias("true_positives"),
            F.count_if(fired & ~is_fraud).alias("false_positives"),
            F.count_if(~fired & is_fraud).alias("false_negatives"),
            F.count_if(~fired & ~is_fraud).alias("true_negatives"),
        )

    return _aggregate_per_rule(scored, [], build_confusion_matrix).withColumns(
        {
            "precision_rate": F.try_divide(
                true_positives, true_positives + F.col("false_positives")
            ),
            "recall_rate": F.try_divide(
                true_positives, true_positives + F.col("false_negatives")
            ),
        }
    )


@job
def rule_quality(
    spark: SparkSession, inputs: Inputs, *, rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Measure precision and recall for each standard rule and for all rules combined."""
    return compute_confusion_by_rule(read_transactions(spark, inputs), rules)


def compute_recall_by_reason(
    transactions: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute each rule's recall per labelled fraud reason."""
    scored = with_flags(
        transactions.filter("is_fraud"), fit_standard_rules(transactions, settings)
    )
    frauds = get_valid_transactions(scored, "fraud_reasons", *_FLAGS.values())
    labelled_reasons = F.array_distinct(split_reasons("fraud_reasons"))
    reasons = F.when(F.size(labelled_reasons) > 0, labelled_reasons).otherwise(
        F.lit(["unspecified"])
    )

    def build_recall_counts(fired: Column) -> Column:
        return F.struct(F.count("*").alias("frauds"), F.count_if(fired).alias("caught"))

    by_reason = frauds.withColumn("fraud_reason", F.explode(reasons))
    counts = _aggregate_per_rule(by_reason, ["fraud_reason"], build_recall_counts)
    return counts.withColumn("recall_rate", F.col("caught") / F.col("frauds"))


@job
def rule_recall_by_reason(
    spark: SparkSession, inputs: Inputs, *, rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Report recall by rule and labelled fraud reason to identify detection gaps."""
    return compute_recall_by_reason(read_transactions(spark, inputs), rules)


def compute_rule_overlap(
    transactions: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute transaction count, fraud count and fraud amount per combination of fired rules."""
    scored = scored_transactions(transactions, settings, "is_fraud")
    counts = scored.groupBy(*FLAG_COLUMNS).agg(
        F.count("*").alias("transactions"),
        F.count_if("is_fraud").alias("frauds"),
        sum_money("amount", F.col("is_fraud")).cast("double").alias("fraud_amount"),
    )
    rule_names = F.coalesce(empty_to_null(fired_rule_names()), F.lit("none"))
    return counts.select(
        rule_names.alias("rule_names"), "transactions", "frauds", "fraud_amount"
    )


@job
def rule_combinations(
    spark: SparkSession, inputs: Inputs, *, rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Count transactions by exact set of fired rules to show each rule's unique contribution."""
    return compute_rule_overlap(read_transactions(spark, inputs), rules)


def _aggregate_per_rule(
    scored: DataFrame, group_keys: list[str], metrics_fn: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate a metrics struct for every flag in one pass, then unpivot the rules into rows."""
    wide_df = scored.groupBy(*group_keys).agg(
        *[metrics_fn(F.col(flag)).alias(name) for name, flag in _FLAGS.items()]
    )
    long_df = wide_df.unpivot(group_keys, list(_FLAGS), "rule_name", "figures")
    return long_df.select(*group_keys, "rule_name", "figures.*")
