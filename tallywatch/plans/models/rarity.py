"""Unsupervised anomaly scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import alias_columns
from tallywatch.plans.models.traits import Scorecard, share_band, magnitude_bin, trait
from tallywatch.plans.transactions import get_valid_transactions
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import materialize, materialize_with_metrics


def compute_rarity_scores(transactions: DataFrame) -> DataFrame:
    """Score each valid transaction by summing -ln(relative frequency) over its feature values.

    This is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012).
    """
    features = _feature_columns()
    features_df, metrics = materialize_with_metrics(
        get_valid_transactions(transactions, *alias_columns(features))
    )
    relative_frequency = F.col("count") / max(metrics["rows"], 1)
    scorecard = materialize(
        features_df.unpivot([], list(features), "trait", "value")
        .groupBy("trait", "value")
        .count()
        .withColumn("points", -F.log(relative_frequency))
    )
    feature_scores = Scorecard(scorecard).to_points(features_df, features)
    return feature_scores.select(
        "transaction_id", sum(map(F.col, features)).alias("anomaly_score")
    )


@job
def unlabelled_anomaly_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute an anomaly score for each transaction without using labels."""
    return compute_rarity_scores(read_transactions(spark, inputs))


def _feature_columns() -> dict[str, Column]:
    return {
        "size": trait(magnitude_bin("amount")),
        "share": trait(share_band()),
        "type": trait("transaction_type"),
        "country": trait("is_foreign", "is_high_risk_country"),
    }
