"""A fraud classifier that scores each transaction using only its own fields.

The model is a scorecard, as in credit scoring. Each feature value is encoded as its weight of
evidence (WoE), and a logistic regression fits one coefficient per feature. A transaction's points
sum to its log odds of fraud, so every score can be explained from the table. Training takes two
passes over the examples, regardless of the number of regression iterations.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import alias_columns
from tallywatch.functions.numbers import logistic
from tallywatch.functions.text import match_name
from tallywatch.plans.models.traits import Scorecard, share_band, magnitude_bin, trait
from tallywatch.plans.transactions import (
    deduplicate_transactions,
    label_counts,
    filter_valid_rows,
)
from tallywatch.schemas import DOUBLE, LONG, build_schema
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_local_df,
)
from tallywatch.sources.sizes import repartition_for_parallelism
from tallywatch.sources.tables import write_table

# Constant feature whose points hold the intercept.
_INTERCEPT_FEATURE = "base"

# Smoothing: pseudo-rows at the base fraud rate, added per value to shrink the WoE of rare values.
_PRIOR_ROWS = 20

# WoE is quantized to this step size to reduce the number of distinct training rows.
_WOE_STEP = 0.5

# Scores that match to this many decimal places are treated as ties when computing ROC AUC.
_SCORE_DECIMALS = 5


def train_model(transactions: DataFrame) -> DataFrame:
    """Train a scorecard on all deduplicated labelled transactions, keeping every feature value."""
    features = _feature_columns()
    labelled = transactions.filter(F.isnotnull("is_fraud"))
    examples, metrics = materialize_with_metrics(
        deduplicate_transactions(labelled, "is_fraud", *alias_columns(features)).drop(
            "transaction_id"
        ),
        frauds=F.count_if("is_fraud"),
    )
    base_rate = (metrics["frauds"] + 1) / (metrics["rows"] + 2)
    fraud_count = F.col("frauds")
    legit_count = F.col("honest")
    likelihood_ratio = (fraud_count / base_rate + _PRIOR_ROWS) / (
        legit_count / (1 - base_rate) + _PRIOR_ROWS
    )
    woe_table = materialize(
        examples.unpivot("is_fraud", list(features), "trait", "value")
        .groupBy("trait", "value")
        .agg(*label_counts())
        .withColumn("points", F.log(likelihood_ratio))
    )

    intercept = math.log(base_rate / (1 - base_rate))
    coefficients = {}
    if 0 < metrics["frauds"] < metrics["rows"]:
        intercept, coefficients = _fit_logistic_regression(
            examples,
            [name for name in features if name != _INTERCEPT_FEATURE],
            woe_table,
        )
    points = F.when(F.col("trait") == _INTERCEPT_FEATURE, intercept)
    for name, coefficient in coefficients.items():
        points = points.when(F.col("trait") == name, F.col("points") * coefficient)
    return woe_table.withColumn("points", points.otherwise(0.0))


def with_scores(df: DataFrame, model: Scorecard) -> DataFrame:
    """Add a `score` column with the predicted fraud probability, from 0 to 1."""
    features = _feature_columns()
    probability = logistic(sum(map(F.col, features)))
    scored = model.to_points(df.withColumns(features), features)
    return scored.select(*df.columns, probability.alias("score"))


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Return one row with label counts and ROC AUC, which is null unless both classes occur."""
    score_bins = scored.groupBy(F.round("score", _SCORE_DECIMALS)).agg(*label_counts())
    fraud_count = legit_count = concordant_pairs = 0
    for row in sorted(score_bins.collect()):
        concordant_pairs += row.frauds * (legit_count + row.honest / 2)
        fraud_count = fraud_count + row.frauds
        legit_count = legit_count + row.honest
    auc = (
        concordant_pairs / (fraud_count * legit_count)
        if fraud_count and legit_count
        else None
    )
    schema = build_schema(frauds=LONG, honest=LONG, area_under_roc=DOUBLE)
    return create_local_df(
        scored.sparkSession, [(fraud_count, legit_count, auc)], schema
    )


@job
def fraud_classifier(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    score_from: str = "2025-05-01",
) -> DataFrame:
    """Train a fraud model on transactions before the `score_from` date and score the rest.

    The model is written to `fraud_model` and read back for scoring. Scores are written to
    `fraud_scores`, and evaluation metrics on the holdout labels to `fraud_model_quality`.
    """
    transactions = filter_valid_rows(read_transactions(spark, inputs))
    # Valid timestamps sort lexicographically, and filtering the string allows predicate pushdown.
    is_holdout = F.col("timestamp") >= date.fromisoformat(score_from).isoformat()
    model = write_table(
        train_model(transactions.filter(~is_holdout)), output_dir, "fraud_model"
    )

    scored = with_scores(
        repartition_for_parallelism(transactions.filter(is_holdout)), Scorecard(model)
    )
    scores = write_table(
        deduplicate_transactions(scored, "score", "is_fraud"),
        output_dir,
        "fraud_scores",
    )
    auc = F.max("area_under_roc")
    write_table(
        compute_roc_auc(scores), output_dir, "fraud_model_quality", area_under_roc=auc
    )
    return scores.drop("is_fraud")


def _feature_columns() -> dict[str, Column]:
    """Return the model's feature expressions by name. Labels are excluded."""
    return {
        _INTERCEPT_FEATURE: F.lit(""),
        "amount_size": trait(magnitude_bin("amount", 2)),
        "balance_share": trait(share_band(), "transaction_type"),
        "closing_size": trait(magnitude_bin("closing_balance")),
        "types": trait("transaction_type", "account_type"),
        "country_flags": trait("is_foreign", "is_high_risk_country"),
        "merchant_name": trait(match_name("merchant")),
        "location_name": trait(match_name("location")),
        "hour_of_day": trait(F.substring("timestamp", 12, 2)),
        "own_account": trait("account_id"),
    }


def _fit_logistic_regression(
    examples: DataFrame, feature_names: list[str], woe_table: DataFrame
) -> tuple[float, dict[str, float]]:
    """Fit a logistic regression on WoE features and return its intercept and coefficients."""
    quantized_woe = {
        name: F.rint(F.col(name) / _WOE_STEP) * _WOE_STEP for name in feature_names
    }
    weighted_examples = materialize(
        Scorecard(woe_table)
        .to_points(examples, feature_names)
        .groupBy(
            *alias_columns(quantized_woe),
            F.col("is_fraud").cast("double").alias("label"),
        )
        .count()
    )
    estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-3)
    model = estimator.fit(
        weighted_examples.withColumn(
            "features", array_to_vector(F.array(*feature_names))
        )
    )
    return model.intercept, dict(
        zip(feature_names, map(float, model.coefficients.toArray()))
    )
