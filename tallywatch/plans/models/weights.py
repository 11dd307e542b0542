"""Logistic regression weights for the standard rules, used to rank alerts by fraud probability."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.numbers import logistic
from tallywatch.plans.transactions import scored_transactions
from tallywatch.rules import FLAG_COLUMNS, RULE_NAMES, RuleSettings, fired_rule_names
from tallywatch.schemas import DOUBLE, STRING, LONG, build_schema
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import create_local_df
from tallywatch.sources.tables import write_table

DEFAULT_PENALTY = 0.0005

_TERMS = ("intercept", *RULE_NAMES)


def fit_rule_weights(
    scored_df: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Fit logistic weights that minimise mean log loss plus `penalty` times their squared L2 norm.

    The loss depends only on the counts of the 128 combinations of the six flags and the label, so
    `scored_df` is aggregated once rather than on every optimizer iteration.
    """
    counts_df = (
        scored_df.filter(F.isnotnull("is_fraud"))
        .groupBy(*FLAG_COLUMNS, "is_fraud")
        .count()
    )
    matrix = np.array([(1, *row) for row in counts_df.collect()], float).reshape(
        -1, len(_TERMS) + 2
    )
    features = matrix[:, :-2]
    labels = matrix[:, -2]
    counts = matrix[:, -1]
    weights = _minimise_log_loss(
        features, labels, counts / max(counts.sum(), 1), penalty
    )
    return create_local_df(
        scored_df.sparkSession,
        zip(_TERMS, map(int, counts @ features), map(float, weights)),
        build_schema(term=STRING, fired=LONG, weight=DOUBLE),
    )


@job
def rule_weights(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    penalty: float = DEFAULT_PENALTY,
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Learn a weight for each standard rule from the labels and write them to `rule_weights`."""
    scored_df = scored_transactions(read_transactions(spark, inputs), rules, "is_fraud")
    return write_table(fit_rule_weights(scored_df, penalty), output_dir, "rule_weights")


def fraud_chance(weights_df: DataFrame) -> Column:
    """Predict fraud probability from the flag columns, using the output of `fit_rule_weights`."""
    weights = dict(weights_df.select("term", "weight").collect())
    weighted_flags = [
        F.col(flag).cast("int") * weights[name]
        for flag, name in zip(FLAG_COLUMNS, RULE_NAMES)
    ]
    return logistic(weights["intercept"] + sum(weighted_flags))


@job
def weighted_alerts(
    spark: SparkSession,
    inputs: Inputs,
    *,
    penalty: float = DEFAULT_PENALTY,
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Score each standard-rule alert with a fraud probability for prioritizing review."""
    transactions = read_transactions(spark, inputs)
    scored_df = scored_transactions(
        transactions, rules, "account_id", "is_fraud", keep_id=True
    )
    return scored_df.filter("is_flagged").select(
        "transaction_id",
        "account_id",
        "amount",
        fired_rule_names().alias("rule_names"),
        fraud_chance(fit_rule_weights(scored_df, penalty)).alias("fraud_chance"),
    )


def _minimise_log_loss(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the regularized log loss using Newton's method with backtracking line search."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalty * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        probabilities = 1 / (1 + np.exp(-features @ weights))
        gradient = (
            features.T @ (sample_weights * (probabilities - labels))
            + 2 * penalty * weights
        )
        hessian = (
            features.T * sample_weights * probabilities * (1 - probabilities)
        ) @ features
        step = np.linalg.solve(hessian + 2 * penalty * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            return weights
