"""Learn a short list of interpretable fraud rules by sequential covering.

Each rule is grown one condition at a time, choosing the highest information gain (Quinlan,
"Learning logical definitions from relations", 1990). A rule is accepted if it improves the list's
F1 score, and the next rule is learned from the uncovered rows. Transactions are pre-aggregated to
label counts per attribute combination, so the search never rescans them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallywatch.catalog import job
from tallywatch.functions import all_of
from tallywatch.functions.draws import Draws
from tallywatch.functions.numbers import sum_or_zero
from tallywatch.operators.quantiles import exact_quantile
from tallywatch.plans.models.conditions import (
    RULE_ATTRIBUTES,
    RULE_INPUTS,
    Condition,
    attribute_columns,
    build_static_conditions,
    build_text_conditions,
)
from tallywatch.plans.transactions import label_counts, get_valid_transactions
from tallywatch.rules import Rule, RuleSettings, any_rule_fires, build_standard_rules
from tallywatch.schemas import DOUBLE, STRING, LONG, build_schema
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_local_df,
)
from tallywatch.sources.tables import write_table

_LEARNED_RULES_SCHEMA = build_schema(
    rule_no=IntegerType(),
    reason=STRING,
    condition=STRING,
    frauds=LONG,
    honest=LONG,
    list_precision=DOUBLE,
    list_recall=DOUBLE,
    list_f1=DOUBLE,
    standard_precision=DOUBLE,
    standard_recall=DOUBLE,
    standard_f1=DOUBLE,
)


@dataclass(frozen=True)
class RuleSearchSettings:
    """Hyperparameters for the rule search.

    Attributes:
        max_rules: Maximum number of rules to learn.
        max_conditions: Maximum number of conditions per rule.
        min_share: Minimum fraction of the training frauds that a rule must cover.
        held_out_share: Fraction of the transactions held out for evaluation.
    """

    max_rules: int = 8
    max_conditions: int = 3
    min_share: float = 0.005
    held_out_share: float = 0.25


class LabelCounts(NamedTuple):
    """Counts of fraudulent and legitimate transactions."""

    frauds: int = 0
    honest: int = 0

    @classmethod
    def total(cls, counts: Iterable[LabelCounts]) -> LabelCounts:
        return cls(*map(sum, zip(*counts)))

    @property
    def precision(self) -> float | None:
        return self.frauds / sum(self) if sum(self) else None

    def f1(self, total_frauds: int) -> float:
        return 2 * self.frauds / (sum(self) + total_frauds)

    def rates(
        self, total_frauds: int
    ) -> tuple[float | None, float | None, float | None]:
        """Return precision, recall and F1, treating these counts as the predicted positives."""
        if not total_frauds:
            return self.precision, None, None
        return self.precision, self.frauds / total_frauds, self.f1(total_frauds)


class _CandidateRule(NamedTuple):
    """A candidate rule with the label counts of the previously uncovered rows it matches."""

    conditions: list[Condition]
    caught: LabelCounts

    @property
    def fires(self) -> Column:
        return all_of(condition.holds for condition in self.conditions)


def learn_rules(
    transactions: DataFrame,
    search: RuleSearchSettings = RuleSearchSettings(),
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return one row per learned rule, with label counts for the training rows it newly covers.

    The `list_` metrics evaluate the list up to and including that rule, and the `standard_` metrics
    evaluate the standard rules. Both are computed on a holdout set that is not used for training.
    """
    is_fraud = F.col("is_fraud")
    is_holdout = F.col("held_out")
    holdout_flag = Draws().chance("held_out", search.held_out_share).alias("held_out")
    valid_df, totals = materialize_with_metrics(
        get_valid_transactions(
            transactions, *RULE_INPUTS, "is_fraud", holdout_flag
        ).drop("transaction_id"),
        frauds=F.count_if(is_fraud & ~is_holdout),
        honest=F.count_if(~is_fraud & ~is_holdout),
    )
    train_counts = LabelCounts(totals["frauds"], totals["honest"])
    min_frauds = max(2, math.ceil(search.min_share * train_counts.frauds))
    conditions = [
        *build_static_conditions(),
        *build_text_conditions(valid_df.filter(~is_holdout), min_frauds),
    ]
    rules = build_standard_rules(
        exact_quantile(valid_df, "amount", settings.high_amount_quantile), settings
    )
    counts_df = materialize(
        valid_df.groupBy(
            *attribute_columns(conditions),
            is_holdout,
            any_rule_fires(rules).alias("is_flagged"),
        )
        .agg(*label_counts())
        .withColumns({name: F.col(name).cast("string") for name in RULE_ATTRIBUTES})
    )
    learned_rules = _run_sequential_covering(
        counts_df.filter(~is_holdout), train_counts, conditions, min_frauds, search
    )
    return _build_rule_report(learned_rules, counts_df.filter(is_holdout))


def as_rules(rules_df: DataFrame) -> list[Rule]:
    """Convert the output of `learn_rules` to `Rule` objects for batch or streaming scoring."""
    return [
        Rule(f"learned_{row.rule_no}", F.expr(row.condition), row.reason)
        for row in sorted(rules_df.select("rule_no", "condition", "reason").collect())
    ]


@job
def learn_readable_rules(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    search: RuleSearchSettings = RuleSearchSettings(),
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Learn interpretable rules from the fraud labels and compare them with the standard rules.

    Each rule is written to `learned_rules` with a description and a Spark SQL condition.
    """
    rules_df = learn_rules(read_transactions(spark, inputs), search, rules)
    return write_table(rules_df, output_dir, "learned_rules")


def _run_sequential_covering(
    counts_df: DataFrame,
    total_counts: LabelCounts,
    conditions: Sequence[Condition],
    min_frauds: int,
    search: RuleSearchSettings,
) -> list[_CandidateRule]:
    """Greedily add rules while they improve the F1 score of the rule list."""
    learned_rules, uncovered = [], total_counts

    def f1_with(*extra_rules: _CandidateRule) -> float:
        return LabelCounts.total(
            rule.caught for rule in (*learned_rules, *extra_rules)
        ).f1(total_counts.frauds)

    while len(learned_rules) < search.max_rules:
        candidates = []
        candidate = _CandidateRule([], uncovered)
        while len(candidates) < search.max_conditions:
            candidate = _refine_rule(candidate, counts_df, conditions, min_frauds)
            if candidate is None:
                break
            candidates.append(candidate)
        best_rule = max(candidates, key=f1_with, default=None)
        if best_rule is None or f1_with(best_rule) <= f1_with():
            break
        learned_rules.append(best_rule)
        uncovered = LabelCounts(
            *(
                remaining - covered
                for remaining, covered in zip(uncovered, best_rule.caught)
            )
        )
        counts_df = counts_df.filter(~best_rule.fires)
    return learned_rules


def _refine_rule(
    rule: _CandidateRule,
    counts_df: DataFrame,
    conditions: Sequence[Condition],
    min_frauds: int,
) -> _CandidateRule | None:
    """Extend the rule with the highest-gain condition; return None if none improves precision."""
    if not rule.caught.honest or rule.caught.frauds < min_frauds:
        return None
    unpivoted_df = counts_df.filter(rule.fires).unpivot(
        LabelCounts._fields, RULE_ATTRIBUTES, "name", "value"
    )
    count_rows = (
        unpivoted_df.groupBy("name", "value").sum(*LabelCounts._fields).collect()
    )
    histograms = {
        (name, value): LabelCounts(*counts) for name, value, *counts in count_rows
    }

    candidates = []
    for condition in conditions:
        value_counts = (
            histograms.get((condition.attribute, value), LabelCounts())
            for value in condition.values
        )
        covered = LabelCounts.total(value_counts)
        if covered.frauds >= min_frauds and covered.precision > rule.caught.precision:
            candidates.append(_CandidateRule([*rule.conditions, condition], covered))

    def information_gain(candidate: _CandidateRule) -> float:
        return candidate.caught.frauds * math.log(
            candidate.caught.precision / rule.caught.precision
        )

    return max(candidates, key=information_gain, default=None)


def _build_rule_report(
    learned_rules: Sequence[_CandidateRule], holdout_df: DataFrame
) -> DataFrame:
    cumulative_flags = accumulate((rule.fires for rule in learned_rules), or_)
    counts_row = holdout_df.select(
        *map(_sum_label_counts, [F.lit(True), F.col("is_flagged"), *cumulative_flags])
    ).first()
    holdout_counts, standard_counts, *cumulative_counts = (
        LabelCounts(*counts) for counts in counts_row
    )
    rows = []
    for rule_no, (rule, covered) in enumerate(zip(learned_rules, cumulative_counts), 1):
        reason = " and ".join(condition.words for condition in rule.conditions)
        sql = " AND ".join(condition.sql for condition in rule.conditions)
        metrics = (
            *covered.rates(holdout_counts.frauds),
            *standard_counts.rates(holdout_counts.frauds),
        )
        rows.append(
            (rule_no, reason[0].upper() + reason[1:], sql, *rule.caught, *metrics)
        )
    return create_local_df(holdout_df.sparkSession, rows, _LEARNED_RULES_SCHEMA)


def _sum_label_counts(where: Column) -> Column:
    return F.array(*[sum_or_zero(name, where) for name in LabelCounts._fields])
