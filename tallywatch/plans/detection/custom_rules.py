"""Analyst-defined rules, stored as one table row per term. A rule fires if all its terms match."""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import all_of, holds
from tallywatch.functions.numbers import exceeds
from tallywatch.operators.quantiles import exact_quantiles
from tallywatch.plans.transactions import deduplicate_transactions
from tallywatch.rules import Rule, any_rule_fires, reasons
from tallywatch.schemas import BOOLEAN, DOUBLE, STRING, TRANSACTION
from tallywatch.sources.inputs import Inputs, read_input, read_transactions
from tallywatch.sources.scratch import materialize

log = logging.getLogger(__name__)

# Terms are inlined into the query plan. Larger tables are rejected rather than truncated.
MAX_TERMS = 10_000

# Column data type required by each comparison operator.
_COMPARED_TYPES = {
    "lt": DOUBLE,
    "gt": DOUBLE,
    "gt_percentile": DOUBLE,
    "one_of": STRING,
    "is_true": BOOLEAN,
}

_Percentiles = dict[tuple[str, float], float | None]


class Term(NamedTuple):
    """One row of the rule table."""

    term_id: int
    rule_name: str
    field_name: str | None
    comparison: str | None
    number_arg: float | None
    text_args: list[str | None] | None

    @property
    def texts(self) -> list[str]:
        return [text for text in self.text_args or () if text is not None]

    @property
    def problem(self) -> str | None:
        """The validation error message, or None if the term is valid."""
        if self.field_name not in TRANSACTION.schema.names:
            return "unknown field"
        if self.comparison not in _COMPARED_TYPES:
            return "unknown comparison"
        expected_type = _COMPARED_TYPES[self.comparison]
        if TRANSACTION.schema[self.field_name].dataType != expected_type:
            return "the comparison does not fit the field"
        if expected_type == DOUBLE and (
            self.number_arg is None or math.isnan(self.number_arg)
        ):
            return "no number to compare with"
        if self.comparison == "gt_percentile" and not 0 <= self.number_arg <= 1:
            return "the percentile is not between 0 and 1"
        if expected_type == STRING and not self.texts:
            return "no texts to compare with"
        return None

    def condition(self, percentiles: _Percentiles) -> Column:
        value = F.col(self.field_name)
        match self.comparison:
            case "lt":
                return value < self.number_arg
            case "gt":
                return exceeds(value, self.number_arg)
            case "gt_percentile":
                return exceeds(value, percentiles[self.field_name, self.number_arg])
            case "one_of":
                return value.isin(self.texts)
            case _:
                return value


def load_terms(rule_terms: DataFrame) -> list[Term]:
    """Collect the rule table's terms to the driver."""
    rows = rule_terms.select(*Term._fields).take(MAX_TERMS + 1)
    if len(rows) > MAX_TERMS:
        raise ValueError(f"A rule table may hold at most {MAX_TERMS} terms")
    return [Term(*row) for row in rows]


def build_rules(terms: Sequence[Term], transactions: DataFrame) -> list[Rule]:
    """Build the valid rules, sorted by name. An invalid term is logged and disables its rule."""
    terms_by_rule = defaultdict(list)
    for term in terms:
        terms_by_rule[term.rule_name].append(term)
        if term.problem:
            log.warning(
                "Term %s disables rule %s: %s",
                term.term_id,
                term.rule_name,
                term.problem,
            )
    valid_rules = {
        name: rule_terms
        for name, rule_terms in terms_by_rule.items()
        if not any(term.problem for term in rule_terms)
    }
    percentiles = _compute_percentiles(
        [term for rule_terms in valid_rules.values() for term in rule_terms],
        transactions,
    )
    return [
        Rule(
            name,
            all_of(term.condition(percentiles) for term in valid_rules[name]),
            reason=name,
        )
        for name in sorted(valid_rules)
    ]


def evaluate_rules(transactions: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return transactions that fire at least one rule, with `rule_count` and `rule_names`."""
    fired = F.array_remove(F.array(*[holds(rule.condition) for rule in rules]), False)
    return deduplicate_transactions(
        transactions.filter(any_rule_fires(rules)),
        F.size(fired).alias("rule_count"),
        reasons(rules).alias("rule_names"),
    )


@job
def score_custom_rules(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score transactions against the rules in the `rule_terms` table, reloaded on each run."""
    transactions = read_transactions(spark, inputs)
    terms = load_terms(read_input(spark, inputs, "rule_terms"))
    return evaluate_rules(transactions, build_rules(terms, transactions))


def _compute_percentiles(
    terms: Sequence[Term], transactions: DataFrame
) -> _Percentiles:
    """Compute the percentiles the terms require. Percentiles of the same field share scans."""
    probabilities_by_field = defaultdict(list)
    for term in terms:
        if term.comparison == "gt_percentile":
            probabilities_by_field[term.field_name].append(term.number_arg)
    if not probabilities_by_field:
        return {}
    numeric_df = materialize(
        deduplicate_transactions(transactions, *probabilities_by_field).drop(
            "transaction_id"
        )
    )
    thresholds = {}
    for name, probabilities in probabilities_by_field.items():
        quantiles = exact_quantiles(numeric_df, name, probabilities)
        thresholds.update(
            {(name, p): value for p, value in zip(probabilities, quantiles.values)}
        )
    return thresholds
