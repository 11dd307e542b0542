"""Candidate conditions for rule learning.

Each condition matches a set of values of one low-cardinality attribute: amounts are binned, and
strings that are rare among frauds are set to null. One histogram per attribute is therefore enough
to evaluate all conditions at once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import alias_columns
from tallywatch.functions.numbers import count_edges_below
from tallywatch.plans.transactions import label_counts

TEXT_ATTRIBUTES = ("account_type", "transaction_type", "merchant", "location")

_FLAG_DESCRIPTIONS = {
    "is_foreign": "made abroad",
    "is_high_risk_country": "in a high-risk country",
}


class Condition(NamedTuple):
    """A predicate that matches `values` of an `attribute`.

    `words` is a human-readable description and `sql` is the equivalent Spark SQL on a transaction.
    """

    attribute: str
    values: list[str]
    words: str
    sql: str

    @property
    def holds(self) -> Column:
        """The predicate over attribute columns cast to strings. Never evaluates to null."""
        return F.expr(
            f"({self.attribute} IN ({_to_sql_literals(self.values)})) IS TRUE"
        )


class _NumericAttribute(NamedTuple):
    """A numeric expression and its candidate thresholds, chosen as round values for readability."""

    sql: str
    limits: Sequence[float]
    wording: str


_MONEY_THRESHOLDS = (
    0,
    *(digit * 10**power for power in range(1, 7) for digit in (1, 2, 5)),
)
_NUMERIC_ATTRIBUTES = {
    "amount_band": _NumericAttribute(
        "nanvl(amount, NULL)", _MONEY_THRESHOLDS, "amount {} ₹{}"
    ),
    "closing_band": _NumericAttribute(
        "nanvl(closing_balance, NULL)", _MONEY_THRESHOLDS, "closing balance {} ₹{}"
    ),
    "share_band": _NumericAttribute(
        "nanvl(try_divide(amount, opening_balance), NULL)",
        (0.25, 0.5, 0.75, 0.9, 1),
        "amount {} {:.0%} of the opening balance",
    ),
}

RULE_ATTRIBUTES = (*TEXT_ATTRIBUTES, *_FLAG_DESCRIPTIONS, *_NUMERIC_ATTRIBUTES)

# Transaction columns read by conditions. These also cover everything the standard rules read.
RULE_INPUTS = (
    *TEXT_ATTRIBUTES,
    *_FLAG_DESCRIPTIONS,
    "amount",
    "opening_balance",
    "closing_balance",
)


def attribute_columns(conditions: Sequence[Condition]) -> list[Column]:
    """Build the attribute columns, setting text values that no condition references to null."""
    columns = {name: F.col(name) for name in _FLAG_DESCRIPTIONS}
    for name in TEXT_ATTRIBUTES:
        values = {
            value
            for condition in conditions
            if condition.attribute == name
            for value in condition.values
        }
        columns[name] = F.when(F.col(name).isin(sorted(values)), F.col(name))
    for name, attribute in _NUMERIC_ATTRIBUTES.items():
        expr = F.expr(attribute.sql)
        columns[name] = F.when(
            expr.isNotNull(), count_edges_below(expr, attribute.limits)
        )
    return alias_columns(columns)


def build_static_conditions() -> list[Condition]:
    """Build the data-independent conditions on flags and numeric attributes."""
    conditions = [
        Condition(name, ["true"], description, name)
        for name, description in _FLAG_DESCRIPTIONS.items()
    ]
    for name, attribute in _NUMERIC_ATTRIBUTES.items():
        bins = [str(index) for index in range(len(attribute.limits) + 1)]
        for split_index, threshold in enumerate(attribute.limits, 1):
            comparisons = (
                ("above", ">", bins[split_index:]),
                ("at most", "<=", bins[:split_index]),
            )
            for relation, operator, values in comparisons:
                description = attribute.wording.format(relation, threshold)
                conditions.append(
                    Condition(
                        name,
                        values,
                        description,
                        f"{attribute.sql} {operator} {threshold}",
                    )
                )
    return conditions


def build_text_conditions(labelled: DataFrame, min_frauds: int) -> list[Condition]:
    """Build a condition for each text value that occurs in at least `min_frauds` frauds.

    Among these, each attribute's majority-fraud values also get one combined condition. The number
    of values is bounded when `min_frauds` is a fixed fraction of all frauds.
    """
    unpivoted = labelled.unpivot(
        "is_fraud", list(TEXT_ATTRIBUTES), "name", "text"
    ).dropna()
    counts = unpivoted.groupBy("name", "text").agg(*label_counts())
    frequent_rows = sorted(counts.filter(F.col("frauds") >= min_frauds).collect())
    conditions = []
    for name in TEXT_ATTRIBUTES:
        attribute_rows = [row for row in frequent_rows if row.name == name]
        high_risk_values = [
            row.text for row in attribute_rows if row.frauds > row.honest
        ]
        for values in filter(
            None, [high_risk_values, *([row.text] for row in attribute_rows)]
        ):
            description = f"{name.replace('_', ' ')} is {' or '.join(values)}"
            conditions.append(
                Condition(
                    name, values, description, f"{name} IN ({_to_sql_literals(values)})"
                )
            )
    return conditions


def _to_sql_literals(values: Sequence[str]) -> str:
    """Format values as Spark SQL string literals, escaping `{` to prevent `${...}` substitution."""
    escapes = str.maketrans({character: f"\\{character}" for character in "\\'{"})
    return ", ".join(f"'{value.translate(escapes)}'" for value in values)
