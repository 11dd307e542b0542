"""Fraud rules defined as column expressions, so batch and streaming jobs share one definition."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import any_of, holds
from tallywatch.functions.numbers import exceeds

# Standard rule names, in the order they appear in alerts.
RULE_NAMES = (
    "low_balance",
    "blacklisted_merchant",
    "blacklisted_location",
    "high_amount",
    "high_risk_foreign",
    "credit_withdrawal",
)
FLAG_COLUMNS = tuple(f"flag_{name}" for name in RULE_NAMES)

# Default block lists and high-risk countries.
BLACKLISTED_MERCHANTS = ("Vision Corp", "Pinnacle Ltd", "Omega LLC")
BLACKLISTED_LOCATIONS = ("Lakeview", "Springfield", "Newport")
HIGH_RISK_COUNTRIES = ("North Korea", "Syria", "Iran")

# Default thresholds.
LOW_BALANCE_LIMIT = 1000
HIGH_AMOUNT_QUANTILE = 0.95
CREDIT_WITHDRAWAL_LIMIT = 3000


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds and block lists for the standard rules. All comparisons are strict."""

    low_balance_limit: float = LOW_BALANCE_LIMIT
    blacklisted_merchants: Sequence[str] = BLACKLISTED_MERCHANTS
    blacklisted_locations: Sequence[str] = BLACKLISTED_LOCATIONS
    high_amount_quantile: float = HIGH_AMOUNT_QUANTILE
    credit_withdrawal_limit: float = CREDIT_WITHDRAWAL_LIMIT


@dataclass(frozen=True, eq=False)
class Rule:
    """A named condition and its alert reason. The rule does not fire if the condition is null."""

    name: str
    condition: Column
    reason: str

    @property
    def flag(self) -> Column:
        return holds(self.condition).alias(f"flag_{self.name}")


def is_credit_withdrawal(account_type_col: str = "account_type") -> Column:
    """Return whether the transaction is a withdrawal or payment on a credit account."""
    return (F.col(account_type_col) == "credit") & F.col("transaction_type").isin(
        "withdrawal", "payment"
    )


def build_standard_rules(
    high_amount_threshold: float | None,
    settings: RuleSettings = RuleSettings(),
    account_type_col: str = "account_type",
) -> list[Rule]:
    """Build the six standard rules, given the amount at the high-amount quantile."""
    percentile = _ordinal(settings.high_amount_quantile * 100)
    return [
        Rule(
            "low_balance",
            F.col("closing_balance") < settings.low_balance_limit,
            f"Closing balance < ₹{settings.low_balance_limit:.15g}",
        ),
        Rule(
            "blacklisted_merchant",
            F.col("merchant").isin(list(settings.blacklisted_merchants)),
            "Blacklisted merchant",
        ),
        Rule(
            "blacklisted_location",
            F.col("location").isin(list(settings.blacklisted_locations)),
            "Blacklisted location",
        ),
        Rule(
            "high_amount",
            exceeds("amount", high_amount_threshold),
            f"High transaction amount (>{percentile} percentile)",
        ),
        Rule(
            "high_risk_foreign",
            F.col("is_foreign") & F.col("is_high_risk_country"),
            "Foreign + High-risk country",
        ),
        Rule(
            "credit_withdrawal",
            is_credit_withdrawal(account_type_col)
            & exceeds("amount", settings.credit_withdrawal_limit),
            "Unusual withdrawal on credit account",
        ),
    ]


def any_rule_fires(rules: Sequence[Rule]) -> Column:
    """Return whether at least one rule fires. Supports predicate pushdown when used as a filter."""
    return any_of(rule.condition for rule in rules)


def reasons(rules: Sequence[Rule]) -> Column:
    """Concatenate the reasons of the rules that fire, in rule order, separated by "; "."""
    return F.concat_ws("; ", *[F.when(rule.condition, rule.reason) for rule in rules])


def flagged(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to rows that fire at least one rule and add a `reason` column."""
    return df.filter(any_rule_fires(rules)).withColumn("reason", reasons(rules))


def fired_rule_names() -> Column:
    """Return the names of the standard rules whose flag is set, in rule order, joined by "+"."""
    names = [F.when(F.col(flag), name) for flag, name in zip(FLAG_COLUMNS, RULE_NAMES)]
    return F.concat_ws("+", *names)


def _ordinal(number: float) -> str:
    text = f"{number:.12g}"
    if text.endswith(("11", "12", "13")):
        return f"{text}th"
    return text + {"1": "st", "2": "nd", "3": "rd"}.get(text[-1], "th")
