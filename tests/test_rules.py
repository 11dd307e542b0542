"""Tests for standard and table-driven rules against hand-computed expected results."""

import math

from pyspark.sql import functions as F

from tallywatch.plans.detection.custom_rules import Term, build_rules, evaluate_rules
from tallywatch.rules import Rule, RuleSettings, flagged, build_standard_rules
from tallywatch.sources.inputs import read_transactions
from tests.building import account, make_input_df, transaction
from tests.comparing import get_physical_plan, collect_sorted_rows

CREDIT_PAYMENT = {"account_type": "credit", "transaction_type": "payment"}


def reasons_by_id(spark, rows, rules):
    alerts_df = flagged(make_input_df(spark, "bank_transactions", rows), rules)
    return dict(collect_sorted_rows(alerts_df, "transaction_id", "reason"))


def test_reasons_are_listed_in_rule_order(spark):
    all_rules_row = transaction(
        "t1",
        closing_balance=999.99,
        merchant="Omega LLC",
        location="Newport",
        amount=5000.01,
        is_foreign=True,
        is_high_risk_country=True,
        **CREDIT_PAYMENT,
    )
    assert reasons_by_id(spark, [all_rules_row], build_standard_rules(5000))[
        "t1"
    ].split("; ") == [
        "Closing balance < ₹1000",
        "Blacklisted merchant",
        "Blacklisted location",
        "High transaction amount (>95th percentile)",
        "Foreign + High-risk country",
        "Unusual withdrawal on credit account",
    ]


def test_boundary_values_near_misses_nulls_and_nan_do_not_trigger_rules(spark):
    rows = [
        transaction(
            "on_the_limits", closing_balance=1000.0, amount=3000.0, **CREDIT_PAYMENT
        ),
        transaction("on_the_threshold", amount=5000.0),
        transaction("other_spelling", merchant="omega llc", location="Newport "),
        transaction("one_flag", is_foreign=None, is_high_risk_country=True),
        transaction("nan", amount=math.nan, closing_balance=math.nan, **CREDIT_PAYMENT),
        {},
    ]
    assert reasons_by_id(spark, rows, build_standard_rules(5000)) == {}


def test_settings_change_thresholds_and_reason_text(spark):
    settings = RuleSettings(
        low_balance_limit=4950.5, blacklisted_merchants=[], high_amount_quantile=0.92
    )
    rows = [transaction("t1", merchant="Omega LLC")]
    assert reasons_by_id(spark, rows, build_standard_rules(50, settings)) == {
        "t1": "Closing balance < ₹4950.5; High transaction amount (>92nd percentile)"
    }


def test_custom_rules_combine_with_standard_rules(spark):
    rules = [
        *build_standard_rules(None),
        Rule("round", F.col("amount") % 100 == 0, "Round sum"),
    ]
    rows = [transaction("t1", location="Lakeview"), transaction("t2", amount=1.5)]
    assert reasons_by_id(spark, rows, rules) == {
        "t1": "Blacklisted location; Round sum"
    }


def test_rules_allow_column_pruning_and_predicate_pushdown(spark, sample_dir):
    alerts_df = flagged(
        read_transactions(spark, sample_dir), build_standard_rules(5000)
    ).select("reason")
    plan = get_physical_plan(alerts_df)
    assert "LessThan(closing_balance,1000.0)" in plan
    assert "transaction_id" not in plan and "Exchange" not in plan


def test_invalid_term_is_logged_and_disables_its_rule(spark, caplog):
    df = make_input_df(spark, "bank_transactions", [transaction("t1")])
    terms = [
        Term(1, "draft", "amount", "gt", 1.0, None),
        Term(2, "draft", "channel", "one_of", None, ["web"]),
        Term(3, "small", "amount", "lt", 500.0, None),
    ]
    assert collect_sorted_rows(evaluate_rules(df, build_rules(terms, df))) == [
        ("t1", 1, "small")
    ]
    assert "Term 2 disables rule draft: unknown field" in caplog.text
