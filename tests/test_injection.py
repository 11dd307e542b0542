"""Tests for rule recall on labelled transactions with recomputed balances."""

from tallywatch.plans.evaluation.injection import compute_recall_by_anomaly
from tallywatch.rules import RULE_NAMES
from tests.building import account, make_input_df, transaction
from tests.comparing import assert_same_rows, collect_sorted_rows

NULL_FIELDS = dict.fromkeys(["account_type", "merchant", "location", "is_foreign"])

# Field overrides per transaction, keyed by the single rule it triggers or why it triggers none.
CASES = {
    "low_balance": NULL_FIELDS | {"account_id": "nearly_empty"},
    "blacklisted_merchant": NULL_FIELDS | {"merchant": "Omega LLC"},
    "blacklisted_location": NULL_FIELDS | {"location": "Newport"},
    "high_amount": NULL_FIELDS | {"amount": 50_000.0},
    "high_risk_foreign": {"is_foreign": True, "is_high_risk_country": True},
    "credit_withdrawal": {
        "account_type": "credit",
        "transaction_type": "payment",
        "amount": 4e3,
    },
    "only_reported_low": {"closing_balance": 0.0},
    "all_unknown": NULL_FIELDS,
}


def test_recall_covers_all_rules_with_single_stored_flag(spark):
    rows = [
        transaction(name, fraud_reasons=name, **overrides)
        for name, overrides in CASES.items()
    ]
    null_key_rows = [transaction(None), transaction("t1", account_id=None)]
    accounts = [account("a1", balance=1e6), account("nearly_empty", balance=1050.0)]
    recall_df = compute_recall_by_anomaly(
        make_input_df(spark, "bank_transactions", (rows + null_key_rows) * 2),
        make_input_df(spark, "bank_accounts", accounts * 2),
    )
    expected = [
        (name, 1, int(name in RULE_NAMES), float(name in RULE_NAMES)) for name in CASES
    ]
    assert_same_rows(collect_sorted_rows(recall_df), expected)
    materialized_df = spark.read.parquet(*recall_df.inputFiles())
    assert materialized_df.columns == ["fraud_reasons", "amount", "is_flagged"]
