"""Tests for alerts, audits, evaluations and reports on small inputs with hand-computed results."""

import math
from datetime import date, datetime, timedelta
from hashlib import md5

import pytest

from tallywatch.catalog import get_all_jobs
from tallywatch.schemas import INPUT_SCHEMAS
from tests.building import account, customer, make_input_df, make_message, transaction
from tests.comparing import assert_same_rows, collect_sorted_rows

START = datetime(2025, 1, 1)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def at(name, after=timedelta(), amount=100.0, kind="purchase", **overrides):
    """Build a transaction at `START + after`, using the first letter of `name` as the account ID."""
    fields = {"account_id": name[0], "amount": amount, "transaction_type": kind}
    return transaction(
        name, timestamp=(START + after).isoformat(), **fields | overrides
    )


@pytest.fixture
def run(spark):
    def run_job(name, transactions, **other_tables):
        tables = {"bank_transactions": transactions, **other_tables}
        inputs = {
            table: make_input_df(spark, table, tables.get(table, []))
            for table in INPUT_SCHEMAS
        }
        return collect_sorted_rows(get_all_jobs()[name](spark, inputs))

    return run_job


def test_velocity_alert_includes_fifth_transaction_at_exactly_ten_minutes(run):
    initial_rows = [
        at(f"{account_id}{n}", n * MINUTE, 0.1) for account_id in "ab" for n in range(4)
    ]
    rows = [
        *initial_rows,
        initial_rows[-1],
        at("a4", 10 * MINUTE, 0.2),
        at("b4", 10 * MINUTE + TICK),
    ]
    assert run("velocity_alerts", rows) == [("a4", "a", START + 10 * MINUTE, 5, 0.6)]


def test_account_draining_alert_triggers_at_exactly_ninety_percent(run):
    amounts = {"a1": 4500.0, "b1": 4499.99, "c1": 6000.0, "d1": math.nan}
    rows = [
        at(txn_id, amount=amount, kind="withdrawal")
        for txn_id, amount in amounts.items()
    ]
    assert run("account_draining_alerts", [*rows, at("e1", amount=5000.0)]) == [
        ("a1", "a", 0.9, 500.0),
        ("c1", "c", 1.2, -1000.0),
    ]


def test_account_is_dormant_after_exactly_sixty_days(run):
    reactivated = [at("a1"), at("a2", 60 * DAY, 400.0), at("a3", 62 * DAY, 600.0)]
    not_dormant = [at("b1"), at("b2", 60 * DAY - TICK, 5000.0)]
    outside_window = [
        at("c1"),
        at("c2", 60 * DAY, 400.0),
        at("c3", 62 * DAY + TICK, 600.0),
    ]
    actual = run("dormant_account_alerts", reactivated + not_dormant + outside_window)
    assert actual == [("a2", "a", START + 60 * DAY, 60, 1000.0)]


def test_pass_through_alert_includes_outflow_at_exactly_one_day(run):
    outflows = [("a2", DAY, 900.0), ("b2", DAY + TICK, 900.0), ("c2", HOUR, 899.99)]
    outflows += [("d2", HOUR, 1000.01), ("e2", HOUR, 5.0), ("e3", 2 * HOUR, 950.0)]
    rows = [
        at(f"{account_id}1", amount=1000.0, kind="deposit") for account_id in "abcde"
    ]
    rows += [at(*outflow, kind="transfer") for outflow in outflows]
    assert run("pass_through_alerts", rows) == [
        ("a1", "a", "a2", 1000.0, 900.0, 86400.0)
    ]


def test_location_hop_alert_triggers_at_exactly_one_hour(run):
    foreign_fields = {"is_foreign": True, "location": "Elsewhere"}
    rows = [
        at("a1"),
        at("a2", HOUR, **foreign_fields),
        at("b1"),
        at("b2", HOUR + TICK, **foreign_fields),
    ]
    assert run("location_hop_alerts", rows) == [
        ("a2", "a", "a1", "Testville", "Elsewhere", 3600.0)
    ]


def test_double_charge_alert_triggers_at_exactly_five_minutes_and_ignores_redelivery(
    run,
):
    repeat_charge = at("a2", 5 * MINUTE, merchant=" CORNER SHOP")
    rows = [at("a1"), repeat_charge, at("b1"), at("b1"), at("b2", 5 * MINUTE + TICK)]
    assert run("double_charge_alerts", rows) == [("a2", "a", "a1", 100.0, 300.0)]


def test_split_withdrawal_total_across_customer_accounts_must_exceed_limit(run):
    amounts = {
        "a1": 1000.0,
        "a2": 1000.0,
        "b1": 1000.01,
        "c1": 1000.0,
        "c2": 1000.0,
        "c3": 1000.0,
    }
    rows = [
        at(txn_id, HOUR, amounts[txn_id], "withdrawal", account_type="credit")
        for txn_id in amounts
    ]
    accounts = [account("a", "one"), account("b", "one"), account("c", "other")]
    actual = run("split_withdrawal_alerts", rows, bank_accounts=accounts)
    assert actual == [("one", date(2025, 1, 1), 3, 2, 3000.01)]


def test_amount_deviation_alert_requires_z_score_above_three(run):
    # These amounts have a mean of 100 and a standard deviation of 2.
    history = [97.0, 97.0, 103.0, 103.0, *[100.0] * 6]
    rows = [
        at(f"{account_id}{n}", n * HOUR, amount)
        for account_id in "ab"
        for n, amount in enumerate(history)
    ]
    actual = run(
        "amount_deviation_alerts", [*rows, at("ax", DAY, 107.0), at("bx", DAY, 106.0)]
    )
    assert_same_rows(actual, [("ax", "a", 10, 100.0, 3.5)])


def test_rare_type_alert_triggers_below_two_percent(run):
    def make_rows_with_outlier(account_id, purchase_count):
        purchases = [
            at(f"{account_id}{n}", account_type=account_id)
            for n in range(purchase_count)
        ]
        return [*purchases, at(f"{account_id}x", kind="odd", account_type=account_id)]

    actual = run(
        "rare_type_alerts",
        make_rows_with_outlier("a", 50) + make_rows_with_outlier("b", 49),
    )
    assert actual == [("ax", "a", "odd", 1, 1 / 51)]


def test_each_anomaly_type_modifies_expected_fields(run):
    def hash_to_uniform(salt, txn_id):
        return int(md5(f"42:{salt}:{txn_id}".encode()).hexdigest()[:8], 16) / 2**32

    def inject_anomaly(row):
        value = hash_to_uniform("val", row["transaction_id"])
        is_credit = row["account_type"] == "credit"
        overrides = {
            "high_amount": {"amount": round(50_000 + 50_000 * value, 2)},
            "high_risk_country": {
                "is_foreign": True,
                "is_high_risk_country": True,
                "location": ["North Korea", "Syria", "Iran"][int(3 * value)],
            },
            "account_draining": {
                "transaction_type": "withdrawal",
                "amount": round(4500 + 500 * value, 2),
            },
            "unusual_type": {
                "transaction_type": (
                    "ATM Withdrawal" if is_credit else "Unusual Transaction"
                )
            },
            "blacklisted_merchant": {
                "merchant": ["Vision Corp", "Pinnacle Ltd", "Omega LLC"][int(3 * value)]
            },
        }
        anomaly_type = list(overrides)[
            int(5 * hash_to_uniform("kind", row["transaction_id"]))
        ]
        return (
            row
            | overrides[anomaly_type]
            | {"is_fraud": True, "fraud_reasons": f"simulated_{anomaly_type}"}
        )

    rows = [
        transaction(f"t{n}", account_type=["credit", "savings"][n % 2])
        for n in range(1019)
    ]
    rows.sort(key=lambda row: hash_to_uniform("pick", row["transaction_id"]))
    expected = [*map(inject_anomaly, rows[:50]), *rows[50:]]
    assert len({row["fraud_reasons"] for row in expected[:50]}) == 5
    actual = run("inject_anomalies", [*rows, transaction("known fraud", is_fraud=True)])
    assert_same_rows(actual, [tuple(row.values()) for row in expected])


# Four transactions that trigger alerts on one account (the last more than a day after the others)
# and two that trigger none.
ALERT_TRANSACTIONS = [
    at("a1", merchant="Omega LLC", is_fraud=True),
    at("a2", DAY, closing_balance=999.99),
    at("a3", DAY + HOUR, closing_balance=500.0, is_fraud=None),
    at("a4", DAY + 2 * HOUR, closing_balance=1000.0, is_fraud=True),
    at("a5", 2 * DAY + HOUR + TICK, merchant="Omega LLC"),
    at("b1"),
]


def test_rule_quality_is_evaluated_on_labelled_rows(run):
    metrics_by_rule = {
        rule: tuple(metrics)
        for rule, *metrics in run("rule_quality", ALERT_TRANSACTIONS)
    }
    assert metrics_by_rule["blacklisted_merchant"] == (1, 1, 1, 2, 0.5, 0.5)
    assert metrics_by_rule["low_balance"] == (0, 1, 2, 2, 0.0, 0.0)
    assert metrics_by_rule["high_amount"] == (0, 0, 2, 3, None, 0.0)
    assert metrics_by_rule["any"] == (1, 2, 1, 1, 1 / 3, 0.5)


def test_new_alert_case_starts_when_gap_exceeds_one_day(run):
    last_alert_at = START + 2 * DAY + HOUR + TICK
    assert run("alert_cases", ALERT_TRANSACTIONS) == [
        (
            "a1",
            "a",
            START,
            START + DAY + HOUR,
            3,
            300.0,
            "low_balance+blacklisted_merchant",
        ),
        ("a5", "a", last_alert_at, last_alert_at, 1, 100.0, "blacklisted_merchant"),
    ]


def test_low_balance_episode_ends_when_balance_recovers_to_threshold(run):
    episode = ("a2", "a", START + DAY, 2, 500.0, START + DAY + 2 * HOUR)
    assert run("low_balance_episodes", ALERT_TRANSACTIONS) == [episode]


def test_alerts_are_aggregated_by_day_and_by_customer(run):
    rollup = [
        row
        for row in run("daily_alert_rollup", ALERT_TRANSACTIONS)
        if row[0] in ("day", "total")
    ]
    assert rollup == [
        ("day", date(2025, 1, 1), None, 2, 1, 1, 100.0),
        ("day", date(2025, 1, 2), None, 3, 2, 1, 200.0),
        ("day", date(2025, 1, 3), None, 1, 1, 1, 100.0),
        ("total", None, None, 6, 4, 1, 400.0),
    ]
    tables = {"bank_customers": [customer("c1"), customer("c2")]}
    tables["bank_accounts"] = [account("a"), account("a"), account("b")]
    assert run("customer_risk_summary", ALERT_TRANSACTIONS, **tables) == [
        ("c1", 2, 6, 4, 400.0, START + 2 * DAY + HOUR + TICK),
        ("c2", 0, 0, 0, 0.0, None),
    ]


def test_run_summary_counts_rows_and_join_audit_reports_first_failure_reason(run):
    rows = [at("a1", is_fraud=True)] * 2 + [at("b1"), at("c1"), at("d1"), {}]
    rows.append(at("e1", account_id=None))
    accounts = [account("a"), account("b", None), account("c", "gone")]
    tables = {"bank_accounts": accounts, "bank_customers": [customer("c1")]}
    assert run("run_summary", rows, **tables) == [
        ("bank_accounts", 3, 0, 3, 0, None),
        ("bank_customers", 1, 0, 1, 0, None),
        ("bank_transactions", 7, 1, 5, 1, 2),
    ]
    assert run("join_loss_audit", rows, **tables) == [
        ("b1", "no_customer_id", "b", None, 100.0),
        ("c1", "unknown_customer", "c", "gone", 100.0),
        ("d1", "unknown_account", "d", None, 100.0),
        ("e1", "no_account_id", None, None, 100.0),
    ]


def test_offset_gaps_and_duplicates_are_counted_per_partition(run):
    first_partition = [
        make_message(1, b"x"),
        make_message(2, b"y"),
        make_message(4, None),
        make_message(8, None),
    ]
    messages = [*first_partition, make_message(0, b"y", partition_no=1)]
    assert run("topic_delivery_audit", [], topic_messages=messages) == [
        ("transactions_topic", 0, 4, 1, 8, 2, 4, 3, 1),
        ("transactions_topic", 1, 1, 0, 0, 0, 0, 0, 0),
    ]
