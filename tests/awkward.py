"""Small, fully synthetic input tables that cover edge cases.

They contain boundary values for every default threshold, tied timestamps, heavy skew towards one
account, and nulls in any field. Malformed messages and lines are intentional.
"""

import json
import math
from datetime import datetime, timedelta
from functools import cache
from random import Random

from tallywatch.schemas import DENORMALIZED_SCHEMA, RULE_TERMS_SCHEMA
from tests.building import (
    FIRST_ARRIVAL,
    account,
    to_csv_line,
    customer,
    to_export_line,
    make_message,
    transaction,
)

_BOUNDARY_GAPS = [
    timedelta(minutes=minutes) for minutes in (0, 1, 5, 10, 60, 24 * 60, 48 * 60)
]
_LONG_GAPS = [timedelta(days=days) for days in (7, 30, 60)]
_AMOUNTS = [
    0.0,
    -5.0,
    0.125,
    899.99,
    900.0,
    999.99,
    1000.0,
    1000.0,
    3000.0,
    3000.01,
    math.nan,
]
_BALANCES = [0.0, -20.0, 999.99, 1000.0, 1000.0, 4000.0, 1e13, math.nan]
_TYPES = ["purchase", "purchase", "withdrawal", "transfer", "deposit", "payment"]
_MERCHANTS = [
    "Omega LLC",
    "omega llc ",
    "Shop",
    " SHOP",
    "Shop\xa0",
    'A, "B" \\',
    "店",
    "",
    " ",
]
_LOCATIONS = ["Newport", "Testville", "Testville", "Elsewhere", "Syria", " "]
_INVALID_TIMESTAMPS = [
    "",
    "2025-02-30T10:00:00",
    "2025-01-01 10:00:00",
    "2025-01-01T24:00:00",
    "2025-03",
]
_REASONS = ["", "simulated_high_amount", "simulated_high_amount, other, , other"]
_INVALID_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"[]",
    b"{}",
    b"7",
    b'{"a": 1} x',
    b"{'a': 1}",
    b'{"a": "\xff"}',
]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows for every input table."""
    rng = Random(11)
    customers = [_random_customer(rng, f"c{i}") for i in range(30)]
    accounts = [
        account("a0", "c0"),
        *(_random_account(rng, f"a{i}") for i in range(1, 25)),
    ]
    transactions = [
        *_make_account_history(rng, "a0", 900, _BOUNDARY_GAPS[:3] * 8 + _BOUNDARY_GAPS),
        *(
            row
            for i in range(1, 28)
            for row in _make_account_history(
                rng, f"a{i}", 12, _BOUNDARY_GAPS + _LONG_GAPS
            )
        ),
    ]
    return {
        "bank_customers": _simulate_redelivery(rng, customers),
        "bank_accounts": _simulate_redelivery(rng, accounts),
        "bank_transactions": _simulate_redelivery(rng, transactions),
        "topic_messages": _make_messages(rng, transactions),
        "export_lines": _make_export_lines(rng, transactions, accounts, customers),
        "block_lists": _make_block_lists(rng, transactions),
        "rule_terms": _make_rule_terms(),
    }


def _with_random_nulls(rng: Random, row: dict) -> dict:
    """Return a copy of the row with random fields, other than its ID, set to null."""
    return row | {name: None for name in list(row)[1:] if rng.random() < 0.04}


def _simulate_redelivery(rng: Random, rows: list[dict]) -> list[dict]:
    null_id_row = rows[1] | {next(iter(rows[1])): None}
    delivered = [*rows, *rng.choices(rows, k=len(rows) // 5), null_id_row, {}, {}]
    return rng.sample(delivered, len(delivered))


def _random_customer(rng: Random, customer_id: str) -> dict:
    shared_contact_id = rng.randrange(40)
    row = customer(
        customer_id,
        name=rng.choice(
            ["Ann Test", " ann test", "Ann  Test", "Änn Test", " ", "Bo Test"]
        ),
        email=rng.choice(
            [
                f"p{shared_contact_id}@example.com",
                f" P{shared_contact_id}@Example.com",
                "",
            ]
        ),
        phone=rng.choice(
            [f"+999-{rng.randrange(30)}", f"(999) {shared_contact_id}", "withheld"]
        ),
        address=f"{rng.randrange(60)} Test Lane"
        + rng.choice(["\nTestville", ", TESTVILLE"]),
        dob=rng.choice(["1980-02-29", "1980-02-29", "1981-02-29", "1980-2-29"]),
        created_at=rng.choice(
            ["2020-01-01T09:00:00", "2020-03-08T02:30:00.5", "never"]
        ),
    )
    return _with_random_nulls(rng, row)


def _random_account(rng: Random, account_id: str) -> dict:
    row = account(
        account_id,
        f"c{rng.randrange(34)}",
        account_type=rng.choice(["credit", "checking", "Credit", ""]),
        created_at=rng.choice(["2021-01-01T09:00:00", "2025-02-01T00:00:00", "soon"]),
        balance=rng.choice([*_BALANCES, 5000.0, 123456.78]),
    )
    return _with_random_nulls(rng, row)


def _random_transaction(
    rng: Random, transaction_id: str, account_id: str, event_time: datetime
) -> dict:
    typical_amount = round(rng.lognormvariate(6, 2), 2)
    row = transaction(
        transaction_id,
        account_id=account_id,
        account_type=rng.choice(["credit", "credit", "checking"]),
        timestamp=(
            event_time.isoformat()
            if rng.random() < 0.96
            else rng.choice(_INVALID_TIMESTAMPS)
        ),
        amount=rng.choices([rng.choice(_AMOUNTS), typical_amount, 1e13], [60, 40, 1])[
            0
        ],
        transaction_type=rng.choice(_TYPES) if rng.random() < 0.99 else "Deposit",
        merchant=rng.choice([*_MERCHANTS, f"Stall {rng.randrange(50)}"]),
        location=rng.choice(_LOCATIONS),
        is_foreign=rng.random() < 0.3,
        is_high_risk_country=rng.random() < 0.2,
        opening_balance=rng.choice(_BALANCES),
        closing_balance=rng.choice(_BALANCES),
        is_fraud=rng.random() < (0.45 if account_id == "a0" else 0.1),
        fraud_reasons=rng.choice(_REASONS),
    )
    return _with_random_nulls(rng, row)


def _make_account_history(
    rng: Random, account_id: str, count: int, gaps: list[timedelta]
) -> list[dict]:
    event_time, rows = datetime(2025, 2, 20), []
    for _ in range(count):
        event_time += rng.choice(gaps) + timedelta(microseconds=rng.random() < 0.1)
        row = _random_transaction(
            rng, f"t{rng.getrandbits(40):x}", account_id, event_time
        )
        if rows and rng.random() < 0.15:
            row |= {
                name: rows[-1][name]
                for name in ("transaction_type", "merchant", "amount")
            }
        rows.append(row)
    return rows


def _make_messages(rng: Random, transactions: list[dict]) -> list[dict]:
    delays = [timedelta(0)] * 12 + [
        sign * (tolerance + timedelta(microseconds=excess_micros))
        for tolerance in (timedelta(hours=2), timedelta(days=7))
        for sign in (1, -1)
        for excess_micros in (0, 1)
    ]
    arrived_at, messages = FIRST_ARRIVAL, []
    for offset in range(1200):
        arrived_at += timedelta(
            minutes=rng.choices([0, 1, 5, 24 * 60], [30, 12, 3, 1])[0]
        )
        account_id = rng.choice(["a0", "a0", "a0", "a1", "a2", "new1", "new2"])
        event_time = arrived_at - rng.choice(delays)
        topic, record = rng.choices(
            [
                (
                    "transactions_topic",
                    _random_transaction(
                        rng, f"m{offset % 900}", account_id, event_time
                    ),
                ),
                ("transactions_topic", rng.choice(transactions)),
                (
                    "accounts_topic",
                    _random_account(rng, account_id)
                    | {"created_at": event_time.isoformat()},
                ),
                ("customers_topic", _random_customer(rng, f"c{rng.randrange(25, 34)}")),
                ("other_topic", {"beat": [1, {"a": None}]}),
            ],
            [80, 3, 6, 6, 1],
        )[0]
        value = _encode_with_faults(rng, record)
        if messages and rng.random() < 0.15:
            redelivered = rng.choice(messages[-rng.choice([5, 1000]) :])
            topic = redelivered["topic"]
            value = redelivered["value"]
        partition_no = rng.choices([0, 1, 2], [4, 1, 1])[0]
        messages.append(
            make_message(
                offset,
                value,
                topic=topic,
                partition_no=partition_no,
                arrived_at=arrived_at,
            )
        )
    return messages


def _encode_with_faults(rng: Random, record: dict) -> bytes | None:
    if rng.random() < 0.15:
        unexpected_value = rng.choice(
            ["12.5", "NaN", "true", 7, True, [1], {"a": "}"}, None]
        )
        record = record | {rng.choice([*record, "extra", "Amount"]): unexpected_value}
    if rng.random() < 0.1:
        record = dict(rng.sample(list(record.items()), len(record) - 1))
    text = json.dumps(
        record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    faulty_payloads = [text.encode()[:-9], f" {text}\n".encode(), *_INVALID_PAYLOADS]
    return text.encode() if rng.random() < 0.94 else rng.choice(faulty_payloads)


def _make_export_lines(
    rng: Random, transactions: list[dict], accounts: list[dict], customers: list[dict]
) -> list[dict]:
    customers_by_id = {row["customer_id"]: row for row in customers}
    records = []
    for row in rng.sample(transactions, 120):
        account_row = rng.choice(accounts)
        customer_row = customers_by_id.get(account_row["customer_id"], customer("gone"))
        dirty_fields = rng.choice(
            [{}, {}, {"amount": "₹1,250.00"}, {"amount": "1e3"}, {"is_fraud": 1}]
        )
        stale_fields = rng.choice(
            [{}, {"email": "old@example.com"}, {"name": None, "phone": "1"}]
        )
        records.append(
            to_export_line(
                row | dirty_fields, account_row, customer_row | stale_fields
            ).replace(",nan,", ",NaN,")
        )
    malformed_lines = [
        "",
        " ",
        records[0][:40],
        records[1] + ",",
        records[2] + '"open',
        "," * 24,
    ]
    lines = [
        to_csv_line(DENORMALIZED_SCHEMA.names),
        *records,
        *records[:15],
        *malformed_lines,
    ]
    return [
        {"file_name": f"part-{i % 3}.csv", "line_no": i // 3 + 1, "line_text": line}
        for i, line in enumerate(lines)
    ]


def _make_block_lists(rng: Random, transactions: list[dict]) -> list[dict]:
    raw_timestamps = [row["timestamp"] for row in transactions]
    timestamps = [
        datetime.fromisoformat(text)
        for text in raw_timestamps
        if text not in (None, *_INVALID_TIMESTAMPS)
    ]
    return [
        {
            "entry_id": entry_id,
            "list_name": rng.choice(["merchant", "location", "country", "unused"]),
            "entry": rng.choice([*_MERCHANTS, *_LOCATIONS, None]),
            "listed_at": rng.choice([None, rng.choice(timestamps)]),
            "delisted_at": rng.choice([None, rng.choice(timestamps)]),
        }
        for entry_id in range(40)
    ]


def _make_rule_terms() -> list[dict]:
    terms = [
        ("large_abroad", "amount", "gt_percentile", 0.8, None),
        ("large_abroad", "is_foreign", "is_true", None, None),
        ("large_abroad", "is_foreign", "is_true", None, None),
        ("Overdrawn", "closing_balance", "lt", 0.0, None),
        ("over_limit", "amount", "gt", 3000.0, None),
        ("not_poorest", "opening_balance", "gt_percentile", 0.0, None),
        ("watched", "merchant", "one_of", None, ["Shop", None, "Shop", "店"]),
        ("no_names", "merchant", "one_of", None, []),
        ("no_limit", "amount", "lt", math.nan, None),
        ("out_of_range", "amount", "gt_percentile", 95.0, None),
        ("misfit", "merchant", "gt", 1.0, None),
        ("unknown_field", "channel", "is_true", None, None),
        ("unknown_comparison", "amount", None, 1.0, None),
    ]
    return [
        dict(zip(RULE_TERMS_SCHEMA.names, (i, *term))) for i, term in enumerate(terms)
    ]
