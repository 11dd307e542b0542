"""Tests for JSON message encoding and decoding. The malformed payloads are intentional."""

import json
import math
from random import Random

from tallywatch.functions.json_records import encode_record
from tallywatch.schemas import ARRIVAL_ORDER, TRANSACTION
from tallywatch.sources.topics import Topics, parse_entity_records
from tests.building import make_input_df, make_message, transaction
from tests.comparing import assert_same_rows

UNPARSEABLE_PAYLOADS = [
    b"upstream timed out",
    b"null",
    b'[{"transaction_id": "t"}]',
    b'{"transaction_id": "t"',
    b'{"transaction_id": "t}',
    b'{"transaction_id": "t",}',
    b'{"transaction_id": "t", "extra": {"a": 1}',
    b'{"transaction_id": "t"} and more',
    b'{"transaction_id": "t"}{"amount": 1}',
    b'{"transaction_id": "t"}}',
    b"{'transaction_id': 't'}",
    b'{"transaction_id": "t", "amount": 01}',
    b'{"transaction_id": "t\xff"}',
    b'{"transaction_id":"1","_end_of_message":true} junk',
    b'{"transaction_id": "t", "amount":+INF}',
    b'{"transaction_id": "t", "amount": +Infinity}',
    b'{"transaction_id": "t", "extra": [-INF]}',
]


def make_messages_df(spark, payloads):
    rows = [make_message(offset, payload) for offset, payload in enumerate(payloads)]
    return make_input_df(spark, "topic_messages", rows)


def decoded(spark, payloads, *fields):
    parsed_df = parse_entity_records(
        make_messages_df(spark, payloads), TRANSACTION, Topics(), *fields
    )
    return [
        tuple(row)
        for row in parsed_df.orderBy("msg_offset").drop(*ARRIVAL_ORDER).collect()
    ]


def test_unparseable_payloads_decode_to_nulls(spark):
    assert set(decoded(spark, [None, b"", *UNPARSEABLE_PAYLOADS])) == {
        (None,) * len(TRANSACTION.schema)
    }


def test_type_mismatch_nulls_only_affected_fields(spark):
    amounts = ["12.5", "NaN", "Infinity", "", True, [1], {"a": 1}]
    payloads = [
        {"amount": amount, "transaction_id": "t", "is_fraud": "true"}
        for amount in amounts
    ]
    records = decoded(spark, payloads, "transaction_id", "amount", "is_fraud")
    assert set(records) == {("t", None, None)}


def test_string_field_decodes_other_types_as_json_text(spark):
    payloads = [{"merchant": value} for value in (7, True, [1, "a"], None)] + [
        {"Merchant": "x"}
    ]
    assert decoded(spark, payloads, "merchant") == [
        ("7",),
        ("true",),
        ('[1,"a"]',),
        (None,),
        (None,),
    ]


def test_string_field_preserves_numeric_literals_verbatim(spark):
    tokens = [
        "12345678.9",
        "1.50",
        "NaN",
        "-Infinity",
        "1e3",
        "1E400",
        "-0",
        '{"a":[1.50,"2 N"]}',
    ]
    payloads = [
        f'{{"location": "\\"1.0", "merchant": {token}, "amount": 2.50}}'
        for token in tokens
    ]
    actual = decoded(
        spark,
        [payload.encode() for payload in payloads],
        "merchant",
        "location",
        "amount",
    )
    assert actual == [(token, '"1.0', 2.5) for token in tokens]


def test_unquoted_nan_decodes_as_number_regardless_of_whitespace(spark):
    payload = b' {\n"merchant": "\\"amount\\": \\"NaN\\"", "amount" :NaN }\n'
    assert math.isnan(decoded(spark, [payload], "amount")[0][0])


def test_infinity_decodes_as_number_only_when_unquoted(spark):
    payload = b'{"amount": "Infinity", "opening_balance": -Infinity, "closing_balance": 1E400}'
    actual = decoded(spark, [payload], "amount", "opening_balance", "closing_balance")
    assert actual == [(None, -math.inf, math.inf)]


def test_records_round_trip_through_json(spark):
    records = [
        transaction("t1", merchant='a "b" \\ \n 商店 ,"amount":"NaN"', amount=math.nan),
        transaction(
            "t2",
            merchant="NaN",
            location=None,
            amount=-math.inf,
            closing_balance=1e-320,
        ),
    ]
    df = make_input_df(spark, "bank_transactions", records)
    payloads = [
        payload for (payload,) in df.select(encode_record(TRANSACTION.schema)).collect()
    ]
    expected = [tuple(record.values()) for record in records]
    assert [list(json.loads(payload)) for payload in payloads] == [
        TRANSACTION.schema.names
    ] * 2
    assert_same_rows(
        [tuple(json.loads(payload).values()) for payload in payloads], expected
    )
    assert_same_rows(
        decoded(spark, [payload.encode() for payload in payloads]), expected
    )


def test_decoding_fuzzed_payloads_matches_strict_parser(spark):
    rng = Random(8)
    original = (
        '{"merchant": "a\\"}", "amount": NaN, "x": {"y": [1, {}]}, "is_fraud": true}'
    )
    payloads = []
    for _ in range(4000):
        start = rng.randrange(len(original) + 1)
        patch = "".join(rng.choices('{}[]",:\\ \n1', k=rng.randrange(3)))
        payloads.append(
            original[:start] + patch + original[start + rng.choice([0, 1, 3, 20]) :]
        )

    def parse_with_stdlib(payload):
        try:
            record = json.loads(payload, parse_int=float)
        except ValueError:
            record = None
        fields = record if isinstance(record, dict) else {}
        amount = fields.get("amount")
        label = fields.get("is_fraud")
        return amount if type(amount) is float else None, (
            label if type(label) is bool else None
        )

    actual = decoded(
        spark, [payload.encode() for payload in payloads], "amount", "is_fraud"
    )
    assert [
        payload
        for payload, row in zip(payloads, actual)
        if repr(row) != repr(parse_with_stdlib(payload))
    ] == []
