"""Tests for publishing data to downstream consumers and re-ingesting exported files."""

import csv
import hmac
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallywatch.plain_sql import expand_includes
from tallywatch.plans.exchange.export_files import (
    load_export_csv,
    refresh_export_owners,
)
from tallywatch.plans.exchange.pseudonyms import (
    IDENTIFYING_COLUMNS,
    pseudonymize_export,
)
from tallywatch.plans.exchange.publishing import publish_topic_records
from tallywatch.schemas import DENORMALIZED_SCHEMA, ENTITIES, MESSAGES_SCHEMA
from tallywatch.session import session_settings
from tallywatch.sources.inputs import read_customers
from tallywatch.sources.tables import Table, read_table
from tallywatch.sources.topics import StreamSettings, Topics, from_kafka, kafka_options
from tallywatch.streaming.end_to_end import flag_topics_end_to_end
from tests.awkward import awkward_tables
from tests.building import (
    account,
    to_csv_line,
    customer,
    to_export_line,
    make_df,
    transaction,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


def read_csv_files(path):
    """Return the rows of each CSV file under a directory, parsed with Python's csv module."""
    rows_per_file = []
    for csv_path in path.rglob("*.csv"):
        with csv_path.open(encoding="utf-8", newline="") as file:
            rows_per_file.append(list(csv.reader(file)))
    return rows_per_file


def read_csv_records(path):
    return sorted(record for rows in read_csv_files(path) for record in rows[1:])


def test_published_messages_match_source_rows(spark, awkward_dir):
    published_rows = publish_topic_records(spark, awkward_dir).collect()
    for entity in ENTITIES:
        source_rows = [
            row for row in awkward_tables()[entity.table] if row.get(entity.id_column)
        ]
        expected = [
            (r[entity.id_column], r[entity.message_key], *r.values())
            for r in source_rows
        ]
        actual = [
            (row.record_id, row.message_key, *json.loads(row.value).values())
            for row in published_rows
            if row.topic == Topics().of(entity)
        ]
        assert_same_rows(actual, expected)


def test_published_messages_can_be_streamed_to_alerts(spark, tmp_path):
    topics_dir = tmp_path / "topics"
    output_dir = tmp_path / "output"
    dimensions = {"bank_customers": [customer("c1")], "bank_accounts": [account("a1")]}
    facts = {
        "bank_transactions": [
            transaction("t1", merchant="Omega LLC"),
            transaction("t2"),
        ]
    }

    publish_topic_records(spark, write_tables(tmp_path / "first", **facts), topics_dir)
    assert (
        collect_sorted_rows(flag_topics_end_to_end(spark, topics_dir, output_dir)) == []
    )
    second_batch_df = publish_topic_records(
        spark, write_tables(tmp_path / "second", **dimensions), topics_dir
    )
    assert collect_sorted_rows(second_batch_df, "record_id") == [("a1",), ("c1",)]
    alerts_df = flag_topics_end_to_end(spark, topics_dir, output_dir)
    assert collect_sorted_rows(alerts_df, "transaction_id", "reason") == [
        ("t1", "Blacklisted merchant")
    ]


def test_kafka_options_set_topics_and_starting_position():
    settings = StreamSettings(
        "host:9092", batch_limit=10, options={"minPartitions": "64"}
    )
    assert kafka_options(settings, ["a", "b"]) == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
        "minPartitions": "64",
    }
    options = kafka_options(
        StreamSettings("host:9092", start="1970-01-01T00:00:02"), ["a"]
    )
    assert options["startingTimestamp"] == "2000" and "startingOffsets" not in options


@pytest.mark.usefixtures("far_time_zone")
def test_kafka_records_convert_to_messages_with_utc_arrival_time(spark):
    schema = "topic string, partition int, offset long, value binary"
    kafka_df = make_df(spark, schema, [("a", 1, 2, b"{}")])
    messages_df = from_kafka(
        kafka_df.withColumn("timestamp", F.timestamp_seconds(F.lit(60)))
    )
    assert messages_df.schema.simpleString() == MESSAGES_SCHEMA.simpleString()
    assert collect_sorted_rows(messages_df) == [
        ("a", 1, 2, datetime(1970, 1, 1, 0, 1), b"{}")
    ]


def test_csv_load_deduplicates_records_and_quarantines_malformed_lines(spark, tmp_path):
    line = to_export_line(
        transaction("t1", merchant='A, "B" \\'), account("a1"), customer("c1")
    )
    # These lines are deliberately malformed.
    malformed_lines = ["", line[:30], line + ",more", line + '"open', '"",' * 30_000]
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        "\r\n".join([to_csv_line(DENORMALIZED_SCHEMA.names), line])
    )
    (export_dir / "b.csv").write_text("\n".join([line] * 50 + malformed_lines))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        loaded_df = load_export_csv(spark, {"export_files": export_dir}, tmp_path)
    assert collect_sorted_rows(loaded_df, "merchant", "copies") == [('A, "B" \\', 51)]
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "export_quarantine"), "line_no", "reason"
    ) == [
        (51, "blank"),
        (52, "wrong_field_count"),
        (53, "wrong_field_count"),
        (54, "open_quote"),
        (55, "wrong_field_count"),
    ]


def test_export_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    assert refresh_export_owners(spark, awkward_dir, tmp_path / "once").count()
    first_run_path = tmp_path / "once" / "refreshed_export"
    inputs = {
        "export_files": first_run_path,
        "bank_customers": read_customers(spark, awkward_dir),
    }
    assert (
        collect_sorted_rows(refresh_export_owners(spark, inputs, tmp_path / "twice"))
        == []
    )
    second_run_df = read_table(spark, tmp_path / "twice" / "refreshed_export")
    assert_same_rows(
        collect_sorted_rows(second_run_df),
        collect_sorted_rows(read_table(spark, first_run_path)),
    )


def test_tokens_are_hmac_digests_and_keys_are_not_leaked(spark, awkward_dir, tmp_path):
    # Dummy secret used only in this test.
    secret = b"made up"
    keys = {
        name: hmac.digest(secret, name.encode(), "sha256")
        for name in IDENTIFYING_COLUMNS
    }

    def get_expected_value(name, value):
        is_tokenized = name in keys and value is not None
        return (
            hmac.digest(keys[name], value.encode(), "sha256").hex()
            if is_tokenized
            else value
        )

    sql = expand_includes(
        "SELECT * REPLACE (year(${parse_date:dob}) AS dob) FROM ${export_records}"
    )
    columns, records = run_sql(sql, awkward_dir)
    export_df = pseudonymize_export(
        spark, awkward_dir, tmp_path, secret=secret.decode()
    )
    assert_same_rows(
        collect_sorted_rows(export_df),
        [tuple(map(get_expected_value, columns, record)) for record in records],
    )
    assert read_csv_files(tmp_path)[0][0] == export_df.columns and not {
        "dob",
        *keys,
    } & set(export_df.columns)
    inner_key = bytes(byte ^ 0x36 for byte in keys["account_id"])
    assert inner_key.hex()[:16] not in get_physical_plan(export_df).lower()
    with pytest.raises(ValueError, match="secret"):
        pseudonymize_export(spark, awkward_dir)
