"""Tests for per-key running aggregates, checked against a brute-force reference."""

from datetime import datetime, timedelta
from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from tallywatch.functions.times import MICROSECOND
from tallywatch.operators.timeline import Max, NearestNonNull, Timeline, Sum
from tallywatch.plans.models.features import build_history_features
from tallywatch.plans.transactions import build_account_timeline
from tallywatch.session import session_settings
from tests.building import account, make_df, make_input_df, transaction
from tests.comparing import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
)

SCHEMA = "key string, time timestamp_ntz, id int, value long"
MINUTE = timedelta(minutes=1)

# The events span the hour skipped by daylight saving time in the session time zone.
START = datetime(2025, 3, 9, 1, 30)


class Event(NamedTuple):
    key: str | None
    time: datetime
    id: int
    value: int | None


def make_events(count):
    rng = Random(5)
    return [
        Event(
            rng.choices(["busy", None, f"quiet{event_id % 20}"], [5, 3, 1])[0],
            START + rng.randrange(150) * MINUTE,
            event_id,
            rng.choice([None, None, rng.randrange(-50, 100)]),
        )
        for event_id in range(count)
    ]


EVENTS = make_events(1000)
DUPLICATE_CASES = {"few_copies": EVENTS[:150], "one_row_floods": EVENTS[:1] * 600}


def get_window_values(event, predicate):
    """Return non-null values of same-key events matching the predicate, ordered by time and ID."""
    window_events = [
        other for other in EVENTS if other.key == event.key and predicate(other)
    ]
    return [
        other.value
        for other in sorted(window_events, key=position)
        if other.value is not None
    ]


def position(event):
    return event.time, event.id


@pytest.fixture(params=["whole_keys", *DUPLICATE_CASES])
def line(request, spark, far_time_zone):
    """Return an events DataFrame containing duplicates, along with its timeline."""
    if request.param in DUPLICATE_CASES:
        request.getfixturevalue("as_if_large")
    df = make_df(
        spark, SCHEMA, EVENTS + DUPLICATE_CASES.get(request.param, EVENTS[:150])
    )
    timeline = Timeline.of(df, ["key"], ["time", "id"])
    assert (timeline.cuts is not None) == (request.param in DUPLICATE_CASES)
    return df, timeline


def test_aggregates_over_preceding_rows(line):
    df, timeline = line

    def build_expected_row(event):
        preceding = get_window_values(
            event, lambda other: position(other) < position(event)
        )
        return (
            *event,
            sum(preceding),
            preceding[-1] if preceding else None,
            max(preceding, default=None),
        )

    aggregates = {
        "total": Sum("value"),
        "last": NearestNonNull("value"),
        "top": Max("value"),
    }
    result_df = timeline.before(df, distinct=True, **aggregates)
    assert_same_rows(collect_sorted_rows(result_df), map(build_expected_row, EVENTS))


def test_aggregates_over_following_rows(line):
    df, timeline = line

    def build_expected_row(event):
        following = get_window_values(
            event, lambda other: position(other) > position(event)
        )
        return (*event, sum(following), following[0] if following else None)

    result_df = timeline.after(
        df, distinct=True, total=Sum("value"), next=NearestNonNull("value")
    )
    assert_same_rows(collect_sorted_rows(result_df), map(build_expected_row, EVENTS))


def test_aggregates_up_to_time_offset(line):
    df, timeline = line
    offsets = {
        "long_ago": -70 * MINUTE,
        "just": -MICROSECOND,
        "now": 0 * MINUTE,
        "soon": MINUTE,
    }

    def sum_until(event, offset):
        return sum(
            get_window_values(event, lambda other: other.time <= event.time + offset)
        )

    aggregates = {name: Sum("value", until=offset) for name, offset in offsets.items()}
    expected = [
        (*e, *(sum_until(e, offset) for offset in offsets.values())) for e in EVENTS
    ]
    assert_same_rows(
        collect_sorted_rows(timeline.before(df, distinct=True, **aggregates)), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_single_key_is_distributed_across_tasks(spark):
    df = make_df(
        spark, SCHEMA, [event._replace(key="busy") for event in make_events(5000)]
    )
    totals_df = Timeline.of(df, ["key"], ["time", "id"]).before(df, total=Sum("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert largest_task_share(totals_df) < 0.3


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_can_be_split_across_thousands_of_tasks(spark):
    df = spark.range(600_000).withColumn("key", F.col("id") < 0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 4000}):
        timeline = Timeline.of(df, ["key"], ["id"])
    assert max(timeline.cuts.per_hash.values()) > 9000
    assert (
        timeline.before(df, earlier=Sum(F.lit(1))).filter("earlier = id").count()
        == 600_000
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_account_features_use_one_sampling_pass_and_one_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    transactions_df = make_input_df(
        spark, "bank_transactions", [transaction(f"t{n}") for n in range(1000)]
    )
    accounts_df = make_input_df(spark, "bank_accounts", [account("a1")])
    assert build_account_timeline(transactions_df).cuts
    features_df = build_history_features(
        transactions_df.mapInArrow(count_rows, transactions_df.schema), accounts_df
    )
    assert len(collect_sorted_rows(features_df)) == 1000 and rows_read.value == 2000


def test_flags_new_merchants_without_materialization_or_self_join(spark):
    early = "2025-01-01T00:00:00"
    late = "2025-01-01T00:00:00.000001"
    rows = [
        transaction("first", timestamp=early),
        transaction("tied", timestamp=early),
        transaction("again", timestamp=late),
        transaction("unknown_account", timestamp=late, account_id="a2"),
        transaction("nameless", timestamp=early, merchant=None),
        transaction("invalid", timestamp=early, merchant="", amount=None),
        transaction("after_invalid", timestamp=late, merchant=""),
        transaction("no_account", account_id=None),
        transaction(None),
    ]
    features_df = build_history_features(
        make_input_df(spark, "bank_transactions", rows * 2),
        make_input_df(spark, "bank_accounts", [account("a1"), account(None)] * 2),
    )
    assert not [
        fragment
        for fragment in ("Scan parquet", "min(event_time")
        if fragment in get_physical_plan(features_df)
    ]
    assert collect_sorted_rows(
        features_df, "transaction_id", "new_merchant", "count_24h"
    ) == [
        ("after_invalid", True, 3),
        ("again", False, 3),
        ("first", True, 0),
        ("nameless", None, 0),
        ("tied", True, 0),
        ("unknown_account", True, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_flags_new_merchants_across_hot_key_slices(spark):
    rows = [
        transaction(
            f"t{n}",
            merchant="Corner Shop" if n % 2 else None,
            timestamp=(START + n // 300 * MINUTE).isoformat(),
        )
        for n in range(900)
    ]
    transactions_df = make_input_df(spark, "bank_transactions", rows + rows[::7])
    assert len(build_account_timeline(transactions_df, "merchant").cuts.per_hash) == 2
    features_df = build_history_features(
        transactions_df, make_input_df(spark, "bank_accounts", [])
    )
    expected = [
        (f"t{n}", n < 300 if n % 2 else None, n // 300 * 300) for n in range(900)
    ]
    assert_same_rows(
        collect_sorted_rows(features_df, "transaction_id", "new_merchant", "count_24h"),
        expected,
    )
