"""Tests for timestamp, money, numeric and string column expressions."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tallywatch.functions.money import sum_money, to_the_cent
from tallywatch.functions.numbers import count_edges_below, exceeds
from tallywatch.functions.text import match_name
from tallywatch.functions.times import (
    to_utc_ntz,
    month_label,
    parse_date,
    parse_time,
    to_micros,
)
from tests.building import make_df


def assert_maps(spark, column_fn, data_type, expected):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    actual = [result for (result,) in df.select(column_fn("value")).collect()]
    assert actual == list(expected.values())


@pytest.mark.usefixtures("far_time_zone")
def test_parse_time_accepts_only_valid_iso_timestamps(spark):
    valid = {
        "2025-01-02T03:04:05": datetime(2025, 1, 2, 3, 4, 5),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
    }
    invalid = [
        None,
        "2025-01-02",
        "2025-01-02 03:04:05",
        "2025-01-02T03:04:05Z",
        "2025-01-02T03:04:05\n",
        "2025-01-02T03:04:05.",
        "2025-01-02T03:04:05.1234567",
        "2025-02-29T00:00:00",
        "2025-01-02T24:00:00",
        "2025-01-02T23:59:60",
    ]
    assert_maps(spark, parse_time, "string", valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = dict.fromkeys(
        ["1981-02-29", "1980-2-29", " 1980-02-29", "1980-02-29T00:00:00"]
    )
    assert_maps(
        spark, parse_date, "string", {"1980-02-29": date(1980, 2, 29), **invalid}
    )


def test_month_label_is_undated_for_invalid_timestamps(spark):
    expected = {
        "2025-02-28T00:00:00": "2025-02",
        "2025-02-30T00:00:00": "undated",
        None: "undated",
    }
    assert_maps(spark, month_label, "string", expected)


@pytest.mark.usefixtures("far_time_zone")
def test_epoch_round_trip_preserves_timestamps_in_dst_gap(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected = dict(zip(timestamps, timestamps))

    def round_trip(column):
        return to_utc_ntz(F.timestamp_micros(to_micros(column)))

    assert_maps(spark, round_trip, "timestamp_ntz", expected)


def test_half_cents_round_away_from_zero(spark):
    expected = {
        0.125: Decimal("0.13"),
        -0.125: Decimal("-0.13"),
        0.1 + 0.2: Decimal("0.30"),
    }
    assert_maps(
        spark, to_the_cent, "double", expected | {math.nan: None, math.inf: None}
    )


def test_sum_money_is_exact_beyond_long_range(spark):
    amounts_df = spark.range(20_000).select(F.lit(9_999_999_999_999.99).alias("amount"))
    assert amounts_df.select(sum_money("amount")).first()[0] == Decimal(
        "199999999999999800.00"
    )


def test_exceeds_is_false_for_nan(spark):
    expected = {math.nan: False, 5.0: False, 5.01: True, None: None}
    assert_maps(spark, lambda column: exceeds(column, 5), "double", expected)


def test_count_edges_below_uses_strict_comparison(spark):
    expected = {0.0: 0, 1.0: 0, 2.0: 1, 2.5: 3, 9.0: 4}
    assert_maps(
        spark,
        lambda column: count_edges_below(column, [1, 2, 2, 3]),
        "double",
        expected,
    )


def test_match_name_lowercases_and_trims_ascii_spaces(spark):
    expected = {
        " Omega  LLC ": "omega  llc",
        "CAFÉ\xa0": "café\xa0",
        "  ": None,
        None: None,
    }
    assert_maps(spark, match_name, "string", expected)
