"""Tests for exact quantiles against a sort-based reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.operators.quantiles import (
    exact_quantile,
    exact_quantile_by,
    exact_quantiles,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows

RANDOM = np.random.default_rng(3)
QUANTILES = [0, 0.001, 0.5, 0.95, 1]
SERIES = {
    "one": [7.5],
    "money": RANDOM.lognormal(6, 2, 3000).round(2).tolist(),
    "ties": RANDOM.choice([-1.0, -0.0, 0.0, 2.5], 500).tolist(),
    "neighbouring_doubles": (1 + np.arange(300) * 2.0**-52).tolist(),
    "all_magnitudes": [
        sign * 10.0**power for sign in (1, -1) for power in range(-320, 300, 7)
    ],
}


@pytest.mark.parametrize("name", SERIES)
def test_exact_quantiles_match_numpy(spark, name):
    df = make_df(
        spark, "x double", [(value,) for value in [*SERIES[name], None, math.nan]]
    )
    count, actual = exact_quantiles(df, "x", QUANTILES)
    assert count == len(SERIES[name])
    assert actual == pytest.approx(
        np.quantile(SERIES[name], QUANTILES), rel=1e-13, abs=0
    )


def test_quantile_distinguishes_adjacent_doubles(spark):
    values = SERIES["neighbouring_doubles"][:101]
    df = make_df(spark, "g int, x double", [(1, value) for value in values])
    assert exact_quantile(df, "x", 0.29) == values[29]
    assert collect_sorted_rows(exact_quantile_by(df, "x", 0.29, "g")) == [
        (1, 101, values[29])
    ]


def test_infinite_values_sort_to_extremes(spark):
    df = make_df(spark, "x double", [(-math.inf,), (1.0,), (2.0,), (3.0,), (math.inf,)])
    assert exact_quantiles(df, "x", [0.1, 0.5, 0.9]).values == [
        -math.inf,
        2.0,
        math.inf,
    ]


def test_weights_are_treated_as_frequencies(spark):
    df = make_df(spark, "x double, times long", [(1.0, 19), (5.0, 1), (9.0, 1)])
    assert exact_quantile(df, "x", 0.95, weight="times") == 5.0


def test_quantile_is_none_without_valid_values(spark):
    assert exact_quantiles(make_df(spark, "x double", [(math.nan,)]), "x", [0.5]) == (
        0,
        [None],
    )


def test_rejects_out_of_range_quantile(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantile(make_df(spark, "x double", []), "x", 95)


def test_computes_quantile_per_group(spark):
    rows = [(name, value) for name, values in SERIES.items() for value in values]
    actual_df = exact_quantile_by(
        make_df(spark, "g string, x double", rows), "x", 0.95, "g"
    )
    expected = [
        (name, len(values), float(np.quantile(values, 0.95)))
        for name, values in SERIES.items()
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_supports_overlapping_groups(spark):
    rows = [(index % 4, value) for index, value in enumerate(SERIES["money"])]
    target_groups = F.array(F.col("g") + 1, F.col("g") + 2)
    actual_df = exact_quantile_by(
        make_df(spark, "g int, x double", rows), "x", 0.6, "g", target_groups
    )
    values_by_group = {
        group: [x for g, x in rows if group - g in (1, 2)] for group in range(1, 6)
    }
    expected = [
        (group, len(values), float(np.quantile(values, 0.6)))
        for group, values in values_by_group.items()
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)
