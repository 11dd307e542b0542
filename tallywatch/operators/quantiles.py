"""Exact, linearly interpolated quantiles without sorting or collecting the values.

Spark's `percentile` merges every distinct value in a single task. This module builds a log-scale
histogram instead. The counts identify the bin containing a target rank, and only that bin is
refined at a higher resolution until the value is resolved. Monetary amounts take two passes,
rarely three; no input takes more than five. Null and NaN values are ignored.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions import any_of
from tallywatch.functions.numbers import is_number
from tallywatch.operators.skew import skew_join
from tallywatch.sources.scratch import materialize_with_metrics

# Bins per doubling of the value, by pass; in the last pass each value has its own bin. The full
# double range spans 270,000 first-pass bins, and each bin splits into at most a few thousand.
_RESOLUTIONS = (2**6, 2**19, 2**31, 2**41, None)

# Offset that makes the base-2 logarithm positive even for the smallest double.
_EXPONENT_SHIFT = 1076


class Quantiles(NamedTuple):
    """The value count and the requested quantiles (each None if there are no values)."""

    value_count: int
    values: list[float | None]


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


def log_bin(value: Column, bins_per_doubling: int) -> Column:
    """Return the value's log-scale bin index, which is non-decreasing in the value."""
    exponent = F.least(F.log2(F.abs(value)), F.lit(1025.0)) + _EXPONENT_SHIFT
    return F.signum(value).cast("long") * F.floor(exponent * bins_per_doubling)


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    weight: str | None = None,
) -> Quantiles:
    """Compute the column's quantiles at the given probabilities, each in [0, 1].

    `weight` names a column of positive integer frequency weights. The input is evaluated once per
    pass; later passes add a filter on `column` that Spark pushes down to the scan.
    """
    _validate_probabilities(probabilities)
    values_df = _select_weighted_values(df, column, weight)
    bins = _collect_histogram(values_df, 0)
    count = sum(bin_.size for bin_ in bins)
    if not count:
        return Quantiles(0, [None] * len(probabilities))

    positions = [
        Decimal(repr(probability)) * (count - 1) for probability in probabilities
    ]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = _find_values_at_ranks(values_df, bins, ranks)
    results = []
    for position in positions:
        low = value_by_rank[math.floor(position)]
        high = value_by_rank[math.ceil(position)]
        skip_interpolation = low == high or low == -math.inf
        results.append(
            low if skip_interpolation else low + (high - low) * float(position % 1)
        )
    return Quantiles(count, results)


def exact_quantile(
    df: DataFrame, column: str, probability: float, weight: str | None = None
) -> float | None:
    """Return a single quantile of the column, or None if it has no values."""
    return exact_quantiles(df, column, [probability], weight).values[0]


def exact_quantile_by(
    df: DataFrame,
    column: str,
    probability: float,
    by: str,
    target_groups: Column | None = None,
) -> DataFrame:
    """Return `by`, `value_count` and `quantile` per group without collecting to the driver.

    `by` must be a single non-null column; use a struct for composite or nullable keys. For
    overlapping groups, `target_groups` is the array of groups each `by` value belongs to. Only bin
    counts, not rows, are replicated to those groups. The input is evaluated once per pass.
    """
    _validate_probabilities([probability])
    values_df = _select_weighted_values(df, column, None, by)
    position = F.lit(Decimal(repr(probability))) * (F.col("value_count") - 1)
    pass_results, unresolved_df = [], None
    for level in range(len(_RESOLUTIONS)):
        if unresolved_df is None:
            bins_df = _build_group_histograms(values_df, by, level, target_groups)
            bins_df = bins_df.withColumn(
                "value_count", F.sum("size").over(Window.partitionBy(by))
            )
            ranks = F.array(F.floor(position), F.ceil(position)).cast("array<long>")
            bins_df = bins_df.select("*", F.posexplode(ranks).alias("side", "rank"))
        else:
            join_keys = [by, "parent"] if target_groups is None else ["parent"]
            binned_df = values_df.withColumn("parent", _bin_id(level - 1))
            candidates_df = skew_join(
                binned_df, unresolved_df.select(*join_keys), join_keys, "semi"
            )
            bins_df = _build_group_histograms(
                candidates_df, by, level, target_groups
            ).join(unresolved_df, [by, "parent"])
        target_bins_df, metrics = materialize_with_metrics(
            _find_bins_at_rank(bins_df, by), open=F.count_if(F.isnull("found"))
        )
        pass_results.append(target_bins_df.select(by, "value_count", "found"))
        if not metrics["open"]:
            break
        unresolved_df = target_bins_df.filter(F.isnull("found")).select(
            by, "value_count", "side", "rank", F.col("cell").alias("parent")
        )

    low, high = F.min("found"), F.max("found")
    interpolated = low + (high - low) * (position % 1).cast("double")
    quantile = F.when((low == high) | (low == -math.inf), low).otherwise(interpolated)
    bounds_df = reduce(DataFrame.unionByName, pass_results)
    return bounds_df.groupBy(by, "value_count").agg(quantile.alias("quantile"))


def _validate_probabilities(probabilities: Sequence[float]) -> None:
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"Quantiles lie between 0 and 1, not at {list(probabilities)}")


def _select_weighted_values(
    df: DataFrame, column: str, weight: str | None, *extra_columns: str
) -> DataFrame:
    weights = F.col(weight) if weight else F.lit(1)
    valid_df = df.filter(is_number(column))
    return valid_df.select(
        *extra_columns, F.col(column).alias("value"), weights.alias("weight")
    )


def _bin_id(level: int) -> Column:
    resolution = _RESOLUTIONS[level]
    return log_bin(F.col("value"), resolution) if resolution else F.col("value")


def _bin_aggregates(
    low: str = "value", high: str = "value", size: str = "weight"
) -> list[Column]:
    return [
        F.min(low).alias("low"),
        F.max(high).alias("high"),
        F.sum(size).alias("size"),
    ]


def _collect_histogram(values_df: DataFrame, level: int) -> list[_Bin]:
    bins_df = (
        values_df.groupBy(_bin_id(level)).agg(*_bin_aggregates()).select(*_Bin._fields)
    )
    return sorted(_Bin(*row) for row in bins_df.collect())


def _build_group_histograms(
    values_df: DataFrame, by: str, level: int, target_groups: Column | None
) -> DataFrame:
    parent_bin = _bin_id(level - 1) if level else F.lit(None).cast("long")
    bins_df = values_df.groupBy(
        by, parent_bin.alias("parent"), _bin_id(level).alias("cell")
    )
    bins_df = bins_df.agg(*_bin_aggregates())
    if target_groups is None:
        return bins_df
    exploded_df = bins_df.withColumn(by, F.explode(target_groups))
    return exploded_df.groupBy(by, "parent", "cell").agg(
        *_bin_aggregates(*_Bin._fields)
    )


def _find_bins_at_rank(bins_df: DataFrame, by: str) -> DataFrame:
    """Find the bin containing `rank` per group and `side`, and make `rank` relative to that bin.

    `found` holds the value if it is the bin's minimum or maximum; otherwise another pass is needed.
    """
    rank, size, low, high = map(F.col, ("rank", "size", "low", "high"))
    start_rank = F.sum(size).over(Window.partitionBy(by, "side").orderBy(low)) - size
    resolved_value = F.when((rank == 0) | (low == high), low).when(
        rank == size - 1, high
    )
    target_bins_df = bins_df.withColumn("rank", rank - start_rank).filter(
        (rank >= 0) & (rank < size)
    )
    return target_bins_df.withColumn("found", resolved_value)


def _find_values_at_ranks(
    values_df: DataFrame, bins: list[_Bin], ranks: Iterable[int]
) -> dict[int, float]:
    """Return the value at each zero-based rank by refining the first-pass histogram."""
    value_by_rank = {}
    positions = {rank: rank for rank in ranks}
    for level in range(1, len(_RESOLUTIONS) + 1):
        starts = [0, *accumulate(bin_.size for bin_ in bins)]
        unresolved = {}
        for rank, position in positions.items():
            index = bisect_right(starts, position) - 1
            bin_, offset = bins[index], position - starts[index]
            if offset == 0 or bin_.low == bin_.high:
                value_by_rank[rank] = bin_.low
            elif offset == bin_.size - 1:
                value_by_rank[rank] = bin_.high
            else:
                unresolved[rank] = (bin_, offset)
        if not unresolved:
            break
        target_bins = sorted({bin_ for bin_, _ in unresolved.values()})
        start_by_bin = dict(
            zip(target_bins, accumulate((bin_.size for bin_ in target_bins), initial=0))
        )
        positions = {
            rank: start_by_bin[bin_] + offset
            for rank, (bin_, offset) in unresolved.items()
        }
        value = F.col("value")
        in_target_bins = any_of(
            value.between(bin_.low, bin_.high) for bin_ in target_bins
        )
        bins = _collect_histogram(values_df.filter(in_target_bins), level)
    return value_by_rank
