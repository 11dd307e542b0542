"""Skew-aware running aggregates per key.

A regular window sorts all rows of a key in a single task. A `Timeline` range-partitions the few
hot keys into consecutive slices, runs the window within each slice, and carries the partial
aggregates of earlier slices into later ones. Every other key is a single slice. Either way, the
rows are shuffled once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, any_of, as_column, holds
from tallywatch.functions.times import MICROSECOND, to_micros
from tallywatch.operators.records import with_columns_evaluated_once
from tallywatch.operators.skew import (
    SAMPLES_PER_SPLIT,
    SAMPLES_PER_TASK,
    HotKeys,
    fits_broadcast,
    has_hash_in,
    sample_for_skew,
)
from tallywatch.sources.scratch import materialize


@dataclass(frozen=True)
class Measure(ABC):
    """An aggregate of `value` over a row's window frame.

    With `until`, the frame extends up to and including the row's timestamp plus that offset. The
    timestamp is the first ordering column.
    """

    value: ColumnOrName
    until: timedelta | None = None

    @abstractmethod
    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate over a window."""

    @abstractmethod
    def summary(self, sort_key: Column, backwards: bool) -> Column:
        """Return the partial aggregate of a whole slice, whose rows are ordered by `sort_key`."""

    @abstractmethod
    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the aggregate within the row's slice with the one carried in from other slices."""


class Sum(Measure):
    """The sum of the value, or 0 for an empty frame.

    A sliding window sum is the difference between two sums with `until`, which takes linear time
    regardless of how many rows the window holds.
    """

    def over(self, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(self.value).over(window), F.lit(0))

    def summary(self, sort_key: Column, backwards: bool) -> Column:
        return F.sum(self.value)

    def combine(self, local: Column, carry: Column) -> Column:
        return local + F.coalesce(carry, F.lit(0))


class NearestNonNull(Measure):
    """The nearest non-null value, or null if there is none."""

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(window)

    def summary(self, sort_key: Column, backwards: bool) -> Column:
        agg_func = F.min_by if backwards else F.max_by
        return agg_func(self.value, F.when(F.isnotnull(self.value), sort_key))

    def combine(self, local: Column, carry: Column) -> Column:
        return F.coalesce(local, carry)


class Max(Measure):
    """The maximum, or null if there is none. A cheaper `NearestNonNull` for increasing values."""

    def over(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(window)

    def summary(self, sort_key: Column, backwards: bool) -> Column:
        return F.max(self.value)

    def combine(self, local: Column, carry: Column) -> Column:
        return F.greatest(local, carry)


Measures = Mapping[str, Measure]


@dataclass(frozen=True)
class SplitPoints:
    """Slice boundaries for hot keys. `table` holds the sorted `_cuts` for each key's `_hash`.

    They come from a bounded sample, a few per task, so both the split points and the per-slice
    partial aggregates are safe to broadcast at any input size.
    """

    table: DataFrame
    per_hash: dict[int, int]
    has_heavy_copies: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        shared_sample: DataFrame | None = None,
    ) -> SplitPoints | None:
        """Compute the split points for `rows`, or return None if there are no hot keys."""
        sample = (
            sample_for_skew(rows.select(*key, *order))
            if shared_sample is None
            else shared_sample
        )
        if sample is None:
            return None
        indices = F.sequence(
            F.lit(SAMPLES_PER_SPLIT), F.size("seen"), F.lit(SAMPLES_PER_SPLIT)
        )
        split_points = F.transform(indices, lambda index: F.element_at("seen", index))
        by_key = (
            sample.groupBy(F.xxhash64(*key).alias("_hash"))
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("seen"))
            .filter(F.size("seen") > SAMPLES_PER_TASK)
            .select("_hash", split_points.alias("_cuts"))
        )
        count_cols = {
            "count": F.size("_cuts"),
            "different": F.size(F.array_distinct("_cuts")),
        }
        collected = by_key.withColumns(count_cols).toArrow()
        if not collected.num_rows:
            return None
        return cls(
            table=rows.sparkSession.createDataFrame(
                collected.select(by_key.columns), by_key.schema
            ),
            per_hash=dict(
                zip(collected["_hash"].to_pylist(), collected["count"].to_pylist())
            ),
            has_heavy_copies=not collected["count"].equals(collected["different"]),
        )


@dataclass(frozen=True)
class Timeline:
    """A per-key row ordering for computing running aggregates.

    Rows with the same key and ordering values must be duplicates. With `distinct`, they are
    deduplicated without an extra shuffle.
    """

    key: list[str]
    order: list[str]
    cuts: SplitPoints | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        shared_sample: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline for `rows`, reusable for any DataFrame with a similar distribution.

        Pass a `shared_sample` from `materialize_skew_sample` to avoid scanning `rows` again.
        """
        return cls(
            list(key), list(order), SplitPoints.of(rows, key, order, shared_sample)
        )

    def before(
        self, rows: DataFrame, *, distinct: bool = False, **measures: Measure
    ) -> DataFrame:
        """Add a column for each measure, computed over the preceding rows with the same key."""
        return self._scan(rows, measures, distinct, backwards=False)

    def after(
        self, rows: DataFrame, *, distinct: bool = False, **measures: Measure
    ) -> DataFrame:
        """Add a column for each measure, computed over the following rows with the same key."""
        if len(_get_distinct_offsets(measures)) > 1:
            raise ValueError(
                "A measure with `until` starts at the first row; use `before`"
            )
        return self._scan(rows, measures, distinct, backwards=True)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Return the deduplicated rows, clustered by key and sorted within each key."""
        return self._scan(rows, {}, distinct=True, backwards=False)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key like `skew_join`, reusing the hot keys already detected."""
        if fits_broadcast(lookup):
            return rows.join(F.broadcast(lookup), self.key, how)
        return HotKeys(self.key, self.cuts.per_hash if self.cuts else {}).join(
            rows, lookup, how
        )

    def _scan(
        self, rows: DataFrame, measures: Measures, distinct: bool, backwards: bool
    ) -> DataFrame:
        if self.cuts is None:
            return _apply_window_measures(
                rows, self.key, self.order, measures, distinct, backwards
            )
        if distinct and self.cuts.has_heavy_copies:
            # Split points cannot separate duplicates, so deduplicate before the window's shuffle.
            rows, distinct = rows.distinct(), False
        if measures:
            # The slices and their partial aggregates both read the input, so compute it only once.
            rows = materialize(rows)

        offsets = _get_distinct_offsets(measures)
        masked = {
            name: _mask_measure(measure, offsets) for name, measure in measures.items()
        }
        sliced = self._sliced(rows, offsets)
        local = _apply_window_measures(
            sliced, [*self.key, "_slice"], self.order, masked, distinct, backwards
        )
        local = local.filter("_counted_0")
        if not measures:
            return local.select(*rows.columns)

        hot_rows = rows.filter(has_hash_in(self.key, self.cuts.per_hash))
        needs_dedup = distinct and any(
            isinstance(measure, Sum) for measure in measures.values()
        )
        hot_rows = self._sliced(
            hot_rows.distinct() if needs_dedup else hot_rows, offsets
        )
        same_slice = F.struct(*self.key, "_slice") == F.col("_into")
        joined = local.join(
            F.broadcast(self._carries(hot_rows, masked, backwards)), same_slice, "left"
        )
        combined = [
            measure.combine(F.col(name), F.col("_carry")[name]).alias(name)
            for name, measure in measures.items()
        ]
        return joined.select(*rows.columns, *combined)

    def _carries(
        self, sliced: DataFrame, measures: Measures, backwards: bool
    ) -> DataFrame:
        """For each slice (`_into`), aggregate the measures over the preceding slices (`_carry`)."""
        sort_key = F.struct(*self.order)
        partial_aggs = sliced.groupBy(*self.key, "_slice").agg(
            *[
                measure.summary(sort_key, backwards).alias(name)
                for name, measure in measures.items()
            ]
        )
        preceding_slices = _preceding_rows_window(self.key, ["_slice"], backwards)
        carry_cols = [
            replace(measure, value=name).over(preceding_slices).alias(name)
            for name, measure in measures.items()
        ]
        return partial_aggs.select(
            F.struct(*self.key, "_slice").alias("_into"),
            F.struct(*carry_cols).alias("_carry"),
        )

    def _sliced(self, rows: DataFrame, offsets: list[timedelta | None]) -> DataFrame:
        """Add `_slice` and, per offset, a `_counted_<n>` flag for whether the row counts there.

        A row counts in the slice of the first row whose frame includes it. For a measure with
        `until`, that may be a different slice, in which case the row is replicated into it.
        """

        def build_sort_keys(get_column: Callable[[str], Column]) -> Column:
            first, *rest = (get_column(name).alias(name) for name in self.order)
            if len(offsets) == 1:
                return F.array(F.struct(first, *rest))
            # Use half microseconds so a row sorts just before the rows whose frames include it.
            shifts = [0, *(2 * (until // MICROSECOND) + 1 for until in offsets[1:])]
            times = [(2 * to_micros(first) - shift).alias("time") for shift in shifts]
            return F.array(*[F.struct(time, *rest) for time in times])

        boundaries = F.sort_array(
            F.flatten(
                F.transform("_cuts", lambda point: build_sort_keys(point.getField))
            )
        )
        split_points = F.broadcast(self.cuts.table.withColumn("_cuts", boundaries))
        exploded = (
            rows.join(split_points, F.xxhash64(*self.key) == F.col("_hash"), "left")
            .withColumn("_places", F.when(F.isnotnull("_cuts"), build_sort_keys(F.col)))
            .select("*", F.posexplode_outer("_places").alias("_reach", "_place"))
        )
        exploded = _with_split_index(
            exploded, max(self.cuts.per_hash.values()) * len(offsets)
        )

        start = F.get("_cuts", F.col("_passed") - 1)
        end = F.get("_cuts", "_passed")
        counted_flags = {}
        for index in range(len(offsets)):
            sort_key = F.get("_places", index)
            counted_flags[f"_counted_{index}"] = ~holds(
                (sort_key < start) | (sort_key >= end)
            )
        is_redundant = any_of(
            F.col(name) & (F.col("_reach") > n) for n, name in enumerate(counted_flags)
        )
        # The optimizer inlines every expression a join key depends on, which would take
        # exponential time for the binary search steps.
        sliced = with_columns_evaluated_once(
            exploded, _slice=F.col("_passed"), **counted_flags
        ).filter(~holds(is_redundant))
        return sliced.select(*rows.columns, "_slice", *counted_flags)


def _get_distinct_offsets(measures: Measures) -> list[timedelta | None]:
    """Return the distinct `until` offsets. The first is always None, the row's own position."""
    return [None, *sorted({measure.until for measure in measures.values()} - {None})]


def _mask_measure(measure: Measure, offsets: list[timedelta | None]) -> Measure:
    is_counted = F.col(f"_counted_{offsets.index(measure.until)}")
    return replace(measure, value=F.when(is_counted, as_column(measure.value)))


def _with_split_index(df: DataFrame, max_split_points: int) -> DataFrame:
    """Add `_passed`, the number of `_cuts` at or before `_place`, using binary search."""
    df = df.withColumn("_passed", F.lit(0))
    for power in reversed(range(max_split_points.bit_length())):
        candidate = F.col("_passed") + 2**power
        can_advance = F.try_element_at("_cuts", candidate) <= F.col("_place")
        df = df.withColumn(
            "_passed", F.when(can_advance, candidate).otherwise(F.col("_passed"))
        )
    return df


def _ordered_window(
    partition: list[str], order: list[str], backwards: bool
) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(
        *map(F.desc if backwards else F.asc, order)
    )


def _preceding_rows_window(
    partition: list[str], order: list[str], backwards: bool
) -> WindowSpec:
    return _ordered_window(partition, order, backwards).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _apply_window_measures(
    rows: DataFrame,
    partition: list[str],
    order: list[str],
    measures: Measures,
    distinct: bool,
    backwards: bool,
) -> DataFrame:
    """Compute the measures as regular window functions that share a single sort."""
    if len(_get_distinct_offsets(measures)) > 1:
        rows, order = rows.withColumn("_time", to_micros(order[0])), [
            "_time",
            *order[1:],
        ]
    if distinct:
        window = _ordered_window(partition, order, backwards)
        sort_key_changed = any_of(
            ~F.lag(name).over(window).eqNullSafe(F.col(name)) for name in order
        )
        is_new = F.lag(F.lit(False), default=True).over(window) | sort_key_changed
        rows = rows.withColumn("_is_new", is_new).filter("_is_new")

    def build_frame(until: timedelta | None) -> WindowSpec:
        if until is None:
            return _preceding_rows_window(partition, order, backwards)
        time_window = _ordered_window(partition, ["_time"], backwards)
        return time_window.rangeBetween(Window.unboundedPreceding, until // MICROSECOND)

    measure_cols = [
        measure.over(build_frame(measure.until)).alias(name)
        for name, measure in measures.items()
    ]
    return rows.select("*", *measure_cols).drop("_time", "_is_new")
