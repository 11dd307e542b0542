"""Hot key detection and skew-aware joins.

Key sizes are estimated from a small sample. The sample only affects how work is distributed
across tasks, never the results.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.records import first_per_key, union_by_name
from tallywatch.sources.buckets import (
    materialize_cobucketed,
    materialize_bucketed,
    get_shuffle_partitions,
)
from tallywatch.sources.scratch import materialize
from tallywatch.sources.sizes import UNKNOWN_BYTES, estimate_size_bytes, input_bytes

# Session config: a key with fewer rows than this is never split.
TASK_ROWS_SETTING = "spark.tallywatch.taskRows"
DEFAULT_TASK_ROWS = 125_000

# Session config: the maximum stored size at which a lookup table is broadcast.
BROADCAST_BYTES_SETTING = "spark.tallywatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2

# A key is hot if it has more than one task's share of sampled rows. Its splits are kept smaller
# than a task, because several of them may hash to the same partition.
SAMPLES_PER_TASK = 256
SAMPLES_PER_SPLIT = 64

# Cap on the task count per input, which bounds the sample and everything derived from it.
MAX_TASKS = 4096

# The salt column, which distinguishes the splits of a hot key. It is 0 for all other keys.
SALT_COLUMN = "_lane"

# Expected lower and upper bounds on the size of a stored row.
_MIN_ROW_BYTES, _MAX_ROW_BYTES = 64, 1024

# A table is prefiltered by a batch's keys only if it is at least this many times their size.
_PREFILTER_RATIO = 20

_SEED = 7


def sample_for_skew(df: DataFrame) -> DataFrame | None:
    """Sample `SAMPLES_PER_TASK` rows per task, or return None if `df` is sure to fit in one task.

    Rows per task is the size of an evenly distributed shuffle partition, or the configured
    minimum if that is larger.
    """
    conf = df.sparkSession.conf
    size_bytes = input_bytes(df)
    if size_bytes >= UNKNOWN_BYTES:
        size_bytes = df.count() * _MIN_ROW_BYTES
    rows_per_task = int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if size_bytes < rows_per_task * _MIN_ROW_BYTES:
        return None
    num_tasks = min(get_shuffle_partitions(df.sparkSession), MAX_TASKS)
    rows_per_task = max(rows_per_task, size_bytes // (_MAX_ROW_BYTES * num_tasks))
    sample = df.sample(min(1.0, SAMPLES_PER_TASK / rows_per_task), _SEED)
    return sample.orderBy(F.rand(_SEED + 2**32)).limit(num_tasks * SAMPLES_PER_TASK)


def materialize_skew_sample(df: DataFrame) -> DataFrame | None:
    """Materialize the result of `sample_for_skew` so that one scan can serve several keys.

    The sample is bounded, so it is coalesced to one partition and counted without a shuffle.
    """
    sample = sample_for_skew(df)
    return None if sample is None else materialize(sample).coalesce(1)


def has_hash_in(key: Sequence[str], hashes: Collection[int]) -> Column:
    """Return a condition that checks whether the `xxhash64` of the key columns is in `hashes`."""
    quoted_cols = ", ".join(f"`{name}`" for name in key)
    return F.expr(
        f"xxhash64({quoted_cols}) IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"
    )


@dataclass(frozen=True)
class HotKeys:
    """Join keys too large for one task. `lanes` maps each key's hash to its number of salts."""

    on: list[str]
    lanes: dict[int, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        on: str | Sequence[str],
        shared_sample: DataFrame | None = None,
    ) -> HotKeys:
        """Detect the hot keys in `df`. There are always fewer than `MAX_TASKS`.

        Pass a `shared_sample` from `materialize_skew_sample` to avoid scanning `df` again.
        """
        on = [on] if isinstance(on, str) else list(on)
        sample = (
            sample_for_skew(df.select(*on)) if shared_sample is None else shared_sample
        )
        if sample is None:
            return cls(on, {})
        counts = (
            sample.groupBy(F.xxhash64(*on))
            .count()
            .filter(F.col("count") > SAMPLES_PER_TASK)
        )
        return cls(
            on,
            {
                key_hash: count // SAMPLES_PER_SPLIT
                for key_hash, count in counts.collect()
            },
        )

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner, left, semi or anti join whose left side is skewed on these keys.

        A hot key's left rows are salted by their source partition ID, which also spreads out
        duplicate rows. Its right rows are replicated for every salt.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A {how} join cannot repeat the rows of its right side")
        if not self.lanes:
            return left.join(right, self.on, how)
        salted_left, replicated_right = self.in_lanes(
            left, right, F.spark_partition_id()
        )
        return salted_left.join(replicated_right, [*self.on, SALT_COLUMN], how).drop(
            SALT_COLUMN
        )

    def in_lanes(
        self, left: DataFrame, right: DataFrame, salt_by: Column
    ) -> list[DataFrame]:
        """Add `SALT_COLUMN`, salting left rows by `salt_by` and replicating right rows per salt."""
        if not self.lanes:
            return [side.withColumn(SALT_COLUMN, F.lit(0)) for side in (left, right)]
        if left.select(*self.on).dtypes != right.select(*self.on).dtypes:
            raise TypeError(
                f"{self.on} must have the same types on both sides to hash alike"
            )
        entries = ", ".join(
            f"{key_hash}L, {num_salts}" for key_hash, num_salts in self.lanes.items()
        )
        hot_key_salts = F.expr(f"map({entries})")[F.xxhash64(*self.on)]
        num_salts = F.when(has_hash_in(self.on, self.lanes), hot_key_salts).otherwise(1)
        salted_left = left.withColumn(SALT_COLUMN, F.pmod(salt_by, num_salts))
        replicated_right = right.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return [salted_left, replicated_right]


def bucket_for_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    id_column: str | None = None,
    partition_by: str | None = None,
) -> list[DataFrame]:
    """Bucket both sides by join key and `SALT_COLUMN` so that `skew_join` needs no shuffle.

    Pass `id_column` if left rows with the same ID are duplicates that will be dropped later. They
    then get the same salt, and an ID with too many duplicates for one task is deduplicated before
    writing. `partition_by` is passed to `materialize_cobucketed`.
    """
    has_two_keys = id_column not in (None, on)
    sample = (
        materialize_skew_sample(left.select(on, id_column)) if has_two_keys else None
    )
    hot_keys = HotKeys.of(left, on, sample)
    if id_column and (hot_ids := HotKeys.of(left, id_column, sample).lanes):
        is_hot = has_hash_in([id_column], hot_ids)
        deduplicated = first_per_key(left.filter(is_hot), [id_column], [id_column])
        left = union_by_name(left.filter(~is_hot), deduplicated)
    salt_by = F.hash(id_column) if id_column else F.spark_partition_id()
    return materialize_cobucketed(
        hot_keys.in_lanes(left, right, salt_by), [on, SALT_COLUMN], partition_by
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `left` to `right` without concentrating a hot key in one task.

    The right side is broadcast if its stored size is small enough. Otherwise the left side's hot
    keys are salted. `like` is a cheaper DataFrame with a similar key distribution, sampled instead
    of `left`. DataFrames from `bucket_for_join` are already salted and are joined directly.
    """
    on = [on] if isinstance(on, str) else list(on)
    if SALT_COLUMN in left.columns and SALT_COLUMN in right.columns:
        return left.join(right, [*on, SALT_COLUMN], how).drop(SALT_COLUMN)
    if fits_broadcast(right):
        return left.join(F.broadcast(right), on, how)
    return HotKeys.of(left if like is None else like, on).join(left, right, how)


def prefilter_lookup_table(batch: DataFrame, table: DataFrame, *on: str) -> DataFrame:
    """Return at least the rows of `table` that match the batch's join keys.

    Joining a small batch to a huge table would shuffle the whole table, so it is scanned once
    with a broadcast semi join on the batch's keys. For any other sizes it is returned unchanged.
    """
    keys = batch.select(*on)
    if fits_broadcast(table) or not fits_broadcast(keys):
        return table
    if estimate_size_bytes(table) < _PREFILTER_RATIO * estimate_size_bytes(keys):
        return table
    matching = table.join(F.broadcast(keys.distinct()), list(on), "semi")
    return materialize(matching.select(*table.columns))


class LookupTable:
    """A materialized lookup table that can be joined to many batches without being reshuffled.

    It is broadcast if it is small enough, and otherwise bucketed by its key once.
    """

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self._is_small = fits_broadcast(table)
        repartitioned = table.repartition(
            get_shuffle_partitions(table.sparkSession), key
        )
        self._table = (
            table if self._is_small else materialize_bucketed(repartitioned, key)
        )

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return at least the rows of the table that match the batch's join keys."""
        if self._is_small:
            return self._table
        return self._table.join(batch.select(self.key).distinct(), self.key, "semi")

    def join(self, batch: DataFrame, how: str = "inner") -> DataFrame:
        """Join the batch to the table using `skew_join`."""
        if self._is_small:
            return skew_join(batch, self._table, self.key, how)
        batch = materialize(batch)
        return skew_join(batch, materialize(self.matching(batch)), self.key, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and `df` is known to be within the size limit."""
    conf = df.sparkSession.conf
    is_disabled = conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    return not is_disabled and estimate_size_bytes(df) <= max_bytes
