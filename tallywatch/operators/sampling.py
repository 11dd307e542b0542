"""Exact-size sampling without ranking all rows in a single task."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallywatch.operators.records import distinct_ids
from tallywatch.sources.scratch import materialize

# Each pass extends the hash prefix by this many hex digits, giving 4096 bins.
_DIGITS_PER_PASS = 3
_NUM_BINS = 16**_DIGITS_PER_PASS
_DIGEST_DIGITS = 32

# Hashes are uniformly distributed, so the sampling fraction predicts the cutoff bin. Keep this
# many bins on either side of it. For a million IDs, that is over seven standard deviations.
_NEARBY_BINS = 16


def build_exact_sample_filter(
    df: DataFrame,
    id_column: str,
    id_hash: Column,
    fraction: float,
    bin_rows: int = 10_000,
) -> Column:
    """Build a predicate that selects exactly floor(fraction × n) of the n distinct IDs.

    It selects the IDs with the smallest `id_hash`, a hex digest of the ID; ties go to the smaller
    ID. Counting hashes by prefix narrows the cutoff to a bin of at most `bin_rows` IDs, and only
    that bin is sorted. The input is scanned once, or twice if the cutoff is far from its expected
    position, which can happen when there are few IDs.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share lies between 0 and 1, not at {fraction}")
    candidates_df, candidate_count, cutoff_rank = _find_cutoff_candidates(
        distinct_ids(df, id_column), id_hash, fraction
    )
    if not cutoff_rank:
        return F.lit(False)
    prefix = ""
    while candidate_count > bin_rows and len(prefix) < _DIGEST_DIGITS:
        next_prefix = F.substring(id_hash, 1, len(prefix) + _DIGITS_PER_PASS)
        if prefix:
            candidates_df = materialize(
                candidates_df.filter(id_hash.startswith(prefix))
            )
        bins = sorted(candidates_df.groupBy(next_prefix).count().collect())
        for prefix, candidate_count in bins:
            if cutoff_rank <= candidate_count:
                break
            cutoff_rank -= candidate_count

    cutoff_bin = (
        candidates_df.filter(id_hash.startswith(prefix))
        .select(id_hash, id_column)
        .collect()
    )
    cutoff_hash, cutoff_id = sorted(cutoff_bin)[cutoff_rank - 1]
    cutoff = F.struct(
        F.lit(cutoff_hash).alias("draw"), F.lit(cutoff_id).alias(id_column)
    )
    return F.struct(id_hash.alias("draw"), id_column) <= cutoff


def _find_cutoff_candidates(
    ids_df: DataFrame, id_hash: Column, fraction: float
) -> tuple[DataFrame, int, int]:
    """Return candidate IDs containing the cutoff, their count, and how many are in the sample.

    A single pass materializes the IDs in bins near the expected cutoff and only counts the rest.
    """
    expected_bin = math.floor(fraction * _NUM_BINS)
    bin_bounds = max(expected_bin - _NEARBY_BINS, 0), min(
        expected_bin + _NEARBY_BINS, _NUM_BINS - 1
    )
    low, high = (f"{bin_index:0{_DIGITS_PER_PASS}x}" for bin_index in bin_bounds)
    is_nearby = F.col("_bin").between(low, high)
    observation = Observation()
    observed_df = ids_df.withColumn(
        "_bin", F.substring(id_hash, 1, _DIGITS_PER_PASS)
    ).observe(
        observation,
        F.count("*").alias("all"),
        F.count_if(F.col("_bin") < low).alias("below"),
        F.count_if(is_nearby).alias("nearby"),
    )
    candidates_df = materialize(observed_df.filter(is_nearby).drop("_bin"))
    metrics = observation.get
    sample_size = math.floor(Decimal(repr(fraction)) * metrics["all"])
    if 0 < sample_size - metrics["below"] <= metrics["nearby"]:
        return candidates_df, metrics["nearby"], sample_size - metrics["below"]
    return materialize(ids_df) if sample_size else ids_df, metrics["all"], sample_size
