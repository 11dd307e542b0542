"""Tests for skew joins and exact-size sampling."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tallywatch.operators.sampling import build_exact_sample_filter
from tallywatch.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HotKeys,
    LookupTable,
    bucket_for_join,
    prefilter_lookup_table,
    skew_join,
)
from tallywatch.session import session_settings
from tallywatch.sources.scratch import materialize
from tallywatch.sources.sizes import UNKNOWN_BYTES, input_bytes
from tests.building import make_df
from tests.comparing import (
    with_read_counter,
    largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def visits(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id") % 301)
    return materialize(spark.range(8000, numPartitions=16).withColumn("key", key))


@pytest.fixture(scope="module")
def names(spark):
    keys = [None, 0, *range(200)]
    return materialize(
        make_df(spark, "key long, name string", [(key, f"n{key}") for key in keys])
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.usefixtures("as_if_large")
def test_skew_join_matches_regular_join(visits, names, how):
    assert len(HotKeys.of(visits, "key").lanes) == 2
    expected_df = visits.join(names, "key", how)
    assert collect_sorted_rows(
        skew_join(visits, names, "key", how)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_distributes_hot_key_across_tasks(spark, visits, names):
    many_tasks_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": 16,
    }
    with session_settings(spark, many_tasks_conf):
        assert largest_task_share(visits.join(names, "key")) > 0.8
        assert largest_task_share(skew_join(visits, names, "key")) < 0.35


@pytest.mark.usefixtures("as_if_large")
def test_detects_hot_keys_when_source_size_is_unknown(spark):
    df = spark.createDataFrame([(key,) for key in [0] * 500 + [1, 2]], "key long")
    assert input_bytes(df) == UNKNOWN_BYTES
    assert len(HotKeys.of(df, "key").lanes) == 1


def test_skew_join_broadcasts_only_within_size_threshold(spark, visits, names):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "Broadcast" in get_physical_plan(skew_join(visits, names, "key"))
        with session_settings(spark, {BROADCAST_BYTES_SETTING: 100}):
            assert "Broadcast" not in get_physical_plan(skew_join(visits, names, "key"))


def test_prefilter_applies_only_to_small_batch_and_large_table(spark, names):
    large_df = materialize(
        spark.range(100_000).select(F.md5(F.hex("id")), F.col("id").alias("key"))
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: 100_000}):
        assert sorted(
            collect_sorted_rows(prefilter_lookup_table(names, large_df, "key"), "key")
        ) == list(zip(range(200)))
        assert prefilter_lookup_table(large_df, large_df, "key") is large_df
        assert prefilter_lookup_table(names, names, "key") is names


def test_hot_key_join_rejects_full_outer_join(visits, names):
    with pytest.raises(ValueError, match="cannot repeat"):
        HotKeys.of(visits, "key").join(visits, names, "full")


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_rejects_mismatched_key_types(visits, names):
    with pytest.raises(TypeError, match="same types"):
        skew_join(visits, names.withColumn("key", F.col("key").cast("int")), "key")


@pytest.mark.parametrize(
    ("count", "share", "size", "bin_rows"),
    [
        (19, 0.05, 0, 100),
        (100, 0.29, 29, 100),
        (50, 1, 50, 100),
        (20_010, 0.05, 1000, 1),
    ],
)
def test_exact_sample_selects_ids_with_smallest_hashes(
    spark, count, share, size, bin_rows
):
    df = spark.range(2 * count).select((F.col("id") % count).cast("string").alias("id"))
    sample_df = df.filter(
        build_exact_sample_filter(df, "id", F.md5("id"), share, bin_rows)
    ).distinct()
    ids_sorted_by_hash = sorted(
        map(str, range(count)), key=lambda id_: hashlib.md5(id_.encode()).digest()
    )
    assert {id_ for (id_,) in sample_df.collect()} == set(ids_sorted_by_hash[:size])


@pytest.mark.parametrize(("share", "size"), [(0, 0), (0.05, 2500), (1, 50_000)])
def test_sample_cutoff_is_computed_in_one_pass(spark, share, size):
    duplicate_or_null_id = F.nullif(F.col("id") % 50_001, F.lit(0)).cast("string")
    df = spark.range(100_002).select(duplicate_or_null_id.alias("id"))
    counted_df, rows_read = with_read_counter(df)
    sample_filter = build_exact_sample_filter(counted_df, "id", F.md5("id"), share)
    assert rows_read.value == 100_002
    assert df.dropna().filter(sample_filter).count() == 2 * size


@pytest.mark.parametrize("leading", ["000", "800", "fff"])
def test_sample_is_exact_regardless_of_hash_distribution(spark, leading):
    df = spark.range(10, 100).select(F.col("id").cast("string"))
    counted_df, rows_read = with_read_counter(df)
    colliding_hash = F.concat(F.lit(leading), F.substring("id", 1, 1))
    sample_df = df.filter(
        build_exact_sample_filter(counted_df, "id", colliding_hash, 0.5, bin_rows=20)
    )
    assert collect_sorted_rows(sample_df) == [
        (str(number),) for number in range(10, 55)
    ]
    assert rows_read.value <= 2 * 90


@pytest.mark.usefixtures("as_if_large")
def test_batch_join_does_not_shuffle_large_lookup_table(spark):
    lookup = LookupTable(
        materialize(spark.range(1000).withColumn("twice", 2 * F.col("id"))), "id"
    )
    batch_df = make_df(spark, "id long", [(1,), (1,), (None,), (-5,)])
    plan = get_physical_plan(lookup.matching(batch_df))
    assert "Bucketed: true" in plan and plan.count("hashpartitioning") == 1
    assert collect_sorted_rows(lookup.join(batch_df, "left")) == [
        (-5, None),
        (1, 2),
        (1, 2),
        (None, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.usefixtures("as_if_large")
def test_bucketed_join_matches_regular_join_without_shuffle(visits, names, how):
    joined_df = skew_join(*bucket_for_join(visits, names, "key"), "key", how)
    assert "Exchange" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        visits.join(names, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
def test_bucketing_distributes_hot_key_across_buckets(spark, visits, names):
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 16}):
        bucketed_dfs = bucket_for_join(visits, names, "key")
    assert largest_task_share(skew_join(*bucketed_dfs, "key")) < 0.35


@pytest.mark.parametrize("keys", [[0] * 500 + [1, None], range(500)])
@pytest.mark.usefixtures("as_if_large")
def test_bucketing_writes_one_file_per_bucket_when_source_size_is_unknown(
    spark, names, keys
):
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    left_df, right_df = bucket_for_join(df, names, "key")
    assert len(left_df.inputFiles()) <= int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert collect_sorted_rows(
        skew_join(left_df, right_df, "key")
    ) == collect_sorted_rows(df.join(names, "key"))


@pytest.mark.usefixtures("as_if_large")
def test_bucketing_deduplicates_heavily_duplicated_rows(spark, names):
    df = materialize(
        make_df(spark, "id long, key long", [(1, 5)] * 1000 + [(2, 5), (None, 6)])
    )
    left_df, _ = bucket_for_join(df, names, "key", "id")
    assert collect_sorted_rows(left_df, "id", "key") == [(1, 5), (2, 5), (None, 6)]


@pytest.mark.usefixtures("as_if_large")
def test_bucketing_detects_hot_keys_and_hot_ids_from_one_sample(visits, names):
    duplicate_or_null_ids_df = visits.withColumn(
        "id", F.nullif(F.col("id") % 7000, F.lit(4))
    )
    counted_df, rows_read = with_read_counter(duplicate_or_null_ids_df)
    joined_df = skew_join(*bucket_for_join(counted_df, names, "key", "id"), "key")
    assert rows_read.value == 2 * visits.count()
    assert largest_task_share(joined_df) < 0.35
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        duplicate_or_null_ids_df.join(names, "key")
    )
