"""Tests for table storage, scratch space and input schema validation."""

import math
import shutil
from datetime import date
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallywatch.sources.files import FileSystemPath
from tallywatch.sources.inputs import SchemaError, read_accounts
from tallywatch.sources.scratch import materialize, scratch_scope, get_shared_folder
from tallywatch.sources.tables import (
    MicroBatch,
    BatchTable,
    CheckpointMismatchError,
    KeyedTable,
    Table,
    read_table,
)
from tests.building import account, make_df, make_input_df
from tests.comparing import assert_same_rows, collect_sorted_rows


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value long", rows)


def test_replace_writes_plain_parquet_and_preserves_old_and_unrelated_files(
    spark, tmp_path
):
    path = tmp_path / "table"
    Table(spark, path).replace(make_key_value_df(spark, ("a", 1)))
    Table(spark, path).replace(make_key_value_df(spark, ("b", 2)))
    (path / "notes.txt").write_text("not ours")

    metrics = Table(spark, path).replace(
        make_key_value_df(spark, ("c", 3)), total=F.sum("value")
    )
    assert metrics == {"rows": 1, "total": 3}
    assert collect_sorted_rows(
        spark.read.parquet(str(path), pathGlobFilter="*.parquet")
    ) == [("c", 3)]
    assert collect_sorted_rows(Table(spark, path).read()) == [("c", 3)]
    assert (path / "notes.txt").read_text() == "not ours"
    archived_df = spark.read.parquet(
        f"{tmp_path}/_replaced/table", recursiveFileLookup=True
    )
    assert collect_sorted_rows(archived_df) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(1))
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(SparkRuntimeException):
        Table(spark, tmp_path).replace(failing_df)
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [(0,)]


def test_append_rejects_second_writer_for_same_batch(spark, tmp_path, monkeypatch):
    first_writer = BatchTable(spark, tmp_path)
    second_writer = BatchTable(spark, tmp_path)
    monkeypatch.setattr(second_writer, "has_batch", lambda batch: False)
    first_writer.append(make_key_value_df(spark, ("a", 1)), MicroBatch("stream", 0))
    with pytest.raises(FileExistsError):
        second_writer.append(
            make_key_value_df(spark, ("b", 2)), MicroBatch("stream", 0)
        )
    with pytest.raises(CheckpointMismatchError):
        first_writer.append(
            make_key_value_df(spark, ("c", 3)), MicroBatch("another stream", 0)
        )
    assert collect_sorted_rows(read_table(spark, tmp_path)) == [("a", 1)]


def test_overwrites_only_written_partitions_and_copied_table_is_readable(
    spark, tmp_path
):
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    table = Table(spark, tmp_path / "table", partition_by="day")
    table.replace_partitions(
        make_df(spark, "day date, value long", [(monday, 1), (tuesday, 2)])
    )
    table.replace_partitions(
        make_df(spark, "day date, value long", [(tuesday, 3), (None, 4)])
    )
    shutil.copytree(tmp_path / "table", tmp_path / "a copy")
    copied_df = read_table(spark, tmp_path / "a copy")
    assert_same_rows(
        collect_sorted_rows(copied_df), [(monday, 1), (tuesday, 3), (None, 4)]
    )
    assert all(
        "copy" in path.partition(str(tmp_path))[2] for path in copied_df.inputFiles()
    )


def test_append_is_idempotent_and_writes_only_to_batch_partition(spark, tmp_path):
    root_file_snapshots = set()
    for batch_id in (0, 1, 1, 2):
        BatchTable(spark, tmp_path).append(
            make_key_value_df(spark, ("a", 7)), MicroBatch("stream", batch_id)
        )
        root_file_snapshots.add(
            frozenset(
                path.read_bytes() for path in tmp_path.iterdir() if path.is_file()
            )
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        ("a", 7, 0),
        ("a", 7, 1),
        ("a", 7, 2),
    ]
    assert len(root_file_snapshots) == 1


def test_csv_round_trips_special_characters_and_floats(spark, tmp_path):
    chars = ["", *'a ,"\\#\t\r\n\0商\ufeff']
    texts = [
        "null",
        *("".join(combination) or None for combination in product(chars, repeat=3)),
    ]
    numbers = [math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-320, None]
    rows = [(text, number, text) for text in texts for number in numbers]
    table = Table(spark, tmp_path, "csv")
    table.replace(make_df(spark, "first string, number double, last string", rows))
    assert_same_rows(collect_sorted_rows(table.read()), rows)


def test_upsert_keeps_latest_value_per_key_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], merge_after=2)
    batches = [
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
        [(None, 3)],
        [("b", 4)],
        [("c", 5)],
    ]
    for batch_id, rows in [*enumerate(batches), (2, [("a", 99)])]:
        table.upsert(make_key_value_df(spark, *rows), MicroBatch("stream", batch_id))
    table.upsert(make_key_value_df(spark), removed=make_key_value_df(spark, ("c", 0)))
    assert not (tmp_path / "batch_id=0").exists()
    assert_same_rows(
        collect_sorted_rows(read_table(spark, tmp_path)),
        [("a", 2), ("b", 4), (None, 3)],
    )
    assert collect_sorted_rows(table.read(make_key_value_df(spark, ("b", 0)))) == [
        ("b", 4)
    ]


def test_table_with_custom_merge_cannot_be_read_unmerged(spark, tmp_path):
    def sum_by_key(changes_df):
        return changes_df.groupBy("key").agg(F.sum("value").alias("value"))

    table = KeyedTable(spark, tmp_path, ["key"], sum_by_key)
    for value in (1, 2):
        table.upsert(make_key_value_df(spark, ("a", value)))
    assert collect_sorted_rows(table.read()) == [("a", 3)]
    with pytest.raises(ValueError, match="KeyedTable"):
        read_table(spark, tmp_path)


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert get_shared_folder(spark).removeprefix("file:") in path
        assert FileSystemPath.of_uri(spark, path).exists()
    assert not FileSystemPath.of_uri(spark, path).exists()


def test_schema_error_reports_missing_columns_and_type_mismatches(spark):
    accounts_df = make_input_df(spark, "bank_accounts", [account("a1")])
    invalid_df = accounts_df.drop("customer_id").withColumn("balance", F.lit("much"))
    with pytest.raises(
        SchemaError, match="customer_id .* missing; balance should be double"
    ):
        read_accounts(spark, {"bank_accounts": invalid_df})
