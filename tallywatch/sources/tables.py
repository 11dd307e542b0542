"""Output tables, stored as plain Parquet and CSV folders that any tool can read.

Data is written to a staging folder next to the table and then renamed into place, so a failed
write leaves the table unchanged. On file systems with atomic directory renames, readers never
see a partial write. Jobs never delete output: replaced data is archived under `_replaced`, subject
to the owner's retention policy. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import UTC, date, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallywatch.functions.csv_records import CSV_QUOTING
from tallywatch.operators.records import last_per_key, union_by_name
from tallywatch.operators.skew import skew_join
from tallywatch.sources.files import FileSystemPath, TemporaryFolder
from tallywatch.sources.scratch import materialize, new_scratch_path, write_with_metrics

log = logging.getLogger(__name__)

# RFC 4180 with a header in every file. Lossless except for the distinction between null and "".
_CSV_OPTIONS = {
    **CSV_QUOTING,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}
_FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}

# Sidecar metadata files. Readers ignore them because of the leading underscore.
_LAYOUT = "_layout.json"
_NOTE = "_note.json"
_WRITER = "_stream_id"

# `KeyedTable` metadata columns: the revision that orders changes, and the tombstone flag.
_REVISION = "_revision"
_IS_REMOVAL = "_is_removal"

_BATCH_ID = StructField("batch_id", LongType())
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class CheckpointMismatchError(RuntimeError):
    """A table was written under other saved progress, so its batch numbers mean nothing here."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} was written by a stream whose saved progress is not here."
            " Restore its _progress folder, or write to a new output folder."
        )


class MicroBatch(NamedTuple):
    """A micro-batch, identified by its streaming query's persistent ID and its batch ID."""

    stream_id: str
    number: int


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the job's output folder: `output_dir` if given, or a scratch path for a trial run."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


class Table:
    """A Parquet or CSV folder, optionally partitioned by one column.

    Write methods log and return the row count (as `rows`) and any additional `metrics`.
    Unrelated files in the folder are left untouched.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.location = FileSystemPath(spark, path)
        self.file_format = file_format
        self.partition_by = partition_by

    @property
    def exists(self) -> bool:
        return (self.location / _LAYOUT).exists()

    def read(self) -> DataFrame:
        """Read the table's current contents using the schema it was written with."""
        return self._read([self.location])

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Overwrite the table. `check` validates the staged data and can raise to abort."""
        with self._staged(rows, metrics) as (staging_dir, write_metrics):
            self._describe(staging_dir, rows)
            if check:
                check(Table(self.spark, staging_dir.path).read())
            self._swap(staging_dir, self.location)
        return write_metrics

    def replace_partitions(self, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Overwrite the partitions present in `rows` and leave the others untouched."""
        if not self.exists:
            return self.replace(rows, **metrics)
        with self._staged(rows, metrics) as (staging_dir, write_metrics):
            for name in self._partitions_in(staging_dir):
                self._swap(staging_dir / name, self.location / name)
        return write_metrics

    def partition_values(self) -> list[str]:
        """Return the non-null partition values as they appear in the folder names."""
        values = (name.partition("=")[2] for name in self._partitions_in(self.location))
        return [value for value in values if value != _NULL_PARTITION]

    def move_partitions(self, values: Iterable[str], target: Table) -> None:
        """Move partitions to a table with the same layout. Each is always in exactly one table."""
        if not target.exists:
            target.location.publish_text(_LAYOUT, (self.location / _LAYOUT).read_text())
        for value in values:
            name = f"{self.partition_by}={value}"
            (self.location / name).move_to(target.location / name)

    @contextmanager
    def _staged(
        self, rows: DataFrame, metrics: dict[str, Column]
    ) -> Iterator[tuple[FileSystemPath, dict[str, Any]]]:
        """Write rows to a staging folder next to the table and yield its path and write metrics."""
        with closing(
            TemporaryFolder(self.spark, self.location.parent.path, "_incoming")
        ) as folder:
            staging_dir = folder / "rows"
            options = _FORMAT_OPTIONS[self.file_format]

            def save(df: DataFrame) -> None:
                writer = df.write.format(self.file_format).options(**options)
                writer.save(staging_dir.path, partitionBy=self.partition_by)

            write_metrics = write_with_metrics(rows, save, **metrics)
            yield staging_dir, write_metrics
        log.info("Wrote %s: %s", self.location.path, write_metrics)

    def _swap(self, source: FileSystemPath, target: FileSystemPath) -> None:
        """Archive the previous output in `target` and replace it with the contents of `source`."""
        names = target.names()
        prefixes = ("part-", "_SUCCESS", _LAYOUT, f"{self.partition_by}=")
        output_names = [name for name in names if name.startswith(prefixes)]
        if output_names == names and self.exists or not target.exists():
            self._keep_aside([target] if target.exists() else [])
            source.move_to(target)
        else:
            self._keep_aside([target / name for name in output_names])
            for name in reversed(source.names()):
                (source / name).move_to(target / name)

    def _keep_aside(self, entries: Iterable[FileSystemPath]) -> None:
        archive_dir = (
            f"_replaced/{self.location.name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
        for entry in entries:
            entry.move_to(self.location.parent / f"{archive_dir}/{entry.name}")

    def _describe(self, folder: FileSystemPath, rows: DataFrame) -> None:
        layout = {"format": self.file_format, "schema": rows.schema.jsonValue()}
        folder.publish_text(_LAYOUT, json.dumps(layout))

    def _partitions_in(self, folder: FileSystemPath) -> list[str]:
        return [
            name for name in folder.names() if name.startswith(f"{self.partition_by}=")
        ]

    def _read(
        self, folders: Sequence[FileSystemPath], *extra_fields: StructField
    ) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(
                f"No table has been written to {self.location.path}"
            )
        layout = json.loads((self.location / _LAYOUT).read_text())
        schema = StructType([*StructType.fromJson(layout["schema"]), *extra_fields])
        options = _FORMAT_OPTIONS[layout["format"]] | {
            "basePath": self.location.path,
            "pathGlobFilter": "part-*",
        }
        paths = [folder.path for folder in folders]
        df = self.spark.read.load(paths, layout["format"], schema, **options)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _claim(self, batch: MicroBatch) -> None:
        """Record the stream that owns the table, or raise if another stream already owns it."""
        stream_id_file = self.location / _WRITER
        if not stream_id_file.exists():
            self.location.publish_text(_WRITER, batch.stream_id)
        elif stream_id_file.read_text() != batch.stream_id:
            raise CheckpointMismatchError(self.location.path)


class BatchTable(Table):
    """A table with one `batch_id=` partition per batch, each written at most once."""

    def has_batch(self, batch: MicroBatch | None) -> bool:
        """Return whether the batch was already written, as can happen after a restart."""
        if batch is None:
            return False
        self._claim(batch)
        return self._folder(batch.number).exists()

    def append(
        self, rows: DataFrame, batch: MicroBatch | None, **metadata: Any
    ) -> dict[str, Any]:
        """Append a batch with optional `metadata`. If `batch` is None, only create the table."""
        if not self.exists:
            self._describe(self.location, rows)
        if batch is None or self.has_batch(batch):
            return {"rows": 0}
        with self._staged(rows, {}) as (staging_dir, write_metrics):
            if metadata:
                staging_dir.publish_text(_NOTE, json.dumps(metadata))
            staging_dir.move_to(self._folder(batch.number))
        return write_metrics

    def next_batch(self) -> MicroBatch:
        """Return the next batch, for non-streaming jobs that assign their own batch IDs."""
        return MicroBatch("runs", max(self.numbers(), default=-1) + 1)

    def numbers(self) -> list[int]:
        """Return the table's batch IDs in ascending order."""
        name_parts = (name.partition("=") for name in self.location.names())
        return sorted(
            int(value) for column, _, value in name_parts if column == _BATCH_ID.name
        )

    def note(self, batch_id: int) -> dict[str, Any]:
        """Return a batch's metadata, or an empty dict if the batch or its metadata is missing."""
        metadata_file = self._folder(batch_id) / _NOTE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def read_batches(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read rows with their `batch_id`. Given `batch_ids`, only those partitions are listed."""
        folders = (
            [self.location]
            if batch_ids is None
            else [self._folder(i) for i in batch_ids]
        )
        return self._read(folders, _BATCH_ID)

    def retire(self, batch_ids: Iterable[int]) -> None:
        """Remove batches from the table and archive them under `_replaced`."""
        self._keep_aside([self._folder(batch_id) for batch_id in batch_ids])

    def _folder(self, batch_id: int) -> FileSystemPath:
        return self.location / f"{_BATCH_ID.name}={batch_id}"


class DatePartitionedTable(Table):
    """Streaming output partitioned by `event_date`, then batch, so a batch reads only its dates."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition_by="event_date")

    def append(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Append a batch, skipping date partitions that already contain it."""
        self._claim(batch)
        if not self.exists:
            self._describe(self.location, rows)
        with self._staged(rows.hint("rebalance", self.partition_by), {}) as (
            staging_dir,
            _,
        ):
            for partition in self._partitions_in(staging_dir):
                target = self.location / f"{partition}/{_BATCH_ID.name}={batch.number}"
                if not target.exists():
                    (staging_dir / partition).move_to(target)

    def read_before(self, batch: MicroBatch, dates: Iterable[date]) -> DataFrame | None:
        """Read rows from earlier batches for `dates`, or return None if no date has a partition."""
        partitions = {f"{self.partition_by}={event_date}" for event_date in dates}
        folders = [
            self.location / name for name in self.location.names() if name in partitions
        ]
        if not folders:
            return None
        df = self._read(folders, _BATCH_ID)
        return df.filter(F.col(_BATCH_ID.name) < batch.number).drop(_BATCH_ID.name)


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Changes are appended to a log, so external tools should be given an export of `read`. The log
    is compacted once it exceeds `merge_after` batches. Superseded batches are archived at the next
    compaction, when no reader needs them. By default, the latest change per key is kept.
    A custom `merge` must reduce any number of rows per key to one and accept its own output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        merge_after: int = 64,
    ):
        self._changes = BatchTable(spark, path)
        self.key = list(key)
        self._merge = merge
        self._merge_after = merge_after

    @property
    def is_empty(self) -> bool:
        return not self._current()

    def has_batch(self, batch: MicroBatch | None) -> bool:
        """Return whether this micro-batch has already been applied."""
        last_applied = self._state().get("applied")
        if batch is None or last_applied is None:
            return False
        if batch.stream_id != MicroBatch(*last_applied).stream_id:
            raise CheckpointMismatchError(self._changes.location.path)
        return batch.number <= MicroBatch(*last_applied).number

    def changes(self) -> DataFrame:
        """Return the stored rows without merging, which may include superseded versions."""
        return _drop_tombstones_and_metadata(self._stored())

    def upsert(
        self,
        rows: DataFrame,
        batch: MicroBatch | None = None,
        removed: DataFrame | None = None,
    ) -> dict[str, Any]:
        """Upsert `rows` (keys must be unique) and delete `removed` keys. Idempotent per batch."""
        if self.has_batch(batch):
            return {"rows": 0}
        state = {"first": 0} | self._state() | ({"applied": batch} if batch else {})
        write_metrics = self._append(rows, removed, state)
        if len(active_ids := self._current()) > self._merge_after:
            self._append(self.read(), None, state | {"first": active_ids.stop})
            self._changes.retire(
                [i for i in self._changes.numbers() if i < active_ids.start]
            )
        return write_metrics

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows. Given `keys_df`, read only matching keys, which is far cheaper."""
        df = self._stored()
        if keys_df is not None:
            # Materialize the keys so Spark can broadcast a small set and avoid shuffling the table.
            join_keys = [name for name in self.key if name in keys_df.columns]
            distinct_keys_df = materialize(keys_df.select(*join_keys).distinct())
            df = skew_join(df, distinct_keys_df, join_keys, "semi").select(*df.columns)
        if len(self._current()) == 1:
            return _drop_tombstones_and_metadata(df)
        if self._merge:
            return self._merge(_drop_tombstones_and_metadata(df))
        return _drop_tombstones_and_metadata(last_per_key(df, self.key, [_REVISION]))

    def _append(
        self, rows: DataFrame, removed: DataFrame | None, state: dict
    ) -> dict[str, Any]:
        batch = self._changes.next_batch()
        changes_df = rows.withColumn(_IS_REMOVAL, F.lit(False))
        if removed is not None:
            changes_df = union_by_name(
                changes_df, removed.select(*self.key, F.lit(True).alias(_IS_REMOVAL))
            )
        metadata = {} if self._merge else {"latest_per": self.key}
        revision = F.lit(batch.number).alias(_REVISION, metadata=metadata)
        return self._changes.append(changes_df.select("*", revision), batch, **state)

    def _state(self) -> dict[str, Any]:
        """Return the `first` active revision and the stream's last `applied` micro-batch."""
        return self._changes.note(self._changes.next_batch().number - 1)

    def _current(self) -> range:
        next_batch_id = self._changes.next_batch().number
        return range(
            self._changes.note(next_batch_id - 1).get("first", 0), next_batch_id
        )

    def _stored(self) -> DataFrame:
        return self._changes.read_batches(self._current()).drop(_BATCH_ID.name)


def _drop_tombstones_and_metadata(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~F.col(_IS_REMOVAL)).drop(_REVISION, _IS_REMOVAL)


def write_table(
    rows: DataFrame, output_dir: str | None, name: str, **metrics: Column
) -> DataFrame:
    """Overwrite the Parquet table `name` in the job's output folder and read it back."""
    spark = rows.sparkSession
    table = Table(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
    table.replace(rows, **metrics)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of an output table, a stream's landing folder, or plain Parquet."""
    table = Table(spark, path)
    df = table.read() if table.exists else spark.read.parquet(str(path))
    if _REVISION not in df.columns:
        return df
    if key := df.schema[_REVISION].metadata.get("latest_per"):
        return KeyedTable(spark, path, key).read()
    raise ValueError(
        f"{path} merges its changes in its own way; open it as a KeyedTable"
    )
