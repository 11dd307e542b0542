"""Parquet folders bucketed by join key, so they can be joined without a shuffle."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch.session import session_settings
from tallywatch.sources.scratch import new_scratch_path
from tallywatch.sources.sizes import input_bytes

# Target Parquet bytes read per writer task and per bucket. Both are sorted in memory.
_WRITER_BYTES = 64 * 1024**2
_BUCKET_BYTES = 32 * 1024**2

# Above this bucket count, writing one file per task per bucket produces too many small files.
_MAX_UNSHUFFLED_BUCKETS = 256

# Tables created with this setting discover partitions from the file system, not the catalog.
_PARTITION_DISCOVERY_CONF = {"spark.sql.hive.manageFilesourcePartitions": False}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class BucketedFolder:
    """A folder of bucketed files. It must always be opened with the same number of buckets.

    Spark gets bucketing metadata only from its catalog, so each read or write temporarily registers
    the folder as an external table. `file_rows` caps the rows per file; 0 means no limit.
    `partition_by` names the partition column, so filters on it benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str | Sequence[str]
    buckets: int
    file_rows: int = 0
    is_sorted: bool = True
    partition_by: str | None = None

    def read(self) -> DataFrame:
        """Read a snapshot with one partition per bucket. Later appends are not visible."""
        with self._registered() as table_name:
            return self.spark.table(table_name)

    def append(self, rows: DataFrame) -> None:
        """Append rows. Each task writes a file for every bucket it has rows for."""
        # insertInto resolves columns by position, and the partition column comes last in a table.
        columns = sorted(self.schema.names, key=lambda name: name == self.partition_by)
        with self._registered() as table_name:
            rows.select(*columns).write.insertInto(table_name)

    @contextmanager
    def _registered(self) -> Iterator[str]:
        table_name = f"tallywatch_{uuid4().hex}"
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        key_columns = [self.key] if isinstance(self.key, str) else self.key
        key_sql = ", ".join(f"`{name}`" for name in key_columns)
        sort_sql = f"SORTED BY ({key_sql})" if self.is_sorted else ""
        partition_sql = (
            f"PARTITIONED BY (`{self.partition_by}`)" if self.partition_by else ""
        )
        escaped_path = self.path.replace("\\", "\\\\").replace("'", "\\'")
        with session_settings(self.spark, _PARTITION_DISCOVERY_CONF):
            self.spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet "
                f"OPTIONS (compression 'zstd', maxRecordsPerFile '{self.file_rows}') "
                f"{partition_sql} CLUSTERED BY ({key_sql}) {sort_sql} INTO {self.buckets} BUCKETS "
                f"LOCATION '{escaped_path}'"
            )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def materialize_bucketed(rows: DataFrame, key: str, file_rows: int = 0) -> DataFrame:
    """Materialize the rows to scratch space, with one bucket per shuffle partition."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "buckets")
    folder = BucketedFolder(
        spark, path, rows.schema, key, get_shuffle_partitions(spark), file_rows
    )
    folder.append(rows)
    return folder.read()


def materialize_cobucketed(
    tables: Sequence[DataFrame], key: Sequence[str], partition_by: str | None = None
) -> list[DataFrame]:
    """Copy stored tables to scratch space with the same bucket key and bucket count.

    The scan tasks write the buckets directly, which takes less than half the bytes of a shuffle.
    Tables that need too many buckets, or whose size is unknown, are repartitioned first. Files are
    left unsorted, since a join sorts each bucket anyway. Tables with the `partition_by` column are
    partitioned by it. Its cardinality multiplies the file count, so it should be low.
    """
    spark = tables[0].sparkSession
    min_buckets = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_buckets = max(
        min_buckets, math.ceil(sum(map(input_bytes, tables)) / _BUCKET_BYTES)
    )
    if num_buckets > _MAX_UNSHUFFLED_BUCKETS:
        num_buckets = get_shuffle_partitions(spark)
        tables = [df.repartition(num_buckets, *key) for df in tables]
    bucketed_dfs = []
    for df in tables:
        path = new_scratch_path(spark, "buckets")
        partition_col = partition_by if partition_by in df.columns else None
        folder = BucketedFolder(
            spark,
            path,
            df.schema,
            key,
            num_buckets,
            is_sorted=False,
            partition_by=partition_col,
        )
        # The partition column widens the rows being sorted, so reduce the input size per task.
        task_bytes = _WRITER_BYTES - (
            _WRITER_BYTES // len(df.columns) if partition_col else 0
        )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
            folder.append(df)
        bucketed_dfs.append(folder.read())
    return bucketed_dfs
