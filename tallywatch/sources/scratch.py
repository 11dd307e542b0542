"""Intermediate results, stored in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallywatch.functions import alias_columns
from tallywatch.session import session_settings
from tallywatch.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the application or enclosing `scratch_scope` exits."""
    return f"{_get_scratch_folder(spark).path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit. Required for long-lived sessions."""
    with closing(
        TemporaryFolder(spark, _get_application_folder(spark).path, "scope")
    ) as folder:
        token = _scoped_folder.set(folder)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager:
    """Enable shuffle file cleanup as soon as each write inside the block completes."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: True})


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], None], **metrics: Column
) -> dict[str, Any]:
    """Run a write and return its row count (as `rows`) and other metrics in a single pass."""
    observation = Observation()
    write_fn(
        rows.observe(observation, F.count("*").alias("rows"), *alias_columns(metrics))
    )
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space and read it back, truncating its lineage.

    The data is stored as Parquet, so downstream steps get column pruning and the planner has an
    accurate size when deciding whether to broadcast it.
    """
    return _write_to_scratch(rows, rows.write.parquet)[0]


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the metrics from `write_with_metrics`."""

    def write(path: str) -> dict[str, Any]:
        return write_with_metrics(rows, lambda df: df.write.parquet(path), **metrics)

    return _write_to_scratch(rows, write)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from `materialize`. They must not be read again."""
    for df in dfs:
        folder, name = _materialized_paths.pop(df)
        folder.discard(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lineage is preserved."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _write_to_scratch(
    rows: DataFrame, write_fn: Callable[[str], Any]
) -> tuple[DataFrame, Any]:
    folder = _get_scratch_folder(rows.sparkSession)
    name = f"step-{uuid4().hex}"
    write_result = write_fn(f"{folder.path}/{name}")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/{name}"
    )
    _materialized_paths[materialized_df] = folder, name
    return materialized_df, write_result


def _get_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent, "tallywatch")
    return _application_folders[cache_key]
