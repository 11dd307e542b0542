"""Estimate a DataFrame's size and scan parallelism without running a Spark job."""

from pyspark.sql import DataFrame

from tallywatch.sources.files import FileSystemPath

# Spark's default size estimate for a source without statistics, such as a database query.
UNKNOWN_BYTES = 2**63 - 1

# Minimum Parquet size worth a separate task, and the size above which it is assumed splittable.
_MIN_TASK_BYTES = 512 * 1024
_MAX_ROW_GROUP_BYTES = 128 * 1024**2

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024**2


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses for broadcasts. It is heavily inflated after a join."""
    return _plan_bytes(rows._jdf.queryExecution().optimizedPlan())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables in the DataFrame's plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_plan_bytes(leaves.apply(index)) for index in range(leaves.size()))


def repartition_for_parallelism(
    rows: DataFrame, *key: str, stored: DataFrame | None = None
) -> DataFrame:
    """Repartition a Parquet table if its files have too few splits to use the available cores.

    Each row group is read by one task, so a table with very few leaves most cores idle. A shuffle
    pays off before expensive per-row work such as parsing or formatting text. If `key` matches a
    downstream grouping key, this only moves that shuffle earlier. Large tables are left unchanged.
    For a streaming DataFrame, pass a batch read of its source folder as `stored`.
    """
    spark, stored = rows.sparkSession, rows if stored is None else stored
    size_bytes = input_bytes(stored)
    num_cores = spark.sparkContext.defaultParallelism
    target_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if target_tasks < 2 or size_bytes > num_cores * _MAX_ROW_GROUP_BYTES:
        return rows
    files = [path for path in stored.inputFiles() if path.endswith(".parquet")]
    if not files:
        return rows
    estimated_row_groups = (
        len(files) * FileSystemPath.of_uri(spark, files[0]).row_groups()
    )
    scan_tasks = min(estimated_row_groups, len(files) + size_bytes // _MIN_SPLIT_BYTES)
    return (
        rows.repartition(target_tasks, *key) if 2 * scan_tasks <= target_tasks else rows
    )


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
