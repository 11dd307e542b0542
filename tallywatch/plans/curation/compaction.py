"""Compact the small files written by streaming ingestion into a few large files per month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import is_money, sum_money
from tallywatch.functions.times import month_label
from tallywatch.session import session_settings
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.sizes import estimate_size_bytes
from tallywatch.sources.tables import Table, resolve_output_folder

DEFAULT_FILE_BYTES = 256 * 1024**2

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION = 2


class RowCountMismatch(RuntimeError):
    """Raised when the compacted row count differs from the source row count."""


def compact(
    source_df: DataFrame, path: str, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Overwrite the table at `path` with target-sized files, partitioned by `event_month`.

    The row count of the new files is validated before they are published. Readers see the old
    table until then, and it stays in place if validation fails or the job is interrupted.
    """
    expected = source_df.count()

    def validate_row_count(written_df: DataFrame) -> None:
        if (actual := written_df.count()) != expected:
            raise RowCountMismatch(
                f"Compaction read {expected} rows but wrote {actual}"
            )

    rows_per_file = max(
        1, target_file_bytes * expected // max(1, estimate_size_bytes(source_df))
    )
    spark_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_file_bytes
        * _SHUFFLE_EXPANSION,
        "spark.sql.files.maxRecordsPerFile": rows_per_file,
    }
    with_month = source_df.withColumn("event_month", month_label("timestamp"))
    table = Table(source_df.sparkSession, path, partition_by="event_month")
    with session_settings(source_df.sparkSession, spark_conf):
        table.replace(
            with_month.hint("rebalance", "event_month"), check=validate_row_count
        )
    return table.read()


def compute_monthly_totals(compacted: DataFrame) -> DataFrame:
    """Compute control totals and the file count for each month of a compacted table."""
    totals = compacted.groupBy("event_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("distinct_ids"),
        sum_money("amount", is_money("amount")).cast("double").alias("total_amount"),
    )
    files = compacted.select("event_month", F.input_file_name()).distinct()
    file_counts = files.groupBy("event_month").agg(F.count("*").alias("file_count"))
    return totals.join(file_counts, "event_month")


@job
def compact_transactions(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact the raw transactions into `compacted_transactions`, partitioned by month.

    No rows are added, dropped or changed, and the landing folder is not modified. Returns the
    control totals for each month.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/compacted_transactions"
    return compute_monthly_totals(
        compact(read_transactions(spark, inputs), path, target_file_bytes)
    )
