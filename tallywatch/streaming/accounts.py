"""Streaming upserts from the accounts topic into the accounts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.operators.records import deduplicate_by_id
from tallywatch.schemas import ACCOUNT, ARRIVAL_ORDER, MESSAGES_SCHEMA
from tallywatch.sources.inputs import Inputs, read_accounts
from tallywatch.sources.tables import KeyedTable
from tallywatch.sources.topics import StreamSettings
from tallywatch.streaming.runner import StreamingQueryGroup

_FIELDS = ACCOUNT.schema.names[1:]


def to_change_records(records: DataFrame) -> DataFrame:
    """Tag each non-null account field with its message's arrival order in `<field>_set_by`."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    return records.filter(F.isnotnull("account_id")).select(
        *ACCOUNT.schema.names,
        F.col("arrived_at").alias("updated_at"),
        *[
            F.when(F.isnotnull(name), arrival_order).alias(f"{name}_set_by")
            for name in _FIELDS
        ],
    )


def merge_changes(changes: DataFrame) -> DataFrame:
    """Merge changes into one row per account, taking the latest non-null value of each field.

    Each field is versioned by its source message, so merging is idempotent and order-independent.
    """
    return changes.groupBy("account_id").agg(
        *[F.max_by(name, f"{name}_set_by").alias(name) for name in _FIELDS],
        F.max("updated_at").alias("updated_at"),
        *[F.max(f"{name}_set_by").alias(f"{name}_set_by") for name in _FIELDS],
    )


def open_accounts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table that `stream_upsert_accounts` maintains in `output_dir`."""
    return KeyedTable(
        spark, f"{output_dir}/current_accounts", ["account_id"], merge_changes
    )


@job
def stream_upsert_accounts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert new and changed accounts into `current_accounts`, seeded from the landed accounts.

    A null field in a message leaves the stored value unchanged. Batches are committed atomically.
    Use `open_accounts_table` to read the table.
    """
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        accounts_table = open_accounts_table(spark, queries.folder)
        if accounts_table.is_empty:
            null_arrival = {
                name: F.lit(None).cast(MESSAGES_SCHEMA[name].dataType)
                for name in ARRIVAL_ORDER
            }
            landed = deduplicate_by_id(read_accounts(spark, inputs), "account_id")
            accounts_table.upsert(to_change_records(landed.withColumns(null_arrival)))
        queries.each_batch(
            to_change_records(queries.records(ACCOUNT)),
            "current_accounts",
            lambda changes, batch: accounts_table.upsert(merge_changes(changes), batch),
        )
    return accounts_table.read().select(*ACCOUNT.schema.names, "updated_at")
