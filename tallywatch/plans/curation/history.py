"""Slowly changing dimension (SCD Type 2) history of customer contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import any_of
from tallywatch.operators.records import deduplicate_by_id, union_by_name
from tallywatch.operators.skew import skew_join
from tallywatch.operators.timeline import NearestNonNull, Timeline, Sum
from tallywatch.schemas import (
    ARRIVAL_ORDER,
    CONTACT_COLUMNS,
    CUSTOMER,
    MESSAGE_POSITION,
)
from tallywatch.sources.inputs import Inputs, read_customers, read_messages
from tallywatch.sources.scratch import materialize, materialize_with_metrics
from tallywatch.sources.tables import BatchTable, KeyedTable, resolve_output_folder
from tallywatch.sources.topics import Topics, parse_entity_records


def build_contact_versions(change_log: DataFrame) -> DataFrame:
    """Build each customer's contact versions from the change log, in arrival order.

    Rows from the raw table have no arrival time, so they sort first. In a message, null means
    "unchanged".
    """
    timeline = Timeline.of(change_log, ["customer_id"], ARRIVAL_ORDER)
    previous_values = {
        f"earlier_{name}": NearestNonNull(name) for name in CONTACT_COLUMNS
    }
    forward_filled = {
        name: F.coalesce(name, f"earlier_{name}") for name in CONTACT_COLUMNS
    }
    has_changed = any_of(
        ~value.eqNullSafe(F.col(f"earlier_{name}"))
        for name, value in forward_filled.items()
    )
    changes = (
        timeline.before(change_log, earlier_rows=Sum(F.lit(1)), **previous_values)
        .filter((F.col("earlier_rows") == 0) | has_changed)
        .withColumns(forward_filled)
        .select(*change_log.columns)
    )
    numbered = timeline.before(changes, earlier_versions=Sum(F.lit(1)))
    return timeline.after(numbered, valid_to=NearestNonNull("arrived_at")).select(
        "customer_id",
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        *CONTACT_COLUMNS,
        F.col("arrived_at").alias("valid_from"),
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def filter_unapplied_changes(change_log: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the raw rows and messages that have not been applied yet."""
    join_key = F.struct("customer_id", *MESSAGE_POSITION).alias("origin")
    return (
        change_log.select("*", join_key)
        .join(applied.select(join_key), "origin", "anti")
        .drop("origin")
    )


@job
def customer_history(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    topics: Topics = Topics(),
) -> DataFrame:
    """Maintain the SCD Type 2 history of customer contact details in `customer_history`.

    Applied raw rows and messages are stored in `customer_details`. Incremental runs rebuild all
    versions for each customer with an unapplied record, however late it arrives, so the result
    always matches a full refresh. The job is idempotent.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = KeyedTable(
        spark, f"{folder}/customer_history", ["customer_id", "version_no"]
    )
    applied = BatchTable(spark, f"{folder}/customer_details")
    snapshot = deduplicate_by_id(
        read_customers(spark, inputs), "customer_id", *CONTACT_COLUMNS
    )
    messages = read_messages(spark, inputs)
    updates = parse_entity_records(
        messages, CUSTOMER, topics, "customer_id", *CONTACT_COLUMNS
    )
    change_log = materialize(
        union_by_name(snapshot, updates.filter(F.isnotnull("customer_id")))
    )

    batch = applied.next_batch()
    if batch.number:
        new_changes, metrics = materialize_with_metrics(
            filter_unapplied_changes(change_log, applied.read())
        )
        if not metrics["rows"]:
            return history.read()
        affected_customers = materialize(new_changes.select("customer_id").distinct())
        prior_changes = skew_join(
            applied.read(), affected_customers, "customer_id", "semi"
        )
        change_log = materialize(union_by_name(prior_changes, new_changes))
    else:
        new_changes = change_log

    versions = build_contact_versions(change_log)
    stale_versions = None
    if not history.is_empty:
        versions = materialize(versions)
        stale_versions = history.read(new_changes).join(versions, history.key, "anti")
    history.upsert(versions, removed=stale_versions)
    applied.append(new_changes, batch)
    return history.read()
