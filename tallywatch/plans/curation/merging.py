"""Insert-only merge of incoming transactions with the raw transactions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.operators.records import first_per_key
from tallywatch.operators.skew import prefilter_lookup_table
from tallywatch.plans.transactions import deduplicate_transactions
from tallywatch.schemas import ARRIVAL_ORDER, TRANSACTION
from tallywatch.sources.inputs import Inputs, read_messages, read_transactions
from tallywatch.sources.sizes import repartition_for_parallelism
from tallywatch.sources.tables import BatchTable, resolve_output_folder
from tallywatch.sources.topics import Topics, parse_entity_records

log = logging.getLogger(__name__)


def get_new_transactions(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the first record to arrive for each transaction ID not in `existing`."""
    with_id = records.filter(F.isnotnull("transaction_id"))
    deduplicated = first_per_key(with_id, ["transaction_id"], ARRIVAL_ORDER)
    existing_ids = prefilter_lookup_table(
        deduplicated, existing.select("transaction_id"), "transaction_id"
    )
    return deduplicated.join(existing_ids, "transaction_id", "anti").select(
        *TRANSACTION.schema.names
    )


def merge_messages(
    target: BatchTable, messages: DataFrame, topics: Topics = Topics()
) -> dict[str, int]:
    """Insert new transactions from `messages` and return the `inserted` and `skipped` counts.

    Reads only the target's ID column and does not rewrite existing files.
    """
    incoming = messages.filter(F.col("topic") == topics.transactions)
    new_records = get_new_transactions(
        parse_entity_records(incoming, TRANSACTION, topics), target.read()
    )
    inserted = target.append(
        new_records.withColumn("origin", F.lit("topic")), target.next_batch()
    )["rows"]
    counts = {"inserted": inserted, "skipped": incoming.count() - inserted}
    log.info("Merged into %s: %s", target.location.path, counts)
    return counts


@job
def merge_new_transactions(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    topics: Topics = Topics(),
) -> DataFrame:
    """Idempotently merge the topic's transactions into `merged_transactions`.

    The table is initialized from the raw transactions. Existing rows are never updated, and
    `origin` records each row's source: "landed" or "topic".
    """
    target = BatchTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/merged_transactions"
    )
    if not target.numbers():
        initial_load = deduplicate_transactions(read_transactions(spark, inputs))
        target.append(
            initial_load.withColumn("origin", F.lit("landed")), target.next_batch()
        )
    merge_messages(
        target, repartition_for_parallelism(read_messages(spark, inputs)), topics
    )
    return target.read()
