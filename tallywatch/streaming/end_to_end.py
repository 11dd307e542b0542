"""End-to-end pipeline from raw messages to flagged transactions in a single job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import all_of
from tallywatch.plans.detection.flagging import flag_denormalized
from tallywatch.plans.exchange.denormalize import denormalize, with_owners
from tallywatch.rules import RuleSettings
from tallywatch.schemas import ENTITIES, MESSAGES_SCHEMA
from tallywatch.sources.inputs import Inputs
from tallywatch.sources.tables import write_table
from tallywatch.sources.topics import StreamSettings, latest_records
from tallywatch.streaming.ingest import decode_entities, entity_records
from tallywatch.streaming.runner import StreamingQueryGroup


def landed_parts(decoded: DataFrame) -> dict[str, DataFrame]:
    """Split decoded messages into DataFrames keyed by target table name."""
    return {
        **{
            f"landed_{entity.plural}": entity_records(decoded, entity)
            for entity in ENTITIES
        },
        "unreadable_messages": decoded.filter(_is_unparseable()).select(
            *MESSAGES_SCHEMA.names
        ),
    }


@job
def flag_topics_end_to_end(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Ingest the available messages from all three topics, denormalize them, and flag the result.

    Ingestion resumes from the checkpoint and quarantines unparseable messages in
    `unreadable_messages`. The `denormalized` and `flagged` tables are then rebuilt from all landed
    data, because a new message can change an account's owner or shift the threshold. Every stage
    reports its row count.
    """
    if stream.trigger_seconds is not None:
        raise ValueError(
            "This job flags once the waiting messages are landed; it takes no trigger"
        )
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        is_entity_topic = F.col("topic").isin(*map(stream.topics.of, ENTITIES))
        decoded = decode_entities(
            queries.messages(*ENTITIES).filter(is_entity_topic), stream.topics
        )
        unparseable_payload = F.when(_is_unparseable(), F.col("value"))
        queries.route(
            decoded.withColumn("value", unparseable_payload), "landing", landed_parts
        )

    landed = [queries.batches(f"landed_{entity.plural}").read() for entity in ENTITIES]
    customers, accounts, transactions = map(latest_records, landed, ENTITIES)
    joined = denormalize(
        transactions, with_owners(accounts, customers), like=landed[-1]
    )
    denormalized = write_table(joined, queries.folder, "denormalized")
    return write_table(
        flag_denormalized(denormalized, rules), queries.folder, "flagged"
    )


def _is_unparseable() -> Column:
    return all_of(F.isnull(entity.name) for entity in ENTITIES)
