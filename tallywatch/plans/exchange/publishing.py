"""Publish customers, accounts and transactions as JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.json_records import encode_record
from tallywatch.operators.records import union_by_name
from tallywatch.schemas import ENTITIES, Entity
from tallywatch.sources.inputs import Inputs, get_input_path, read_input
from tallywatch.sources.sizes import repartition_for_parallelism
from tallywatch.sources.tables import resolve_output_folder
from tallywatch.sources.topics import (
    Topics,
    append_messages_to_folder,
    kafka_sink_options,
)


def to_messages(
    records: DataFrame, entity: Entity, topics: Topics = Topics()
) -> DataFrame:
    """Serialize records with a non-null ID into `topic`, `record_id`, `key` and `value` columns.

    `key` and `value` are UTF-8 bytes. Transactions are keyed by account so that each account's
    messages go to the same partition.
    """
    return records.filter(F.isnotnull(entity.id_column)).select(
        F.lit(topics.of(entity)).alias("topic"),
        F.col(entity.id_column).alias("record_id"),
        F.col(entity.message_key).cast("binary").alias("key"),
        encode_record(entity.schema).cast("binary").alias("value"),
    )


@job
def publish_topic_records(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    brokers: str | None = None,
    topics: Topics = Topics(),
) -> DataFrame:
    """Publish the three landed tables as JSON messages on their topics.

    Messages are written to Kafka if `brokers` is set. Otherwise they are appended to the output
    folder, which the streaming jobs can use as their input. Blocks until all messages are
    delivered, then returns them with keys and values cast to strings.
    """
    tables = [
        repartition_for_parallelism(read_input(spark, inputs, entity.table))
        for entity in ENTITIES
    ]
    messages = union_by_name(
        *[to_messages(df, entity, topics) for df, entity in zip(tables, ENTITIES)]
    )
    if brokers:
        messages.drop("record_id").write.save(
            format="kafka", **kafka_sink_options(brokers)
        )
    else:
        folder = get_input_path(
            resolve_output_folder(spark, output_dir), "topic_messages"
        )
        messages = append_messages_to_folder(messages, folder)
    return messages.select(
        "topic",
        "record_id",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string"),
    )
