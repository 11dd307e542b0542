"""Topic audits for schema drift and delivery completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import any_of
from tallywatch.functions.json_records import (
    describe_field,
    get_field_entries,
    parse_fields,
)
from tallywatch.operators.records import with_columns_evaluated_once, first_per_key
from tallywatch.operators.timeline import NearestNonNull, Timeline
from tallywatch.schemas import ARRIVAL_ORDER, ENTITIES
from tallywatch.sources.inputs import Inputs, read_messages
from tallywatch.sources.sizes import repartition_for_parallelism
from tallywatch.sources.topics import Topics


def profile_message_fields(messages: DataFrame, topics: Topics = Topics()) -> DataFrame:
    """Return the count and first and last arrival time per topic, top-level field and JSON type."""
    fields = (
        with_columns_evaluated_once(messages, parsed=parse_fields("value"))
        .select(
            "topic",
            "arrived_at",
            F.explode(get_field_entries(F.col("parsed"))).alias("entry"),
        )
        .select("topic", "arrived_at", *describe_field(F.col("entry")))
    )
    in_schema = any_of(
        (F.col("topic") == topics.of(entity))
        & F.col("field_name").isin(entity.schema.names)
        for entity in ENTITIES
    )
    return (
        fields.groupBy("topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("in_schema", in_schema)
    )


@job
def message_field_drift(
    spark: SparkSession, inputs: Inputs, *, topics: Topics = Topics()
) -> DataFrame:
    """List the JSON fields and types seen on each topic to show which fields the schemas drop."""
    return profile_message_fields(
        repartition_for_parallelism(read_messages(spark, inputs)), topics
    )


def build_delivery_report(messages: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate message counts for each topic partition.

    Values are compared by their SHA-256 digests to avoid shuffling the payloads.
    """
    partition_cols = ["topic", "partition_no"]
    offsets = messages.select(
        *partition_cols, "msg_offset", F.isnotnull("value").alias("has_value")
    )
    timeline = Timeline.of(offsets, partition_cols, ["msg_offset"])
    gap_size = F.coalesce(F.col("msg_offset") - F.col("previous") - 1, F.lit(0))
    offset_stats = (
        timeline.before(offsets, previous=NearestNonNull("msg_offset"))
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(gap_size > 0).alias("gap_count"),
            F.sum(gap_size).alias("missing_offsets"),
            F.max(gap_size).alias("largest_gap"),
            F.count_if("has_value").alias("values"),
        )
    )

    digests = messages.filter(F.isnotnull("value")).select(
        F.unhex(F.sha2("value", 256)).alias("digest"), "topic", *ARRIVAL_ORDER
    )
    deduplicated = first_per_key(digests, ["digest", "topic"], ARRIVAL_ORDER)
    unique_counts = deduplicated.groupBy(*partition_cols).agg(
        F.count("*").alias("firsts")
    )
    return (
        offset_stats.join(unique_counts, partition_cols, "left")
        .withColumn("repeated_values", F.col("values") - F.coalesce("firsts", F.lit(0)))
        .drop("values", "firsts")
    )


@job
def topic_delivery_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Audit each topic partition for missing offsets and for messages delivered more than once."""
    return build_delivery_report(read_messages(spark, inputs))
