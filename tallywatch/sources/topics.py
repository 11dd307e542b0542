"""Message topics backed by Kafka or by a Parquet folder that emulates it.

Both sources produce rows matching `schemas.MESSAGES_SCHEMA`. Kafka requires Spark's
`spark-sql-kafka` connector on the classpath.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.functions.json_records import (
    validate_record,
    parse_record,
    add_end_marker,
)
from tallywatch.functions.times import to_utc_ntz, timestamp_literal
from tallywatch.operators.records import with_columns_evaluated_once, last_per_key
from tallywatch.schemas import ARRIVAL_ORDER, MESSAGES_SCHEMA, Entity
from tallywatch.sources.files import FileSystemPath
from tallywatch.sources.inputs import Inputs, get_input_path
from tallywatch.sources.scratch import write_with_metrics
from tallywatch.sources.sizes import repartition_for_parallelism

# Number of low bits that monotonically_increasing_id() uses for the row number in a partition.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class Topics:
    """The topic name for each entity."""

    customers: str = "customers_topic"
    accounts: str = "accounts_topic"
    transactions: str = "transactions_topic"

    def of(self, entity: Entity) -> str:
        return getattr(self, entity.plural)


@dataclass(frozen=True)
class StreamSettings:
    """Source and trigger configuration for a streaming job.

    Attributes:
        brokers: Kafka bootstrap servers. If unset, the `topic_messages` input is streamed.
        topics: The topic names.
        start: Starting position for the first run: "earliest" or an ISO arrival time. Kafka also
            accepts "latest" or a JSON map of offsets. Later runs resume from the checkpoint.
        trigger_seconds: Processing-time trigger interval. If unset, the job processes all
            available messages and stops.
        batch_limit: Maximum number of files (folder) or messages (Kafka) per micro-batch.
        options: Additional source options, such as Kafka's `minPartitions` or security settings.
    """

    brokers: str | None = None
    topics: Topics = Topics()
    start: str = "earliest"
    trigger_seconds: float | None = None
    batch_limit: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def start_time(self) -> datetime | None:
        is_offset_spec = self.start in ("earliest", "latest") or self.start.startswith(
            "{"
        )
        return None if is_offset_spec else datetime.fromisoformat(self.start)


def kafka_options(settings: StreamSettings, topics: Sequence[str]) -> dict[str, str]:
    """Build Kafka source options for `topics`, or for all non-internal topics if it is empty."""
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": "(?!__).*"}
    )
    options = {"kafka.bootstrap.servers": settings.brokers, **subscription}
    if settings.start_time:
        start_ms = int(settings.start_time.replace(tzinfo=UTC).timestamp() * 1000)
        options["startingTimestamp"] = str(start_ms)
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = settings.start
    if settings.batch_limit:
        options["maxOffsetsPerTrigger"] = str(settings.batch_limit)
    return options | settings.options


def folder_options(settings: StreamSettings) -> dict[str, str]:
    """Build file source options, raising `maxFileAge` so late-arriving files are not skipped."""
    options = {"maxFileAge": "36500d"}
    if settings.batch_limit:
        options["maxFilesPerTrigger"] = str(settings.batch_limit)
    return options | settings.options


def kafka_sink_options(brokers: str) -> dict[str, str]:
    """Build Kafka sink options for idempotent writes acknowledged by all in-sync replicas."""
    return {
        "kafka.bootstrap.servers": brokers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }


def append_messages_to_folder(messages: DataFrame, path: str) -> DataFrame:
    """Append rows with `topic` and `value` to a message folder and return the written rows.

    Each write task acts as a topic partition, with offsets starting above the folder's maximum.
    The next offset is cached in a marker file, so the folder is rescanned only if its files change.
    """
    spark = messages.sparkSession
    first_offset = (
        _get_next_offset(spark, path) if FileSystemPath(spark, path).exists() else 0
    )
    with_offsets = messages.withColumns(
        {
            "partition_no": F.spark_partition_id().cast("long"),
            "msg_offset": F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS
            + first_offset,
            "arrived_at": to_utc_ntz(F.current_timestamp()),
        }
    )
    next_offset = F.coalesce(F.max("msg_offset") + 1, F.lit(first_offset))
    metrics = write_with_metrics(
        with_offsets, lambda df: df.write.parquet(path, "append"), next=next_offset
    )
    if not (marker := _offset_marker_path(spark, path)).exists():
        marker.parent.publish_text(marker.name, str(metrics["next"]))
    return (
        spark.read.schema(with_offsets.schema)
        .parquet(path)
        .filter(F.col("msg_offset") >= first_offset)
    )


def _get_next_offset(spark: SparkSession, path: str) -> int:
    if (marker := _offset_marker_path(spark, path)).exists():
        return int(marker.read_text())
    (max_offset,) = (
        spark.read.schema(MESSAGES_SCHEMA)
        .parquet(path)
        .select(F.max("msg_offset"))
        .first()
    )
    return 0 if max_offset is None else max_offset + 1


def _offset_marker_path(spark: SparkSession, path: str) -> FileSystemPath:
    """Return the next-offset marker path, keyed by a hash of the folder's current file list."""
    files = sorted(spark.read.schema(MESSAGES_SCHEMA).parquet(path).inputFiles())
    return FileSystemPath(
        spark, f"{path}/_next_offsets/{sha256(' '.join(files).encode()).hexdigest()}"
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema, with arrival times in UTC."""
    return records.select(
        "topic",
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz("timestamp").alias("arrived_at"),
        "value",
    )


def stream_messages(
    spark: SparkSession, inputs: Inputs, settings: StreamSettings, topics: Sequence[str]
) -> DataFrame:
    """Return a stream of messages from `topics`. The folder source is not filtered by topic."""
    if settings.brokers:
        return from_kafka(
            spark.readStream.load(format="kafka", **kafka_options(settings, topics))
        )
    if settings.start != "earliest" and not settings.start_time:
        raise ValueError(
            'A folder can be streamed from "earliest" or from an arrival time'
        )

    source = FileSystemPath(spark, get_input_path(inputs, "topic_messages"))
    if not source.exists():
        raise FileNotFoundError(f"There are no messages at {source.path}")
    # The file stream source rejects a single-file path but accepts a glob matching only that file.
    path = (
        source.path if source.is_folder() else f"{source.path[:-1]}[{source.path[-1]}]"
    )
    messages = spark.readStream.load(
        path, "parquet", MESSAGES_SCHEMA, **folder_options(settings)
    )
    if settings.start_time:
        messages = messages.filter(
            F.col("arrived_at") >= timestamp_literal(settings.start)
        )
    return repartition_for_parallelism(
        messages, stored=spark.read.schema(MESSAGES_SCHEMA).parquet(source.path)
    )


def decode(messages: DataFrame, **topic_schemas: tuple[str, StructType]) -> DataFrame:
    """Add a struct column for each `name=(topic, schema)`, parsing every message once.

    The column holds the parsed record, or null for other topics and unparseable messages.
    """
    terminated_json = F.col("_sealed")
    parsed_columns = {
        f"_{name}": F.when(
            F.col("topic") == topic, parse_record(terminated_json, schema)
        )
        for name, (topic, schema) in topic_schemas.items()
    }
    validated_columns = {
        name: F.when(
            F.col("topic") == topic,
            validate_record(terminated_json, F.col(f"_{name}"), schema),
        )
        for name, (topic, schema) in topic_schemas.items()
    }
    parsed = messages.withColumn("_sealed", add_end_marker("value")).withColumns(
        parsed_columns
    )
    return with_columns_evaluated_once(parsed, **validated_columns).drop(
        "_sealed", *parsed_columns
    )


def parse_entity_records(
    messages: DataFrame, entity: Entity, topics: Topics, *fields: str
) -> DataFrame:
    """Parse each message on the entity's topic into arrival-order columns and record fields.

    Passing only the required `fields` cuts parsing cost by up to half. An unparseable message
    yields null in every record field.
    """
    topic = topics.of(entity)
    schema = entity.fields(*fields)
    decoded = decode(messages.filter(F.col("topic") == topic), record=(topic, schema))
    return decoded.select(*ARRIVAL_ORDER, *[f"record.{name}" for name in schema.names])


def latest_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest record for each ID by arrival order, treating null arrivals as oldest."""
    records_with_id = records.filter(F.isnotnull(entity.id_column))
    return last_per_key(records_with_id, [entity.id_column], ARRIVAL_ORDER).drop(
        *ARRIVAL_ORDER
    )
