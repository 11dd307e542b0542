"""Lifecycle management for a job's streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.schemas import Entity
from tallywatch.session import session_settings
from tallywatch.sources.files import FileSystemPath
from tallywatch.sources.inputs import Inputs
from tallywatch.sources.scratch import cached, is_local, scratch_scope, create_local_df
from tallywatch.sources.tables import (
    MicroBatch,
    BatchTable,
    CheckpointMismatchError,
    KeyedTable,
    Table,
    resolve_output_folder,
)
from tallywatch.sources.topics import (
    StreamSettings,
    parse_entity_records,
    stream_messages,
)

# Applied unless already set on the session. State is kept in RocksDB because it can outgrow the
# heap. No query here uses a watermark, so no-data micro-batches would only add overhead.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# How long to wait for one query to terminate before polling the next.
_POLL_INTERVAL_SECONDS = 0.5


class StreamingQueryGroup:
    """Context manager that runs a job's streaming queries and stops them together.

    Start queries inside a `with` block. Exiting the block waits for all of them to terminate; if
    one fails, the others are stopped and its exception is raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: Inputs,
        output_dir: str | None,
        settings: StreamSettings,
    ):
        self.spark = spark
        self.inputs = inputs
        self.folder = resolve_output_folder(spark, output_dir)
        self.settings = settings
        self._queries: list[StreamingQuery] = []
        self._schemas: dict[str, StructType] = {}
        self._idle_handlers: dict[
            str, Callable[[DataFrame, MicroBatch | None], object]
        ] = {}

    def __enter__(self) -> StreamingQueryGroup:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._watch()
                for name, handler in self._idle_handlers.items():
                    handler(create_local_df(self.spark, [], self._schemas[name]), None)
        finally:
            for query in self._queries:
                query.stop()

    def path(self, name: str) -> str:
        """Return the path of the named table in the job's output folder."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        """Return the named output table, which is overwritten in full on each write."""
        return Table(self.spark, self.path(name))

    def batches(self, name: str) -> BatchTable:
        """Return the named output table, which is appended to one micro-batch at a time."""
        return BatchTable(self.spark, self.path(name))

    def messages(self, *entities: Entity) -> DataFrame:
        """Return a message stream subscribed to the topics of the given entities."""
        topics = [self.settings.topics.of(entity) for entity in entities]
        return stream_messages(self.spark, self.inputs, self.settings, topics)

    def records(self, entity: Entity, *fields: str) -> DataFrame:
        """Stream the entity's records, optionally only `fields`, with arrival-order columns."""
        return parse_entity_records(
            self.messages(entity), entity, self.settings.topics, *fields
        )

    def land(self, df: DataFrame, name: str) -> None:
        """Append a stream to a Parquet folder exactly once, using the file sink's metadata log."""
        sink_log = FileSystemPath(self.spark, self.path(f"{name}/_spark_metadata"))
        if not self._identity(name).exists() and sink_log.names():
            raise CheckpointMismatchError(self.path(name))
        self._schemas[name] = df.schema
        self._start(
            df.writeStream.format("parquet").option("path", self.path(name)), name
        )

    def landed(self, name: str) -> DataFrame:
        """Read all rows that `land` has committed to a folder, including those of earlier runs."""
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, MicroBatch | None], object],
        output_mode: str = "append",
    ) -> None:
        """Call `handler` for each micro-batch. A batch may be replayed after a restart.

        If no batch runs, `handler` is called once with an empty DataFrame and `None` as the batch,
        so that output tables are still created.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._idle_handlers.pop(name, None)
            query_id = json.loads(self._identity(name).read_text())["id"]
            with scratch_scope(self.spark):
                handler(batch_df, MicroBatch(query_id, batch_id))

        self._schemas[name], self._idle_handlers[name] = df.schema, handler
        self._start(
            df.writeStream.outputMode(output_mode).foreachBatch(process_batch), name
        )

    def route(
        self,
        df: DataFrame,
        name: str,
        split: Callable[[DataFrame], Mapping[str, DataFrame]],
    ) -> None:
        """Fan out each micro-batch to several tables, reading and decoding it only once.

        `split` returns a DataFrame per table name. Each table tracks its committed batches, so a
        restart between two writes creates no duplicates.
        """

        def append_to_tables(batch_df: DataFrame, batch: MicroBatch | None) -> None:
            with cached(batch_df):
                for table_name, table_df in split(batch_df).items():
                    self.batches(table_name).append(table_df, batch)

        self.each_batch(df, name, append_to_tables)

    def keep_current(
        self, aggregates: DataFrame, name: str, key_columns: list[str]
    ) -> KeyedTable:
        """Upsert the rows of a streaming aggregation into a table whenever they change."""
        table = KeyedTable(self.spark, self.path(name), key_columns)

        def upsert_batch(updates: DataFrame, batch: MicroBatch | None) -> None:
            if table.has_batch(batch):
                # Evaluate replayed batches too: the state store commits only fully computed ones.
                updates.write.format("noop").mode("append").save()
            if batch or table.is_empty:
                table.upsert(updates, batch)

        self.each_batch(aggregates, name, upsert_batch, "update")
        return table

    def _identity(self, name: str) -> FileSystemPath:
        """Return the checkpoint metadata file that holds the query's persistent ID."""
        return FileSystemPath(self.spark, self.path(f"_progress/{name}/metadata"))

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        trigger_seconds = self.settings.trigger_seconds
        if trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
        defaults = dict(_STREAM_DEFAULTS)
        if is_local(self.spark):
            # Each shuffle partition has a state store; the default 200 is too many for one machine.
            defaults["spark.sql.shuffle.partitions"] = (
                self.spark.sparkContext.defaultParallelism
            )
        missing_settings = {
            key: defaults[key] for key in defaults if not self.spark.conf.get(key, None)
        }
        with session_settings(self.spark, missing_settings):
            self._queries.append(
                writer.start(checkpointLocation=self.path(f"_progress/{name}"))
            )

    def _watch(self) -> None:
        active_queries = list(self._queries)
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    active_queries.remove(query)
