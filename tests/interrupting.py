"""Helpers for running a streaming job in micro-batches with a simulated crash and restart."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallywatch.catalog import Job
from tallywatch.schemas import ARRIVAL_ORDER
from tallywatch.sources.topics import StreamSettings
from tests.awkward import awkward_tables
from tests.building import add_file, write_tables


def get_ordered_messages() -> list[dict]:
    """Return the edge-case messages in broker delivery order."""
    messages = awkward_tables()["topic_messages"]
    return sorted(messages, key=lambda row: [row[column] for column in ARRIVAL_ORDER])


def run_batches_with_replay(
    spark: SparkSession, run: Job, base_dir: Path, messages: list[dict]
) -> DataFrame:
    """Process the messages in three micro-batches, forcing a replay of the second.

    The edge-case input tables are written to `base_dir`, and the job's tables to its `output` subdirectory.
    """
    batch_size = len(messages) // 3
    output_dir = base_dir / "output"
    stream = StreamSettings(batch_limit=1)
    inputs = write_tables(
        base_dir, **awkward_tables() | {"topic_messages": messages[:batch_size]}
    )
    run(spark, inputs, output_dir, stream=stream)
    add_file(base_dir, "topic_messages", messages[batch_size : 2 * batch_size])
    run(spark, inputs, output_dir, stream=stream)

    # Simulate a crash after a batch is written but before it is committed to the checkpoint.
    for filename in ("1", ".1.crc"):
        for commit_file in output_dir.glob(f"_progress/*/commits/{filename}"):
            commit_file.unlink()
    add_file(base_dir, "topic_messages", messages[2 * batch_size :])
    return run(spark, inputs, output_dir, stream=stream)
