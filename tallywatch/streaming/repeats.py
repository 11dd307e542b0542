"""Deduplication helpers for records that a topic delivers more than once."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.functions.numbers import normalize_zero
from tallywatch.schemas import DOUBLE


def fingerprint(schema: StructType) -> Column:
    """Return a 32-byte SHA-256 hash of the record, used to keep deduplication state small."""
    fields = [
        (
            normalize_zero(field.name).alias(field.name)
            if field.dataType == DOUBLE
            else field.name
        )
        for field in schema
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)).alias("fingerprint")


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, ahead of a streaming `dropDuplicates`.

    Streaming deduplication shuffles every row to the task that holds its key's state, so a
    producer stuck resending one message would overload a single task. This map-side step reduces
    thousands of duplicates to one before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).select(batch.schema.names).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
