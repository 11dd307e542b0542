"""Exact deduplication against a persistent index of text digests."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from tallywatch.llm.words import SPACES
from tallywatch.operators.skew import skew_join
from tallywatch.sources.buckets import BucketedFolder, get_shuffle_partitions
from tallywatch.sources.files import FileSystemPath
from tallywatch.sources.scratch import materialize

_INDEX_SCHEMA = StructType().add("digest", BinaryType()).add("keep_id", LongType())
_LAYOUT_FILE = "_layout.json"


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256 with whitespace collapsed to single spaces; null counts as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)
    )


class DigestIndex:
    """Maps the `digest` of every text seen so far to `keep_id`, the id of its canonical document.

    The index is a Parquet directory, bucketed and sorted by digest. A new batch is merge-joined
    against it bucket by bucket, so only the batch's digests are shuffled, and only unseen ones
    are appended. The bucket count is fixed when the index is created and defaults to the
    session's number of shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        index_dir = FileSystemPath(spark, path)
        if not (index_dir / _LAYOUT_FILE).exists():
            layout = {"buckets": buckets or get_shuffle_partitions(spark)}
            index_dir.publish_text(_LAYOUT_FILE, json.dumps(layout))
        stored_buckets = json.loads((index_dir / _LAYOUT_FILE).read_text())["buckets"]
        if buckets not in (None, stored_buckets):
            raise ValueError(
                f"The index at {path} has {stored_buckets} buckets, not {buckets}"
            )
        self._files = BucketedFolder(
            spark, index_dir.path, _INDEX_SCHEMA, "digest", stored_buckets
        )

    def entries(self) -> DataFrame:
        """Read the current index entries."""
        return self._files.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch of `doc_id` and `text`, and return a deduplication result for each row.

        `keep_id` is the id already indexed for the text, or else the smallest id with that text
        in the batch; `kept` is true if that is the row's own id. `group_size` is the number of
        rows in the batch with the text, and `text_sha256` is its hex digest. Adding a batch is
        idempotent and returns the same results each time, so a failed run can be retried.

        Null and empty texts are treated as equal. Duplicate rows are each counted and get the
        same result. A row with a null id is kept only if no matching text has an id. Other
        columns are ignored, and an empty batch returns no rows.
        """
        digests = materialize(
            docs.select(
                F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("digest")
            )
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
            )
        ).repartition(self._files.buckets, "digest")
        self._files.append(self.unseen(groups))

        # Most texts are new and unique, so only the duplicates need to be joined back.
        indexed_groups = groups.withColumnRenamed("keep_id", "first_id").join(
            self.entries().hint("merge"), "digest"
        )
        duplicates = materialize(
            indexed_groups.filter("group_size > 1 OR NOT first_id <=> keep_id")
        )
        keep_id = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(
            F.col("keep_id")
        )
        return skew_join(digests, duplicates, "digest", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
