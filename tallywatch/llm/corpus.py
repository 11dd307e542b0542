"""Corpus table loading, and document and label helpers shared by several operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.operators.records import last_per_key
from tallywatch.operators.skew import skew_join
from tallywatch.sources.inputs import Inputs, get_input_path
from tallywatch.sources.scratch import materialize
from tallywatch.sources.sizes import repartition_for_parallelism

CORPUS_TABLES = ("documents", "pages", "labels")


def read_corpus_table(
    spark: SparkSession, inputs: Inputs, table_name: str
) -> DataFrame:
    """Read all columns of one of the `CORPUS_TABLES`, repartitioned to use the available cores.

    A DataFrame supplied in `inputs` is returned unchanged.
    """
    source = inputs.get(table_name) if isinstance(inputs, Mapping) else None
    if isinstance(source, DataFrame):
        return source
    return repartition_for_parallelism(
        spark.read.parquet(get_input_path(inputs, table_name))
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    A null id belongs to no fold.
    """
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), num_folds).eqNullSafe(fold)


def get_valid_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null ids, other values and conflicts."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .select("doc_id", F.col("label").cast("int"))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for at most `max_examples` of the valid labels.

    Sampling uses a hash of the id, so it is deterministic across runs. Rows with the same id are
    deduplicated by keeping the text that sorts last.
    """
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return last_per_key(examples, ["doc_id"], ["text"])


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def exclude_doc_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `rejected`, preserving all columns."""
    doc_id = F.col("doc_id").cast("long")
    rejected_ids = materialize(rejected.select(doc_id))
    return skew_join(
        docs.select(doc_id, row_struct()), rejected_ids, "doc_id", "anti"
    ).select("row.*")
