"""Corpus pipeline: filter, clean, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input directory. Every
stage except the last preserves its input schema, including extra columns. All stages handle nulls,
empty text, duplicate rows and empty tables; see each stage's docstring for details.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.bpe import Vocabulary, decode, encode
from tallywatch.llm.corpus import read_corpus_table
from tallywatch.llm.line_dedup import BoilerplateRule, remove_boilerplate_lines
from tallywatch.llm.mixing import CorpusMix
from tallywatch.llm.near_dedup import drop_near_duplicates
from tallywatch.llm.queries import (
    RANKS_FILE,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    TOXICITY_HOLDOUT,
    read_training_labels,
)
from tallywatch.llm.toxicity import ToxicityModel
from tallywatch.llm.words import WORD
from tallywatch.session import job_session
from tallywatch.sources.scratch import materialize, scratch_scope
from tallywatch.sources.tables import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Each row is scored on its text only."""
    model = ToxicityModel.fit(
        docs, read_training_labels(spark, sf_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return docs.filter(model.score(F.col("text")) < TOXICITY_THRESHOLD)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from all but the first document that contains them.

    A line of three or more words is boilerplate if at least four sources share it; shorter lines
    require ten. Documents that lose all their words are dropped, while those that had none pass
    through unchanged. The `n_chars` column is updated if present.
    """
    cleaned_df = remove_boilerplate_lines(
        docs, "source", BoilerplateRule(keep_first=True)
    )
    is_unchanged = F.col("n_removed") == 0
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        new_length = F.length("row.text").cast(n_chars_type)
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(new_length)
        cleaned_df = cleaned_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return cleaned_df.filter(is_unchanged | F.col("row.text").rlike(WORD)).select(
        "row.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80%+ five-word shingle overlap), keeping each cluster's smallest ID.

    Documents with no words or a null ID are not clustered. Rows that share an ID are kept or
    dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, excluding documents with no words."""
    return CorpusMix.of(docs, SOURCE_WEIGHTS).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and the SHA-256 of the decoded bytes. Null text counts as empty.

    The IDs are materialized before decoding. Otherwise each task would need two Python workers,
    which the executors would keep alive for the rest of the session.
    """
    vocabulary = Vocabulary.load(RANKS_FILE)
    return decode(materialize(encode(docs, vocabulary)), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final output.

    Each stage's output is written to a new Parquet directory named after the stage and read back,
    and its scratch space is released. Without `output_dir`, outputs last only for the session.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_root = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("inputs", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="gets a new folder for each stage")
    options = parser.parse_args()
    with job_session("corpus pipeline") as session:
        run(session, options.inputs, options.output)
