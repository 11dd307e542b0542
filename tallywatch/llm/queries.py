"""Per-row reports that run each operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.bpe import Vocabulary, encode
from tallywatch.llm.capture_index import build_capture_index
from tallywatch.llm.corpus import in_fold, read_corpus_table
from tallywatch.llm.exact_dedup import DigestIndex
from tallywatch.llm.line_dedup import remove_boilerplate_lines
from tallywatch.llm.minhash import SimilarityConfig
from tallywatch.llm.mixing import CorpusMix
from tallywatch.llm.near_dedup import find_near_duplicate_groups
from tallywatch.llm.quality_classifier import QualityModel
from tallywatch.llm.repetition import check_quality
from tallywatch.llm.toxicity import ToxicityModel
from tallywatch.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from tallywatch.llm.warc import read_warc, write_warc
from tallywatch.sources.inputs import Inputs
from tallywatch.sources.tables import resolve_output_folder

# The fold held out from each classifier's training labels, as (fold index, number of folds).
TOXICITY_HOLDOUT = (1, 3)
QUALITY_HOLDOUT = (0, 5)

# Minimum scores for classifying a document as toxic or as high quality.
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

URL_LIST = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_training_labels(
    spark: SparkSession, inputs: Inputs, name: str, holdout: tuple[int, int]
) -> DataFrame:
    """Read `doc_id` and column `name` (as `label`) from `labels`, excluding the holdout fold."""
    labels = read_corpus_table(spark, inputs, "labels").filter(~in_fold(*holdout))
    return labels.select("doc_id", F.col(name).alias("label"))


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout fold."""
    docs = read_corpus_table(spark, inputs, "documents")
    model = ToxicityModel.fit(
        docs, read_training_labels(spark, inputs, "toxic", TOXICITY_HOLDOUT)
    )
    return _predict_holdout(
        docs, model.score(F.col("text")), TOXICITY_HOLDOUT, TOXICITY_THRESHOLD
    )


def url_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Allow or block each page using the URL list, falling back to rules mined from its verdicts."""
    return classify_urls(read_corpus_table(spark, inputs, "pages"), URL_LIST)


def archived_pages(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    crawled_at: str = "2025-01-01T00:00:00",
) -> DataFrame:
    """Write all pages to WARC with one capture time, read them back and build a sorted index."""
    archive_dir = f"{resolve_output_folder(spark, output_dir)}/archives"
    write_warc(
        read_corpus_table(spark, inputs, "pages"), archive_dir, F.lit(crawled_at)
    )
    index = build_capture_index(read_warc(spark, archive_dir, with_payloads=False))
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return index.select(
        *(f"capture.{name}" for name in fields), "url_key", "capture.captured_at"
    )


def quality_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every document for quality and flag those in the holdout fold."""
    docs = read_corpus_table(spark, inputs, "documents")
    model = QualityModel.fit(
        docs, read_training_labels(spark, inputs, "quality", QUALITY_HOLDOUT)
    )
    return _predict_holdout(
        docs, model.score(F.col("text")), QUALITY_HOLDOUT, QUALITY_THRESHOLD
    )


def source_mix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's word allocation for a corpus-sized mix, capped at three epochs."""
    return CorpusMix.of(
        read_corpus_table(spark, inputs, "documents"), SOURCE_WEIGHTS
    ).allotments()


def near_duplicates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group documents at 85% five-word shingle similarity and keep the first of each group."""
    docs = read_corpus_table(spark, inputs, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(percent=85))


def exact_duplicates(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Add all documents to the output's digest index and return the canonical document for each."""
    index = DigestIndex(
        spark, f"{resolve_output_folder(spark, output_dir)}/digest_index"
    )
    return index.add(read_corpus_table(spark, inputs, "documents"))


def quality_verdicts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute word, symbol and repetition metrics per document and apply the quality rules."""
    return check_quality(read_corpus_table(spark, inputs, "documents")).drop(
        "repeat_spans"
    )


def token_round_trip(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Encode and decode every document, and report its token count and a digest of each form."""
    docs = read_corpus_table(spark, inputs, "documents")
    return encode(docs, Vocabulary.load(RANKS_FILE), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove lines found in at least four sources, or at least ten for lines under three words."""
    cleaned = remove_boilerplate_lines(read_corpus_table(spark, inputs, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", "row.text")


REPORTS = (
    toxicity_scores,
    url_verdicts,
    archived_pages,
    quality_scores,
    source_mix,
    near_duplicates,
    exact_duplicates,
    quality_verdicts,
    token_round_trip,
    texts_without_boilerplate,
)


def _predict_holdout(
    docs: DataFrame, score: Column, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
