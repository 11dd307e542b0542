"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.test_bpe import ENCODING
from tests.llm.texts import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    replace_random_words,
    split_words,
)

FOOTER = "Subscribe to our newsletter"
TOXIC_IDS = set(range(5, 360, 6))
COPY_IDS = {1000, 1001}


def make_corpus_rows():
    rng, rows = Random(14), []
    for doc_id in range(360):
        text = random_text(rng, rng.randint(100, 200))
        text = replace_random_words(
            rng, text, rng.choices(INSULTS, k=3 * (doc_id in TOXIC_IDS))
        )
        rows.append(
            (doc_id, text + f"\n{FOOTER}" * (doc_id % 4 == 0), f"site{doc_id % 13}")
        )
    near_duplicates = [
        (1000, rows[1][1].title(), None),
        (1001, f"{rows[2][1]} and more", "site0"),
    ]
    edge_cases = [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 2000)
    ]
    return [
        *rows,
        *near_duplicates,
        *edge_cases,
        rows[3],
        (None, "no id", "site1"),
        (3000, FOOTER, "site2"),
    ]


def write_inputs(spark, input_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels = [(row[0], int(row[0] in TOXIC_IDS)) for row in rows]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return docs


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return its input and each stage's output, keyed by stage name."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = write_inputs(spark, corpus_dir, make_corpus_rows())
    run(spark, corpus_dir, f"{corpus_dir}/output")
    return {"input": docs} | {
        stage: spark.read.parquet(f"{corpus_dir}/output/{stage}") for stage, _ in STAGES
    }


def get_dropped_ids(before, after):
    return {
        doc_id
        for (doc_id,) in set(collect_sorted_rows(before, "doc_id"))
        - set(collect_sorted_rows(after, "doc_id"))
    }


def test_all_stages_except_last_preserve_schema(results):
    for stage, _ in STAGES[:-1]:
        assert results[stage].dtypes == results["input"].dtypes


def test_toxicity_filter_drops_only_toxic_documents(results):
    expected = [row for row in make_corpus_rows() if row[0] not in TOXIC_IDS]
    assert_same_rows(
        collect_sorted_rows(results["toxicity"], "doc_id", "text", "source"), expected
    )


def test_line_dedup_keeps_only_first_footer_occurrence(results):
    deduped_df = results["line_dedup"]
    assert collect_sorted_rows(
        deduped_df.filter(F.col("text").contains(FOOTER)), "doc_id"
    ) == [(0,)]
    assert get_dropped_ids(results["toxicity"], deduped_df) == {3000}
    assert deduped_df.filter("n_chars != length(text)").isEmpty()


def test_near_dedup_keeps_one_document_per_group(results):
    assert get_dropped_ids(results["line_dedup"], results["near_dedup"]) == COPY_IDS


def test_source_mix_preserves_corpus_size_and_follows_weights(results):
    def count_words(stage, *sources):
        rows = collect_sorted_rows(results[stage], "text", "source")
        return sum(
            len(split_words(text))
            for text, source in rows
            if source in sources or not sources
        )

    assert count_words("source_mix") == pytest.approx(
        count_words("near_dedup"), rel=0.02
    )
    assert count_words("source_mix", "site0") / count_words(
        "source_mix", "site1"
    ) == pytest.approx(2.5, rel=0.1)


def test_every_mixed_row_is_tokenized(results):
    expected = [
        (doc_id, ENCODING.encode_ordinary(text), sha256(text.encode()).hexdigest())
        for doc_id, text in collect_sorted_rows(results["source_mix"], "doc_id", "text")
    ]
    assert_same_rows(
        collect_sorted_rows(results["tokens"], "doc_id", "ids", "decoded_sha256"),
        expected,
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert collect_sorted_rows(run(spark, str(tmp_path))) == []
