"""Tests for the corpus reports on sample and empty tables."""

import runpy
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from tallywatch.llm import queries
from tallywatch.plain_sql import load_statement
from tests.comparing import area_under_roc, assert_same_rows, collect_sorted_rows
from tests.llm.test_bpe import ENCODING


def table(input_dir, name):
    return pd.read_parquet(Path(input_dir, f"{name}.parquet"))


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "near_duplicates", "texts_without_boilerplate"]
)
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.register("documents", table(sample_dir, "documents"))
        expected = connection.sql(load_statement(name))
        actual = getattr(queries, name)(spark, sample_dir)
        assert actual.columns == expected.columns
        assert_same_rows(collect_sorted_rows(actual), expected.fetchall())


@pytest.mark.parametrize(
    "report, label, fold, folds, limit, least_area",
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.7, 0.8),
        (queries.quality_scores, "quality", 0, 5, 0.3, 0.95),
    ],
)
def test_classifier_predicts_held_out_labels_without_leakage(
    spark, sample_dir, report, label, fold, folds, limit, least_area
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    labels = table(sample_dir, "labels")
    corrupted_labels = labels.assign(
        **{label: labels[label] != labels.doc_id.map(is_held_out)}
    )
    inputs = {
        "documents": f"{sample_dir}/documents.parquet",
        "labels": spark.createDataFrame(corrupted_labels.astype(int)),
    }
    predictions = report(spark, inputs).toArrow().to_pandas()
    assert sorted(predictions.doc_id) == sorted(table(sample_dir, "documents").doc_id)
    assert predictions.held_out.equals(predictions.doc_id.map(is_held_out))
    assert (predictions.predicted == (predictions.score >= limit)).all()
    held_out = predictions[predictions.held_out].merge(labels)
    assert area_under_roc(held_out.score, held_out[label]) >= least_area
    assert (held_out.predicted == held_out[label]).mean() >= 0.94


def test_token_digests_match_tiktoken(spark, sample_dir):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    expected = []
    for row in table(sample_dir, "documents").itertuples():
        token_ids = ENCODING.encode_ordinary(row.text)
        expected.append(
            (
                row.doc_id,
                len(token_ids),
                hash_text(",".join(map(str, token_ids))),
                hash_text(row.text),
            )
        )
    assert_same_rows(
        collect_sorted_rows(queries.token_round_trip(spark, sample_dir)), expected
    )


def test_every_page_is_archived_without_truncation(spark, sample_dir):
    pages = table(sample_dir, "pages").itertuples()
    actual = collect_sorted_rows(
        queries.archived_pages(spark, sample_dir), "page_id", "payload_bytes"
    )
    assert_same_rows(
        actual, [(page.page_id, len(page.html.encode())) for page in pages]
    )


@pytest.mark.parametrize("report", queries.REPORTS)
def test_empty_tables_produce_no_rows(spark, sample_dir, report):
    table_names = ("documents", "pages", "labels")
    empty_inputs = {
        name: spark.read.parquet(f"{sample_dir}/{name}.parquet").limit(0)
        for name in table_names
    }
    assert collect_sorted_rows(report(spark, empty_inputs)) == []


def test_report_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    args = [
        "run",
        "quality_verdicts",
        "--inputs",
        sample_dir,
        "--output",
        str(tmp_path),
    ]
    monkeypatch.setattr("sys.argv", ["tallywatch.llm", *args])
    runpy.run_module("tallywatch.llm", run_name="__main__")
    output_df = pd.read_parquet(tmp_path / "quality_verdicts")
    assert len(output_df) == len(table(sample_dir, "documents"))
