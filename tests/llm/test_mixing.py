"""Tests for source mixing: target sizes, epochs and weighted sampling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallywatch.llm.mixing import CorpusMix, compute_capped_targets
from tallywatch.session import session_settings
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text, split_words


def test_excess_from_capped_sources_is_redistributed(spark):
    rows = [
        ("tiny", 10, 5.0),
        ("small", 120, 2.0),
        ("big", 800, 1.0),
        ("huge", 900, 2.0),
    ]
    sources = make_df(spark, "source string, source_size long, weight double", rows)
    targets = dict(
        collect_sorted_rows(compute_capped_targets(sources, 990, 3), "source", "target")
    )
    assert targets == pytest.approx({"tiny": 30, "small": 360, "big": 200, "huge": 400})
    assert (
        compute_capped_targets(sources, 1e6, 3)
        .filter("target != 3 * source_size")
        .isEmpty()
    )


@pytest.mark.usefixtures("as_if_large")
def test_mix_allocates_full_epochs_first_and_approximates_targets(spark):
    rng = Random(2)
    sources = ["Z"] * 10 + ["a"] * 150 + ["é"] * 600 + [None] * 240
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [rows[0], (-1, "", "é")]
    docs = documents(spark, rows)
    mix = CorpusMix.of(docs, (5, 2, 1))
    allotments = mix.allotments().collect()
    assert Counter((row.doc_id, row.size) for row in allotments) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )

    sizes = {row.source: row.source_size for row in allotments}
    remaining = sum(sizes.values()) - 3 * sizes["Z"]
    targets = {
        "Z": 3 * sizes["Z"],
        "a": remaining * 2 / 8,
        "é": remaining / 8,
        None: remaining * 5 / 8,
    }
    assert {row.source: row.target for row in allotments} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows, epochs = [
            row for row in allotments if row.source == source
        ], target // sizes[source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 3),
        }

    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    expected_ids = [(row.doc_id,) for row in allotments for _ in range(row.copies)]
    assert_same_rows(collect_sorted_rows(mixed_df, "doc_id"), expected_ids)
    assert_same_rows(
        collect_sorted_rows(CorpusMix.of(docs.repartition(5), (5, 2, 1)).allotments()),
        allotments,
    )


def test_weight_cycle_continues_across_range_partitions(spark):
    sources = [
        *sorted(f"{prefix}{n}" for prefix in "Zaé\uffee🙂" for n in range(40)),
        None,
    ]
    docs = documents(
        spark, [(n, "one two", source) for n, source in enumerate(sources)][::-1]
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        targets = dict(
            collect_sorted_rows(
                CorpusMix.of(docs, (5, 2, 1)).allotments(), "source", "target"
            )
        )
    assert [targets[source] for source in sources] == pytest.approx(
        [3.75, 1.5, 0.75] * 67
    )


def test_documents_are_sampled_in_proportion_to_quality(spark):
    rows = [(n, "same size", "wanted") for n in range(6000)] + [
        (-1, "other", "unlisted")
    ]
    quality = F.lit([1.0, 4.0, None, float("nan"), 0.0, -1.0])[
        F.pmod("doc_id", F.lit(6))
    ]
    mix = CorpusMix.of(
        documents(spark, rows), {"wanted": 1}, share=0.05, quality=quality
    )
    sample_counts = Counter(
        n % 6
        for (n,) in collect_sorted_rows(mix.allotments().filter("taken > 0"), "doc_id")
    )
    assert set(sample_counts) == {0, 1} and sample_counts.total() == 300
    assert 2.5 < sample_counts[1] / sample_counts[0] < 5
