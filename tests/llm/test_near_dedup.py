"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallywatch.llm.minhash import (
    SimilarityConfig,
    estimate_similarity,
    sketch,
    unpack_signatures,
)
from tallywatch.llm.near_dedup import find_near_duplicate_groups
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    random_text,
    replace_random_words,
    split_words,
)


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicate_groups(rows, threshold_percent):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (n, len(shingles(text)), min(groups[n]), n == min(groups[n]))
        for n, text in rows
    ]


def numbers(start, stop):
    return " ".join(map(str, range(start, stop)))


def make_near_duplicates(rng, size, most_edits):
    text = random_text(rng, 150)
    edits = (rng.choices(VOCABULARY, k=rng.randint(0, most_edits)) for _ in range(size))
    return [replace_random_words(rng, text, words) for words in edits]


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_hash_collisions(bits):
    texts = [
        numbers(n + offset, n + offset + 154)
        for n in range(0, 60_000, 300)
        for offset in (0, 50)
    ]
    sketches = sketch(pa.array(texts), SimilarityConfig(bits=bits))
    signatures = unpack_signatures(sketches.field("signature").to_pylist(), bits)
    estimates = [
        estimate_similarity(signatures[n], signatures[[n + 1]])
        for n in range(0, 400, 2)
    ]
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.015)
        and np.std(estimates) < 0.065
    )
    assert estimate_similarity(signatures[0], signatures[2:]).mean() == pytest.approx(
        0, abs=0.015
    )


def test_lsh_band_collision_rate_at_threshold_matches_theory():
    texts = [
        numbers(n, n + length) for n in range(0, 200_000, 100) for length in (44, 38)
    ]
    config = SimilarityConfig(percent=85)
    bands = np.array(sketch(pa.array(texts), config).field("bands").to_pylist())
    collisions = bands[0::2] == bands[1::2]
    assert collisions.any(axis=1).all()
    assert collisions.mean() == pytest.approx(0.85**config.band_rows, abs=0.01)


def test_grouping_handles_threshold_boundary_and_edge_cases(spark):
    at_threshold = [numbers(0, 104), numbers(0, 89)]
    below_threshold = [numbers(500, 604), numbers(500, 588)]
    variants = [
        "a b c d e f",
        "A B\tC\n D E F",
        "é b",
        "É b",
        "b é",
        "a a a a a",
        "a a a a a a a",
    ]
    long_texts = [numbers(1000, 60_000), numbers(1000, 58_000), numbers(1000, 30_000)]
    rows = list(
        enumerate(
            [
                *at_threshold,
                *below_threshold,
                *variants,
                *long_texts,
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    rows += [rows[0], rows[1], (None, rows[0][1])]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(percent=85))
    )
    assert {(1, 85, 0, False), (3, 84, 3, True)} < set(actual)
    assert_same_rows(actual, brute_force_duplicate_groups(rows, 85))


@pytest.mark.usefixtures("as_if_large")
def test_groups_spanning_multiple_cells_stay_connected(spark):
    rng = Random(6)
    shared_prefix = random_text(rng, 80)
    texts = [
        *make_near_duplicates(rng, 120, most_edits=1),
        *make_near_duplicates(rng, 150, most_edits=6),
        *(numbers(start, start + 104) for start in range(0, 400, 10)),
        *(f"{shared_prefix} {random_text(rng, rng.randint(3, 40))}" for _ in range(60)),
        *(random_text(rng, 50) for _ in range(20)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -50))
    groups_df = find_near_duplicate_groups(documents(spark, rows), cell_documents=12)
    assert_same_rows(
        collect_sorted_rows(groups_df), brute_force_duplicate_groups(rows, 80)
    )
