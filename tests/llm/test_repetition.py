"""Tests for the quality rules against a brute-force n-gram search."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywatch.llm.repetition import QualityRules, check_quality, build_suffix_array
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, split_words


def repeated_ngram_positions(words, length):
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return {
        n + k
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(length)
    }


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    runs = groupby(
        enumerate(sorted(repeated_ngram_positions(words, 7))),
        lambda pair: pair[1] - pair[0],
    )
    spans = [[position for _, position in run] for _, run in runs]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_ngram_positions(words, 5)),
        next(
            length
            for length in range(len(words) + 1)
            if not repeated_ngram_positions(words, length + 1)
        ),
        [{"start": span[0], "length": len(span)} for span in spans],
    )


def make_distinct_words(count, prefix="w"):
    return " ".join(f"{prefix}{n}" for n in range(count))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, -1]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp[:-1]) == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_quality_metrics_match_brute_force(spark):
    rng = Random(3)
    fragments = ["a ", "a ", "b\n", "<é>\t", "A\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a " * 6]),
        (None, texts[0]),
        (0, texts[0]),
    ]
    quality_df = check_quality(documents(spark, rows), QualityRules(passage_words=7))
    assert "Exchange" not in get_physical_plan(quality_df)
    assert_same_rows(
        collect_sorted_rows(quality_df.drop("base_failed", "kept", "covered_fraction")),
        [(doc_id, *measures(text)) for doc_id, text in rows],
    )


def test_text_passes_at_threshold_and_fails_beyond_it(spark):
    def make_repetitive_text(passage_words, total_words):
        passage = make_distinct_words(passage_words, "p")
        return f"{passage} {make_distinct_words(total_words - 2 * passage_words)} {passage}"

    cases = [
        (None, True, False),
        (make_distinct_words(9), True, False),
        (make_distinct_words(10), False, True),
        (make_repetitive_text(5, 50), False, True),
        (make_repetitive_text(5, 49), True, False),
        (make_repetitive_text(30, 400), False, True),
        (make_repetitive_text(30, 399), False, False),
        (make_repetitive_text(200, 100_000), False, True),
        (make_repetitive_text(201, 100_000), False, False),
        ("again " * 200_000, True, False),
    ]
    quality_df = check_quality(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert collect_sorted_rows(quality_df, "doc_id", "base_failed", "kept") == expected
