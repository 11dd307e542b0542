"""Tests for boilerplate removal, checked against exact distinct site counts."""

from collections import defaultdict
from random import Random

import pytest

from tallywatch.llm.line_dedup import BoilerplateRule, remove_boilerplate_lines
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents

DOCS_WITH_SHARED_LINES = [
    (1, "first\nAccept cookies\n\nown footer", "a"),
    (2, "  Accept cookies\r\nsecond\n\nAccept cookies", "b"),
    (3, "Accept cookies", "c"),
    (3, "Accept cookies", "c"),
    (None, "nameless\nAccept cookies\nown footer", None),
    (4, "own footer\n\nown footer\naccept cookies", "c"),
]


def test_removes_only_lines_on_enough_distinct_sites(spark):
    edge_cases = [(10 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, DOCS_WITH_SHARED_LINES + edge_cases)
    result = remove_boilerplate_lines(docs, rule=BoilerplateRule(min_sites=3))
    assert result.select("row.*").columns == docs.columns
    cleaned = [
        (1, "first\n\nown footer", 1),
        (2, "second\n", 2),
        (3, "", 1),
        (3, "", 1),
        (None, "nameless\nown footer", 1),
        (4, "own footer\n\nown footer\naccept cookies", 0),
    ]
    unchanged = [(doc_id, text, 0) for doc_id, text, _ in edge_cases]
    assert_same_rows(
        collect_sorted_rows(result, "row.doc_id", "row.text", "n_removed"),
        cleaned + unchanged,
    )


def test_phrases_have_lower_site_threshold_than_short_lines(spark):
    cases = [
        ("All rights reserved.", 4, 1),
        (" Released\tunder the MIT License.\r", 8, 1),
        ("Seen on three sites only.", 3, 0),
        ("  Thank  you. ", 9, 0),
        ("Home", 10, 1),
    ]
    rows = [
        (line, f"site{n}", n_removed)
        for line, n_sites, n_removed in cases
        for n in range(n_sites)
    ]
    result = remove_boilerplate_lines(
        documents(spark, [(n, *row[:2]) for n, row in enumerate(rows)])
    )
    expected = [(n, row[2]) for n, row in enumerate(rows)]
    assert_same_rows(collect_sorted_rows(result, "row.doc_id", "n_removed"), expected)


def test_keep_first_retains_line_in_first_document(spark):
    result = remove_boilerplate_lines(
        documents(spark, DOCS_WITH_SHARED_LINES),
        rule=BoilerplateRule(3, keep_first=True),
    )
    expected = [(1, 0), (2, 2), (3, 1), (3, 1), (4, 0), (None, 1)]
    assert collect_sorted_rows(result, "row.doc_id", "n_removed") == expected


@pytest.mark.usefixtures("as_if_large")
def test_removal_is_exact_near_threshold_with_low_precision_sketch(spark):
    rng, lines_by_site = Random(1), defaultdict(list)
    for n_sites in [*range(190, 211), 1, 30, 400, 600]:
        for site in rng.sample(range(600), n_sites):
            lines_by_site[site].append(n_sites)
    rows = [
        (site, "\n".join(map(str, lines)), f"site{site}")
        for site, lines in lines_by_site.items()
    ]
    result = remove_boilerplate_lines(
        documents(spark, rows), rule=BoilerplateRule(200, precision=7)
    )
    expected = [
        (site, "\n".join(str(n) for n in lines if n < 200))
        for site, lines in lines_by_site.items()
    ]
    assert_same_rows(collect_sorted_rows(result, "row.doc_id", "row.text"), expected)
