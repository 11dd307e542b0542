"""Tests for list-based and mined URL rules. All URLs are synthetic."""

from itertools import combinations, product
from random import Random

import pytest

from tallywatch.llm.queries import URL_LIST
from tallywatch.llm.url_filters import (
    ALLOW,
    BLOCK,
    MiningConfig,
    classify_urls,
    mine_rules,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(make_df(spark, "page_id long, url string", rows))


def examples(spark, rows):
    return make_df(spark, "url string, verdict string", rows)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://EXAMPLE.com/en/1?x#y",
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?to=/en/", "example.com", "", None, ALLOW),
        ("http://net/es/\nmore", "net", "/es/\nmore", "net/es/", BLOCK),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, ALLOW),
        (
            "http://É.ORG/a://example.net/fr/",
            "É.org",
            "/a://example.net/fr/",
            None,
            ALLOW,
        ),
        (
            "http://example.org/" + "a/" * 9999,
            "example.org",
            "/" + "a/" * 9999,
            None,
            ALLOW,
        ),
        ("example.net/fr/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    cases_with_ids = [
        *enumerate(cases),
        (0, cases[0]),
        (None, cases[-1]),
        (None, cases[-1]),
    ]
    classified_df = classify_urls(
        pages(spark, [(n, case[0]) for n, case in cases_with_ids]), URL_LIST
    )
    expected = [(n, *case[1:]) for n, case in cases_with_ids]
    assert_same_rows(
        collect_sorted_rows(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng = Random(4)
    words = ["bets", "cheap", "free", "news", "pills", "win"]
    paths = [set(rng.sample(words, rng.randint(1, 4))) for _ in range(500)]
    block_patterns = [{"cheap", "pills"}, {"free", "win", "news"}, {"bets"}]
    labels = [
        any(pattern <= path for pattern in block_patterns) != (rng.random() < 0.02)
        for path in paths
    ]
    rows = [
        (f"http:///{'/'.join(sorted(path))}/{n}", BLOCK if is_blocked else ALLOW)
        for n, (path, is_blocked) in enumerate(zip(paths, labels))
    ]

    minimal_rules = {}
    for tokens in (
        itemset for size in range(1, 5) for itemset in combinations(words, size)
    ):
        matched_labels = [
            is_blocked for path, is_blocked in zip(paths, labels) if path >= set(tokens)
        ]
        is_minimal = not any(set(rule) < set(tokens) for rule in minimal_rules)
        if (
            is_minimal
            and sum(matched_labels) >= 10
            and sum(matched_labels) / len(matched_labels) >= 0.9
        ):
            minimal_rules[tokens] = (
                sum(matched_labels),
                sum(matched_labels) / len(matched_labels),
            )
    assert len(minimal_rules) >= 3

    noise = [rows[0]] * 200 + [(None, BLOCK), ("http:///news", None)]
    rules_df = mine_rules(
        examples(spark, rows + noise), MiningConfig(min_confidence=0.9)
    )
    expected = [
        ([f"path:{token}" for token in tokens], *metrics)
        for tokens, metrics in minimal_rules.items()
    ]
    assert_same_rows(collect_sorted_rows(rules_df), expected)


def test_mines_jointly_predictive_tokens_after_long_shared_prefix(spark):
    prefix = "a/b/c/d/e/f/g/h"
    url_groups = [
        (f"{prefix}/cheap/pills", BLOCK, 30),
        (prefix, ALLOW, 20),
        ("cheap", ALLOW, 30),
        ("pills", ALLOW, 30),
    ]
    rows = [
        (f"http:///{path}/{n}", verdict)
        for path, verdict, count in url_groups
        for n in range(count)
    ]
    pairs = [("cheap", "pills"), *product(prefix.split("/"), ["cheap", "pills"])]
    expected = [(sorted(f"path:{token}" for token in pair), 30, 1.0) for pair in pairs]
    assert_same_rows(collect_sorted_rows(mine_rules(examples(spark, rows))), expected)


def test_mines_all_minimal_rules_from_mixed_length_urls(spark):
    rng, words = Random(5), "abcdefghijkz"
    paths = [set(rng.sample(words[:-1], rng.randint(2, 11))) for _ in range(300)]
    paths = [path | {"z"} if "a" in path else path for path in paths]
    labels = [
        any(set(pattern) <= path for pattern in ("ab", "cde", "fghi")) for path in paths
    ]
    rows = [
        (f"http:///{'/'.join(sorted(path))}/{n}", BLOCK if is_blocked else ALLOW)
        for n, (path, is_blocked) in enumerate(zip(paths, labels))
    ]

    minimal_rules = {}
    for tokens in (
        itemset
        for size in range(1, len(words) + 1)
        for itemset in combinations(words, size)
    ):
        matched_labels = [
            is_blocked
            for path, is_blocked in zip(paths, labels)
            if path.issuperset(tokens)
        ]
        is_minimal = not any(set(rule) < set(tokens) for rule in minimal_rules)
        if (
            is_minimal
            and sum(matched_labels) >= 10
            and sum(matched_labels) / len(matched_labels) >= 0.95
        ):
            minimal_rules[tokens] = (
                sum(matched_labels),
                sum(matched_labels) / len(matched_labels),
            )
    assert {2, 3, 4} <= set(map(len, minimal_rules))

    expected = [
        ([f"path:{token}" for token in tokens], *metrics)
        for tokens, metrics in minimal_rules.items()
    ]
    assert_same_rows(collect_sorted_rows(mine_rules(examples(spark, rows))), expected)


def test_mined_rules_apply_only_when_no_list_rule_matches(spark):
    prefix = "/".join(first + second for first in "abcdefgh" for second in "abcdefgh")
    blocked = [(f"http://casino.test/{prefix}/{n}", BLOCK) for n in range(20)]
    allowed = [(f"http://library.test/{prefix}/{n}", ALLOW) for n in range(20)]
    urls = [
        "http://my-CASINO.example.org/",
        "http://casino.example.com/",
        "http://a.test/casino",
    ]
    classified_df = classify_urls(
        pages(spark, enumerate(urls)), URL_LIST, examples(spark, blocked + allowed)
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict", "mined_rule") == [
        (0, BLOCK, "host:casino"),
        (1, ALLOW, None),
        (2, ALLOW, None),
    ]
