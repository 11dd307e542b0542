"""Tests for exact deduplication with the digest index, within and across batches."""

from hashlib import sha256

import pytest

from tallywatch.llm.exact_dedup import DigestIndex
from tests.building import make_df
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm.texts import documents


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_after_collapsing_whitespace(spark, tmp_path):
    long_text = "word " * 100_000
    cases = [
        (7, "a b", "a b", 3, 5, False),
        (3, "a \t\r\n b", "a b", 3, 5, True),
        (3, "a \t\r\n b", "a b", 3, 5, True),
        (9, "a\x0bb", "a b", 3, 5, False),
        (None, "a b", "a b", 3, 5, False),
        (1, " a b", " a b", 1, 1, True),
        (2, "A b", "A b", 2, 1, True),
        (None, "a\u00a0b", "a\u00a0b", None, 1, True),
        (5, None, "", 4, 2, False),
        (4, "", "", 4, 2, True),
        (6, long_text + "x", long_text + "x", 6, 1, True),
        (8, long_text + "y", long_text + "y", 8, 1, True),
    ]
    result = DigestIndex(spark, tmp_path).add(
        documents(spark, [case[:2] for case in cases])
    )
    expected = [
        (case[0], *case[3:], sha256(case[2].encode()).hexdigest()) for case in cases
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_add_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    path = tmp_path / "it's an index"
    assert (
        collect_sorted_rows(
            DigestIndex(spark, path, buckets=4).add(documents(spark, []))
        )
        == []
    )
    DigestIndex(spark, path).add(documents(spark, [(10, "old"), (11, "other")]))
    for _ in range(2):
        result = DigestIndex(spark, path).add(
            documents(spark, [(1, "old"), (2, "new")])
        )
        assert collect_sorted_rows(result, "doc_id", "keep_id", "kept") == [
            (1, 10, False),
            (2, 2, True),
        ]
    assert sorted(collect_sorted_rows(spark.read.parquet(str(path)), "keep_id")) == [
        (2,),
        (10,),
        (11,),
    ]
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, path, buckets=8)

    plan = get_physical_plan(
        DigestIndex(spark, path).unseen(make_df(spark, "digest binary", [(b"x",)]))
    )
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("hashpartitioning") == 1
