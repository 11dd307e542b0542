"""Tests for WARC round trips and capture index sort order. All pages are synthetic."""

import base64
import gzip
import hashlib
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallywatch.llm.capture_index import build_capture_index, merge_runs, url_key
from tallywatch.llm.warc import RESPONSE, REVISIT, read_warc, write_warc
from tallywatch.session import session_settings
from tests.building import make_df
from tests.comparing import assert_same_rows, largest_task_share, collect_sorted_rows
from tests.llm.texts import with_clashing_columns

TIME = "2025-03-09T02:30:00"


def round_trip_warc(spark, output_dir, rows, **write_options):
    pages_df = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    write_warc(pages_df, str(output_dir), F.lit(TIME), **write_options)
    return read_warc(spark, str(output_dir))


@pytest.mark.usefixtures("as_if_large", "far_time_zone")
def test_pages_round_trip_and_records_are_readable_by_offset(spark, tmp_path):
    # This payload mimics a WARC record boundary.
    fake_boundary = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    cases = [
        (5, "http://a.test/5", "same", REVISIT, -2),
        (-2, "http://a.test/2", "same", RESPONSE, None),
        (-2, "http://a.test/2", "same", RESPONSE, None),
        (None, "http://a.test/", "same", REVISIT, -2),
        (None, "", "alone", RESPONSE, None),
        (7, None, None, RESPONSE, None),
        (8, "http://a.test/x y\r\nWARC-Type: request", "", REVISIT, 7),
        (9, "http://é.test/", fake_boundary, RESPONSE, None),
        (10, "http://a.test/huge", "long page " * 1_700_000, RESPONSE, None),
        (11, "http://a.test/after", "after", RESPONSE, None),
    ]
    records = round_trip_warc(
        spark, tmp_path / "warc", [case[:3] for case in cases]
    ).collect()

    def make_expected_row(page_id, _, html, record_type, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            digest,
            payload if record_type == RESPONSE else None,
        )

    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    actual = [tuple(row[column] for column in columns) for row in records]
    assert_same_rows(actual, [make_expected_row(*case) for case in cases])
    urls = {row.page_id: row.url for row in records}
    assert (
        urls[7] == "about:blank"
        and urls[8] == "http://a.test/x%20y%0D%0AWARC-Type:%20request"
    )
    for row in records:
        gzip_member = (tmp_path / "warc" / row.file).read_bytes()[row.offset :][
            : row.length
        ]
        headers = (
            gzip.decompress(gzip_member)
            .partition(b"\r\n\r\n")[0]
            .decode()
            .split("\r\n")
        )
        assert headers[0] == "WARC/1.1" and row.file.endswith(".warc.gz")
        assert {f"WARC-Target-URI: {row.url}", f"WARC-Date: {TIME}Z"} <= set(headers)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (n, "http://a.test/", html)
        for n, html in enumerate(["abc", "abc", "abé", "abé"])
    ]
    records_df = round_trip_warc(spark, tmp_path / "warc", rows, min_revisit_bytes=4)
    assert collect_sorted_rows(records_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]


def test_writer_rotates_files_at_record_limit(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", f"page {n}") for n in range(100)]
    records_df = round_trip_warc(spark, tmp_path / "warc", rows, file_records=4)
    assert_same_rows(
        collect_sorted_rows(records_df, "page_id", "url"), [row[:2] for row in rows]
    )
    assert max(collect_sorted_rows(records_df.groupBy("file").count(), "count")) == (4,)


def test_reads_external_uncompressed_archive_and_rejects_corrupt_archive(
    spark, tmp_path
):
    def make_record(record_type, block):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Length: {len(block)}"
        return f"{header}\r\n\r\n{block}\r\n\r\n"

    content = (
        make_record("warcinfo", "about")
        + make_record("response", "HTTP/1.0 200\r\n\r\nhi")
    ).encode()
    (tmp_path / "a.warc").write_bytes(content)
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), "page_id", "payload"
    ) == [(None, b"hi")]
    # This archive is intentionally truncated.
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(content)[:-12])
    with pytest.raises(PythonException, match="b.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab", max_size=3), max_size=8), max_size=11))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    merged = merge_runs([iter(sorted(run)) for run in runs])
    assert list(merged) == sorted(line for run in runs for line in run)


def test_url_key_canonicalizes_to_surt_format(spark):
    expected_keys = {
        "https://me@WWW.Example.org:443/A b?Q=1#top": "org,example)/a%20b?q=1",
        "http://shop.example.org": "org,example,shop)/",
        None: ")/",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert (
        dict(collect_sorted_rows(urls_df.select("url", url_key(F.col("url")))))
        == expected_keys
    )


def test_index_is_globally_sorted_and_splits_hot_url_across_partitions(spark):
    rng = Random(5)
    urls = [
        None,
        *["http://busy.test/"] * 20,
        *(f"http://s{n}.test/é{n}" for n in range(20)),
    ]
    timestamps = [
        None,
        *(
            f"2025-01-0{n}T00:00:00{fraction}Z"
            for n in (1, 2)
            for fraction in ("", ".5")
        ),
    ]
    rows = [(rng.choice(urls), rng.choice(timestamps), n % 1500) for n in range(3000)]
    rows += [rows[0]] * 40
    captures_df = make_df(spark, "url string, captured_at string, shard long", rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 170}):
        index_df = build_capture_index(captures_df, shards=6, block_lines=4)
        index_rows = index_df.collect()
        assert largest_task_share(index_df) < 0.3

    assert_same_rows([tuple(row.capture) for row in index_rows], rows)
    positions = [(row.shard, row.position) for row in index_rows]
    sort_keys = [
        (row.url_key, timestamps.index(row.capture.captured_at)) for row in index_rows
    ]
    assert positions == sorted(set(positions)) and sort_keys == sorted(sort_keys)
