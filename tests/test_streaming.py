"""Tests that streaming output is consistent across batch boundaries, restarts and failures."""

import shutil
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallywatch.catalog import get_all_jobs
from tallywatch.plain_sql import has_statement, load_statement
from tallywatch.schemas import ACCOUNT, CUSTOMER
from tallywatch.sources.tables import CheckpointMismatchError, read_table
from tallywatch.sources.topics import StreamSettings
from tallywatch.streaming.end_to_end import flag_topics_end_to_end
from tallywatch.streaming.enrichment import retry_unmatched_transactions
from tallywatch.streaming.ledger import stream_running_ledger
from tallywatch.streaming.repeats import drop_local_duplicates
from tallywatch.streaming.runner import StreamingQueryGroup
from tallywatch.streaming.thresholds import stream_live_threshold_flags
from tests.awkward import awkward_tables
from tests.building import (
    account,
    add_file,
    customer,
    make_message,
    transaction,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.interrupting import run_batches_with_replay

STREAM_JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if job.__module__.startswith("tallywatch.streaming") and has_statement(name)
}


@pytest.mark.parametrize(
    "name",
    ["stream_hourly_totals", "stream_velocity_windows", "stream_new_account_activity"],
)
def test_late_data_from_lagging_partition_is_not_dropped(
    spark, sample_dir, tmp_path, name
):
    messages = pq.read_table(f"{sample_dir}/topic_messages.parquet").to_pylist()
    first, second, *others = sorted({row["partition_no"] for row in messages})
    for partition_groups in ([[first], [second]], [others]):
        for partition_ids in partition_groups:
            partition_messages = [
                row for row in messages if row["partition_no"] in partition_ids
            ]
            add_file(tmp_path, "topic_messages", partition_messages)
        result_df = STREAM_JOBS[name](
            spark, tmp_path, tmp_path, stream=StreamSettings(batch_limit=1)
        )
    assert_matches_sql(result_df, load_statement(name), sample_dir)


@pytest.mark.parametrize("name", ["stream_upsert_accounts"])
def test_rejects_existing_tables_without_checkpoint(spark, awkward_dir, tmp_path, name):
    STREAM_JOBS[name](spark, awkward_dir, tmp_path / "output")
    ignore_checkpoints = shutil.ignore_patterns("_progress")
    shutil.copytree(tmp_path / "output", tmp_path / "copy", ignore=ignore_checkpoints)
    with pytest.raises(
        (CheckpointMismatchError, StreamingQueryException), match="saved progress"
    ):
        STREAM_JOBS[name](spark, awkward_dir, tmp_path / "copy")


def test_in_order_batch_does_not_read_existing_ledger(spark, tmp_path):
    first_message = make_message(0, transaction("t1"))
    output_dir = tmp_path / "output"
    inputs = write_tables(
        tmp_path, bank_accounts=[account("a1")], topic_messages=[first_message]
    )
    stream_running_ledger(spark, inputs, output_dir)

    # Corrupt the first batch's files so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes()
        for path in output_dir.glob("ledger/batch_id=0/*.parquet")
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    new_messages = [
        make_message(1, transaction("t1", amount=7.0)),
        make_message(2, transaction("t2")),
    ]
    add_file(tmp_path, "topic_messages", new_messages)
    ledger_df = stream_running_ledger(spark, inputs, output_dir)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_rows(ledger_df) == [
        ("a1", 1, "t1", 5000.0, 4900.0),
        ("a1", 2, "t2", 4900.0, 4800.0),
    ]


def test_retries_only_transactions_that_remain_unmatched(spark, tmp_path):
    unmatched_messages = [
        make_message(n, transaction(f"t{n}", account_id=f"a{n}")) for n in range(3)
    ]
    customers = [customer("c1"), customer("c2")]
    inputs = write_tables(
        tmp_path, bank_customers=customers, topic_messages=unmatched_messages
    )
    for offset, account_updates in [
        (10, [account("a0")]),
        (20, [account("a0", "c2"), account("a1", "c2")]),
    ]:
        account_messages = [
            make_message(*item, topic="accounts_topic")
            for item in enumerate(account_updates, offset)
        ]
        add_file(tmp_path, "topic_messages", account_messages)
        recovered_df = retry_unmatched_transactions(spark, inputs, tmp_path)
    assert collect_sorted_rows(recovered_df, "transaction_id", "customer_id") == [
        ("t0", "c1"),
        ("t1", "c2"),
    ]
    assert collect_sorted_rows(
        read_table(spark, tmp_path / "open_transactions"), "transaction_id"
    ) == [("t2",)]


def test_end_to_end_job_rejects_trigger_interval(spark, awkward_dir):
    with pytest.raises(ValueError, match="no trigger"):
        flag_topics_end_to_end(
            spark, awkward_dir, stream=StreamSettings(trigger_seconds=1)
        )


def test_query_failure_stops_other_queries(spark, awkward_dir):
    def fail_batch(batch_df, batch_id):
        raise RuntimeError("the sink is full")

    with pytest.raises(StreamingQueryException, match="the sink is full"):
        with StreamingQueryGroup(
            spark, awkward_dir, None, StreamSettings(trigger_seconds=0.1)
        ) as query_group:
            query_group.land(query_group.messages(ACCOUNT), "healthy")
            query_group.each_batch(
                query_group.messages(CUSTOMER), "failing", fail_batch
            )
    assert not spark.streams.active


def test_local_deduplication_reduces_duplicates_before_shuffle(spark):
    mostly_null_id = F.when(F.col("id") % 1000 == 0, F.col("id"))
    deduplicated_rows = collect_sorted_rows(
        drop_local_duplicates(
            spark.range(40_000, numPartitions=2).select(mostly_null_id.alias("n"))
        )
    )
    assert set(deduplicated_rows) == {
        (None,),
        *((number,) for number in range(0, 40_000, 1000)),
    }
    assert len(deduplicated_rows) < 50


def test_live_threshold_tracks_amount_quantile_regardless_of_batching(spark, tmp_path):
    rng = Random(4)
    amounts = [round(rng.uniform(0, 200 * offset), 2) for offset in range(600)]
    messages = [
        make_message(offset, {"amount": amount})
        for offset, amount in enumerate(amounts)
    ]
    alerts_df = run_batches_with_replay(
        spark, stream_live_threshold_flags, tmp_path, messages
    )
    assert collect_sorted_rows(alerts_df) == collect_sorted_rows(
        stream_live_threshold_flags(spark, tmp_path)
    )

    historical_amounts = np.array(
        [row.get("amount") for row in awkward_tables()["bank_transactions"]], float
    )
    thresholds = dict(collect_sorted_rows(alerts_df, "msg_offset", "threshold"))
    assert max(thresholds.values()) > 5 * min(thresholds.values())
    for offset, amount in enumerate(amounts):
        amounts_before_hour = [*historical_amounts, *amounts[: offset - offset % 60]]
        quantile = np.nanquantile(amounts_before_hour, 0.95, method="inverted_cdf")
        if offset in thresholds:
            assert quantile <= thresholds[offset] < min(amount, 1.011 * quantile)
        else:
            assert amount <= 1.011 * quantile
