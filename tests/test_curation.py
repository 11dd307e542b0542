"""Tests for jobs that maintain a table incrementally across runs."""

import math
from datetime import date
from random import Random

import pytest

from tallywatch.plain_sql import load_statement
from tallywatch.plans.curation.archiving import archive_closed_months
from tallywatch.plans.curation.cleaning import curate_transactions
from tallywatch.plans.curation.compaction import (
    RowCountMismatch,
    compact,
    compact_transactions,
)
from tallywatch.plans.curation.history import customer_history
from tallywatch.plans.curation.merging import merge_messages, merge_new_transactions
from tallywatch.plans.ledger.balances import rebuild_ledger
from tallywatch.plans.reports.sketches import approx_merchant_reach
from tallywatch.sources.inputs import read_transactions
from tallywatch.sources.tables import BatchTable, read_table
from tests.awkward import awkward_tables
from tests.building import (
    account,
    add_file,
    customer,
    make_input_df,
    make_message,
    transaction,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows


def landed(spark, *rows):
    return {"bank_transactions": make_input_df(spark, "bank_transactions", list(rows))}


def test_invalid_rows_are_quarantined_with_reason(spark, tmp_path):
    rows = [
        transaction("good"),
        transaction(None),
        transaction("t2", account_id=None),
        transaction("t3", timestamp="yesterday"),
        transaction("t4", amount=math.nan),
    ]
    curated_df = curate_transactions(spark, landed(spark, *rows), tmp_path)
    assert collect_sorted_rows(curated_df, "transaction_id", "reasons") == [
        ("good", [])
    ]
    quarantine_df = read_table(spark, tmp_path / "transaction_quarantine")
    assert dict(collect_sorted_rows(quarantine_df, "transaction_id", "reason")) == {
        None: "missing_transaction_id",
        "t2": "missing_account_id",
        "t3": "invalid_timestamp",
        "t4": "invalid_amount",
    }


def test_rerun_overwrites_only_its_partitions_and_reads_prune_by_date(spark, tmp_path):
    next_day = {"timestamp": "2025-01-16T00:00:00"}
    initial_inputs = landed(
        spark, transaction("kept"), transaction("replaced", **next_day)
    )
    curate_transactions(spark, initial_inputs, tmp_path)
    curated_df = curate_transactions(
        spark, landed(spark, transaction("new", **next_day)), tmp_path
    )
    assert collect_sorted_rows(curated_df, "transaction_id") == [("kept",), ("new",)]

    # Deliberately corrupt the other partition so the read fails unless it is pruned.
    for path in tmp_path.rglob("event_date=2025-01-15/*.parquet"):
        path.write_bytes(b"")
    single_day_df = curated_df.filter(curated_df.event_date == date(2025, 1, 16))
    assert collect_sorted_rows(single_day_df, "transaction_id") == [("new",)]


@pytest.mark.parametrize("run", [merge_new_transactions, customer_history])
def test_incremental_runs_are_idempotent_and_match_full_load(spark, tmp_path, run):
    messages = awkward_tables()["topic_messages"]
    cutoff = messages[len(messages) // 2]["arrived_at"]
    first_batch = [row for row in messages if row["arrived_at"] < cutoff]
    inputs = write_tables(
        tmp_path, **awkward_tables() | {"topic_messages": first_batch}
    )
    run(spark, inputs, tmp_path / "output")
    add_file(tmp_path, "topic_messages", messages[len(first_batch) :])
    for _ in ("new messages", "nothing new"):
        assert_matches_sql(
            run(spark, inputs, tmp_path / "output"),
            load_statement(run.__name__),
            inputs,
        )


def test_history_from_out_of_order_batches_matches_full_load(spark, tmp_path):
    tables = awkward_tables()
    inputs = write_tables(tmp_path)
    messages = Random(3).sample(tables["topic_messages"], len(tables["topic_messages"]))
    for batch_index in range(3):
        add_file(tmp_path, "topic_messages", messages[batch_index::3])
        add_file(tmp_path, "bank_customers", tables["bank_customers"][batch_index::3])
        history_df = customer_history(spark, inputs, tmp_path / "output")
    assert_matches_sql(history_df, load_statement("customer_history"), inputs)


def test_late_arriving_row_collapses_redundant_versions(spark, tmp_path):
    record = customer("c1", phone="1")
    updates = [
        {"customer_id": "c1", field: record[field]}
        for field in ("name", "email", "phone")
    ]
    messages = [
        make_message(*pair, topic="customers_topic") for pair in enumerate(updates)
    ]
    inputs = write_tables(tmp_path, topic_messages=messages)
    assert customer_history(spark, inputs, tmp_path).count() == 3
    add_file(tmp_path, "bank_customers", [record])
    history_df = customer_history(spark, inputs, tmp_path)
    assert collect_sorted_rows(
        history_df, "version_no", "valid_from", "is_current"
    ) == [(1, None, True)]


def test_merchant_reach_rolls_up_daily_runs_by_month(spark, tmp_path):
    for day, account_ids in [(1, ["a1", "a2"]), (2, ["a9"]), (2, ["a2", "a3"])]:
        timestamp = f"2025-06-0{day}T12:00:00"
        rows = [
            transaction(key, account_id=key, timestamp=timestamp) for key in account_ids
        ]
        reach_df = approx_merchant_reach(spark, landed(spark, *rows), tmp_path)
    assert collect_sorted_rows(reach_df) == [("corner shop", date(2025, 6, 1), 3)]


def test_incremental_and_repeated_archiving_stores_each_row_once(
    spark, awkward_dir, tmp_path
):
    for closing_date in ("2025-03-10", "2025-04-01", "2025-04-01"):
        carry_forward_df = archive_closed_months(
            spark, awkward_dir, tmp_path, closing_date=closing_date
        )
    assert_matches_sql(
        carry_forward_df, load_statement("archive_closed_months"), awkward_dir
    )
    dfs = [
        spark.read.parquet(f"{tmp_path}/{tier}_transactions")
        for tier in ("live", "archived")
    ]
    stored_rows = [
        row for df in dfs for row in collect_sorted_rows(df.drop("event_date"))
    ]
    assert_same_rows(
        stored_rows, collect_sorted_rows(read_transactions(spark, awkward_dir))
    )


def test_merge_counts_inserted_and_skipped_messages(spark, tmp_path):
    target = BatchTable(spark, tmp_path)
    existing_df = make_input_df(spark, "bank_transactions", [transaction("old")])
    target.append(existing_df, target.next_batch())
    payloads = [
        transaction("old", amount=1.0),
        transaction("new"),
        transaction("new"),
        b"broken",
    ]
    messages_df = make_input_df(
        spark, "topic_messages", [make_message(*pair) for pair in enumerate(payloads)]
    )
    assert merge_messages(target, messages_df) == {"inserted": 1, "skipped": 3}
    assert collect_sorted_rows(target.read(), "transaction_id", "amount") == [
        ("new", 100.0),
        ("old", 100.0),
    ]


def test_compaction_preserves_rows_and_respects_target_file_size(
    spark, awkward_dir, tmp_path
):
    large_files_df = compact_transactions(spark, awkward_dir, tmp_path)
    assert set(collect_sorted_rows(large_files_df, "file_count")) == {(1,)}
    small_files_df = compact_transactions(
        spark, awkward_dir, tmp_path, target_file_bytes=4000
    )
    assert max(collect_sorted_rows(small_files_df, "file_count")) > (1,)
    compacted_df = read_table(spark, tmp_path / "compacted_transactions").drop(
        "event_month"
    )
    assert_same_rows(
        collect_sorted_rows(compacted_df),
        collect_sorted_rows(read_transactions(spark, awkward_dir)),
    )


def test_compaction_keeps_existing_table_on_row_count_mismatch(
    spark, tmp_path, monkeypatch
):
    df = make_input_df(
        spark, "bank_transactions", [transaction("t1"), transaction("t2")]
    )
    compact(df.limit(1), tmp_path)
    monkeypatch.setattr(df, "count", lambda: 3)
    with pytest.raises(RowCountMismatch, match="read 3 rows but wrote 2"):
        compact(df, tmp_path)
    assert read_table(spark, tmp_path).count() == 1


def test_deposit_lowers_opening_balance_without_changing_running_balance(spark):
    rows = [
        transaction("t1", amount=0.1),
        transaction("t2", amount=300.0, transaction_type="deposit"),
        transaction("t3", amount=0.2, transaction_type=None),
    ]
    account_inputs = {
        "bank_accounts": make_input_df(spark, "bank_accounts", [account("a1")] * 2)
    }
    ledger_df = rebuild_ledger(spark, landed(spark, *rows, rows[0]) | account_inputs)
    assert collect_sorted_rows(
        ledger_df, "transaction_id", "ledger_opening", "ledger_closing"
    ) == [
        ("t1", 5000.0, 4999.9),
        ("t2", 4699.9, 4999.9),
        ("t3", 4999.9, 4999.7),
    ]
