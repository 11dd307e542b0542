"""Tests for the command-line interface."""

import pytest

from tallywatch.catalog import get_all_jobs
from tallywatch.cli import describe, parse_job_settings, main
from tallywatch.rules import RuleSettings
from tallywatch.sources.tables import read_table
from tallywatch.sources.topics import StreamSettings, Topics
from tallywatch.streaming.scoring import stream_flag_transactions
from tests.building import transaction, write_tables
from tests.comparing import collect_sorted_rows


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_all_jobs())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize("function", get_all_jobs().values())
def test_described_defaults_round_trip_through_settings_parser(function):
    setting_lines = describe(function).partition("\nSettings:\n")[2].splitlines()
    overrides = dict(line.strip().split("=", 1) for line in setting_lines)
    assert parse_job_settings(function, overrides) == parse_job_settings(function, {})


def test_dotted_keys_override_nested_settings():
    overrides = {
        "stream.topics.transactions": "cards",
        "stream.brokers": "host:9092",
        "stream.start": '{"cards": {"0": 5}}',
        "stream.trigger_seconds": "30",
        "rules.blacklisted_merchants": '["A", "B"]',
    }
    assert parse_job_settings(stream_flag_transactions, overrides) == {
        "stream": StreamSettings(
            "host:9092",
            Topics(transactions="cards"),
            '{"cards": {"0": 5}}',
            trigger_seconds=30,
        ),
        "rules": RuleSettings(blacklisted_merchants=("A", "B")),
    }


def test_run_writes_output_under_job_name_and_keeps_session_active(
    spark, tmp_path, capsys
):
    row = transaction("t1", transaction_type="withdrawal", amount=2500.0)
    data_dir = write_tables(tmp_path, bank_transactions=[row])
    options = [
        "--inputs",
        data_dir,
        "--output",
        data_dir,
        "--set",
        "min_share=0.5",
        "--show",
        "5",
    ]
    main(["run", "account_draining_alerts", *options])
    output_df = read_table(spark, tmp_path / "account_draining_alerts")
    assert collect_sorted_rows(output_df) == [("t1", "a1", 0.5, 2500.0)]
    assert "drained_share" in capsys.readouterr().out
