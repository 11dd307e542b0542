"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pytest

from tallywatch.plain_sql import expand_includes
from tallywatch.plans.reports.sketches import (
    approx_amount_percentiles,
    approx_heavy_hitters,
    approx_merchant_reach,
)
from tallywatch.streaming.thresholds import stream_approx_threshold
from tests.comparing import assert_matches_sql, run_sql
from tests.interrupting import get_ordered_messages, run_batches_with_replay


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact(sql, input_dir):
    """Run a query and return its last column, keyed by a tuple of the other columns."""
    return {
        tuple(key): value for *key, value in run_sql(expand_includes(sql), input_dir)[1]
    }


def assert_near_quantile(estimate, values, quantile, rank_error):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_percentile_estimates_are_within_rank_error(spark, tables):
    amounts_by_type = exact(
        "SELECT transaction_type, list(amount) FROM bank_transactions"
        " WHERE NOT isnan(amount) GROUP BY ALL",
        tables,
    )
    rows = approx_amount_percentiles(spark, tables).collect()
    assert len(rows) == 4 * len(amounts_by_type)
    for transaction_type, percentile, count, estimate in rows:
        assert count == len(amounts_by_type[transaction_type,])
        assert_near_quantile(
            estimate, amounts_by_type[transaction_type,], percentile / 100, 0.001
        )


def test_heavy_hitters_match_exact_counts(spark, tables):
    expected_sql = """
        SELECT
            field_name, field_value, count(*) AS count_estimate,
            (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS total_rows
        FROM bank_transactions
        UNPIVOT (field_value FOR field_name IN (account_id, merchant, location))
        GROUP BY field_name, field_value
        QUALIFY 200 * count_estimate >= total_rows
    """
    assert_matches_sql(approx_heavy_hitters(spark, tables), expected_sql, tables)


def test_monthly_reach_approximates_distinct_account_count(spark, tables):
    exact_counts = exact(
        """
        SELECT
            ${match_name:merchant} AS name,
            date_trunc('month', ${parse_time:timestamp})::DATE AS day,
            count(DISTINCT account_id)
        FROM bank_transactions
        WHERE name IS NOT NULL AND day IS NOT NULL AND account_id IS NOT NULL
        GROUP BY ALL
        """,
        tables,
    )
    reach_df = approx_merchant_reach(spark, tables)
    estimates = {
        (merchant, month): estimate for merchant, month, estimate in reach_df.collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_daily_thresholds_stay_within_rank_error_across_batches_and_restart(
    spark, tmp_path
):
    thresholds_df = run_batches_with_replay(
        spark, stream_approx_threshold, tmp_path, get_ordered_messages()
    )
    amounts_by_day = exact(
        "SELECT arrived_at::DATE, list(amount) FROM ${transaction_messages}"
        " WHERE NOT isnan(amount) GROUP BY ALL",
        tmp_path,
    )
    assert thresholds_df.count() == len(amounts_by_day)
    for day, count, threshold in thresholds_df.collect():
        assert count == len(amounts_by_day[day,])
        assert_near_quantile(threshold, amounts_by_day[day,], 0.95, 0.005)
