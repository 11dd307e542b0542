"""Assertion helpers and metrics for test results."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.schemas import INPUT_SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, counting duplicates, with a tolerance for floats."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns, f"found {df.columns}, expected {columns}"
    assert_same_rows(collect_sorted_rows(df), expected)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Return ROC AUC: the probability that a fraud outscores a legitimate row, ties counting half."""
    ranks = scores[labels.notna()].rank()
    is_fraud = labels.dropna().astype(bool)
    n_fraud = is_fraud.sum()
    n_legit = (~is_fraud).sum()
    return (ranks[is_fraud].sum() - n_fraud * (n_fraud + 1) / 2) / (n_fraud * n_legit)


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        partition_id
        for *_, partition_id in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator that counts rows read across all passes."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Count the rows read by file scans that include `column`. Requires AQE to be disabled."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    matching_scans = [scan for scan in scans if column in scan.schema().names()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string.

    `DataFrame.explain` prints to stdout, which cannot be captured per thread.
    """
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.8g}" for value in row if isinstance(value, float)
    ]
