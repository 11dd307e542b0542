"""Builders for test input data. All people, accounts and merchants are fictitious."""

import csv
import io
import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallywatch.schemas import DENORMALIZED_SCHEMA, INPUT_SCHEMAS
from tallywatch.sources.scratch import create_local_df

FIRST_ARRIVAL = datetime(2025, 7, 1)


def customer(customer_id: str | None, **overrides: object) -> dict:
    return {
        "customer_id": customer_id,
        "name": f"Person {customer_id}",
        "email": f"{customer_id}@example.com",
        "phone": None,
        "address": f"{customer_id} Test Lane",
        "dob": "1980-02-29",
        "created_at": "2020-01-01T09:00:00",
    } | overrides


def account(
    account_id: str | None, customer_id: str | None = "c1", **overrides: object
) -> dict:
    return {
        "account_id": account_id,
        "customer_id": customer_id,
        "account_type": "checking",
        "account_number": f"TEST-{account_id}",
        "created_at": "2021-01-01T09:00:00",
        "balance": 5000.0,
    } | overrides


def transaction(transaction_id: str | None, **overrides: object) -> dict:
    """Build a transaction that, by default, is legitimate and triggers no rules."""
    return {
        "transaction_id": transaction_id,
        "account_id": "a1",
        "account_type": "checking",
        "timestamp": "2025-01-15T12:00:00",
        "amount": 100.0,
        "transaction_type": "purchase",
        "merchant": "Corner Shop",
        "location": "Testville",
        "is_foreign": False,
        "is_high_risk_country": False,
        "opening_balance": 5000.0,
        "closing_balance": 4900.0,
        "is_fraud": False,
        "fraud_reasons": "",
    } | overrides


def make_message(offset: int, value: dict | bytes | None, **overrides: object) -> dict:
    """Build a message on the transactions topic, arriving `offset` minutes after FIRST_ARRIVAL."""
    return {
        "topic": "transactions_topic",
        "partition_no": 0,
        "msg_offset": offset,
        "arrived_at": FIRST_ARRIVAL + timedelta(minutes=offset),
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
    } | overrides


def to_csv_line(values: Iterable[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def to_export_line(transaction_row: dict, account_row: dict, customer_row: dict) -> str:
    """Format a transaction with its account and customer as one line of a denormalized export."""
    fields = customer_row | account_row | transaction_row
    fields |= {
        "account_type_txn": transaction_row["account_type"],
        "account_type_acct": account_row["account_type"],
        "created_at_acct": account_row["created_at"],
        "created_at_cust": customer_row["created_at"],
    }
    return to_csv_line(fields[name] for name in DENORMALIZED_SCHEMA.names).replace(
        "\n", ", "
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each input table as a directory with one Parquet file; omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def add_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))
