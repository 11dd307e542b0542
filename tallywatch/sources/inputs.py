"""Read a job's input tables and validate them against their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywatch.schemas import ACCOUNT, CUSTOMER, INPUT_SCHEMAS, TRANSACTION
from tallywatch.sources.tables import read_table

# A folder with each table at <name>.parquet, or a mapping from table name to path or DataFrame.
Inputs = str | Mapping[str, str | DataFrame]


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the schema's columns, or raise `SchemaError` listing all missing or mistyped ones."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if (expected_type := field.dataType.simpleString())
        != actual_types.get(field.name)
    ]
    if mismatches:
        raise SchemaError(f"Table {table_name} cannot be used: {'; '.join(mismatches)}")
    return df if df.columns == schema.names else df.select(*schema.names)


def get_input_path(inputs: Inputs, table_name: str) -> str:
    """Return the path of the named input table."""
    if not isinstance(inputs, Mapping):
        return f"{str(inputs).rstrip('/')}/{table_name}.parquet"
    if table_name not in inputs or isinstance(inputs[table_name], DataFrame):
        raise KeyError(f"This job needs a path for the table {table_name}")
    return str(inputs[table_name])


def read_input(spark: SparkSession, inputs: Inputs, table_name: str) -> DataFrame:
    """Read and validate an input: plain Parquet, a stream's landing folder, or a job's output."""
    df = inputs.get(table_name) if isinstance(inputs, Mapping) else None
    if not isinstance(df, DataFrame):
        df = read_table(spark, get_input_path(inputs, table_name))
    return require_columns(df, INPUT_SCHEMAS[table_name], table_name)


def read_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read raw customers, including duplicates and invalid records."""
    return read_input(spark, inputs, CUSTOMER.table)


def read_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read raw accounts, including duplicates and invalid records."""
    return read_input(spark, inputs, ACCOUNT.table)


def read_transactions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read raw transactions, including duplicates and invalid records."""
    return read_input(spark, inputs, TRANSACTION.table)


def read_messages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the stored topic messages as a batch DataFrame."""
    return read_input(spark, inputs, "topic_messages")
