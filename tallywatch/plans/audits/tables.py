"""Audits of the raw tables: control totals, column profiles, orphan rows and consistency checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import holds
from tallywatch.functions.numbers import exceeds, sum_or_zero
from tallywatch.functions.text import has_text
from tallywatch.functions.times import parse_time
from tallywatch.operators.records import deduplicate_by_id, union_by_name
from tallywatch.operators.skew import skew_join
from tallywatch.plans.transactions import deduplicate_transactions
from tallywatch.schemas import ENTITIES, STRING, build_schema
from tallywatch.sources.inputs import (
    Inputs,
    read_accounts,
    read_customers,
    read_input,
    read_transactions,
)
from tallywatch.sources.scratch import materialize, create_local_df
from tallywatch.sources.sizes import repartition_for_parallelism
from tallywatch.sources.tables import write_table


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of control totals for a table whose first column is its ID."""
    row_count = F.count("*")
    id_count = F.count(df.columns[0])
    distinct_id_count = F.count_distinct(df.columns[0])
    fraud_count = (
        F.count_if("is_fraud") if "is_fraud" in df.columns else F.lit(None).cast("long")
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        row_count.alias("row_count"),
        (row_count - id_count).alias("null_id_rows"),
        distinct_id_count.alias("distinct_ids"),
        (id_count - distinct_id_count).alias("repeated_rows"),
        fraud_count.alias("fraud_rows"),
    )


@job
def run_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report a load's control totals: row, distinct ID, duplicate, null ID and fraud counts."""
    totals = [
        compute_control_totals(df, name)
        for name, df in _read_landed_tables(spark, inputs).items()
    ]
    return union_by_name(*totals)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute missing value counts, exact cardinality and maximum length for every column.

    All columns are unpivoted and counted by value, so each table is scanned once.
    """
    group_keys = ["table_name", "column_name"]
    unpivoted = union_by_name(
        *[_unpivot_table(df, name) for name, df in tables.items()]
    )
    value_counts = unpivoted.groupBy(*group_keys, "text", "number").count()
    all_columns = create_local_df(
        unpivoted.sparkSession,
        [(table, name) for table, df in tables.items() for name in df.columns],
        build_schema(table_name=STRING, column_name=STRING),
    )
    is_null = F.isnull("text") & F.isnull("number")
    return (
        union_by_name(value_counts, all_columns)
        .groupBy(*group_keys)
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero("count", is_null).alias("null_count"),
            sum_or_zero("count", ~has_text("text") | F.isnan("number")).alias(
                "blank_count"
            ),
            F.count_if(~is_null).alias("distinct_count"),
            F.max(F.length("text")).cast("long").alias("max_length"),
        )
    )


@job
def profile_landed_columns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile every column of the three raw tables for missing values, cardinality and length."""
    return profile_columns(_read_landed_tables(spark, inputs))


def find_orphan_transactions(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return transactions that match no customer via their account, with the first `cause`."""
    customer_lookup = deduplicate_by_id(
        customers, "customer_id", F.lit(True).alias("has_customer")
    )
    account_lookup = deduplicate_by_id(
        accounts, "account_id", "customer_id", F.lit(True).alias("has_account")
    )
    account_lookup = materialize(
        skew_join(account_lookup, customer_lookup, "customer_id", "left", like=accounts)
    )
    cause = (
        F.when(F.isnull("account_id"), "no_account_id")
        .when(F.isnull("has_account"), "unknown_account")
        .when(F.isnull("customer_id"), "no_customer_id")
        .otherwise("unknown_customer")
    )
    with_id = transactions.filter(F.isnotnull("transaction_id"))
    orphans = skew_join(with_id, account_lookup, "account_id", "left").filter(
        F.isnull("has_customer")
    )
    return deduplicate_transactions(
        orphans, cause.alias("cause"), "account_id", "customer_id", "amount"
    )


@job
def join_loss_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the transactions dropped by denormalization, each with its cause."""
    return find_orphan_transactions(
        read_transactions(spark, inputs),
        read_accounts(spark, inputs),
        read_customers(spark, inputs),
    )


def build_consistency_checks() -> dict[str, Column]:
    """Map each check name to its failure condition."""
    has_reasons = holds(F.col("fraud_reasons") != "")
    return {
        "bad_timestamp": F.isnull("event_time"),
        "bad_amount": ~holds(exceeds("amount", 0)),
        "risk_without_foreign": F.col("is_high_risk_country") & ~F.col("is_foreign"),
        "label_mismatch": F.col("is_fraud") != has_reasons,
        "type_mismatch": F.col("account_type") != F.col("registered_type"),
        "before_opening": F.col("event_time") < F.col("opened_at"),
    }


def find_failed_checks(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per transaction and failed check."""
    account_lookup = deduplicate_by_id(
        accounts,
        "account_id",
        F.col("account_type").alias("registered_type"),
        parse_time("created_at").alias("opened_at"),
    )
    df = transactions.filter(F.isnotnull("transaction_id"))
    df = df.withColumn("event_time", parse_time("timestamp"))
    failures = F.array(
        *[
            F.when(condition, name)
            for name, condition in build_consistency_checks().items()
        ]
    )
    return (
        skew_join(df, account_lookup, "account_id", "left")
        .select("transaction_id", F.explode(failures).alias("check_name"))
        .dropna()
        .distinct()
    )


@job
def transaction_consistency_checks(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Check that raw transactions are consistent internally and with their accounts.

    Writes the failures to `consistency_failures` and reports the failure count per check.
    """
    failures = find_failed_checks(
        read_transactions(spark, inputs), read_accounts(spark, inputs)
    )
    failure_counts = {
        name: F.count_if(F.col("check_name") == name)
        for name in build_consistency_checks()
    }
    return write_table(failures, output_dir, "consistency_failures", **failure_counts)


def _read_landed_tables(spark: SparkSession, inputs: Inputs) -> dict[str, DataFrame]:
    return {
        entity.table: read_input(spark, inputs, entity.table) for entity in ENTITIES
    }


def _unpivot_table(df: DataFrame, table_name: str) -> DataFrame:
    """Unpivot to one row per cell, with strings in `text` and all other types in `number`."""
    cells = []
    for field in df.schema:
        value, null_value = F.col(field.name), F.lit(None)
        text, number = (
            (value, null_value) if field.dataType == STRING else (null_value, value)
        )
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                text.cast("string").alias("text"),
                number.cast("double").alias("number"),
            )
        )
    table_name_col = F.lit(table_name).alias("table_name")
    return repartition_for_parallelism(df).select(
        table_name_col, F.inline(F.array(*cells))
    )
