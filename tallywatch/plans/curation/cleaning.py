"""Build typed, deduplicated tables from the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import to_the_cent
from tallywatch.functions.numbers import nan_to_null
from tallywatch.functions.text import to_single_line, split_reasons
from tallywatch.functions.times import parse_date, parse_time
from tallywatch.operators.records import deduplicate_by_id
from tallywatch.operators.timeline import Timeline
from tallywatch.plans.transactions import (
    BOOKING_ORDER,
    invalid_reason,
    event_date,
    filter_valid_rows,
)
from tallywatch.sources.inputs import Inputs, read_customers, read_transactions
from tallywatch.sources.tables import Table, resolve_output_folder, write_table


def to_typed_transactions(transactions: DataFrame) -> DataFrame:
    """Return the valid transactions, deduplicated and typed.

    Parses timestamps, rounds amounts to cents, replaces NaN with null and splits fraud reasons
    into an array. A single shuffle both deduplicates the rows and clusters each date into a few
    partitions, sorted by time.
    """
    valid_df = (
        filter_valid_rows(transactions).select("*", event_date()).drop("timestamp")
    )
    timeline = Timeline.of(valid_df, ["event_date"], BOOKING_ORDER)
    return timeline.distinct(valid_df).select(
        "transaction_id",
        "account_id",
        "account_type",
        "event_time",
        "event_date",
        to_the_cent("amount").cast("double").alias("amount"),
        "transaction_type",
        "merchant",
        "location",
        "is_foreign",
        "is_high_risk_country",
        nan_to_null("opening_balance").alias("opening_balance"),
        nan_to_null("closing_balance").alias("closing_balance"),
        "is_fraud",
        split_reasons("fraud_reasons").alias("reasons"),
    )


def find_invalid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the rows rejected by `to_typed_transactions`, unchanged, each with its `reason`."""
    return transactions.withColumn("reason", invalid_reason()).filter(
        F.isnotnull("reason")
    )


@job
def curate_transactions(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load raw transactions into the typed table `curated_transactions`, partitioned by date.

    Each run overwrites only the partitions it has rows for. Rows missing an ID, an account, a
    valid timestamp or a valid amount are written to `transaction_quarantine`.
    """
    transactions = read_transactions(spark, inputs)
    folder = resolve_output_folder(spark, output_dir)
    write_table(
        find_invalid_transactions(transactions), folder, "transaction_quarantine"
    )
    curated = Table(spark, f"{folder}/curated_transactions", partition_by="event_date")
    curated.replace_partitions(to_typed_transactions(transactions))
    return curated.read()


def to_typed_customers(customers: DataFrame) -> DataFrame:
    """Return one row per customer with a single-line address and parsed dates (null if invalid)."""
    return deduplicate_by_id(customers, "customer_id").withColumns(
        {
            "address": to_single_line("address"),
            "dob": parse_date("dob"),
            "created_at": parse_time("created_at"),
        }
    )


@job
def curate_customers(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load raw customers into the typed table `curated_customers`, deduplicated by ID."""
    return write_table(
        to_typed_customers(read_customers(spark, inputs)),
        output_dir,
        "curated_customers",
    )
