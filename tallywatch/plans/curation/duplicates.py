"""Detect duplicate customers that the source resent under a new ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.text import match_name
from tallywatch.functions.times import parse_date, parse_time
from tallywatch.operators.skew import skew_join
from tallywatch.sources.inputs import Inputs, read_customers


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return customers sharing a name and date of birth, with `group_size` and `survivor_id`.

    The surviving record has the earliest `created_at`; null or invalid timestamps sort last.
    """
    match_keys = ["name", "dob"]
    normalized = customers.select(
        "customer_id",
        match_name("name").alias("name"),
        parse_date("dob").alias("dob"),
        parse_time("created_at").alias("created_at"),
    ).dropna(subset=["customer_id", *match_keys])
    deduplicated = normalized.distinct()
    survivor_order = F.struct(F.isnull("created_at"), "created_at", "customer_id")
    groups = deduplicated.groupBy(*match_keys).agg(
        F.min_by("customer_id", survivor_order).alias("survivor_id"),
        F.count("*").alias("group_size"),
    )
    duplicates = skew_join(
        deduplicated, groups.filter("group_size > 1"), match_keys, like=normalized
    )
    return duplicates.select("customer_id", "survivor_id", "group_size")


@job
def duplicate_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find customers registered under multiple IDs and select the surviving ID."""
    return find_duplicate_customers(read_customers(spark, inputs))
