"""Point-in-time screening against large, effective-dated block lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.text import match_name
from tallywatch.operators.skew import skew_join
from tallywatch.plans.transactions import filter_valid_rows
from tallywatch.sources.inputs import Inputs, read_input, read_transactions


def find_blocklisted_transactions(
    transactions: DataFrame, block_lists: DataFrame
) -> DataFrame:
    """Return one row per valid transaction and block list that matched it at event time.

    The merchant list applies to merchants; the location and country lists apply to locations.
    Matching ignores case and surrounding spaces. Only the matches are shuffled for deduplication.
    """
    list_name = F.col("list_name")
    screened_field = F.when(list_name == "merchant", "merchant").when(
        list_name.isin("location", "country"), "location"
    )
    entries = block_lists.withColumns(
        {"field": screened_field, "name": match_name("entry")}
    )
    unpivoted = (
        filter_valid_rows(transactions)
        .unpivot(
            ["transaction_id", "event_time"], ["merchant", "location"], "field", "name"
        )
        .withColumn("name", match_name("name"))
    )
    already_listed = F.isnull("listed_at") | (F.col("listed_at") <= F.col("event_time"))
    not_delisted = F.isnull("delisted_at") | (
        F.col("delisted_at") > F.col("event_time")
    )
    matches = skew_join(unpivoted, entries, ["field", "name"]).filter(
        already_listed & not_delisted
    )
    return matches.groupBy("transaction_id", "list_name").agg(
        F.count_distinct("entry_id").alias("entry_count"),
        F.min("entry_id").alias("first_entry_id"),
    )


@job
def screen_block_lists(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Screen each transaction against the block lists as of its event time."""
    block_lists = read_input(spark, inputs, "block_lists")
    return find_blocklisted_transactions(read_transactions(spark, inputs), block_lists)
