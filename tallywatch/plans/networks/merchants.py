"""Fraud analysis on the bipartite graph of accounts and merchants."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import holds
from tallywatch.functions.text import has_text, match_name
from tallywatch.operators.graphs import k_core, personalized_pagerank
from tallywatch.operators.timeline import NearestNonNull, Timeline
from tallywatch.plans.networks.nodes import node, node_id, node_kind
from tallywatch.plans.transactions import filter_valid_rows
from tallywatch.sources.inputs import Inputs, read_transactions


def build_account_merchant_edges(transactions: DataFrame) -> DataFrame:
    """Return one edge per distinct account-merchant pair."""
    merchant_transactions = transactions.filter(
        F.isnotnull("account_id") & has_text("merchant")
    )
    return merchant_transactions.select(
        node("account", "account_id").alias("node"),
        node("merchant", match_name("merchant")).alias("neighbour"),
    ).distinct()


def propagate_risk(transactions: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return each node's share of total risk after `steps` iterations of personalized PageRank."""
    seeds = (
        build_account_merchant_edges(transactions.filter("is_fraud"))
        .select("node")
        .distinct()
    )
    scores = personalized_pagerank(
        build_account_merchant_edges(transactions), seeds, steps, damping
    )
    return scores.select(*_node_columns(), F.col("score").alias("risk"))


@job
def risk_propagation(
    spark: SparkSession, inputs: Inputs, *, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from accounts with known fraud through the account-merchant graph."""
    return propagate_risk(read_transactions(spark, inputs), steps, damping)


def find_fraud_k_core(transactions: DataFrame, min_neighbours: int) -> DataFrame:
    """Return the k-core of the account-merchant fraud graph, where k is `min_neighbours`."""
    core = k_core(
        build_account_merchant_edges(transactions.filter("is_fraud")), min_neighbours
    )
    return core.select(*_node_columns(), F.col("degree").alias("core_degree"))


@job
def dense_fraud_core(
    spark: SparkSession, inputs: Inputs, *, min_neighbours: int = 2
) -> DataFrame:
    """Find accounts and merchants that are densely connected by labelled frauds."""
    return find_fraud_k_core(read_transactions(spark, inputs), min_neighbours)


def find_points_of_compromise(
    transactions: DataFrame, max_delay: timedelta, min_victims: int
) -> DataFrame:
    """Count each merchant's buyers who have a fraud within `max_delay` after a purchase there.

    Purchases and frauds are ordered on one timeline per account and each purchase looks up only
    the next fraud, which avoids a pairwise join.
    """
    is_purchase = holds(
        (F.col("transaction_type") == "purchase") & has_text("merchant")
    )
    # Fraud events have a null merchant, so they sort before purchases with the same timestamp.
    event_structs = F.array(
        F.when(
            F.col("is_fraud"),
            F.struct(F.lit(None).cast("string").alias("merchant_name")),
        ),
        F.when(is_purchase, F.struct(match_name("merchant").alias("merchant_name"))),
    )
    events = (
        filter_valid_rows(transactions.filter(is_purchase | F.col("is_fraud")))
        .select("account_id", "event_time", F.explode(event_structs).alias("role"))
        .filter(F.isnotnull("role"))
        .select("account_id", "event_time", "role.merchant_name")
    )
    timeline = Timeline.of(events, ["account_id"], ["event_time", "merchant_name"])
    fraud_time = F.when(F.isnull("merchant_name"), F.col("event_time"))
    has_fraud_in_window = holds(F.col("next_fraud") - F.col("event_time") <= max_delay)
    return (
        timeline.after(events, distinct=True, next_fraud=NearestNonNull(fraud_time))
        .filter(F.isnotnull("merchant_name"))
        .groupBy("account_id", "merchant_name")
        .agg(F.bool_or(has_fraud_in_window).alias("is_victim"))
        .groupBy("merchant_name")
        .agg(F.count("*").alias("buyers"), F.count_if("is_victim").alias("victims"))
        .filter(F.col("victims") >= min_victims)
        .withColumn("victim_share", F.col("victims") / F.col("buyers"))
    )


@job
def common_purchase_points(
    spark: SparkSession, inputs: Inputs, *, days: float = 30, min_victims: int = 3
) -> DataFrame:
    """Find merchants whose buyers often suffer fraud soon after a purchase."""
    return find_points_of_compromise(
        read_transactions(spark, inputs), timedelta(days=days), min_victims
    )


def _node_columns() -> list[Column]:
    return [node_kind("node").alias("node_kind"), node_id("node").alias("node_id")]
