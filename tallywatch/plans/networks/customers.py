"""Graph analysis of customers linked by a shared email, phone or address.

Each contact detail is its own node, so one shared by n customers needs n edges rather than n^2.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.text import extract_digits, match_name, to_single_line
from tallywatch.operators.graphs import connected_components, find_nearest_sources
from tallywatch.operators.records import distinct_ids, deduplicate_by_id
from tallywatch.operators.skew import skew_join
from tallywatch.plans.networks.nodes import node, node_id, node_kind
from tallywatch.sources.inputs import (
    Inputs,
    read_accounts,
    read_customers,
    read_transactions,
)
from tallywatch.sources.scratch import materialize


def find_shared_contacts(customers: DataFrame) -> DataFrame:
    """Return one row per customer and shared `contact`, with its `holders` count and `first_id`."""
    contact_nodes = F.array(
        node("email", match_name("email")),
        node("phone", extract_digits("phone")),
        node("address", match_name(to_single_line("address"))),
    )
    exploded_df = customers.select(
        "customer_id", F.explode(contact_nodes).alias("contact")
    )
    contacts = materialize(exploded_df.dropna().distinct())
    contact_stats = contacts.groupBy("contact").agg(
        F.count("*").alias("holders"), F.min("customer_id").alias("first_id")
    )
    return skew_join(contacts, contact_stats.filter("holders > 1"), "contact")


def find_customer_rings(customers: DataFrame) -> DataFrame:
    """Label each customer with the smallest id and the size of their ring (connected component)."""
    edges = find_shared_contacts(customers).filter("customer_id != first_id")
    edges = edges.select("customer_id", "first_id").toDF("node", "neighbour")
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    component_stats = members.groupBy("component").agg(
        F.min("customer_id").alias("ring_id"), F.count("*").alias("ring_size")
    )
    ring_members = skew_join(members, component_stats, "component")
    customer_ids = distinct_ids(customers, "customer_id")
    return customer_ids.join(ring_members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("ring_id", "customer_id").alias("ring_id"),
        F.coalesce("ring_size", F.lit(1)).alias("ring_size"),
    )


@job
def customer_rings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group customers into rings that are connected through shared contact details."""
    return find_customer_rings(read_customers(spark, inputs))


def find_customers_with_fraud(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the ids of known customers who own an account with a labelled fraud."""
    fraud_accounts = transactions.filter("is_fraud").select("account_id").distinct()
    owners = deduplicate_by_id(accounts, "account_id", "customer_id").join(
        fraud_accounts, "account_id"
    )
    customer_ids = distinct_ids(customers, "customer_id")
    return distinct_ids(owners, "customer_id").join(customer_ids, "customer_id")


def compute_hop_distances(sources: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each reachable customer's nearest source and hop count, breaking ties by lowest id."""
    # Each hop has length 2: one direct edge if exactly two customers share the contact, otherwise
    # two unit edges through the contact node.
    is_pair = F.col("holders") == 2
    edges = find_shared_contacts(customers).select(
        node("customer", "customer_id").alias("node"),
        F.coalesce(F.when(is_pair, node("customer", "first_id")), "contact").alias(
            "neighbour"
        ),
        F.when(is_pair, 2).otherwise(1).alias("length"),
    )
    source_nodes = sources.select(node("customer", "customer_id").alias("node"))
    distances = find_nearest_sources(edges.filter("node != neighbour"), source_nodes)
    return distances.filter(node_kind("node") == "customer").select(
        node_id("node").alias("customer_id"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        node_id("source").alias("source_id"),
    )


@job
def fraud_proximity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the shared-contact hops from each customer to the nearest one with known fraud."""
    customers = read_customers(spark, inputs)
    accounts = read_accounts(spark, inputs)
    sources = find_customers_with_fraud(
        customers, accounts, read_transactions(spark, inputs)
    )
    return compute_hop_distances(sources, customers)
