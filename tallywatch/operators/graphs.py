"""Algorithms on undirected graphs, represented as one (`node`, `neighbour`) row per edge.

Each iteration runs a few joins and aggregations and checkpoints the result to shared storage, so
query plans stay small and a lost executor costs at most one iteration. A checkpoint is released
once the next one is written. High-degree nodes are spread across tasks in joins and pre-aggregated
before shuffles; neighbourhoods are never collected or expanded into pairs.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.records import union_by_name
from tallywatch.operators.skew import HotKeys, skew_join
from tallywatch.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# A search still running after this many iterations is traversing long chains, so contract them.
DEFAULT_CONTRACTION_INTERVAL = 16

# Iterations between checkpoints for algorithms with a fixed iteration count.
_CHECKPOINT_INTERVAL = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `node` and `component` (an arbitrary member's ID) for every node with an edge.

    Each iteration merges every node into its neighbourhood's minimum under a new random order.
    This shrinks any graph by a constant fraction, so the iteration count is logarithmic even for a
    chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    adjacency_df = materialize(_symmetrize_edges(edges_df))
    merge_history = []
    for iteration in count():
        min_priority = F.least(
            F.min(_random_priority("neighbour", iteration)),
            _random_priority("node", iteration),
        )
        representatives_df = materialize(
            adjacency_df.groupBy("node").agg(min_priority["id"].alias("component"))
        )
        merge_history.append(representatives_df)
        hot_keys = HotKeys.of(adjacency_df, "node")
        previous_df = adjacency_df
        for _ in ("one end", "the other end"):
            adjacency_df = hot_keys.join(adjacency_df, representatives_df).select(
                F.col("neighbour").alias("node"), F.col("component").alias("neighbour")
            )
        adjacency_df, metrics = materialize_with_metrics(
            adjacency_df.filter("node != neighbour").distinct()
        )
        release_materialized(previous_df)
        if not metrics["rows"]:
            break

    labels_df = merge_history.pop()
    for representatives_df in reversed(merge_history):
        merged_df = skew_join(
            representatives_df, labels_df.toDF("component", "into"), "component", "left"
        )
        labels_df = merged_df.select(
            "node", F.coalesce("into", "component").alias("component")
        )
    return labels_df


def find_nearest_sources(
    edges_df: DataFrame,
    sources_df: DataFrame,
    patience: int = DEFAULT_CONTRACTION_INTERVAL,
) -> DataFrame:
    """Return `node`, `distance` and nearest `source` for every node reachable from a source.

    Ties go to the smallest source. Edges must have a positive integer `length`, and `sources_df`
    must have distinct `node` values. Each iteration propagates newly improved labels to their
    neighbours. From iteration `patience` onwards, each one also contracts a fraction of the nodes
    in chains and trees, which are labelled at the end.
    """
    adjacency_df = materialize(_symmetrize_edges(edges_df))
    contraction_history = []
    initial_label = F.struct(
        F.lit(0).cast("long").alias("distance"), F.col("node").alias("source")
    )
    labels_df = materialize(
        sources_df.select(
            "node", initial_label.alias("label"), F.lit(True).alias("new")
        )
    )
    for iteration in count(1):
        messages_df = _send_labels_to_neighbours(
            adjacency_df, labels_df.filter("new")
        ).withColumn("new", F.lit(True))
        best_label = F.min(F.struct("label", "new")).alias("best")
        candidates_df = labels_df.withColumn("new", F.lit(False)).unionByName(
            messages_df
        )
        previous_df = labels_df
        labels_df = (
            candidates_df.groupBy("node").agg(best_label).select("node", "best.*")
        )
        labels_df, metrics = materialize_with_metrics(
            labels_df, improved=F.count_if("new")
        )
        release_materialized(previous_df)
        if not metrics["improved"]:
            break
        if iteration >= patience:
            previous_df, (adjacency_df, in_edges_df) = (
                adjacency_df,
                _contract_low_degree_nodes(adjacency_df, labels_df, iteration),
            )
            release_materialized(previous_df)
            contraction_history.append(in_edges_df)

    labels_df = labels_df.drop("new")
    for in_edges_df in reversed(contraction_history):
        reached_df = (
            _send_labels_to_neighbours(in_edges_df, labels_df)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        labels_df = materialize(labels_df.unionByName(reached_df))
    return labels_df.select("node", "label.*")


def k_core(
    edges_df: DataFrame, k: int, patience: int = DEFAULT_CONTRACTION_INTERVAL
) -> DataFrame:
    """Return `node` and `degree` for the largest subgraph with minimum degree at least `k`.

    Nodes with degree below `k` are pruned until none remain. Every `patience` iterations, connected
    groups of nodes that would otherwise be pruned one at a time are removed together.
    """
    adjacency_df = materialize(_symmetrize_edges(edges_df))
    hot_keys = HotKeys.of(adjacency_df, "node")
    for iteration in count(1):
        degrees_df, metrics = materialize_with_metrics(
            adjacency_df.groupBy("node").agg(F.count("*").alias("degree")),
            weak=F.count_if(F.col("degree") < k),
        )
        if not metrics["weak"]:
            break
        to_prune_df = degrees_df.filter(F.col("degree") < k).select("node")
        if iteration % patience == 0:
            low_degree_edges_df = _filter_edges_by_endpoints(
                adjacency_df, hot_keys, degrees_df.filter(F.col("degree") <= k), "semi"
            )
            components_df = materialize(
                connected_components(low_degree_edges_df.filter("node < neighbour"))
            )
            prunable_components_df = (
                components_df.join(to_prune_df, "node").select("component").distinct()
            )
            to_prune_df = to_prune_df.union(
                skew_join(components_df, prunable_components_df, "component").select(
                    "node"
                )
            )
        previous_df = adjacency_df
        adjacency_df = materialize(
            _filter_edges_by_endpoints(adjacency_df, hot_keys, to_prune_df, "anti")
        )
        release_materialized(previous_df, degrees_df)
    return degrees_df


def personalized_pagerank(
    edges_df: DataFrame, seeds_df: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return `node` and `score` after `num_iterations` of a random walk restarting at the seeds.

    `seeds_df` must have distinct `node` values, each with at least one edge. Without seeds, all
    scores are 0. Iterations use numeric IDs, which are much cheaper to shuffle and sort than names.
    """
    edges_df = materialize(edges_df)
    nodes_df, metrics = materialize_with_metrics(
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"))
        .join(seeds_df.withColumn("is_seed", F.lit(True)), "node", "left")
        .withColumn("number", F.monotonically_increasing_id()),
        seeds=F.count("is_seed"),
    )
    node_ids_df = nodes_df.select("node", "number")
    src_indexed_df = skew_join(edges_df, node_ids_df.toDF("node", "sender"), "node")
    indexed_edges_df = skew_join(
        src_indexed_df,
        node_ids_df.toDF("neighbour", "number"),
        "neighbour",
        like=edges_df,
    )
    adjacency_df = materialize(
        _symmetrize_edges(
            indexed_edges_df.select("sender", "number").toDF("node", "neighbour")
        )
    )
    hot_keys = HotKeys.of(adjacency_df, "node")

    initial_score = F.when(F.col("is_seed"), 1 / max(metrics["seeds"], 1)).otherwise(
        0.0
    )
    scores_df = nodes_df.select(
        F.col("number").alias("node"), "degree", initial_score.alias("score")
    )
    restarts_df = scores_df.withColumn("score", (1 - damping) * F.col("score"))
    contribution = (damping * F.col("score") / F.col("degree")).alias("score")
    for iteration in range(1, num_iterations + 1):
        messages_df = hot_keys.join(
            adjacency_df, scores_df.filter("score > 0").select("node", contribution)
        )
        scores_df = (
            union_by_name(
                restarts_df,
                messages_df.select(F.col("neighbour").alias("node"), "score"),
            )
            .groupBy("node")
            .agg(F.max("degree").alias("degree"), F.sum("score").alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            scores_df = materialize(scores_df)
    scores_by_id_df = scores_df.withColumnRenamed("node", "number")
    return node_ids_df.join(scores_by_id_df, "number").select("node", "score")


def _reverse_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.withColumns(
        {"node": F.col("neighbour"), "neighbour": F.col("node")}
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Emit each edge in both directions, evaluating the input only once."""
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    other_columns = edges_df.drop("node", "neighbour").columns
    return edges_df.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge)), *other_columns
    )


def _filter_edges_by_endpoints(
    adjacency_df: DataFrame, hot_keys: HotKeys, nodes_df: DataFrame, how: str
) -> DataFrame:
    """Keep the edges with both endpoints ("semi") or neither endpoint ("anti") in `nodes_df`."""
    nodes_df = nodes_df.select("node")
    return hot_keys.join(
        _reverse_edges(hot_keys.join(adjacency_df, nodes_df, how)), nodes_df, how
    )


def _random_priority(column: str, iteration: int) -> Column:
    """Return a deterministic pseudorandom sort key for a node, seeded by the iteration."""
    return F.struct(
        F.xxhash64(F.lit(iteration), column).alias("place"), F.col(column).alias("id")
    )


def _send_labels_to_neighbours(
    adjacency_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Propagate each node's label to its neighbours, adding the edge length to the distance."""
    candidate_label = F.col("label").withField(
        "distance", F.col("label.distance") + F.col("length")
    )
    return skew_join(adjacency_df, labels_df, "node").select(
        F.col("neighbour").alias("node"), candidate_label.alias("label")
    )


def _contract_low_degree_nodes(
    adjacency_df: DataFrame, labels_df: DataFrame, iteration: int
) -> tuple[DataFrame, DataFrame]:
    """Contract an independent set of unlabelled nodes of degree one or two.

    Returns the remaining edges, with shortcuts that preserve all distances, and the incoming edges
    of the contracted nodes.
    """
    hot_keys = HotKeys.of(adjacency_df, "node")
    edge = F.struct("neighbour", "length")
    low_degree_df = materialize(
        adjacency_df.groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.min(edge).alias("left"),
            F.max(edge).alias("right"),
        )
        .filter("degree <= 2")
        .join(labels_df, "node", "anti")
    )
    edge_columns = ("node", F.inline(F.array_distinct(F.array("left", "right"))))
    oriented_edges_df = low_degree_df.select(*edge_columns).filter(
        _random_priority("node", iteration) < _random_priority("neighbour", iteration)
    )
    independent_set_df = materialize(
        low_degree_df.join(
            _reverse_edges(oriented_edges_df).select("node").distinct(), "node", "anti"
        )
    )

    shortcuts_df = independent_set_df.select(
        F.col("left.neighbour").alias("node"),
        "right.neighbour",
        (F.col("left.length") + F.col("right.length")).alias("length"),
    ).filter("node != neighbour")
    remaining_df = (
        _filter_edges_by_endpoints(adjacency_df, hot_keys, independent_set_df, "anti")
        .unionByName(_symmetrize_edges(shortcuts_df))
        .groupBy("node", "neighbour")
        .agg(F.min("length").alias("length"))
    )
    return materialize(remaining_df), _reverse_edges(
        independent_set_df.select(*edge_columns)
    )
