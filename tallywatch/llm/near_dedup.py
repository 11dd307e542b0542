"""Near-duplicate clustering with b-bit MinHash LSH, verified on the full shingle sets.

Document pairs are never materialized as rows. Candidates are partitioned into cells of bounded
size. Each task compares a tile of one or two cells and outputs only which labels are connected:

1. Documents with identical shingle sets are collapsed to one representative.
2. Documents that share an LSH bucket are candidates. Each is assigned to a hub, the highest-degree
   document in its buckets, so that a cluster of duplicates is grouped under one hub.
3. Each hub's documents are compared within their cells, with the hub replicated to every cell.
   This resolves a cluster of close duplicates in linear time, regardless of its size.
4. A bucket that still spans multiple cells and labels is unresolved (`is_open`). Cells that share
   an unresolved bucket are compared with each other, unless known to be in the same component.
   This step makes the result complete, at a cost of bucket size times unlinked members.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.corpus import exclude_doc_ids
from tallywatch.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    propagate_labels,
    sketch,
)
from tallywatch.llm.words import apply_text_udf
from tallywatch.operators.graphs import connected_components
from tallywatch.operators.skew import skew_join
from tallywatch.sources.scratch import materialize, materialize_with_metrics

# Target number of documents per cell. Cells hold fewer when the documents are long.
DOCUMENTS_PER_CELL = 256

# Number of shingles for which a document occupies one additional slot in its cell.
_SHINGLES_PER_SLOT = 2000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_documents: int = DOCUMENTS_PER_CELL,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each (`doc_id`, `text`) row.

    `component_id` is the smallest id in the document's connected component, and `kept` is true if
    that is its own id. `cell_documents` affects only how the work is partitioned.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing
    and is kept with a null component. Rows with the same id are treated as one document and get
    the same component. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketch_col = apply_text_udf(
        partial(sketch, similarity=similarity), SKETCH_SCHEMA, F.col("text")
    )
    sketches = materialize(
        texts.select("doc_id", sketch_col.alias("it")).select("doc_id", "it.*")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    duplicates = _find_identical_shingle_sets(valid_sketches)
    representatives = skew_join(valid_sketches, duplicates, "doc_id", "anti")
    members = _get_bucket_members(representatives)
    candidates = _build_candidates(members, representatives, texts)
    labels = _compare_within_cells(candidates, similarity, cell_documents)
    edges = _compare_across_cells(
        candidates, members, labels, similarity, cell_documents
    )
    components = _resolve_components(labels, edges)

    doc_to_representative = skew_join(
        sketches.select("doc_id", "n_shingles"), duplicates, "doc_id", "left"
    )
    doc_to_representative = doc_to_representative.withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    component_id = F.coalesce("component_id", "original")
    return skew_join(doc_to_representative, components, "original", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, preserving all columns."""
    return exclude_doc_ids(
        docs, find_near_duplicate_groups(docs, similarity).filter("NOT kept")
    )


def _find_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Map each `doc_id` that shares its shingle set with a smaller id to the smallest, `original`."""
    duplicate_sets = materialize(
        sketches.groupBy("set_digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter("original < last")
    )
    matches = skew_join(
        sketches.select("doc_id", "set_digest"), duplicate_sets, "set_digest"
    )
    duplicates = matches.filter("doc_id != original").groupBy("doc_id")
    return materialize(duplicates.agg(F.min("original").alias("original")))


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and `bucket_size` for LSH buckets with multiple documents."""
    band_keys = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_sizes = band_keys.groupBy("bucket").agg(F.count("*").alias("bucket_size"))
    return materialize(
        skew_join(
            band_keys, materialize(bucket_sizes.filter("bucket_size > 1")), "bucket"
        )
    )


def _build_candidates(
    members: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each bucket member's `hub`, slot count (`places`), band keys, signature and text."""
    degrees = members.groupBy("doc_id").agg(
        F.sum(F.col("bucket_size") - 1).alias("reach")
    )
    bucket_hubs = materialize(
        members.join(degrees, "doc_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "doc_id")).alias("leader"))
    )
    doc_hubs = materialize(
        skew_join(members, bucket_hubs, "bucket")
        .groupBy("doc_id")
        .agg(F.max("leader")["doc_id"].alias("hub"))
    )
    slots = (1 + F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    candidate_sketches = skew_join(
        sketches.select("doc_id", "bands", "signature", slots), doc_hubs, "doc_id"
    )
    candidate_texts = skew_join(texts, doc_hubs, "doc_id", "semi")
    return materialize(
        candidate_sketches.distinct().join(candidate_texts.distinct(), "doc_id")
    )


def _compare_within_cells(
    candidates: DataFrame, similarity: SimilarityConfig, size: int
) -> DataFrame:
    """Return each document's cell assignment and a `label` shared only by connected documents."""

    def assign_labels(tile: pa.Table) -> pa.Table:
        labels = propagate_labels(tile, similarity)
        hub = tile["hub"][0].as_py()
        in_hub_component = np.isin(labels, labels[tile["doc_id"].to_numpy() == hub])
        assignments = tile.select(["doc_id", "hub", "followers", "cell", "places"])
        return assignments.append_column(
            "label", [np.where(in_hub_component, hub, labels)]
        ).filter(tile["at_home"])

    doc_count = F.count("*").alias("followers")
    hub_sizes = materialize(candidates.groupBy("hub").agg(_cell_count(size), doc_count))
    all_cells = F.sequence(F.lit(0), F.col("cells") - 1)
    target_cells = F.when(F.col("doc_id") == F.col("hub"), all_cells).otherwise(
        F.array(_cell_id())
    )
    tiles = (
        skew_join(candidates, hub_sizes, "hub")
        .withColumn("cell", F.explode(target_cells))
        .withColumn("at_home", F.col("cell") == _cell_id())
        .withColumns({"label": F.col("doc_id"), "side": F.lit(0)})
    )
    schema = (
        "doc_id long, hub long, followers long, cell long, places double, label long"
    )
    return materialize(tiles.groupBy("hub", "cell").applyInArrow(assign_labels, schema))


def _compare_across_cells(
    candidates: DataFrame,
    members: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
    size: int,
) -> DataFrame | None:
    """Return the edges between labels found in unresolved buckets, or None if there are none."""

    def find_edges(tile: pa.Table) -> pa.Table:
        pairs = np.unique(
            [tile["label"].to_numpy(), propagate_labels(tile, similarity)], axis=1
        )
        return pa.table(list(pairs[:, pairs[0] != pairs[1]]), ["node", "neighbour"])

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    unresolved_buckets, metrics = materialize_with_metrics(
        skew_join(members, labels, "doc_id")
        .groupBy("bucket")
        .agg(
            (
                has_multiple_values("label")
                & (has_multiple_values("hub") | has_multiple_values("cell"))
            ).alias("is_open"),
            F.max(F.struct("followers", "hub")).alias("largest"),
        )
        .filter("is_open")
    )
    if not metrics["rows"]:
        return None
    members = skew_join(members, unresolved_buckets, "bucket")
    regions = members.groupBy("doc_id").agg(F.max("largest")["hub"].alias("region"))
    partitions = _assign_partitions(labels.join(regions, "doc_id"), size)
    cell_assignments = partitions.select(
        "doc_id", "label", "part", _cell_id().alias("cell")
    )
    tiles = skew_join(candidates, cell_assignments, "doc_id").join(
        _assign_tiles(members, partitions), ["part", "cell"]
    )
    edges, metrics = materialize_with_metrics(
        tiles.groupBy("tile")
        .applyInArrow(find_edges, "node long, neighbour long")
        .distinct()
    )
    return edges if metrics["rows"] else None


def _assign_partitions(labels: DataFrame, size: int) -> DataFrame:
    """Return each document's logical partition (`part`) and that partition's number of `cells`.

    A label large enough to fill a cell gets its own partition, which needs no self-comparison.
    The remaining documents of a `region` (the largest hub in their buckets) form one mixed
    partition. Outliers near a large cluster therefore share cells, instead of each being compared
    separately against every cell of the cluster.
    """
    labels = materialize(labels)
    large_labels = labels.groupBy("label").agg(F.sum("places").alias("total"))
    large_labels = materialize(large_labels.filter(F.col("total") >= size))
    is_mixed = F.col("total").isNull()
    partition_id = F.when(is_mixed, F.col("region")).otherwise(F.col("label"))
    partition_key = F.struct(is_mixed.alias("is_mixed"), partition_id.alias("name"))
    assignments = skew_join(labels, large_labels, "label", "left").withColumn(
        "part", partition_key
    )
    cell_counts = materialize(assignments.groupBy("part").agg(_cell_count(size)))
    return materialize(
        skew_join(assignments.select("doc_id", "label", "part"), cell_counts, "part")
    )


def _assign_tiles(members: DataFrame, partitions: DataFrame) -> DataFrame:
    """Assign each (`part`, `cell`) a `tile` and `side` for every cell it must be compared with.

    Even a large bucket spans few partitions, because most of its members share one region.
    """
    bucket_partitions = (
        skew_join(members, partitions, "doc_id")
        .select("bucket", "part", "cells")
        .distinct()
    )
    partition_pairs = (
        bucket_partitions.join(
            bucket_partitions.toDF("bucket", "other_part", "other_cells"), "bucket"
        )
        .filter("part < other_part OR part = other_part AND part.is_mixed")
        .drop("bucket")
        .distinct()
    )
    cell_pairs = (
        partition_pairs.withColumn(
            "cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
        )
        .repartition("part", "cell")
        .withColumn(
            "other_cell", F.explode(F.sequence(F.lit(0), F.col("other_cells") - 1))
        )
        .filter("part < other_part OR cell <= other_cell")
    )
    other_cell = F.struct(
        F.col("other_part").alias("part"), F.col("other_cell").alias("cell")
    )
    tiles = cell_pairs.select(
        F.array_distinct(F.array(F.struct("part", "cell"), other_cell)).alias("seats")
    )
    tile_cells = tiles.select(
        F.to_json("seats").alias("tile"), F.posexplode("seats").alias("side", "seat")
    )
    return tile_cells.select("tile", "side", "seat.*")


def _resolve_components(labels: DataFrame, edges: DataFrame | None) -> DataFrame:
    """Map each candidate (`original`) to the smallest id in its component (`component_id`)."""
    labels = labels.select("doc_id", "label").distinct()
    if edges is not None:
        label_components = materialize(
            connected_components(edges).toDF("label", "component")
        )
        joined = skew_join(labels, label_components, "label", "left")
        labels = joined.select(
            "doc_id", F.coalesce("component", "label").alias("label")
        )
    component_ids = materialize(
        labels.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    doc_components = skew_join(labels, component_ids, "label")
    return materialize(
        doc_components.select(F.col("doc_id").alias("original"), "component_id")
    )


def _cell_count(size: int) -> Column:
    return F.least(F.ceil(F.sum("places") / size), F.count("*")).alias("cells")


def _cell_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col("cells"))
