"""Mix sources to target weights using full epochs plus one weighted sample.

Each source is repeated for as many full epochs as fit in its target. The remainder is filled by
weighted sampling without replacement (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006): each document gets an exponentially distributed key divided by its quality
weight, and documents are selected in key order until their cumulative size fills the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.corpus import row_struct
from tallywatch.llm.words import WORD
from tallywatch.operators.skew import HotKeys, skew_join
from tallywatch.sources.scratch import materialize, materialize_with_metrics

# Weights by source name, or a sequence assigned round-robin to the sorted sources (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]

# Composite join key for a document, since ids may be null or duplicated. `pool` wraps the source
# in a struct to make joins null-safe.
_DOCUMENT_KEY = ["pool", "fingerprint"]

_SYMBOL = r"[#*$%&|<>!]"
_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class CorpusMix:
    """A sampling plan giving the number of copies of each document. Sizes are in words.

    The plan is deterministic regardless of partitioning. Null is treated as a regular source.
    Documents with no words are never selected. Duplicate rows are each counted and are sampled
    together. An empty corpus produces an empty mix.
    """

    docs: DataFrame
    sizes: DataFrame
    plan: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: Weights,
        share: float = 1.0,
        max_epochs: int = 3,
        quality: Column | None = None,
        seed: int = 0,
    ) -> CorpusMix:
        """Plan a mix of `share` times the corpus size from `doc_id`, `source` and `text`.

        No document appears more than `max_epochs` times. Each source is within half a document
        of its target. `quality` is the sampling weight; documents with a null, NaN or non-positive
        weight are sampled last. By default, it decreases as the symbol-to-word ratio increases.
        """
        text = F.coalesce(F.col("text"), F.lit(""))
        quality_metric = (
            F.regexp_count(text, F.lit(_SYMBOL)) if quality is None else quality
        )
        doc_stats = docs.select(
            "doc_id",
            *_document_key(),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            quality_metric.cast("double").alias("quality"),
        )
        weight = F.expr(
            "try_divide(size, size + quality)" if quality is None else "quality"
        )
        clamped_weight = F.greatest(F.nanvl(weight, F.lit(0.0)), F.lit(_MIN_QUALITY))
        sizes = materialize(doc_stats.withColumn("quality", clamped_weight))

        sources = sizes.groupBy("pool").agg(
            F.sum("size").alias("source_size"),
            F.count("*").alias("documents"),
            F.avg("quality").alias("mean_quality"),
        )
        weighted_sources = _with_weights(sources, weights)
        sources, metrics = materialize_with_metrics(
            weighted_sources, size=F.sum("source_size")
        )
        targets = compute_capped_targets(
            sources, share * (metrics["size"] or 0), max_epochs
        )
        return cls(docs, sizes, materialize(_compute_copy_counts(sizes, targets, seed)))

    def allotments(self) -> DataFrame:
        """Return each input row's `size`, source size, source `target` and words `taken`."""
        hot_keys = HotKeys.of(self.sizes, _DOCUMENT_KEY)
        return hot_keys.join(self.sizes, self.plan).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
            "pool.source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, repeating each row `copies` times with all its columns."""
        copy_counts = self.plan.filter("copies > 0").select(*_DOCUMENT_KEY, "copies")
        selected_docs = skew_join(
            self.docs.select(*_document_key(), row_struct()), copy_counts, _DOCUMENT_KEY
        )
        return selected_docs.select(
            "row", F.explode(F.sequence(F.lit(1), "copies"))
        ).select("row.*")


def compute_capped_targets(
    sources: DataFrame, total_size: float, max_epochs: int
) -> DataFrame:
    """Add `target`: each source's share of `total_size` by `weight`, capped at `max_epochs` epochs.

    The shortfall from capped sources is redistributed to the others by weight until none exceeds
    its cap. If every source is capped, the targets may sum to less than `total_size`.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = cap <= F.col("weight") * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_scale = (
            (total_size - capped_size) / uncapped_weight if uncapped_weight else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, F.col("weight") * scale))
        scale = next_scale


def _compute_copy_counts(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Compute `copies` for each distinct document, along with its source's size and target.

    A source with n documents is split into about sqrt(n) key ranges. Cumulative sizes are computed
    within and then across ranges, so no task sorts more than about sqrt(n) rows of one source.
    """
    distinct_docs = sizes.groupBy(*_DOCUMENT_KEY).agg(
        F.sum("size").alias("size"), F.max("quality").alias("quality")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "fingerprint"), 12) + 0.5
    ) / 2**52
    approx_quantile = 1 - F.exp(-F.col("key") * F.col("mean_quality"))
    keyed_docs = materialize(
        skew_join(distinct_docs, targets, "pool", like=sizes)
        .withColumn("key", -F.log(uniform) / F.col("quality"))
        .withColumn("range", F.floor(approx_quantile * F.sqrt("documents")))
        .select(*_DOCUMENT_KEY, "size", "source_size", "target", "key", "range")
    )

    range_sizes = keyed_docs.groupBy("pool", "range").agg(F.sum("size").alias("size"))
    range_offset = _cumulative_size_before(Window.partitionBy("pool").orderBy("range"))
    offsets = range_sizes.select("pool", "range", range_offset.alias("offset"))
    offset_in_range = _cumulative_size_before(
        Window.partitionBy("pool", "range").orderBy("key", "fingerprint")
    )
    midpoint = F.col("offset") + offset_in_range + F.col("size") / 2

    epochs = F.floor(F.try_divide("target", "source_size"))
    is_sampled = midpoint < F.col("target") - epochs * F.col("source_size")
    copies = F.when(F.col("size") > 0, epochs + is_sampled.cast("int")).otherwise(0)
    return keyed_docs.join(offsets, ["pool", "range"]).select(
        *_DOCUMENT_KEY, "source_size", "target", copies.cast("int").alias("copies")
    )


def _cumulative_size_before(window) -> Column:
    running_total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_total - F.col("size")


def _document_key() -> list[Column]:
    return [
        F.struct("source").alias("pool"),
        F.xxhash64("doc_id", "text").alias("fingerprint"),
    ]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add `weight` to a table with one row per source. Sources missing from a mapping get 0."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none may be negative")
    source = F.col("pool.source")
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    round_robin_weight = F.lit([float(value) for value in values])[
        F.col("place") % len(values)
    ]
    return (
        _with_row_index(sources, source.asc_nulls_last())
        .withColumn("weight", round_robin_weight)
        .drop("place")
    )


def _with_row_index(df: DataFrame, order_by: Column) -> DataFrame:
    """Add `place`, the zero-based global row index when sorted by `order_by`.

    There may be one source per website, so each task numbers its own range partition. Only the
    row counts, one per shuffle partition, are gathered in a single task and broadcast as offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(order_by).withColumn("range", F.spark_partition_id())
    )
    range_sizes = partitioned.groupBy("range").agg(F.count("*").alias("size"))
    offsets = range_sizes.select(
        "range", _cumulative_size_before(Window.orderBy("range")).alias("offset")
    )
    row_index = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("range").orderBy(order_by))
        - 1
    )
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns, row_index.alias("place")
    )
