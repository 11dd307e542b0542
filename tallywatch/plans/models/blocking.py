"""Propose blocklist entries from labelled transactions using greedy selection.

Each pick changes the marginal gain of the other candidates. To avoid one scan per pick, a few
dozen top candidates are collected to the driver, along with their overlaps and an upper bound on
the gain of any other candidate. Selection continues locally while that bound guarantees each pick
is the best remaining one, which usually holds for the whole run.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallywatch.catalog import job
from tallywatch.functions import holds
from tallywatch.functions.text import match_name
from tallywatch.plans.networks.nodes import node
from tallywatch.plans.transactions import deduplicate_transactions, label_counts
from tallywatch.schemas import STRING, LONG, build_schema
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import materialize, create_local_df

_PICKS_SCHEMA = build_schema(
    pick_no=IntegerType(), list_name=STRING, entry=STRING, frauds=LONG, honest=LONG
)


def select_greedy_blocklist(
    transactions: DataFrame, max_picks: int, shortlist_size: int = 40
) -> DataFrame:
    """Greedily select entries by marginal gain: fraudulent minus legitimate transactions blocked.

    A transaction counts only for the first pick that covers it. Selection stops early when no
    candidate has a positive gain. `shortlist_size` affects performance only, not the result.
    """
    overlaps, picks = _count_candidate_overlaps(transactions), []
    while new_picks := list(
        islice(_iter_guaranteed_picks(overlaps, shortlist_size), max_picks - len(picks))
    ):
        picks += new_picks
        names = [name for name, _, _ in new_picks]
        is_covered = F.col("candidate").isin(names) | holds(F.col("other").isin(names))
        overlaps = overlaps.filter(~is_covered)
    rows = [
        (rank, *name.split(":", 1), *counts)
        for rank, (name, *counts) in enumerate(picks, 1)
    ]
    return create_local_df(transactions.sparkSession, rows, _PICKS_SCHEMA)


@job
def propose_block_list(
    spark: SparkSession, inputs: Inputs, *, max_picks: int = 20
) -> DataFrame:
    """Propose merchants and locations to block, ranked by frauds blocked minus false positives."""
    return select_greedy_blocklist(read_transactions(spark, inputs), max_picks)


def _count_candidate_overlaps(transactions: DataFrame) -> DataFrame:
    """Count labels by `candidate` and the `other` candidate that covers the same rows."""
    labelled = deduplicate_transactions(
        transactions.filter(F.isnotnull("is_fraud")),
        match_name("merchant").alias("merchant"),
        match_name("location").alias("location"),
        "is_fraud",
    )
    counts = materialize(labelled.groupBy("merchant", "location").agg(*label_counts()))
    merchant = node("merchant", "merchant")
    location = node("location", "location")
    symmetric_pairs = F.stack(F.lit(2), merchant, location, location, merchant)
    overlaps = counts.select(
        symmetric_pairs.alias("candidate", "other"), "frauds", "honest"
    )
    return overlaps.filter(F.isnotnull("candidate"))


def _iter_guaranteed_picks(
    overlaps: DataFrame, shortlist_size: int
) -> Iterator[tuple[str, int, int]]:
    """Yield the next greedy picks as (candidate, fraud count, legitimate count).

    Yields at least one pick unless no candidate has a positive gain.
    """
    gain = F.col("frauds") - F.col("honest")
    gains = (
        overlaps.groupBy("candidate").agg(F.sum(gain).alias("gain")).filter("gain > 0")
    )
    shortlist = [
        row.candidate
        for row in gains.orderBy(F.desc("gain"), "candidate").take(shortlist_size)
    ]
    if not shortlist:
        return

    # Upper bound: assume shortlisted picks remove only a candidate's negative-gain rows.
    overlaps_shortlist = F.col("other").isin(shortlist)
    upper_bound = F.sum(
        F.when(overlaps_shortlist & (gain < 0), 0).otherwise(gain)
    ).alias("ceiling")
    candidates = (
        overlaps.groupBy("candidate")
        .agg(
            F.sum("frauds").alias("frauds"),
            F.sum("honest").alias("honest"),
            upper_bound,
        )
        .orderBy(~F.col("candidate").isin(shortlist), F.desc("ceiling"), "candidate")
        .take(2 * shortlist_size)
    )
    may_be_truncated = len(candidates) == 2 * shortlist_size
    cutoff = candidates[-1]
    fraud_counts = {row.candidate: row.frauds for row in candidates}
    legit_counts = {row.candidate: row.honest for row in candidates}
    overlap_rows = overlaps.filter(
        overlaps_shortlist & F.col("candidate").isin(list(fraud_counts))
    ).collect()

    best = shortlist[0]
    while True:
        yield best, fraud_counts.pop(best), legit_counts.pop(best)
        if best not in shortlist or not fraud_counts:
            return
        for row in overlap_rows:
            if row.other == best and row.candidate in fraud_counts:
                fraud_counts[row.candidate] -= row.frauds
                legit_counts[row.candidate] -= row.honest
        loss, best = min(
            (legit_counts[name] - fraud_counts[name], name) for name in fraud_counts
        )
        if loss >= 0 or (
            may_be_truncated and (loss, best) > (-cutoff.ceiling, cutoff.candidate)
        ):
            return
