"""A globally sorted index of archived captures, built with an external merge sort.

Each entry is a line of the form "URL key, timestamp, JSON", so sorting the lines sorts the index.
Tasks sort their input into runs and split the runs into shards at shared range boundaries. One
task per shard then does a k-way merge using a loser tree (Knuth, The Art of Computer Programming,
5.4.1), holding one block per run in memory at a time.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.llm.url_filters import url_host, url_path, url_query
from tallywatch.sources.buckets import get_shuffle_partitions
from tallywatch.sources.scratch import materialize

_SAMPLES_PER_SHARD = 32
_OUTPUT_BATCH_LINES = 4096

# One block of a sorted run. The merge needs it once it has emitted `after`, the last line of the
# previous block.
_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "after": pa.string(),
        "run": pa.int64(),
        "number": pa.int32(),
        "lines": pa.list_(pa.string()),
    }
)


def url_key(url: Column) -> Column:
    """Return a SURT-style key that sorts a site's pages together, e.g. `org,example)/a?b=1`.

    Strips the scheme, user info, default port, leading "www." and fragment, reverses the host
    labels, and lowercases the result. A URL that is null or has no host becomes `)/`.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|:(80|443)$", "")
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)
    return F.regexp_replace(
        F.lower(F.concat(key, url_query(url))), r"[\x00-\x20]", "%20"
    )


def build_capture_index(
    captures: DataFrame, shards: int | None = None, block_lines: int = 256
) -> DataFrame:
    """Sort captures by `url_key` and timestamp, so that each URL's history is contiguous.

    The input has a `url`, a `captured_at` in ISO format and UTC, and any other JSON-serializable
    columns; each input row is returned in the `capture` struct. The output is partitioned by
    `shard` and sorted by `shard` and `position`, which together define the global order. Ties are
    broken by the rest of the row, so even a hot URL with a third of all captures is spread over
    several shards. Captures without a timestamp sort first, duplicate rows are preserved, and
    empty input returns no rows.
    """
    shards = shards or get_shuffle_partitions(captures.sparkSession)
    timestamp_digits = F.regexp_replace(
        F.coalesce(F.col("captured_at").cast("string"), F.lit("")), r"\D", ""
    )
    fields = (
        url_key(F.col("url")),
        F.rpad(timestamp_digits, 20, "0"),
        F.to_json(F.struct("*")),
    )
    lines = materialize(captures.select(F.concat_ws(" ", *fields).alias("line")))

    sampled_lines = lines.orderBy(F.xxhash64("line")).limit(shards * _SAMPLES_PER_SHARD)
    sorted_sample = sorted(row.line for row in sampled_lines.collect())
    boundaries = sorted_sample[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]
    build_runs = partial(
        _build_sorted_runs, boundaries=boundaries, block_lines=block_lines
    )
    merged = (
        lines.mapInArrow(build_runs, from_arrow_schema(_BLOCK_SCHEMA))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "after", "run", "number")
        .mapInArrow(_merge_shards, "shard int, position long, line string")
    )
    parts = F.split("line", " ", 3)
    capture = F.from_json(parts[2], captures.schema).alias("capture")
    return merged.select(parts[0].alias("url_key"), "shard", "position", capture)


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge k sorted runs with log2(k) comparisons per line, breaking ties by run index.

    Each internal node of the loser tree stores the run that lost the comparison at that node.
    After the winner emits a line, only the nodes on its path to the root are re-evaluated.
    """
    if not runs:
        return
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(run_a: int, run_b: int) -> bool:
        if heads[run_a] is None or heads[run_b] is None:
            return heads[run_b] is None
        return (heads[run_a], run_a) < (heads[run_b], run_b)

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if sorts_before(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], boundaries: list[str], block_lines: int
) -> Iterator[pa.RecordBatch]:
    """Sort each batch into a run and split it into blocks that never cross a shard boundary."""
    for run_id, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        blocks = []
        lines = sorted(batch["line"].to_pylist())
        for shard, shard_lines in groupby(lines, partial(bisect_right, boundaries)):
            prev_line = ""
            for block_index, block in enumerate(_batched(shard_lines, block_lines)):
                blocks.append(
                    dict(
                        zip(
                            _BLOCK_SCHEMA.names,
                            (shard, prev_line, run_id, block_index, block),
                        )
                    )
                )
                prev_line = block[-1]
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _merge_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (block.as_py() for batch in batches for block in batch.to_struct_array())
    for shard, shard_blocks in groupby(blocks, itemgetter("shard")):
        positions = count()
        for lines in _batched(
            merge_runs(_demultiplex_runs(shard_blocks)), _OUTPUT_BATCH_LINES
        ):
            yield pa.record_batch(
                {
                    "shard": pa.array([shard] * len(lines), pa.int32()),
                    "position": list(islice(positions, len(lines))),
                    "line": lines,
                }
            )


def _demultiplex_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Split a shard's block stream into one line iterator per run, all sharing that stream.

    The stream starts with the first block of every run. The remaining blocks are sorted by
    `after`, so when a run exhausts a block, its next block is at the head of the stream.
    """
    first_blocks, next_block = [], next(blocks, None)
    while next_block and next_block["number"] == 0:
        first_blocks.append(next_block)
        next_block = next(blocks, None)

    def iter_run_lines(block: dict) -> Iterator[str]:
        nonlocal next_block
        yield from block["lines"]
        while next_block and next_block["run"] == block["run"]:
            block, next_block = next_block, next(blocks, None)
            yield from block["lines"]

    return [iter_run_lines(block) for block in first_blocks]


def _batched(values: Iterable, size: int) -> Iterator[list]:
    values = iter(values)
    while batch := list(islice(values, size)):
        yield batch
