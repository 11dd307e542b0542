"""Byte-level BPE tokenizer that encodes each distinct word in the corpus only once.

A word is a match of the split pattern. Texts are pretokenized in dictionary-encoded blocks: each
block stores its distinct words once, plus a dictionary index (slot) for every word position. Words
from all blocks are deduplicated in a shuffle and encoded. Their token IDs are then joined back to
the blocks and reassembled in document order. The slots, which are the bulk of the data, and the
encoded words stay in bucketed tables and are never shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.words import (
    to_list_array,
    counts_to_offsets,
    to_byte_buffer,
    release_memory,
    iter_text_slices,
)
from tallywatch.sources.buckets import materialize_bucketed
from tallywatch.sources.scratch import shuffle_cleanup_scope

# Pretokenization pattern used to train the common byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Target text size per block.
BLOCK_BYTES = 6 * 1024**2

# Count and length limits for broadcasting the words that appear in the most blocks. These words
# are the hot keys of the join and account for most of its rows.
BROADCAST_WORDS = 2**19
_BROADCAST_WORD_BYTES = 32

_BLOCK_SCHEMA = (
    "doc_ids array<long>, word_counts array<long>, words array<string>, slots binary"
)
_WORDS_PER_BATCH = 16_384
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class Vocabulary:
    """BPE token ranks, which also serve as token IDs, and the pretokenization pattern.

    A pattern match must never contain a visible character followed by a space.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line.

        The file is read on the driver. `folder` defaults to `$TOKENIZER_DIR`.
        """
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb"
        ) as lines:
            pairs = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in pairs}, pattern
        )

    def token_table(self) -> pa.Table:
        """Return an Arrow lookup table mapping each `id` to its `token` bytes."""
        return pa.table(
            {"id": pa.array(self.ranks.values(), pa.int32()), "token": [*self.ranks]}
        )


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token IDs, merging the lowest-ranked pair first (leftmost on ties)."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = [
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    pairs = sorted(pair for pair in pairs if pair[0] is not None)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    broadcast_words: int = BROADCAST_WORDS,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id` and `ids`, without special tokens.

    Null or empty text produces an empty array. Each input row yields one output row, including
    duplicates and rows with a null ID. Other columns are ignored. `block_bytes` and
    `broadcast_words` affect only how the work is distributed.

    `with_decoded` adds the same column as `decode`, computed in the worker that reassembles the
    IDs. Calling `decode` on the unmaterialized result requires a second Python worker per task.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pretokenized = texts.mapInArrow(
        partial(_build_blocks, pattern=vocabulary.pattern, size=block_bytes),
        _BLOCK_SCHEMA,
    )
    blocks_with_id = pretokenized.withColumn("block", F.monotonically_increasing_id())
    blocks = materialize_bucketed(blocks_with_id, "block", file_rows=8)

    words = blocks.select("block", F.posexplode("words").alias("slot", "word"))
    distinct_words = words.groupBy("word").agg(
        F.floor(8 * F.log2(F.count("*"))).alias("spread")
    )
    with shuffle_cleanup_scope(spark):
        encoded_words = distinct_words.withColumn(
            "ids", _encode_words(spark, vocabulary)
        )
        lexicon = materialize_bucketed(encoded_words, "word")

    is_common = _is_common(lexicon, broadcast_words)
    common_words = lexicon.filter(is_common).select("word", "ids")
    common_ids_bc = spark.sparkContext.broadcast(
        common_words.toArrow().combine_chunks()
    )
    rare_words = words.join(F.broadcast(common_words.select("word")), "word", "anti")
    rare_ids = rare_words.join(lexicon.filter(~is_common), "word").select(
        "block", "slot", "ids"
    )

    token_table_bc = (
        spark.sparkContext.broadcast(vocabulary.token_table()) if with_decoded else None
    )

    def reassemble(block: pa.Table, block_rare_ids: pa.Table) -> pa.Table:
        rows = _reassemble_documents(block, block_rare_ids, common_ids_bc.value)
        if with_decoded:
            rows = rows.append_column(
                "decoded", _decode_token_ids(rows["ids"].chunk(0), token_table_bc.value)
            )
        release_memory()
        return rows

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    by_block = blocks.groupBy("block").cogroup(
        rare_ids.toDF(*rare_ids.columns).groupBy("block")
    )
    return by_block.applyInArrow(reassemble, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column, replacing it if it already exists.

    Each task hash-joins its flattened IDs with the broadcast token table, which preserves order
    without a shuffle. Null or empty arrays decode to empty bytes. A null or unknown ID decodes to
    the Unicode replacement character.
    """
    token_table_bc = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.token_table()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = _decode_token_ids(id_lists, token_table_bc.value)
        release_memory()
        return texts

    return encoded.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("ids"))


def _decode_token_ids(id_lists: pa.Array, token_table: pa.Table) -> pa.Array:
    """Decode each list of IDs to bytes by joining with the token table in small batches."""

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        tokens = (
            token_table["token"]
            .chunk(0)
            .take(pc.index_in(chunk.flatten(), token_table["id"]))
        )
        data, token_offsets = to_byte_buffer(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        row_offsets = token_offsets[
            counts_to_offsets(chunk.value_lengths().fill_null(0).to_numpy())
        ]
        return _split_at_offsets(data, row_offsets).cast(pa.binary())

    starts = range(0, len(id_lists), _ROWS_PER_BATCH)
    return pa.concat_arrays(
        [decode_chunk(id_lists[start : start + _ROWS_PER_BATCH]) for start in starts]
    )


def _build_blocks(
    batches: Iterable[pa.RecordBatch], pattern: str, size: int
) -> Iterator[pa.RecordBatch]:
    splitter = regex.compile(pattern)
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], size, batch.num_rows):
            words, slots, counts = _pretokenize(batch["text"][row_slice], splitter)
            list_columns = {
                "doc_ids": batch["doc_id"][row_slice],
                "word_counts": counts,
                "words": words,
            }
            row = {
                name: to_list_array(values, [0, len(values)])
                for name, values in list_columns.items()
            }
            yield pa.record_batch(row | {"slots": [_compress_slots(slots)]})
            release_memory()


def _pretokenize(
    texts: pa.Array, splitter: regex.Pattern
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct words (most frequent first), each position's slot and per-text word counts.

    A space after a visible character always starts a new word. Texts are split there first, so the
    expensive regex runs only once per distinct segment.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    segments = (
        _split_at_offsets(data, segment_offsets)
        .cast(pa.large_string())
        .dictionary_encode()
    )

    matches = [pa.array([], pa.list_(pa.string()))]
    for start in range(0, len(segments.dictionary), _WORDS_PER_BATCH):
        batch = segments.dictionary[start : start + _WORDS_PER_BATCH].to_numpy(
            zero_copy_only=False
        )
        matches.append(pa.array(list(map(splitter.findall, batch)), matches[0].type))
    matches = pa.concat_arrays(matches)
    words = matches.flatten().dictionary_encode()
    segment_words = pa.ListArray.from_arrays(matches.offsets, words.indices)
    slots, slot_offsets = _gather_and_flatten(
        segment_words, segments.indices, np.searchsorted(segment_offsets, text_offsets)
    )

    frequencies = pa.table(
        {"count": np.bincount(slots.to_numpy()), "word": words.dictionary}
    )
    by_frequency = pc.sort_indices(
        frequencies, [("count", "descending"), ("word", "ascending")]
    )
    slots = np.argsort(by_frequency.to_numpy()).astype(np.uint32)[slots.to_numpy()]
    return words.dictionary.take(by_frequency), slots, np.diff(slot_offsets)


def _encode_words(spark: SparkSession, vocabulary: Vocabulary) -> Column:
    ranks_bc = spark.sparkContext.broadcast(vocabulary.ranks)

    def encode_batch(words: pa.Array) -> pa.Array:
        ranks = ranks_bc.value
        ids = [
            merge_bytes(word, ranks) for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    return F.arrow_udf(encode_batch, "array<int>")(F.col("word").cast("binary"))


def _is_common(lexicon: DataFrame, limit: int) -> Column:
    """Build a predicate that selects up to `limit` short words that appear in the most blocks."""
    is_short = F.octet_length("word") <= _BROADCAST_WORD_BYTES
    histogram = (
        lexicon.filter(is_short & (F.col("spread") > 0))
        .groupBy("spread")
        .count()
        .collect()
    )
    for frequency_bin, word_count in sorted(histogram, reverse=True):
        limit -= word_count
        if limit < 0:
            return is_short & (F.col("spread") > frequency_bin)
    return is_short & (F.col("spread") > 0)


def _reassemble_documents(
    block: pa.Table, rare_ids: pa.Table, common_ids: pa.Table
) -> pa.Table:
    """Rebuild the token IDs of each document in a block from its rare and common words' IDs."""
    doc_ids, counts, words = (
        block[name][0].values for name in ("doc_ids", "word_counts", "words")
    )
    id_lookup = pa.concat_arrays(
        [table["ids"].combine_chunks() for table in (common_ids, rare_ids)]
    )
    lookup_indices = (
        pc.index_in(words, common_ids["word"]).fill_null(-1).to_numpy().copy()
    )
    lookup_indices[rare_ids["slot"].to_numpy()] = len(common_ids) + np.arange(
        len(rare_ids)
    )
    slots = _decompress_slots(block["slots"][0].as_py())
    ids, offsets = _gather_and_flatten(
        id_lookup.take(lookup_indices), slots, counts_to_offsets(counts.to_numpy())
    )
    return pa.table({"doc_id": doc_ids, "ids": to_list_array(ids, offsets)})


def _gather_and_flatten(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists at `indices`, and map `offsets` from `indices` to the flattened values."""
    gathered = lists.take(indices)
    return gathered.values, gathered.offsets.to_numpy()[offsets].astype(np.int64)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _compress_slots(slots: np.ndarray) -> bytes:
    """Compress slots by byte plane, using about 1.5 bytes per slot."""
    return zstandard.compress(
        slots.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_slots(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return np.frombuffer(planes.reshape(4, -1).T.tobytes(), "<u4")
