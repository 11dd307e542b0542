"""b-bit MinHash of word shingles (Li and König, "b-Bit minwise hashing", 2010).

These are the steps that run inside tasks; `near_dedup` deals out the work.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallywatch.llm.words import (
    counts_to_offsets,
    hash_strings,
    counts_to_positions,
    matrix_to_list_array,
    mix64,
    split_words,
)

SKETCH_SCHEMA = "struct<n_shingles: long, set_digest: binary, bands: array<long>, signature: binary>"

# So many shingles are permuted at a time, which keeps the table of their values in the cache.
_SHINGLES_PER_BATCH = 512
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near duplicates, and how such pairs are looked for.

    Their sets of `shingle_words` consecutive words, with A-Z in lower case, must overlap in at
    least `percent` of their union. A signature keeps `bits` of each of `permutations` minima. A
    pair exactly at the limit shares no band with a chance of at most `miss_chance`, and its
    estimate may fall `slack` standard errors short. More similar pairs are missed far less.
    """

    percent: int = 80
    shingle_words: int = 5
    permutations: int = 256
    bits: int = 2
    miss_chance: float = 1e-5
    slack: float = 6.0

    def __post_init__(self) -> None:
        if (
            self.permutations % 64
            or not 1 <= self.bits <= 32
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Give a multiple of 64 permutations, 1-32 bits and 1-100 percent"
            )

    @property
    def band_rows(self) -> int:
        """The most minima per band, and so the fewest false candidates, within `miss_chance`."""
        share = self.percent / 100
        total = self.permutations
        misses = {
            rows: (1 - share**rows) ** (total // rows) for rows in range(1, total + 1)
        }
        return max(
            (rows for rows, miss in misses.items() if miss <= self.miss_chance),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The estimate below which a candidate pair is not worth comparing in full."""
        chance = 2.0**-self.bits
        agreeing = chance + (1 - chance) * self.percent / 100
        error = (agreeing * (1 - agreeing) / self.permutations) ** 0.5 / (1 - chance)
        return self.percent / 100 - self.slack * error


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct shingles.

    A text with fewer words has them all as its one shingle; a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts, gap = words.counts, shingle_words - 1
    spaced = np.zeros(len(words.values) + gap * (len(counts) + 1), np.uint64)
    spaced[np.arange(len(words.values)) + gap * words.owners] = hash_strings(
        words.values
    )
    shingles = np.zeros(len(spaced) - gap, np.uint64)
    for place in range(shingle_words):
        shingles = mix64(shingles + spaced[place:][: len(shingles)])
    starts = words.bounds[:-1] + gap * np.arange(len(counts))
    sizes = np.maximum(counts - gap, counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """For each text: the size and a digest of its set, its band keys and its packed signature.

    The signature holds one plane per kept bit, with one bit for each permutation.
    """
    sets = compute_shingle_sets(texts, similarity.shingle_words)
    seeds = mix64(
        np.arange(1, similarity.permutations + 1, dtype=np.uint64) * _ODD_MULTIPLIER
    )
    factors = (seeds | 1).astype(np.uint32)
    minima = np.full((len(sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32)
    for least, shingles in zip(minima, sets):
        values = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH] * factors
            np.minimum(least, permuted.min(axis=0), out=least)
    # The low bits of a product are not random enough to be kept as they are.
    minima = mix64(minima + seeds)

    rows = similarity.band_rows
    bands = (
        minima[:, : len(seeds) // rows * rows].reshape(len(sets), -1, rows).sum(axis=2)
    )
    planes = (
        minima[:, None, :] >> np.arange(similarity.bits, dtype=np.uint64)[:, None] & 1
    )
    packed = np.packbits(planes.astype(np.uint8), axis=2)
    fields = {
        "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
        "set_digest": pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
        "bands": matrix_to_list_array(bands.view(np.int64)),
        "signature": pa.array([signature.tobytes() for signature in packed]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_signatures(signatures: list[bytes], bits: int) -> np.ndarray:
    """Signatures as 64-bit words, by text and plane."""
    return np.frombuffer(b"".join(signatures), np.uint64).reshape(
        len(signatures), bits, -1
    )


def estimate_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of one unpacked signature with each of the others.

    Minima agree if they do in every plane. Different minima do so by chance once in 2 ** bits,
    and the share of agreeing ones is corrected for that.
    """
    bits, words = one.shape
    differing = np.bitwise_count(np.bitwise_or.reduce(others ^ one, axis=1)).sum(axis=1)
    return 1 - differing / (64 * words) / (1 - 2.0**-bits)


class _Sets(NamedTuple):
    """Shingle sets over a common numbering, for exact intersections."""

    members: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, sets: list[np.ndarray]) -> "_Sets":
        coded = pa.array(np.concatenate(sets)).dictionary_encode()
        sizes = np.array([len(shingles) for shingles in sets])
        marks = np.zeros(len(coded.dictionary), bool)
        return cls(coded.indices.to_numpy(), sizes, counts_to_offsets(sizes), marks)

    def overlaps(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self.members[self.bounds[one] : self.bounds[one + 1]]
        sizes = self.sizes[others]
        self.marks[own] = True
        shared = self.marks[
            self.members[
                np.repeat(self.bounds[others], sizes) + counts_to_positions(sizes)
            ]
        ]
        self.marks[own] = False
        return np.diff(counts_to_offsets(shared)[counts_to_offsets(sizes)])


def propagate_labels(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """The smallest `label` that each row reaches through confirmed links within the tile.

    Rows with equal labels are known to be connected and are never compared. If the rows are from
    two `side`s, only pairs across them are. A pair must share a band, then pass the estimate of
    its signatures, and then be similar enough on the full sets of its texts.
    """
    labels = tile["label"].to_numpy().copy()
    sides = tile["side"].to_numpy()
    if sides.min() == sides.max():
        sides = np.arange(len(tile))
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    signatures = unpack_signatures(tile["signature"].to_pylist(), similarity.bits)
    sets = _Sets.of(
        compute_shingle_sets(tile["text"].combine_chunks(), similarity.shingle_words)
    )
    least_estimate = similarity.least_estimate
    for row in range(len(tile)):
        others = np.flatnonzero((sides > sides[row]) & (labels != labels[row]))
        others = others[(bands[others] == bands[row]).any(axis=1)]
        others = others[
            estimate_similarity(signatures[row], signatures[others]) >= least_estimate
        ]
        if len(others):
            shared = sets.overlaps(row, others)
            union = sets.sizes[row] + sets.sizes[others] - shared
            linked = labels[
                np.append(others[100 * shared >= similarity.percent * union], row)
            ]
            labels[np.isin(labels, linked)] = linked.min()
    return labels


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
