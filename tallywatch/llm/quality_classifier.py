"""A k-nearest-neighbours (k-NN) classifier for document quality.

Texts are compared by the cosine similarity of their latent semantic analysis (LSA) embeddings.
Low quality shows in a text's structure as much as in its vocabulary, so three kinds of term are
used: hashed words, word shapes, and the distance to the previous occurrence of each trigram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.corpus import sample_labelled_documents, get_valid_labels
from tallywatch.llm.words import (
    WordBatch,
    to_byte_buffer,
    hash_strings,
    apply_text_udf,
    counts_to_positions,
    matrix_to_list_array,
    mix64,
    split_words,
)

# A word's shape combines the classes of its first and last bytes with the bit length of its size.
# Bytes not listed here share one additional class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
)
_CLASSES, _SIZES = len(_BYTE_CLASSES) + 1, 6

_WORD_TERMS = 512
_SHAPE_TERMS = _CLASSES**2 * _SIZES
_RECURRENCE_TERMS = 8
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS

# Number of texts compared with all training vectors in one matrix multiplication.
_BLOCK_ROWS = 128

# Similarities within this tolerance count as ties. It also smooths the score, so that a total
# weight of zero falls back to the mean label.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model of labelled unit `vectors` and the `projection` that embeds term weights."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> QualityModel:
        """Fit the model on `doc_id` and `text`, given a 0/1 `label` for a subset of the ids.

        At most `max_examples` documents are used, which bounds training cost and broadcast size.
        For n examples, k is capped at the cube root of n, so that a rare kind of text is not
        outvoted in a small sample. Null and conflicting labels are ignored.
        """
        sample = sample_labelled_documents(docs, get_valid_labels(labels), max_examples)
        terms = apply_text_udf(
            lambda texts: matrix_to_list_array(compute_term_weights(texts)),
            "array<float>",
            F.col("text"),
        )
        examples = (
            sample.withColumn("terms", terms).drop("text").toArrow().sort_by("doc_id")
        )
        tf = pc.list_flatten(examples["terms"]).to_numpy().reshape(-1, NUM_TERMS)

        idf = 1 + np.log((1 + len(tf)) / (1 + np.count_nonzero(tf, axis=0)))
        tfidf = tf * idf
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        components = eigenvectors[:, eigenvalues > _TOLERANCE][:, -dimensions:]
        projection = idf[:, None] * components
        k = min(neighbours, int(np.cbrt(len(tf))))
        return cls(
            projection, _l2_normalize(tf @ projection), examples["label"].to_numpy(), k
        )

    def score(self, text: Column) -> Column:
        """Return the similarity-weighted mean label of the full text's nearest neighbours.

        The search is exhaustive and includes all ties with the k-th neighbour. A text that is
        null or has no words has no neighbours and gets the mean label. A model with no training
        examples returns 0.5.
        """
        broadcast = SparkSession.active().sparkContext.broadcast(vars(self))
        return apply_text_udf(
            lambda texts: pa.array(_compute_knn_scores(texts, **broadcast.value)),
            "double",
            text,
        )


def embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return each text's L2-normalized embedding, or a zero vector if it has no words."""
    return _l2_normalize(compute_term_weights(texts) @ projection)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return `NUM_TERMS` weights per text, each computed as sqrt(term count / word count)."""
    words = split_words(texts)
    hashes = hash_strings(words.values)
    text_ids = words.owners
    term_ids = [
        (hashes % _WORD_TERMS).astype(np.int64),
        _WORD_TERMS + _compute_word_shapes(words),
        _WORD_TERMS + _SHAPE_TERMS + _compute_recurrence_distances(words, hashes),
    ]
    flat_idx = np.concatenate([text_ids * NUM_TERMS + ids for ids in term_ids])
    counts = np.bincount(flat_idx, minlength=len(texts) * NUM_TERMS).reshape(
        len(texts), NUM_TERMS
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None]).astype(np.float32)


def _compute_knn_scores(
    texts: pa.Array,
    projection: np.ndarray,
    vectors: np.ndarray,
    labels: np.ndarray,
    neighbours: int,
) -> np.ndarray:
    """Compute similarity-weighted k-NN scores for a batch of texts."""
    scores = np.full(len(texts), 0.5)
    if not len(labels):
        return scores
    embeddings = embed(texts, projection)
    prior = labels.mean()
    for start in range(0, len(texts), _BLOCK_ROWS):
        similarities = embeddings[start : start + _BLOCK_ROWS] @ vectors.T
        kth_similarity = np.partition(similarities, -neighbours, axis=1)[
            :, [-neighbours]
        ]
        rows, neighbour_idx = np.nonzero(
            similarities > np.maximum(kth_similarity - _TOLERANCE, 0)
        )
        weights = similarities[rows, neighbour_idx]
        positive_weight = np.bincount(
            rows, weights * labels[neighbour_idx], len(similarities)
        )
        total_weight = np.bincount(rows, weights, len(similarities))
        scores[start : start + _BLOCK_ROWS] = (positive_weight + _TOLERANCE * prior) / (
            total_weight + _TOLERANCE
        )
    return scores


def _compute_word_shapes(words: WordBatch) -> np.ndarray:
    classes = np.full(256, len(_BYTE_CLASSES))
    for class_id, class_bytes in enumerate(_BYTE_CLASSES):
        classes[list(class_bytes)] = class_id
    data, offsets = to_byte_buffer(words.values)
    class_pairs = (
        classes[data[offsets[:-1]]] * _CLASSES + classes[data[offsets[1:] - 1]]
    )
    return class_pairs * _SIZES + np.minimum(_bit_length(np.diff(offsets)), _SIZES) - 1


def _compute_recurrence_distances(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Return the log-bucketed distance to each trigram's previous occurrence in the same text.

    There is one value per word, for the trigram ending there, or 0 if it has not occurred before.
    """
    trigram_ends = np.flatnonzero(counts_to_positions(words.counts) >= 2)
    trigram_hashes = words.owners[trigram_ends].astype(np.uint64)
    for lag in range(3):
        trigram_hashes = mix64(trigram_hashes + hashes[trigram_ends - lag])
    trigram_ids = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    repeated = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    repeated = repeated[np.argsort(trigram_ids[repeated], kind="stable")]
    is_recurrence = np.diff(trigram_ids[repeated]) == 0
    distances = np.zeros(len(hashes), np.int64)
    distances[trigram_ends[repeated[1:][is_recurrence]]] = np.diff(repeated)[
        is_recurrence
    ]
    return np.minimum((_bit_length(distances) + 1) // 2, _RECURRENCE_TERMS - 1)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _TOLERANCE
    )
