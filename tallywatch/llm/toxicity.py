"""Toxicity scoring by compression distance: toxic windows compress better with a toxic dictionary.

Two design choices make this work on full documents, where only a few words may be toxic:

- Each word is hashed to an eight-byte code before compression, so a match covers a whole word and
  saves about the same number of bytes regardless of spelling.
- A toxic document is mostly non-toxic text. The toxic dictionary is therefore trained on each
  toxic example's discriminative words and concatenated with the non-toxic (`ordinary`) dictionary.
  Non-toxic words then cost the same under both, so only toxic words contribute to the difference.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.corpus import sample_labelled_documents, get_valid_labels
from tallywatch.llm.words import (
    to_list_array,
    hash_strings,
    counts_to_group_ids,
    apply_text_udf,
    counts_to_positions,
    split_words,
)
from tallywatch.operators.skew import skew_join
from tallywatch.sources.scratch import materialize, materialize_with_metrics

_CODE_BYTES = 8
_TRIM_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"

# Zstandard stores incompressible input raw; zero padding ensures every window gets compressed.
_PADDING_CODES = 4

# Number of words sampled from each non-toxic example for dictionary training.
_TRAINING_WORDS = 64
_MIN_SAMPLES = 8

# A trained dictionary starts with entropy tables followed by these three repeat offsets. They are
# not word codes, and if left in the content could spuriously match a window's end and padding.
_HEADER_END = np.array([1, 4, 8], "<u4").tobytes()

_FEATURES_SCHEMA = "struct<saved_bytes: long, size_class: long>"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity model.

    The dictionaries are trained on at most `max_examples` labelled documents, with a target size
    of `dictionary_bytes` each. The toxic dictionary grows as needed to hold every word that is at
    least `min_lift` times as common in toxic examples as in non-toxic ones, at the given
    `significance` level. Texts are split into windows of `window_words` and scored on the top
    `telling_windows` windows, ranked by the bytes that the toxic dictionary saves.
    """

    max_examples: int = 20_000
    dictionary_bytes: int = 32 * 1024
    telling_windows: int = 2
    min_lift: float = 20.0
    significance: float = 1e-3
    window_words: int = 16


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic dictionary contents, used to extract compression features."""

    toxic: bytes
    ordinary: bytes
    training: TrainingConfig

    def evidence(self, text: Column) -> Column:
        """Return `saved_bytes` in the most toxic windows and the bit length of the window count."""
        return apply_text_udf(self._evidence, _FEATURES_SCHEMA, text)

    def window_savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes the toxic dictionary saves per window, and the window count per text."""
        codes = word_codes(texts)
        window_size = self.training.window_words
        word_counts = codes.value_lengths().to_numpy()
        window_counts = -(-word_counts // window_size)
        positions = counts_to_positions(word_counts)
        windows = np.zeros((window_counts.sum(), window_size + _PADDING_CODES), "<i8")
        rows = (
            np.repeat(np.cumsum(window_counts) - window_counts, word_counts)
            + positions // window_size
        )
        windows[rows, positions % window_size] = codes.flatten().to_numpy()
        lengths = [
            _compute_compressed_lengths(windows, content)
            for content in (self.ordinary, self.toxic)
        ]
        return lengths[0] - lengths[1], window_counts

    def _evidence(self, texts: pa.Array) -> pa.Array:
        savings, counts = self.window_savings(texts)
        text_ids = counts_to_group_ids(counts)
        sorted_savings = np.maximum(savings[np.lexsort([-savings, text_ids])], 0)
        is_top_window = counts_to_positions(counts) < self.training.telling_windows
        saved_bytes = np.bincount(text_ids, sorted_savings * is_top_window, len(texts))
        fields = [
            saved_bytes.astype(np.int64),
            np.frexp(np.maximum(counts, 1))[1].astype(np.int64),
        ]
        return pa.StructArray.from_arrays(fields, ["saved_bytes", "size_class"])


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries with a logistic `calibration` on saved bytes and text size."""

    dictionaries: CompressionDictionaries
    calibration: tuple[float, float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit the model on `doc_id` and `text`, given a 0/1 `label` for a subset of the ids.

        The dictionaries are trained on a bounded sample, and the calibration on all labelled
        documents. Null and conflicting labels are ignored.
        """
        labels = materialize(get_valid_labels(labels))
        sample = sample_labelled_documents(docs, labels, config.max_examples)
        dictionaries = CompressionDictionaries(
            *_build_dictionaries(sample, config), config
        )
        label_counts = (
            skew_join(docs.select("doc_id", "text"), labels, "doc_id")
            .select("label", dictionaries.evidence(F.col("text")).alias("evidence"))
            .groupBy("evidence.saved_bytes", "evidence.size_class")
            .agg(F.sum("label"), F.count("*"))
        )
        return cls(
            dictionaries,
            _fit_calibration(np.array(sorted(label_counts.collect()), float)),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. It depends only on the text.

        Thresholding the score is equivalent to a length-dependent threshold on the saved bytes.
        A text that is null or has no words saves no bytes and scores like the shortest non-toxic
        text. A model trained without labels returns 0.5.
        """
        (intercept, bytes_coef, size_coef), features = (
            self.calibration,
            self.dictionaries.evidence(text),
        )
        logit = (
            intercept
            + bytes_coef * F.log1p(features["saved_bytes"])
            + size_coef * features["size_class"]
        )
        return 1 / (1 + F.exp(-logit))


def word_codes(texts: pa.Array) -> pa.ListArray:
    """Hash each text's words to 64-bit codes, ignoring case and surrounding punctuation."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    codes = hash_strings(
        pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _TRIM_PUNCTUATION))
    )
    return to_list_array(codes.view(np.int64)[encoded.indices.to_numpy()], words.bounds)


def _build_dictionaries(
    sample: DataFrame, config: TrainingConfig
) -> tuple[bytes, bytes]:
    """Train and return the toxic and non-toxic dictionaries."""
    codes = apply_text_udf(word_codes, "array<long>", F.col("text")).alias("codes")
    examples, counts = materialize_with_metrics(
        sample.groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "label", codes),
        toxic=F.count_if(F.col("label") == 1),
    )
    max_offset = F.greatest(F.size("codes") - _TRAINING_WORDS, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id"), max_offset + 1).cast("int") + 1
    nontoxic_passages = _collect_passages(
        examples.filter("label = 0").select(F.slice("codes", start, _TRAINING_WORDS))
    )
    toxic_passages = []
    if 0 < counts["toxic"] < counts["rows"]:
        toxic_passages = _collect_passages(
            _select_discriminative_words(
                examples, counts["toxic"] / counts["rows"], config
            )
        )

    # A single mislabelled example must not put a toxic word in the non-toxic dictionary.
    toxic_words = {code for passage in toxic_passages for code in passage.tolist()}
    nontoxic_passages = [
        passage
        for passage in nontoxic_passages
        if toxic_words.isdisjoint(passage.tolist())
    ]
    nontoxic_content = _train_dictionary(nontoxic_passages, config.dictionary_bytes)
    toxic_content = _train_dictionary(
        toxic_passages, config.dictionary_bytes, keep_all=True
    )
    return toxic_content + nontoxic_content, nontoxic_content


def _select_discriminative_words(
    examples: DataFrame, toxic_prior: float, config: TrainingConfig
) -> DataFrame:
    """Return each toxic example's word codes that meet the lift and significance thresholds."""
    words = examples.select(
        "doc_id", "label", F.explode(F.array_distinct("codes")).alias("code")
    )
    n_toxic = F.col("toxic")
    n_nontoxic = F.col("examples") - F.col("toxic")

    def log_ratio_term(observed: Column, prior: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / (F.col("examples") * prior)
        )

    toxic_words = materialize(
        words.groupBy("code")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("examples"))
        .filter(
            n_toxic / toxic_prior >= config.min_lift * n_nontoxic / (1 - toxic_prior)
        )
        .withColumn(
            "surprise",
            log_ratio_term(n_toxic, toxic_prior)
            + log_ratio_term(n_nontoxic, 1 - toxic_prior),
        )
        .filter(F.col("surprise") >= -log(config.significance))
    )
    return (
        skew_join(words.filter("label = 1"), toxic_words, "code")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list("code")))
        .drop("doc_id")
    )


def _collect_passages(df: DataFrame) -> list[np.ndarray]:
    """Collect a column of word code arrays to the driver for dictionary training."""
    return [codes.values.to_numpy().astype("<i8") for codes in df.toArrow().column(0)]


def _train_dictionary(
    passages: list[np.ndarray], size: int, keep_all: bool = False
) -> bytes:
    """Train a compression dictionary on the passages and return its raw content.

    Zstandard's trainer selects the segments that best cover the distinct passages. It needs a
    minimum number of samples and omits some rare words, which are added as space allows. With
    `keep_all`, every omitted word is added, even if the result exceeds `size`.
    """
    distinct = {passage.tobytes() for passage in passages} - {b""}
    samples = sorted(distinct, key=xxhash.xxh3_128_digest)
    content = b""
    if len(samples) >= _MIN_SAMPLES:
        trainer_params = {
            "k": 4 * _CODE_BYTES,
            "d": _CODE_BYTES,
            "f": 22,
            "split_point": 1.0,
        }
        trained = zstandard.train_dictionary(size, samples, **trainer_params).as_bytes()
        content = trained.split(_HEADER_END, 1)[1]
    included_codes = np.frombuffer(content[len(content) % _CODE_BYTES :], "<i8")
    missing_codes = np.setdiff1d(
        np.frombuffer(b"".join(samples), "<i8"), included_codes
    )
    capacity = len(missing_codes) if keep_all else (size - len(content)) // _CODE_BYTES
    return missing_codes[:capacity].tobytes() + content


def _compute_compressed_lengths(windows: np.ndarray, content: bytes) -> np.ndarray:
    """Return the size of each window when compressed independently with the dictionary."""
    if not len(windows):
        return np.zeros(0, np.int64)
    # Scale the match tables with the dictionary so that its earliest words can still be matched.
    size_log = len(content).bit_length() + 1
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=max(20, size_log),
        hash_log=max(17, size_log),
        chain_log=max(17, size_log),
        search_log=4,
        min_match=6,
    )
    padding = b"\xff" * _CODE_BYTES
    dictionary = zstandard.ZstdCompressionDict(
        padding + content + padding, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    rows = windows.view(f"V{windows[0].nbytes}").ravel().tolist()
    return np.fromiter(map(len, map(compress, rows)), np.int64, len(rows))


def _fit_calibration(label_counts: np.ndarray) -> tuple[float, float, float]:
    """Fit a logistic regression using Newton's method.

    Each input row is (saved bytes, size class, toxic count, total count). Saved bytes are
    log-transformed because the first few are the most informative. Light L2 regularization keeps
    the weights finite when the classes are perfectly separable.
    """
    saved_bytes, size_classes, n_toxic, n_total = label_counts.reshape(-1, 4).T
    features = np.column_stack(
        [np.ones_like(saved_bytes), np.log1p(saved_bytes), size_classes]
    )
    penalty = np.diag([0.01, 0.01, 1])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            n_total @ np.logaddexp(0, logits)
            - n_toxic @ logits
            + weights @ penalty @ weights / 2
        )

    weights = np.zeros(3)
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_total * probs - n_toxic) + penalty @ weights
        hessian = features.T * (n_total * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=loss
        )
    return tuple(weights.tolist())
