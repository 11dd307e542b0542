"""Rule-based quality filters, mainly thresholds on repetition within a document.

Repeats are detected exactly using a word-level suffix array. Suffixes with a common prefix are
adjacent in the array, so each interval with a high longest-common-prefix (LCP) value corresponds
to a repeated passage.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.words import (
    WORD,
    WordBatch,
    to_list_array,
    counts_to_offsets,
    apply_text_udf,
    split_words,
)

SYMBOL = r"[#*$%&|<>]"

_METRICS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_repeat_words: long, n_passage_words: long, "
    "longest_repeat: long, repeat_spans: array<struct<start: long, length: long>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Lengths are in words, and a value equal to a threshold passes.

    The base rules require at least `min_words`, with at most `max_repeat_percent` of the words in
    repeats of `repeat_words` or more. In addition, repeats of `passage_words` or more may cover at
    most `max_passage_percent` of the text, and no repeat may exceed `max_repeat_length`.
    """

    min_words: int = 10
    repeat_words: int = 5
    max_repeat_percent: float = 20
    passage_words: int = 20
    max_passage_percent: float = 15
    max_repeat_length: int = 200


def check_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and a verdict for each `doc_id` and `text` row, without a shuffle.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points and `SYMBOL` matches.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words in repeats under the base rules, first occurrences included.
    - `base_failed`, `kept`: whether any base rule fails, and whether all rules pass.
    - `covered_fraction`, `repeat_spans`: the fraction of words in repeated passages, and the spans
      they cover, each as a zero-based word offset and a length.
    - `longest_repeat`: length of the longest repeated word sequence. Occurrences may overlap.

    Null or blank text has all-zero metrics and fails the minimum length rule. Rows are evaluated
    independently, regardless of id, and other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    metrics = docs.select(
        "doc_id",
        apply_text_udf(
            partial(_compute_metrics, rules=rules), _METRICS_SCHEMA, text
        ).alias("measures"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    ).select("*", "measures.*")

    base_failed = (F.col("n_words") < rules.min_words) | _exceeds_percent(
        "n_repeat_words", rules.max_repeat_percent
    )
    passage_failed = (
        F.col("longest_repeat") > rules.max_repeat_length
    ) | _exceeds_percent("n_passage_words", rules.max_passage_percent)
    return metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~passage_failed).alias("kept"),
        (F.col("n_passage_words") / F.greatest("n_words", F.lit(1))).alias(
            "covered_fraction"
        ),
        "longest_repeat",
        "repeat_spans",
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with the next in sorted order.

    The last symbol must be a unique sentinel. Uses prefix doubling (Manber and Myers, 1993),
    re-sorting only the suffixes that are still tied.
    """
    order, step, levels = np.argsort(symbols), 1, []
    tied = np.arange(len(symbols))
    keys = symbols[order]
    ranks = np.empty(len(symbols), np.int32)
    while len(tied):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        levels.append((step, ranks.copy()))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = ranks[suffixes].astype(np.int64) * len(symbols) + ranks[suffixes + step]
        key_order = np.argsort(keys)
        order[tied], keys, step = suffixes[key_order], keys[key_order], 2 * step

    match_idx = np.flatnonzero(symbols[order[:-1]] == symbols[order[1:]])
    left = order[match_idx]
    right = order[match_idx + 1]
    lengths = np.zeros(len(match_idx), np.int64)
    for step, ranks in reversed(levels):
        lengths += step * (ranks[left + lengths] == ranks[right + lengths])
    lcp = np.zeros(len(symbols), np.int64)
    lcp[match_idx] = lengths
    return order, lcp


def compute_repeat_lengths(words: WordBatch) -> np.ndarray:
    """Return the length of the longest repeat starting at each word, within the same text.

    This is the value of the innermost LCP interval containing the word's suffix. All texts share
    one suffix array, but each has a disjoint alphabet and its own sentinel.
    """
    encoded = words.values.dictionary_encode()
    text_ids = words.owners
    positions = np.arange(len(text_ids)) + text_ids
    symbols = -1 - np.arange(len(text_ids) + len(words.counts))
    symbols[positions] = text_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    suffix_array, lcp = build_suffix_array(symbols)
    lengths = np.empty_like(lcp)
    lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))
    return lengths[positions]


def _compute_coverage_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least `min_length` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, positions + lengths, 0))
        > positions
    )


def _find_covered_spans(covered: np.ndarray, words: WordBatch) -> pa.Array:
    """Return the contiguous spans of covered words in each text."""
    text_ids = words.owners
    masked_ids = np.where(covered, text_ids, -1)
    starts = np.flatnonzero(covered & (np.diff(masked_ids, prepend=-1) != 0))
    ends = np.flatnonzero(covered & (np.diff(masked_ids, append=-1) != 0)) + 1
    spans = [starts - words.bounds[text_ids[starts]], ends - starts]
    return to_list_array(
        pa.StructArray.from_arrays(spans, ["start", "length"]),
        np.searchsorted(starts, words.bounds),
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.Array:
    words = split_words(texts)
    lengths = compute_repeat_lengths(words)
    passage_mask = _compute_coverage_mask(lengths, rules.passage_words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners, lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(values)[words.bounds])

    metrics = {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.values).to_numpy()),
        "n_repeat_words": sum_per_text(
            _compute_coverage_mask(lengths, rules.repeat_words)
        ),
        "n_passage_words": sum_per_text(passage_mask),
        "longest_repeat": longest_repeat,
        "repeat_spans": _find_covered_spans(passage_mask, words),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))


def _exceeds_percent(count_col: str, max_percent: float) -> Column:
    return 100 * F.col(count_col) > max_percent * F.col("n_words")
