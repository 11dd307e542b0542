"""Helpers for building test documents. All words, including the insults, are synthetic."""

import re
from collections.abc import Iterable
from itertools import accumulate, product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

VOCABULARY = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", "dlmnrs", "aeiouéß")
]
INSULTS = ["grobnik", "zorp", "snarfle", "blatherwump"]

# Null, empty and blank texts, Unicode spaces that are not treated as whitespace here,
# control characters, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " One\ttwo \n",
    "no\u00a0break\u2003em\x1fsep\x85next\u2028line",
    "NUL\0inside, ÉÈ 商店 🙂🙂\n\n\n",
    "x" * 50_000,
]

# Column names that the operators also use, included to catch name collisions.
CLASHING_COLUMNS = [
    "row",
    "size",
    "label",
    "score",
    "kept",
    "lines",
    "pool",
    "ids",
    "_lane",
    "a.b",
]

_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, cum_weights=_WEIGHTS, k=num_words))


def replace_random_words(rng: Random, text: str, replacements: Iterable[str]) -> str:
    """Substitute each replacement for a word at a distinct random position in the text."""
    words = text.split(" ")
    replacements = list(replacements)
    for position, word in zip(
        rng.sample(range(len(words)), len(replacements)), replacements
    ):
        words[position] = word
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and append `CLASHING_COLUMNS`."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    docs = make_df(spark, "doc_id long, text string, source string", rows_with_source)
    return with_clashing_columns(docs)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))
