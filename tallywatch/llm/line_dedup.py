"""Boilerplate removal: drop lines that appear on many distinct sites.

Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
Repeats within one site do not count, so a refrain or a site-specific footer is preserved.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.corpus import row_struct
from tallywatch.operators.skew import skew_join
from tallywatch.sources.scratch import materialize

_TRIM_CHARS = " \t\x0b\x0c\r"

# Composite join key for a text, since document ids may be null or duplicated.
_TEXT_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class BoilerplateRule:
    """Classifies a line as boilerplate if it appears on at least `min_sites` distinct sites.

    Sites rarely share a phrase (a line of `phrase_words` or more words) by chance, so phrases
    use the lower threshold `min_phrase_sites`.

    Site counts are estimated with HyperLogLog sketches of `2 ** precision` registers. Lines whose
    estimate is within `doubt` standard errors, plus one site, of the threshold are counted
    exactly. With `keep_first`, each line is kept in the document with the smallest id, which
    preserves one copy of a widely mirrored text.
    """

    min_sites: int = 10
    precision: int = 12
    doubt: float = 8.0
    keep_first: bool = False
    min_phrase_sites: int = 4
    phrase_words: int = 3

    def is_phrase(self, line: Column) -> Column:
        """Check whether the line has enough words for the phrase threshold to apply."""
        return line.rlike(rf"^\s*+(?:\S++\s*+){{{self.phrase_words}}}")

    def limit(self, is_phrase: Column) -> Column:
        """Return the minimum site count at which a line is boilerplate."""
        phrase_threshold = min(self.min_phrase_sites, self.min_sites)
        return F.when(is_phrase, phrase_threshold).otherwise(self.min_sites)

    def margin(self, threshold: Column) -> Column:
        """Return the error margin around the threshold within which an exact count is needed."""
        return 1 + threshold * self.doubt * 1.04 / 2 ** (self.precision / 2)


def explode_lines(
    docs: DataFrame, site: Column, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Explode documents into one row per non-blank line.

    Each row has its document's keys, `site_hash`, `position`, `line_hash` and `is_phrase`.
    """

    def build_line_struct(line: Column) -> Column:
        is_phrase = rule.is_phrase(line).alias("is_phrase")
        return F.struct(_line_hash(line).alias("line_hash"), is_phrase)

    hashed_docs = docs.select(
        "doc_id",
        *_text_key(),
        F.when(site.isNotNull(), F.xxhash64(site)).alias("site_hash"),
        F.transform(F.split("text", "\n"), build_line_struct).alias("lines"),
    )
    lines = materialize(hashed_docs).select(
        "doc_id",
        *_TEXT_KEY,
        "site_hash",
        F.posexplode("lines").alias("position", "line"),
    )
    return (
        lines.select("*", "line.*").drop("line").filter(F.col("line_hash").isNotNull())
    )


def find_boilerplate_lines(
    lines: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return each boilerplate line's `line_hash` and its smallest document id as `first_id`.

    Each task builds partial HyperLogLog sketches of the sites, which are merged per line, so even
    a very common line costs only a few kilobytes per task. An exact distinct count is computed
    only for lines whose estimate is within the error margin of the threshold.
    """
    approx_site_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("site_hash", rule.precision)
    )
    threshold = F.col("limit")
    candidates = materialize(
        lines.groupBy("line_hash")
        .agg(
            approx_site_count.alias("sites"),
            F.min("doc_id").alias("first_id"),
            rule.limit(F.bool_and("is_phrase")).alias("limit"),
        )
        .filter(F.col("sites") >= threshold - rule.margin(threshold))
    )
    is_above_margin = F.col("sites") > threshold + rule.margin(threshold)
    verified = (
        skew_join(lines, candidates.filter(~is_above_margin).drop("sites"), "line_hash")
        .groupBy("line_hash", "first_id", "limit")
        .agg(F.count_distinct("site_hash").alias("sites"))
        .filter(F.col("sites") >= threshold)
    )
    return (
        candidates.filter(is_above_margin).unionByName(verified).drop("sites", "limit")
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: Column | str = "source",
    rule: BoilerplateRule = BoilerplateRule(),
) -> DataFrame:
    """Return each document as a `row` struct with cleaned `text`, plus `n_lines` and `n_removed`.

    Remaining lines, including blank ones, keep their content and order. All input rows are
    returned, including duplicates, with all columns regardless of name. A null text stays null
    and has zero lines; a text containing only boilerplate becomes empty. A null site does not add
    to the site count, but its documents are still cleaned. A row with a null id never counts as
    the first occurrence for `keep_first`.
    """
    lines = explode_lines(docs, F.col(site) if isinstance(site, str) else site, rule)
    matches = skew_join(
        lines, materialize(find_boilerplate_lines(lines, rule)), "line_hash"
    )
    if rule.keep_first:
        matches = matches.filter(
            F.col("doc_id").isNull() | (F.col("doc_id") != F.col("first_id"))
        )
    removals = materialize(
        matches.groupBy(*_TEXT_KEY).agg(F.collect_set("position").alias("gone"))
    )

    keyed_docs = docs.select(*_text_key(), row_struct())
    split_docs = skew_join(keyed_docs, removals, _TEXT_KEY, "left").select(
        "row", "gone", F.split("row.text", "\n").alias("lines")
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "gone"
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(cleaned_text)
    return split_docs.select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )


def _text_key() -> list[Column]:
    return [
        F.xxhash64(column).alias(name)
        for column, name in zip(("doc_id", "text"), _TEXT_KEY)
    ]


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(trimmed != "", F.xxhash64(trimmed))
