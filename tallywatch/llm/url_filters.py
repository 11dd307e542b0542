"""URL filtering by explicit host and path rules, extended with association rules mined from labels.

All processing runs in the JVM.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import alias_columns
from tallywatch.operators.skew import skew_join
from tallywatch.sources.buckets import get_shuffle_partitions
from tallywatch.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"

_RULE_COLUMNS = ("tokens", "support", "confidence")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that an itemset of tokens must meet to become a block rule.

    It must occur in at least a `min_support` fraction of the blocked URLs and in at least
    `min_urls` of them, and at least `min_confidence` of the labelled URLs containing it must be
    blocked. FP-growth enumerates all frequent itemsets, whose number doubles with each token, so
    URLs with more than `growth_tokens` candidate tokens are mined level-wise instead. That setting
    does not affect the resulting rules.
    """

    min_support: float = 0.02
    min_urls: int = 10
    min_confidence: float = 0.95
    growth_tokens: int = 8


def url_host(url: Column) -> Column:
    """Return the ASCII-lowercased host with any port and user info, or an empty string."""
    return F.translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Return the path unchanged, or an empty string if the URL has none."""
    return _url_part(url, 2)


def url_query(url: Column) -> Column:
    """Return the query including its leading "?", or an empty string if the URL has none."""
    return _url_part(url, 3)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens, prefixed by URL part, as in `path:shop`."""

    def tokenize(name: str, part: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    parts = {"host": url_host(url), "path": url_path(url), "query": url_query(url)}
    return F.array_distinct(
        F.concat(*(tokenize(name, part) for name, part in parts.items()))
    )


def apply_url_rules(pages: DataFrame, url_rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, `host` and `path`, with the matching `rule` and `verdict` or nulls.

    The longest rule takes precedence. Ties go to the longer host, then to a block rule.
    """
    host, path = F.col("host"), F.col("path")
    ranked_rules = sorted(
        url_rules, key=lambda r: (-len(r.text), -len(r.host), r.verdict != BLOCK)
    )
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked_rules
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    url = F.col("url").cast("string")
    parsed = pages.select(
        "page_id", url, url_host(url).alias("host"), url_path(url).alias("path")
    )
    return parsed.withColumn("best", best_match).select(*parsed.columns, "best.*")


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine block rules from `url` and `verdict`, returning `tokens`, `support` and `confidence`.

    FP-growth finds the frequent itemsets among blocked URLs. Low-confidence itemsets are pruned,
    as is any rule that is a superset of another. URLs are deduplicated per verdict, and rows with
    a null are ignored. The result is empty if there are no blocked examples.

    The search space is reduced without losing rules: a token that is a rule by itself cannot be
    part of a longer one, and equivalent tokens (those occurring in exactly the same URLs) are
    collapsed to one representative.
    """
    labelled = examples.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    baskets, counts = materialize_with_metrics(
        labelled.select("url", "verdict")
        .distinct()
        .groupBy(F.array_sort(url_tokens(F.col("url"))).alias("present"))
        .agg(
            F.count_if(F.col("verdict") == BLOCK).alias("blocked"),
            F.count("*").alias("urls"),
        ),
        blocked=F.sum("blocked"),
    )
    n_blocked = counts["blocked"] or 0
    min_urls = max(config.min_urls, ceil(config.min_support * n_blocked), 1)
    postings = baskets.withColumn("token", F.explode("present"))
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "present")) for seed in (1, 2))
    )
    is_confident = F.col("confidence") >= config.min_confidence
    frequent_tokens, token_counts = materialize_with_metrics(
        postings.groupBy("token")
        .agg(*_rule_metrics(), fingerprint.alias("fingerprint"))
        .filter(F.col("support") >= min_urls),
        undecided=F.count_if(~is_confident),
    )
    single_token_rules = (
        frequent_tokens.filter(is_confident)
        .withColumn("tokens", F.array("token"))
        .select(*_RULE_COLUMNS)
    )
    if token_counts["undecided"] < 2:
        return single_token_rules

    candidate_tokens = materialize(
        frequent_tokens.filter(~is_confident)
        .groupBy("fingerprint", "support", "allowed")
        .agg(F.min("token").alias("token"), F.collect_list("token").alias("twins"))
    )
    is_long = F.size("items") > config.growth_tokens
    pruned_baskets, blocked_counts = materialize_with_metrics(
        skew_join(postings, candidate_tokens.select("token"), "token")
        .groupBy(*baskets.columns)
        .agg(F.array_sort(F.collect_list("token")).alias("items")),
        short=F.sum(F.when(~is_long, F.col("blocked"))),
        long=F.sum(F.when(is_long, F.col("blocked"))),
    )
    merged_baskets = materialize(
        pruned_baskets.groupBy(F.col("items").alias("present")).agg(
            F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls")
        )
    )

    # A rule either occurs in a long blocked URL or gets all its support from short ones.
    rule_dfs = []
    if (blocked_counts["short"] or 0) >= min_urls:
        blocked_urls = _with_tokens(
            labelled.filter(F.col("verdict") == BLOCK).select("url").distinct()
        )
        short_baskets = pruned_baskets.filter(~is_long).filter("blocked > 0")
        transactions = materialize(
            skew_join(blocked_urls, short_baskets, "present").select("items")
        )
        fp_growth = FPGrowth(
            minSupport=(min_urls - 0.5) / blocked_counts["short"],
            numPartitions=get_shuffle_partitions(examples.sparkSession),
        )
        itemsets = fp_growth.fit(transactions).freqItemsets.select(
            F.array_sort("items").alias("tokens")
        )
        rule_dfs.append(
            _filter_minimal_rules(
                materialize(
                    _compute_itemset_metrics(itemsets, merged_baskets).filter(
                        is_confident
                    )
                )
            )
        )
    if blocked_counts["long"]:
        rule_dfs.extend(
            _mine_rules_by_level(merged_baskets, candidate_tokens, min_urls, config)
        )
    if not rule_dfs:
        return single_token_rules
    multi_token_rules = reduce(
        DataFrame.unionByName, (df.select(*_RULE_COLUMNS) for df in rule_dfs)
    ).distinct()
    return materialize(
        single_token_rules.unionByName(
            _expand_equivalent_tokens(multi_token_rules, candidate_tokens)
        )
    )


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each basket to every rule whose `tokens` are a subset of its `present` tokens.

    Builds an inverted index that keys each rule on its least frequent token across the baskets.
    Each basket is then compared only with the rules keyed on one of its own tokens.
    """
    postings = baskets.withColumn("token", F.explode("present"))
    token_frequencies = postings.groupBy("token").agg(F.count("*").alias("baskets"))
    index = materialize(
        rules.withColumn("token", F.explode("tokens"))
        .join(token_frequencies, "token")
        .groupBy(*rules.columns)
        .agg(F.min(F.struct("baskets", "token"))["token"].alias("token"))
    )
    candidates = skew_join(postings, index, "token").drop("token")
    return candidates.filter(F.size(F.array_except("tokens", "present")) == 0)


def classify_urls(
    pages: DataFrame,
    url_rules: Sequence[UrlRule],
    examples: DataFrame | None = None,
    config: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Return the `verdict`, `host`, `path` and explicit `rule` for each `page_id` and `url` row.

    Explicit `url_rules` take precedence. Any other URL is blocked if it matches a mined rule and
    allowed otherwise. The highest-confidence match is reported as `mined_rule` with its
    `confidence`. Rules are mined from `examples`, or by default from the explicit rules' verdicts.

    A URL that is null or has no "://" gets an empty host and path and is allowed. All rows are
    preserved, including duplicates and those with a null id. Other columns are ignored.
    """
    verdicts = materialize(apply_url_rules(pages, url_rules))
    mined_rules = mine_rules(verdicts if examples is None else examples, config)
    unmatched = _with_tokens(verdicts.filter(F.col("rule").isNull()))
    rule_text = F.array_join("tokens", " ").alias("mined_rule")
    best_matches = materialize(
        match_rules(materialize(unmatched.select("present").distinct()), mined_rules)
        .groupBy("present")
        .agg(F.max(F.struct("confidence", "support", rule_text)).alias("best"))
        .select("present", "best.mined_rule", "best.confidence")
    )
    mined_verdicts = skew_join(unmatched, best_matches, "present", "left").withColumn(
        "verdict", F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    result = mined_verdicts.unionByName(
        verdicts.filter(F.col("rule").isNotNull()), allowMissingColumns=True
    )
    return result.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def _rule_metrics() -> list[Column]:
    n_blocked = F.sum("blocked")
    n_urls = F.sum("urls")
    return alias_columns(
        {
            "support": n_blocked,
            "confidence": n_blocked / n_urls,
            "allowed": n_urls - n_blocked,
        }
    )


def _compute_itemset_metrics(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Compute each itemset's support, confidence and allowed URL count across all baskets."""
    return (
        match_rules(baskets, materialize(itemsets))
        .groupBy(*itemsets.columns)
        .agg(*_rule_metrics())
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose tokens are a proper superset of another rule's tokens."""
    subset_matches = match_rules(rules.select(F.col("tokens").alias("present")), rules)
    supersets = subset_matches.filter("present != tokens").select(
        F.col("present").alias("tokens")
    )
    return rules.join(supersets, "tokens", "anti")


def _mine_rules_by_level(
    baskets: DataFrame, candidate_tokens: DataFrame, min_urls: int, config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield the minimal rules in long blocked baskets by size, starting at two tokens.

    As in Apriori, an itemset is a candidate only if every subset with one token fewer is open,
    meaning frequent but below the confidence threshold. Each token must also exclude at least one
    allowed URL. Otherwise the itemset and all its supersets would have at least the same
    confidence without that token.
    """
    long_baskets = baskets.filter(
        (F.size("present") > config.growth_tokens) & (F.col("blocked") > 0)
    )
    is_confident = F.col("confidence") >= config.min_confidence
    extension_tokens = F.filter(
        "present", lambda token: token > F.element_at("tokens", -1)
    )
    subsets = F.transform(
        "longer", lambda token: F.array_except("longer", F.array(token))
    )
    open_itemsets = candidate_tokens.select(F.array("token").alias("tokens"), "allowed")
    while True:
        candidates = (
            match_rules(long_baskets, open_itemsets)
            .select("tokens", F.explode(extension_tokens).alias("token"))
            .select(F.concat("tokens", F.array("token")).alias("longer"))
            .distinct()
            .withColumn("tokens", F.explode(subsets))
            .join(open_itemsets, "tokens")
            .groupBy("longer")
            .agg(
                F.count("*").alias("open_parts"),
                F.min("allowed").alias("allowed_in_part"),
            )
            .filter(F.col("open_parts") == F.size("longer"))
            .select(F.col("longer").alias("tokens"), "allowed_in_part")
        )
        frequent_itemsets, counts = materialize_with_metrics(
            _compute_itemset_metrics(candidates, baskets)
            .filter(F.col("support") >= min_urls)
            .filter("allowed < allowed_in_part"),
            open=F.count_if(~is_confident),
        )
        yield frequent_itemsets.filter(is_confident)
        if not counts["open"]:
            return
        open_itemsets = frequent_itemsets.filter(~is_confident).select(
            "tokens", "allowed"
        )


def _expand_equivalent_tokens(
    rules: DataFrame, candidate_tokens: DataFrame
) -> DataFrame:
    """Expand each rule into one rule per combination of equivalent tokens."""
    rule_tokens = materialize(rules.withColumn("token", F.explode("tokens")))
    expanded, counts = materialize_with_metrics(
        skew_join(rule_tokens, candidate_tokens.select("token", "twins"), "token")
        .groupBy(*_RULE_COLUMNS)
        .agg(F.collect_list("twins").alias("twins")),
        longest=F.max(F.size("twins")),
    )
    token_cols = [f"token_{position}" for position in range(counts["longest"] or 1)]
    for position, name in enumerate(token_cols):
        expanded = expanded.withColumn(name, F.explode_outer(F.get("twins", position)))
    sorted_tokens = F.array_sort(F.array_compact(F.array(*token_cols)))
    return expanded.withColumn("tokens", sorted_tokens).select(*_RULE_COLUMNS)


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("present", F.array_sort(url_tokens(F.col("url"))))


def _url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, group_index)
