"""Common views over the raw transactions, used as the input to most jobs.

Raw rows with the same id are exact duplicates. Each view therefore projects the columns its caller
needs before deduplicating, so only those columns are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import ColumnOrName, any_of, holds
from tallywatch.functions.money import is_money
from tallywatch.functions.times import parse_time
from tallywatch.operators.quantiles import exact_quantile
from tallywatch.operators.records import with_columns_evaluated_once, deduplicate_by_id
from tallywatch.operators.skew import materialize_skew_sample
from tallywatch.operators.timeline import Timeline
from tallywatch.rules import (
    FLAG_COLUMNS,
    Rule,
    RuleSettings,
    any_rule_fires,
    build_standard_rules,
)
from tallywatch.sources.scratch import materialize
from tallywatch.sources.sizes import repartition_for_parallelism

BOOKING_ORDER = ("event_time", "transaction_id")


def invalid_reason() -> Column:
    """Return the reason a raw row fails validation, or null if it is valid."""
    return (
        F.when(F.isnull("transaction_id"), "missing_transaction_id")
        .when(F.isnull("account_id"), "missing_account_id")
        .when(F.isnull(parse_time("timestamp")), "invalid_timestamp")
        .when(~holds(is_money("amount")), "invalid_amount")
    )


def event_date() -> Column:
    """Return the date of `event_time`, aliased as `event_date`."""
    return F.col("event_time").cast("date").alias("event_date")


def label_counts() -> list[Column]:
    """Return the `frauds` and `honest` (non-fraud) count aggregates, ignoring null labels."""
    return [
        F.count_if("is_fraud").alias("frauds"),
        F.count_if(~F.col("is_fraud")).alias("honest"),
    ]


def filter_valid_rows(transactions: DataFrame) -> DataFrame:
    """Keep rows with an id, an account, and a valid amount and `event_time`; duplicates remain."""
    has_ids = F.isnotnull("transaction_id") & F.isnotnull("account_id")
    filtered_df = transactions.filter(has_ids & is_money("amount"))
    parsed_df = with_columns_evaluated_once(
        filtered_df, event_time=parse_time("timestamp")
    )
    return parsed_df.filter(F.isnotnull("event_time"))


def deduplicate_transactions(
    transactions: DataFrame, *columns: ColumnOrName, bucketed_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `transaction_id` with the given columns (all columns by default)."""
    return deduplicate_by_id(
        transactions, "transaction_id", *columns, bucketed_by=bucketed_by
    )


def get_valid_transactions(
    transactions: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return `transaction_id` and the given columns for valid, deduplicated transactions."""
    valid_df = filter_valid_rows(
        repartition_for_parallelism(transactions, "transaction_id")
    )
    return valid_df.select("transaction_id", *columns).distinct()


def select_bookings(transactions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the id, account, event time and given columns from the valid rows.

    Deduplication is left to the timeline returned by `build_account_timeline`.
    """
    return filter_valid_rows(transactions).select(
        "transaction_id", "account_id", "event_time", *columns
    )


def build_account_timeline(
    transactions: DataFrame, *extra_keys: str, shared: DataFrame | None = None
) -> Timeline:
    """Build a timeline partitioned by account and any `extra_keys`, sorted in booking order."""
    parsed_df = transactions.withColumn("event_time", parse_time("timestamp"))
    return Timeline.of(parsed_df, ["account_id", *extra_keys], BOOKING_ORDER, shared)


def sample_bookings(transactions: DataFrame, *extra_keys: str) -> DataFrame | None:
    """Materialize a skew sample to pass as `shared` to `build_account_timeline`.

    The same sample can be reused for timelines with and without `extra_keys`.
    """
    parsed_df = transactions.withColumn("event_time", parse_time("timestamp"))
    return materialize_skew_sample(
        parsed_df.select("account_id", *extra_keys, *BOOKING_ORDER)
    )


def fit_standard_rules(transactions: DataFrame, settings: RuleSettings) -> list[Rule]:
    """Build the standard rules, computing the high-amount threshold from the valid transactions."""
    amounts = get_valid_transactions(transactions, "amount")
    threshold = exact_quantile(amounts, "amount", settings.high_amount_quantile)
    return build_standard_rules(threshold, settings)


def with_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the given standard rules' flag columns, and `is_flagged` as the OR of all six flags."""
    flags_df = df.select("*", *[rule.flag for rule in rules])
    return flags_df.withColumn("is_flagged", any_of(map(F.col, FLAG_COLUMNS)))


def filter_flagged_rows(transactions: DataFrame, settings: RuleSettings) -> DataFrame:
    """Return raw rows that fire a standard rule, with flags; duplicates and invalid rows remain."""
    rules = fit_standard_rules(transactions, settings)
    return with_flags(transactions.filter(any_rule_fires(rules)), rules)


def scored_transactions(
    transactions: DataFrame,
    settings: RuleSettings,
    *columns: ColumnOrName,
    keep_id: bool = False
) -> DataFrame:
    """Return one row per valid transaction with `amount`, the given columns and the rule flags.

    Both the threshold and the result need deduplicated rows, so rule inputs are first reduced to
    the threshold-independent flags, then shuffled once and materialized.
    """
    static_flags = [
        rule.flag
        for rule in build_standard_rules(None, settings)
        if rule.name != "high_amount"
    ]
    valid_df = get_valid_transactions(transactions, "amount", *columns, *static_flags)
    valid_df = materialize(valid_df if keep_id else valid_df.drop("transaction_id"))
    rules = build_standard_rules(
        exact_quantile(valid_df, "amount", settings.high_amount_quantile), settings
    )
    return with_flags(valid_df, [rule for rule in rules if rule.name == "high_amount"])
