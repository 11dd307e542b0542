"""Point-in-time transaction features computed from account history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import to_the_cent
from tallywatch.functions.times import MICROSECOND, parse_time, seconds_between
from tallywatch.operators.records import deduplicate_by_id
from tallywatch.operators.skew import fits_broadcast
from tallywatch.operators.timeline import Max, Sum
from tallywatch.plans.transactions import (
    build_account_timeline,
    sample_bookings,
    select_bookings,
)
from tallywatch.sources.inputs import Inputs, read_accounts, read_transactions
from tallywatch.sources.tables import write_table


def build_history_features(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build features per valid transaction, using only strictly earlier rows to avoid leakage."""
    bookings = select_bookings(
        transactions, "merchant", "amount", to_the_cent("amount").alias("exact")
    )
    sample = sample_bookings(transactions, "merchant")
    timeline = build_account_timeline(transactions, shared=sample)
    one, cutoff_offset = F.lit(1), -MICROSECOND

    # Run a broadcast join in the scan stage so that no task holds the broadcast while sorting.
    # Larger tables are joined later, once the rows are partitioned by account.
    account_open_times = deduplicate_by_id(
        accounts, "account_id", parse_time("created_at").alias("opened_at")
    )
    can_broadcast = fits_broadcast(account_open_times)
    if can_broadcast:
        bookings = timeline.join(bookings, account_open_times, "left")

    # Compute the merchant feature first, so the shuffle by account only has to carry a flag.
    merchant_history = build_account_timeline(
        transactions, "merchant", shared=sample
    ).before(bookings, distinct=True, last_visit=Max("event_time", until=cutoff_offset))
    is_new_merchant = F.when(F.isnotnull("merchant"), F.isnull("last_visit"))
    with_merchant_flag = merchant_history.withColumn(
        "new_merchant", is_new_merchant
    ).drop("merchant", "last_visit")

    account_history = timeline.before(
        with_merchant_flag,
        distinct=True,
        past_count=Sum(one, until=cutoff_offset),
        count_before_24h=Sum(one, until=cutoff_offset - timedelta(hours=24)),
        past_amount=Sum("exact", until=cutoff_offset),
        amount_before_7d=Sum("exact", until=cutoff_offset - timedelta(days=7)),
        unrounded=Sum("amount", until=cutoff_offset),
        last_time=Max("event_time", until=cutoff_offset),
    )
    if not can_broadcast:
        account_history = timeline.join(account_history, account_open_times, "left")
    return account_history.select(
        "transaction_id",
        (F.col("past_count") - F.col("count_before_24h")).alias("count_24h"),
        (F.col("past_amount") - F.col("amount_before_7d"))
        .cast("double")
        .alias("amount_7d"),
        F.try_divide("unrounded", "past_count").alias("past_mean"),
        seconds_between("last_time", "event_time").alias("seconds_since_last"),
        "new_merchant",
        F.datediff("event_time", "opened_at").alias("account_age_days"),
    )


@job
def transaction_features(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write account history features for each transaction to the `transaction_features` table."""
    features = build_history_features(
        read_transactions(spark, inputs), read_accounts(spark, inputs)
    )
    return write_table(features, output_dir, "transaction_features")
