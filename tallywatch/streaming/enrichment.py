"""Enrichment of streaming transactions with account data."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.numbers import normalize_zero
from tallywatch.functions.times import parse_time
from tallywatch.operators.records import union_by_name
from tallywatch.operators.skew import LookupTable, prefilter_lookup_table, skew_join
from tallywatch.plans.exchange.denormalize import (
    denormalize,
    distinct_owned_accounts,
    with_owners,
)
from tallywatch.schemas import (
    ACCOUNT,
    CUSTOMER,
    DENORMALIZED_SCHEMA,
    MESSAGE_POSITION,
    TRANSACTION,
    Entity,
)
from tallywatch.sources.inputs import Inputs, read_input
from tallywatch.sources.scratch import materialize, materialize_with_metrics
from tallywatch.sources.tables import (
    MicroBatch,
    DatePartitionedTable,
    resolve_output_folder,
)
from tallywatch.sources.topics import StreamSettings, Topics, decode, latest_records
from tallywatch.streaming.runner import StreamingQueryGroup
from tallywatch.streaming.timeliness import is_on_time


@job
def stream_denormalize(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Enrich incoming transactions with account and owner data and append to `denormalized_stream`.

    Accounts and customers are snapshotted at job start. Messages with no matching owner are
    written to `unmatched_transactions` for `retry_unmatched_transactions`.
    """
    account_lookup = LookupTable(distinct_owned_accounts(spark, inputs), "account_id")
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        matched_table = queries.batches("denormalized_stream")
        unmatched_table = queries.batches("unmatched_transactions")

        def enrich_batch(records: DataFrame, batch: MicroBatch | None) -> None:
            joined = materialize(account_lookup.join(records, "left"))
            matched = joined.withColumnRenamed("account_type", "account_type_txn")
            matched = matched.filter(F.isnotnull("customer_id"))
            matched_table.append(
                matched.select(*MESSAGE_POSITION, *DENORMALIZED_SCHEMA.names), batch
            )
            unmatched_table.append(
                joined.filter(F.isnull("customer_id")).select(*records.columns), batch
            )

        queries.each_batch(
            queries.records(TRANSACTION), "denormalized_stream", enrich_batch
        )
    return matched_table.read()


@job
def retry_unmatched_transactions(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Retry unmatched rows from `stream_denormalize` against the latest accounts and customers.

    Run this on that job's output folder while that job is stopped. It first catches up on all
    three topics; the latest message for an account or customer overrides its landed row. Matches
    are appended to `recovered_transactions` and never retried. The remaining rows are stored in
    the latest batch of `open_transactions` for the next run.
    """
    folder = resolve_output_folder(spark, output_dir)
    catch_up_settings = replace(stream, trigger_seconds=None)
    stream_denormalize(spark, inputs, folder, stream=catch_up_settings)
    with StreamingQueryGroup(spark, inputs, folder, catch_up_settings) as queries:
        for entity in (ACCOUNT, CUSTOMER):
            queries.land(queries.records(entity), f"arrived_{entity.plural}")

    def look_up_latest(entity: Entity, keys: DataFrame) -> DataFrame:
        versions = union_by_name(
            read_input(spark, inputs, entity.table),
            queries.landed(f"arrived_{entity.plural}"),
        )
        return materialize(
            latest_records(
                prefilter_lookup_table(keys, versions, entity.id_column), entity
            )
        )

    unmatched_table = queries.batches("unmatched_transactions")
    pending_table = queries.batches("open_transactions")
    recovered_table = queries.batches("recovered_transactions")
    retry_batch = pending_table.next_batch()
    last_retried_id = pending_table.note(retry_batch.number - 1).get(
        "tried_through", -1
    )
    new_batch_ids = [
        batch_id for batch_id in unmatched_table.numbers() if batch_id > last_retried_id
    ]
    pending = unmatched_table.read_batches(new_batch_ids)
    if retry_batch.number:
        pending = pending.unionByName(
            pending_table.read_batches([retry_batch.number - 1])
        )
    pending = pending.drop("batch_id")

    accounts = look_up_latest(ACCOUNT, pending)
    accounts_with_owners = with_owners(accounts, look_up_latest(CUSTOMER, accounts))
    recovered_table.append(
        denormalize(pending.drop("arrived_at"), accounts_with_owners), retry_batch
    )
    unmatched = pending.join(
        recovered_table.read_batches([retry_batch.number]),
        list(MESSAGE_POSITION),
        "anti",
    )
    pending_table.append(
        unmatched,
        retry_batch,
        tried_through=max(new_batch_ids, default=last_retried_id),
    )
    pending_table.retire(pending_table.numbers()[:-1])
    return recovered_table.read()


def account_events(
    messages: DataFrame, topics: Topics, tolerance: timedelta
) -> DataFrame:
    """Extract on-time account openings and transactions. Openings have a null `transaction_id`."""
    decoded = decode(
        messages,
        opening=(topics.accounts, ACCOUNT.fields("account_id", "created_at")),
        use=(topics.transactions, TRANSACTION.fields(*TRANSACTION.core_columns)),
    )
    events = decoded.filter(
        F.isnotnull("opening") | F.isnotnull("use.transaction_id")
    ).select(
        "arrived_at",
        "use.transaction_id",
        F.coalesce("opening.account_id", "use.account_id").alias("account_id"),
        parse_time(F.coalesce("opening.created_at", "use.timestamp")).alias(
            "event_time"
        ),
        normalize_zero("use.amount").alias("amount"),
    )
    valid_events = events.filter(
        F.isnotnull("account_id") & is_on_time("event_time", tolerance)
    )
    return valid_events.drop("arrived_at").withColumn(
        "event_date", F.col("event_time").cast("date")
    )


def join_openings_to_early_uses(
    openings: DataFrame, transactions: DataFrame, period: timedelta
) -> DataFrame:
    """Join each account opening to that account's transactions in the following `period`.

    Either input may contain both event types; each is filtered to the relevant one.
    """
    opening_times = openings.filter(F.isnull("transaction_id"))
    opening_times = materialize(
        opening_times.select("account_id", F.col("event_time").alias("opened_at"))
    )
    joined = skew_join(
        transactions.filter(F.isnotnull("transaction_id")), opening_times, "account_id"
    )
    is_within_period = F.col("event_time").between(
        F.col("opened_at"), F.col("opened_at") + period
    )
    return joined.filter(is_within_period).select(
        "transaction_id", "account_id", "opened_at", "event_time", "amount"
    )


@job
def stream_new_account_activity(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
    hours: float = 72,
    tolerance_days: float = 7,
) -> DataFrame:
    """Join account openings to transactions in their first `hours`, regardless of arrival order.

    Matches are appended to `new_account_activity`. Messages whose arrival and event times differ
    by more than `tolerance_days` are dropped. The rest are stored in `account_events` as join
    state, from which each batch reads only the date partitions within its join window.
    """
    period = timedelta(hours=hours)
    tolerance = timedelta(days=tolerance_days)
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        activity_table = queries.batches("new_account_activity")
        events_table = DatePartitionedTable(spark, queries.path("account_events"))

        def join_batch(events: DataFrame, batch: MicroBatch | None) -> None:
            new_events, metrics = materialize_with_metrics(
                events.distinct(), days=_days_within(period)
            )
            history = batch and events_table.read_before(batch, metrics["days"])
            if history is None:
                activity_table.append(
                    join_openings_to_early_uses(new_events, new_events, period), batch
                )
            else:
                history = prefilter_lookup_table(new_events, history, "account_id")
                new_events = materialize(new_events.subtract(history))
                new_txn_matches = join_openings_to_early_uses(
                    union_by_name(history, new_events), new_events, period
                )
                activity_table.append(
                    union_by_name(
                        new_txn_matches,
                        join_openings_to_early_uses(new_events, history, period),
                    ),
                    batch,
                )
            if batch:
                events_table.append(new_events, batch)

        events = account_events(
            queries.messages(ACCOUNT, TRANSACTION), stream.topics, tolerance
        )
        queries.each_batch(events, "new_account_activity", join_batch)
    return activity_table.read()


def _days_within(period: timedelta) -> Column:
    """Build an aggregate that collects the dates within `period` before or after any event."""
    start_date, end_date = (
        (F.col("event_time") + delta).cast("date") for delta in (-period, period)
    )
    date_ranges = F.collect_set(F.array(start_date, end_date))
    return F.flatten(
        F.transform(date_ranges, lambda bounds: F.sequence(bounds[0], bounds[1]))
    )
