"""A streaming ledger that posts transactions in arrival order.

The state store is used only for deduplication. Keeping balances there would send all messages for
a hot account to a single task, so each micro-batch is instead processed as a batch job, starting
from a table of current balances.
"""

from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import is_money, ledger_balances, outflow
from tallywatch.functions.times import to_micros
from tallywatch.operators.records import first_per_key, last_per_key, union_by_name
from tallywatch.operators.skew import LookupTable, skew_join
from tallywatch.operators.timeline import Timeline, Sum
from tallywatch.plans.ledger.balances import get_starting_balances
from tallywatch.schemas import ARRIVAL_ORDER, TRANSACTION
from tallywatch.sources.inputs import Inputs, read_accounts
from tallywatch.sources.scratch import materialize, materialize_with_metrics
from tallywatch.sources.tables import MicroBatch, BatchTable, KeyedTable
from tallywatch.sources.topics import StreamSettings
from tallywatch.streaming.runner import StreamingQueryGroup

_BOOKING_KEY = ["account_id", "transaction_id"]
_DETAIL_COLUMNS = [*ARRIVAL_ORDER, "amount", "transaction_type"]
_ARRIVAL_COLUMNS = [*_BOOKING_KEY, *_DETAIL_COLUMNS]
_BALANCE_DECIMAL_TYPE = "decimal(30,2)"


def track_earliest_arrivals(records: DataFrame) -> DataFrame:
    """Emit each record that is the earliest arrival seen so far for its key. Use with update mode.

    `current_timestamp()` is constant within a micro-batch, so it identifies whether the earliest
    record was read in the current batch.
    """
    with_read_time = records.withColumn("read_at", F.current_timestamp())
    earliest_per_key = with_read_time.groupBy(*_BOOKING_KEY).agg(
        F.min(F.struct(*_DETAIL_COLUMNS, "read_at")).alias("earliest"),
        F.max("read_at").alias("last_read"),
    )
    updates = earliest_per_key.filter(F.col("earliest.read_at") == F.col("last_read"))
    return updates.select(
        *_BOOKING_KEY, *(f"earliest.{name}" for name in _DETAIL_COLUMNS)
    )


def book_arrivals(arrivals: DataFrame, starting_balances: DataFrame) -> DataFrame:
    """Build ledger entries from the earliest arrival of each transaction.

    `starting_balances` holds each account's entry count (`entries`) and `balance`.
    """
    timeline = Timeline.of(arrivals, ["account_id"], ARRIVAL_ORDER)
    deduplicated = first_per_key(arrivals, _BOOKING_KEY, ARRIVAL_ORDER)
    running_totals = timeline.before(
        deduplicated, earlier=Sum(F.lit(1)), spent=Sum(outflow())
    )
    opening_balance = (F.col("balance") - F.col("spent")).cast(_BALANCE_DECIMAL_TYPE)
    return timeline.join(running_totals, starting_balances).select(
        *_ARRIVAL_COLUMNS,
        (F.col("entries") + F.col("earlier") + 1).alias("entry_no"),
        opening_balance.alias("carried"),
        *ledger_balances(opening_balance),
    )


class RunningLedger:
    """Incrementally maintains the `ledger` and `ledger_balances` tables.

    The ledger is append-only; if an entry appears in several batches, the latest version applies.
    Each batch stores the arrival-time high-water mark as `latest` in its metadata, which bounds
    how far back a later batch has to look.
    """

    def __init__(self, spark: SparkSession, folder: str, accounts: DataFrame):
        self.entries = BatchTable(spark, f"{folder}/ledger")
        self.balances = KeyedTable(spark, f"{folder}/ledger_balances", ["account_id"])
        initial_balances = get_starting_balances(accounts).withColumn(
            "entries", F.lit(0)
        )
        self._first_starts = LookupTable(materialize(initial_balances), "account_id")

    def read(self, batch_ids: list[int] | None = None) -> DataFrame:
        """Return the latest version of each entry, optionally from only the given recent batches."""
        return last_per_key(
            self.entries.read_batches(batch_ids), _BOOKING_KEY, ["batch_id"]
        )

    def book(self, records: DataFrame, batch: MicroBatch | None) -> None:
        """Post a micro-batch from `track_earliest_arrivals` to the ledger.

        Balances are derived from the committed entries, so stopping between the writes is safe.
        """
        arrival_micros = to_micros("arrived_at")
        arrivals, time_range = materialize_with_metrics(
            records, since=F.min(arrival_micros), until=F.max(arrival_micros)
        )
        batch_id = batch.number if batch else 0
        if not self.entries.has_batch(batch):
            timestamps = (
                time_range["until"],
                self.entries.note(batch_id - 1).get("latest"),
            )
            high_water_mark = max(
                (ts for ts in timestamps if ts is not None), default=None
            )
            new_entries = book_arrivals(
                *self._work(arrivals, time_range["since"], batch_id)
            )
            self.entries.append(new_entries, batch, latest=high_water_mark)
        if batch:
            closing_balances = self.entries.read_batches([batch_id]).select(
                "account_id",
                F.col("entry_no").alias("entries"),
                (F.col("carried") - outflow())
                .cast(_BALANCE_DECIMAL_TYPE)
                .alias("balance"),
            )
            self.balances.upsert(
                last_per_key(closing_balances, ["account_id"], ["entries"]), batch
            )

    def overtaken_batches(self, since: int | None, batch_id: int) -> list[int]:
        """Return the IDs of earlier batches that may hold entries arriving at or after `since`."""

        def may_overlap(prior_batch_id: int) -> bool:
            high_water_mark = self.entries.note(prior_batch_id).get("latest")
            return None not in (high_water_mark, since) and high_water_mark >= since

        return list(takewhile(may_overlap, count(batch_id - 1, -1)))

    def _work(
        self, arrivals: DataFrame, since: int | None, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the transactions to post and the starting balances of their accounts.

        Partitions are consumed at different rates, so a batch can contain messages that arrived
        before entries already posted. Those entries are recomputed along with the batch.
        """
        candidate_balances = [
            self._first_starts.matching(arrivals).withColumn("is_fallback", F.lit(True))
        ]
        if self.balances.is_empty:
            return arrivals, candidate_balances[0]
        candidate_balances.append(self.balances.read(arrivals))
        if overlapping_batch_ids := self.overtaken_batches(since, batch_id):
            account_ids = materialize(arrivals.select("account_id").distinct())
            later_entries = self.read(overlapping_batch_ids).filter(
                to_micros("arrived_at") >= since
            )
            stale_entries = materialize(
                skew_join(later_entries, account_ids, "account_id", "semi")
            )
            opening_columns = (F.col("entry_no") - 1).alias("entries"), F.col(
                "carried"
            ).alias("balance")
            candidate_balances.append(
                stale_entries.select("account_id", *opening_columns)
            )
            arrivals = arrivals.unionByName(stale_entries.select(*_ARRIVAL_COLUMNS))
        starting_balances = first_per_key(
            union_by_name(*candidate_balances),
            ["account_id"],
            ["is_fallback", "entries"],
        )
        return arrivals, materialize(starting_balances)


@job
def stream_running_ledger(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain each landed account's running balance, posting every incoming transaction once."""
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        ledger = RunningLedger(spark, queries.folder, read_accounts(spark, inputs))
        records = queries.records(
            TRANSACTION, *_BOOKING_KEY, "amount", "transaction_type"
        )
        valid_records = records.dropna(subset=_BOOKING_KEY).filter(is_money("amount"))
        queries.each_batch(
            track_earliest_arrivals(valid_records), "ledger", ledger.book, "update"
        )
    return ledger.read().select(
        "account_id", "entry_no", "transaction_id", "ledger_opening", "ledger_closing"
    )
