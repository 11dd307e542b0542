"""Archive closed date partitions of the live table and carry account balances forward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import is_money, outflow, to_the_cent
from tallywatch.functions.times import parse_time
from tallywatch.operators.records import deduplicate_by_id
from tallywatch.plans.transactions import deduplicate_transactions
from tallywatch.sources.inputs import Inputs, read_accounts, read_transactions
from tallywatch.sources.tables import Table, resolve_output_folder, write_table


def carried_balances(
    accounts: DataFrame, archived: DataFrame, live: DataFrame
) -> DataFrame:
    """Return each account's archived and live row counts and its carried-forward balance.

    The carried-forward balance is the account balance minus its deduplicated archived outflows.
    """
    outflows = deduplicate_transactions(
        archived.filter(is_money("amount")), "account_id", outflow().alias("spent")
    )
    totals = deduplicate_by_id(accounts, "account_id", "balance")
    for df, agg_expr in (
        (archived, F.count("*").alias("archived_rows")),
        (live, F.count("*").alias("live_rows")),
        (outflows, F.sum("spent").alias("spent")),
    ):
        totals = totals.join(
            df.groupBy("account_id").agg(agg_expr), "account_id", "left"
        )
    carried_balance = to_the_cent("balance") - F.coalesce("spent", F.lit(0))
    return totals.fillna(0, ["archived_rows", "live_rows"]).select(
        "account_id",
        "archived_rows",
        "live_rows",
        F.when(is_money("balance"), carried_balance)
        .cast("double")
        .alias("carried_balance"),
    )


@job
def archive_closed_months(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    closing_date: str = "2025-04-01",
) -> DataFrame:
    """Move partitions before `closing_date` from `live_transactions` to `archived_transactions`.

    The live table is initialized from the raw transactions; undated rows are never archived. Both
    tables are partitioned by date, so archiving moves files without rewriting rows. An interrupted
    run neither loses nor duplicates data, and the next run completes it. The accounts' new opening
    balances are written to `carried_balances`.
    """
    folder = resolve_output_folder(spark, output_dir)
    cutoff_date = str(date.fromisoformat(closing_date))
    live = Table(spark, f"{folder}/live_transactions", partition_by="event_date")
    archive = Table(spark, f"{folder}/archived_transactions", partition_by="event_date")
    if not live.exists:
        event_date = parse_time("timestamp").cast("date")
        raw_transactions = read_transactions(spark, inputs).withColumn(
            "event_date", event_date
        )
        live.replace(raw_transactions.hint("rebalance", "event_date"))
    live.move_partitions(
        [day for day in live.partition_values() if day < cutoff_date], archive
    )
    balances = carried_balances(
        read_accounts(spark, inputs), archive.read(), live.read()
    )
    return write_table(balances, folder, "carried_balances")
