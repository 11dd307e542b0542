"""Monthly account statements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.money import is_inflow, sum_money
from tallywatch.functions.numbers import is_number
from tallywatch.plans.transactions import (
    BOOKING_ORDER,
    deduplicate_transactions,
    filter_valid_rows,
)
from tallywatch.sources.inputs import Inputs, read_transactions


def build_monthly_statements(transactions: DataFrame) -> DataFrame:
    """Return one row per account and month, from the account's first month to the dataset's last.

    Rows are aggregated by month before applying window functions, so high-volume accounts do not
    cause skew. Inactive months are then gap-filled from the preceding active month.
    """
    valid_transactions = filter_valid_rows(transactions)
    month = F.trunc(F.col("event_time").cast("date"), "month")
    last_month = valid_transactions.select(F.max(month)).scalar()

    deduplicated = deduplicate_transactions(
        valid_transactions,
        "account_id",
        "event_time",
        "amount",
        "closing_balance",
        is_inflow().alias("is_in"),
    )
    balance_sort_key = F.when(is_number("closing_balance"), F.struct(*BOOKING_ORDER))
    monthly_totals = deduplicated.groupBy("account_id", month.alias("month")).agg(
        F.count("*").alias("transactions"),
        sum_money("amount", F.col("is_in")).cast("double").alias("money_in"),
        sum_money("amount", ~F.col("is_in")).cast("double").alias("money_out"),
        F.max_by("closing_balance", balance_sort_key).alias("last_reported"),
    )

    account_window = Window.partitionBy("account_id").orderBy("month")
    month_ranges = monthly_totals.withColumns(
        {
            "end_balance": F.last("last_reported", ignorenulls=True).over(
                account_window
            ),
            "next_active": F.lead("month").over(account_window),
        }
    ).withColumn("until", F.coalesce(F.add_months("next_active", -1), last_month))
    months = F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))
    is_active = F.col("month_start") == F.col("month")
    return month_ranges.withColumn("month_start", F.explode(months)).select(
        "account_id",
        "month_start",
        *[
            F.when(is_active, F.col(name)).otherwise(0).alias(name)
            for name in ("transactions", "money_in", "money_out")
        ],
        "end_balance",
    )


@job
def monthly_account_statements(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report monthly account inflows and outflows, forward-filling balances in inactive months."""
    return build_monthly_statements(read_transactions(spark, inputs))
