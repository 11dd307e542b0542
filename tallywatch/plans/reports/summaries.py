"""Alert aggregations by customer, merchant and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions import alias_columns
from tallywatch.functions.money import sum_money
from tallywatch.functions.text import match_name
from tallywatch.operators.records import distinct_ids, deduplicate_by_id
from tallywatch.plans.transactions import event_date, scored_transactions
from tallywatch.rules import RuleSettings
from tallywatch.sources.inputs import (
    Inputs,
    read_accounts,
    read_customers,
    read_transactions,
)

# Aggregation grain of a rollup row, indexed by grouping id.
_GRAINS = ["day_type", "day", "type", "total"]


def summarize_customer_risk(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Aggregate activity and alerts for every customer. Join keys are unique on both sides."""
    scored_df = scored_transactions(transactions, settings, "account_id", "event_time")
    account_stats = scored_df.groupBy("account_id").agg(
        *_alert_counts(),
        F.max(F.when(F.col("is_flagged"), F.col("event_time"))).alias(
            "last_flagged_at"
        ),
    )
    customer_stats = (
        deduplicate_by_id(accounts, "account_id", "customer_id")
        .join(account_stats, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("transactions").alias("transactions"),
            F.sum("flagged").alias("flagged"),
            F.sum("flagged_amount").cast("double").alias("flagged_amount"),
            F.max("last_flagged_at").alias("last_flagged_at"),
        )
    )
    customer_ids = distinct_ids(customers, "customer_id")
    return customer_ids.join(customer_stats, "customer_id", "left").fillna(0)


@job
def customer_risk_summary(
    spark: SparkSession, inputs: Inputs, *, rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Summarize activity and alerts per customer across all their accounts."""
    return summarize_customer_risk(
        read_transactions(spark, inputs),
        read_accounts(spark, inputs),
        read_customers(spark, inputs),
        rules,
    )


def get_riskiest_merchants(
    transactions: DataFrame,
    top: int,
    smoothing: float,
    settings: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Return the `top` merchants by smoothed alert rate.

    `smoothing` is a pseudocount of unflagged transactions added to every merchant, so that a
    single alert does not put a low-volume merchant at the top of the ranking.
    """
    merchant_name = match_name("merchant").alias("merchant_name")
    scored_df = scored_transactions(transactions, settings, merchant_name, "account_id")
    merchant_transactions = scored_df.filter(F.isnotnull("merchant_name")).select(
        "merchant_name", _flagged_account()
    )
    merchant_stats = merchant_transactions.groupBy("merchant_name").agg(
        F.count("*").alias("transactions"),
        F.count("flagged_account").alias("flagged"),
        F.count_distinct("flagged_account").alias("flagged_accounts"),
    )
    sort_order = [F.desc("risk"), F.asc("merchant_name")]
    risk = F.col("flagged") / (F.col("transactions") + smoothing)
    top_merchants = (
        merchant_stats.withColumn("risk", risk).orderBy(*sort_order).limit(top)
    )
    return top_merchants.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank_no"), "*"
    )


@job
def merchant_risk_ranking(
    spark: SparkSession,
    inputs: Inputs,
    *,
    top: int = 100,
    smoothing: float = 20,
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Rank merchants by alert rate, with smoothing for low transaction counts."""
    return get_riskiest_merchants(
        read_transactions(spark, inputs), top, smoothing, rules
    )


def summarize_alerts_by_day_and_type(
    transactions: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Aggregate alerts by day and account type, with subtotals and a grand total.

    Rows are pre-aggregated per flagged account, so the cube expands aggregates, not raw rows.
    """
    dimensions = ["event_date", "account_type"]
    scored_df = scored_transactions(
        transactions, settings, event_date(), "account_type", "account_id"
    )
    measures = {
        "transactions": F.sum("transactions"),
        "flagged": F.sum("flagged"),
        "flagged_accounts": F.count_distinct("flagged_account"),
        "flagged_amount": F.sum("flagged_amount").cast("double"),
    }
    grain = F.get(F.lit(_GRAINS), F.grouping_id().cast("int"))
    return (
        scored_df.groupBy(*dimensions, _flagged_account())
        .agg(*_alert_counts())
        .cube(*dimensions)
        .agg(grain.alias("grain"), *alias_columns(measures))
        .select("grain", *dimensions, *measures)
    )


@job
def daily_alert_rollup(
    spark: SparkSession, inputs: Inputs, *, rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Report alerts by day and account type, with subtotals for each and a grand total."""
    return summarize_alerts_by_day_and_type(read_transactions(spark, inputs), rules)


def _flagged_account() -> Column:
    return F.when(F.col("is_flagged"), F.col("account_id")).alias("flagged_account")


def _alert_counts() -> list[Column]:
    return [
        F.count("*").alias("transactions"),
        F.count_if("is_flagged").alias("flagged"),
        sum_money("amount", F.col("is_flagged")).alias("flagged_amount"),
    ]
