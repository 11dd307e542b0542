"""Build labelled test sets by injecting synthetic anomalies into real transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.functions.draws import DEFAULT_SEED, Draws
from tallywatch.functions.money import is_money, to_the_cent
from tallywatch.operators.quantiles import exact_quantile
from tallywatch.operators.records import with_columns_evaluated_once, distinct_ids
from tallywatch.operators.sampling import build_exact_sample_filter
from tallywatch.plans.ledger.balances import compute_ledger_balances
from tallywatch.plans.transactions import deduplicate_transactions
from tallywatch.rules import (
    BLACKLISTED_MERCHANTS,
    HIGH_RISK_COUNTRIES,
    RuleSettings,
    any_rule_fires,
    build_standard_rules,
)
from tallywatch.schemas import TRANSACTION
from tallywatch.sources.inputs import Inputs, read_accounts, read_transactions
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import write_table

# Standard transaction types and the label for each anomaly type.
TRANSACTION_TYPES = ("purchase", "transfer", "withdrawal", "deposit", "payment")
ANOMALY_KINDS = (
    "simulated_high_amount",
    "simulated_high_risk_country",
    "simulated_account_draining",
    "simulated_unusual_type",
    "simulated_blacklisted_merchant",
)

# Lower bound and range width for injected high amounts and for the fraction of balance drained.
HIGH_AMOUNT_FROM = 50_000
HIGH_AMOUNT_RANGE = 50_000
DRAINED_SHARE_FROM, DRAINED_SHARE_RANGE = 0.9, 0.1


@dataclass(frozen=True)
class InjectionConfig:
    """Sampling seed and the exact fraction of transactions to turn into anomalies."""

    seed: int = DEFAULT_SEED
    share: float = 0.05


def sample_candidates(
    transactions: DataFrame, injection: InjectionConfig = InjectionConfig()
) -> DataFrame:
    """Sample the configured fraction of transactions, with each row's sampling hash in `draw`.

    The sample size is rounded down.
    """
    with_id = transactions.filter(F.isnotnull("transaction_id"))
    sample_hash = Draws(injection.seed).digest("pick")
    sampled = with_id.filter(
        build_exact_sample_filter(
            with_id, "transaction_id", sample_hash, injection.share
        )
    )
    return deduplicate_transactions(
        sampled, sample_hash.alias("draw"), "account_id", "amount"
    )


@job
def sample_anomaly_candidates(
    spark: SparkSession,
    inputs: Inputs,
    *,
    injection: InjectionConfig = InjectionConfig(),
) -> DataFrame:
    """Deterministically sample an exact fraction of the transactions, without replacement."""
    return sample_candidates(read_transactions(spark, inputs), injection)


def generate_baseline_attributes(
    transactions: DataFrame, seed: int, foreign_rate: float, high_risk_rate: float
) -> DataFrame:
    """Generate a random type and country flags for each transaction.

    `high_risk_rate` is conditional on the transaction being foreign.
    """
    rng = Draws(seed)
    is_foreign = rng.chance("foreign", foreign_rate)
    return distinct_ids(transactions, "transaction_id").withColumns(
        {
            "transaction_type": rng.choice("type", TRANSACTION_TYPES),
            "is_foreign": is_foreign,
            "is_high_risk_country": is_foreign & rng.chance("risk", high_risk_rate),
        }
    )


@job
def draw_weighted_attributes(
    spark: SparkSession,
    inputs: Inputs,
    *,
    seed: int = DEFAULT_SEED,
    foreign_rate: float = 0.1,
    high_risk_rate: float = 0.05,
) -> DataFrame:
    """Assign reproducible random types and flags to transactions as a neutral test baseline."""
    return generate_baseline_attributes(
        read_transactions(spark, inputs), seed, foreign_rate, high_risk_rate
    )


def with_anomalies(
    transactions: DataFrame, injection: InjectionConfig = InjectionConfig()
) -> DataFrame:
    """Return non-fraud transactions with the configured fraction turned into labelled anomalies.

    Each change depends only on its own row, so duplicates stay identical and the reported balances
    do not reflect injected amounts. Use `compute_ledger_balances` to recompute the balances.
    """
    non_fraud = transactions.filter(F.isnotnull("transaction_id") & ~F.col("is_fraud"))
    rng = Draws(injection.seed)
    is_sampled = build_exact_sample_filter(
        non_fraud, "transaction_id", rng.digest("pick"), injection.share
    )
    df = with_columns_evaluated_once(
        non_fraud, kind=F.when(is_sampled, rng.choice("kind", ANOMALY_KINDS))
    )

    is_high_amount, is_high_risk, is_draining, is_unusual_type, is_blacklisted = (
        F.col("kind") == kind for kind in ANOMALY_KINDS
    )
    magnitude = rng.uniform("val")
    high_amount = HIGH_AMOUNT_FROM + HIGH_AMOUNT_RANGE * magnitude
    drained_fraction = DRAINED_SHARE_FROM + DRAINED_SHARE_RANGE * magnitude
    drained_amount = F.when(
        is_money("opening_balance"), F.col("opening_balance") * drained_fraction
    )
    injected_amount = to_the_cent(
        F.when(is_high_amount, high_amount).otherwise(drained_amount)
    )
    overrides = {
        "amount": F.when(is_high_amount | is_draining, injected_amount.cast("double")),
        "transaction_type": F.when(is_draining, "withdrawal")
        .when(is_unusual_type & (F.col("account_type") == "credit"), "ATM Withdrawal")
        .when(is_unusual_type, "Unusual Transaction"),
        "merchant": F.when(is_blacklisted, rng.choice("val", BLACKLISTED_MERCHANTS)),
        "location": F.when(is_high_risk, rng.choice("val", HIGH_RISK_COUNTRIES)),
        "is_foreign": F.when(is_high_risk, True),
        "is_high_risk_country": F.when(is_high_risk, True),
    }
    labels = {
        "is_fraud": F.isnotnull("kind"),
        "fraud_reasons": F.coalesce("kind", F.lit("")),
    }
    updated_columns = {
        name: override.otherwise(F.col(name)) for name, override in overrides.items()
    }
    return df.withColumns(updated_columns | labels).select(*TRANSACTION.schema.names)


@job
def inject_anomalies(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    injection: InjectionConfig = InjectionConfig(),
) -> DataFrame:
    """Build the labelled test set `injected_transactions` with five types of injected anomaly.

    Reports the row and anomaly counts.
    """
    injected = deduplicate_transactions(
        with_anomalies(read_transactions(spark, inputs), injection)
    )
    return write_table(
        injected, output_dir, "injected_transactions", anomalies=F.count_if("is_fraud")
    )


def compute_recall_by_anomaly(
    injected: DataFrame, accounts: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Compute recall per anomaly type after recomputing balances from the injected amounts.

    Each rule is evaluated as soon as its inputs are available, so a single flag is shuffled and
    materialized instead of the rules' input columns.
    """
    rules = {rule.name: rule for rule in build_standard_rules(None, settings)}
    row_level_rules = [
        rule
        for name, rule in rules.items()
        if name not in ("low_balance", "high_amount")
    ]
    scored = injected.withColumn("is_flagged", any_rule_fires(row_level_rules))
    ledger = materialize(
        compute_ledger_balances(scored, accounts, "fraud_reasons", "is_flagged")
        .withColumnRenamed("ledger_closing", "closing_balance")
        .withColumn("is_flagged", F.col("is_flagged") | rules["low_balance"].condition)
        .select("fraud_reasons", "amount", "is_flagged")
    )
    threshold = exact_quantile(ledger, "amount", settings.high_amount_quantile)
    amount_rules = [
        rule
        for rule in build_standard_rules(threshold, settings)
        if rule.name == "high_amount"
    ]
    counts = ledger.groupBy("fraud_reasons").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("is_flagged") | any_rule_fires(amount_rules)).alias("flagged"),
    )
    return counts.withColumn("flagged_share", F.col("flagged") / F.col("transactions"))


@job
def injected_rule_recall(
    spark: SparkSession,
    inputs: Inputs,
    *,
    injection: InjectionConfig = InjectionConfig(),
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Inject anomalies, recompute balances and measure rule recall for each anomaly type."""
    injected = with_anomalies(read_transactions(spark, inputs), injection)
    return compute_recall_by_anomaly(injected, read_accounts(spark, inputs), rules)
