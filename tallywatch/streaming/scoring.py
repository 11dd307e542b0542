"""Stateless scoring of streaming transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.catalog import job
from tallywatch.plans.detection.thresholds import threshold_snapshot
from tallywatch.plans.models.classifier import train_model, with_scores
from tallywatch.plans.models.rule_learning import as_rules, learn_rules
from tallywatch.plans.models.traits import Scorecard
from tallywatch.rules import RuleSettings, flagged, build_standard_rules
from tallywatch.schemas import MESSAGE_POSITION, TRANSACTION
from tallywatch.sources.inputs import Inputs, read_transactions
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import MicroBatch
from tallywatch.sources.topics import StreamSettings
from tallywatch.streaming.runner import StreamingQueryGroup

_ALERT_COLUMNS = (*MESSAGE_POSITION, "transaction_id", "account_id", "amount")


@job
def stream_flag_transactions(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
    rules: RuleSettings = RuleSettings(),
) -> DataFrame:
    """Apply the standard rules to incoming transactions and append matches to `stream_alerts`.

    The high-amount threshold comes from the `amount_threshold` snapshot. The first run computes it
    from the landed history; it then stays fixed until `high_amount_threshold` writes a new
    snapshot to the same folder.
    """
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        threshold_table = queries.table("amount_threshold")
        if not threshold_table.exists:
            history = read_transactions(spark, inputs)
            threshold_table.replace(
                threshold_snapshot(history, rules.high_amount_quantile)
            )
        threshold = threshold_table.read().first().threshold
        alerts = flagged(
            queries.records(TRANSACTION), build_standard_rules(threshold, rules)
        )
        threshold_column = F.lit(threshold).cast("double").alias("threshold")
        queries.land(
            alerts.select(*_ALERT_COLUMNS, threshold_column, "reason"), "stream_alerts"
        )
    return queries.landed("stream_alerts")


@job
def stream_model_scores(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score incoming transactions with the saved `fraud_model` and append to `stream_scores`.

    If the output folder has no model yet, one is trained on the landed history first.
    """
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        model_table = queries.table("fraud_model")
        if not model_table.exists:
            model_table.replace(train_model(read_transactions(spark, inputs)))
        scorecard = Scorecard(materialize(model_table.read()))
        scores_table = queries.batches("stream_scores")

        def score_batch(records: DataFrame, batch: MicroBatch | None) -> None:
            scored = with_scores(records, scorecard)
            scores_table.append(
                scored.select(*MESSAGE_POSITION, "transaction_id", "score"), batch
            )

        records = queries.records(TRANSACTION).filter(F.isnotnull("transaction_id"))
        queries.each_batch(records, "stream_scores", score_batch)
    return scores_table.read()


@job
def stream_learned_rule_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Apply the stored `learned_rules` to incoming transactions and append to `learned_alerts`.

    If the output folder has no rules yet, they are learned from the landed history first.
    """
    with StreamingQueryGroup(spark, inputs, output_dir, stream) as queries:
        rules_table = queries.table("learned_rules")
        if not rules_table.exists:
            rules_table.replace(learn_rules(read_transactions(spark, inputs)))
        alerts = flagged(queries.records(TRANSACTION), as_rules(rules_table.read()))
        queries.land(alerts.select(*_ALERT_COLUMNS, "reason"), "learned_alerts")
    return queries.landed("learned_alerts")
