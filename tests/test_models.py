"""Tests for learned scores, weights, blocklists and rules, including holdout evaluation."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.plain_sql import expand_includes
from tallywatch.plans.models.blocking import select_greedy_blocklist
from tallywatch.plans.models.classifier import (
    fraud_classifier,
    train_model,
    with_scores,
)
from tallywatch.plans.models.rarity import unlabelled_anomaly_scores
from tallywatch.plans.models.rule_learning import (
    as_rules,
    learn_readable_rules,
    learn_rules,
)
from tallywatch.plans.models.traits import Scorecard
from tallywatch.plans.models.weights import rule_weights, weighted_alerts
from tallywatch.plans.transactions import get_valid_transactions
from tallywatch.rules import RULE_NAMES, flagged
from tallywatch.schemas import TRANSACTION
from tallywatch.session import session_settings
from tallywatch.sources.inputs import read_messages, read_transactions
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import Table, read_table
from tallywatch.sources.topics import Topics, parse_entity_records
from tallywatch.streaming.scoring import (
    stream_flag_transactions,
    stream_learned_rule_alerts,
    stream_model_scores,
)
from tests.building import make_input_df, transaction
from tests.comparing import (
    area_under_roc,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.interrupting import get_ordered_messages, run_batches_with_replay


@pytest.fixture(scope="module")
def transactions(spark, sample_dir):
    return read_transactions(spark, sample_dir)


@pytest.fixture(scope="module")
def labels(transactions):
    return get_valid_transactions(transactions, "is_fraud", "event_time").toPandas()


@pytest.fixture(scope="module")
def message_labels(spark, sample_dir):
    fields = ("transaction_id", "is_fraud")
    return parse_entity_records(
        read_messages(spark, sample_dir), TRANSACTION, Topics(), *fields
    ).toPandas()


def flip_labels(transactions, condition):
    """Return job inputs with labels flipped on matching rows and all fraud reasons overwritten."""
    label = F.when(condition, ~F.col("is_fraud")).otherwise(F.col("is_fraud"))
    flipped_df = transactions.withColumns(
        {"is_fraud": label, "fraud_reasons": F.lit("changed")}
    )
    return {"bank_transactions": flipped_df}


def test_classifier_ranks_holdout_fraud_high(spark, sample_dir, labels, tmp_path):
    scored_pdf = fraud_classifier(spark, sample_dir, tmp_path).toPandas().merge(labels)
    assert len(scored_pdf) == (labels.event_time >= "2025-05-01").sum()
    assert scored_pdf.score.between(0, 1).all()
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.is_fraud.mean(), rel=0.2)
    auc = area_under_roc(scored_pdf.score, scored_pdf.is_fraud)
    assert auc > 0.93
    metrics = read_table(spark, tmp_path / "fraud_model_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)


def test_classifier_scores_edge_cases_without_label_leakage(spark, awkward_dir):
    scores = dict(collect_sorted_rows(fraud_classifier(spark, awkward_dir)))
    assert all(0 <= score <= 1 for score in scores.values())
    inputs = flip_labels(
        read_transactions(spark, awkward_dir), F.col("timestamp") >= "2025-05"
    )
    assert dict(collect_sorted_rows(fraud_classifier(spark, inputs))) == pytest.approx(
        scores
    )


def test_model_trained_without_fraud_gives_low_scores(spark):
    df = make_input_df(
        spark, "bank_transactions", [transaction(f"t{n}") for n in range(98)] + [{}]
    )
    scored_df = with_scores(df, Scorecard(train_model(df)))
    assert [
        score for (score,) in collect_sorted_rows(scored_df, "score")
    ] == pytest.approx([0.01] * 99)


def test_rare_feature_values_are_not_dropped(spark):
    row_id = F.col("id")
    columns = {name: F.lit(value) for name, value in transaction("t").items()} | {
        "transaction_id": row_id.cast("string"),
        "account_id": F.least(row_id, F.lit(6)).cast("string"),
        "transaction_type": F.when(row_id < 1, "once")
        .when(row_id < 6, "rare")
        .otherwise("usual"),
        "is_fraud": row_id < 6,
    }
    df = materialize(spark.range(150_000).withColumns(columns).drop("id"))
    assert train_model(df).where("trait = 'own_account'").count() == 7
    scores_df = unlabelled_anomaly_scores(spark, {"bank_transactions": df})
    singleton, rare, common = dict(
        collect_sorted_rows(scores_df.where("transaction_id IN ('0', '1', '9')"))
    ).values()
    assert (singleton - rare, rare - common) == pytest.approx(
        (math.log(5), math.log(149_994 / 5))
    )


def test_scorecard_too_large_to_broadcast_gives_same_scores(spark, awkward_dir):
    df = read_transactions(spark, awkward_dir)
    model_df = materialize(train_model(df))
    expected = collect_sorted_rows(with_scores(df, Scorecard(model_df)))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scored_df = with_scores(df, Scorecard(model_df))
        assert "BroadcastExchange" not in get_physical_plan(scored_df)
        assert_same_rows(collect_sorted_rows(scored_df), expected)


def test_streaming_model_ranks_incoming_fraud_high(spark, sample_dir, message_labels):
    scored_pdf = stream_model_scores(spark, sample_dir).toPandas().merge(message_labels)
    assert len(scored_pdf) == message_labels.transaction_id.count()
    assert area_under_roc(scored_pdf.score, scored_pdf.is_fraud) > 0.93


def test_streaming_scores_use_same_model_across_restarts(spark, tmp_path):
    scores_df = run_batches_with_replay(
        spark, stream_model_scores, tmp_path, get_ordered_messages()
    )
    records_df = parse_entity_records(
        read_messages(spark, tmp_path), TRANSACTION, Topics()
    )
    model_table = Table(spark, tmp_path / "output" / "fraud_model")
    expected_df = with_scores(
        records_df.where(F.isnotnull("transaction_id")), Scorecard(model_table.read())
    )
    assert not (tmp_path / "output" / "_replaced").exists()
    assert_same_rows(
        collect_sorted_rows(scores_df),
        collect_sorted_rows(expected_df, *scores_df.columns),
    )


def test_anomaly_scores_detect_fraud_without_labels(
    spark, sample_dir, transactions, labels
):
    scores_df = unlabelled_anomaly_scores(spark, sample_dir)
    scored_pdf = scores_df.toPandas().merge(labels)
    assert (
        len(scored_pdf) == len(labels) and np.isfinite(scored_pdf.anomaly_score).all()
    )
    assert area_under_roc(scored_pdf.anomaly_score, scored_pdf.is_fraud) > 0.8
    flipped_label_scores_df = unlabelled_anomaly_scores(
        spark, flip_labels(transactions, F.lit(True))
    )
    assert_same_rows(
        collect_sorted_rows(flipped_label_scores_df), collect_sorted_rows(scores_df)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_rule_weights_converge_and_determine_alert_probabilities(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    sql = "SELECT transaction_id, list_prepend(true, flags), is_fraud FROM ${scored_transactions}"
    ids, features, targets = zip(*run_sql(expand_includes(sql), input_dir)[1])
    features, targets = np.array(features, float), np.array(targets, float)
    has_label = ~np.isnan(targets)

    stats_by_term = {
        term: stats for term, *stats in rule_weights(spark, input_dir).collect()
    }
    counts, weights = np.array(
        [stats_by_term[term] for term in ("intercept", *RULE_NAMES)]
    ).T
    probs = 1 / (1 + np.exp(-features @ weights))
    gradient = (probs - targets)[has_label] @ features[
        has_label
    ] / has_label.sum() + 0.001 * weights
    assert (counts == features[has_label].sum(axis=0)).all()
    assert np.abs(gradient).max() < 1e-8

    expected = {
        txn_id: prob for txn_id, prob, row in zip(ids, probs, features) if row[1:].any()
    }
    alerts_df = weighted_alerts(spark, input_dir)
    assert dict(
        collect_sorted_rows(alerts_df, "transaction_id", "fraud_chance")
    ) == pytest.approx(expected)


@pytest.mark.parametrize("shortlist", [1, 3, 40])
def test_blocklist_selection_is_greedy_for_any_shortlist_size(spark, shortlist):
    rng = Random(9)
    rows = [
        transaction(
            f"t{index}",
            merchant=rng.choice([None, *(f"m:{n}" for n in range(14))]),
            location=rng.choice([None, *(f"l{n}" for n in range(9))]),
            is_fraud=rng.random() < 0.48,
        )
        for index in range(400)
    ]
    blocklist = select_greedy_blocklist(
        make_input_df(spark, "bank_transactions", rows), 20, shortlist
    ).collect()

    for selected in [*blocklist, None]:
        losses = Counter()
        for row in rows:
            for field in filter(row.get, ("location", "merchant")):
                losses[field, row[field]] += -1 if row["is_fraud"] else 1
        loss, (field, entry) = min(
            (loss, candidate) for candidate, loss in losses.items()
        )
        if selected is None:
            assert loss >= 0
        else:
            assert (
                selected.list_name,
                selected.entry,
                selected.honest - selected.frauds,
            ) == (field, entry, loss)
        rows = [row for row in rows if row[field] != entry]


def test_learned_rules_outperform_standard_rules(
    spark, sample_dir, message_labels, tmp_path
):
    last_rule = (
        learn_readable_rules(spark, sample_dir, tmp_path)
        .orderBy("rule_no")
        .collect()[-1]
    )
    assert last_rule.rule_no <= 8 and last_rule.list_f1 > last_rule.standard_f1 + 0.1

    def compute_f1(alerts_df):
        alert_labels = alerts_df.toPandas().merge(message_labels).is_fraud.dropna()
        return (
            2 * alert_labels.sum() / (len(alert_labels) + message_labels.is_fraud.sum())
        )

    learned_f1 = compute_f1(stream_learned_rule_alerts(spark, sample_dir, tmp_path))
    assert learned_f1 > compute_f1(stream_flag_transactions(spark, sample_dir)) + 0.1


def test_learned_condition_is_valid_sql_with_special_characters(spark):
    merchant = "O'Hara \\ ${spark.master}"
    rows = [transaction(f"honest{n}") for n in range(80)]
    rows += [
        transaction(f"fraud{n}", merchant=merchant, is_fraud=True) for n in range(20)
    ]
    rows = make_input_df(spark, "bank_transactions", rows)
    alerts_df = flagged(rows, as_rules(learn_rules(rows)))
    assert (
        collect_sorted_rows(alerts_df, "is_fraud", "reason")
        == [(True, f"Merchant is {merchant}")] * 20
    )
