"""Tests for the toxicity and quality classifiers on held-out texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywatch.llm.quality_classifier import QualityModel, embed
from tallywatch.llm.toxicity import ToxicityModel
from tests.building import make_df
from tests.llm.texts import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    replace_random_words,
)

# Covers a null ID, a null label, an unmatched ID, an out-of-range label and conflicting labels.
EDGE_CASE_LABELS = [(None, 1), (-1, None), (-99, 1), (-2, 7), (-3, 0), (-3, 1)]


def fit_classifier(spark, model_cls, texts, labels, **fit_params):
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        *enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS)),
        (None, "a"),
    ]
    labels_df = make_df(
        spark, "doc_id long, label int", [*enumerate(labels), *EDGE_CASE_LABELS]
    )
    return model_cls.fit(documents(spark, rows), labels_df, **fit_params)


def score_texts(spark, model, texts):
    scored = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return np.array([score for _, score in sorted(scored.collect())])


def make_low_quality_text(rng, variant):
    """Generate a text with one of four deliberate quality defects."""
    words = random_text(rng, rng.randint(30, 200)).split()
    degraded_texts = [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(words).upper(),
        "\n".join([" ".join(words[:9])] * 12),
    ]
    return degraded_texts[variant % 4]


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(8)
    labels = [int(n % 6 == 0) for n in range(900)]
    texts = [
        replace_random_words(rng, text, rng.choices(INSULTS, k=2 * label))
        for text, label in zip(
            [random_text(rng, rng.randint(5, 400)) for _ in labels], labels
        )
    ]
    mislabelled_text = " ".join(INSULTS)
    return fit_classifier(
        spark, ToxicityModel, [*texts, mislabelled_text], [*labels, 0]
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = Random(9)
    labels = [int(n % 5 > 0) for n in range(600)]
    texts = [
        random_text(rng, 20 + n % 300) if label else make_low_quality_text(rng, n)
        for n, label in enumerate(labels)
    ]
    return fit_classifier(spark, QualityModel, texts, labels, max_examples=500)


def test_detects_sparse_insults_at_any_position(spark, toxicity):
    rng = Random(10)
    clean = [random_text(rng, length) for length in [*range(3, 400, 4), 50_000]]
    toxic = [
        replace_random_words(rng, text, rng.choices(INSULTS, k=2)) for text in clean
    ]
    assert (
        score_texts(spark, toxicity, [*toxic, f"{clean[-1]} ZORP!! «Snarfle»,"]).min()
        >= 0.7
    )
    assert 0 <= score_texts(spark, toxicity, [*clean, *EDGE_CASE_TEXTS]).max() < 0.3


def test_only_window_containing_insult_compresses_better(toxicity):
    words = random_text(Random(11), 64).split()
    words[40] = INSULTS[0]
    savings, counts = toxicity.dictionaries.window_savings(
        pa.array([None, " ".join(words)])
    )
    assert list(counts) == [0, 4] and list(savings >= 3) == [False, False, True, False]


def test_detects_insult_that_only_cooccurs_with_stronger_ones_in_training(spark):
    rng = Random(15)
    labels = [int(n % 6 == 0) for n in range(600)]
    strong_insults = INSULTS[:2]
    weak_insult = INSULTS[2]
    texts = [
        replace_random_words(
            rng,
            random_text(rng, 80),
            strong_insults * label + [weak_insult] * (n % 24 == 0),
        )
        for n, label in enumerate(labels)
    ]
    model = fit_classifier(spark, ToxicityModel, texts, labels)
    clean = [random_text(rng, 80) for _ in range(20)]
    assert (
        score_texts(
            spark, model, [f"{weak_insult} {text} {weak_insult}" for text in clean]
        ).min()
        >= 0.7
    )
    assert score_texts(spark, model, clean).max() < 0.3


def test_toxic_dictionary_includes_every_significant_word(spark):
    # The insults are synthetic. Their total encoded size is several times `dictionary_bytes`.
    rng = Random(16)
    insults = [f"zorp{n}" for n in range(30_000)]
    toxic = [
        " ".join([random_text(rng, 9), *insults[n % 20 :: 20]]) for n in range(100)
    ]
    clean = [random_text(rng, 80) for _ in range(500)]
    model = fit_classifier(
        spark, ToxicityModel, toxic + clean, [1] * len(toxic) + [0] * len(clean)
    )
    savings, _ = model.dictionaries.window_savings(pa.array(insults))
    assert savings.min() > 0


def test_separates_all_low_quality_variants_from_prose(spark, quality):
    rng = Random(12)
    assert len(quality.labels) <= 500
    assert (
        score_texts(
            spark, quality, [random_text(rng, 20 + 9 * n) for n in range(60)]
        ).min()
        >= 0.7
    )
    assert (
        score_texts(
            spark, quality, [make_low_quality_text(rng, n) for n in range(60)]
        ).max()
        < 0.3
    )


def test_blockwise_knn_matches_brute_force(spark, quality):
    rng = Random(13)
    texts = [
        f"{random_text(rng, rng.randrange(300))} {make_low_quality_text(rng, n)}"
        for n in range(300)
    ]
    texts += EDGE_CASE_TEXTS[3:]
    expected = []
    for vector in embed(pa.array(texts), quality.projection):
        pairs = sorted(zip(quality.vectors @ vector, quality.labels), reverse=True)
        neighbours = [
            pair for pair in pairs if pair[0] > pairs[quality.neighbours - 1][0] - 1e-9
        ]
        expected.append(
            sum(sim * label for sim, label in neighbours)
            / sum(sim for sim, _ in neighbours)
        )
    assert any(0.1 < score < 0.9 for score in expected)
    empty_text_scores = [quality.labels.mean()] * 3
    assert score_texts(spark, quality, texts + EDGE_CASE_TEXTS[:3]) == pytest.approx(
        expected + empty_text_scores, abs=1e-6
    )


@pytest.mark.parametrize("kind", [ToxicityModel, QualityModel])
def test_scores_are_defined_when_training_data_lacks_a_class(spark, kind):
    assert set(
        score_texts(spark, fit_classifier(spark, kind, ["a b"], []), EDGE_CASE_TEXTS)
    ) == {0.5}
    positive_only_model = fit_classifier(spark, kind, ["a b", "c", None], [1, 1, 1])
    assert score_texts(spark, positive_only_model, EDGE_CASE_TEXTS).min() > 0.5
