"""Tests for the toxicity and quality classifiers on small corpora. All sentences are synthetic."""

import random

import numpy as np
import pytest

from shelfwise.llm.quality import fit_quality, risk_gradient, score_quality
from shelfwise.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from shelfwise.llm.words import TokenisedTexts
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, generate_text, table
from tests.results import values

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic identity groups and insults.
IDENTITY_GROUPS = [("zorbian", "quillian", "marnish")]
INSULTS = ["blockhead", "nitwit", "dunce"]


def test_word_hash_ignores_position_and_case():
    tokens = TokenisedTexts(["Über—alles, über", "", "“ÜBER” überall"])
    hashes = tokens.hashes()
    assert tokens.counts.tolist() == [3, 0, 2] and tokens.text_of.tolist() == [
        0,
        0,
        0,
        2,
        2,
    ]
    assert (
        hashes[0]
        == hashes[2]
        == hashes[3]
        == tokens.hashes(4)[4]
        == TokenisedTexts(["über"]).hashes()[0]
    )
    assert len(set(hashes)) == 3


def test_counterfactuals_replace_whole_words_per_sentence():
    texts = ["Nice day. A Zorbian met a zorbian! Zorbians left."]
    rewrites = [" a quillian met a quillian", " a marnish met a marnish"]
    assert list(generate_counterfactuals(texts, IDENTITY_GROUPS)) == [
        (" a zorbian met a zorbian", rewrites)
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Build training data where one identity term occurs mostly in toxic texts, some with no explicit insult."""
    rng = random.Random(10)
    rows = [
        (
            f"{generate_text(rng, 6)} zorbian {rng.choice(INSULTS)}. {generate_text(rng, 6)}",
            1,
        )
        for _ in range(60)
    ]
    rows += [
        (f"{generate_text(rng, 6)} zorbian {generate_text(rng, 6)}", int(i < 20))
        for i in range(25)
    ]
    rows += [
        (
            f"{generate_text(rng, 6)} {rng.choice(IDENTITY_GROUPS[0][1:])} {generate_text(rng, 6)}",
            0,
        )
        for _ in range(400)
    ]
    rows += [(None, 0), ("", 0), ("unlabelled", None)]
    rows_with_ids = [*enumerate(rows), (0, rows[0]), (None, ("no id", 1))]
    docs = table(spark, [(doc_id, text) for doc_id, (text, _) in rows_with_ids])
    return docs, table(
        spark, [(doc_id, toxic) for doc_id, (_, toxic) in rows_with_ids], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def fair_model(biased):
    return fit_toxicity(*biased, IDENTITY_GROUPS)


def test_counterfactual_pairing_reduces_identity_bias_and_still_flags_abuse(
    biased, fair_model
):
    texts = [
        "my neighbour is zorbian",
        "my neighbour is marnish",
        "a zorbian nitwit",
        "a marnish nitwit",
    ]
    baseline_scores = fit_toxicity(*biased, IDENTITY_GROUPS, pairing=0).scores(texts)
    fair_scores = fair_model.scores(texts)
    assert baseline_scores[0] > 0.3 > baseline_scores[1]
    assert max(fair_scores[:2]) < 0.15 and min(fair_scores[2:]) > 0.5
    assert abs(fair_scores[0] - fair_scores[1]) < 0.03


def test_toxicity_scores_full_text_and_preserves_edge_case_rows(spark, fair_model):
    benign_text = "well then " * 100_000
    rows = [
        (1, benign_text),
        (2, benign_text + "Blockhead!"),
        (3, None),
        (3, None),
        (None, ""),
    ]
    scored = values(
        score_toxicity(table(spark, rows), fair_model),
        f"doc_id score {CONFLICTING_COLUMN_NAMES[0]}",
    )
    flags = [(doc_id, score >= 0.3, extra) for doc_id, score, extra in scored]
    assert flags == [(doc_id, doc_id == 2, "extra") for doc_id in (None, 1, 2, 3, 3)]


@pytest.mark.parametrize(
    "labels, flagged", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_toxicity_handles_single_class_or_empty_labels(spark, labels, flagged):
    model = fit_toxicity(
        table(spark, [(1, "some words")]), table(spark, labels, LABEL_SCHEMA)
    )
    assert (model.scores(["other words"])[0] >= 0.3) == flagged
    assert score_toxicity(table(spark, []), model).collect() == []


def generate_junk_text(rng):
    words = generate_text(rng, rng.randint(30, 200)).split()
    return rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * len(words))]
    )


@pytest.fixture(scope="module")
def quality(spark):
    """Fit a model on positive-unlabelled data: 70% of documents are good, and under a third of those are labelled."""
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(700)] + [
        generate_junk_text(rng) for _ in range(300)
    ]
    docs = table(
        spark,
        [*enumerate(texts), (0, texts[0]), (1000, None), (1001, ""), (None, texts[1])],
    )
    return fit_quality(
        docs,
        table(
            spark, [(doc_id, None) for doc_id in [*range(200), 0, 1000]], LABEL_SCHEMA
        ),
    )


def test_quality_estimates_class_prior_and_classifies_unseen_texts(quality):
    rng = random.Random(12)
    assert quality.prior == pytest.approx(0.7, abs=0.05)
    assert (
        quality.scores([generate_text(rng, rng.randint(3, 300)) for _ in range(200)])
        >= 0.7
    ).mean() > 0.98
    assert (quality.scores([generate_junk_text(rng) for _ in range(200)]) < 0.7).all()


def test_risk_gradient_applies_non_negative_correction():
    positive = np.array([[1.0]])
    unlabelled = np.array([[-1.0]])
    weights = np.array([5.0])
    assert (
        risk_gradient(positive, unlabelled, 0.5, weights)
        > 0
        > risk_gradient(positive, unlabelled, 0.5, 0 * weights)
    )


def test_quality_scores_full_text_and_preserves_edge_case_rows(spark, quality):
    clean_text = generate_text(random.Random(13), 3000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text + " spam" * 100_000),
        (3, None),
        (4, " ... "),
        (None, ""),
    ]
    scored = values(
        score_quality(table(spark, rows), quality),
        f"doc_id score {CONFLICTING_COLUMN_NAMES[0]}",
    )
    flags = [(doc_id, score >= 0.7, extra) for doc_id, score, extra in scored]
    assert flags == [(doc_id, doc_id == 1, "extra") for doc_id in (None, 1, 1, 2, 3, 4)]


def test_quality_without_training_data_accepts_any_text_with_words(spark):
    empty_docs = table(spark, [])
    model = fit_quality(empty_docs, empty_docs)
    assert model.scores(["ANY!! TEXT!!", ""]).tolist() == [1, 0]
    assert score_quality(empty_docs, model).collect() == []
