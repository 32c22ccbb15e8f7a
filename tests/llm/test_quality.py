"""The junk text and insults in these documents are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, check_and_collect, normalize_rows, words
from tidemere.llm.logistic import fit_logistic, sigmoid
from tidemere.llm.quality import (
    CoTrainingConfig,
    drop_rejected,
    score_quality,
    train_quality_model,
)
from tidemere.llm.queries import read_table
from tidemere.runtime import create_small_df

SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
VOCABULARY = words(random.Random(12), 300)


def high_quality_text(rng, n_sentences=6):
    return " ".join(
        " ".join(rng.choices(VOCABULARY, k=9)).capitalize() + "."
        for _ in range(n_sentences)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return rows and labels that cycle through good, junk, toxic and content-farm documents.

    Content-farm documents can be identified as low quality only by their source.
    """
    rng = random.Random(13)
    rows, labels = [], []
    for doc_id in range(1600):
        kind = ("good", "good", "junk", "toxic", "farmed")[doc_id % 5]
        text = high_quality_text(rng)
        text = {
            "junk": text.replace(" ", "### "),
            "toxic": f"{text} You numpty, you dingbat.",
        }.get(kind, text)
        rows.append(
            (
                doc_id,
                text,
                "farm" if kind == "farmed" else rng.choice(["news", "wiki", None]),
                None,
            )
        )
        labels.append((doc_id, int(kind in ("good", "toxic")), int(kind == "toxic")))
    return rows, labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    rows, labels = corpus
    edge_case_labels = [
        (None, 0, 1),
        (99_999, 0, 1),
        (400, None, 0),
        (405, 0, 0),
        (405, 1, 0),
        labels[0],
    ]
    edge_case_rows = [
        rows[0],
        (None, rows[1][1], None, None),
        (1, None, None, None),
        (2, "", "news", "en"),
    ]
    labels_df = create_small_df(spark, labels[:400] + edge_case_labels, LABELS_SCHEMA)
    return train_quality_model(
        documents(spark, rows + edge_case_rows, SCHEMA), labels_df
    )


def test_co_training_pseudo_labels_both_views_and_keeps_clean_documents(
    spark, corpus, model
):
    rows, labels = corpus
    accepted_ids = {
        doc_id
        for (doc_id,) in check_and_collect(
            drop_rejected(documents(spark, rows[400:], SCHEMA), model), "doc_id"
        )
    }
    clean_ids = {
        doc_id for doc_id, quality, toxic in labels[400:] if quality and not toxic
    }
    assert len(accepted_ids ^ clean_ids) <= 0.01 * len(rows)
    assert min(model.by_label["quality"].n_pseudo_labels) > 0


def test_scores_edge_case_rows(spark, model):
    rng = random.Random(14)
    text = high_quality_text(rng)
    long_text = high_quality_text(rng, 12_000)
    rows = [
        (1, None, None, None),
        (2, "", "news", "en"),
        (3, "?!", "news", "en"),
        (None, text, None, None),
    ]
    rows += [(4, text, "wiki", None)] * 2 + [
        (5, f"{long_text} You numpty, you dingbat.", "wiki", None)
    ]
    docs = documents(spark, rows, SCHEMA)
    scored = check_and_collect(
        score_quality(docs, model), "doc_id", "keep", "quality_score", "toxic_score"
    )
    assert normalize_rows(row[:2] for row in scored) == normalize_rows(
        (row[0], row[1] == text) for row in rows
    )
    assert {row[2:] for row in scored if row[0] in (1, 2, 3)} == {(0.0, 0.0)}
    assert len({row for row in scored if row[0] == 4}) == 1


@pytest.mark.parametrize(
    "labels", [[], [(0, 1, None), (1, 1, None)]], ids=["no labels", "one class"]
)
def test_keeps_all_documents_with_words_when_trained_without_bad_examples(
    spark, corpus, labels
):
    docs = documents(spark, corpus[0][:20], SCHEMA)
    model = train_quality_model(
        docs,
        create_small_df(spark, labels, LABELS_SCHEMA),
        CoTrainingConfig(n_exchanges=1),
    )
    assert drop_rejected(docs, model).count() == 20


def test_handles_empty_table(spark, corpus):
    docs = documents(spark, [], SCHEMA)
    model = train_quality_model(
        docs,
        create_small_df(spark, corpus[1], LABELS_SCHEMA),
        CoTrainingConfig(n_exchanges=1),
    )
    assert check_and_collect(score_quality(docs, model), "keep") == []


def test_accuracy_and_calibration_on_holdout_set(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_holdout = F.xxhash64("doc_id", F.lit("test")) % 3 == 0
    scored_df = score_quality(
        docs, train_quality_model(docs, labels.where(~is_holdout))
    )
    holdout_pdf = (
        scored_df.join(labels.where(is_holdout), "doc_id").drop("text").toPandas()
    )
    for label, min_accuracy in (("quality", 0.99), ("toxic", 0.98)):
        assert (
            (holdout_pdf[f"{label}_score"] > 0.5) == holdout_pdf[label]
        ).mean() >= min_accuracy
        assert holdout_pdf[f"{label}_score"].mean() == pytest.approx(
            holdout_pdf[label].mean(), abs=0.015
        )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(15)
    features = rng.standard_normal((20_000, 3))
    fitted = fit_logistic(
        features,
        (rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)).astype(int),
    )
    assert [*fitted.weights, fitted.intercept] == pytest.approx(
        [2, -1, 0, 0.5], abs=0.08
    )
