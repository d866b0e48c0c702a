"""Test the byte-level language classifier's gradients and its accuracy on held-out texts."""

import random

import numpy as np
import pytest

from snapmart.llm.language_id import (
    WINDOW,
    ByteNetwork,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import collect_multiset

LANGUAGE_SYLLABLES = {
    "aa": "ba ke li mo nu pa re si",
    "bb": "ab ek il om un ap er is",
    "cc": "ба ке ли мо ну па ре си",
}


def generate_corpus(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(LANGUAGE_SYLLABLES), weights=(8, 1, 1), k=count)
    return [
        (
            doc_id,
            generate_text(rng, rng.randint(1, 9), syllables=LANGUAGE_SYLLABLES[lang]),
            lang,
        )
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [*EDGE_CASE_ROWS, (950, None, "aa"), (951, "123", "digits")]
    return train_language_model(
        documents(spark, [*generate_corpus(1, 400), *unusable_rows], "lang"), 120, 400
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = generate_corpus(2, 200)
    predictions = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    ).toPandas()
    assert model.languages == tuple(LANGUAGE_SYLLABLES)
    assert (
        predictions.lang_pred == [rows[doc_id][2] for doc_id in predictions.doc_id]
    ).mean() >= 0.98
    assert predictions.score.between(1 / 3, 1).all()


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(3)
    text = generate_text(rng, 2000, syllables=LANGUAGE_SYLLABLES["aa"])
    text += generate_text(rng, 6000, syllables=LANGUAGE_SYLLABLES["bb"])
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(0.75, abs=0.03),
    )


def test_returns_one_prediction_per_edge_case_row(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀"), (2, "ж")]
    predictions = identify_languages(documents(spark, rows), model)
    assert collect_multiset(predictions, "doc_id") == collect_multiset(
        documents(spark, rows), "doc_id"
    )
    undetermined = collect_multiset(
        predictions.where("lang_pred = 'und'"), "doc_id", "score"
    )
    assert set(undetermined) == {(doc_id, 0.0) for doc_id in (900, 901, 902, None, 1)}
    assert predictions.where("score BETWEEN 0 AND 1").count() == len(rows)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang")
    model = train_language_model(empty_df)
    assert collect_multiset(
        identify_languages(documents(spark, [(1, "words")]), model)
    ) == {(1, "und", 0.0): 1}
    assert identify_languages(empty_df, model).count() == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(w.astype(float) for w in ByteNetwork.untrained(3, rng).weights())
    )
    windows = rng.integers(97, 123, (4, WINDOW + 4), np.uint8)
    classes = np.array([0, 1, 2, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(4), classes]).mean()

    for weights, gradient in zip(
        network.weights(), network.gradients(windows, classes)
    ):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        weights += step
        loss_plus = compute_loss()
        weights -= 2 * step
        assert (loss_plus - compute_loss()) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )
        weights += step
