"""Test the subsequence kernel against its definition and the classifier on synthetic insults."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from snapmart.llm import subsequence_kernel as kernel
from snapmart.llm.toxicity import score_toxicity, train_toxicity_model
from tests.comparison import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_df, generate_text
from tests.rows import collect_multiset

INSULTS = ["snorfle", "gribbet", "dunkwit", "plonxer", "krötzig"]
WORDS = ["banana", "bandana", "ananas", "a", "naïve", "nave", "zzzzzzzzzz"]


def subsequences(word):
    padded, weights = f"^{word}$", Counter()
    for order in kernel.ORDERS:
        for indices in combinations(range(len(padded)), order):
            if (num_skips := indices[-1] - indices[0] + 1 - order) <= kernel.MAX_SKIPS:
                weights["".join(padded[i] for i in indices)] += kernel.DECAY**num_skips
    return {
        subseq: weight / math.hypot(*weights.values())
        for subseq, weight in weights.items()
    }


def generate_sentences(seed, num_docs, obfuscate=str):
    rng, rows = random.Random(seed), []
    for doc_id in range(num_docs):
        words = generate_text(rng, 1).split()
        if doc_id % 4 == 0:
            words.insert(rng.randrange(len(words)), obfuscate(rng.choice(INSULTS)))
        rows.append((doc_id, " ".join(words)))
    return rows


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32(), label=pa.string())


def get_flagged_ids(spark, model, rows):
    scores = collect_rows(score_toxicity(documents(spark, rows), model))
    return {doc_id for doc_id, score in scores if score >= 0.5}


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    edge_case_labels = [
        (0, 0),
        (None, 1),
        (1, None),
        (900, 1),
        (901, 0),
        (903, 0),
        (2**62, 0),
        (5000, 1),
    ]
    docs_df = documents(spark, [*generate_sentences(1, 600), *EDGE_CASE_ROWS])
    return train_toxicity_model(
        docs_df, make_labels_df(spark, labels + edge_case_labels), landmarks=128
    )


def test_kernel_counts_shared_subsequences():
    vectors = list(map(subsequences, WORDS))
    words = pa.array(WORDS)
    expected = [
        [sum(a[subseq] * b.get(subseq, 0) for subseq in a) for b in vectors]
        for a in vectors
    ]
    landmarks = kernel.Landmarks(words)
    assert np.allclose(landmarks.kernel(words), expected)
    assert np.allclose(
        landmarks.embed(words) @ landmarks.embed(words).T, expected, atol=1e-5
    )


def test_folded_weights_match_embedding_dot_product():
    landmarks = kernel.Landmarks(pa.array(WORDS[:4]))
    words = pa.array(WORDS)
    weights = np.array([1.0, -2.0, 0.5, 3.0])
    scores = kernel.kernel_sums(words, *landmarks.fold(weights))
    assert np.allclose(scores, landmarks.embed(words) @ weights, atol=1e-5)


@pytest.mark.parametrize(
    "disguise",
    [
        str,
        str.upper,
        ".".join,
        " ".join,
        lambda word: word[:3] + word[2:],
        lambda word: word[:4] + "h" + word[4:],
    ],
)
def test_classifies_unseen_sentences_despite_obfuscation(spark, model, disguise):
    assert get_flagged_ids(spark, model, generate_sentences(2, 200, disguise)) == set(
        range(0, 200, 4)
    )


def test_flags_toxic_passage_at_end_of_long_document(spark, model):
    clean_text = generate_text(random.Random(3), 10_000)
    assert get_flagged_ids(
        spark, model, [(1, clean_text), (2, f"{clean_text} {' '.join(INSULTS)}")]
    ) == {2}


def test_edge_case_rows_get_low_scores(spark, model):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    low_scores_df = score_toxicity(docs_df, model).filter("score BETWEEN 0 AND 0.2")
    assert collect_multiset(low_scores_df, "doc_id") == collect_multiset(
        docs_df, "doc_id"
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "snorfle"), (2, None)], [(1, "a b"), (2, "b a")]]
)
def test_degenerate_training_data_produces_valid_scores(spark, rows):
    model = train_toxicity_model(
        documents(spark, rows), make_labels_df(spark, [(1, 1), (2, 0)])
    )
    scores_df = score_toxicity(documents(spark, rows), model)
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == len(rows)
