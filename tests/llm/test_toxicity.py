"""The insults in this module are nonsense words, made up for the tests."""

import random

import numpy as np
import pytest

from flagfall.llm.toxicity import classifier, network, pooling
from flagfall.llm.toxicity.classifier import (
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from flagfall.llm.toxicity.inputs import STRIDE, WINDOW, Buckets, Windows, hash_terms
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import (
    assert_gradients_match,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["snarglewort", "blimflop", "grozzler"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def text_of(number):
    """Generate a text seeded by ``number``, inserting one insult at a random position for multiples of five."""
    rng = random.Random(number)
    words = generate_text(rng.randint(5, 150), number).split()
    if number % 5 == 0:
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*map(text_of, range(600)), None, "", (5, text_of(5)), (None, "a")]
        )
    )
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(602)),
        (0, 0),
        (1, None),
        (None, 1),
    ]
    return train_toxicity_model(docs, create_literal_df(spark, labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = Windows.over(
        [
            generate_text(word_count, word_count).encode()
            for word_count in (1, 7, WINDOW)
        ]
    )
    evidence = rng.random((network.EVIDENCE_SIZE, *windows.words.shape))
    batch = (
        Buckets.of(windows.spellings),
        windows.words,
        windows.present,
        evidence,
        np.array([1, 0, 1]),
    )
    weights = network.init_weights(3, rng)
    assert_gradients_match(
        weights, lambda perturbed: network.loss_and_gradients(perturbed, *batch)
    )


@pytest.mark.parametrize("length", [0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500])
def test_overlapping_windows_cover_every_word(length):
    windows = Windows.over(
        [b"before", " ".join(map(str, range(length))).encode(), b"after"]
    )
    doc_windows = [
        windows.text(window).split() for window in np.flatnonzero(windows.owners == 1)
    ]
    assert {int(word) for words in doc_windows for word in words} == set(range(length))
    assert all(
        prev[STRIDE:] == curr[: WINDOW - STRIDE]
        for prev, curr in zip(doc_windows, doc_windows[1:])
    )


def test_top_windows_are_selected_per_text_without_overlap():
    scores = np.array([1.0, 5, 4, 3, 9, 9, 2, 2])
    text_indices = np.array([0, 0, 0, 0, 0, 2, 2, 2])
    top_windows = pooling.select_top_windows(scores, text_indices, texts=3)
    assert [indices[indices >= 0].tolist() for indices in top_windows.T] == [
        [4, 1],
        [],
        [5, 7],
    ]


def test_pooling_learns_to_require_multiple_borderline_windows():
    single_borderline = [0.5, -6, -6, -np.inf]
    multiple_borderline = [0.5, 0.5, 0.5, -6]
    top_logits = np.array([single_borderline, multiple_borderline] * 50).T
    labels = np.array([0, 1] * 50)
    scores = pooling.predict_probabilities(
        pooling.fit_pooling(top_logits, labels), top_logits
    )
    assert ((scores >= 0.5) == labels).all()


def test_training_on_texts_without_words_yields_zero_scores(spark):
    docs = documents(spark, [None, "", "?!"])
    model = train_toxicity_model(
        docs, create_literal_df(spark, [(0, 1), (1, 1), (2, 0)], LABELS_SCHEMA)
    )
    assert collect_by_doc_id(score_toxicity(docs, model), "score") == {0: 0, 1: 0, 2: 0}


@pytest.mark.parametrize("at_once", [2**20, 100_000], ids=["broadcast", "stored"])
def test_retains_counts_for_every_term_in_toxic_text(spark, monkeypatch, at_once):
    monkeypatch.setattr(classifier, "TERMS_AT_ONCE", at_once, raising=False)
    rare_words = [f"w{i:05x}" for i in range(110_000)]
    docs = documents(spark, [" ".join(["ba", *rare_words]), "ba ce", "ba di"])
    model = train_toxicity_model(
        docs, create_literal_df(spark, [(0, 1), (1, 0), (2, 0)], LABELS_SCHEMA)
    )
    toxic_counts, clean_counts = model.counts.of(
        hash_terms([word.encode() for word in rare_words])
    )
    assert (toxic_counts == 1).all() and not clean_counts.any()
    assert model.counts.of(hash_terms([b"ba", b"zu"]))[:, 0].tolist() == [
        [1, 0],
        [2, 0],
    ]
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs, model).collect())


def test_classifies_held_out_documents_accurately(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(
            documents(spark, [(n, text_of(n)) for n in range(1000, 1500)]), model
        ),
        "score",
    )
    assert (
        sum((score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores.items())
        >= 495
    )


def test_detects_single_insult_at_either_end_of_long_text(spark, model):
    long_text = generate_text(50_000, 1)
    texts = [
        long_text,
        f"{long_text} BLIMFLOP!",
        f"grozzler {long_text}",
        None,
        "",
        "?!",
        (0, long_text),
        (None, "ba"),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert [score >= 0.5 for score in scores] == [False, True, True, *[False] * 5]
    assert scores[3:6] == [0, 0, 0] and scores[0] == pytest.approx(scores[6], rel=1e-4)
    assert (
        drop_toxic(docs, model).collect()
        == docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2)").collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0)]], ids=["no labels", "none toxic"]
)
def test_training_without_toxic_examples_yields_zero_scores(spark, labels):
    docs = documents(spark, ["ba ce", "grozzler"])
    model = train_toxicity_model(docs, create_literal_df(spark, labels, LABELS_SCHEMA))
    assert collect_by_doc_id(score_toxicity(docs, model), "score") == {0: 0, 1: 0}
    assert score_toxicity(docs.limit(0), model).count() == 0
