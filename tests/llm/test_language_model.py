import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flagfall.llm.perplexity import kneser_ney, tallies
from flagfall.llm.perplexity.hash_arrays import HashArrays, HashTableReader
from flagfall.llm.perplexity.kneser_ney import score_documents, train_language_model
from flagfall.llm.perplexity.tallies import Sharding, Tally, hash_ngrams
from tests.llm.corpora import collect_by_doc_id, documents, with_conflicting_columns


def extract_ngrams(text, order):
    tokens = [None] * (order - 1) + (text or "").encode().lower().split() + [b""]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts, self.discounts[n] = Counter(counts.values()), [
                0,
                0.5,
                1,
                1.5,
            ]
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        lower_order_prob = self.probability(ngram[1:])
        count, discount_mass = followers.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in followers.values()
        )
        return (
            (count - discounts[min(count, 3)] + discount_mass * lower_order_prob)
            / sum(followers.values())
            if followers
            else lower_order_prob
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram))
            for ngram in extract_ngrams(text, self.order)
        )


def chained_text(seed):
    """Generate text from a first-order Markov chain so that higher-order n-grams are informative."""
    rng, words = random.Random(seed), [0]
    for _ in range(rng.randint(0, 60)):
        words.append(
            (3 * words[-1] + 1) % 50
            if rng.random() < 0.4
            else int(rng.paretovariate(0.45))
        )
    return " ".join(f"W{word}" for word in words)


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 1024), (2, 1024), (3, 1024), (4, 3)]
)
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 700)
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_WORD_SHARD", 5000)
    monkeypatch.setattr(tallies, "MAX_FAN_OUT", fan_out)
    train_texts = [
        *map(chained_text, range(150)),
        None,
        "",
        "É\té  x",
        "hot pair " * 400,
    ]
    eval_texts = [
        *train_texts[140:],
        *map(chained_text, range(200, 220)),
        "never seen before",
    ]
    model = train_language_model(documents(spark, train_texts), order)
    reference = ReferenceKneserNeyModel(train_texts, order)
    scores = collect_by_doc_id(
        score_documents(documents(spark, eval_texts), model), "score"
    )
    assert scores == pytest.approx(
        dict(enumerate(map(reference.score, eval_texts))), rel=1e-9
    )
    assert (
        model.orders[-1].discounts.tolist()
        == pytest.approx(reference.discounts[order])
        != [0, 0.5, 1, 1.5]
    )

    context = extract_ngrams(train_texts[0], order)[2][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.followers[()], "unknown"]
    ) == pytest.approx(1)


def test_training_and_scoring_handle_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 20_000)
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", "a B", (2, "a B"), (None, "b c"), "a " * 400_000])
    )
    rows = score_documents(
        docs_df, train_language_model(docs_df.filter("doc_id IS NOT NULL"))
    ).collect()
    expected_counts = [
        (0, 1, 1),
        (1, 1, 1),
        (2, 3, 3),
        (2, 3, 3),
        (None, 3, 2),
        (5, 400_001, 400_001),
    ]
    assert [(row.doc_id, row.n_tokens, row.n_known) for row in rows] == expected_counts
    assert rows[0].unigram_score == pytest.approx(math.log10(5.1 / (400_009 + 0.4)))
    assert rows[0].score == rows[1].score < 0 and rows[5].perplexity == pytest.approx(
        1, abs=1e-3
    )

    untrained_model = train_language_model(docs_df.limit(0))
    assert {
        (row.n_known, row.score)
        for row in score_documents(docs_df, untrained_model).collect()
    } == {(0, 0)}
    assert score_documents(docs_df.limit(0), untrained_model).count() == 0


@pytest.mark.parametrize(
    "is_mounted", [True, False], ids=["mapped in place", "sent to the executors"]
)
def test_weights_round_trip_through_packets_and_memory_mapped_arrays(
    spark, monkeypatch, is_mounted
):
    monkeypatch.setattr(HashArrays, "_is_mounted", is_mounted)
    rng = np.random.default_rng(0)
    ngrams = rng.integers(0, 2**64, (2, 400_000), np.uint64)
    weights = np.stack(
        [rng.integers(1, 4, 400_000), rng.integers(0, 2, 400_000) * 2**40]
    ).astype(np.uint64)
    packets = Sharding.into(2).deal(Tally(ngrams, weights))
    table = HashArrays.planned(spark, "test", 2, 2)
    for shard in packets["part"].to_pylist():
        table.write(shard, Tally.received(packets.take([shard, shard])))
    reader = HashTableReader(table.published(spark))
    np.testing.assert_array_equal(reader.weights(hash_ngrams(ngrams)), 2 * weights)
    assert not reader.weights(hash_ngrams(ngrams[::-1])).any()
    assert not any(array.flags.owndata for array in table.mapped(0))
