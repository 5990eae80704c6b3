"""Tests for benchmark decontamination. All benchmark items and injected typos are synthetic."""

import random
import re

import numpy as np
import pytest

from flagfall.llm.decontamination import leaks, qgram_filter
from flagfall.llm.decontamination.leaks import drop_contaminated, find_contamination
from flagfall.llm.decontamination.qgram_filter import PassageIndex, MatchThresholds
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BENCHMARK_SCHEMA = "item_id bigint, text string"


def fewest_edits(passages, text):
    """Return the minimum edit distance from any of the equal-length passages to a substring, using full DP tables."""
    text_chars = np.array(list(map(ord, text)), int)
    columns = np.arange(len(text) + 1)
    dp = np.zeros((len(passages), len(text) + 1), int)
    for passage_chars in np.array(
        [list(map(ord, passage)) for passage in passages], int
    ).T:
        dp = np.minimum(
            dp + 1,
            np.hstack(
                [dp[:, :1] + 1, dp[:, :-1] + (text_chars != passage_chars[:, None])]
            ),
        )
        dp = np.minimum.accumulate(dp - columns, axis=1) + columns
    return int(dp.min())


def quotes(text, ngram_size):
    words = text.split()
    return {
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    }


def reference_matches(items, text, thresholds):
    text, *items = (
        " ".join(re.findall(r"[^\W_]+", raw.lower())) for raw in [text, *items]
    )
    matches = {}
    for item_index, item in enumerate(items):
        length = min(len(item), thresholds.passage_length)
        starts = range(len(item) - length + 1)
        edit_distance = fewest_edits(
            [item[start : start + length] for start in starts], text
        )
        if quotes(item, thresholds.quote_words) & quotes(text, thresholds.quote_words):
            edit_distance = 0
        if length >= thresholds.min_length and edit_distance <= thresholds.edit_budget(
            length
        ):
            matches[item_index] = edit_distance
    return matches


def add_typos(text, num_edits, rng):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "y"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    "sensitivity",
    [MatchThresholds(), MatchThresholds(30, 0.2, 3, 10), MatchThresholds(30, 0, 5, 20)],
)
def test_qgram_filter_matches_full_alignment(sensitivity, monkeypatch):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", 500)
    rng = random.Random(0)
    items = [
        "",
        *(generate_text(num_words, num_words) for num_words in (2, 6, 12, 18, 30, 45)),
        "la " * 40,
    ]
    texts = ["", "?"]
    for seed in range(150):
        item = rng.choice(items)
        noisy_copy = add_typos(
            item[rng.choice([0, 0, 15]) :], rng.randint(0, len(item) // 4), rng
        )
        texts.append(
            f"{generate_text(rng.choice([0, 10]), seed)} {noisy_copy} {generate_text(rng.choice([0, 10]), seed + 500)}"
        )
    expected = [reference_matches(items, text, sensitivity) for text in texts]
    assert PassageIndex(items, sensitivity).matches(texts) == expected
    assert 20 < sum(map(bool, expected)) < 140


def test_matches_excerpt_with_max_edits_at_any_offset():
    item = generate_text(60, 0).replace(" ", "")
    excerpts = [item[start : start + 80] for start in range(len(item) - 79)]
    texts = [
        "".join(
            "y" if position % 10 == 5 else char for position, char in enumerate(text)
        )
        for text in excerpts
    ]
    assert PassageIndex([item], MatchThresholds()).matches(texts) == [{0: 8}] * len(
        texts
    )


def test_13_word_overlap_matches_regardless_of_character_length():
    words = [word[:3] for word in generate_text(60, 0).split()]
    index = PassageIndex([" ".join(words)], MatchThresholds())
    for length, expected in [(13, {0: 0}), (12, {})]:
        texts = [
            f"As was said, {' '.join(words[start : start + length])}. So it goes on"
            for start in range(48)
        ]
        assert index.matches(texts) == [expected] * 48
    assert (
        index.matches([" ".join(words[:7]), " ".join(words[7:14])])
        == index.matches(["", "?"])
        == [{}, {}]
    )


def test_does_not_match_across_document_boundaries():
    item = generate_text(40, 0)[:80]
    assert PassageIndex([item], MatchThresholds()).matches([item[:40], item[40:]]) == [
        {},
        {},
    ]


def test_finds_and_drops_contamination_in_edge_case_tables(spark):
    first = generate_text(30, 1)
    second = generate_text(30, 2)
    third = generate_text(30, 4)
    long_text = generate_text(60_000, 3)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, second),
        (4, None),
        (5, ""),
        (6, "too short"),
        (None, third),
    ]
    benchmark = with_conflicting_columns(
        create_literal_df(spark, items, "id bigint, text string")
    )
    benchmark = benchmark.drop("item_id").withColumnRenamed("id", "item_id")
    reformatted = first.upper().replace(" ", "!!\n")
    texts = [
        long_text,
        f"{long_text} {reformatted}",
        second,
        None,
        "",
        "too short",
        (2, second),
        (7, third),
        (None, ""),
    ]
    docs = with_conflicting_columns(documents(spark, texts))

    second_matches = [(2, 0), (3, 0)]
    expected = [
        (0, []),
        (1, [(1, 0)]),
        (2, second_matches),
        (3, []),
        (4, []),
        (5, []),
        (2, second_matches),
        (7, [(None, 0)]),
        (None, []),
    ]
    assert find_contamination(docs, benchmark).collect() == expected
    clean_df = docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 7)")
    assert drop_contaminated(docs, benchmark).collect() == clean_df.collect()
    assert drop_contaminated(
        documents(spark, [(None, first), (None, "")]), benchmark
    ).collect() == [(None, "")]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_finds_contamination_when_large_benchmark_is_chunked(spark, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_CHARACTERS", 4000)
    monkeypatch.setattr(leaks, "PIECE_CHARACTERS", 1000)
    long_item = generate_text(1000, 0)
    docs = documents(
        spark,
        [
            long_item[start : start + 120]
            for start in range(0, len(long_item) - 120, 97)
        ],
    )
    matches_df = find_contamination(
        docs, create_literal_df(spark, [(9, long_item)], BENCHMARK_SCHEMA)
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (doc_id, [(9, 0)]) for doc_id in range(docs.count())
    ]
