import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from flagfall.llm.fingerprints.parsing import parse
from flagfall.llm.fingerprints.signatures import (
    fingerprint,
    format_fingerprint,
    estimate_jaccard_similarity,
    phrases,
)
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def reference_parse(text):
    """Return the first-level phrases using sequential deterministic coin tossing."""
    runs = ["".join(run) for _, run in itertools.groupby(text)]
    colours = [splitmix(ord(run[0]) + 0x9E3779B97F4A7C15 * len(run)) for run in runs]
    for _ in range(4):
        diff_bits = [0] + [
            next(i for i in range(64) if (a ^ b) >> i & 1)
            for a, b in itertools.pairwise(colours)
        ]
        colours = [
            2 * bit + (colour >> bit & 1) for bit, colour in zip(diff_bits, colours)
        ]
    assert max(colours) < 6 and all(a != b for a, b in itertools.pairwise(colours))
    boundaries = [
        i
        for i in range(2, len(runs) - 1)
        if colours[i - 1] < colours[i] > colours[i + 1]
    ]
    return [
        "".join(runs[start:end])
        for start, end in itertools.pairwise([0, *boundaries, len(runs)])
    ]


def splitmix(value):
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def get_phrases_by_level(texts):
    """Return the (hash, text) pair of every phrase, grouped by parse level."""
    joined = "".join(texts)
    return [
        [
            (phrase_hash, joined[start : start + length])
            for phrase_hash, start, length in zip(*level[:3])
        ]
        for level in parse(texts)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab😀 ", max_size=80), max_size=4))
def test_levels_partition_each_text_independently_of_batch(texts):
    levels_by_text = [get_phrases_by_level([text]) for text in texts]
    assert get_phrases_by_level(texts) == [
        sum(level, []) for level in itertools.zip_longest(*levels_by_text, fillvalue=[])
    ]
    for text, levels in zip(texts, levels_by_text):
        assert all("".join(phrase for _, phrase in level) == text for level in levels)
        assert all(
            len(upper) <= len(lower) // 2 for lower, upper in itertools.pairwise(levels)
        )
        assert not text or ([phrase for _, phrase in levels[0]], len(levels[-1])) == (
            reference_parse(text),
            1,
        )


def test_phrase_hashes_do_not_collide():
    pairs = set(
        sum(
            get_phrases_by_level(
                [generate_text(2000, seed) for seed in range(5)]
                + ["ab" * 500, "ba" * 500]
            ),
            [],
        )
    )
    assert len(dict(pairs)) == len(pairs)


def test_interior_phrase_hashes_are_shift_invariant(spark):
    passage = generate_text(60, 0)
    texts = [
        f"{generate_text(100, seed)[: 3 * seed]}{passage}{generate_text(seed, seed)}"
        for seed in range(1, 31)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, generate_text(500, 99), None, ""])
    )
    rows = phrases(docs_df, min_length=12).collect()
    shared_hashes = set.intersection(
        *({row.name for row in rows if row.doc_id == doc_id} for doc_id in range(30))
    )
    shared_rows = [row for row in rows if row.name in shared_hashes]
    assert (
        len(
            {
                pos
                for row in shared_rows
                if row.doc_id == 0
                for pos in range(row.start, row.end)
            }
        )
        > len(passage) / 2
    )
    assert all(
        row.doc_id < 30 and texts[row.doc_id][row.start : row.end] in passage
        for row in shared_rows
    )
    assert phrases(docs_df.limit(0)).count() == 0


def test_similarity_estimate_approximates_exact_jaccard(spark):
    text = generate_text(3000, 1)
    unrelated = generate_text(3000, 2)
    long_text = generate_text(200_000, 3)
    edited = unrelated[:5000] + text[:10_000]
    pairs = [(text, text), (None, ""), ("a", "a"), ("a", "b"), ("", "a")]
    pairs += [(text, unrelated), (text, edited), (long_text, long_text + "!")]
    fingerprints_df = create_literal_df(spark, pairs, "a string, b string").select(
        *(fingerprint(column).alias(column) for column in "ab")
    )
    a, b = col("a"), col("b")
    similarities, formatted, is_equal = zip(
        *fingerprints_df.select(
            estimate_jaccard_similarity(a, b), format_fingerprint(a), a == b
        ).collect()
    )
    assert (
        similarities[:5] == (1, 1, 1, 0, 0)
        and similarities[5] < 0.05
        and similarities[7] > 0.95
    )
    assert is_equal == (True,) * 3 + (False,) * 5
    assert (len(formatted[0]), formatted[1]) == (17 + 8 * 128, "0000000000000000:")

    hashes_a, hashes_b = (
        {
            phrase_hash
            for phrase_hash, phrase in sum(get_phrases_by_level([doc]), [])
            if len(phrase) >= 8
        }
        for doc in pairs[6]
    )
    assert similarities[6] == pytest.approx(
        len(hashes_a & hashes_b) / len(hashes_a | hashes_b), abs=0.12
    )
