"""All addresses, card numbers and phone numbers in this module are synthetic test data."""

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.pii import network
from flagfall.llm.pii.detection import detect_pii, redact_pii
from flagfall.llm.pii.examples import (
    Example,
    load_annotated_examples,
    generate_examples_from_excerpts,
    generate_synthetic_examples,
)
from flagfall.llm.pii.patterns import Span, validate_span, pattern_spans
from flagfall.llm.pii.tagger import CORE, Tagger
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import (
    assert_gradients_match,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"aé@._+- (1٣",
    "a@b.c",
    "0255.",
    "1.2.",
    "256",
    "4111",
    "1111",
    "+1 ",
]


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(
                int("0246813579"[digit]) if i % 2 else digit
                for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger():
    return Tagger.train(
        generate_examples_from_excerpts(
            [generate_text(35, seed) for seed in range(500)], 12_000
        )
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14))
def test_optimized_patterns_match_reference(fragments):
    assert pattern_spans("".join(fragments)) == list(
        reference_spans("".join(fragments))
    )


def test_patterns_validate_matches_and_avoid_catastrophic_backtracking():
    text = "😀 4111 1111 1111 1111, 4111 1111 1111 1112, 1.2.3.256, 1.2.3.0004, +1 234, +1 (234) 567-8901"
    assert pattern_spans(text) == [("ip", 55, 65), ("card", 2, 21), ("phone", 75, 92)]
    assert pattern_spans("a" * 300_000 + "@ " + "7" * 300_000 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.init_weights(rng.normal(size=(3, 6)), 4, 3, rng)
    symbols = rng.integers(0, 6, (9, 5))
    tags = rng.integers(0, 3, (9, 5))
    assert_gradients_match(
        weights, lambda perturbed: network.loss_and_gradients(perturbed, symbols, tags)
    )


def test_viterbi_decode_matches_brute_force_search():
    rng = np.random.default_rng(0)
    scores = rng.normal(-1.5, 2, (5, 3, 40))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] = 0

    def find_best_path(emissions):
        paths = itertools.product(range(3), repeat=5)
        return max(
            paths,
            key=lambda path: emissions[range(5), path].sum()
            + transitions[(0, *path), (*path, 0)].sum(),
        )

    assert list(map(tuple, network.viterbi_decode(scores, transitions).T)) == list(
        map(find_best_path, scores.transpose(2, 0, 1))
    )


def test_exact_span_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_examples_from_excerpts(
        [generate_text(60, seed) for seed in range(1000, 1300)], 1000
    )
    predicted = {
        (n, span)
        for n, spans in enumerate(tagger.spans([text for text, _ in examples]))
        for span in spans
    }
    expected = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    }
    assert len(predicted & expected) > 0.85 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries(tagger):
    email = "jörg.müller@mail.example.org"
    texts = [
        f"{generate_text(100, 0)[:length].strip()} {email} {generate_text(50, 1)}"
        for length in range(CORE - 60, CORE + 30)
    ]
    assert tagger.spans(texts) == [
        [("email", text.index(email), text.index(email) + len(email))] for text in texts
    ]


def test_clean_text_has_no_false_positives(tagger):
    assert (
        tagger.spans(
            [
                generate_text(20_000, 7),
                "On 2024-05-17 at 12:30 version 4.0 cost $1,250.00.",
                "",
                " ",
            ]
        )
        == [[]] * 4
    )
    assert tagger.spans([""]) == [[]]


def test_detection_and_redaction_combine_pattern_and_tagger_spans(spark, tagger):
    long_text = generate_text(60_000, 3)
    texts = [
        "Mail ann@example.org or call (555) 010-0199 now",
        None,
        "",
        f"{long_text} 10.1.2.3",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, (0, None), (None, "")])
    )
    rows = detect_pii(docs_df, tagger).collect()
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in rows] == [
        (0, [("email", 5, 20, True), ("phone", 29, 43, False)]),
        (1, []),
        (2, []),
        (3, [("ip", len(long_text) + 1, len(long_text) + 9, True)]),
        (0, []),
        (None, []),
    ]
    redacted_df = redact_pii(docs_df, tagger)
    assert redacted_df.drop("text").collect() == docs_df.drop("text").collect()
    expected = [
        "Mail [EMAIL] or call [PHONE] now",
        None,
        "",
        f"{long_text} [IP]",
        None,
        "",
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert (
        detect_pii(docs_df.limit(0), tagger).count()
        == redact_pii(docs_df.limit(0), tagger).count()
        == 0
    )


@pytest.mark.parametrize(
    ("kind", "value", "remaining"),
    [
        ("card", "4111.1111.1111.1111", ["4111.1111.1111.1111"]),
        ("card", "4111 1111 1111 1112", []),
        (
            "card",
            "4111111111111112 4111-1111-1111-1111 4111111111111111",
            ["4111-1111-1111-1111", "4111111111111111"],
        ),
        ("card", "41²11 " + "7" * 100_000, []),
        ("ip", "10[.]1[.]2[.]255", ["10[.]1[.]2[.]255"]),
        ("ip", "10.1.2.256", []),
        ("ip", "2001:db8::8329", ["2001:db8::8329"]),
        ("phone", "555-010-0199", ["555-010-0199"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_validate_span_checks_digits_by_kind(kind, value, remaining):
    text = f"9 {value} 9"
    assert [
        text[start:end]
        for _, start, end in validate_span(text, Span(kind, 2, len(text) - 2))
    ] == remaining


def test_order_number_is_not_redacted_even_next_to_card_number(spark, tagger):
    texts = [
        "ba ce 4111111111111112 di fo",
        "ba ce 4111111111111112 4111111111111111 di fo",
    ]
    assert not any(map(pattern_spans, texts))
    redacted = collect_by_doc_id(redact_pii(documents(spark, texts), tagger), "text")
    assert redacted == {0: texts[0], 1: "ba ce 4111111111111112 [CARD] di fo"}


def test_overlapping_spans_merge_into_one_placeholder(spark, tagger):
    assert collect_by_doc_id(
        redact_pii(documents(spark, ["at 10.1.2.3@example.org ok"]), tagger), "text"
    ) == {0: "at [EMAIL] ok"}


def test_loads_annotated_examples_and_generates_synthetic_examples(spark):
    rows = [("x 1.2.3.4", [("ip", 2, 9)]), ("nothing", None), (None, None)]
    annotations_df = create_literal_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    assert sorted(load_annotated_examples(annotations_df)) == [
        Example("nothing", []),
        Example("x 1.2.3.4", [Span("ip", 2, 9)]),
    ]
    for texts in ([], [None, "", "secret 99887766554433221100"]):
        examples = generate_synthetic_examples(documents(spark, texts), count=50)
        assert len(examples) == 50 and not any(
            "99887766554433221100" in text for text, _ in examples
        )
