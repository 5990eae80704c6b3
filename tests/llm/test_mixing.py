from collections import Counter

import numpy as np
import pytest

from flagfall.llm.mixing.domains import train_domain_classifier
from flagfall.llm.mixing.rates import fit_mixture
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES_BY_DOMAIN = {
    "web": SYLLABLES[:6],
    "books": SYLLABLES[6:12],
    "code": SYLLABLES[12:17],
    "misc": SYLLABLES[17:],
}
DOMAINS = (["web"] * 12 + ["books"] * 4 + ["code"] * 2 + ["misc"] * 2) * 60
LABELS_SCHEMA = "doc_id bigint, domain string"


@pytest.fixture(scope="module")
def docs(spark):
    """Return single-domain documents followed by documents that mix web and code."""
    texts = [
        generate_text(30 + doc_id % 7 * 10, doc_id, SYLLABLES_BY_DOMAIN[domain])
        for doc_id, domain in enumerate(DOMAINS)
    ]
    mixed_texts = [
        generate_text(
            60, seed, SYLLABLES_BY_DOMAIN["web"] + SYLLABLES_BY_DOMAIN["code"]
        )
        for seed in range(100)
    ]
    return with_conflicting_columns(documents(spark, texts + mixed_texts))


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels_df = create_literal_df(
        spark,
        [*enumerate(DOMAINS[:400]), (0, None), (None, "web"), (1, "web")],
        LABELS_SCHEMA,
    )
    return train_domain_classifier(docs, labels_df, ["web", "books", "code", "absent"])


def compute_token_shares(rows, weight_fn):
    """Return each domain's expected token count as a fraction of the unweighted corpus total."""
    return sum(
        row.n_tokens * weight_fn(row) * np.array(row.posteriors) for row in rows
    ) / sum(r.n_tokens for r in rows)


def test_expected_token_shares_match_targets(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"web": 1, "books": 1, "code": 2, "absent": 5}, size=1.5
    )
    rows = mixture.rates(docs).collect()
    assert [row.domain or "misc" for row in rows[400 : len(DOMAINS)]] == DOMAINS[400:]

    untargeted_share = compute_token_shares(rows, lambda row: 1)[-1]
    expected = 1.5 * np.array(
        [*((1 - untargeted_share) * np.array([0.25, 0.25, 0.5, 0])), untargeted_share]
    )
    np.testing.assert_allclose(
        compute_token_shares(rows, lambda row: row.rate), expected, atol=2e-4
    )
    np.testing.assert_allclose(
        compute_token_shares(rows, lambda row: row.copies), expected, atol=0.03
    )
    assert all(row.rate >= 0 and abs(row.copies - row.rate) < 1 for row in rows)

    resampled_df = mixture.resample(docs.repartition(5))
    assert (
        resampled_df.columns == docs.columns
        and resampled_df.subtract(docs).count() == 0
    )
    assert Counter(row.doc_id for row in resampled_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_upsamples_rare_domain_and_ignores_missing_domain(spark, classifier):
    docs_df = documents(
        spark,
        [
            generate_text(
                100, doc_id, SYLLABLES_BY_DOMAIN["web" if doc_id else "books"]
            )
            for doc_id in range(50)
        ],
    )
    mixture = fit_mixture(docs_df, classifier, {"web": 1, "books": 1, "code": 1})
    rows = mixture.rates(docs_df).collect()
    np.testing.assert_allclose(
        compute_token_shares(rows, lambda row: row.rate), [0.5, 0.5, 0, 0, 0], atol=0.01
    )
    assert mixture.resample(docs_df).filter("doc_id = 0").count() == pytest.approx(
        25, abs=1
    )


def test_rates_stay_in_bounds_when_targets_are_infeasible(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"web": 0, "books": 0, "code": 1}, max_rate=2, max_steps=8
    )
    rows = mixture.rates(docs).collect()
    assert all(0 <= row.rate <= 2 for row in rows)
    assert all(row.rate == 2 for row, domain in zip(rows, DOMAINS) if domain == "code")
    assert all(
        row.rate < 0.05 for row, domain in zip(rows, DOMAINS) if domain == "books"
    )
    np.testing.assert_allclose(
        compute_token_shares(rows, lambda row: row.rate), mixture.expected, atol=1e-9
    )


def test_fit_mixture_handles_edge_cases(spark, classifier):
    long_text = generate_text(100_000, 0, SYLLABLES_BY_DOMAIN["books"])
    docs_df = documents(
        spark,
        [
            None,
            "",
            long_text,
            (2, long_text),
            (None, generate_text(100_000, 0, SYLLABLES_BY_DOMAIN["web"])),
        ],
    )
    rows = (
        fit_mixture(docs_df, classifier, {"web": 1, "books": 1})
        .rates(docs_df)
        .collect()
    )
    assert [row.n_tokens for row in rows] == [0, 0, 100_000, 100_000, 100_000]
    assert [row.rate for row in rows[2:]] == pytest.approx([0.75, 0.75, 1.5], abs=0.01)

    untrained_classifier = train_domain_classifier(
        docs_df.limit(0), create_literal_df(spark, [], LABELS_SCHEMA), ["web"]
    )
    assert (
        fit_mixture(docs_df, untrained_classifier, {"web": 1})
        .resample(docs_df)
        .collect()
        == docs_df.collect()
    )
    assert (
        fit_mixture(docs_df.limit(0), classifier, {"web": 1})
        .rates(docs_df.limit(0))
        .count()
        == 0
    )
    with pytest.raises(ValueError):
        fit_mixture(docs_df, classifier, {"poems": 1})
