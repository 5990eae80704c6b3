"""Tests for the built-in queries against the provided datasets."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from flagfall.llm import queries, queries_sql
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_simhash import plain_simhash, reference_component_ids


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def result(spark, query, data_dir):
    result_pdf = query(spark, data_dir).toPandas()
    return result_pdf.sort_values(result_pdf.columns[0], ignore_index=True)


def assert_matches_sql(actual, sql, **tables):
    connection = duckdb.connect()
    for name, table_pdf in tables.items():
        connection.register(name, table_pdf)
    expected = connection.sql(sql).df().sort_values("doc_id", ignore_index=True)
    pd.testing.assert_frame_equal(
        actual[expected.columns].convert_dtypes(), expected.convert_dtypes(), rtol=1e-9
    )


def test_personal_data(spark, small_dir):
    actual = result(spark, queries.personal_data, small_dir).merge(
        table(small_dir, "documents"), how="right"
    )
    for row in actual.itertuples():
        spans = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and (
            re.search("[0-9@]", row.text) or not row.spans
        )


def test_benchmark_leaks(spark, medium_dir):
    actual = result(spark, queries.benchmark_leaks, medium_dir).merge(
        table(medium_dir, "documents"), how="right"
    )
    benchmark_texts = table(medium_dir, "benchmark").text.tolist()

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    assert actual.contaminated.tolist() == [
        any(map(normalize(text).__contains__, map(normalize, benchmark_texts)))
        for text in actual.text
    ]


def test_language_model_scores(spark, medium_dir):
    actual = result(spark, queries.language_model_scores, medium_dir)
    documents = table(medium_dir, "documents")
    held_out = documents[
        [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in documents.doc_id]
    ]
    assert_matches_sql(
        actual, queries_sql.UNIGRAM_SCORES, documents=documents, held_out=held_out
    )
    assert (
        actual.score[actual.held_out].sum() > actual.base_score[actual.held_out].sum()
    )


def test_licenses(spark, medium_dir):
    actual = result(spark, queries.licenses, medium_dir)
    documents = table(medium_dir, "documents")
    assert_matches_sql(actual, queries_sql.LICENSE_PHRASES, documents=documents)
    assert all(
        base_labels in labels
        for base_labels, labels in zip(actual.base_labels, actual.labels)
    )
    assert actual.labels.str.contains("gpl-3").equals(
        documents.text.str.contains("License, version 3")
    )
    assert (actual.score > 0).equals(actual.labels != "")


def test_main_texts(spark, medium_dir):
    actual = result(spark, queries.main_texts, medium_dir).merge(
        table(medium_dir, "pages"), how="right"
    )
    articles = (
        re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
        for page in actual.html
    )
    assert actual.text.tolist() == [
        " ".join(html.unescape(article).split()) for article in articles
    ]
    assert actual.n_chars.equals(actual.text.str.len())


def test_near_duplicates(spark, small_dir):
    actual = result(spark, queries.near_duplicates, small_dir).merge(
        table(small_dir, "documents"), how="right"
    )
    simhashes = list(map(plain_simhash, actual.text))
    assert actual.fingerprint.tolist() == [f"{simhash:016x}" for simhash in simhashes]
    assert (
        actual.component_id.tolist()
        == actual.doc_id[
            reference_component_ids(np.array(simhashes, np.uint64), 4)
        ].tolist()
    )


def test_toxicity(spark, medium_dir):
    actual = result(spark, queries.toxicity, medium_dir)
    assert (
        len(actual) == len(table(medium_dir, "documents"))
        and actual.score.between(0, 1).all()
    )
    held_out = actual[actual.held_out].merge(table(medium_dir, "labels"))
    assert (held_out.predicted == held_out.toxic).mean() > max(
        0.94, 1 - held_out.toxic.mean()
    )


def test_mixing_rates(spark, medium_dir):
    actual = result(spark, queries.mixing_rates, medium_dir)
    token_weights = actual.rate * actual.n_tokens / actual.n_tokens.sum()
    shares = {
        domain: (token_weights * actual[f"p_{domain}"]).sum()
        for domain in queries.TARGET_WEIGHTS
    }
    assert shares == pytest.approx(queries.TARGET_WEIGHTS, abs=2e-4)
    high_quality = actual[actual.domain != queries.LOW_QUALITY].merge(
        table(medium_dir, "documents")
    )
    assert (high_quality.domain == high_quality.lang).mean() > 0.98
