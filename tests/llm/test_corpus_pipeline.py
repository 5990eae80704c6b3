"""Tests for the corpus pipeline. All documents, including the toxic term and email address, are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, size, split

import corpus_pipeline
from flagfall.runtime.literal import create_literal_df
from flagfall.runtime.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_doc_id,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES_BY_LANGUAGE = {"en": SYLLABLES[:11], "de": SYLLABLES[11:]}
BENCHMARK_ITEM = generate_text(30, 9000)


def write_tables(spark, data_dir, documents, labels, benchmark):
    docs = create_literal_df(
        spark, documents, "doc_id bigint, text string, lang string"
    )
    docs = docs.withColumns(
        {"source": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    create_literal_df(spark, benchmark, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    languages = ["de" if doc_id % 10 == 0 else "en" for doc_id in range(300)]
    clean = [
        (doc_id, generate_text(60, doc_id, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    toxic = [
        (
            300 + seed,
            f"{generate_text(60, 300 + seed, SYLLABLES_BY_LANGUAGE['en'])} grozzler",
            "en",
        )
        for seed in range(50)
    ]
    long_text = generate_text(5000, 1, SYLLABLES_BY_LANGUAGE["en"])
    duplicates = [
        (400, long_text, "en"),
        (401, long_text.upper(), "en"),
        (402, f"{long_text} ba", "en"),
    ]
    edge_cases = [
        (500, f"ba ce {BENCHMARK_ITEM}", None),
        (501, "ba ce ann@example.org di", None),
        (502, None, None),
        (503, "", "en"),
    ]
    labels = [(doc_id, 1, int(doc_id >= 300)) for doc_id in range(340)]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, clean[0], *toxic, *duplicates, *edge_cases],
        labels,
        [(1, BENCHMARK_ITEM)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {}
    outputs = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        outputs[name] = materialize(stage(spark, docs, data_dir))
        assert outputs[name].dtypes == docs.dtypes
        dropped_ids[name], docs = (
            collect_by_doc_id(docs).keys() - collect_by_doc_id(outputs[name]).keys(),
            outputs[name],
        )
    assert list(dropped_ids.values())[:4] == [
        set(range(300, 350)),
        {401, 402, 503},
        {500},
        set(),
    ]

    before_mixing = sorted(
        (row.doc_id, row.text, row.n_chars)
        for row in outputs["personal_data"].collect()
    )
    unchanged = [
        (doc_id, text, len(text)) for doc_id, text, _ in [*clean, duplicates[0]]
    ]
    assert before_mixing == [
        *unchanged,
        (501, "ba ce [EMAIL] di", 16),
        (502, None, None),
    ]
    token_counts = dict(
        docs.groupBy("lang").agg(F.sum(size(split("text", " ")))).collect()
    )
    assert token_counts["de"] / token_counts["en"] == pytest.approx(
        0.19 / 0.40, abs=0.15
    )


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    corpus = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], []))
    assert corpus.count() == 0 and corpus.columns[:5] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
    ]
