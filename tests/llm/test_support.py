import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.support.rows import (
    DocumentIds,
    bounded_sample,
    is_held_out,
    join_labels,
)
from flagfall.llm.support.text import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    Words,
)
from flagfall.llm.support.workers import iter_chunks
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import collect_by_doc_id, documents, with_conflicting_columns


@pytest.mark.parametrize(
    ("splitting", "word"),
    [
        (WHITESPACE_SPLIT_TABLE, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_SPLIT_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
@settings(deadline=None, database=None)
@given(texts=st.lists(st.text("aZÉ \t\n\v\0\x1c\xa0_9,").map(str.encode)))
def test_tokenization_matches_reference_regex(splitting, word, texts):
    words = Words.of(texts, splitting)
    expected = [re.findall(word, text.lower()) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert [words.distinct[index] for index in words.indices] == sum(expected, [])


def test_chunking_keeps_every_text_intact():
    texts = [b"", b"x" * 50, b"ab", b"", b"cd", b"y" * 9, b"z"]
    chunks = list(iter_chunks(pa.array(texts), 10))
    assert [chunk for _, chunk in chunks] == [texts[:2], texts[2:6], texts[6:]]
    assert [texts[row_slice] for row_slice, _ in chunks] == [
        chunk for _, chunk in chunks
    ]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    ids = spark.range(5000)
    assert (
        bounded_sample(ids, 20, "id").collect()
        == bounded_sample(ids.repartition(7), 20, "id").collect()
    )
    assert (
        bounded_sample(ids, 20, "id").count(),
        bounded_sample(ids.limit(5), 20, "id").count(),
    ) == (20, 5)


def test_holdout_split_uses_crc32_of_doc_id(spark):
    docs = documents(spark, [(n, "") for n in [*range(-9, 40), None]])
    holdout_flags = collect_by_doc_id(docs.withColumn("out", is_held_out(5)), "out")
    assert holdout_flags == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(-9, 40)
    } | {None: False}


def test_id_and_label_joins_are_consistent_across_scales(spark, either_scale):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")])
    )
    ids = DocumentIds.of(docs.filter("doc_id = 1"))
    assert ids.drop_from(docs).columns == ids.keep_in(docs).columns == docs.columns
    assert (set(collect_by_doc_id(ids.drop_from(docs))), ids.keep_in(docs).count()) == (
        {2, 3, None},
        2,
    )
    labels = create_literal_df(
        spark,
        [(1, 0), (1, 1), (2, None), (None, 1), (9, 0)],
        "doc_id bigint, toxic int",
    )
    assert collect_by_doc_id(
        join_labels(docs.select("doc_id", "toxic"), labels, "toxic"), "toxic"
    ) == {1: 1}
