import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from flagfall.llm.simhash import hamming_join
from flagfall.llm.simhash.components import find_component_roots
from flagfall.llm.simhash.gray_index import GrayIndex
from flagfall.llm.simhash.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from flagfall.runtime.literal import create_literal_df
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(codes, max_distance):
    """Return the lowest index in each code's connected component, using brute-force Hamming distances."""
    is_close = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(codes))
    while (
        (min_labels := np.where(is_close, labels, len(codes)).min(1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def generate_clustered_codes(count):
    """Generate a mix of random codes, a dense cluster, and chains whose neighbours differ by a few bits."""
    rng, codes = random.Random(0), [0, 2**64 - 1]
    while len(codes) < count:
        code = rng.choice(
            [rng.getrandbits(64), codes[0], codes[-1], codes[-1], codes[-1]]
        )
        codes.append(
            code ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.unique(np.array(codes, np.uint64).view(np.int64)).view(np.uint64)


def test_simhash_matches_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a b",
        "A\tb\vc  D",
        "a b c d e",
        "É é\xa0x y z",
        "x " * 9,
        generate_text(40_000, 1),
    ]
    actual = collect_by_doc_id(
        documents(spark, texts).withColumn("simhash", simhash("text")), "simhash"
    )
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == list(
        map(plain_simhash, texts)
    )
    assert actual[5] == spark.range(1).select(xxhash64(lit("a b c d"))).first()[0]


@pytest.mark.parametrize(("count", "equal_bits"), [(1, 0), (5, 0), (700, 0), (700, 12)])
def test_index_search_matches_brute_force(count, equal_bits):
    queries = generate_clustered_codes(700)
    codes = queries[:count]
    diff_bits = queries[:, None] ^ codes
    expected = np.nonzero(
        (np.bitwise_count(diff_bits) <= 4) & (diff_bits >> 1 >> 63 - equal_bits == 0)
    )
    assert sorted(zip(*GrayIndex.of(codes).search(queries, 4, equal_bits))) == sorted(
        zip(*expected)
    )


def test_masks_on_each_index_path_cover_every_bit_once():
    codes = generate_clustered_codes(100)
    levels = GrayIndex.of(codes).levels[::-1]
    paths = np.array(
        [
            masks[np.arange(len(codes)) // 4**height]
            for height, (masks, _) in enumerate(levels)
        ]
    )
    assert (np.bitwise_count(paths).sum(0) == 64).all() and (
        np.bitwise_or.reduce(paths) == 2**64 - 1
    ).all()


@pytest.mark.parametrize(("max_distance", "agreeing"), [(4, 1), (4, 2), (1, 1), (0, 1)])
def test_spanning_edges_with_small_pages_match_brute_force_components(
    spark, max_distance, agreeing
):
    codes = generate_clustered_codes(1500)
    signed = codes.view(np.int64)
    fingerprints = create_literal_df(spark, zip(signed.tolist()), "fingerprint bigint")
    edges = hamming_join.find_spanning_edges(
        fingerprints, hamming_join.Blocking(max_distance, agreeing), page_size=40
    )
    expected = dict(
        zip(
            signed.tolist(),
            signed[reference_component_ids(codes, max_distance)].tolist(),
        )
    )
    assert dict(find_component_roots(edges).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_blocking_key_size_grows_with_corpus_size():
    assert [
        hamming_join.Blocking.suited_to(10**power, 4).agreeing
        for power in (0, 6, 9, 11)
    ] == [1, 1, 2, 3]


def test_long_chain_forms_single_component(spark):
    chain = spark.range(1, 200).select(
        col("id").alias("node"), (col("id") - 1).alias("parent")
    )
    assert dict(find_component_roots(chain).collect()) == dict.fromkeys(
        range(1, 200), 0
    )


def test_groups_and_drops_exact_and_near_duplicates(spark):
    original = generate_text(3000, 0)
    texts = [
        generate_text(80, 1),
        *(f"{original} {generate_text(3, seed)}" for seed in range(20)),
        *["the same"] * 30,
        None,
        "",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    expected = reference_component_ids(
        np.array(list(map(plain_simhash, texts)), np.uint64), 4
    ).tolist()
    assert collect_by_doc_id(find_near_duplicate_groups(docs), "component_id") == dict(
        enumerate(expected)
    )
    assert set(expected) == {0, 1, 21, 51}
    assert (
        sorted(drop_near_duplicates(docs).collect())
        == docs.filter(col("doc_id").isin(expected)).collect()
    )


def test_deduplication_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(
        spark, [(7, "a"), (7, "a"), (8, "a"), (8, "a"), (None, "a"), (None, "b")]
    )
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    assert sorted(groups, key=str) == [
        (7, 7),
        (7, 7),
        (8, 7),
        (8, 7),
        (None, 7),
        (None, None),
    ]
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [
        (7, "a"),
        (None, "a"),
        (None, "b"),
    ]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
