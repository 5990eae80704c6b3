"""Compute SimHash fingerprints, and use them to group and drop near-duplicate documents."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from flagfall.llm.simhash.components import find_component_roots
from flagfall.llm.simhash.hamming_join import Blocking, find_spanning_edges
from flagfall.llm.support.arrays import batch_slices
from flagfall.llm.support.rows import DocumentIds
from flagfall.llm.support.text import compute_hashes
from flagfall.llm.support.workers import apply_text_udf
from flagfall.runtime.scratch import checkpoint

SHINGLE_WORDS, MAX_DISTANCE = 4, 4
# Salting the component join spreads rows with the same fingerprint across up to this many tasks.
NUM_SALT_BUCKETS = 1024


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash as a signed long: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a single shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    return apply_text_udf(
        functools.partial(_compute_simhashes, shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints that differ in at most ``max_distance`` bits are connected, with no false negatives.
    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids are null.
    Null and empty texts are grouped together like any other duplicates.
    """
    salt = pmod(xxhash64("doc_id"), lit(NUM_SALT_BUCKETS)).alias("salt")
    hashed = checkpoint(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    ).frame
    distinct = checkpoint(
        hashed.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), collect_set(salt).alias("salts")
        )
    )
    roots = find_component_roots(
        find_spanning_edges(
            distinct.frame, Blocking.suited_to(distinct.rows, max_distance)
        )
    )

    with_roots = distinct.frame.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    components = checkpoint(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ).frame
    salted = with_roots.join(components, "root").select(
        "fingerprint", "component_id", explode("salts").alias("salt")
    )
    return (
        hashed.select("*", salt)
        .join(salted, ["fingerprint", "salt"])
        .select("doc_id", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows that share a ``doc_id`` count as one document; one of them is kept if that id is the smallest in any of
    their groups. Rows with a null ``doc_id`` cannot be distinguished and are all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    doc_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads"),
        count("*").alias("rows"),
    )
    duplicates = checkpoint(doc_stats.filter("NOT leads OR rows > 1")).frame
    deduped = DocumentIds.of(duplicates).drop_from(docs)
    repeated_ids = DocumentIds.of(duplicates.filter("leads"))
    return (
        deduped.union(repeated_ids.keep_in(docs).dropDuplicates(["doc_id"]))
        if repeated_ids.count
        else deduped
    )


def _compute_simhashes(shingle_words: int, texts: list[bytes]) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(fingerprint_bits, texts, strict=True):
        words = text.lower().split()
        width = min(shingle_words, len(words))
        num_shingles = len(words) - width + 1
        bit_counts = 0
        for chunk in batch_slices(num_shingles, 2**15):
            shifted = (
                words[chunk.start + shift : chunk.stop + shift]
                for shift in range(width)
            )
            hashes = compute_hashes(list(map(b" ".join, zip(*shifted, strict=True))))
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
                .astype(np.int64)
            )
        bits[:] = 2 * bit_counts > num_shingles
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
