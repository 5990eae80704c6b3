"""Text fingerprinting, similarity estimation, and phrase hashing for locating shared passages."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    concat,
    greatest,
    inline,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    when,
)

from flagfall.llm.fingerprints.parsing import parse
from flagfall.llm.support.arrays import (
    changes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from flagfall.llm.support.text import decoded, get_lengths
from flagfall.llm.support.workers import apply_text_udf

CHUNK_BYTES = 2**17


def fingerprint(text: Column | str, size: int = 128, min_length: int = 8) -> Column:
    """Return a struct of ``root``, the hash of the whole text, and ``sketch``, a bottom-k sketch of its phrases.

    The sketch holds the ``size`` smallest distinct 31-bit hashes of the whole text and of its phrases, at any level,
    with at least ``min_length`` code points. Identical texts have identical fingerprints. A null or empty text has
    root 0 and an empty sketch.
    """
    compute = functools.partial(_compute_fingerprints, size, min_length)
    return apply_text_udf(
        compute, "struct<root: bigint, sketch: array<int>>", text, CHUNK_BYTES
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as lowercase hexadecimal: the root, a colon, and eight digits per sketch hash."""
    hex_hashes = transform(
        fingerprint_col["sketch"], lambda value: lpad(F.hex(value), 8, "0")
    )
    return lower(
        concat(
            lpad(F.hex(fingerprint_col["root"]), 16, "0"),
            lit(":"),
            array_join(hex_hashes, ""),
        )
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints. Identical texts score 1."""
    left_sketch = left["sketch"]
    right_sketch = right["sketch"]
    union_sketch = F.slice(
        sort_array(array_union(left_sketch, right_sketch)),
        1,
        greatest(F.size(left_sketch), F.size(right_sketch)),
    )
    shared_count = F.size(
        array_intersect(array_intersect(left_sketch, right_sketch), union_sketch)
    )
    return when(left["root"] == right["root"], 1.0).otherwise(
        shared_count / greatest(F.size(left_sketch), F.size(right_sketch))
    )


def phrases(docs: DataFrame, min_length: int = 64) -> DataFrame:
    """Return one row per phrase of at least ``min_length`` code points.

    The columns are ``doc_id``, ``level``, ``start``, ``end`` and ``name`` (the phrase hash). Equal hashes indicate
    identical text, so grouping by ``name`` finds passages shared between documents at any offset. Null, empty and
    shorter texts produce no rows. Duplicate input rows produce duplicate output rows.
    """
    return_type = (
        "array<struct<level: bigint, start: bigint, end: bigint, name: bigint>>"
    )
    phrases_col = apply_text_udf(
        functools.partial(_extract_phrases, min_length),
        return_type,
        "text",
        CHUNK_BYTES,
    )
    return docs.select("doc_id", phrases_col.alias("phrases")).select(
        "doc_id", inline("phrases")
    )


def _compute_fingerprints(
    size: int, min_length: int, raw_texts: list[bytes]
) -> pa.Array:
    texts = decoded(raw_texts)
    ends = lengths_to_offsets(get_lengths(texts))[1:]
    roots = np.zeros(len(texts), np.uint64)
    packed_keys = [np.zeros(0, np.int64)]
    for level in parse(texts):
        selected = np.flatnonzero((level.lengths >= min_length) | level.is_whole_text)
        text_ids = np.searchsorted(ends, level.starts[selected], "right")
        hashes = level.names[selected]
        roots[text_ids[level.is_whole_text[selected]]] = level.names[
            level.is_whole_text
        ]
        packed_keys.append(text_ids << 32 | (hashes >> 33).view(np.int64))
    sorted_keys = np.sort(np.concatenate(packed_keys))
    text_ids, hashes = np.divmod(sorted_keys[changes(sorted_keys)], 2**32)
    counts = np.bincount(text_ids, minlength=len(texts))
    sketches = to_list_array(
        hashes[concat_ranges(0, counts) < size].astype(np.int32), counts.clip(max=size)
    )
    return pa.StructArray.from_arrays(
        [pa.array(roots.view(np.int64)), sketches], ["root", "sketch"]
    )


def _extract_phrases(min_length: int, raw_texts: list[bytes]) -> pa.Array:
    texts = decoded(raw_texts)
    offsets = lengths_to_offsets(get_lengths(texts))
    phrase_arrays = [np.zeros((5, 0), np.int64)]
    for level_number, level in enumerate(parse(texts), start=1):
        length_mask = level.lengths >= min_length
        text_ids = np.searchsorted(offsets[1:], level.starts[length_mask], "right")
        starts = level.starts[length_mask] - offsets[text_ids]
        hashes = level.names[length_mask].view(np.int64)
        phrase_arrays.append(
            np.stack(
                [
                    text_ids,
                    np.full_like(text_ids, level_number),
                    starts,
                    starts + level.lengths[length_mask],
                    hashes,
                ]
            )
        )
    text_ids, *fields = np.hstack(phrase_arrays)
    order = np.argsort(text_ids, kind="stable")
    rows = pa.StructArray.from_arrays(
        [field[order] for field in fields], ["level", "start", "end", "name"]
    )
    return to_list_array(rows, np.bincount(text_ids, minlength=len(texts)))
