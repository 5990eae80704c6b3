"""Extract the main text from a DataFrame of pages, grouped by host.

A small host is processed with a single suffix array. A large host is hash-partitioned into groups of bounded size,
with the same result. Most n-grams appear on only one page, so the groups first compare sketches to filter those out.
Each group then counts pages for its remaining n-grams. The counts are summed per host and sent back to the groups.

In the intermediate schemas, ``piece`` is an n-gram hash, ``setting`` is a context hash (page layout and element
signature), and ``placed`` is the composite key of the two.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from flagfall.llm.main_text.article import RepetitionThresholds, extract_article_text
from flagfall.llm.main_text.outline import Outline
from flagfall.llm.main_text.repeats import TokenStream
from flagfall.llm.main_text.sketch import (
    Slots,
    compress_bytes,
    decompress_bytes,
    find_shared_slots,
)
from flagfall.llm.support.arrays import to_list_array
from flagfall.llm.support.text import decoded
from flagfall.llm.support.workers import apply_text_udf
from flagfall.operators.lookup import Lookup

PAGES_PER_GROUP, BYTES_PER_GROUP = 200, 8 * 2**20
# A large host's n-grams are compared in shards, with one shard per this many bytes of HTML.
BYTES_PER_SHARD = 16 * 2**20
HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"

_TEXTS = "page_id bigint, url string, text string"
_KEYS = "host bigint, group bigint, shard bigint"
_SKETCHES = f"{_KEYS}, sketch binary"
_COUNTS = f"{_KEYS}, piece array<bigint>, setting array<bigint>, pages array<bigint>, alike array<bigint>"
_TOTALS = f"{_KEYS}, placed array<bigint>, pages array<bigint>, alike array<bigint>"


def extract_main_text(
    pages: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks joined by single spaces) for each input row.

    Pages are parsed and shuffled once. Null or empty ``html`` yields empty text, and pages without a URL are grouped
    as one host. Duplicate rows are treated as copies of one article, and each retains its text. Other columns are
    ignored, and empty input yields no rows.
    """
    host = xxhash64(lower(regexp_extract(coalesce("url", lit("")), HOST, 1))).alias(
        "host"
    )
    rows = pages.select(col("page_id").cast("long"), "url", "html", host)
    page_count = count("*")
    html_bytes = coalesce(F.sum(octet_length("html")), lit(0))
    num_groups = ceil(
        greatest(page_count / PAGES_PER_GROUP, html_bytes / BYTES_PER_GROUP)
    )
    host_stats = rows.groupBy("host").agg(
        num_groups.alias("groups"),
        page_count.alias("host_pages"),
        html_bytes.alias("host_bytes"),
    )
    large_hosts = Lookup.of(host_stats.where("groups > 1"), ["host"])
    num_shards = floor(col("host_bytes") / BYTES_PER_SHARD) + 1
    group_id = pmod(xxhash64("page_id", "url"), "groups")
    rows = large_hosts.attach(rows).withColumns(
        {"group": group_id, "shards": num_shards}
    )
    small_host_groups, large_host_groups = (
        _parse_and_group_outlines(rows.where(f"groups IS {null_check}"))
        for null_check in ("NULL", "NOT NULL")
    )

    totals = _compute_host_totals(large_host_groups, thresholds)
    large_host_texts = large_host_groups.cogroup(totals).applyInArrow(
        lambda group, group_totals: _extract_with_totals(
            group, group_totals, thresholds
        ),
        _TEXTS,
    )
    return large_host_texts.union(
        small_host_groups.applyInArrow(
            lambda group: _extract_whole_host(group, thresholds), _TEXTS
        )
    )


def _parse_and_group_outlines(rows: DataFrame) -> GroupedData:
    return (
        rows.withColumn("outline", apply_text_udf(_build_outlines, "binary", "html"))
        .drop("html")
        .groupBy("host", "group")
    )


def _compute_host_totals(
    groups: GroupedData, thresholds: RepetitionThresholds
) -> GroupedData:
    """Compute host-wide page counts for each group's contexts and repeated n-grams, as arrays keyed by ``placed``.

    ``pages`` counts the host's pages that contain the n-gram anywhere. ``alike`` counts those that contain it in the
    given context or, for a context-only entry, those that contain the context.
    Evaluation stays lazy so that all passes over ``groups`` run in one query and reuse the same shuffle.
    """
    sketches = groups.applyInArrow(
        lambda group: _build_sketches(group, thresholds), _SKETCHES
    )
    shared_sketches = (
        sketches.groupBy("host", "shard")
        .applyInArrow(_keep_shared_slots, _SKETCHES)
        .groupBy("host", "group")
    )
    counts = groups.cogroup(shared_sketches).applyInArrow(
        lambda group, group_sketches: _count(group, group_sketches, thresholds), _COUNTS
    )
    return (
        counts.groupBy("host", "shard")
        .applyInArrow(_aggregate_shard_counts, _TOTALS)
        .groupBy("host", "group")
    )


def _build_outlines(pages: list[bytes]) -> pa.Array:
    return pa.array(
        [
            compress_bytes(Outline.of(html).to_json().encode(), level=5)
            for html in decoded(pages)
        ],
        pa.binary(),
    )


def _load_group(
    group: pa.Table, thresholds: RepetitionThresholds
) -> tuple[list[Outline], TokenStream]:
    outlines = [
        Outline.from_json(decompress_bytes(page).decode())
        for page in group["outline"].to_pylist()
    ]
    return outlines, TokenStream(outlines, thresholds.min_tokens)


def _get_slots(group: pa.Table) -> Slots:
    return Slots.of(group["host_bytes"][0].as_py(), group["shards"][0].as_py())


def _build_sketches(group: pa.Table, thresholds: RepetitionThresholds) -> pa.Table:
    _, stream = _load_group(group, thresholds)
    shards, sketches = _get_slots(group).sketch(
        stream.piece_names()[stream.starts_piece]
    )
    return _build_shard_rows(group, shards, sketch=pa.array(sketches, pa.binary()))


def _keep_shared_slots(shard: pa.Table) -> pa.Table:
    shared_sketches = pa.array(
        find_shared_slots(shard["sketch"].to_pylist()), pa.binary()
    )
    return shard.drop_columns("sketch").append_column("sketch", shared_sketches)


def _count(
    group: pa.Table, shared_sketches: pa.Table, thresholds: RepetitionThresholds
) -> pa.Table:
    """Count pages per n-gram and context, for n-grams that repeat within the group or may occur in another group.

    Only an n-gram's first entry carries its ``pages`` count. A context-only entry uses the context hash as its key
    and has a ``pages`` count of 0.
    """
    (_, stream), slots = _load_group(group, thresholds), _get_slots(group)
    ngram_hashes = stream.piece_names()
    page_counts = stream.pages_with_piece()
    maybe_shared = (
        slots.may_hold(
            shared_sketches["shard"].to_pylist(),
            shared_sketches["sketch"].to_pylist(),
            ngram_hashes,
        )
        & stream.starts_piece
    )
    candidates = np.flatnonzero(
        np.append(maybe_shared | (page_counts > 1), np.ones(len(stream.settings), bool))
    )
    composite_keys = stream.placed_names(ngram_hashes)
    context_counts = stream.pages_with_placed(composite_keys, candidates)
    is_first = ~pd.Index(composite_keys[candidates]).duplicated()
    candidates = candidates[is_first]
    context_counts = context_counts[is_first]
    ngram_hashes = np.append(ngram_hashes, stream.settings)[candidates]
    page_counts = (
        np.pad(page_counts, (0, len(stream.settings)))[candidates]
        * ~pd.Index(ngram_hashes).duplicated()
    )
    entries = {
        "piece": ngram_hashes,
        "setting": composite_keys[candidates] ^ ngram_hashes,
        "pages": page_counts,
        "alike": context_counts,
    }

    shard_ids = slots.shards_of(ngram_hashes)
    order, (shards, sizes) = np.argsort(shard_ids, kind="stable"), np.unique(
        shard_ids, return_counts=True
    )
    return _build_shard_rows(
        group,
        shards,
        **{
            name: to_list_array(values[order], sizes)
            for name, values in entries.items()
        },
    )


def _aggregate_shard_counts(shard: pa.Table) -> pa.Table:
    """Replace each group's partial counts with host totals, dropping n-grams that appear on only one page."""
    ngram_hashes, context_hashes, page_counts, context_counts = (
        _flatten_column(shard, name) for name in ("piece", "setting", "pages", "alike")
    )
    composite_keys = ngram_hashes ^ context_hashes
    totals = {
        "placed": composite_keys,
        "pages": _sum_by_key(ngram_hashes, page_counts),
        "alike": _sum_by_key(composite_keys, context_counts),
    }
    keep_mask = totals["pages"] != 1
    sizes = np.bincount(
        pc.list_parent_indices(shard["piece"]).to_numpy()[keep_mask],
        minlength=len(shard),
    )
    key_columns = {key: shard[key] for key in ("host", "group", "shard")}
    return pa.table(
        key_columns
        | {
            name: to_list_array(values[keep_mask], sizes)
            for name, values in totals.items()
        }
    )


def _extract_with_totals(
    group: pa.Table, totals: pa.Table, thresholds: RepetitionThresholds
) -> pa.Table:
    outlines, stream = _load_group(group, thresholds)
    indices = pd.Index(_flatten_column(totals, "placed")).get_indexer(
        stream.placed_names(stream.piece_names())
    )
    page_counts, context_counts = (
        np.append(_flatten_column(totals, name), 0)[indices]
        for name in ("pages", "alike")
    )
    host_pages = group["host_pages"][0].as_py()
    return _extract_articles(
        group,
        outlines,
        stream,
        page_counts[: len(stream.pages)],
        context_counts,
        host_pages,
        thresholds,
    )


def _extract_whole_host(group: pa.Table, thresholds: RepetitionThresholds) -> pa.Table:
    outlines, stream = _load_group(group, thresholds)
    context_counts = stream.pages_with_placed(stream.placed_names(stream.piece_names()))
    return _extract_articles(
        group,
        outlines,
        stream,
        stream.pages_with_piece(),
        context_counts,
        len(group),
        thresholds,
    )


def _extract_articles(
    group: pa.Table,
    outlines: list[Outline],
    stream: TokenStream,
    pages: np.ndarray,
    alike: np.ndarray,
    host_pages: int,
    rule: RepetitionThresholds,
) -> pa.Table:
    alike, pages_with_context = np.split(alike, [len(pages)])
    is_frequent = (pages > 1) & (
        alike
        >= rule.template_share * np.repeat(pages_with_context, stream.words.counts)
    )
    outlines_with_counts = zip(
        outlines,
        stream.per_word(pages * (pages > 1)),
        stream.per_word(alike * is_frequent),
        strict=True,
    )
    texts = [
        extract_article_text(page, host_counts, host_pages, rule, context_counts)
        for page, host_counts, context_counts in outlines_with_counts
    ]
    return group.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


def _build_shard_rows(
    group: pa.Table, shards: np.ndarray, **columns: pa.Array
) -> pa.Table:
    key_columns = {
        key: np.full(len(shards), group[key][0].as_py()) for key in ("host", "group")
    }
    return pa.table(key_columns | {"shard": shards} | columns)


def _flatten_column(rows: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(rows[name]).to_numpy()


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return pd.Series(counts).groupby(keys, sort=False).transform("sum").to_numpy()
