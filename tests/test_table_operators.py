"""Tests for projections, deduplication, lookups and ordering, checked against plain Python results."""

import math
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, repeat, sha2, spark_partition_id

from flagfall.functions.calendar import Month
from flagfall.operators import aggregates, columns, duplicates, lookup, ordering
from flagfall.operators.impute import fill_numbers, fill_text
from flagfall.operators.lookup import Lookup
from flagfall.operators.tally import (
    get_frequency_table_size,
    build_frequency_tables,
    build_frequency_table,
)
from flagfall.runtime.literal import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.traffic import measure_shuffle_bytes


def test_normalizes_column_names_and_rejects_collisions(spark):
    df = create_literal_df(spark, [(1, 2)], "`PU Location` int, `Vendor Inc., A-B` int")
    assert columns.normalize_names(df).columns == ["pu_location", "vendor_inc.,_a-b"]
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_names(df.toDF("A b", "a_B"))


def test_absolute_values_applies_only_to_double_columns(spark):
    df = create_literal_df(
        spark, [(-1, -2.5, None)], "id bigint, `a.b` double, gap double"
    )
    assert collect_rows(columns.absolute_values(df)) == [(-1, 2.5, None)]


def test_replacements_match_whole_values_and_do_not_chain(spark):
    df = create_literal_df(spark, [("a",), ("b",), ("ab",), (None,)], "v string")
    assert collect_rows(columns.replace_values(df, {"v": {"a": "b", "b": "c"}})) == [
        ("b",),
        ("c",),
        ("ab",),
        (None,),
    ]


def test_month_filters_are_complementary(spark):
    in_month_rows = [
        (datetime(2018, 12, 1),),
        (datetime(2018, 12, 31, 23, 59, 59, 999_999),),
    ]
    out_of_month_rows = [(datetime(2019, 1, 1),), (datetime(2017, 12, 5),), (None,)]
    df = create_literal_df(
        spark, in_month_rows + out_of_month_rows, "moment timestamp_ntz"
    )
    assert (
        collect_rows(columns.filter_in_month(df, "moment", Month(2018, 12)))
        == in_month_rows
    )
    assert (
        collect_rows(columns.filter_outside_month(df, "moment", Month(2018, 12)))
        == out_of_month_rows
    )


def test_fill_numbers_preserves_types_and_skips_decimals(spark):
    schema = "d double, f float, i int, amount decimal(5, 2)"
    df = create_literal_df(
        spark, [(math.nan, None, None, None), (1.5, math.nan, 2, Decimal(3))], schema
    )
    assert fill_numbers(df).dtypes == df.dtypes
    assert collect_rows(fill_numbers(df)) == [(0, 0, 0, None), (1.5, 0, 2, 3)]


def test_fill_text_normalizes_nulls_and_values_containing_unknown(spark):
    df = create_literal_df(
        spark, [("Unknown,NV",), ("unknown",), ("Uknown",), ("",), (None,)], "v string"
    )
    assert [text for (text,) in collect_rows(fill_text(df))] == [
        "Unknown",
        "unknown",
        "Uknown",
        "",
        "Unknown",
    ]


def test_deduplication_keeps_row_with_lowest_order_key(spark):
    rows = [(3, None, 0.0), (1, None, -0.0), (2, "a", 0.0), (4, "A", 0.0)]
    df = create_literal_df(spark, rows, "id int, t string, n double")
    assert_same_rows(
        collect_rows(duplicates.deduplicate_rows(df, "id")),
        [(1, None, 0.0), (2, "a", 0.0), (4, "A", 0.0)],
    )
    assert collect_rows(duplicates.count_duplicates(df, ["t", "n"])) == [(4, 3, 1)]


def test_stored_table_deduplication_handles_hash_collisions(
    spark, monkeypatch, either_scale
):
    """Spark's hash function skips nulls, so the rows with IDs 2 and 4 collide."""
    monkeypatch.setattr(duplicates, "ROWS_SHUFFLED_WHOLE", 0)
    unique = [
        (1, None, None, 0.0),
        (2, "a", None, 1.0),
        (4, None, "a", 1.0),
        (5, "b", "b", 1.0),
        (None, "c", "c", 1.0),
    ]
    df = create_literal_df(
        spark,
        [(3, None, None, -0.0), *unique, unique[3]],
        "id int, s string, t string, n double",
    )
    assert_same_rows(
        collect_rows(duplicates.deduplicate_rows(df, "id", stored=True)), unique
    )


def test_stored_table_deduplication_shuffles_full_rows_only_for_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "ROWS_SHUFFLED_WHOLE", 0)
    df = spark.range(10_100).withColumn(
        "text", sha2((col("id") % 10_000).cast("string"), 512)
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: duplicates.deduplicate_rows(df, "id", stored=True).collect()
    )
    assert sorted(row.id for row in rows) == list(range(10_000))
    assert 0 < shuffle_bytes < 30 * len(rows)


def test_deduplication_by_key_keeps_one_intact_row(spark):
    rows = [
        (None, None, 9),
        ("a", None, 1),
        ("a", None, 2),
        (None, "k", 5),
        ("z", "k", 6),
    ]
    df = create_literal_df(spark, rows, "t string, key string, n int")
    assert_same_rows(
        collect_rows(duplicates.keep_greatest(df, ["key"])),
        [("a", None, 2), ("z", "k", 6)],
    )
    assert_same_rows(
        collect_rows(duplicates.keep_first(df, ["key"], "n")),
        [("a", None, 1), (None, "k", 5)],
    )


def test_find_new_rows_uses_null_safe_equality(spark):
    incoming_df = create_literal_df(
        spark, [(None,), ("a",), ("b",), ("b",)], "v string"
    )
    existing_df = create_literal_df(spark, [(None,), ("a",), ("c",)], "v string")
    assert collect_rows(duplicates.find_new_rows(incoming_df, existing_df)) == [("b",)]


def test_lookup_join_does_not_drop_or_duplicate_rows(spark, either_scale):
    rows = list(
        enumerate(
            ["hot"] * 300
            + [None] * 100
            + ["unknown"] * 50
            + [f"k{i}" for i in range(40)]
        )
    )
    values = {"hot": -1, **{f"k{i}": i for i in range(60)}}
    lookup_table = Lookup.of(
        create_literal_df(spark, [*values.items(), (None, 7)], "key string, value int"),
        ["key"],
    )
    joined_df = lookup_table.attach(
        create_literal_df(spark, rows, "id int, key string")
    )
    assert_same_rows(
        collect_rows(joined_df), [(i, key, values.get(key)) for i, key in rows]
    )


def test_lookup_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 10_000)
    assert Lookup.of(spark.range(300), ["id"]).is_small
    assert not Lookup.of(
        spark.range(3).withColumn("note", repeat(lit("é"), 2_000)), ["id"]
    ).is_small


def test_large_lookup_distributes_skewed_key_across_partitions(spark, large_scale):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(3_000).withColumn("key", col("id") % 1)
    joined_df = Lookup.of(
        session.range(50).select(col("id").alias("key"), lit(1)), ["key"]
    ).attach(skewed_df)
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1_000
    )


def test_running_totals_restart_in_every_group(spark, either_scale):
    rng = random.Random(0)
    rows = [
        (rng.choice(["a", "a", "b", None]), value, rng.randint(1, 9))
        for value in range(120)
    ]
    df = create_literal_df(spark, rows, "g string, v int, w int").repartition(5)
    expected = [
        (
            g,
            v,
            w,
            sum(w2 for g2, v2, w2 in rows if g2 == g and v2 > v),
            sum(w2 for g2, _, w2 in rows if g2 == g),
        )
        for g, v, w in rows
    ]
    assert_same_rows(
        collect_rows(ordering.with_running_total(df, [desc("v")], col("w"), ["g"])),
        expected,
    )


def test_row_index_is_contiguous_for_any_key_distribution(spark, either_scale):
    keys = [
        -(2**63),
        -1,
        2**63 - 1,
        *range(0, 150, 2),
        *(3**power for power in range(1, 39)),
    ]
    df = create_literal_df(spark, [(key,) for key in keys], "key bigint").repartition(4)
    assert_same_rows(
        collect_rows(ordering.with_row_index(df, "key")), list(enumerate(sorted(keys)))
    )


def test_row_index_avoids_shuffling_rows_for_dense_keys(spark):
    df = spark.range(-9000, 21_000, 3).withColumn(
        "text", sha2(col("id").cast("string"), 512)
    )
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ordering.with_row_index(df, "id").collect()
    )
    assert sorted(row[:2] for row in rows) == list(enumerate(range(-9000, 21_000, 3)))
    assert 0 < shuffle_bytes < 10 * len(rows)


@pytest.mark.parametrize(
    "expected",
    [[(0, 5), (1, 5), (2, 9)], [(None, None), (1, 5), (2, 9)], []],
    ids=["repeated", "null", "none"],
)
def test_row_index_handles_duplicate_keys_null_keys_and_empty_input(spark, expected):
    df = create_literal_df(spark, [(key,) for _, key in expected], "key bigint")
    assert_same_rows(collect_rows(ordering.with_row_index(df, "key")), expected)


def test_tied_rows_share_a_rank(spark, either_scale):
    rows = [(i, 1 if i % 2 else i // 9) for i in range(120)]
    ranked_df = ordering.with_rank(
        create_literal_df(spark, rows, "id int, n bigint"), "rank", "n"
    )
    assert_same_rows(
        collect_rows(ranked_df),
        [(i, n, 1 + sum(other > n for _, other in rows)) for i, n in rows],
    )


def test_single_pass_frequency_tables_distinguish_data_nulls_from_grouping_nulls(
    spark, either_scale
):
    rows = [("a", None, 1), ("a", None, None), (None, 2.0, None)]
    df = create_literal_df(spark, rows, "t string, `d.x` double, i int")
    pair_counts, text_counts, int_counts = build_frequency_tables(
        df, [["t", "d.x"], ["t"], ["i"]]
    )
    assert text_counts is pair_counts and (
        get_frequency_table_size(pair_counts),
        get_frequency_table_size(int_counts),
    ) == (2, 2)
    assert_same_rows(collect_rows(pair_counts), [(None, "a", 2), (2.0, None, 1)])
    assert_same_rows(collect_rows(int_counts), [(1, 1), (None, 2)])


def test_sigma_bounds_are_numerically_stable_with_large_mean_and_small_variance(
    spark, either_scale
):
    rows = [("far", 1e12 + offset) for offset in (-2, -2, 0, 2, 2)] + [
        ("near", value) for value in (1.0, 2.0, 3.0)
    ]
    counts = build_frequency_table(
        create_literal_df(spark, rows, "g string, v double"), ["g", "v"]
    )
    bounds_df = aggregates.sigma_bounds(counts, "v", 3, ["g"])
    assert sorted(collect_rows(bounds_df)) == [
        ("far", 5, 1e12 - 6, 1e12 + 6, True),
        ("near", 3, -1.0, 5.0, True),
    ]


def test_quantiles_and_modes_are_exact(spark, either_scale):
    rng = random.Random(1)
    groups = {
        n: [rng.choice([0.5, round(rng.gauss(0, 3), 1)]) for _ in range(n)]
        for n in (1, 2, 5, 200)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    counts = build_frequency_table(
        create_literal_df(spark, rows, "g int, v double"), ["g", "v"]
    )
    probabilities = {"least": 0.0, "q25": 0.25, "q50": 0.5, "q90": 0.9, "greatest": 1.0}

    quantiles_df = aggregates.quantiles(counts, "v", probabilities, ["g"])
    expected = [
        (g, *np.quantile(values, list(probabilities.values())).tolist())
        for g, values in groups.items()
    ]
    assert_same_rows(collect_rows(quantiles_df), expected)
    expected_modes = [
        (g, Counter(sorted(values)).most_common(1)[0][0])
        for g, values in groups.items()
    ]
    assert_same_rows(collect_rows(aggregates.mode(counts, "v", ["g"])), expected_modes)


def test_weighted_least_squares_matches_numpy(spark):
    points = np.random.default_rng(0).uniform(1, 9, (50, 4)).repeat([1, 3] * 25, axis=0)
    a, b, y, weight = points.T
    sqrt_weight = np.sqrt(weight)
    expected = np.linalg.lstsq(
        np.column_stack([sqrt_weight, a * sqrt_weight, b * sqrt_weight]),
        y * sqrt_weight,
    )[0]
    counts = build_frequency_table(
        create_literal_df(
            spark, points.tolist(), "a double, b double, y double, w double"
        ),
        "abyw",
    )
    fit = aggregates.weighted_least_squares(counts, "y", "a", "b", col("w")).first()
    assert tuple(fit) == pytest.approx((len(points), *expected), rel=1e-4)
