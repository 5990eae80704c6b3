"""Check query plans for scaling problems that small inputs hide: scan counts, column pruning, joins and codegen."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from flagfall.operators import duplicates
from flagfall.plans.green_encoding import prepare_trips
from flagfall.queries.inputs import MONTH, read_csv_lines, green_trips
from flagfall.sources.csv_lines import parse_lines
from flagfall.sources.schemas import GREEN_TRIP
from tests.catalogue import discover_queries

QUERIES = {name: query for name, query, _ in discover_queries()}

# Joins without join keys, Python UDFs, and aggregates that buffer an entire group in one task.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|\b(partial_)?(percentile|median|mode|collect_list)\("
JIT_LIMIT = 8000


def get_query_plan(df, mode="formatted"):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a function that runs a query and concatenates the plans of all its actions and its result."""
    plans = []

    def with_plan_capture(action):
        def wrapper(df, *args):
            plans.append(get_query_plan(df))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint)
    )
    monkeypatch.setattr(DataFrame, "collect", with_plan_capture(DataFrame.collect))
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )

    def run(name):
        result_df = QUERIES[name](spark, small_dir)
        return "\n".join([*plans, get_query_plan(result_df)])

    return run


def get_scanned_columns(plans):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plans)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "green_batch_job",
        "green_staged_job",
        "yellow_batch_job",
        "green_exploration_report",
        "late_trip_merge",
    ],
)
def test_jobs_avoid_unscalable_operators(plans_of, name):
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plans_of(name))


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("green_clean_trips", 3),
        ("monthly_backfill", 5),
        ("outlier_bounds", 1),
        ("outlier_bounds_until_stable", 1),
        ("fare_line_until_stable", 1),
        ("correlation_matrix", 1),
        ("yellow_weekend_routes", 1),
    ],
)
def test_scan_count_does_not_grow_with_rules_months_or_iterations(
    plans_of, name, passes
):
    assert len(get_scanned_columns(plans_of(name))) == passes


def test_repair_scans_only_required_columns(plans_of):
    fit_columns, apply_columns = get_scanned_columns(plans_of("repair_tips"))
    assert fit_columns == ["tip_amount", "payment_type"]
    assert apply_columns == ["row_id", *fit_columns]


@pytest.mark.parametrize("name", ["green_correct_trips", "yellow_clean_trips"])
def test_deduplication_uses_partial_aggregation_before_single_shuffle(plans_of, name):
    plans = plans_of(name)
    assert re.findall(r"partial_m|Arguments: hashpartitioning|Window", plans) == [
        "partial_m",
        "Arguments: hashpartitioning",
    ]


@pytest.mark.parametrize("name", ["green_batch_job", "green_warehouse_report"])
def test_monthly_job_shuffles_full_rows_only_for_duplicate_candidates(
    plans_of, monkeypatch, name
):
    monkeypatch.setattr(duplicates, "ROWS_SHUFFLED_WHOLE", 0)
    plans = plans_of(name)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    assert (
        len(
            [
                columns
                for columns in shuffle_inputs
                if "lpep_dropoff_datetime" in columns
            ]
        )
        == 1
    )
    assert re.search(r"Right keys \[1\]: \[_hash#\w+\]\nJoin type: LeftSemi", plans)


def test_generated_methods_stay_below_jit_limit(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    parsed_df = parse_lines(read_csv_lines(session, awkward_dir), GREEN_TRIP)
    for wide_df in (
        parsed_df,
        prepare_trips(green_trips(session, awkward_dir), MONTH).encoded(),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(wide_df, "codegen")
                    ),
                )
            )
            < JIT_LIMIT
        )
