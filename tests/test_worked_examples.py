"""Check the analysis queries against hand-calculated results for five synthetic trips.

Every fare is 3 plus 2 per mile and every total is correct, so cleaning makes no corrections.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from flagfall.queries import cleaning, deliveries, geocoding, green_analyses, yellow
from flagfall.sources.schemas import LOCATION_CACHE
from tests.compare import assert_same_rows, collect_rows
from tests.samples import (
    as_csv_line,
    make_csv_lines,
    as_yellow,
    make_green_trip,
    make_reversed_records,
    write_data_dir,
)

# Fields: (day, hour, minute), pickup, dropoff, miles, tip, passengers, payment type, trip type. Nov 3-4 is a weekend.
TRIPS = [
    ((3, 16, 0), "Ash,Mill", "Bex,Park", 1.0, 1.0, 1.0, "Credit_card", "Street-hail"),
    ((3, 18, 0), "Ash,Mill", "Bex,Park", 2.0, 3.0, 3.0, "credit card", "Street-hail"),
    ((4, 18, 1), "Bex,Park", "Ash,Mill", 3.0, 0.0, 1.0, "Cash", "Dispatch"),
    ((5, 15, 59), "Bex,Park", "ash, mill", 6.0, 1.0, 2.0, "Cash", "Dispatch"),
    ((6, 9, 0), "Cob,Quay", "Bex,Park", 4.0, 1.0, None, "no_charge", None),
]

EXPECTED_RESULTS = [
    (
        green_analyses.longest_trips,
        "position row_id",
        [(1, 3), (2, 4), (3, 2), (4, 1), (5, 0)],
    ),
    (
        green_analyses.fare_by_payment_label,
        "*",
        [("Credit Card", 6), ("Cash", 12), ("No Charge", 11)],
    ),
    (
        green_analyses.city_tip_extremes,
        "*",
        [("most", "Ash", 2), ("least", "Bex", 0.5)],
    ),
    (green_analyses.busiest_weekend_destination, "*", [("Bex,Park", 2)]),
    (green_analyses.longest_trip_type, "*", [("Dispatch", 4.5)]),
    (green_analyses.late_afternoon_fare, "*", [(6,)]),
    (
        green_analyses.trips_by_weekday,
        "*",
        [("Saturday", 2), ("Sunday", 1), ("Monday", 1), ("Tuesday", 1)],
    ),
    (green_analyses.distance_by_day_type, "*", [("Weekend", 2), ("Weekday", 5)]),
    (
        green_analyses.averages_by_passenger_count,
        "*",
        [(1, 2 / 3, 9), (2, 1, 16), (3, 3, 10)],
    ),
    (yellow.yellow_distance_by_weekend, "*", [("Weekend", 2), ("Weekday", 5)]),
    (yellow.yellow_total_for_groups, "*", [(10,)]),
    (yellow.yellow_tip_single_vs_multiple, "*", [("Single", 0.5), ("Multiple", 2)]),
    (
        geocoding.unresolved_locations,
        "*",
        [("ash, mill", "failed", 1, "Ash,Mill"), ("Cob,Quay", "missing", 1, None)],
    ),
    (
        deliveries.resent_trips_by_file,
        "*",
        [("a.csv", 3, 2, 1, 0), ("b.csv", 2, 1, 0, 1)],
    ),
    (
        cleaning.cleaning_impact,
        "filled replaced sum_before sum_after",
        [
            (1, 0, 7, 8),
            (0, 0, 16, 16),
            (0, 0, 47, 47),
            (0, 0, 6, 6),
            (0, 0, 53, 53),
            *[(5, 0, 0, 0)] * 2,
        ]
        + [(0, 0, 0, 0)] * 4,
    ),
]


def make_trip(
    row_id,
    day_hour_minute,
    pickup,
    dropoff,
    miles,
    tip,
    passengers,
    payment_type,
    trip_type,
):
    return make_green_trip(
        row_id,
        lpep_pickup_datetime=datetime(2018, 11, *day_hour_minute),
        pu_location=pickup,
        do_location=dropoff,
        trip_distance=miles,
        fare_amount=3 + 2 * miles,
        tip_amount=tip,
        total_amount=3 + 2 * miles + tip,
        passenger_count=passengers,
        payment_type=payment_type,
        trip_type=trip_type,
        **dict.fromkeys(
            ["extra", "mta_tax", "tolls_amount", "improvement_surcharge"], 0.0
        ),
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently and yield their futures. The input includes a duplicate of the first trip."""
    trips = [
        make_trip(row_id, *values) for row_id, values in enumerate([*TRIPS, TRIPS[0]])
    ]
    first, second, third = map(as_csv_line, trips[:3])
    cache_rows = [
        ("Ash,Mill", 33.0, -41.0),
        ("Bex,Park", 34.0, -42.0),
        ("Cob,Quay", None, None),
    ]
    data_dir = write_data_dir(
        tmp_path_factory.mktemp("worked"),
        green_trips=trips,
        yellow_trips=list(map(as_yellow, trips)),
        green_csv_lines=make_csv_lines(
            {"a.csv": [first, first, second], "b.csv": [second, third]}
        ),
        location_cache=make_reversed_records(LOCATION_CACHE, cache_rows),
    )

    def run_query(query, columns):
        return collect_rows(query(spark, data_dir).select(*columns.split()))

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query, columns)
            for query, columns, _ in EXPECTED_RESULTS
        }


@pytest.mark.parametrize(
    "answer", EXPECTED_RESULTS, ids=lambda answer: answer[0].__name__
)
def test_query_returns_expected_rows(results, answer):
    query, _, expected_rows = answer
    assert_same_rows(results[query].result(), expected_rows)
