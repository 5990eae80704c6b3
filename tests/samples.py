"""Test input tables. All trips, locations and geocoder responses are synthetic, and some are deliberately invalid."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flagfall.plans.green_cleaning import CHARGES
from flagfall.runtime.literal import create_literal_df
from flagfall.sources import schemas
from flagfall.sources.tables import SCHEMAS, table_path

HEADER = ",".join(name.replace("_", " ").title() for name in schemas.GREEN_COLUMNS)

LOCATIONS = [
    *(
        "Ashby,Mill",
        "Ashby,Quay",
        "Bexley,Park",
        "Bexley,Docks",
        "ashby,mill",
        "Ashby,Mill ",
        " Ashby,Quay",
    ),
    *(
        "Unknown,Unknown",
        "Bexley,UNKNOWN",
        "Nowhere",
        ",Edge",
        "",
        "NA",
        "A,B,C",
        'The "Old" Pier,Gate #4',
    ),
    *(
        "Back\\slash,\\",
        "Two\nlines,Up\r\nDown",
        "Café,Row",
        "Cafe\u0301,Row",
        "\uff5e,Wide",
        "\U0001f695,Rank",
    ),
    *("\ufdd0", 'Odd\ufdd0"End,\ufdd0'),
]
RARE_PAYMENTS = ("Uknown", "Unknown", "CASH", "Dispute", "Credit_card", "no_charge")


def make_green_trip(row_id, **overrides):
    trip = {
        "row_id": row_id,
        "vendor": "Meter Co., Ltd.",
        "lpep_pickup_datetime": datetime(2018, 11, 5, 16, 30),
        "lpep_dropoff_datetime": datetime(2018, 11, 5, 16, 42),
        "store_and_fwd_flag": "N",
        "rate_type": "Metered",
        "pu_location": "Ashby,Mill",
        "do_location": "Bexley,Park",
        "passenger_count": 1.0,
        "trip_distance": 2.1,
        "fare_amount": 9.1,
        "extra": 0.3,
        "mta_tax": 0.3,
        "tip_amount": 1.1,
        "tolls_amount": 0.7,
        "ehail_fee": None,
        "improvement_surcharge": 0.3,
        "total_amount": 11.8,
        "payment_type": "Credit card",
        "trip_type": "Street-hail",
        "congestion_surcharge": None,
    }
    return trip | overrides


def as_yellow(trip):
    renamed = {name.replace("lpep_", "tpep_"): value for name, value in trip.items()}
    return {name: renamed[name] for name in schemas.YELLOW_TRIPS.names}


def as_csv_line(trip):
    fields = [
        "NaN" if trip[name] != trip[name] else trip[name]
        for name in schemas.GREEN_COLUMNS
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_lines(files):
    """Build ``CSV_LINES`` records from ``{file name: data lines}``, prepending a header to each file."""
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate([HEADER, *texts], 1)
    ]
    return [
        dict(zip(schemas.CSV_LINES.names, (line_id, *line)))
        for line_id, line in enumerate(lines, 1)
    ]


def make_geocoder_response(latitude, longitude):
    return json.dumps(
        {
            "results": [
                {"geometry": {"location": {"lat": latitude, "lng": longitude}}},
                {"other": 1},
            ]
        }
    )


def frame(spark, table_name, records):
    """Create a DataFrame from records using the schema of the named input table."""
    schema = SCHEMAS[table_name]
    return create_literal_df(
        spark,
        [[record[column] for column in schema.names] for record in records],
        schema,
    )


def write_data_dir(folder, **tables):
    """Write each table round-robin to three Parquet files and return the data directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table_dir = Path(table_path(folder, name))
        table_dir.mkdir(parents=True)
        for part in range(3):
            records = tables.get(name, [])[part::3]
            pq.write_table(
                pa.Table.from_pylist(records, to_arrow_schema(schema)),
                table_dir / f"{part}.parquet",
            )
    return str(folder)


def make_edge_case_trips(count, seed):
    """Generate trips with assorted missing and invalid values. Duplicates of one trip make up a third of the rows."""
    rng = random.Random(seed)

    def maybe_vary(default, *alternatives):
        return rng.choice(alternatives) if rng.random() < 0.12 else default

    def maybe_outlier(default, outlier):
        return outlier if rng.random() < 0.012 else default

    # Month and afternoon boundaries, plus an hour skipped by daylight saving time.
    edge_times = [
        datetime(2018, 11, 1),
        datetime(2018, 12, 1),
        datetime(2018, 11, 30, 23, 59, 59, 999_999),
    ]
    edge_times += [
        datetime(2018, 11, 9, 18, 0, 59, 500_000),
        datetime(2018, 11, 9, 18, 1),
        datetime(2018, 11, 4, 0, 30),
    ]
    edge_times += [
        datetime(2018, 12, 31, 7),
        datetime(2017, 11, 3),
        datetime(2018, 10, 31, 23, 59, 59),
    ]
    trips = []
    while len(trips) < count * 2 / 3:
        pickup = maybe_vary(
            datetime(2018, 11, 1) + timedelta(seconds=rng.randrange(30 * 86_400)),
            *edge_times,
        )
        miles = round(rng.expovariate(0.3), 2)
        paid_by_card = rng.random() < 0.5
        trip = make_green_trip(
            0,
            vendor=maybe_vary(
                "Meter Co., Ltd.", "Unknown", "Tick`Tock", "A|B", "meter co., ltd.", ""
            ),
            lpep_pickup_datetime=pickup,
            lpep_dropoff_datetime=pickup
            + timedelta(seconds=maybe_vary(int(miles * 240), -90, 86_400, 0.75, 3_600)),
            store_and_fwd_flag=maybe_vary("N", "Y", "y", "Unknown"),
            rate_type=maybe_vary(
                "Metered", "Airport flat", "Agreed fare", "Agreed_fare"
            ),
            pu_location=rng.choice(LOCATIONS + LOCATIONS[:4] * 8),
            do_location=rng.choice(LOCATIONS + LOCATIONS[:4] * 8),
            passenger_count=maybe_outlier(
                maybe_vary(1.0, 0.0, 2.0, 3.0, 5.0, -2.0, 1.5),
                rng.choice([333.0, -333.0, 40.0]),
            ),
            trip_distance=maybe_outlier(maybe_vary(miles, 0.0, -0.0, -miles), 140.0),
            fare_amount=maybe_vary(
                round(3 + 2.5 * miles + rng.random(), 2), 0.0, 52.0, -7.5
            ),
            extra=maybe_outlier(rng.choice([0.0, 0.5, 1.0, None]), 9.5),
            mta_tax=maybe_outlier(maybe_vary(0.5, 0.0, -0.0), 0.08),
            tip_amount=maybe_outlier(
                round(rng.uniform(0, 5), 2) if paid_by_card else 0.0, 150.0
            ),
            tolls_amount=maybe_outlier(rng.choice([0.0, 0.0, 5.76, 2.56]), 95.0),
            ehail_fee=maybe_vary(None, 0.0, 1.95, -1.95),
            payment_type=maybe_vary(
                "Credit card" if paid_by_card else "Cash", *RARE_PAYMENTS
            ),
            trip_type=maybe_vary("Street-hail", "Dispatch", "DISPATCH", "Unknown"),
        )
        trip["total_amount"] = round(
            sum(trip[name] or 0 for name in CHARGES) + maybe_vary(0, 0.01), 2
        )
        for name in schemas.GREEN_COLUMNS:
            if rng.random() < 0.03:
                trip[name] = (
                    rng.choice([None, math.nan])
                    if name in schemas.GREEN_MEASURES
                    else None
                )
        refund = {
            name: -trip[name]
            for name in (*CHARGES, "total_amount")
            if trip[name] is not None
        }
        resent_trips = maybe_vary(
            [],
            [trip],
            [trip | refund],
            [trip | {"tip_amount": 2.25}],
            [trip | {"extra": math.nan}],
        )
        trips += [trip, *resent_trips]
    trips += [make_green_trip(0)] * (count - len(trips))
    rng.shuffle(trips)
    row_ids = [-(2**63), -5, 2**63 - 1, *rng.sample(range(count * 3), count - 3)]
    return [trip | {"row_id": row_id} for trip, row_id in zip(trips, row_ids)]


def make_edge_case_lines():
    trips = make_edge_case_trips(500, seed=2)
    valid = as_csv_line(make_green_trip(0))
    malformed = [
        *(
            None,
            "",
            HEADER,
            valid + ",",
            valid[:40],
            valid + valid,
            valid.replace('Ltd."', "Ltd."),
            " " + valid,
        ),
        *(
            valid.replace("2018-11-05 16:30:00", time)
            for time in ("2018-11-31 10:00:00", "2018-11-05 24:00:00", "NA")
        ),
        *(
            valid.replace("9.1", fare)
            for fare in ("$9.1", "9.", "1e3", " 9", "+9", '"9"', '"NaN"', "-0", "9\n")
        ),
    ]
    december = [
        trip | {"lpep_pickup_datetime": datetime(2018, 12, 1 + i % 28, i % 24)}
        for i, trip in enumerate(trips)
    ]
    files = {
        "green_2018-11_1.csv": [*map(as_csv_line, trips[:350]), *malformed],
        "green_2018-12_2.csv": [
            as_csv_line(trip) for trip in trips[300:] + december[:200]
        ],
        "green_2018-10_3.csv": [as_csv_line(trip) for trip in trips[:30]],
        "green_2019-05_4.csv": [valid.replace("1.0", "1")],
        "green_2019-06_5.csv": [],
        "undated.csv": [valid],
    }
    headers = [
        ("twice.csv", 'Bad "quote'),
        ("twice.csv", 'A b,"C ""d""",,NA'),
        ("twice.csv", "Later"),
    ]
    extra_lines = [
        {"file_name": name, "line_no": 1, "line_text": text} for name, text in headers
    ]
    extra_lines += [{"file_name": "twice.csv", "line_no": 2, "line_text": '1,"2.5",x,'}]
    extra_lines += [
        {"file_name": "headless_2018-11.csv", "line_no": 7, "line_text": valid}
    ]
    return make_csv_lines(files) + [
        line | {"line_id": 10_000 + i} for i, line in enumerate(extra_lines)
    ]


def make_reversed_records(schema, rows):
    """Assign ascending IDs and return the records reversed, so that file order differs from ID order."""
    return [dict(zip(schema.names, (i, *row))) for i, row in enumerate(rows)][::-1]


def make_edge_case_tables():
    cache = [
        *(
            ("Ashby,Mill", 33.5, -41.5),
            ("Ashby,Mill", 1.0, 1.0),
            ("ashby,mill", 33.5, -41.5),
            ("Nowhere", 0.0, 0.0),
        ),
        *(
            ("Bexley,UNKNOWN", 33.1, -41.1),
            ("A,B,C", None, -41.0),
            ("NA", math.nan, 2.0),
            (None, 5.0, 5.0),
        ),
        *(
            ("Unused,Place", 30.0, -40.0),
            (",Edge", 91.0, 10.0),
            ("Once,unknown", 0.0, 0.0),
        ),
    ]
    responses = [
        ("Ashby,Quay", 200, make_geocoder_response(33.25, -41.75)),
        ("Ashby,Quay", 200, make_geocoder_response(9, 9)),
        ("Bexley,Park", 298, make_geocoder_response(33, -4.2e1)),
        ("Bexley,Docks", 299, make_geocoder_response(33.4, -41.4)),
        ("Bexley,Docks", 200, make_geocoder_response(33.4, -41.4)),
        ("Nowhere", 200, make_geocoder_response(33.6, -41.6)),
        ("Unknown,Unknown", 200, make_geocoder_response(33.7, -41.7)),
        ("", 200, make_geocoder_response(33.8, -41.8)),
        ("Ashby,Mill ", 200, make_geocoder_response("33.9", -41.9)),
        (" Ashby,Quay", 200, make_geocoder_response(33.9, -41.9)[:-3]),
        ("Café,Row", 200, make_geocoder_response(33.9, -41.9) + " trailing"),
        ("Cafe\u0301,Row", None, make_geocoder_response(33.9, -41.9)),
        (
            "Two\nlines,Up\r\nDown",
            200,
            "\n" + make_geocoder_response(-33.9, 138.1) + "\n",
        ),
        ("Back\\slash,\\", 200, "<html></html>"),
        ("\uff5e,Wide", 200, None),
        (
            "\ufdd0",
            200,
            '{"status": "OK", "status": "OK", '
            + make_geocoder_response(33.3, -41.3)[1:],
        ),
        (None, 200, make_geocoder_response(1.0, 1.0)),
        ("Café,Row", 200, make_geocoder_response(0, 0)),
        ("Café,Row", 200, make_geocoder_response(0, 7.5)),
    ]
    return {
        "green_trips": make_edge_case_trips(900, seed=0),
        "yellow_trips": [as_yellow(trip) for trip in make_edge_case_trips(600, seed=1)],
        "green_csv_lines": make_edge_case_lines(),
        "location_cache": make_reversed_records(schemas.LOCATION_CACHE, cache),
        "geocoder_replies": make_reversed_records(schemas.GEOCODER_REPLIES, responses),
    }


def make_zero_variance_tables():
    """Build trips with constant measures (so no bounds, regression or correlation), plus one with null measures."""
    trips = [
        make_green_trip(i, lpep_pickup_datetime=datetime(2018, 11, 1 + i, 17))
        for i in range(27)
    ]
    trips.append(
        dict.fromkeys(trips[0])
        | {"row_id": 99, "lpep_pickup_datetime": datetime(2018, 11, 30)}
    )
    return {
        "green_trips": trips,
        "yellow_trips": [as_yellow(trip) for trip in trips],
        "green_csv_lines": make_csv_lines(
            {"green_2018-11_1.csv": [as_csv_line(trip) for trip in trips]}
        ),
    }
