"""Tests that check sketches against their error bounds and evaluate models on held-out trips."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from flagfall.plans.fare_model import FareModel, evaluate_fare_model
from flagfall.plans.payment_model import PaymentModel, evaluate_payment_model
from flagfall.queries import estimates
from flagfall.queries.inputs import MONTH
from flagfall.sources.schemas import ROUTE_KEY
from flagfall.sources.tables import read_table, table_path
from tests.samples import frame, make_green_trip


@pytest.fixture(
    params=["small_dir", "medium_dir", "awkward_dir", "uniform_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


def fleet(data_dir, name):
    return pd.read_parquet(table_path(data_dir, f"{name}_trips"))


def assert_near_rank(values, estimate, quantile, rank_tolerance):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - rank_tolerance


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    trips = fleet(data_dir, "green")
    rows = estimates.approx_quartiles(spark, data_dir).collect()
    assert len({(row.column_name, row.quartile) for row in rows}) == len(rows) == 33
    for row in rows:
        values = trips[row.column_name].dropna()
        assert row.value_count == len(values)
        if values.empty:
            assert row.estimate is None
        else:
            assert_near_rank(
                values, row.estimate, row.quartile / 4, 0.001 * len(values) + 1
            )


def test_approx_zone_medians_are_within_rank_tolerance(spark, data_dir):
    fares_by_zone = (
        fleet(data_dir, "green")
        .dropna(subset="fare_amount")
        .groupby("pu_location")["fare_amount"]
    )
    rows = estimates.approx_median_fare_by_pickup(spark, data_dir).collect()
    assert {
        row.pu_location: row.fares for row in rows
    } == fares_by_zone.size().to_dict()
    for row in rows:
        assert_near_rank(
            fares_by_zone.get_group(row.pu_location),
            row.median_estimate,
            0.5,
            0.01 * row.fares,
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    trips_by_fleet = {name: fleet(data_dir, name) for name in ("green", "yellow")}
    rows = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 38
    for row in rows:
        values = trips_by_fleet[row.fleet][row.column_name].dropna()
        assert row.non_null == len(values)
        assert abs(row.distinct_estimate - values.nunique()) <= (
            max(0.05 * values.nunique(), 2) if len(values) else 0
        )


def test_frequent_routes_match_routes_meeting_min_support(spark, data_dir):
    counts = pd.concat(
        [fleet(data_dir, name)[list(ROUTE_KEY)] for name in ("green", "yellow")]
    ).value_counts()
    actual = {
        (start, end): trips
        for start, end, trips in estimates.approx_frequent_routes(
            spark, data_dir
        ).collect()
    }
    assert actual == counts[counts >= 0.002 * counts.sum()].to_dict()


def test_fare_model_outperforms_linear_baseline(spark, data_dir):
    trips = fleet(data_dir, "green").query("trip_distance > 0 and fare_amount > 0")
    train = trips.query("'2018-11-01' <= lpep_pickup_datetime < '2018-11-24'")
    holdout = trips.query("'2018-11-24' <= lpep_pickup_datetime < '2018-12-01'")
    predictions = estimates.fare_model(spark, data_dir).toPandas()
    if train["trip_distance"].nunique() < 2:
        assert predictions.empty
        return
    assert sorted(predictions["row_id"]) == sorted(holdout["row_id"])
    assert np.isfinite(predictions["predicted_fare"]).all()
    baseline_fares = np.polyval(
        np.polyfit(train["trip_distance"], train["fare_amount"], 1),
        holdout["trip_distance"],
    )
    baseline_mae = (baseline_fares - holdout["fare_amount"]).abs().mean()
    assert (
        predictions["predicted_fare"] - predictions["fare_amount"]
    ).abs().mean() < baseline_mae


def test_fare_model_recovers_tariffs_despite_outliers(spark):
    rng = random.Random(0)
    pickup = datetime(2018, 11, 5, 16, 30)

    def make_trip(row_id, rate_type, miles, minutes, fare):
        dropoff = None if minutes is None else pickup + timedelta(minutes=minutes)
        overrides = {"trip_distance": miles, "lpep_dropoff_datetime": dropoff}
        return make_green_trip(
            row_id, rate_type=rate_type, fare_amount=fare, **overrides
        )

    features = [(rng.uniform(1, 9), rng.randint(10, 40)) for _ in range(200)]
    train_trips = [
        make_trip(0, "Metered", miles, minutes, 3 + 2 * miles + 0.5 * minutes)
        for miles, minutes in features
    ]
    train_trips += [
        make_trip(0, "Flat", miles, minutes, 46.0) for miles, minutes in features[:30]
    ]
    train_trips += [
        make_trip(0, "Metered", 2.0, 10, 90_000.0),
        make_trip(0, "Metered", 5_000.0, 9, 11.5),
    ]
    model = FareModel.fit(frame(spark, "green_trips", train_trips))

    test_trips = [
        make_trip(1, "Metered", 4.0, 20, None),
        make_trip(2, "Flat", 4.0, 20, None),
        make_trip(3, "Unseen", 4.0, 20, None),
    ]
    test_trips += [
        make_trip(4, None, 4.0, None, None),
        make_trip(5, "Metered", 1e300, 18, None),
    ]
    predictions = model.predict(frame(spark, "green_trips", test_trips)).orderBy(
        "row_id"
    )
    fares = [row.predicted_fare for row in predictions.collect()]
    assert fares == pytest.approx([21, 46, 21, 20, 20], abs=0.2)


def test_payment_model_outperforms_majority_class_baseline(spark, data_dir):
    trips = fleet(data_dir, "green").replace({"payment_type": {"Uknown": "Unknown"}})
    is_train = trips["payment_type"].notna() & (
        trips["lpep_pickup_datetime"] < "2018-11-24"
    )
    predictions = estimates.payment_type_model(spark, data_dir).toPandas()
    if not is_train.any():
        assert predictions.empty
        return
    train_labels = trips.loc[is_train, "payment_type"]
    assert sorted(predictions["row_id"]) == sorted(trips.loc[~is_train, "row_id"])
    assert predictions["predicted_type"].isin(train_labels).all()
    labelled = predictions.dropna(subset="payment_type")
    baseline = (labelled["payment_type"] == train_labels.mode()[0]).mean()
    accuracy = (labelled["payment_type"] == labelled["predicted_type"]).mean()
    assert accuracy > baseline or accuracy == baseline == 1


def test_payment_model_learns_rarest_of_many_classes(spark):
    common = [
        make_green_trip(0, payment_type=f"Type {n}", tip_amount=0.0)
        for n in range(40)
        for _ in range(50 - n // 4)
    ]
    rare = [make_green_trip(0, payment_type="Rare", tip_amount=2.0)] * 30
    model = PaymentModel.fit(frame(spark, "green_trips", common + rare))
    assert (
        model.predict(frame(spark, "green_trips", rare[:1])).first().predicted_type
        == "Rare"
    )


def test_fare_and_payment_evaluations_report_scores(spark, small_dir, tmp_path):
    trips = read_table(spark, small_dir, "green_trips")
    split_date = date(2018, 11, 24)
    fare_scores = evaluate_fare_model(
        trips, MONTH, split_date, str(tmp_path / "fares")
    ).scores
    assert (
        0
        < fare_scores["model_mean_absolute_error"]
        < fare_scores["line_mean_absolute_error"]
    )
    payment_scores = evaluate_payment_model(
        trips, split_date, str(tmp_path / "payments")
    ).scores
    assert (
        0 < payment_scores["commonest_type_accuracy"] < payment_scores["model_accuracy"]
    )
