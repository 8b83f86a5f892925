"""Tests that models beat a naive baseline on held-out rows and that held-out labels do not leak into training."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoodscope.models.features import is_held_out
from hoodscope.models.forecast import forecast_checkins, forecast_checkins_query
from hoodscope.models.inspections import predict_low_grade, predict_low_grade_query
from hoodscope.models.linkage import learned_permit_linkage
from hoodscope.models.listings import (
    predict_missing_categories,
    predict_missing_categories_query,
    predict_stars,
    predict_stars_query,
)
from hoodscope.models.segments import neighborhood_segments_query
from hoodscope.plans.checkins.activity import count_neighborhood_checkins
from hoodscope.sources.tables import read_table, read_tables
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import checkins, make_table_df, june, listing, permit


def test_star_predictions_beat_mean_baseline(spark, large_lake):
    predictions = predict_stars_query(spark, large_lake).toPandas()
    test = predictions[predictions.is_test].dropna()
    error = np.linalg.norm(test.stars - test.expected_stars)
    assert predictions.expected_stars.between(1, 5).all()
    assert error <= 0.97 * np.linalg.norm(
        test.stars - predictions[~predictions.is_test].stars.mean()
    )


def test_category_predictions_beat_majority_class_baseline(spark, large_lake):
    predictions = predict_missing_categories_query(spark, large_lake).toPandas()
    test = predictions[predictions.is_test].dropna()
    assert predictions.predicted.notna().all()
    assert (test.predicted == test.amenity).mean() >= test.amenity.value_counts(
        normalize=True
    ).max() + 0.2


def test_low_grade_model_meets_auc_and_calibration_thresholds(spark, large_lake):
    predictions = predict_low_grade_query(spark, large_lake).toPandas()
    test = predictions[predictions.is_test]
    score_diffs = (
        test[test.low_grade].probability.to_numpy()[:, None]
        - test[~test.low_grade].probability.to_numpy()
    )
    assert predictions.probability.between(0, 1).all()
    assert np.mean(np.sign(score_diffs) + 1) / 2 >= 0.58
    assert test.probability.mean() == pytest.approx(test.low_grade.mean(), abs=0.12)


@pytest.mark.parametrize(
    ("model", "answer", "forged", "estimate"),
    [
        (predict_stars, "stars", 1.0, "expected_stars"),
        (predict_missing_categories, "categories", "Bars", "predicted"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, lake, model, answer, forged, estimate
):
    business_df = read_table(spark, lake, "business")
    relabeled_df = business_df.withColumn(
        answer, F.when(is_held_out(), forged).otherwise(F.col(answer))
    )
    assert_same_rows(
        *(
            model(df).select("business_id", estimate)
            for df in (business_df, relabeled_df)
        )
    )


def test_future_inspections_do_not_leak_into_training(spark, lake):
    business_df, snapshots_df = read_tables(
        spark, lake, "business", "restaurant_snapshot"
    )
    is_future_pass = (F.col("date_current") >= june(1)) & (
        F.col("current_grade") == "A"
    )
    relabeled_df = snapshots_df.withColumn(
        "current_grade", F.when(is_future_pass, "X").otherwise(F.col("current_grade"))
    )
    predictions = (
        predict_low_grade(business_df, df, june(1)).drop("low_grade")
        for df in (snapshots_df, relabeled_df)
    )
    assert_same_rows(*predictions)


@pytest.mark.parametrize(
    "known", [{}, {"stars": None, "categories": None}], ids=["one answer", "no answer"]
)
def test_listing_models_handle_constant_or_missing_labels(spark, known):
    business_df = make_table_df(
        spark, "business", [listing(f"b{i}", **known) for i in range(20)]
    )
    assert (
        predict_stars(business_df).where("expected_stars BETWEEN 1 AND 5").count() == 20
    )
    assert (
        predict_missing_categories(business_df).where("predicted IS NOT NULL").count()
        == 20
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_lake):
    inputs = read_tables(spark, large_lake, "business", "checkin")
    daily_counts = {
        row[:4]: row[4]
        for row in collect_sorted_rows(
            count_neighborhood_checkins(*inputs, day=F.to_date("checkin_time"))
        )
    }
    rows = collect_sorted_rows(forecast_checkins_query(spark, large_lake))
    first_day = min(row[3] for row in rows)

    def predict_seasonal_naive(key, day):
        return daily_counts.get(
            (*key, first_day + timedelta(days=(day - first_day).days % 7 - 7)), 0
        )

    error = sum(abs(actual - forecast) for *_, actual, forecast in rows)
    assert error <= sum(
        abs(actual - predict_seasonal_naive(key, day)) for *key, day, actual, _ in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    saturdays = [
        str(datetime(2019, 6, 1, 20) - timedelta(weeks=weeks)) for weeks in range(52)
    ]
    rows = [
        checkins("b1", *saturdays * 10),
        checkins("b1", *["2019-06-04 12:00:00"] * 500),
    ]
    result_df = forecast_checkins(
        make_table_df(spark, "business", [listing("b1")]),
        make_table_df(spark, "checkin", rows),
        june(3),
        days=7,
    )
    expected = [
        (june(day), 500 * (day == 4), 10.0 * (day == 8)) for day in range(3, 10)
    ]
    assert_same_rows(result_df.select("checkin_date", "actual", "forecast"), expected)


def test_segments_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, large_lake
):
    result = neighborhood_segments_query(spark, large_lake).toPandas()
    points = result[["bar_share", "restaurant_share", "salon_share", "rating"]]
    centroids = points.groupby(result.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.mean(sq_distances.argmin(axis=1) == result.segment) >= 0.95
    assert (
        sq_distances[result.index, result.segment].sum()
        <= 0.65 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_linkage_matches_misspelled_permits_and_disambiguates_chain_branches(spark):
    """The data is synthetic, so the ground truth is known. A third of the records are one chain in one postal code."""
    rng, listings, permits = Random(1), [], []
    for i in range(900):
        random_name = f"{''.join(rng.choices('abcdefghijklmnop', k=8))} {rng.choice(['Grill', 'Café', 'Deli'])}"
        name, street = (
            random_name if i % 3 else "Taco Hut"
        ), f"{i} North {rng.choice(['Oak', 'Elm', 'Ash'])}"
        coords = {
            "latitude": 36 + rng.uniform(0, 0.1),
            "longitude": -115 + rng.uniform(0, 0.1),
        }
        noisy_coords = {
            axis: round(Decimal(degrees + rng.uniform(0, 0.0002)), 8)
            for axis, degrees in coords.items()
        }
        name_variant = rng.choice(
            [name.upper(), f"{name} #12", name[:-1], name.replace("é", "e")]
        )
        permits.append(
            permit(
                str(i),
                restaurant_name=name_variant,
                address=f"{street} St.",
                **noisy_coords,
            )
        )
        if i < 750:
            listings.append(
                listing(str(i), name=name, address=f"{street} Street", **coords)
            )
    food_court_names = [
        "Golden Wok",
        "Red Dragon",
        "Golden Dragon",
        *["Juice Stop"] * 5,
    ]
    listings += [
        listing(f"court{i}", name=name) for i, name in enumerate(food_court_names)
    ]
    food_court_location = {
        "address": "1 Main St",
        "latitude": Decimal(36),
        "longitude": Decimal(-115),
    }
    permits += [
        permit(name, restaurant_name=name, **food_court_location)
        for name in ("Golden Dragon #2", "Juice Stop")
    ]

    result_df = learned_permit_linkage(
        make_table_df(spark, "business", listings),
        make_table_df(spark, "restaurant_snapshot", permits),
    )
    unique_match, ambiguous_match = (
        result_df.where("permit_number > 'A'").orderBy("permit_number").collect()
    )
    assert (unique_match.business_id, unique_match.linked) == ("court2", True)
    assert ambiguous_match.probability == pytest.approx(0.2, abs=0.01)
    result_df = result_df.where("permit_number < 'A'")
    links = collect_sorted_rows(
        result_df.where("linked").select("permit_number", "business_id")
    )
    true_positives = sum(
        permit_number == business_id for permit_number, business_id in links
    )
    assert true_positives >= 0.98 * 750
    assert true_positives >= 0.98 * len(links)
