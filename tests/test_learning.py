"""ML models: holdout accuracy, target leakage and robustness to edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from harvestlake.learning import queries
from harvestlake.statements import load_statement
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    read_table,
    record,
    write_tables,
)

PREDICTION_QUERIES = [queries.forecast_weekly_exports, queries.predict_cancellations]


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_every_holdout_week_has_valid_prediction(spark, data_dir, query):
    result = query(spark, data_dir)
    *observed_cols, prediction_col = result.columns
    expected = (
        connect_duckdb(data_dir)
        .sql(load_statement("held_out_weeks"))
        .select(*observed_cols)
    )
    assert_rows_equal(result.select(*observed_cols), expected.fetchall())
    upper_bound = 1 if prediction_col == "risk" else math.inf
    assert all(
        0 <= value < upper_bound for (value,) in result.select(prediction_col).collect()
    )


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
def test_predictions_have_no_leakage_from_current_or_future_weeks(
    spark, data_root, tmp_path, query
):
    cutoff = datetime(2024, 5, 2)
    exports = read_table(data_root / "sf0.001", "exports")
    for row in exports:
        if row["weekEndingDate"] and row["weekEndingDate"] >= cutoff:
            row.update(weeklyExports=10**9, outstandingSales=7)
            row.update(grossNewSales=9, currentMYNetSales=0)

    def predict_through_cutoff(input_dir):
        result = query(spark, input_dir)
        predictions = result.select(*result.columns[:3], result.columns[-1])
        return predictions.where(f"weekEndingDate <= TIMESTAMP_NTZ '{cutoff}'")

    perturbed = predict_through_cutoff(write_tables(tmp_path, exports=exports))
    assert_rows_equal(
        perturbed, predict_through_cutoff(data_root / "sf0.001").collect()
    )


@pytest.mark.parametrize("query", PREDICTION_QUERIES)
@pytest.mark.parametrize("first_week", [48, 51, 60])
def test_predictions_are_finite_without_usable_training_data(
    spark, tmp_path, query, first_week
):
    exports = [
        record(when=n, shipped=5 if n == 51 else None) for n in range(first_week, 63)
    ]
    result = query(spark, write_tables(tmp_path, exports=exports)).collect()
    assert result and all(math.isfinite(row[-1]) for row in result)


def test_forecast_beats_naive_baseline(spark, data_root):
    predictions = queries.forecast_weekly_exports(
        spark, data_root / "sf0.01"
    ).toPandas()
    errors = (
        predictions[["forecast", "previousActual"]]
        .sub(predictions.actual, axis=0)
        .abs()
    )
    total_errors = (
        errors.groupby(predictions.commodityCode).sum().query("previousActual > 0")
    )
    assert (total_errors.forecast / total_errors.previousActual).median() <= 0.7


def test_cancellation_risk_meets_auc_threshold(spark, data_root):
    predictions = queries.predict_cancellations(spark, data_root / "sf0.01").toPandas()
    positives = predictions.cancelled.sum()
    concordant_pairs = (
        predictions.risk.rank()[predictions.cancelled].sum()
        - positives * (positives + 1) / 2
    )
    assert concordant_pairs / positives / (len(predictions) - positives) >= 0.73


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.9)])
def test_category_suggestions_meet_accuracy_threshold(
    spark, data_root, scale, accuracy
):
    rows = queries.suggest_categories(spark, data_root / scale).collect()
    codes = {
        row["commodityCode"] for row in read_table(data_root / scale, "commodities")
    }
    assert sorted(row.commodityCode for row in rows) == sorted(codes - {None})
    assert all(row.suggested is not None and 0 <= row.confidence <= 1 for row in rows)
    assert (
        np.mean([row.suggested == row.category for row in rows if row.category])
        >= accuracy
    )


def test_category_suggestions_have_no_target_leakage(spark, tmp_path):
    commodities = [
        (1, "Red WHEAT", 1),
        (2, "soft wheat", 1),
        (3, "Beef", 2),
        (4, None, None),
    ]
    other_labels = [
        (2, None, "Grain"),
        (3, None, "Meat"),
        (4, None, "Meat"),
        (4, None, "Grain"),
    ]

    def get_suggestions(name, categories):
        input_dir = write_tables(
            tmp_path / name, commodities=commodities, categories=categories
        )
        rows = queries.suggest_categories(spark, input_dir).collect()
        return {row.commodityCode: row for row in rows}

    results = [
        get_suggestions(label, [(1, None, label), *other_labels])
        for label in ("Grain", "Meat", "Alone")
    ]
    assert {result[1][2:] for result in results} == {
        ("Grain", results[0][1].confidence)
    }
    assert results[0][4].category is None and results[0][4].suggested == "Grain"
    assert {row[1:] for row in get_suggestions("none", []).values()} == {
        (None, None, None)
    }


def compute_reference_profiles(input_dir):
    pairs = connect_duckdb(input_dir).sql(load_statement("categorised_shipments")).df()
    counts = pd.crosstab(pairs.countryCode, pairs.category)
    return counts.div(counts.sum(axis=1), axis=0), counts.sum(axis=1)


def test_each_country_is_assigned_to_nearest_centroid(spark, data_dir):
    profiles, shipments = compute_reference_profiles(data_dir)
    result = (
        queries.segment_destinations(spark, data_dir)
        .toPandas()
        .set_index("countryCode")
    )
    assert result.shipments.to_dict() == shipments.to_dict()
    centroids = profiles.groupby(result.segment).mean()
    for country, row in result.iterrows():
        distances = ((centroids - profiles.loc[country]) ** 2).sum(axis=1)
        assert row.segment in range(5)
        assert row.distance == pytest.approx(distances[row.segment], abs=1e-9)
        assert row.distance <= distances.min() + 1e-6


def test_segments_have_lower_inertia_than_single_cluster(spark, data_root):
    profiles, _ = compute_reference_profiles(data_root / "sf0.1")
    result = queries.segment_destinations(spark, data_root / "sf0.1").toPandas()
    assert (
        result.distance.sum()
        <= 0.7 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def split_purchases(input_dir):
    first_purchases = (
        connect_duckdb(input_dir).sql(load_statement("first_purchases")).fetchall()
    )
    train_pairs = {
        (commodity, country)
        for commodity, country, year in first_purchases
        if year <= 2022
    }
    return train_pairs, {row[:2] for row in first_purchases} - train_pairs


def test_recommends_up_to_ten_new_countries_per_commodity(spark, data_dir):
    train_pairs, _ = split_purchases(data_dir)
    countries = {pair[1] for pair in train_pairs}
    buyer_counts = Counter(pair[0] for pair in train_pairs)
    recommendations = defaultdict(list)
    for row in sorted(queries.recommend_destinations(spark, data_dir).collect()):
        assert (
            row.countryCode in countries
            and (row.commodityCode, row.countryCode) not in train_pairs
        )
        recommendations[row.commodityCode].append((-row.score, row.countryCode))
        assert row.place == len(recommendations[row.commodityCode])
    assert recommendations.keys() <= buyer_counts.keys()
    for commodity, count in buyer_counts.items():
        assert len(recommendations[commodity]) == min(10, len(countries) - count)
        assert recommendations[commodity] == sorted(set(recommendations[commodity]))


def test_recommendations_meet_holdout_recall_threshold(spark, data_root):
    train_pairs, holdout_pairs = split_purchases(data_root / "sf0.1")
    commodities, countries = map(set, zip(*train_pairs))
    eligible_pairs = {
        pair
        for pair in holdout_pairs
        if pair[0] in commodities and pair[1] in countries
    }
    result = queries.recommend_destinations(spark, data_root / "sf0.1")
    recommendations = set(
        map(tuple, result.select("commodityCode", "countryCode").collect())
    )
    assert len(eligible_pairs & recommendations) >= 0.4 * len(eligible_pairs)
