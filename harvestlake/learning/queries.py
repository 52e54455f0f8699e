"""Query entry points that run the ML models against a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from harvestlake.learning import (
    cancellations,
    categories,
    forecast,
    recommendations,
    segments,
)
from harvestlake.sources.tables import Tables

TRAINING_CUTOFF = date(2024, 1, 1)


def forecast_weekly_exports(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return one-week-ahead shipment forecasts for each lane, alongside the actuals."""
    return forecast.forecast_weekly_exports(Tables(spark, data_dir)["exports"], cutoff)


def predict_cancellations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted cancellation risk per lane and week, alongside the actual outcome."""
    return cancellations.predict_cancellations(
        Tables(spark, data_dir)["exports"], cutoff
    )


def suggest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each commodity based on the other commodities' curated labels."""
    tables = Tables(spark, data_dir)
    return categories.suggest_categories(tables["commodities"], tables["categories"])


def segment_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster destinations into five segments by the mix of categories they buy."""
    tables = Tables(spark, data_dir)
    return segments.segment_destinations(tables["exports"], tables["categories"])


def recommend_destinations(
    spark: SparkSession, data_dir: str, last_market_year: int = 2022
) -> DataFrame:
    """Recommend the top ten new destinations for each commodity."""
    exports = Tables(spark, data_dir)["exports"]
    return recommendations.recommend_destinations(exports, last_market_year)
