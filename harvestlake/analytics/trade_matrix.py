"""Project one year's trade onto another year's totals using iterative proportional fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.analytics.tonnage import total_tons, filter_weight_shipments
from harvestlake.folders import materialize, staging_area
from harvestlake.functions.times import in_year
from harvestlake.operators.labels import Lookups
from harvestlake.operators.lane_matrix import LaneMatrix, per_commodity
from harvestlake.operators.rows import filter_not_null
from harvestlake.operators.shipments import shipments
from harvestlake.plans.models import build_yearly_fact
from harvestlake.schemas import LANE, WEEK


def balance_trade_matrix(
    exports: DataFrame,
    lookups: Lookups,
    categories: DataFrame,
    base_year: int,
    target_year: int,
    num_iterations: int = 20,
) -> DataFrame:
    """Scale each lane's ``base_year`` tonnage to match the ``target_year`` marginal totals.

    Each iteration scales to the commodity totals, then to the country totals. A difference between
    ``actualTons`` and ``fittedTons`` indicates a shift in trade not explained by overall growth.
    Commodity factors are derived from the cells, so the only iteration state is one factor per
    country.
    """
    filtered_exports = exports.filter(
        in_year(WEEK, base_year) | in_year(WEEK, target_year)
    )
    # Exclude returned goods at the record level, before the yearly aggregation.
    fact = build_yearly_fact(
        shipments(filtered_exports, "countryCode"), lookups, categories
    )
    with staging_area(exports.sparkSession) as staging_dir:
        lanes = materialize(
            _aggregate_base_and_target_tons(fact, base_year, target_year), staging_dir
        )
        return _run_proportional_fitting(lanes, num_iterations, staging_dir)


def _run_proportional_fitting(
    lanes: DataFrame, num_iterations: int, staging_dir: str
) -> DataFrame:
    initial_factors = (
        lanes.groupBy("countryCode")
        .agg(F.sum("actualTons").alias("countryTarget"), F.lit(1.0).alias("factor"))
        .filter("countryTarget > 0")
    )
    with_targets = lanes.withColumn(
        "commodityTarget", per_commodity(F.sum("actualTons"))
    )

    with LaneMatrix(
        filter_not_null(with_targets, "baseTons").filter("commodityTarget > 0"),
        staging_dir,
    ) as matrix:
        cells = matrix.with_values(
            matrix.iterate(initial_factors, _update_country_factors, num_iterations - 1)
        )
        final_factors = _update_country_factors(cells).select(
            "countryCode", F.col("factor").alias("finalFactor")
        )
        fitted_tons = F.col("fitted") * (F.col("finalFactor") / F.col("factor"))
        return materialize(
            _scale_to_commodity_targets(cells)
            .join(matrix.hinted(final_factors), "countryCode")
            .select(*LANE, "baseTons", "actualTons", fitted_tons.alias("fittedTons"))
        )


def _aggregate_base_and_target_tons(
    fact: DataFrame, base_year: int, target_year: int
) -> DataFrame:
    year, tons = F.col("reportingYear"), F.col("tons")
    return (
        filter_weight_shipments(fact)
        .groupBy(*LANE, year)
        .agg(total_tons())
        .groupBy(*LANE)
        .agg(
            F.max(F.when(year == base_year, tons)).alias("baseTons"),
            F.max(F.when(year == target_year, tons).otherwise(0.0)).alias("actualTons"),
        )
    )


def _scale_to_commodity_targets(cells: DataFrame) -> DataFrame:
    scaled_tons = F.col("baseTons") * F.col("factor")
    share = scaled_tons / per_commodity(F.sum(scaled_tons))
    return cells.withColumn("fitted", share * F.col("commodityTarget"))


def _update_country_factors(cells: DataFrame) -> DataFrame:
    factor = F.max("factor") * (F.col("countryTarget") / F.sum("fitted"))
    by_country = _scale_to_commodity_targets(cells).groupBy(
        "countryCode", "countryTarget"
    )
    return by_country.agg(factor.alias("factor"))
