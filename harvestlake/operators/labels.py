"""Lookup joins that enrich export records with names and categories.

Null join keys never match, and duplicate lookup keys fan out the matching records. No join hints
are used because the commodity and category lookups grow with the data. Spark broadcasts a lookup
while its files are under the broadcast threshold and otherwise shuffles, splitting hot keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import fits_broadcast, materialize

# Default labels used in published tables when a lookup provides no name.
NO_COMMODITY = "No Commodity Name"
NO_COUNTRY = "No Country Name"
NO_REGION = "No region Name"
NO_UNIT = "no unit name"

_CATEGORY_COLUMNS = ("commodityCode", "category", "categoryTotalMarker")


class Lookups(NamedTuple):
    """The four lookup tables for the codes in export records."""

    commodities: DataFrame
    countries: DataFrame
    regions: DataFrame
    units: DataFrame


def with_commodity(records: DataFrame, commodities: DataFrame) -> DataFrame:
    """Add ``commodityName`` and the commodity's default unit as ``defaultUnitId``."""
    lookup = commodities.select(
        "commodityCode", "commodityName", F.col("unitId").alias("defaultUnitId")
    )
    return records.join(lookup, "commodityCode", "left").fillna(
        {"commodityName": NO_COMMODITY}
    )


def with_country(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``countryName`` and the country's unvalidated region ID as ``countryRegionId``."""
    lookup = countries.select(
        "countryCode",
        F.col("countryDescription").alias("countryName"),
        F.col("regionId").alias("countryRegionId"),
    )
    return records.join(lookup, "countryCode", "left").fillna(
        {"countryName": NO_COUNTRY}
    )


def with_region(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``regionName`` and ``regionId`` (null if unmatched). Call after :func:`with_country`."""
    lookup = regions.select("regionId", "regionName")
    joined_df = records.join(
        lookup, F.col("countryRegionId") == F.col("regionId"), "left"
    )
    return joined_df.drop("countryRegionId").fillna({"regionName": NO_REGION})


def with_unit(records: DataFrame, units: DataFrame) -> DataFrame:
    """Add the lowercase ``unitName``. Call after :func:`with_commodity`.

    A null ``unitId`` falls back to the commodity's default unit; an unmatched one gets ``NO_UNIT``.
    """
    lookup = units.select(
        F.col("unitId").alias("unitKey"), F.lower("unitNames").alias("unitName")
    )
    joined_df = records.join(
        lookup, F.coalesce("unitId", "defaultUnitId") == F.col("unitKey"), "left"
    )
    return joined_df.drop("unitKey", "defaultUnitId").fillna({"unitName": NO_UNIT})


def with_labels(records: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the commodity, country, region and unit names. No record is dropped."""
    return _with_country_region_and_unit(
        with_commodity(records, lookups.commodities), lookups
    )


def _with_country_region_and_unit(records: DataFrame, lookups: Lookups) -> DataFrame:
    enriched_df = with_region(with_country(records, lookups.countries), lookups.regions)
    return with_unit(enriched_df, lookups.units)


def with_category(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` and ``categoryTotalMarker``, dropping commodities that are not listed."""
    return records.join(categories.select(*_CATEGORY_COLUMNS), "commodityCode")


def with_labels_and_category(
    records: DataFrame, lookups: Lookups, categories: DataFrame
) -> DataFrame:
    """Apply :func:`with_labels` and :func:`with_category`, shuffling the records at most once.

    If neither commodities nor categories can be broadcast, they are joined to each other first.
    Handling commodity skew in two consecutive joins would require a shuffle for each.
    """
    if fits_broadcast(categories) or fits_broadcast(lookups.commodities):
        return with_category(with_labels(records, lookups), categories)
    combined_lookup = materialize(
        with_commodity(categories.select(*_CATEGORY_COLUMNS), lookups.commodities)
    )
    return _with_country_region_and_unit(
        records.join(combined_lookup, "commodityCode"), lookups
    )


def exclude_category_totals(categorised_df: DataFrame) -> DataFrame:
    """Filter out commodities that are totals of other commodities, to avoid double counting."""
    return categorised_df.filter(F.col("categoryTotalMarker").isNull())
