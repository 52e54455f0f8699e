"""Request paths for the export and energy services, relative to their base URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export service path templates, and list endpoints mapped to their target tables.
SLICE_PATH = "exports/commodityCode/%d/allCountries/marketYear/%d"
SERIES_PATH = "exports/commodityCode/%d/countryCode/%d/marketYear/%d"
CATALOG_ENDPOINT = "datareleasedates"
LOOKUP_ENDPOINTS = {
    "commodities": "commodities",
    "countries": "countries",
    "regions": "regions",
    "unitsOfMeasure": "units",
}
LIST_ENDPOINTS = {**LOOKUP_ENDPOINTS, CATALOG_ENDPOINT: "release_catalog"}


def slice_path() -> Column:
    """Build the request path for the row's commodity and market year across all countries."""
    return F.format_string(SLICE_PATH, "commodityCode", "marketYear")


def series_path() -> Column:
    """Build the request path for the row's commodity, country and market year."""
    return F.format_string(SERIES_PATH, "commodityCode", "countryCode", "marketYear")


def route_description_path(route: Column) -> Column:
    """Build the request path for an energy route's metadata."""
    return F.format_string("v2/%s/", route)


def route_data_path(route: Column, fields: Column) -> Column:
    """Build the request path for an energy route's data, limited to the ``fields`` array."""
    query_params = F.transform(fields, lambda field: F.concat(F.lit("data[]="), field))
    return F.format_string("v2/%s/data?%s", route, F.array_join(query_params, "&"))
