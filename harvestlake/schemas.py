"""Table schemas and key column definitions.

A *slice* is one commodity in one market year: the unit that the source releases and a load
overwrites. A *lane* is a commodity and destination country pair. A *series* is a lane in one market
year. Key constraints are not enforced, and all columns are nullable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SLICE = ("commodityCode", "marketYear")
LANE = ("commodityCode", "countryCode")
SERIES = ("commodityCode", "countryCode", "marketYear")
WEEK = "weekEndingDate"
RECORD_KEY = (*SLICE, "countryCode", WEEK)

MEASURES = (
    "weeklyExports",
    "accumulatedExports",
    "outstandingSales",
    "grossNewSales",
    "currentMYNetSales",
    "currentMYTotalCommitment",
    "nextMYOutstandingSales",
    "nextMYNetSales",
)

_TYPES = {
    "int": LongType(),
    "int64": LongType(),
    "int32": IntegerType(),
    "float": DoubleType(),
    "float64": DoubleType(),
    "bool": BooleanType(),
    "boolean": BooleanType(),
    "str": StringType(),
    "string": StringType(),
    "datetime": TimestampNTZType(),
}


def schema_from_spec(spec: Mapping[str, str]) -> StructType:
    """Build a schema from a mapping such as ``{"unitId": "int64", "unitNames": "str"}``."""
    unknown = {
        name: dtype for name, dtype in spec.items() if dtype.lower() not in _TYPES
    }
    if unknown:
        raise ValueError(
            f"Unknown column types {unknown}; choose from {sorted(_TYPES)}"
        )
    return StructType(
        [StructField(name, _TYPES[dtype.lower()]) for name, dtype in spec.items()]
    )


def declare_schema(*base_schemas: StructType, **columns: str) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(base_fields + schema_from_spec(columns).fields)


SLICE_KEYS = declare_schema(commodityCode="int", marketYear="int")
LANE_KEYS = declare_schema(commodityCode="int", countryCode="int")
_MEASURES = schema_from_spec(dict.fromkeys(MEASURES, "int"))

EXPORTS = declare_schema(
    LANE_KEYS, _MEASURES, weekEndingDate="datetime", unitId="int", marketYear="int"
)
COMMODITIES = declare_schema(commodityCode="int", commodityName="str", unitId="int")
COUNTRIES = declare_schema(countryCode="int", countryDescription="str", regionId="int")
REGIONS = declare_schema(regionId="int", regionName="str")
UNITS = declare_schema(unitId="int", unitNames="str")
CATEGORIES = declare_schema(
    commodityCode="int", commodityName="str", category="str", categoryTotalMarker="str"
)
CATEGORY_SHEET = declare_schema(
    Name="str", Category="str", Total="str", categoryTotalMarker="str"
)
RELEASE_CATALOG = declare_schema(
    SLICE_KEYS,
    marketYearStart="datetime",
    marketYearEnd="datetime",
    releaseTimeStamp="datetime",
)
RELEASE_STATE = declare_schema(SLICE_KEYS, releaseTimeStamp="datetime")

# Fields allowed in each record of the API response for a slice.
EXPORT_RECORD = declare_schema(
    LANE_KEYS,
    _MEASURES,
    weekEndingDate="datetime",
    unitId="int",
    dataReleaseDate="datetime",
)

EXPORT_RESPONSES = declare_schema(
    declare_schema(responseId="int"),
    SLICE_KEYS,
    polledAt="datetime",
    fetchedAt="datetime",
    status="int32",
    body="str",
)
LOOKUP_PAYLOADS = declare_schema(
    payloadId="int", polledAt="datetime", endpoint="str", body="str"
)
ENERGY_RESPONSES = declare_schema(
    declare_schema(responseId="int", fetchedAt="datetime", route="str"),
    StructType([StructField("requestedFields", ArrayType(StringType()))]),
    status="int32",
    body="str",
)

TABLE_SCHEMAS = {
    "exports": EXPORTS,
    "commodities": COMMODITIES,
    "countries": COUNTRIES,
    "regions": REGIONS,
    "units": UNITS,
    "categories": CATEGORIES,
    "category_sheet": CATEGORY_SHEET,
    "release_catalog": RELEASE_CATALOG,
    "release_state": RELEASE_STATE,
    "export_responses": EXPORT_RESPONSES,
    "lookup_payloads": LOOKUP_PAYLOADS,
    "energy_responses": ENERGY_RESPONSES,
}

STAGING_EXPORTS = declare_schema(
    declare_schema(
        commodityCode="int", commodityName="str", countryCode="int", countryName="str"
    ),
    REGIONS,
    _MEASURES,
    weekendingDate="datetime",
    unitId="int",
    unitName="str",
)
FACT_EXPORTS = declare_schema(
    STAGING_EXPORTS, category="str", categoryTotalMarker="str"
)

_MART_SALES = declare_schema(
    unitName="str", grossNewSales="float", outstandingSales="float"
)
CATEGORY_WEEK = declare_schema(
    declare_schema(category="str", weekendingDate="datetime"),
    _MART_SALES,
    weeklyExports="float",
)
CATEGORY_YEAR = declare_schema(
    declare_schema(category="str", reportingYear="int"),
    _MART_SALES,
    yearlyExports="float",
)
COUNTRY_YEAR = declare_schema(
    declare_schema(countryName="str", reportingYear="int"),
    _MART_SALES,
    yearlyExports="float",
)
