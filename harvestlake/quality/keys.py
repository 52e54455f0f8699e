"""Null, uniqueness and referential integrity checks. The lake does not enforce key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.folders import prepare_small_join_side
from harvestlake.operators.labels import Lookups
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.schemas import EXPORTS, LANE, WEEK

# Source table -> {referenced lookup table: foreign key column}.
FOREIGN_KEYS = {
    "exports": {
        "commodities": "commodityCode",
        "categories": "commodityCode",
        "countries": "countryCode",
        "units": "unitId",
    },
    "countries": {"regions": "regionId"},
    "commodities": {"units": "unitId"},
}


def check_not_null(
    df: DataFrame, column: str, weight_col: str | None = None
) -> DataFrame:
    """Return one row with a column's null count and an ``outcome`` of 'pass' or 'warn'.

    For pre-aggregated input, ``weight_col`` names the column holding the original row counts.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    null_count = F.zeroifnull(F.sum(F.when(F.isnull(column), weight)))
    return df.agg(
        F.lit(column).alias("columnName"),
        F.zeroifnull(F.sum(weight)).alias("rowCount"),
        null_count.alias("failures"),
        F.when(null_count > 0, "warn").otherwise("pass").alias("outcome"),
    )


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column of every table, scanning each table once."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(table_name).alias("tableName"),
                F.lit(name).alias("columnName"),
                F.count("*").alias("rowCount"),
                F.count_if(F.isnull(name)).alias("nullCount"),
            )
            for name in df.columns
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_all(
        *(profile_table(table_name, df) for table_name, df in tables.items())
    )


def duplicate_record_keys(exports: DataFrame) -> DataFrame:
    """Find duplicate (commodity, country, week) keys and classify the ``cause`` of each.

    'copy': the rows are identical. 'year_overlap': the week is reported in two market years.
    'conflict': rows differ within one market year. Keys are counted first, so full rows are only
    compared for duplicate keys.
    """
    keys = [*LANE, WEEK]
    duplicate_keys = (
        filter_not_null(exports, *keys)
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    n_distinct = F.col("distinctRows")
    n_years = F.col("marketYears")
    cause = (
        F.when(n_distinct > n_years, "conflict")
        .when(n_years > 1, "year_overlap")
        .otherwise("copy")
    )
    return (
        exports.join(prepare_small_join_side(duplicate_keys), keys, "semi")
        .groupBy(*EXPORTS.names)
        .count()
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("rowCount"),
            F.count("*").alias("distinctRows"),
            F.size(F.collect_set("marketYear")).cast("bigint").alias("marketYears"),
        )
        .withColumn("cause", cause)
    )


def audit_lookup_keys(
    exports: DataFrame, lookups: Lookups, categories: DataFrame
) -> DataFrame:
    """Find foreign key values that match zero or multiple lookup rows, scanning the exports once."""
    tables = {"exports": exports, "categories": categories, **lookups._asdict()}

    def count_references(source: str) -> DataFrame:
        foreign_keys = (
            F.struct(F.lit(lookup).alias("lookupTable"), F.col(column).alias("code"))
            for lookup, column in FOREIGN_KEYS[source].items()
        )
        key_counts = (
            tables[source].groupBy(*sorted(set(FOREIGN_KEYS[source].values()))).count()
        )
        source_table = F.lit(source).alias("sourceTable")
        return key_counts.select(
            source_table, F.inline(F.array(*foreign_keys)), "count"
        )

    def select_keys(lookup: str, column: str) -> DataFrame:
        return tables[lookup].select(F.lit(lookup), column).toDF("lookupTable", "code")

    join_keys = ["lookupTable", "code"]
    lookup_keys = {
        lookup: column
        for refs in FOREIGN_KEYS.values()
        for lookup, column in refs.items()
    }
    source_groups = filter_not_null(
        union_all(*map(count_references, FOREIGN_KEYS)), "code"
    ).groupBy("sourceTable", *join_keys)
    lookup_groups = union_all(
        *(select_keys(*entry) for entry in lookup_keys.items())
    ).groupBy(*join_keys)
    return (
        source_groups.agg(F.sum("count").alias("sourceRows"))
        .join(lookup_groups.agg(F.count("*").alias("lookupRows")), join_keys, "left")
        .fillna({"lookupRows": 0})
        .filter(F.col("lookupRows") != 1)
        .select("sourceTable", *join_keys, "sourceRows", "lookupRows")
    )
