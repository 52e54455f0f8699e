"""Groups of commodities that depend on the same buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize
from harvestlake.operators.components import connected_components
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.operators.shipments import shipments, sum_shipments_by
from harvestlake.schemas import SERIES, SLICE


def commodity_market_groups(exports: DataFrame) -> DataFrame:
    """Group each year's commodities that share major buyers, directly or transitively.

    A major buyer accounts for at least 40% of shipped volume, so a commodity has at most two and
    can be modelled as an edge between them. Connected components are computed on the country
    graph, which avoids generating commodity pairs.
    """
    major_buyer = F.when(
        F.col("shipped") * 5 >= F.col("total") * 2, F.col("countryCode")
    )
    commodity_edges = materialize(
        sum_shipments_by(shipments(exports), *SERIES)
        .withColumn("total", F.sum("shipped").over(Window.partitionBy(*SLICE)))
        .groupBy(*SLICE)
        .agg(F.min(major_buyer).alias("node"), F.max(major_buyer).alias("neighbour"))
    )
    components = connected_components(commodity_edges, ["marketYear"])
    with_major_buyer = filter_not_null(commodity_edges, "node").join(
        components, ["marketYear", "node"], "left"
    )
    members = with_major_buyer.withColumn("root", F.coalesce("root", "node"))
    groups = members.groupBy("marketYear", "root").agg(
        F.min("commodityCode").alias("groupId"), F.count("*").alias("groupSize")
    )
    singletons = commodity_edges.filter(F.isnull("node")).withColumns(
        {"groupId": F.col("commodityCode"), "groupSize": F.lit(1)}
    )
    grouped = union_all(members.join(groups, ["marketYear", "root"]), singletons)
    return grouped.select("marketYear", "commodityCode", "groupId", "groupSize")
