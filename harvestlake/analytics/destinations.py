"""Export destination reports. Window functions run on per-country aggregates, not raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.operators.cooccurrence import cooccurrence
from harvestlake.operators.rows import filter_not_null, get_top_n_per_group
from harvestlake.operators.shipments import shipments, sum_shipments_by
from harvestlake.schemas import LANE, SERIES, SLICE


def destination_concentration(exports: DataFrame) -> DataFrame:
    """Compute buyer concentration metrics per slice; ``concentration`` is the Herfindahl index."""
    slice_window = Window.partitionBy(*SLICE)
    rank_window = slice_window.orderBy(F.desc("shipped"), "countryCode")
    shipped = F.col("shipped")
    total = F.col("total")
    preceding_total = F.col("ahead")
    ranked = (
        sum_shipments_by(exports, *SERIES)
        .filter(shipped > 0)
        .withColumn("ahead", F.sum(shipped).over(rank_window) - shipped)
        .withColumn("total", F.sum(shipped).over(slice_window))
    )
    share = shipped / total
    return ranked.groupBy(*SLICE).agg(
        F.count("*").alias("destinations"),
        F.min_by("countryCode", preceding_total).alias("topCountry"),
        F.max(share).alias("topShare"),
        F.least(F.sum(share * share), F.lit(1.0)).alias("concentration"),
        F.count_if(preceding_total * 5 < total * 4).alias("countriesFor80"),
    )


def destination_turnover(exports: DataFrame) -> DataFrame:
    """Count new, retained, returning and lost buyers per slice."""
    buyer = F.when(F.col("weeklyExports") > 0, F.col("countryCode"))
    # Keep rows with a null buyer so that years with no purchases still appear in the output.
    purchases = (
        filter_not_null(exports, "commodityCode")
        .select(*SLICE, buyer.alias("buyer"))
        .distinct()
    )
    buyer_window = Window.partitionBy("commodityCode", "buyer").orderBy("marketYear")
    commodity_window = Window.partitionBy("commodityCode").orderBy("marketYear")
    has_buyer = F.isnotnull("buyer")
    year_gap = F.col("pause")
    yearly_counts = (
        purchases.withColumn(
            "pause", F.col("marketYear") - F.lag("marketYear").over(buyer_window)
        )
        .groupBy(*SLICE)
        .agg(
            F.count_if(has_buyer & year_gap.isNull()).alias("newBuyers"),
            F.count_if(has_buyer & (year_gap == 1)).alias("retainedBuyers"),
            F.count_if(has_buyer & (year_gap > 1)).alias("returningBuyers"),
            F.count("buyer").alias("buyers"),
        )
    )
    prev_year_buyers = F.zeroifnull(
        F.sum("buyers").over(commodity_window.rangeBetween(-1, -1))
    )
    return yearly_counts.withColumn(
        "lostBuyers", prev_year_buyers - F.col("retainedBuyers")
    ).drop("buyers")


def get_destinations_by_commodity(exports: DataFrame) -> DataFrame:
    """Collect each commodity's distinct destination countries into a ``basket`` array."""
    purchases = shipments(exports, *LANE).select(*LANE).distinct()
    return purchases.groupBy("commodityCode").agg(
        F.collect_list("countryCode").alias("basket")
    )


def destination_similarity(exports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each country's ``top_n`` closest peers by Jaccard similarity of commodities bought."""
    item = F.col("item")
    other = F.col("other")
    shared_count = F.col("shared")
    set_size = F.max(F.when(item == other, shared_count))
    union_size = (
        sum(set_size.over(Window.partitionBy(key)) for key in (other, item))
        - shared_count
    )
    pairs = (
        cooccurrence(get_destinations_by_commodity(exports))
        .withColumn("similarity", shared_count / union_size)
        .filter(item != other)
    )
    return get_top_n_per_group(
        pairs, ["item"], [F.desc("similarity"), other], top_n
    ).select(
        item.alias("countryCode"),
        "place",
        other.alias("otherCountry"),
        shared_count.alias("sharedCommodities"),
        "similarity",
    )
