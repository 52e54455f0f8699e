"""Streaming jobs that consume export records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.labels import Lookups
from harvestlake.operators.rollups import MART_MEASURES
from harvestlake.operators.rows import filter_not_null
from harvestlake.plans.weekly_mart import WeeklyMart
from harvestlake.schemas import LANE, WEEK
from harvestlake.storage.lake import Lake
from harvestlake.streaming.jobs import StreamJob, upsert_aggregate


def category_week(
    lake: Lake, exports_df: DataFrame, lookups: Lookups, categories_df: DataFrame
) -> StreamJob:
    """Build a job that adds each batch to the affected groups of the weekly category mart.

    Lookups are joined inside ``foreachBatch`` rather than on the stream. Spark does not apply
    adaptive query execution to stateful streams, so it would not split a skewed commodity key there.
    """
    name = "live_category_week"
    mart = WeeklyMart(lake, name, lookups, categories_df)
    projected_df = exports_df.select(*LANE, WEEK, "unitId", *MART_MEASURES)
    writer = projected_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: mart.append(batch_df, batch_id + 1)
    )
    return StreamJob(lake, name, writer, mart.read)


def open_sales(lake: Lake, exports_df: DataFrame) -> StreamJob:
    """Build a job that tracks each lane's latest-week open sales. Weeks may arrive out of order."""
    position = F.struct(
        WEEK, "marketYear", "outstandingSales", "nextMYOutstandingSales"
    )
    latest_df = (
        filter_not_null(exports_df, *LANE, WEEK, "outstandingSales")
        .groupBy(*LANE)
        .agg(F.max(position).alias("position"))
    )
    return upsert_aggregate(
        lake, "open_sales", latest_df.select(*LANE, "position.*"), list(LANE)
    )
