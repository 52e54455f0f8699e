"""Cluster destination countries by their commodity category mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestlake.folders import materialize, staging_area
from harvestlake.operators.conform import create_empty_df
from harvestlake.operators.labels import exclude_category_totals
from harvestlake.operators.rows import filter_not_null
from harvestlake.operators.shipments import shipments
from harvestlake.schemas import LANE, declare_schema
from harvestlake.session import run_concurrently

_SEGMENTS_SCHEMA = declare_schema(
    countryCode="int", shipments="int", segment="int32", distance="float"
)
_INDEX_BUCKETS = 1024


def segment_destinations(
    exports: DataFrame, categories: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each country's ``segment`` and its squared ``distance`` to the segment centroid.

    Features are a sparse vector of the country's share of shipments per category. K-means is run
    to convergence with ``num_runs`` seeds, and the model with the lowest training cost is used.
    """
    spark = exports.sparkSession
    category_lookup = filter_not_null(
        exclude_category_totals(categories), "category"
    ).select("commodityCode", "category")
    category_shares = (
        shipments(exports, *LANE)
        .groupBy(*LANE)
        .count()
        .join(category_lookup.distinct(), "commodityCode")
        .groupBy("countryCode", "category")
        .agg(F.sum("count").alias("count"))
        .withColumn("shipments", F.sum("count").over(Window.partitionBy("countryCode")))
        .withColumn("share", F.col("count") / F.col("shipments"))
    )
    with staging_area(spark) as staging:
        shares = materialize(category_shares, staging)
        category_index = materialize(_index_categories(shares), staging)
        if not (num_features := category_index.count()):
            return create_empty_df(spark, _SEGMENTS_SCHEMA)
        vectors = materialize(
            _build_feature_vectors(
                shares.join(category_index, "category"), num_features
            ),
            staging,
        )
        # The block solver fails when there are fewer distinct feature vectors than clusters.
        fit_jobs = (
            partial(
                KMeans(
                    k=num_segments, seed=seed, tol=1e-9, maxIter=500, solver="row"
                ).fit,
                vectors,
            )
            for seed in range(num_runs)
        )
        best_model = min(
            run_concurrently(spark, *fit_jobs),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = (
            best_model.setPredictionCol("segment").transform(vectors).drop("features")
        )
        return materialize(_with_centroid_distances(shares, assignments))


def _index_categories(shares: DataFrame) -> DataFrame:
    """Assign each category a contiguous, zero-based ``index``.

    Categories are numbered within hash buckets, so only the bucket sizes go through a single task.
    """
    bucket = F.pmod(F.xxhash64("category"), F.lit(_INDEX_BUCKETS))
    categories = shares.select("category").distinct().withColumn("part", bucket)
    end_offset = F.sum("count").over(
        Window.partitionBy(F.isnull("part")).orderBy("part")
    )
    bucket_offsets = (
        categories.groupBy("part").count().select("part", end_offset.alias("end"))
    )
    index = F.col("end") - F.row_number().over(
        Window.partitionBy("part").orderBy("category")
    )
    return categories.join(bucket_offsets, "part").select(
        "category", index.alias("index")
    )


def _build_feature_vectors(shares: DataFrame, size: int) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("index", "share"))).alias("entries")
    # Spark SQL has no sparse vector constructor, but it can parse a VectorUDT from JSON.
    vector_struct = F.expr(
        f"struct(0 type, {size} size, entries.index indices, entries.share values)"
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("features")))
    vector = F.from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    vectors = shares.groupBy("countryCode").agg(entries).withColumn("features", vector)
    return vectors.drop("entries").sortWithinPartitions("countryCode")


def _with_centroid_distances(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each country's squared distance to its segment centroid.

    Starts from the centroid's squared norm and adjusts it for the country's nonzero categories.
    """
    share, mean = F.col("share"), F.col("mean")
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("members"))
    segmented_shares = shares.join(assignments, "countryCode").join(
        segment_sizes, "segment"
    )
    centroids = segmented_shares.groupBy("segment", "category").agg(
        (F.sum(share) / F.max("members")).alias("mean")
    )
    squared_norms = centroids.groupBy("segment").agg(F.sum(mean * mean).alias("length"))
    distance = F.max("length") + F.sum(share * (share - 2 * mean))
    return (
        segmented_shares.join(centroids, ["segment", "category"])
        .join(squared_norms, "segment")
        .groupBy("countryCode", "shipments", "segment")
        .agg(F.greatest(distance, F.lit(0.0)).alias("distance"))
    )
