"""Find commodities that report the same shipments, such as a total and its components.

Candidate pairs are generated by prefix filtering. With each commodity's shipments sorted by
ascending frequency, two commodities that meet the overlap threshold must share many elements in
their prefixes, so only the prefixes are joined and counted. Neither a very common shipment nor a
few chance matches produce a candidate. Theta sketches then estimate each candidate's Jaccard
similarity. Commodities with identical shipment sets are deduplicated before the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestlake.folders import materialize, staging_area
from harvestlake.operators.rows import union_all
from harvestlake.operators.shipments import shipments
from harvestlake.operators.skew import MAX_GROUP_ROWS, split_hot_keys
from harvestlake.schemas import LANE, WEEK

# Exact up to 2**12 shipments; beyond that the standard error of an overlap is below 0.01.
_SKETCH_BITS = 12
# Number of tie-breaking buckets for shipments of equal frequency. Counting per bucket instead of
# per shipment avoids sending a very large commodity to a single task.
_TIE_GROUPS = 16
_SETS_PER_SALT_BUCKET = 1000
# Fraction of the required intersection that must be found in the prefixes before a pair is scored.
# It does not affect the result; larger values join longer prefixes and score fewer candidates.
_PREFIX_EXTENSION_RATIO = 0.2
_COOCCURRENCES_PER_TASK = 5_000_000
_ROUNDING_TOLERANCE = 1e-6


def find_overlapping_commodities(
    exports: DataFrame, min_overlap: float = 0.2
) -> DataFrame:
    """Find commodity pairs with overlapping (country, week, quantity) sets, by Jaccard index."""
    shipment_hash = F.xxhash64("countryCode", WEEK, "weeklyExports").alias("element")
    with staging_area(exports.sparkSession) as staging_dir:
        hashed_shipments = (
            shipments(exports, *LANE, WEEK)
            .select("commodityCode", shipment_hash)
            .distinct()
        )
        elements = materialize(
            hashed_shipments.withColumnRenamed("commodityCode", "setId"), staging_dir
        )
        sketch = F.theta_sketch_agg("element", _SKETCH_BITS).alias("sketch")
        sketches = materialize(elements.groupBy("setId").agg(sketch), staging_dir)
        digests = sketches.select(
            F.md5("sketch").alias("digest"), F.col("setId").alias("code")
        )
        canonical_ids = digests.groupBy("digest").agg(F.min("code").alias("setId"))
        members = materialize(
            digests.join(canonical_ids, "digest").select("setId", "code"), staging_dir
        )

        canonical_sets = members.filter("setId = code")
        candidates = generate_candidate_pairs(
            elements.join(canonical_sets, "setId", "semi"), min_overlap, staging_dir
        )
        similar_pairs = _estimate_jaccard(candidates, sketches).filter(
            F.col("overlap") >= min_overlap
        )
        self_pairs = canonical_sets.select("setId", "setId", F.lit(1.0)).toDF(
            "left", "right", "overlap"
        )
        return materialize(
            union_all(similar_pairs, self_pairs)
            .join(members.toDF("left", "one"), "left")
            .join(members.toDF("right", "another"), "right")
            .filter(
                (F.col("left") != F.col("right")) | (F.col("one") < F.col("another"))
            )
            .select(
                F.least("one", "another").alias("commodityA"),
                F.greatest("one", "another").alias("commodityB"),
                "overlap",
            )
        )


def generate_candidate_pairs(
    elements: DataFrame,
    min_overlap: float,
    staging_dir: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return distinct (``left``, ``right``) candidates covering all pairs meeting ``min_overlap``.

    ``elements`` must be unique on (``setId``, ``element``). A set must share at least a
    ``min_overlap`` fraction of its elements with a smaller set, and
    ``2 * min_overlap / (1 + min_overlap)`` with a larger one. Only ``_PREFIX_EXTENSION_RATIO`` of
    that intersection has to be counted. The pruned suffixes are too short to hold the rest, so the
    counted portion must fall within the prefixes.
    """
    shared_elements = materialize(
        _get_shared_elements(elements, staging_dir, max_rows), staging_dir
    )
    size = F.col("size")
    num_salts = F.ceil(F.col("sets") / _SETS_PER_SALT_BUCKET)

    def min_intersection_size(other_size: Column) -> Column:
        return (size + other_size) * (min_overlap / (1 + min_overlap))

    def is_in_prefix(remaining: Column, other_size: Column) -> Column:
        return (
            remaining
            >= min_intersection_size(other_size) * (1 - _PREFIX_EXTENSION_RATIO)
            - _ROUNDING_TOLERANCE
        )

    def is_prefix_match(posting: Column) -> Column:
        breaks_tie = (posting["size"] == size) & (posting["setId"] < F.col("setId"))
        return (
            ((posting["size"] < size) | breaks_tie)
            & (posting["size"] >= size * min_overlap - _ROUNDING_TOLERANCE)
            & is_in_prefix(F.least(posting["remaining"], "remaining"), posting["size"])
        )

    def has_enough_matches(other_size: Column) -> Column:
        return (
            F.col("count")
            >= min_intersection_size(other_size) * _PREFIX_EXTENSION_RATIO
            - _ROUNDING_TOLERANCE
        )

    index_prefixes = shared_elements.filter(is_in_prefix(F.col("remaining"), size))
    probe_prefixes = shared_elements.filter(
        is_in_prefix(F.col("remaining"), size * min_overlap)
    )
    inverted_index = (
        index_prefixes.withColumn("salt", F.pmod(F.xxhash64("setId"), num_salts))
        .repartition("element", "salt")
        .groupBy("element", "salt")
        .agg(F.collect_list(F.struct("setId", "size", "remaining")).alias("smaller"))
    )
    # Most pairs co-occur only once, so shuffle arrays of ids and explode them into pairs in the
    # stage that counts them. explode(array(...)) is used because a plain projection would
    # re-evaluate the array filter for the emptiness check.
    matched_ids = F.explode(
        F.array(F.filter("smaller", is_prefix_match)["setId"])
    ).alias("met")
    left_sizes = (
        index_prefixes.select("setId", "size").distinct().toDF("left", "leftSize")
    )
    return (
        probe_prefixes.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        .join(inverted_index.hint("merge"), ["element", "salt"])
        .select(F.col("setId").alias("right"), "size", matched_ids)
        .filter(F.size("met") > 0)
        .repartition(_estimate_num_partitions(index_prefixes), "right")
        .select(F.explode("met").alias("left"), "right", "size")
        .groupBy("left", "right", "size")
        .count()
        .filter(has_enough_matches(size * min_overlap))
        .join(left_sizes, "left")
        .filter(has_enough_matches(F.col("leftSize")))
        .select("left", "right")
    )


def _estimate_num_partitions(prefixes: DataFrame) -> int:
    """Estimate the partitions needed to count in memory if every element matches all its ``sets``."""
    max_cooccurrences = prefixes.agg(F.sum("sets")).first()[0] or 0
    default_parallelism = prefixes.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, max_cooccurrences // _COOCCURRENCES_PER_TASK)


def _get_shared_elements(
    elements: DataFrame, staging_dir: str, max_rows: int
) -> DataFrame:
    """Return elements found in multiple ``sets``, with the suffix length (``remaining``) at each.

    To avoid skew, sets with more than ``max_rows`` elements stay distributed across partitions and
    derive ``remaining`` from counts pre-aggregated by sort key.
    """
    set_sizes = materialize(
        elements.groupBy("setId").agg(F.count("*").alias("size")), staging_dir
    )
    element_counts = elements.groupBy("element").agg(F.count("*").alias("sets"))
    shared_counts = materialize(element_counts.filter("sets > 1"), staging_dir)
    non_skewed, skewed = split_hot_keys(elements, ["setId"], max_rows, staging_dir)
    sort_key = F.col("sets") * _TIE_GROUPS + F.pmod("element", F.lit(_TIE_GROUPS))
    suffix_window = Window.partitionBy("setId").orderBy(F.desc("place"))
    non_skewed = (
        non_skewed.join(shared_counts, "element")
        .repartition("setId")
        .withColumn("place", sort_key)
    )
    skewed = skewed.join(shared_counts, "element").withColumn("place", sort_key)
    bucket_counts = skewed.groupBy("setId", "place").count()
    suffix_lengths = bucket_counts.withColumn(
        "remaining", F.sum("count").over(suffix_window)
    )
    return union_all(
        non_skewed.withColumn("remaining", F.count("*").over(suffix_window)).join(
            set_sizes, "setId"
        ),
        skewed.join(suffix_lengths, ["setId", "place"]).withColumnRenamed(
            "groupRows", "size"
        ),
    ).select("setId", "element", "sets", "remaining", "size")


def _estimate_jaccard(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    sketch_cols = ("leftSketch", "rightSketch")
    intersection_size = F.theta_sketch_estimate(F.theta_intersection(*sketch_cols))
    union_size = F.theta_sketch_estimate(F.theta_union(*sketch_cols, _SKETCH_BITS + 2))
    return (
        pairs.join(sketches.toDF("left", "leftSketch"), "left")
        .join(sketches.toDF("right", "rightSketch"), "right")
        .select("left", "right", (intersection_size / union_size).alias("overlap"))
    )
