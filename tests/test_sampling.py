"""Stratified samples have exact sizes, are reproducible for a given seed, and are unbiased."""

from collections import Counter

import pytest

from harvestlake.analytics.queries import stratified_test_sample
from harvestlake.operators.sampling import stratified_sample
from tests.support import assert_rows_equal, read_table


def test_samples_ten_percent_of_each_slice(spark, data_dir):
    row_counts = Counter(tuple(row.values()) for row in read_table(data_dir, "exports"))
    slice_sizes = Counter((row[0], row[-1]) for row in row_counts.elements())
    sample = stratified_test_sample(spark, data_dir).collect()
    sample_sizes = Counter((row.commodityCode, row.marketYear) for row in sample)
    assert sample_sizes == {key: -(-size // 10) for key, size in slice_sizes.items()}
    assert not Counter(tuple(row)[:-1] for row in sample) - row_counts
    for row in sample:
        key = row.commodityCode, row.marketYear
        assert row.sampleWeight == pytest.approx(slice_sizes[key] / sample_sizes[key])


def test_sample_sizes_are_exact_when_skewed_strata_and_duplicates_are_split(spark):
    rows = [(None, n) for n in range(1000)] + [(1, 0)] * 700 + [(2, None), (2, 5)]
    df = spark.createDataFrame(rows, "stratum long, value long")

    def sample(source, seed):
        return stratified_sample(source, ["stratum"], 0.07, seed, max_rows=20)

    baseline = sample(df, 1).collect()
    assert Counter(row.stratum for row in baseline) == {None: 70, 1: 49, 2: 1}
    assert_rows_equal(sample(df.orderBy("value").repartition(3), 1), baseline)
    assert set(sample(df, 2).collect()) != set(baseline)


def test_sample_is_independent_of_stratum_split_threshold(spark):
    df = spark.range(600).selectExpr("id % 2 AS stratum", "id % 250 AS value")
    unsplit, split = (
        stratified_sample(df, ["stratum"], 0.1, 3, max_rows) for max_rows in (1000, 20)
    )
    assert_rows_equal(split, unsplit.collect())


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(4000).selectExpr(
        "id AS stratum", "explode(array(1, 1, 1, 2, 3)) AS value"
    )
    counts = dict(
        stratified_sample(df, ["stratum"], 0.1, 0).groupBy("value").count().collect()
    )
    assert counts == pytest.approx({1: 2400, 2: 800, 3: 800}, abs=120)


def test_rejects_invalid_sampling_fraction(spark):
    with pytest.raises(ValueError, match="share"):
        stratified_sample(spark.range(1), ["id"], 1.5, 0)
