"""Tests for range partitioning of legacy slice files imported into the export store."""

from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from harvestlake.plans.legacy import SLICE_FILE_PATTERN, import_slice_files
from harvestlake.schemas import SLICE
from tests.support import assert_rows_equal, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def adopt(spark, lake, tmp_path):
    def write_and_import(files):
        legacy_dir = tmp_path / "old"
        legacy_dir.mkdir()
        for name, columns in files.items():
            pq.write_table(pa.table(columns), legacy_dir / f"commodity_{name}.parquet")
        with settings(spark, SMALL_PARTITIONS_CONF):
            import_slice_files(lake, f"{legacy_dir}/{SLICE_FILE_PATTERN}")
        return lake.exports.read()

    return write_and_import


def test_import_writes_disjoint_ranges_with_single_scan(adopt, lake, saved_plans):
    slices = list(product(range(100), (2022, 2023)))
    imported_df = adopt(
        {f"{code}_{year}": {"commodityCode": [code]} for code, year in slices}
    )
    assert_rows_equal(imported_df.select(*SLICE), slices)
    (plan,) = saved_plans.values()
    assert plan.count("FileScan") == plan.count("FileScan binaryFile") == 1
    assert "rangepartitioning" not in plan
    files = Path(lake.exports.table.path).glob("full/*/marketYear=2022/*.parquet")
    codes = [pq.ParquetFile(file).read()["commodityCode"].to_pylist() for file in files]
    assert len(codes) > 2 and all(
        max(low) < min(high) for low, high in pairwise(sorted(codes))
    )


@pytest.mark.parametrize("name", ["07_2023", "-1_2023", "wheat_2023"])
def test_import_accepts_nonstandard_filenames_and_keeps_nulls_and_duplicates(
    adopt, name
):
    files = {
        "7_2023": {"commodityCode": [7, 7, None, 9]},
        name: {"unitId": [1]},
        "8_2024": {},
    }
    expected = [(code, 2023) for code in (7, 7, None, 9, None)]
    assert_rows_equal(adopt(files).select(*SLICE), expected)


def test_import_without_files_produces_empty_store(adopt):
    assert_rows_equal(adopt({}), [])


def test_import_splits_large_slice_across_ranges(adopt):
    imported_df = adopt(
        {"7_2023": {"commodityCode": [7] * 5000, "countryCode": range(5000)}}
    )
    assert imported_df.count() == 5000 and len(imported_df.inputFiles()) > 1
