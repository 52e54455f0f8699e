"""Versioned tables, the export store, and file format round trips."""

from datetime import datetime
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harvestlake.folders import glob_paths, materialize, get_staging_root, staging_area
from harvestlake.operators.records import parse_valid_responses
from harvestlake.plans import queries
from harvestlake.plans.category_seed import load_category_seed
from harvestlake.plans.legacy import import_legacy_lake
from harvestlake.schemas import RELEASE_STATE, UNITS
from harvestlake.sources.tables import Tables
from harvestlake.storage.files import read_csv, read_json_arrays, read_slice_files
from tests.support import (
    assert_rows_equal,
    create_df,
    record,
    response,
    settings,
    week,
    write_tables,
)

EDGE_CASE_STRINGS = [" padded ", " ", "", None, 'a "b", c', "one\ntwo", "one\r\ntwo\r"]
EDGE_CASE_STRINGS += ["back\\", "#é", '""']


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_strings_and_timestamps_round_trip_in_every_format(spark, lake, file_format):
    string_rows = [*enumerate(EDGE_CASE_STRINGS), (None, None)]
    table = lake.snapshot("texts", UNITS, file_format=file_format)
    assert_rows_equal(table.read(), [])
    assert_rows_equal(
        table.replace(create_df(spark, "units", string_rows)), string_rows
    )
    assert_rows_equal(table.replace(create_df(spark, "units", [])), [])

    timestamp_rows = [
        (1, 2, datetime(2024, 3, 10, 2, 30, 0, 123456)),
        (2**62, -1, datetime(1500, 1, 1)),
    ]
    table = lake.snapshot("times", RELEASE_STATE, file_format=file_format)
    assert_rows_equal(
        table.replace(create_df(spark, "release_state", timestamp_rows)), timestamp_rows
    )


def test_failed_write_preserves_existing_rows(spark, lake):
    table = lake.snapshot("units", UNITS)
    table.replace(create_df(spark, "units", [(1, "old")]))
    failing_df = table.read().withColumn(
        "unitNames", F.raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, rebalance=False)
    assert_rows_equal(table.read(), [(1, "old")])


def test_read_ignores_uncommitted_and_superseded_versions(spark, lake):
    table = lake.snapshot("units", UNITS)
    old_snapshot = table.replace(create_df(spark, "units", [(1, "old")]))
    uncommitted_dir = Path(table.path, "full", "version=2")
    uncommitted_dir.mkdir()
    pq.write_table(
        pa.table({"unitId": [9], "unitNames": ["half"]}),
        uncommitted_dir / "part-0.parquet",
    )
    assert_rows_equal(table.read(), [(1, "old")])
    assert lake.superseded() == []

    assert_rows_equal(
        table.replace(table.read().withColumn("unitNames", F.lit("new"))), [(1, "new")]
    )
    assert_rows_equal(old_snapshot, [(1, "old")])
    assert [Path(version_dir).name for version_dir in lake.superseded()] == [
        "version=1",
        "version=2",
    ]


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, lake):
    table = lake.keyed("units", UNITS, ["unitId"])
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
    table.replace(create_df(spark, "units", initial_rows))
    table.upsert(create_df(spark, "units", [(1, "stale"), (4, "f")]))
    updates = create_df(spark, "units", [(1, "g"), (1, "g"), (None, "h"), (3, None)])
    for _ in range(2):
        table.upsert(updates.withColumn("removed", F.isnull("unitNames")))
    expected = [(1, "g"), (1, "g"), (2, "c"), (4, "f"), (None, "h")]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.read(as_of=1), initial_rows)
    table.compact()
    assert_rows_equal(table.read(), expected)


def test_auto_compaction_runs_only_when_updates_exceed_base_size(spark, lake):
    table = lake.keyed("units", UNITS, ["unitId"], compact_after=2)
    base_df = spark.range(5000).selectExpr(
        "id AS unitId", "md5(string(id)) AS unitNames"
    )
    table.replace(base_df)
    for updates, live_count in (
        (base_df.limit(1), 2),
        (base_df.limit(1), 3),
        (base_df, 1),
    ):
        table.upsert(updates)
        assert len(table.live_versions()) == live_count
    assert_rows_equal(table.read(), base_df.collect())


def test_compaction_preserves_rows_and_response_ids_of_emptied_slices(
    spark, lake, data_root
):
    store = lake.exports
    exports = Tables(spark, data_root / "sf0.001")["exports"].repartition(5)
    store.table.replace(
        exports.selectExpr("*", "bigint(NULL) AS responseId"), rebalance=False
    )
    responses = [response(7, []), response(8, [5], commodity=102)]
    store.replace_slices(
        parse_valid_responses(create_df(spark, "export_responses", responses))
    )
    before = store.read()
    for _ in range(2):
        store.compact()
        assert_rows_equal(store.read(), before.collect())
    assert len(store.read().inputFiles()) < len(before.inputFiles()) / 4
    assert_rows_equal(store.loaded_responses(), [(101, 2023, 7), (102, 2023, 8)])

    store.replace_slices(
        parse_valid_responses(create_df(spark, "export_responses", [response(9, [6])]))
    )
    slice_keys = [(101, 2023), (101, 2023), (102, 2023), (5, 1998)]
    for slices in (slice_keys, create_df(spark, "release_state", slice_keys)):
        assert_rows_equal(
            store.read_slices(slices).select("weeklyExports"), [(5,), (6,)]
        )


@pytest.mark.parametrize(
    "model, columns",
    [
        ("fact_exports", ["countryName", "category"]),
        ("category_week", ["category"]),
        ("category_year", ["category", "reportingYear"]),
        ("country_year", ["countryName", "reportingYear"]),
    ],
)
def test_models_are_clustered(spark, data_root, model, columns):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = getattr(queries, model)(spark, data_root / "sf0.01").inputFiles()
    seen = set()
    for file in files:
        rows = pq.read_table(urlparse(file).path, columns=columns).to_pylist()
        keys = [
            tuple((row[name] is not None, row[name]) for name in columns)
            for row in rows
        ]
        assert keys == sorted(keys) and seen.isdisjoint(keys)
        seen.update(keys)
    assert len(files) > 1


def test_files_within_year_are_range_partitioned_by_commodity(spark, data_root, lake):
    many_files_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_files_conf):
        lake.adopt(Tables(spark, data_root / "sf0.01"), "exports")
    files = Path(lake.exports.table.path).glob("full/*/marketYear=2022/*.parquet")
    codes_per_file = [
        pq.ParquetFile(file).read()["commodityCode"].drop_null().to_pylist()
        for file in files
    ]
    ranges = sorted((min(codes), max(codes)) for codes in codes_per_file if codes)
    assert len(ranges) > 2 and all(low[1] <= high[0] for low, high in pairwise(ranges))


def test_vacuum_deletes_only_own_versions_after_grace_period(spark, lake):
    def list_version_dirs():
        return sorted(path.name for path in Path(table.path).glob("*/version=*"))

    lake.keyed("units", UNITS, ["unitId"]).replace(
        create_df(spark, "units", [(1, "a")])
    )
    table = lake.keyed("units", UNITS, ["unitId"])
    table.upsert(create_df(spark, "units", [(2, "b")]))
    table.compact()
    table.vacuum()
    assert list_version_dirs() == ["version=1", "version=2", "version=3"]
    table.vacuum(grace_seconds=0)
    assert list_version_dirs() == ["version=1", "version=3"]
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "commodityCode,marketYear,releaseTimeStamp\n101,2023,\n"
    )
    (tmp_path / "b [2].csv").write_text(
        "marketYear,x,commodityCode,releaseTimeStamp\n2024,,102,\n"
    )
    expected = [(101, 2023, None), (102, 2024, None)]
    assert_rows_equal(read_csv(spark, str(tmp_path), RELEASE_STATE), expected)


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    file = tmp_path / "state.csv"
    assert_rows_equal(read_csv(spark, str(file), RELEASE_STATE, missing_ok=True), [])
    file.write_text(
        f"note,MARKETYEAR,releaseTimeStamp,commodityCode\nx,2023,{week(0)},101\n"
    )
    assert_rows_equal(read_csv(spark, str(file), RELEASE_STATE), [(101, 2023, week(0))])
    file.write_text("marketYear,releaseTimeStamp,commodityCode\nsoon,,101\n")
    with pytest.raises(Exception, match="Bad value in column marketYear: soon"):
        read_csv(spark, str(file), RELEASE_STATE).collect()
    with pytest.raises(ValueError, match="unitId"):
        read_csv(spark, str(file), UNITS)


def test_loads_seed_csv_exported_from_spreadsheet(spark, tmp_path):
    file = tmp_path / "seed.csv"
    header = "\ufeffCategory,commodityCode,commodityName,categoryTotalMarker"
    lines = [header, 'Grain,1,"A, ""B""\nC",""']
    file.write_bytes("\r\n".join([*lines, ",,, ", ""]).encode())
    load_category_seed(spark, str(file))
    expected = [(1, 'A, "B"\nC', "Grain", None), (None, None, None, " ")]
    assert_rows_equal(spark.table("commodity_categories"), expected)


def test_json_array_files(spark, tmp_path):
    (tmp_path / "units.json").write_text(
        '[\n  {"unitId": 1, "unitNames": "Bales"},\n  {}\n]'
    )
    assert_rows_equal(
        read_json_arrays(spark, str(tmp_path), UNITS), [(1, "Bales"), (None, None)]
    )
    (tmp_path / "units.json").write_text('[{"unitId": "7"}]')
    assert_rows_equal(read_json_arrays(spark, str(tmp_path), UNITS), [(7, None)])
    (tmp_path / "units.json").write_text('[{"unitId": 7.5}]')
    with pytest.raises(Exception, match="Bad value in column unitId"):
        read_json_arrays(spark, str(tmp_path), UNITS).collect()


def test_market_year_is_parsed_from_slice_filename(spark, tmp_path):
    arrow_table = pa.Table.from_pylist([record(remark="extra")]).drop_columns(
        "marketYear"
    )
    pq.write_table(arrow_table, tmp_path / "slice_101_1998.parquet")
    pq.write_table(
        arrow_table.drop_columns("weeklyExports"), tmp_path / "slice_101_1999.parquet"
    )
    records = read_slice_files(spark, f"{tmp_path}/slice_*.parquet")
    expected = [(1998, 1, week(0)), (1999, None, week(0))]
    assert_rows_equal(
        records.select("marketYear", "weeklyExports", "weekEndingDate"), expected
    )


def test_legacy_pandas_lake_import_is_idempotent(spark, tmp_path, lake):
    legacy_dir = write_tables(tmp_path / "old", units=[(1, "Tons")])
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamps = pa.array([dst_gap_time, None], pa.timestamp("ns"))
    arrow_table = pa.table(
        {"commodityCode": [7, 7], "weekEndingDate": timestamps, "unitId": [1.0, None]}
    )
    pq.write_table(arrow_table, f"{legacy_dir}/commodity_7_2024.parquet")
    pq.write_table(pa.table({}), f"{legacy_dir}/commodity_8_2024.parquet")
    state_path = tmp_path / "state.csv"
    state_path.write_text(
        f"commodityCode,marketYear,releaseTimeStamp\n7,2024,{week(0)}\n"
    )
    for _ in range(2):
        import_legacy_lake(lake, legacy_dir, str(state_path))
    stored = lake.exports.read().select("marketYear", "weekEndingDate", "unitId")
    assert_rows_equal(stored, [(2024, dst_gap_time, 1), (2024, None, None)])
    assert_rows_equal(lake.lookups().units, [(1, "Tons")])
    assert_rows_equal(lake.release_state.read(), [(7, 2024, week(0))])
    assert len(lake.exports.table.versions()) == 1


def test_small_slice_files_with_mixed_schemas_are_read_in_few_partitions(
    spark, tmp_path
):
    rows = [record(code, shipped=code, year=2000 + code % 7) for code in range(600)]
    for code, row in enumerate(rows):
        arrow_table = pa.Table.from_pylist([row]).drop_columns("marketYear")
        if code % 3:
            arrow_table = arrow_table.append_column(
                "unitId", pa.array([1 if code % 3 == 1 else 2.0])
            )
        pq.write_table(
            arrow_table, tmp_path / f"slice_{code}_{row['marketYear']}.parquet"
        )
    with settings(spark, {"spark.sql.files.openCostInBytes": "16m"}):
        records = read_slice_files(spark, f"{tmp_path}/slice_*.parquet")
        assert (
            records.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        )
    expected = [(code, 2000 + code % 7, code % 3 or None) for code in range(600)]
    assert_rows_equal(records.select("weeklyExports", "marketYear", "unitId"), expected)


def test_legacy_import_decodes_each_slice_file_once(spark, tmp_path, lake, monkeypatch):
    decoded_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            decoded_row_count.add(len(batch))
            yield batch

    def read_and_count(*args):
        records = read_slice_files(*args)
        return records.mapInArrow(count_rows, records.schema)

    monkeypatch.setattr("harvestlake.plans.legacy.read_slice_files", read_and_count)
    legacy_dir = write_tables(tmp_path / "old")
    pq.write_table(
        pa.table({"commodityCode": [7, 7]}), f"{legacy_dir}/commodity_7_2024.parquet"
    )
    import_legacy_lake(lake, legacy_dir, str(tmp_path / "state.csv"))
    assert decoded_row_count.value == lake.exports.read().count() == 2


def test_staging_area_is_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), staging_area(spark) as staging_dir:
        assert materialize(spark.range(3), staging_dir).count() == 3
        raise KeyError
    assert staging_dir.startswith(get_staging_root(spark)) and not glob_paths(
        spark, staging_dir
    )


def test_staging_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_staging_root(configured_session) == "hdfs:///shared"
