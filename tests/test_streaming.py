"""Streaming jobs produce the same rows regardless of input order, batching and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from harvestlake.sources.tables import Tables
from harvestlake.statements import load_statement
from harvestlake.storage.lake import Lake
from harvestlake.streaming.queries import STREAM_JOBS
from harvestlake.streaming.responses import rejected_responses
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    response,
    settings,
)

STREAMED_TABLES = ("exports", "export_responses", "lookup_payloads")


def append_part_file(input_dir, name, rows):
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def delete_last_checkpoint_commit(lake_root):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commit = max(lake_root.glob("checkpoints/*/commits/[0-9]*"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_matches_sql_with_out_of_order_and_replayed_batches(
    spark, tmp_path, job
):
    input_dir = tmp_path / "input"
    lake_root = tmp_path / "lake"
    tables = generate_edge_case_tables(seed=2)
    for name, rows in tables.items():
        random.Random(0).shuffle(rows)
        if name not in STREAMED_TABLES:
            append_part_file(input_dir, name, rows)
    Lake(spark, lake_root).exports.replace(
        create_df(spark, "exports", tables["exports"])
    )

    def append_parts_and_run(*parts):
        for part in parts:
            for name in STREAMED_TABLES:
                append_part_file(input_dir, name, tables[name][part::3])
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            return STREAM_JOBS[job](
                Lake(spark, lake_root), Tables(spark, input_dir, 1)
            ).catch_up()

    append_parts_and_run(0, 1)
    delete_last_checkpoint_commit(lake_root)
    assert_matches_sql(
        append_parts_and_run(2),
        connect_duckdb(input_dir),
        load_statement(f"stream_{job}"),
    )


def test_late_response_does_not_restore_slice_emptied_by_newer_response(
    spark, tmp_path, lake
):
    for responses in (
        [response(2, [5]), response(3, [])],
        [response(1, [7]), response(4, "[")],
    ):
        append_part_file(tmp_path, "export_responses", responses)
        assert_rows_equal(
            STREAM_JOBS["slice_upsert"](lake, Tables(spark, tmp_path)).catch_up(), []
        )
    rejected = rejected_responses(lake).read()
    assert_rows_equal(rejected.select("responseId", "fault"), [(4, "not_an_array")])


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, data_root, lake):
    job = STREAM_JOBS["open_sales"](lake, Tables(spark, data_root / "sf0.001"))
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
