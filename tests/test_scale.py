"""Query plan properties required at scale, and code paths that only run on skewed data."""

import re
from hashlib import md5

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from harvestlake.analytics import queries as reports
from harvestlake.analytics.overlap import generate_candidate_pairs
from harvestlake.folders import glob_paths, get_staging_root, prepare_small_join_side
from harvestlake.operators.fuzzy_join import (
    MAX_BUCKET_SIZE,
    find_fuzzy_matches,
    pairs_to_compare,
)
from harvestlake.operators.labels import Lookups, with_category
from harvestlake.operators.ranges import build_range_filter
from harvestlake.operators.records import parse_valid_responses
from harvestlake.operators.rows import get_latest_responses
from harvestlake.plans import models
from harvestlake.plans.models import (
    build_fact_from_tables,
    build_yearly_fact_from_tables,
)
from harvestlake.plans.revisions import write_record_history
from harvestlake.quality.figures import accumulated_exports_audit, sales_balance_audit
from harvestlake.schemas import EXPORTS, SLICE
from harvestlake.sources.tables import Tables
from harvestlake.statements import load_statement
from harvestlake.streaming.jobs import SliceLog
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_df,
    get_executed_plan,
    record,
    response,
    count_operator_output_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def tables(spark, data_root):
    return Tables(spark, data_root / "sf0.01")


def test_mart_prunes_columns_and_shuffles_once(tables):
    plan = get_executed_plan(models.category_week(build_fact_from_tables(tables)))
    assert (
        plan.count("BroadcastHashJoin") == 5
        and plan.count("Exchange hashpartitioning") == 1
    )
    assert not re.search("NestedLoop|Cartesian|Python|accumulatedExports", plan)


def test_balance_audit_avoids_sort_aggregate(tables):
    assert "SortAggregate" not in get_executed_plan(
        sales_balance_audit(tables["exports"])
    )


def test_lookup_joins_do_not_force_broadcast(spark, tables):
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" not in get_executed_plan(
            models.country_year(build_yearly_fact_from_tables(tables))
        )


def test_shuffled_lookup_joins_split_skewed_commodity_partitions(spark, tables):
    commodities, *static_lookups = tables.lookups()
    lookups = Lookups(commodities, *map(F.broadcast, static_lookups))
    skewed_code = F.when(F.col("marketYear") < 2022, 101).otherwise(
        F.col("commodityCode")
    )
    exports = tables["exports"].withColumn("commodityCode", skewed_code).repartition(8)
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        two_join_fact = with_category(
            models.staging_exports(exports, lookups), tables["categories"]
        )
        single_join_fact = models.fact_exports(exports, lookups, tables["categories"])
        for fact, join_count in ((two_join_fact, 2), (single_join_fact, 1)):
            fact.toArrow()
            plan = get_executed_plan(fact).split("Initial Plan")[0]
            assert (
                re.findall(r"SortMergeJoin\S*", plan)
                == ["SortMergeJoin(skew=true)"] * join_count
            )


def test_fact_matches_sql_with_broadcast_disabled(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONF):
        fact = build_fact_from_tables(Tables(spark, data_dir))
        assert_matches_sql(
            fact, connect_duckdb(data_dir), load_statement("fact_exports")
        )


def test_selecting_latest_responses_does_not_shuffle_bodies(spark, tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_executed_plan(
            get_latest_responses(tables["export_responses"], SLICE)
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_keys_over_row_limit_are_not_broadcast_despite_small_files(spark, tables):
    exports = tables["exports"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        keys = prepare_small_join_side(exports.select(*SLICE).distinct(), max_rows=10)
        assert "Broadcast" not in get_executed_plan(
            exports.join(keys, list(SLICE), "anti")
        )


def test_slice_read_prunes_partitions_and_row_groups(tables, lake):
    lake.adopt(tables, "exports")
    plan = get_executed_plan(lake.exports.read_slices([(101, 2022)]))
    assert re.search(r"PartitionFilters: \[[^]]*marketYear#\w+ = 2022", plan)
    assert "EqualTo(commodityCode,101)" in plan and "Join" not in plan

    lake.exports.replace_slices(
        parse_valid_responses(get_latest_responses(tables["export_responses"], SLICE))
    )
    plan = get_executed_plan(lake.exports.read_slices([(101, 2022)]))
    assert plan.count("FileScan") == plan.count("EqualTo(commodityCode,101)")


def test_accumulated_exports_audit_matches_sql_for_skewed_series(spark, data_dir):
    audit = accumulated_exports_audit(Tables(spark, data_dir)["exports"], max_rows=20)
    assert_matches_sql(
        audit, connect_duckdb(data_dir), load_statement("accumulated_exports_audit")
    )


def test_balance_audit_shuffles_each_record_at_most_once(spark):
    rows = [
        record(code, when=week_index) for code in range(20) for week_index in range(50)
    ]
    audit = sales_balance_audit(create_df(spark, "exports", rows))
    assert count_operator_output_rows(audit, "Exchange") <= len(rows)


def test_balance_audit_matches_sql_for_skewed_series(spark, data_dir):
    audit = sales_balance_audit(Tables(spark, data_dir)["exports"], max_rows=20)
    assert_matches_sql(
        audit, connect_duckdb(data_dir), load_statement("sales_balance_audit")
    )


def test_chunked_record_history_matches_sql(spark, data_dir, lake):
    responses = Tables(spark, data_dir)["export_responses"]
    history = write_record_history(lake, responses, max_versions=2)
    assert_matches_sql(
        history, connect_duckdb(data_dir), load_statement("record_history")
    )


def test_only_updated_ranges_are_shuffled_with_broadcast_disabled(spark, tables, lake):
    lake.adopt(tables, "exports")
    responses = [response(1, [5], 101, 2022), response(2, [], 102, 2024)]
    lake.exports.replace_slices(
        parse_valid_responses(create_df(spark, "export_responses", responses))
    )
    replaced = lake.exports.read(as_of=1).join(
        create_df(spark, "export_responses", responses), [*SLICE]
    )
    with settings(spark, NO_BROADCAST_CONF):
        current = lake.exports.read()
        assert count_operator_output_rows(current, "Exchange") <= replaced.count() + 10
    assert_rows_equal(current, lake.exports.read().collect())


def test_range_filter_covers_all_keys_and_is_selective(spark):
    keys = [(n, 2023) for n in (*range(100), *range(5000, 5100))] + [
        (None, 2020),
        (7, None),
    ]
    other_keys = [(2500, 2023), (50, 2022), (None, 2023)]
    range_filter = build_range_filter(create_df(spark, "release_state", keys))
    assert_rows_equal(
        create_df(spark, "release_state", keys + other_keys)
        .filter(range_filter)
        .select(*SLICE),
        keys,
    )
    boundary_keys = create_df(spark, "release_state", [(-(2**63), 1), (2**63 - 1, 1)])
    assert boundary_keys.filter(build_range_filter(boundary_keys)).count() == 2
    assert boundary_keys.filter(build_range_filter(boundary_keys.limit(0))).isEmpty()


def test_small_batch_scans_only_its_key_range_of_history(spark, tables, lake):
    history = tables["exports"].filter("commodityCode IS NOT NULL")
    batch = history.filter("commodityCode = 101 AND marketYear = 2022")
    batch_slice = create_df(spark, "release_state", [(101, 2022)])
    log = SliceLog(lake, "log", EXPORTS)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        log.add_unseen(history, history.select(*SLICE))
        lake.exports.table.replace(
            history.withColumn("responseId", F.lit(1).cast("bigint"))
        )
    logged_count = log.read().count()
    assert (
        count_operator_output_rows(log.add_unseen(batch, batch_slice), "Scan parquet")
        < logged_count / 4
    )
    assert log.read().count() == logged_count
    loaded = lake.exports.loaded_responses(build_range_filter(batch_slice))
    assert count_operator_output_rows(loaded, "Scan parquet") < logged_count / 4


def create_lot_names_df(spark, column, lot_numbers):
    prefix = "frozen boneless beef, chilled and vacuum packed for export, lot "
    names = [(prefix + md5(b"%d" % number).hexdigest()[:8],) for number in lot_numbers]
    return spark.createDataFrame(names, [column])


def test_fuzzy_join_limits_candidate_pairs_for_names_with_common_prefix(
    spark, tmp_path
):
    for size in (500, 1000):
        texts = create_lot_names_df(spark, "text", range(size))
        candidates = create_lot_names_df(
            spark, "candidate", range(size - 1, 2 * size - 1)
        )
        assert (
            pairs_to_compare(texts, candidates, str(tmp_path), max_crowd=2).count()
            < 20 * size
        )
    assert (
        pairs_to_compare(texts, candidates, str(tmp_path)).count()
        < MAX_BUCKET_SIZE * size
    )
    assert_rows_equal(
        find_fuzzy_matches(texts, candidates).filter("distance = 0").select("distance"),
        [(0,)],
    )


def test_shipment_shared_by_all_commodities_generates_no_candidate_pairs(
    spark, tmp_path
):
    elements = spark.range(40_000).selectExpr(
        "id div 10 setId", "if(id % 10 = 0, 0, id) element"
    )
    assert generate_candidate_pairs(elements, 0.2, str(tmp_path)).isEmpty()


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every intermediate table written during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans


def test_dashboard_scans_exports_once(spark, tables, written_plans):
    result = reports.dashboard_extracts(spark, tables.folder)
    assert (
        "".join([*written_plans, get_executed_plan(result)]).count("/exports.parquet")
        == 1
    )


def test_matrix_balancing_scans_two_years_and_cleans_up_intermediates(
    spark, tables, written_plans
):
    staging_glob = f"{get_staging_root(spark)}/harvestlake/*"
    initial_count = len(glob_paths(spark, staging_glob))
    reports.balance_trade_matrix(spark, tables.folder)
    assert "GreaterThanOrEqual(weekEndingDate,2022-01-01" in written_plans[0]
    assert len(glob_paths(spark, staging_glob)) == initial_count + 1
