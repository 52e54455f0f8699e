"""Ingestion and build jobs exposed as queries over a directory of input tables.

Each query runs its job in a new scratch lake, using recorded responses in place of the service, and
returns rows read from the job's output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harvestlake.functions.request_paths import (
    CATALOG_ENDPOINT,
    LOOKUP_ENDPOINTS,
    slice_path,
)
from harvestlake.operators.releases import (
    PREVIOUS_RELEASE_TIME_COL,
    RELEASE_TIME_COL,
    advance_state,
    align_releases,
    get_changed_slices,
    is_due,
)
from harvestlake.operators.rows import filter_not_null, union_all
from harvestlake.plans import (
    category_seed,
    lists,
    models,
    payloads,
    refresh,
    revisions,
    warehouse,
)
from harvestlake.plans.models import (
    build_fact_from_tables,
    build_yearly_fact_from_tables,
)
from harvestlake.plans.panel import publish_weekly_panel
from harvestlake.plans.weekly_mart import WeeklyMart
from harvestlake.quality.keys import profile_nulls
from harvestlake.schemas import SLICE
from harvestlake.sources.export_service import (
    LiveService,
    RecordedService,
    ReplayService,
)
from harvestlake.sources.http import ApiClient
from harvestlake.sources.tables import Tables
from harvestlake.storage.lake import Lake


def _open_tables_and_lake(spark: SparkSession, data_dir: str) -> tuple[Tables, Lake]:
    return Tables(spark, data_dir), Lake.scratch(spark)


def _open_with_history(spark: SparkSession, data_dir: str) -> tuple[Tables, Lake]:
    tables, lake = _open_tables_and_lake(spark, data_dir)
    lake.adopt(tables, "exports", "release_state")
    return tables, lake


def staging_exports(
    spark: SparkSession, data_dir: str, test_run: bool = False
) -> DataFrame:
    """Return export records enriched with commodity, country, region and unit names."""
    tables = Tables(spark, data_dir)
    staging = models.staging_exports(tables["exports"], tables.lookups(), test_run)
    return warehouse.register_temp_view(staging, "staging_exports")


def staging_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 100 arbitrary staging rows for a quick smoke test."""
    return staging_exports(spark, data_dir, test_run=True)


def fact_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled and categorised fact table, clustered by country and category."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    return warehouse.publish_model(lake, "fact_exports", build_fact_from_tables(tables))


def category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of weekly sales and shipments per category."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    return warehouse.publish_model(
        lake, "category_week", models.category_week(build_fact_from_tables(tables))
    )


def category_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of yearly tonnage per category."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    mart = models.category_year(build_yearly_fact_from_tables(tables))
    return warehouse.publish_model(lake, "category_year", mart)


def country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of yearly tonnage per destination."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    mart = models.country_year(build_yearly_fact_from_tables(tables))
    return warehouse.publish_model(lake, "country_year", mart)


def rebuild_models(spark: SparkSession, data_dir: str, **model_options) -> DataFrame:
    """Rebuild all five models and return the control totals for each."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    published_models = warehouse.rebuild_models(
        lake, tables["exports"], tables.lookups(), tables["categories"], **model_options
    )
    return warehouse.compute_control_totals(published_models)


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the lake's exports and lookups as views and return their row and null counts."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    lake.adopt(tables, "exports", *LOOKUP_ENDPOINTS.values())
    return profile_nulls(warehouse.register_source_views(lake))


def build_category_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match commodities to the hand-edited category sheet and save the mapping as CSV."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    seed = category_seed.build_category_seed(
        tables["commodities"], tables["category_sheet"]
    )
    return lake.category_seed.replace(seed)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh lists and slices, rebuild the models, and return yearly tonnage per destination."""
    tables, lake = _open_with_history(spark, data_dir)
    return refresh.refresh_all(lake, RecordedService(tables), tables["categories"])[
        "country_year"
    ]


def live_service_refresh(
    spark: SparkSession,
    data_dir: str,
    service_url: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Run the full refresh through the HTTP client and report the outcome of each due slice.

    The client sends its API key, makes parallel requests, retries failed or invalid responses three
    times, and logs every response in the lake. Without a ``service_url``, recorded responses are
    replayed and ``responseId`` identifies the recorded response. ``lake_root`` may be any Hadoop
    URI; a lake with no release state is first seeded with the exports and state in ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    lake = Lake(spark, lake_root) if lake_root else Lake.scratch(spark)
    if not lake.release_state.versions():
        lake.adopt(tables, "exports")
        lake.adopt(tables, "release_state")
    replay_service = ReplayService(lake, tables)
    service = (
        LiveService(lake, ApiClient(service_url)) if service_url else replay_service
    )
    refresh.refresh_all(lake, service, tables["categories"])
    report = refresh.load_report(lake).read()
    if service is replay_service:
        report = report.drop("responseId").join(
            replay_service.recorded_ids(), [*SLICE, "calls"], "left"
        )
    report_with_state = report.join(lake.release_state.read(), list(SLICE), "left")
    return refresh.with_slice_stats(report_with_state, lake.exports.read()).select(
        *SLICE,
        "calls",
        F.isnull("fault").alias("loaded"),
        F.when(F.isnull("fault"), F.col("responseId")).alias("responseId"),
        "recordCount",
        "weeklyExports",
        F.col(RELEASE_TIME_COL).alias("savedTime"),
    )


def keep_raw_answers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Replay all recorded polls through the HTTP client and list the logged responses."""
    lake = Lake(spark, lake_root) if lake_root else Lake.scratch(spark)
    ReplayService(lake, Tables(spark, data_dir)).replay_all_polls()
    call_window = Window.partitionBy(*SLICE, "polledAt").orderBy("responseId")
    body_cols = (
        F.octet_length("body").cast("bigint").alias("bodyBytes"),
        F.sha2("body", 256).alias("bodyDigest"),
    )
    calls = lake.logged_responses.read().select(
        *SLICE, "responseId", "polledAt", "status", *body_cols
    )
    return union_all(
        calls.select(
            slice_path().alias("requestPath"),
            "polledAt",
            F.row_number().over(call_window).cast("bigint").alias("callNumber"),
            "status",
            "bodyBytes",
            "bodyDigest",
        ),
        lake.logged_lists.read().select(
            F.col("endpoint").alias("requestPath"), "polledAt", *body_cols
        ),
    )


def publish_lasting_names(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Publish persistent source and staging views and return totals before and after a refresh.

    Each read resolves the views by name in a new session. A new database is used by default.
    """
    tables, lake = _open_tables_and_lake(spark, data_dir)
    lake.adopt(tables, "exports", "release_state", *LOOKUP_ENDPOINTS.values())
    database = database or f"harvestlake_{uuid.uuid4().hex}"
    view_names = warehouse.publish_persistent_views(lake, database)

    def snapshot_view_totals(phase: str) -> DataFrame:
        session = spark.newSession()
        totals = warehouse.compute_view_totals(
            {n: session.table(f"{database}.{n}") for n in view_names}
        )
        phase_totals = totals.select(F.lit(phase).alias("phase"), "*")
        return lake.snapshot(f"totals_{phase}", phase_totals.schema).replace(
            phase_totals, rebalance=False
        )

    totals_before = snapshot_view_totals("before")
    lists.refresh_lists(lake, RecordedService(tables).lists(), LOOKUP_ENDPOINTS)
    refresh.refresh_slices(lake, RecordedService(tables), tables["release_catalog"])
    return union_all(totals_before, snapshot_view_totals("after"))


def clean_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a panel with one row per lane and week.

    Invalid records are quarantined, market years are combined and gaps are filled.
    """
    tables, lake = _open_tables_and_lake(spark, data_dir)
    return publish_weekly_panel(lake, tables["exports"])


def refresh_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the four lookups with their latest valid polls and return all their entries."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    lists.refresh_lists(lake, RecordedService(tables).lists(), LOOKUP_ENDPOINTS)

    def normalize_lookup(endpoint: str, lookup: DataFrame) -> DataFrame:
        renamed = lookup.withColumnsRenamed(
            dict(zip(lookup.columns, ["code", "label", "parentId"]))
        )
        return renamed.select(F.lit(endpoint).alias("endpoint"), "*")

    return union_all(
        *(
            normalize_lookup(e, lake.lists[name].read())
            for e, name in LOOKUP_ENDPOINTS.items()
        )
    )


def ingest_release_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the latest valid poll of the release catalog and return the stored rows."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    lists.refresh_lists(lake, RecordedService(tables).lists(), [CATALOG_ENDPOINT])
    return lake.release_catalog.read()


def commodity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each commodity's name and default unit."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    return lists.write_commodity_history(lake, RecordedService(tables).lists())


def plan_changed_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slices the next refresh would request: all of them if there is no state."""
    tables = Tables(spark, data_dir)
    return get_changed_slices(tables["release_catalog"], tables["release_state"])


def advance_release_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release state as saved after a run that loaded every due slice."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    state = lake.release_state.replace(tables["release_state"])
    return lake.release_state.replace(advance_state(tables["release_catalog"], state))


def ingest_export_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest response for each requested slice, if that response is valid."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    requested_slices = tables["export_responses"].select(*SLICE).distinct()
    refresh.load_slices(lake, RecordedService(tables), requested_slices)
    return lake.exports.read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the re-released slices and return the full export store."""
    tables, lake = _open_with_history(spark, data_dir)
    refresh.refresh_slices(lake, RecordedService(tables), tables["release_catalog"])
    return lake.exports.read()


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every released slice into an empty lake and report each catalog slice's outcome."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    catalog = tables["release_catalog"]
    refresh.refresh_slices(lake, RecordedService(tables), catalog)
    outcome = (
        F.when(F.isnull(RELEASE_TIME_COL), "announced")
        .when(F.isnull(PREVIOUS_RELEASE_TIME_COL), "failed")
        .otherwise("loaded")
    )
    slices = align_releases(catalog, lake.release_state.read())
    return refresh.with_slice_stats(slices, lake.exports.read()).select(
        *SLICE,
        outcome.alias("outcome"),
        "recordCount",
        "weeklyExports",
        F.col(PREVIOUS_RELEASE_TIME_COL).alias("savedTime"),
    )


def resume_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted refresh, restart it, and report the status of every slice.

    The first run publishes the revised slices, but not the new slices or the release state. The
    second run recovers using only the lake's root path.
    """
    tables, interrupted_lake = _open_with_history(spark, data_dir)
    service = RecordedService(tables)
    catalog = tables["release_catalog"]
    due_slices = get_changed_slices(catalog, interrupted_lake.release_state.read())
    refresh.load_slices(
        interrupted_lake,
        service,
        filter_not_null(due_slices, PREVIOUS_RELEASE_TIME_COL),
    )

    lake = Lake(spark, interrupted_lake.root)
    refresh.refresh_slices(lake, service, catalog)
    slices = align_releases(catalog, lake.release_state.read())
    return refresh.with_slice_stats(slices, lake.exports.read(), "full").select(
        *SLICE,
        "recordCount",
        "weeklyExports",
        is_due(F.col(RELEASE_TIME_COL), F.col(PREVIOUS_RELEASE_TIME_COL)).alias(
            "stillDue"
        ),
        F.col(PREVIOUS_RELEASE_TIME_COL).alias("savedTime"),
    )


def backfill_commodity(
    spark: SparkSession, data_dir: str, commodity_code: int = 101
) -> DataFrame:
    """Backfill every market year in the catalog for one commodity and report each outcome."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    report = refresh.backfill_commodity(
        lake, RecordedService(tables), tables["release_catalog"], commodity_code
    )
    outcomes = report.select(*SLICE, "responseId", F.isnull("fault").alias("loaded"))
    return refresh.with_slice_stats(outcomes, lake.exports.read())


def read_slices(
    spark: SparkSession,
    data_dir: str,
    work_list: Iterable[tuple[int, int]] = ((101, 2022), (102, 2022), (1608, 1998)),
) -> DataFrame:
    """Store all exports, then read only the given (commodity, market year) slices."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    lake.adopt(tables, "exports")
    return lake.exports.read_slices(work_list)


def incremental_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly mart, refresh the slices, and update only the affected groups."""
    tables, lake = _open_with_history(spark, data_dir)
    mart = WeeklyMart(
        lake, "category_week_tallies", tables.lookups(), tables["categories"]
    )
    mart.rebuild(lake.exports)
    refresh.refresh_slices(lake, RecordedService(tables), tables["release_catalog"])
    mart.update(lake.exports)
    return mart.read()


def archive_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the latest raw responses as JSON and return counts for each archive entry."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    payloads.archive_payloads(
        lake, tables["lookup_payloads"], tables.for_parsing("export_responses")
    )
    return payloads.build_archive_inventory(payloads.payload_archive(lake).read())


def union_with_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest responses leniently, listing any fields not declared in the schema."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    records = payloads.lenient_records(tables.for_parsing("export_responses"))
    table = lake.snapshot(
        "lenient_records", records.schema, partition_by=["marketYear"]
    )
    return table.replace(records).drop("extraValues")


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the latest responses would add, remove or change."""
    tables = Tables(spark, data_dir)
    return revisions.revision_diff(
        tables["exports"], tables.for_parsing("export_responses")
    )


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each weekly export value with its validity period."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    return revisions.write_record_history(lake, tables.for_parsing("export_responses"))


def exports_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 12, 6)
) -> DataFrame:
    """Return a point-in-time view of the export records as of ``moment``."""
    tables = Tables(spark, data_dir)
    responses = tables.for_parsing("export_responses")
    return revisions.exports_as_of(tables["exports"], responses, moment)


def merge_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all re-released records into a table with one row per series and week."""
    tables, lake = _open_tables_and_lake(spark, data_dir)
    revisions.initialize_latest_records(lake, tables["exports"])
    revisions.merge_latest_records(lake, tables.for_parsing("export_responses"))
    return revisions.latest_records(lake).read()
