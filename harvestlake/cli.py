"""Command line for running the jobs against a lake, and the queries against input tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

from harvestlake.folders import materialize
from harvestlake.functions.units import METRIC_TONS_PER_POUND
from harvestlake.plans import category_seed, legacy, panel, refresh, warehouse
from harvestlake.registry import discover_queries
from harvestlake.schemas import CATEGORY_SHEET, COMMODITIES, RELEASE_STATE
from harvestlake.session import create_cluster_session
from harvestlake.sources import energy_service
from harvestlake.sources.export_service import (
    ExportService,
    LiveService,
    RecordedService,
)
from harvestlake.sources.http import ApiClient
from harvestlake.sources.tables import Tables
from harvestlake.storage.files import read_csv, read_json_arrays
from harvestlake.storage.lake import Lake
from harvestlake.streaming.queries import STREAM_JOBS


def _open_lake(args: Namespace) -> Lake:
    return Lake(create_cluster_session(), args.lake)


def _create_export_service(lake: Lake, args: Namespace) -> ExportService:
    if args.recorded:
        return RecordedService(Tables(lake.spark, args.recorded))
    client = ApiClient(
        args.service_url, args.key_variable, connections=args.connections
    )
    return LiveService(lake, client)


def _refresh(args: Namespace) -> None:
    """Refresh the lists and the re-released slices, then rebuild the models."""
    lake = _open_lake(args)
    refresh.refresh_sources(lake, _create_export_service(lake, args))
    _rebuild(args)
    if missed := refresh.describe_refresh_failures(lake):
        raise SystemExit("The models were rebuilt, but without " + "; ".join(missed))


def _rebuild(args: Namespace) -> None:
    """Rebuild the models from what the lake holds, and show their control totals."""
    lake = _open_lake(args)
    curated = category_seed.load_category_seed(lake.spark, args.categories)
    categories = lake.categories.replace(curated)
    options = {"test_run": args.test_run, "pound_factor": args.pound_factor}
    published = warehouse.rebuild_from_lake(lake, categories, **options)
    if args.database:
        warehouse.publish_persistent_views(lake, args.database)
        warehouse.register_models(lake, args.database)
    warehouse.compute_control_totals(published).show(truncate=False)


def _backfill(args: Namespace) -> None:
    """Reload every listed market year of one commodity."""
    lake = _open_lake(args)
    catalog = lake.release_catalog.read()
    refresh.backfill_commodity(
        lake, _create_export_service(lake, args), catalog, args.commodity
    ).show(100)


def _adopt(args: Namespace) -> None:
    """Take over an old lake, or only its slice files, with their release state."""
    lake = _open_lake(args)
    if args.folder:
        legacy.import_legacy_lake(lake, args.folder, args.state)
        return
    legacy.import_slice_files(lake, args.slices)
    lake.release_state.replace(
        read_csv(lake.spark, args.state, RELEASE_STATE, missing_ok=True)
    )


def _seed(args: Namespace) -> None:
    """Build the category map from the hand-edited sheet, and print where it was saved."""
    lake = _open_lake(args)
    commodities = lake.lookups().commodities
    if args.commodities:
        commodities = read_json_arrays(lake.spark, args.commodities, COMMODITIES)
    sheet = read_csv(lake.spark, args.sheet, CATEGORY_SHEET)
    lake.category_seed.replace(category_seed.build_category_seed(commodities, sheet))
    print(lake.category_seed.live_versions()[0].folder)


def _panel(args: Namespace) -> None:
    """Publish the panel with one row per lane and week, and quarantine what does not fit it."""
    lake = _open_lake(args)
    panel.publish_weekly_panel(lake, lake.exports.read())
    panel.get_panel_quarantine_table(lake).read().groupBy("reason").count().show()


def _compact(args: Namespace) -> None:
    """Rewrite the export store as few large files."""
    _open_lake(args).exports.compact()


def _fold(args: Namespace) -> None:
    """Compact only the market years of the export store that have replaced slices."""
    _open_lake(args).exports.fold_updates()


def _superseded(args: Namespace) -> None:
    """Print the lake's folders that no new reader needs."""
    for folder in _open_lake(args).superseded():
        print(folder)


def _stream(args: Namespace) -> None:
    """Run or resume a streaming job."""
    lake = _open_lake(args)
    job = STREAM_JOBS[args.job](
        lake, Tables(lake.spark, args.data, args.files_per_batch)
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(**trigger).awaitTermination()


def _energy(args: Namespace) -> None:
    """Show what routes of the energy service offer, or their figures for chosen fields."""
    requests = create_cluster_session().createDataFrame(
        [(number, route, args.fields) for number, route in enumerate(args.routes)],
        "responseId long, route string, requestedFields array<string>",
    )
    client = energy_service.create_energy_client(args.service_url)
    answers = materialize(energy_service.fetch_routes(requests, client))
    read = (
        energy_service.selected_fields if args.fields else energy_service.route_metadata
    )
    _write_or_show(read(answers), args)
    if failed := [row.route for row in answers.filter("NOT succeeded").collect()]:
        raise SystemExit(f"No answer for {failed}")


def _query(args: Namespace) -> None:
    """Run a query over a folder of input tables, or over a lake."""
    _write_or_show(
        discover_queries()[args.name](create_cluster_session(), args.data), args
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _queries(args: Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    lake, data, output, service, models = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("--lake", required=True, help="root URI of the lake")
    data.add_argument(
        "--data", required=True, help="folder of input tables, or root of a lake"
    )
    output.add_argument("--output", help="write all rows to this new Parquet folder")
    source = service.add_mutually_exclusive_group(required=True)
    source.add_argument("--service-url", help="base URL of the export service")
    source.add_argument("--recorded", help="folder of recorded answers to use instead")
    service.add_argument(
        "--key-variable", default=ApiClient.key_variable, help="holds the key"
    )
    service.add_argument("--connections", type=int, default=ApiClient.connections)
    models.add_argument("--categories", required=True, help="the category map, as CSV")
    models.add_argument(
        "--test-run", action="store_true", help="cap staging at 100 rows"
    )
    models.add_argument("--pound-factor", type=float, default=METRIC_TONS_PER_POUND)
    models.add_argument(
        "--database", help="give sources and models lasting names there"
    )

    parser = ArgumentParser(prog="harvestlake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run, *shared: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=shared
        )
        added.set_defaults(run=run)
        return added

    command(_refresh, lake, service, models)
    command(_rebuild, lake, models)
    command(_backfill, lake, service).add_argument(
        "--commodity", type=int, required=True
    )
    adopt = command(_adopt, lake)
    old_files = adopt.add_mutually_exclusive_group(required=True)
    old_files.add_argument(
        "--folder", help="holds the slice files and the four lookups"
    )
    old_files.add_argument("--slices", help="glob of files named *_<year>.parquet")
    adopt.add_argument(
        "--state", required=True, help="CSV of loaded releases; may be missing"
    )
    seed = command(_seed, lake)
    seed.add_argument("--sheet", required=True, help="the sheet, saved as CSV")
    seed.add_argument(
        "--commodities", help="JSON array to use instead of the lake's lookup"
    )
    command(_panel, lake)
    command(_compact, lake)
    command(_fold, lake)
    command(_superseded, lake)
    stream = command(_stream, lake, data)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="keep running, at an interval such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    energy = command(_energy, output)
    energy.add_argument("routes", nargs="+")
    energy.add_argument(
        "--service-url", required=True, help="its key is in ENERGY_API_KEY"
    )
    energy.add_argument("--fields", nargs="+")
    command(_query, data, output).add_argument(
        "name", choices=discover_queries(), metavar="name"
    )
    command(_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv``, or else the command line, names."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args = _build_parser().parse_args(argv)
    args.run(args)
