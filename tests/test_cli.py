"""End-to-end CLI tests, from an empty lake to published marts, using a file-backed stub API."""

import pyarrow.parquet as pq
import pytest

from harvestlake.cli import main
from harvestlake.registry import discover_queries
from tests.support import create_arrow_table, assert_rows_equal, record, to_json, week


@pytest.fixture
def publish(tmp_path):
    def stub_endpoint(path, records):
        file = tmp_path / "service" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(to_json(records))

    stub_endpoint(
        "commodities",
        [{"commodityCode": 101, "commodityName": "Corn Oil", "unitId": 2}],
    )
    stub_endpoint(
        "countries", [{"countryCode": 10, "countryDescription": "JAPAN", "regionId": 1}]
    )
    stub_endpoint("regions", [{"regionId": 1, "regionName": "Asia"}])
    stub_endpoint("unitsOfMeasure", [{"unitId": 2, "unitNames": "Pounds"}])
    catalog = [{"commodityCode": 101, "marketYear": year} for year in (2022, 2023)]
    stub_endpoint(
        "datareleasedates",
        [{**entry, "releaseTimeStamp": week(1)} for entry in catalog],
    )

    def publish_slice(year, pounds):
        shipment = {
            "countryCode": 10,
            "weekEndingDate": week(0),
            "weeklyExports": pounds,
        }
        stub_endpoint(
            f"exports/commodityCode/101/allCountries/marketYear/{year}", [shipment]
        )

    return publish_slice


def test_pipeline_from_legacy_files_to_published_marts(
    spark, lake, tmp_path, publish, capsys
):
    def run_cli(command, *args):
        main([command, "--lake", lake.root, *map(str, args)])
        return capsys.readouterr().out

    def assert_tons(expected_tons):
        mart_df = spark.table("default.category_year").select(
            "category", "yearlyExports"
        )
        assert_rows_equal(mart_df, [("Grain/Seed Oil", expected_tons)])

    pq.write_table(
        create_arrow_table("exports", [record(shipped=2)]),
        tmp_path / "old_101_2022.parquet",
    )
    state_path = tmp_path / "state.csv"
    sheet_path = tmp_path / "sheet.csv"
    state_path.write_text(
        f"commodityCode,marketYear,releaseTimeStamp\n101,2022,{week(1)}\n"
    )
    sheet_path.write_text("Name,Category,Total,categoryTotalMarker\nCorn Oil,Oil,12,\n")
    run_cli("adopt", "--slices", tmp_path / "old_*.parquet", "--state", state_path)
    seed_path = run_cli(
        "seed", "--sheet", sheet_path, "--commodities", tmp_path / "service/commodities"
    ).strip()

    service_args = [
        "--service-url",
        (tmp_path / "service").as_uri(),
        "--connections",
        2,
    ]
    model_args = [
        "--categories",
        seed_path,
        "--pound-factor",
        0.5,
        "--database",
        "default",
    ]
    publish(2022, 1000)
    publish(2023, 40)
    assert "country_year" in run_cli("refresh", *service_args, *model_args)
    assert_tons(21.0)

    run_cli("backfill", *service_args, "--commodity", 101)
    run_cli("fold")
    assert "exports/changes/version=2" in run_cli("superseded")
    run_cli("compact")
    run_cli("rebuild", *model_args)
    assert_tons(520.0)
    assert "exports/changes/version=2" in run_cli("superseded")
    findings_df = discover_queries()["slice_coverage_audit"](spark, lake.root).select(
        "finding"
    )
    assert_rows_equal(findings_df, [("ok",)] * 2)
    assert (
        discover_queries()["top_destinations"](spark, lake.root).first().countryName
        == "JAPAN"
    )


def test_refresh_with_failed_slices_builds_models_then_exits_with_error(
    lake, data_root, tmp_path
):
    seed_path = tmp_path / "categories.csv"
    seed_path.write_text(
        "commodityCode,commodityName,Category,categoryTotalMarker\n101,,Grain,\n"
    )
    common_args = ["--lake", lake.root, "--categories", str(seed_path)]
    with pytest.raises(FileNotFoundError, match="No exports"):
        main(["rebuild", *common_args])
    with pytest.raises(SystemExit, match="slices: bad_status"):
        main(["refresh", *common_args, "--recorded", str(data_root / "sf0.01")])
    assert not lake.spark.table("category_week").isEmpty()


def test_lists_and_runs_queries(spark, data_root, tmp_path, capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    data_args = ["--data", str(data_root / "sf0.001")]
    main(["query", "check_not_null", *data_args, "--output", f"{tmp_path}/result"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").first().columnName == "commodityCode"
    )
    main(["stream", "fetch_health", *data_args, "--lake", f"{tmp_path}/lake"])
    assert list(tmp_path.glob("lake/fetch_health/changes/version=1/*.parquet"))


def test_energy_command_prints_route_metadata_and_data(spark, tmp_path, capsys):
    route_dir = tmp_path / "v2" / "gas"
    route_dir.mkdir(parents=True)
    (route_dir / "?api_key=").write_text('{"response": {"name": "Natural gas"}}')
    (route_dir / "data?data[]=price&api_key=").write_text(
        '{"response": {"data": [{"price": 2.5}]}}'
    )
    command = ["energy", "gas", "--service-url", tmp_path.as_uri()]
    main(command)
    assert "Natural gas" in capsys.readouterr().out
    main([*command, "--fields", "price"])
    assert "2.5" in capsys.readouterr().out
