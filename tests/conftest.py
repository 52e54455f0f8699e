import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from harvestlake.session import create_local_session
from harvestlake.storage.lake import Lake
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_executed_plan, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.sparkContext.setLogLevel("ERROR")
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    """Return a directory of input tables with sample data, generated edge cases or no rows."""
    if request.param == "given":
        return str(data_root / "sf0.01")
    tables = generate_edge_case_tables(seed=1) if request.param == "odd" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def saved_plans(monkeypatch):
    """Capture the physical plan of each table version written during a test, keyed by path."""
    plans, original_save = {}, DataFrameWriter.save

    def capture_plan_and_save(writer, path):
        plans[path] = get_executed_plan(writer._df)
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    return plans
