import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from shelfsight.plans.registry import QUERIES
from shelfsight.session import build_session
from shelfsight.sources.folder import TableFolder
from shelfsight.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import collect_rows, write_tables

COMPARED_FOLDERS = ("sample", "awkward", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shelfsight-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # A time zone with a half-hour offset and DST exposes any date logic that does not use UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return input directories by dataset name: two samples, synthetic edge cases and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01.",
            returncode=4,
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(samples_dir / "sf0.001"),
        "sample": str(samples_dir / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=COMPARED_FOLDERS)
def data_dir(request, folders):
    return folders[request.param]


@pytest.fixture(scope="session")
def answer(spark, folders):
    """Return a function that gets the rows of a named query for one of the ``COMPARED_FOLDERS`` datasets.

    The datasets are small, so each query runs on all of them concurrently and the results are cached.
    """

    @cache
    def run_on_all_datasets(query_name: str) -> dict:
        def run_query(input_dir: str) -> list[dict]:
            return collect_rows(QUERIES[query_name](spark, input_dir))

        with ThreadPoolExecutor() as pool:
            return {
                folders[dataset]: pool.submit(run_query, folders[dataset])
                for dataset in COMPARED_FOLDERS
            }

    return lambda query_name, input_dir: run_on_all_datasets(query_name)[
        input_dir
    ].result()


@pytest.fixture
def inputs(spark, folders):
    return TableFolder(spark, folders["tiny"])


@pytest.fixture
def warehouse(spark, tmp_path, inputs):
    """Create a warehouse with the tiny sample as its historical data."""
    return Warehouse(spark, tmp_path / "warehouse", history=inputs)


@pytest.fixture
def blank_warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "blank")
