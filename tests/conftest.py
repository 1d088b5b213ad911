import multiprocessing
import os
from pathlib import Path

import pytest

from tests.odd_shop import make_edge_case_tables
from tests.support import compare_with_statements, start_spark, write_source
from tillworks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_spark(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="session", autouse=True)
def comparisons(request, tmp_path_factory):
    """Start the selected query-vs-SQL comparisons. There are many, so they run in parallel with the other tests."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.get_closest_marker("comparison")
    ]
    cases = {
        (params["shop"], params["name"]): (
            request.getfixturevalue(params["shop"]),
            params["name"],
        )
        for params in selected
    }
    with multiprocessing.get_context("spawn").Pool(1) as pool:
        yield cases and pool.apply_async(
            compare_with_statements, (cases, tmp_path_factory.mktemp("catalog"))
        )


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a realistic retail dataset with 25,000 order lines."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small edge-case dataset with nulls, ties, hot keys, extreme values and malformed input."""
    return write_source(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that builds a warehouse from the given source rows; unspecified tables are empty."""
    return lambda **tables: Warehouse(
        spark, write_source(tmp_path / "source", **tables), str(tmp_path / "warehouse")
    )
