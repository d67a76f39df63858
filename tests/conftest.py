"""Shared Spark session and warehouse fixtures.

A small Spark job leaves most cores idle, so tests run concurrently in one session and are reported
in order. `--at-once 0` runs them sequentially. Tests that need other fixtures always run that way.
"""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook.session import build_session
from tests.support.stops import stoppable_folders
from tests.support.warehouse import Warehouse, build_dirty_warehouse

_SHARED_FIXTURES = {"spark", "rough", "sizeable"}


def pytest_addoption(parser):
    parser.addoption(
        "--warehouse", help="compare the queries on this folder of tables instead"
    )
    parser.addoption(
        "--at-once", type=int, default=6, help="how many tests run at the same time"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On small inputs, JIT optimization costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
    }
    with stoppable_folders():
        yield build_session("local[*]", spark_conf)


def _load_test_warehouse(scale_factor: str) -> Warehouse:
    return Warehouse(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def rough(request, tmp_path_factory) -> Warehouse:
    """Small tables of dirty data: nulls, edge-case strings and files, and a hot key."""
    if warehouse_dir := request.config.getoption("--warehouse", None):
        return Warehouse(warehouse_dir)
    return build_dirty_warehouse(
        _load_test_warehouse("sf0.001"), tmp_path_factory.mktemp("rough")
    )


@pytest.fixture(scope="session")
def sizeable(request) -> Warehouse:
    """Tables large enough to evaluate a model or an estimate."""
    warehouse_dir = request.config.getoption("--warehouse", None)
    return Warehouse(warehouse_dir) if warehouse_dir else _load_test_warehouse("sf0.01")


@pytest.fixture(scope="session", autouse=True)
def started_tests(request, tmp_path_factory) -> Iterator[dict[pytest.Item, Future]]:
    concurrency = request.config.getoption("--at-once", 0)
    pool = ThreadPoolExecutor(max(concurrency, 1))
    futures = {}
    for item in request.session.items if concurrency else ():
        kwargs = dict(item.callspec.params) if hasattr(item, "callspec") else {}
        fixture_names = inspect.signature(item.function).parameters.keys() - kwargs
        if "started_tests" in item.fixturenames and fixture_names <= {
            *_SHARED_FIXTURES,
            "tmp_path",
        }:
            kwargs |= {
                name: request.getfixturevalue(name)
                for name in fixture_names & _SHARED_FIXTURES
            }
            if "tmp_path" in fixture_names:
                kwargs["tmp_path"] = tmp_path_factory.mktemp("test")
            futures[item] = pool.submit(item.function, **kwargs)
    yield futures
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem):
    if future := pyfuncitem.funcargs["started_tests"].get(pyfuncitem):
        future.result()
        return True
    return None
