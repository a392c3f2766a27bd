"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample tables."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from counterweight.catalog import discover_commands
from counterweight.session import build_session
from tests.awkward_rows import write_tables
from tests.expected import ReferenceDatabase


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-Xms3g -Xmn1g -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample tables, with edge-case rows added to each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_tables(sample_dir, tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def restated(data_dir: str) -> ReferenceDatabase:
    return ReferenceDatabase(data_dir)


@pytest.fixture(scope="session")
def output_root(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the output root for queries run by ``result``. Each subdirectory is named after its query."""
    return str(tmp_path_factory.mktemp("outputs"))


@pytest.fixture(scope="session")
def result(
    spark: SparkSession, data_dir: str, output_root: str
) -> Callable[[str], pa.Table]:
    """Return a function that runs a query on ``data_dir`` and caches the result for the test session."""

    @cache
    def run_query(name: str) -> pa.Table:
        query = discover_commands()[name]
        output_kwargs = (
            {"output": f"{output_root}/{name}"}
            if "output" in query.__annotations__
            else {}
        )
        return query(spark, data_dir, **output_kwargs).toArrow()

    return run_query


@pytest.fixture(scope="session")
def results(result: Callable[[str], pa.Table]) -> Callable[..., list[pa.Table]]:
    """Return a function that runs queries concurrently via ``result``, since planning dominates small queries."""

    def run_queries(*names: str) -> list[pa.Table]:
        with ThreadPoolExecutor(4) as pool:
            return list(pool.map(result, names))

    return run_queries
