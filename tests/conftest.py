from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from hustings.session import build_session, temporary_settings
from tests import odd_tables
from tests.support import data_dir, collect_tuples


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and auto-broadcast so tiny tables shuffle like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folders(odd_dir, empty_dir) -> dict[str, str]:
    generated_dirs = {scale: data_dir(scale) for scale in ("sf0.01", "sf0.1")}
    return generated_dirs | {"odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def pool(spark) -> Iterator[ThreadPoolExecutor]:
    """Thread pool to run a module's slow cases concurrently, since each leaves most cores idle."""
    executor = ThreadPoolExecutor(max_workers=6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def start_queries(spark, folders, pool):
    """Submit queries on the named datasets; return a function that waits for one result's rows."""

    def run_query(query, folder: str) -> list[tuple]:
        return collect_tuples(query(spark, folder))

    def submit_queries(queries: list, datasets: list[str]):
        cases = [(query, folders[name]) for query in queries for name in datasets]
        futures = {case: pool.submit(run_query, *case) for case in cases}
        return lambda query, folder: futures[query, folder].result()

    return submit_queries


@pytest.fixture
def tables_of(tmp_path):
    """Write a directory of input tables from the given rows; unspecified tables are empty."""
    return lambda **rows_by_table: odd_tables.write(tmp_path / "tables", rows_by_table)


@pytest.fixture
def run_on(spark, tables_of):
    """Run a query on input tables with the given rows."""
    return lambda query, **rows_by_table: query(spark, tables_of(**rows_by_table))
