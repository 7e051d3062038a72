from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support.crowded import RandomDataGenerator
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # The tests run many short queries, where startup overhead dominates execution time.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    # Retry failed tasks, as on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def crowded_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("crowded"), **RandomDataGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def side_by_side(spark: SparkSession) -> Callable[..., dict[str, Future]]:
    """Return a runner that calls `func` concurrently for all selected tests using a fixture.

    Small queries would otherwise leave most cores idle. Each call receives its own Spark session
    and the test's parameters. The runner returns the completed futures keyed by test name.
    """

    def run_concurrently(
        request: pytest.FixtureRequest, func: Callable
    ) -> dict[str, Future]:
        tests = [
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        with ThreadPoolExecutor(6) as pool:
            return {
                test.name: pool.submit(func, spark.newSession(), **test.callspec.params)
                for test in tests
            }

    return run_concurrently
