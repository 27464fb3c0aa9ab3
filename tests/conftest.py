"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from paylens.session import CHECKPOINT_DIR, TuningSetting, build_session
from tests.awkward_tables import write_edge_case_tables
from tests.planted_tables import write_synthetic_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run many short queries, for which the JVM's optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the mid-sized (sf0.01) sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with ties, hot keys, nulls and boundary values."""
    table_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(table_dir)
    return str(table_dir)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small synthetic tables with a known trend, weekly seasonality and card segments."""
    table_dir = tmp_path_factory.mktemp("planted")
    write_synthetic_tables(table_dir)
    return str(table_dir)


@pytest.fixture
def result_of(
    spark: SparkSession, request: pytest.FixtureRequest, query_pool
) -> Callable[..., pa.Table]:
    """Return a function that runs the test's ``query`` parameter against a directory of tables.

    Planning dominates the runtime of small queries, so the first parametrized case submits all cases concurrently.
    """
    pool, futures = query_pool

    def get_result(
        table_dir: str, settings: Mapping[TuningSetting, int] | None = None
    ) -> pa.Table:
        def run_query(query: Callable) -> pa.Table:
            session = spark.newSession()
            for setting, value in (settings or {}).items():
                session.conf.set(setting.key, value)
            return query(session, table_dir).toArrow()

        if request.node not in futures:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            futures.update(
                {
                    case: pool.submit(run_query, case.callspec.params["query"])
                    for case in cases
                }
            )
        return futures[request.node].result()

    return get_result


@pytest.fixture(scope="module")
def query_pool(spark: SparkSession) -> Iterator[tuple[ThreadPoolExecutor, dict]]:
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "output")


@pytest.fixture
def tune(spark: SparkSession) -> Iterator[Callable[[TuningSetting, int], None]]:
    """Lower a size threshold for one test so that small inputs exercise the large-data code path."""
    overridden_settings = []

    def override_setting(setting: TuningSetting, value: int) -> None:
        overridden_settings.append(setting)
        spark.conf.set(setting.key, str(value))

    yield override_setting
    for setting in overridden_settings:
        spark.conf.unset(setting.key)
