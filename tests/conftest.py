"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from corpuslens.limits import BROADCAST_BYTES, TASK_CELLS, TILE_COLUMNS
from corpuslens.session import build_session
from tests.corpus import edge_case_tables, generate_topic_articles, write_tables

pytest.register_assert_rewrite("tests.comparing")

# Forces small tables through the large-data code paths: no broadcast, many blocks and tiles.
_TIGHT_LIMITS = {
    BROADCAST_BYTES.key: 0,
    TASK_CELLS.key: 640,
    TILE_COLUMNS.key: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Allow one retry per task to mimic a cluster.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "3g",
            # On tiny tables, query planning, codegen and plan descriptions dominate the runtime.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    overridden_keys = set()

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
            overridden_keys.add(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(configure: Callable[[dict], None]) -> None:
    """Apply tight limits to the shared session for the duration of one test."""
    configure(_TIGHT_LIMITS)


@pytest.fixture(scope="session")
def tight_spark(spark: SparkSession) -> SparkSession:
    """Return a separate session that always uses tight limits."""
    session = spark.newSession()
    for key, value in _TIGHT_LIMITS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["default_limits", "tight_limits"])
def either_limits(request: pytest.FixtureRequest) -> None:
    """Run a test once with default limits and once with tight limits."""
    if request.param == "tight_limits":
        request.getfixturevalue("tight_limits")


def _generate_dataset(name: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(data_root, name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest generated dataset."""
    return _generate_dataset("sf0.001")


@pytest.fixture(scope="session")
def medium_sample_dir() -> str:
    """Path to a generated dataset with over 100 articles per studied source."""
    return _generate_dataset("sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    """Path to a generated dataset whose vocabulary exceeds the sketch capacity."""
    return _generate_dataset("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd") / "odd [tables]", **edge_case_tables()
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to articles on eight known topics plus a few edge cases, with the edge-case feed and events."""
    articles = generate_topic_articles(600, first_id=100)
    articles += [
        (1, "09.01.2024", None, None, articles[0][4]),
        (2, "09.01.2024", None, '" "', articles[0][4]),
        (3, None, None, articles[0][3], None),
        (-4, *articles[0][1:]),
        (5, "09.01.2024", None, "one two one", "Tiny"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        **edge_case_tables() | {"articles": articles},
    )
