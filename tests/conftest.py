import os

import pytest
from pyspark.sql import SparkSession

from pipmill.session import CHUNK_ROWS_KEY, GROUP_ROWS_KEY, build_session
from tests.support.builders import write_archive
from tests.support.odd_archive import write_edge_case_archive


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def huge_table_settings() -> dict[str, str]:
    """Return settings that force large-table code paths: many chunks and tasks, no broadcast."""
    return {
        CHUNK_ROWS_KEY: "7",
        GROUP_ROWS_KEY: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def as_if_huge(configure, huge_table_settings):
    configure(huge_table_settings)


@pytest.fixture(scope="session")
def odd_archive(spark, tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Return the sample archive (default settings) or edge-case archive (large-table settings)."""
    if request.param == "odd":
        request.getfixturevalue("as_if_huge")
    return request.getfixturevalue(f"{request.param}_archive")


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on an archive containing only the given rows."""
    return lambda query, **tables: query(
        spark, write_archive(tmp_path / "archive", **tables)
    )
