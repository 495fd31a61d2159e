import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from courtledger.layout import TOURS
from courtledger.session import build_session
from tests.datasets import make_file_row, generate_dirty_tables, write_dataset
from tests.settings import large_table_paths


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow each task to fail once so that tests can verify that retries are safe.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def no_ambient_database() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.delenv("DATABASE_URL", raising=False)
        yield


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with large_table_paths(spark):
        yield


@pytest.fixture(scope="session")
def sample_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.001", False
    )


@pytest.fixture(scope="session")
def small_data(sample_root) -> str:
    return os.path.join(sample_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_data(sample_root) -> str:
    return os.path.join(sample_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    """An empty dataset. Each tour still has a header-only file, since a tour without files is an error."""
    return write_dataset(
        tmp_path_factory.mktemp("empty"),
        feed_files=[make_file_row(f"{tour}/a.csv", []) for tour in TOURS],
    )
