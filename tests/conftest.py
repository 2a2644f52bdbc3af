"""Shared Spark session and test data fixtures. TEST_DATA_DIR points to the directory of sample tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from featurekiln.session import MAX_GROUP_ROWS_CONF, build_session
from featurekiln.sources.files import CHECKPOINT_DIR_CONF
from tests.odd_tables import write_edge_case_tables

# The tables are tiny, so job scheduling overhead dominates and fewer tasks make the tests faster.
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "3",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.log.level": "ERROR",
    # As on a cluster, workers cannot import the package from the working directory.
    "spark.executorEnv.PYTHONSAFEPATH": "1",
}

# Exercise large-data code paths on tiny tables: groups count as skewed, and automatic broadcast joins and partition
# coalescing are disabled. The non-UTC session time zone exposes time-zone-dependent logic.
CONSTRAINED_SETTINGS = {
    MAX_GROUP_ROWS_CONF: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[SparkSession]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        TEST_SETTINGS | {CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared"))},
    )
    yield session
    session.stop()


@pytest.fixture
def cramped(spark) -> Iterator[SparkSession]:
    with settings(spark, CONSTRAINED_SETTINGS):
        yield spark


@pytest.fixture(params=["roomy", "cramped"])
def either(request, spark) -> Iterator[SparkSession]:
    """Parametrize the session over default and constrained settings, for code whose plan depends on data size."""
    with settings(spark, CONSTRAINED_SETTINGS if request.param == "cramped" else {}):
        yield spark


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(small_dir, data_dir)
    return data_dir


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def viewfs(spark, tmp_path) -> str:
    """Mount the test's temporary directory at a ViewFs URI that only the Hadoop FileSystem API can open."""
    mount_table = f"mounts{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"
