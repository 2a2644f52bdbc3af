"""SparkSession setup and accessors for the configuration that the library uses."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_GROUP_ROWS_CONF = "spark.featurekiln.maxGroupRows"
CSV_MULTILINE_CONF = "spark.featurekiln.csvLineBreaks"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution renders the plan as text at every step; simple mode keeps that cheap for wide tables.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Iterative jobs reuse generated code that the default 100-entry cache would evict.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so very wide stages run better without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site for every column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with externally built sessions."""
    builder = SparkSession.builder.appName("featurekiln").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across multiple tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "100000"))


def get_csv_multiline(spark: SparkSession) -> bool | None:
    """Return the session setting for whether quoted free-text CSV fields contain line breaks, or None if unset."""
    setting = spark.conf.get(CSV_MULTILINE_CONF, None)
    return None if setting is None else setting.lower() == "true"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
