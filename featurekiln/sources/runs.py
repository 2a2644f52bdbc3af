"""Run-scoped storage for a job's stages, models and reports.

Each run of a job gets its own numbered directory, such as ``<output_dir>/run-00003``. The latest successful run is
the current output: a rerun supersedes the previous run as a whole, a failed run leaves it intact, and nothing is
ever overwritten or deleted.
"""

from __future__ import annotations

import itertools
import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from featurekiln.sources import files
from featurekiln.sources.delimited import write_delimited

logger = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
MAX_REPORT_ROWS = 10_000


def _list_run_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    matches = (
        re.fullmatch(r"run-(\d+)", name) for name in files.list_names(spark, output_dir)
    )
    return sorted(int(match[1]) for match in matches if match)


class Run:
    """The named outputs of one run. Use as a context manager to mark the run complete on success."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def _numbered(cls, spark: SparkSession, output_dir: str, number: int) -> Run:
        return cls(spark, files.join_path(output_dir, f"run-{number:05d}"))

    @classmethod
    def start(
        cls, spark: SparkSession, output_dir: str | None = None, resume: bool = False
    ) -> Run:
        """Start a new run or, with ``resume``, continue the latest one and reuse its completed outputs."""
        output_dir = output_dir or files.new_scratch_path(spark, "output")
        latest_number = max(_list_run_numbers(spark, output_dir), default=0)
        return cls._numbered(
            spark,
            output_dir,
            latest_number if resume and latest_number else latest_number + 1,
        )

    @classmethod
    def latest(cls, spark: SparkSession, output_dir: str) -> Run:
        """Return the latest successful run, which holds the job's current outputs."""
        for number in reversed(_list_run_numbers(spark, output_dir)):
            run = cls._numbered(spark, output_dir, number)
            if run._is_complete(run.folder):
                return run
        raise FileNotFoundError(f"{output_dir} holds no finished run.")

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self._mark_complete(self.folder)

    def _is_complete(self, folder: str) -> bool:
        return files.exists(self.spark, files.join_path(folder, SUCCESS_MARKER))

    def _mark_complete(self, folder: str) -> None:
        if not self._is_complete(folder):
            files.write_text(self.spark, files.join_path(folder, SUCCESS_MARKER), "")

    def _attempts(self, name: str) -> Iterator[str]:
        yield files.join_path(self.folder, name)
        for attempt in itertools.count(2):
            yield files.join_path(self.folder, f"{name}.attempt-{attempt}")

    def _place(self, name: str) -> str:
        """Return the directory of an output's completed attempt, or the next unused one if no attempt completed."""
        return next(
            folder
            for folder in self._attempts(name)
            if not files.exists(self.spark, folder) or self._is_complete(folder)
        )

    def has(self, name: str) -> bool:
        return self._is_complete(self._place(name))

    def names(self) -> Iterator[str]:
        """Return the names of the completed outputs in descending order."""
        started = {
            name.split(".attempt-")[0]
            for name in files.list_names(self.spark, self.folder)
        }
        return (
            name
            for name in sorted(started, reverse=True)
            if not name.startswith(("_", ".")) and self.has(name)
        )

    def path(self, name: str) -> str:
        """Return the directory of a completed output."""
        folder = self._place(name)
        if not self._is_complete(folder):
            raise FileNotFoundError(
                f"{self.folder} holds no complete output named {name!r}."
            )
        return folder

    def write(self, name: str, write_fn: Callable[[str], Any]) -> str:
        """Call ``write_fn`` with a new directory path, unless this run has already completed the output."""
        folder = self._place(name)
        if not self._is_complete(folder):
            write_fn(folder)
            self._mark_complete(folder)
        return folder

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, which also truncates its lineage."""
        folder = self.write(name, df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(folder).select(*df.columns)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like ``save``, but a resumed run loads a completed stage without accessing its inputs."""
        return self.load(name) if self.has(name) else self.save(name, build_fn())

    def save_csv(self, name: str, df: DataFrame, **options: Any) -> str:
        return self.write(name, lambda folder: write_delimited(df, folder, **options))

    def save_json(self, name: str, value: Any) -> None:
        text = json.dumps(value, indent=1, default=str)
        self.write(
            name,
            lambda folder: files.write_text(
                self.spark, files.join_path(folder, "value.json"), text
            ),
        )

    def load_json(self, name: str) -> Any:
        """Load a value written by ``save_json`` or ``report``."""
        value_path = files.join_path(self.path(name), "value.json")
        if files.exists(self.spark, value_path):
            return json.loads(files.read_text(self.spark, value_path))
        part_files = [
            part
            for part in files.list_names(self.spark, self.path(name))
            if part.startswith("part-")
        ]
        texts = (
            files.read_text(self.spark, files.join_path(self.path(name), part))
            for part in part_files
        )
        return [json.loads(line) for text in texts for line in text.split("\n") if line]

    def report(self, name: str, metrics: DataFrame | dict | list) -> None:
        """Log summary metrics and save them as JSON. DataFrames over ``MAX_REPORT_ROWS`` are written by executors."""
        if isinstance(metrics, DataFrame):
            rows = metrics.limit(MAX_REPORT_ROWS + 1).collect()
            if len(rows) > MAX_REPORT_ROWS:
                logger.info(
                    "%s: see %s",
                    name,
                    self.write(
                        name, metrics.write.option("ignoreNullFields", False).json
                    ),
                )
                return
            metrics = [row.asDict(recursive=True) for row in rows]
        logger.info("%s: %s", name, metrics)
        self.save_json(name, metrics)
