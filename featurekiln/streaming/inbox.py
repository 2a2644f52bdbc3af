"""A streaming file source, and append and upsert sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from featurekiln.functions.values import fill_null
from featurekiln.sources.files import join_path, get_total_bytes
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import TABLES

TOMBSTONE_COLUMN = "_removed"
BATCHES_PER_SNAPSHOT = 16
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_inbox_stream(
    spark: SparkSession, inbox_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files from a directory tree, oldest first, using its declared schema."""
    reader = spark.readStream.schema(TABLES[table].schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox_dir))


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str
) -> StreamingQuery:
    """Process all available input, using the on-disk RocksDB state store unless the session configures another."""
    configured_provider = spark.conf.get(STATE_STORE_PROVIDER_CONF, None)
    spark.conf.set(STATE_STORE_PROVIDER_CONF, configured_provider or ROCKSDB_PROVIDER)
    try:
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=join_path(output_dir, "checkpoint")
        )
    finally:
        if not configured_provider:
            spark.conf.unset(STATE_STORE_PROVIDER_CONF)
    query.awaitTermination()
    return query


def append_stream_to_table(stream: DataFrame, output_dir: str) -> DataFrame:
    """Append a watermarked stream's new rows to a Parquet table exactly once, and return that table.

    Each call that processes data writes a ``state`` report under ``<output_dir>/progress``. Late rows dropped by
    the watermark do not affect earlier output, and cause a ``ValueError`` once the query has finished.
    """
    spark = stream.sparkSession
    table_dir = join_path(output_dir, "table")
    query = _run_available_now(
        spark,
        stream.writeStream.format("parquet").option("path", table_dir),
        output_dir,
    )
    if state_ops := [
        op for progress in query.recentProgress for op in progress.stateOperators
    ]:
        with Run.start(spark, join_path(output_dir, "progress")) as run:
            run.report(
                "state",
                {
                    "held": state_ops[-1].numRowsTotal,
                    "dropped": sum(op.numRowsRemoved for op in state_ops),
                },
            )
    if any(op.numRowsDroppedByWatermark for op in state_ops):
        raise ValueError(
            "Rows arrived after later ones and were left out; deliver files in date order."
        )
    return spark.read.schema(stream.schema).parquet(table_dir)


class UpsertTable:
    """A merge-on-read Parquet table with one current row per key. Each micro-batch writes only a delta.

    Deltas are stored by batch ID, so replaying a batch after a restart is idempotent. Once the deltas are at least as
    large as the last snapshot, they are compacted into a new one. This bounds the deltas a reader has to apply, and
    keeps the total size of all snapshots within twice that of the deltas.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, columns: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.columns = columns
        self.keys = list(keys)
        self._store = Run(spark, join_path(output_dir, "table"))

    def _scan(self, names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.columns}, _batch bigint, {TOMBSTONE_COLUMN} boolean"
        )
        return reader.parquet(*map(self._store.path, names))

    def _current_parts(self) -> tuple[str | None, list[str]]:
        """Return the names of the latest snapshot and of the deltas written after it."""
        deltas = []
        for name in self._store.names():
            if name.endswith("snapshot"):
                return name, deltas
            deltas.append(name)
        return None, deltas

    def _changes_outweigh_snapshot(self) -> bool:
        snapshot, deltas = self._current_parts()
        sizes = {
            name: get_total_bytes(self.spark, self._store.path(name))
            for name in [snapshot, *deltas]
            if name
        }
        return sum(sizes.values()) >= 2 * sizes.get(snapshot, 0)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        snapshot, deltas = self._current_parts()
        changes = self._scan(deltas)
        latest = (
            changes.groupBy(*self.keys)
            .agg(max_by(struct("*"), "_batch").alias("row"))
            .select("row.*")
        )
        current = latest.filter(~fill_null(TOMBSTONE_COLUMN, False))
        if snapshot:
            current = (
                self._scan([snapshot])
                .join(changes, self.keys, "anti")
                .unionByName(current)
            )
        return current.select(*StructType.fromDDL(self.columns).names)

    def merge(self, batch_id: int, changes: Callable[[], DataFrame]) -> None:
        """Upsert a batch's rows. A row with ``_removed`` set is a tombstone that deletes its key."""
        if not self._store.has(f"{batch_id:010d}-changes"):
            self._store.save(
                f"{batch_id:010d}-changes",
                changes().withColumn("_batch", lit(batch_id).cast("bigint")),
            )
        if (
            batch_id + 1
        ) % BATCHES_PER_SNAPSHOT == 0 and self._changes_outweigh_snapshot():
            self._store.save(f"{batch_id:010d}-snapshot", self.read())

    def take_in(
        self,
        stream: DataFrame,
        transform_fn: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> None:
        """Merge all input that has arrived since the last call.

        Each micro-batch is upserted as is, unless ``transform_fn`` derives the changes from the batch and its ID.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._store.has(f"{batch_id:010d}-changes"):
                # A replayed batch must still be fully consumed so that the stream commits its state updates.
                batch_df.write.format("noop").mode("append").save()
            self.merge(
                batch_id,
                lambda: transform_fn(batch_df, batch_id) if transform_fn else batch_df,
            )

        _run_available_now(
            self.spark,
            stream.writeStream.foreachBatch(merge_batch).outputMode("update"),
            self.output_dir,
        )

    def follow(self, stream: DataFrame) -> DataFrame:
        """Merge the stream's new updates and return the current rows."""
        self.take_in(stream)
        return self.read()
