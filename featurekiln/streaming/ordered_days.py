"""Event features for store-day rows that arrive in date order, with state bounded by a watermark.

Dates must not decrease from one batch to the next, though one date may span batches. This allows each day to be
written exactly once to an append-only table, and state to be evicted once no future row can need it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    lit,
    shiftright,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from featurekiln.functions.dates import FIRST_DAY, LAST_DAY
from featurekiln.functions.values import fill_null
from featurekiln.plans.retail import SERIES_KEY, DAYS_PER_WEEK, build_event_flags
from featurekiln.sources import files
from featurekiln.streaming.event_days import DAYS_SINCE_SCHEMA, EVENTS
from featurekiln.streaming.inbox import append_stream_to_table, read_inbox_stream

# Watermarks start at 1970 and pandas timestamps end in 2262. To fit all dates into that range, these streams map
# each day to one second of event time, counting from this day.
EPOCH_DAY = FIRST_DAY - 366
END_OF_STREAM_DAY = 2 * LAST_DAY
STATE_TTL_DAYS = 730
NO_EVENT_SENTINEL = -(2**31)


def _to_event_time(day: Column) -> Column:
    return timestamp_seconds(day - EPOCH_DAY)


def _to_event_time_millis(day: int) -> int:
    return 1000 * (int(day) - EPOCH_DAY)


def _read_days_stream(
    spark: SparkSession, inbox_dir: str, files_per_batch: int | None
) -> DataFrame:
    flags = [
        fill_null(flag, False).alias(event)
        for event, flag in build_event_flags().items()
    ]
    store_days = read_inbox_stream(spark, inbox_dir, "store_days", files_per_batch)
    return store_days.select(*SERIES_KEY, unix_date("sale_date").alias("day"), *flags)


def _count_weekly_events(days: DataFrame) -> DataFrame:
    """Count events in each day's trailing and leading week, using window bitmasks so that duplicates have no effect."""
    radius = DAYS_PER_WEEK - 1
    watermarked = days.withColumn("clock", _to_event_time(col("day"))).withWatermark(
        "clock", "0 seconds"
    )
    windows = watermarked.withColumn(
        "window", window("clock", f"{2 * radius + 1} seconds", "1 second")
    )
    first_day = (unix_seconds("window.start") + EPOCH_DAY).cast("int")
    day_bit = call_function("shiftleft", lit(1), col("day") - first_day)
    flags = {"days": col("store").isNotNull()} | {event: col(event) for event in EVENTS}
    masks = windows.groupBy(*SERIES_KEY, "window").agg(
        *[
            bit_or(when(flag, day_bit).otherwise(0)).alias(name)
            for name, flag in flags.items()
        ]
    )
    counts = [
        bit_count(shiftright(name, shift).bitwiseAND(2**DAYS_PER_WEEK - 1)).alias(
            f"{name}_{direction}"
        )
        for name in flags
        for direction, shift in (("bw", 0), ("fw", radius))
    ]
    observed_days = masks.where(bit_get("days", lit(radius)) == 1)
    return observed_days.select(
        "store", date_from_unix_date(first_day + radius).alias("sale_date"), *counts
    )


def follow_week_counts(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    finish: bool = False,
) -> DataFrame:
    """Ingest new store-day rows and return finalized days with their trailing and leading calendar-week event counts.

    A day is finalized once any store has a row more than six days later, so an idle store does not delay output.
    ``finish`` ends the stream: all pending days are finalized, and no more rows may follow.
    ``retail.count_calendar_week_events`` is the batch equivalent.
    """
    signals_dir = files.join_path(output_dir, "signals")
    files.make_folder(spark, signals_dir)
    signals = spark.readStream.schema("day int").parquet(signals_dir)
    counts = _count_weekly_events(
        _read_days_stream(spark, inbox_dir, files_per_batch).unionByName(
            signals, allowMissingColumns=True
        )
    )
    finalized = append_stream_to_table(counts, output_dir)
    if finish and spark.read.schema("day int").parquet(signals_dir).isEmpty():
        # A sentinel row with no store advances the watermark past every day. The inbox must be drained first.
        spark.range(1, numPartitions=1).select(
            lit(END_OF_STREAM_DAY).alias("day")
        ).write.mode("append").parquet(signals_dir)
        finalized = append_stream_to_table(counts, output_dir)
    return finalized


def _update_series_state(
    forget_after: int, key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit features for a series' new days. The state holds its last day and the last day of each event type."""
    if state.hasTimedOut:
        state.remove()
        return
    rows = next(arrivals).drop_duplicates("day")
    for pdf in arrivals:
        rows = pd.concat([rows, pdf]).drop_duplicates("day")
    if _to_event_time_millis(rows["day"].min()) <= state.getCurrentWatermarkMs():
        raise ValueError(
            "A row arrived after one with a later date; deliver files in date order."
        )
    last_day, *last_events = (
        state.get if state.exists else [NO_EVENT_SENTINEL] * (1 + len(EVENTS))
    )
    rows = rows[rows["day"] > last_day].sort_values("day")

    days = np.append(last_day, rows["day"]).astype(np.int64)
    latest = np.maximum.accumulate(
        np.vstack(
            [
                last_events,
                np.where(rows[list(EVENTS)], days[1:, None], NO_EVENT_SENTINEL),
            ]
        )
    )
    reset_days = np.maximum.accumulate(
        np.where(
            np.diff(days, prepend=last_day) > forget_after, days, NO_EVENT_SENTINEL + 1
        )
    )
    latest[latest < reset_days[:, None]] = NO_EVENT_SENTINEL
    state.update((int(days[-1]), *latest[-1].tolist()))
    state.setTimeoutTimestamp(_to_event_time_millis(days[-1] + forget_after))

    days_since = np.where(latest > NO_EVENT_SENTINEL, days[:, None] - latest, 0)[1:]
    columns = {f"after_{event}": values for event, values in zip(EVENTS, days_since.T)}
    yield pd.DataFrame({"store": key[0], "day": days[1:], **columns})


def follow_days_since_events(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    forget_after: int = STATE_TTL_DAYS,
) -> DataFrame:
    """Ingest new store-day rows and return, for every day, the days since the last event of each type (0 if none).

    Each series stores four numbers of state, which expire after more than ``forget_after`` days without a row. If the
    series then resumes, it starts from empty state regardless of batch boundaries. For late rows, see ``event_days``.
    """
    days = _read_days_stream(spark, inbox_dir, files_per_batch).withColumn(
        "clock", _to_event_time(col("day"))
    )
    days_since = (
        days.withWatermark("clock", "1 second")
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            partial(_update_series_state, forget_after),
            outputStructType=f"store bigint, day int, {DAYS_SINCE_SCHEMA}",
            stateStructType=", ".join(f"last_{name} int" for name in ("day", *EVENTS)),
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    features = days_since.withColumn(
        "day", date_from_unix_date("day")
    ).withColumnRenamed("day", "sale_date")
    return append_stream_to_table(features, output_dir)
