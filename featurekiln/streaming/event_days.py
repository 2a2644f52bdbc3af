"""Days since the last promotion and holiday, updated incrementally from store-day rows that arrive in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date, when
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from featurekiln.plans.retail import DAY_KEY, SERIES_KEY, build_event_flags
from featurekiln.streaming.inbox import UpsertTable, read_inbox_stream

EVENTS = ("promo", "state_holiday", "school_holiday")
DAYS_SINCE_SCHEMA = ", ".join(f"after_{event} int" for event in EVENTS)


def _compute_days_since_events(days: np.ndarray, event_masks: np.ndarray) -> np.ndarray:
    """Return the days since each event type last occurred (0 if never), given ascending days and their bitmasks."""
    has_event = (event_masks[:, None] >> np.arange(len(EVENTS))) & 1 == 1
    last_event_idx = np.maximum.accumulate(
        np.where(has_event, np.arange(len(days))[:, None], -1)
    )
    return np.where(last_event_idx >= 0, days[:, None] - days[last_event_idx], 0)


def _update_series_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming rows into a series' state, and emit the days that are new or were changed by a late event."""
    previous = np.array(state.get if state.exists else ([], []), dtype=np.int64)
    merged = previous
    for pdf in arrivals:
        combined = np.hstack(
            [merged, [pdf["day"].to_numpy(), pdf["events"].to_numpy()]]
        )
        merged = combined[:, np.unique(combined[0], return_index=True)[1]]
    state.update(tuple(merged.tolist()))

    days_since = _compute_days_since_events(*merged)
    is_changed = np.ones(merged.shape[1], dtype=bool)
    previous_idx = np.searchsorted(merged[0], previous[0])
    is_changed[previous_idx] = (
        days_since[previous_idx] != _compute_days_since_events(*previous)
    ).any(axis=1)
    columns = {
        f"after_{event}": days_since[is_changed, i] for i, event in enumerate(EVENTS)
    }
    yield pd.DataFrame({"store": key[0], "day": merged[0, is_changed], **columns})


def follow_store_days(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new store-day rows and return, for every day, the days since the last event of each type.

    Arbitrarily late rows are accepted, so there is no watermark. Each series stores two numbers per distinct day,
    so state size is bounded by the date range regardless of duplicates.
    """
    event_flags = build_event_flags()
    event_mask = sum(
        when(event_flags[event], 1 << i).otherwise(0) for i, event in enumerate(EVENTS)
    )
    store_days = read_inbox_stream(spark, inbox_dir, "store_days", files_per_batch)
    updates = (
        store_days.select(
            *SERIES_KEY, unix_date("sale_date").alias("day"), event_mask.alias("events")
        )
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            _update_series_state,
            outputStructType=f"store bigint, day int, {DAYS_SINCE_SCHEMA}",
            stateStructType="days array<int>, events array<int>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    table = UpsertTable(
        spark, output_dir, f"store bigint, sale_date date, {DAYS_SINCE_SCHEMA}", DAY_KEY
    )
    return table.follow(
        updates.withColumn("sale_date", date_from_unix_date("day")).drop("day")
    )
