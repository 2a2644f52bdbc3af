"""The exponentially weighted moving average (EWMA) of each sales series, updated incrementally as rows are loaded."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from featurekiln.functions.values import is_finite
from featurekiln.operators.series import FADE_PER_STRETCH
from featurekiln.plans.grocery import SERIES_KEY, SMOOTHING_DECAY
from featurekiln.streaming.inbox import UpsertTable, read_inbox_stream

OUTPUT_SCHEMA = "store_nbr bigint, item_nbr bigint, n_values bigint, last_id bigint, smoothed double"
RUNS_SCHEMA = "store_nbr bigint, item_nbr bigint, first_id bigint, last_id bigint, n_values bigint, value double"
ROWS_PER_COMPACTION = 1_000_000
# Each call to the state function costs milliseconds, so many series share a bucket. Keep this fixed for a checkpoint.
N_SERIES_BUCKETS = 1024
STATE_DTYPES = {
    **dict.fromkeys(SERIES_KEY, "Int64"),
    "n_values": "int64",
    "last_id": "int64",
    "average": "float64",
}
STATE_SCHEMA = ", ".join(
    f"{name} array<{'double' if dtype == 'float64' else 'bigint'}>"
    for name, dtype in STATE_DTYPES.items()
)


def _compact_decayed_runs(runs: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Collapse all but the latest ``horizon`` values of each series into one run, for which only the count matters."""
    if (
        len(runs) <= horizon
        or runs.groupby(SERIES_KEY, dropna=False, sort=False).size().max() <= horizon
    ):
        return runs
    newest_first = runs.sort_values("last_id", ascending=False, ignore_index=True)
    ages = newest_first.groupby(SERIES_KEY, dropna=False).cumcount().clip(upper=horizon)
    grouped = newest_first.assign(age=ages).groupby(
        [*SERIES_KEY, "age"], as_index=False, dropna=False
    )
    return grouped.agg(
        {"first_id": "min", "last_id": "max", "n_values": "sum", "value": "first"}
    ).drop(columns="age")


def _update_series_states(
    states: pd.DataFrame, runs: pd.DataFrame, decay: float
) -> tuple[pd.DataFrame, np.ndarray]:
    """Apply new runs and return all series states with a mask of the updated ones.

    An existing state is treated as the oldest run of its series.
    """
    runs = runs.sort_values("last_id").assign(
        average=lambda pdf: (1 - decay) * pdf["value"]
    )
    combined = pd.concat(
        [states, runs[list(STATE_DTYPES)].astype(STATE_DTYPES)], ignore_index=True
    )
    grouped = combined.groupby(SERIES_KEY, dropna=False)
    series_ids = grouped.ngroup().to_numpy()
    cum_counts = grouped["n_values"].cumsum().to_numpy()
    first_idx = np.unique(series_ids, return_index=True)[1]
    last_idx = np.zeros(grouped.ngroups, int)
    np.maximum.at(last_idx, series_ids, np.arange(len(combined)))
    start_idx = first_idx[series_ids[len(states) :]]
    if (
        (start_idx < len(states))
        & (runs["first_id"].to_numpy() <= combined["last_id"].to_numpy()[start_idx])
    ).any():
        raise ValueError(
            "A row arrived after one with a larger id; deliver files in load order."
        )
    averages = np.bincount(
        series_ids,
        combined["average"].to_numpy()
        * decay ** (cum_counts[last_idx][series_ids] - cum_counts),
    )
    return combined.take(last_idx).assign(
        n_values=cum_counts[last_idx], average=averages
    ), last_idx >= len(states)


def compute_ewma_updates(
    sales: DataFrame, decay: float, groups: int = N_SERIES_BUCKETS
) -> DataFrame:
    """Emit the updated EWMA of each series in a micro-batch. Each series stores three numbers of state.

    Values whose weights have decayed below double precision are pre-aggregated to a count before the shuffle, so even
    a heavily skewed series shuffles and buffers a bounded number of rows. Series are hashed into ``groups`` buckets,
    and the states in a bucket are read and written together.
    """
    horizon = math.ceil(math.log(FADE_PER_STRETCH) / math.log(decay))

    def compact_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for pdf in batches:
            buffer.append(pdf)
            if sum(map(len, buffer)) >= ROWS_PER_COMPACTION:
                yield _compact_decayed_runs(pd.concat(buffer), horizon)
                buffer = []
        if buffer:
            yield _compact_decayed_runs(pd.concat(buffer), horizon)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_columns = zip(
            STATE_DTYPES.items(),
            state.get if state.exists else [[]] * len(STATE_DTYPES),
        )
        previous = pd.DataFrame(
            {
                name: pd.array(list(values), dtype)
                for (name, dtype), values in state_columns
            }
        )
        runs = reduce(
            lambda acc, pdf: _compact_decayed_runs(pd.concat([acc, pdf]), horizon),
            compact_batches(batches),
        )
        states, is_updated = _update_series_states(previous, runs, decay)
        state.update(tuple(pa.array(states[name]).to_pylist() for name in STATE_DTYPES))
        states["smoothed"] = states.pop("average") / (1 - decay ** states["n_values"])
        yield states[is_updated]

    run_exprs = [
        "id AS first_id",
        "id AS last_id",
        "1L AS n_values",
        "double(unit_sales) AS value",
    ]
    runs = (
        sales.where(is_finite("unit_sales"))
        .selectExpr(*SERIES_KEY, *run_exprs)
        .mapInPandas(compact_batches, RUNS_SCHEMA)
    )
    grouped = runs.withColumn("group", pmod(xxhash64(*SERIES_KEY), groups)).groupBy(
        "group"
    )
    return grouped.applyInPandasWithState(
        update_state, OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def follow_sales(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
    decay: float = SMOOTHING_DECAY,
    groups: int = N_SERIES_BUCKETS,
) -> DataFrame:
    """Ingest new sales and return the bias-corrected EWMA for each store and item.

    IDs must increase across batches; an out-of-order batch fails the job rather than corrupting the averages.
    Choose ``groups`` so that each bucket has at most a few thousand series, and keep it fixed for an ``output_dir``.
    """
    sales = read_inbox_stream(spark, inbox_dir, "grocery_units", files_per_batch)
    return UpsertTable(spark, output_dir, OUTPUT_SCHEMA, SERIES_KEY).follow(
        compute_ewma_updates(sales, decay, groups)
    )
