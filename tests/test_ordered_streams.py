"""Date-ordered streams match the batch result, write each day exactly once, and evict expired state."""

from datetime import date, timedelta
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featurekiln.plans import retail_sql
from featurekiln.sources.runs import Run
from featurekiln.streaming.ordered_days import (
    follow_days_since_events,
    follow_week_counts,
)
from tests.comparison import assert_matches_sql
from tests.test_streaming import deliver

# The synthetic dates start before 1970, where the default watermark would treat them as late data.
START_DATE = date(1969, 12, 25)


@pytest.fixture
def follow(spark, tmp_path):
    return lambda job, **options: job(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), **options
    )


@pytest.fixture
def arrive(small_dir, tmp_path):
    """Return a function that writes (store, day offset, promo flag) tuples to the stream's input."""
    schema = pq.read_schema(f"{small_dir}/store_days.parquet")

    def make_row(store: int, day: int, promo: int) -> dict:
        return {
            "store": store,
            "sale_date": START_DATE + timedelta(day),
            "promo": promo,
            "dataset": "train",
            "day_of_week": 1,
        }

    return lambda *days: deliver(
        tmp_path, pa.Table.from_pylist([make_row(*day) for day in days], schema)
    )


def count_state_rows(spark, tmp_path) -> int:
    return Run.latest(spark, str(tmp_path / "output" / "progress")).load_json("state")[
        "held"
    ]


@pytest.mark.parametrize(
    ("job", "ending", "sql"),
    [
        (follow_week_counts, {"finish": True}, retail_sql.CALENDAR_WEEK_COUNTS),
        (follow_days_since_events, {}, retail_sql.DAYS_SINCE_EVENTS_WITH_TTL),
    ],
    ids=["week_counts", "days_since"],
)
def test_restarted_stream_matches_batch_result(
    odd_dir, tmp_path, follow, job, ending, sql
):
    days = pq.read_table(f"{odd_dir}/store_days.parquet").sort_by("sale_date")
    deliver(tmp_path, days[: len(days) // 2][::-1])
    follow(job)
    # Delete the last commit to simulate a crash just after that batch was written.
    commits_dir = tmp_path / "output" / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    deliver(tmp_path, days[len(days) // 2 - 1 :][::-1])
    assert_matches_sql(follow(job, **ending), sql, odd_dir)


def test_day_is_finalized_after_a_week_even_if_store_is_idle(
    spark, tmp_path, arrive, follow
):
    arrive((1, 0, 1), (1, 1, 0), (2, 6, 0))
    assert follow(follow_week_counts).count() == 0
    arrive((1, 6, 1), (2, 7, 0))
    counts_df = follow(follow_week_counts).select(
        "store", "sale_date", "days_fw", "promo_bw", "promo_fw"
    )
    assert counts_df.collect() == [(1, START_DATE, 3, 1, 2)]
    arrive((2, 40, 0))
    assert (
        follow(follow_week_counts).count() == 5
        and count_state_rows(spark, tmp_path) == 13
    )
    arrive((1, 2, 1))
    with pytest.raises(ValueError, match="date order"):
        follow(follow_week_counts)


def test_idle_series_state_expires_regardless_of_batch_boundaries(
    spark, tmp_path, arrive, follow
):
    run_stream = partial(follow, follow_days_since_events, forget_after=10)
    arrive((1, 0, 1), (2, 0, 1), (2, 10, 0), (3, 0, 1), (3, 12, 0))
    run_stream()
    assert count_state_rows(spark, tmp_path) == 2
    arrive((1, 12, 0), (2, 12, 0), (3, 12, 0))
    days_since = [
        (row.store, (row.sale_date - START_DATE).days, row.after_promo)
        for row in run_stream().collect()
    ]
    assert sorted(days_since) == [
        (1, 0, 0),
        (1, 12, 0),
        (2, 0, 0),
        (2, 10, 10),
        (2, 12, 12),
        (3, 0, 0),
        (3, 12, 0),
    ]
