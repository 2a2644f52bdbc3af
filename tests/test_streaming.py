"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from featurekiln.operators.frames import small_frame
from featurekiln.plans import faces_sql, retail_sql, scores_sql
from featurekiln.streaming import inbox, smoothing
from featurekiln.streaming.accuracy import follow_scores
from featurekiln.streaming.event_days import follow_store_days
from featurekiln.streaming.face_index import follow_face_dump, merge_chunks
from featurekiln.streaming.inbox import UpsertTable
from featurekiln.streaming.smoothing import follow_sales
from tests.comparison import assert_matches_sql, assert_same_rows


def deliver(folder: Path, rows: pa.Table) -> None:
    (folder / "inbox").mkdir(exist_ok=True)
    pq.write_table(
        rows, folder / "inbox" / f"{len(list((folder / 'inbox').iterdir()))}.parquet"
    )


def run_stream_with_crash(
    spark, job, rows: pa.Table, split_index: int, folder: Path, monkeypatch
):
    """Stream the rows in two batches, crash after the second is written but before it is committed, then restart."""
    run_job = partial(job, spark, str(folder / "inbox"), str(folder / "output"))
    original_merge = UpsertTable.merge

    def merge_then_fail(table, batch_id, changes):
        original_merge(table, batch_id, changes)
        if table.output_dir == str(folder / "output"):
            raise InterruptedError("stopped by the test")

    deliver(folder, rows[:split_index])
    run_job()
    deliver(folder, rows[split_index:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(UpsertTable, "merge", merge_then_fail)
        run_job()
    return run_job()


def test_late_events_update_subsequent_days(spark, odd_dir, tmp_path, monkeypatch):
    days = pq.read_table(f"{odd_dir}/store_days.parquet")
    result_df = run_stream_with_crash(
        spark, follow_store_days, days, len(days) // 2, tmp_path, monkeypatch
    )
    assert_matches_sql(
        result_df,
        f"SELECT store, sale_date, COLUMNS('^after_') FROM ({retail_sql.EVENT_TABLE})",
        odd_dir,
    )


def test_duplicate_scores_are_counted_once(spark, odd_dir, tmp_path, monkeypatch):
    rows = pq.read_table(f"{odd_dir}/image_scores.parquet")
    result_df = run_stream_with_crash(
        spark, follow_scores, rows, len(rows) // 3, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, scores_sql.CLASS_ACCURACY, odd_dir)


def test_later_chunk_retracts_indexed_photo(spark, odd_dir, tmp_path, monkeypatch):
    rows = pq.read_table(f"{odd_dir}/face_crops.parquet").sort_by("line_no")
    after_first_occurrence = rows["url"].to_pylist().index("shared") + 5
    job = partial(follow_face_dump, names_dir=odd_dir)
    result_df = run_stream_with_crash(
        spark, job, rows, after_first_occurrence, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, faces_sql.PHOTO_INDEX, odd_dir)


def test_ewma_state_persists_across_batches(either, odd_dir, tmp_path, monkeypatch):
    rows = pq.read_table(f"{odd_dir}/grocery_units.parquet").sort_by("id")
    result_df = run_stream_with_crash(
        either, follow_sales, rows, len(rows) - 100, tmp_path, monkeypatch
    )
    sales = rows.to_pandas()
    expected = [
        (
            int(store),
            int(item),
            len(series),
            int(series.id.max()),
            series.unit_sales.ewm(alpha=0.02).mean().iloc[-1],
        )
        for (store, item), series in sales[np.isfinite(sales.unit_sales)].groupby(
            ["store_nbr", "item_nbr"]
        )
    ]
    assert_same_rows(result_df, expected)


def test_out_of_order_sales_fail_job(spark, odd_dir, tmp_path):
    rows = pq.read_table(f"{odd_dir}/grocery_units.parquet")
    deliver(tmp_path, rows[:500])
    deliver(tmp_path, rows[500:1000])
    with pytest.raises(StreamingQueryException, match="load order"):
        follow_sales(
            spark, str(tmp_path / "inbox"), str(tmp_path / "output"), files_per_batch=1
        )


def test_upsert_table_applies_changes_across_snapshots(spark, output_dir, monkeypatch):
    monkeypatch.setattr(inbox, "BATCHES_PER_SNAPSHOT", 2)
    table = UpsertTable(spark, output_dir, "key int, value string", ["key"])
    assert table.read().isEmpty()
    batches = [
        [(1, "a", None), (2, "a", None), (3, "a", None)],
        [(1, "b", None)],
        [(2, None, True), (3, "c", None)],
    ]
    for batch_id, changes in [*enumerate(batches), (2, [(9, "replayed", None)])]:
        table.merge(
            batch_id,
            partial(
                small_frame, spark, changes, "key int, value string, _removed boolean"
            ),
        )
    assert_same_rows(table.read(), [(1, "b"), (3, "c")])
    assert not any("0000000000-changes" in path for path in table.read().inputFiles())


def merge_face_chunks(spark, inbox_dir: str, output_dir: str) -> None:
    merge_chunks(inbox.read_inbox_stream(spark, inbox_dir, "face_crops"), output_dir)


def merge_sales(spark, inbox_dir: str, output_dir: str) -> None:
    updates_df = smoothing.compute_ewma_updates(
        inbox.read_inbox_stream(spark, inbox_dir, "grocery_units"), 0.98
    )
    UpsertTable(
        spark, output_dir, smoothing.OUTPUT_SCHEMA, ["store_nbr", "item_nbr"]
    ).take_in(updates_df)


@pytest.mark.parametrize(
    ("merge", "table"),
    [(merge_face_chunks, "face_crops"), (merge_sales, "grocery_units")],
)
def test_micro_batch_does_not_scan_target_table(
    spark, small_dir, tmp_path, output_dir, monkeypatch, merge, table
):
    rows = pq.read_table(f"{small_dir}/{table}.parquet")
    monkeypatch.delattr(UpsertTable, "_scan")
    for batch_slice in (slice(-3), slice(-3, None)):
        deliver(tmp_path, rows.sort_by(rows.column_names[0])[batch_slice])
        merge(spark, str(tmp_path / "inbox"), output_dir)
    assert pq.read_table(f"{output_dir}/table/0000000001-changes").num_rows <= 3


def test_long_series_counts_decayed_values_and_stores_state_on_disk(
    cramped, tmp_path, output_dir
):
    values = np.random.default_rng(0).normal(size=2000).astype(np.float32)
    rows = pa.table(
        {
            "id": range(2000),
            "store_nbr": [1] * 2000,
            "item_nbr": [2] * 2000,
            "unit_sales": values,
        }
    )
    deliver(tmp_path, rows.take(np.random.default_rng(1).permutation(2000)))
    result_df = follow_sales(cramped, str(tmp_path / "inbox"), output_dir, decay=0.1)
    assert_same_rows(
        result_df,
        [(1, 2, 2000, 1999, float(0.9 * 0.1 ** np.arange(2000) @ values[::-1]))],
    )
    assert list(Path(output_dir, "checkpoint", "state").rglob("*.zip"))
