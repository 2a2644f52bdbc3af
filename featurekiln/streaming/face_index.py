"""An index of single-face photos, built incrementally as chunks of the dump arrive.

A chunk can contain a second face for a photo that is already indexed, which removes that row and renumbers the
person's later rows. Each chunk therefore stores only its own rows and the URLs it retracts, and never reads the
index. Retractions are applied on read, and row numbers are assigned afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurekiln.operators.frames import materialize
from featurekiln.operators.joins import anti_join, join_table
from featurekiln.operators.ordering import number_within
from featurekiln.plans.faces import (
    is_first_face,
    read_english_names,
    filter_single_face_photos,
)
from featurekiln.sources.files import join_path
from featurekiln.sources.runs import Run
from featurekiln.streaming.inbox import UpsertTable, read_inbox_stream


def _open_index_tables(
    spark: SparkSession, output_dir: str
) -> tuple[UpsertTable, UpsertTable]:
    return (
        UpsertTable(
            spark, output_dir, "line_no bigint, mid string, url string", ["line_no"]
        ),
        UpsertTable(
            spark, join_path(output_dir, "group_photos"), "url string", ["url"]
        ),
    )


def merge_chunks(face_crops: DataFrame, output_dir: str) -> None:
    """Merge new chunks from a stream of face crops into the stored index. The cost depends only on the new chunks."""
    index_table, group_photos = _open_index_tables(face_crops.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        group_photos.merge(
            batch_id,
            lambda: batch_df.filter(~is_first_face()).select("url").dropna().distinct(),
        )
        return filter_single_face_photos(batch_df).drop("face_id")

    index_table.take_in(
        face_crops.select("line_no", "mid", "url", "face_id"), process_batch
    )


def read_face_index(spark: SparkSession, output_dir: str, names_dir: str) -> DataFrame:
    """Read the index without retracted photos, number the rows per person and join each person's name."""
    index_table, group_photos = _open_index_tables(spark, output_dir)
    single_face_photos = materialize(
        anti_join(index_table.read(), group_photos.read(), "url")
    )
    numbered = number_within(single_face_photos, ["mid"], ["line_no"], "name_ct")
    with_names = join_table(
        numbered, materialize(read_english_names(spark, names_dir)), "mid"
    )
    return with_names.select("line_no", "mid", "url", "short_name", "name_ct")


def follow_face_dump(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str,
    names_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge new chunks of the dump into the photo index, and return it with each person's name.

    ``names_dir`` contains the names table. Each call also exports the full index as the CSV ``index`` of a new run.
    """
    merge_chunks(
        read_inbox_stream(spark, inbox_dir, "face_crops", files_per_batch), output_dir
    )
    index = read_face_index(spark, output_dir, names_dir)
    with Run.start(spark, output_dir) as run:
        run.save_csv("index", index)
    return index
