"""Schemas and supported file formats of the jobs' input tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from featurekiln.sources import files
from featurekiln.sources.delimited import (
    read_by_header,
    read_delimited,
    write_delimited,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and the dialect of its delimited text files.

    In text files, the ``required`` columns must not be null. Quoted fields may contain line breaks only if
    ``free_text`` is set. Such tables are scanned for multiline fields first, and are read with one task per file
    only if any are found.
    """

    columns: str
    separator: str = ","
    header: bool = True
    quoted: bool = True
    free_text: bool = False
    required: str = ""

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def extension(self) -> str:
        return "tsv" if self.separator == "\t" else "csv"

    def read_text(self, spark: SparkSession, path: str) -> DataFrame:
        required = self.required.split()
        schema = StructType(
            [
                StructField(field.name, field.dataType, field.name not in required)
                for field in self.schema
            ]
        )
        dialect = {
            "separator": self.separator,
            "quoted": self.quoted,
            "multi_line": None if self.free_text else False,
        }
        if self.header:
            return read_by_header(spark, path, schema, **dialect)
        return read_delimited(spark, path, schema, header=False, **dialect)

    def write_text(self, df: DataFrame, path: str) -> None:
        write_delimited(df, path, self.separator, self.header, self.quoted)


TABLES = {
    "store_days": TableSpec(
        "store bigint, sale_date date, dataset string, test_id bigint, day_of_week int, sales int, customers int, "
        "is_open int, promo int, state_holiday string, school_holiday int",
        required="store sale_date dataset day_of_week",
    ),
    "stores": TableSpec(
        "store bigint, store_type string, assortment string, competition_distance double, "
        "competition_since_month int, competition_since_year int, promo2_since_week int, promo2_since_year int, "
        "promo_interval string, state string, state_name string",
        free_text=True,
        required="store",
    ),
    "search_trends": TableSpec(
        "file_name string, week_range string, trend int",
        free_text=True,
        required="file_name week_range",
    ),
    "state_weather": TableSpec(
        "file_name string, obs_date date, max_temp int, mean_temp int, min_temp int, max_humidity int, "
        "mean_humidity int, min_humidity int, max_wind int, mean_wind int, cloud_cover int, weather_events string",
        free_text=True,
        required="file_name obs_date",
    ),
    "grocery_units": TableSpec(
        "id bigint, sale_date date, dataset string, store_nbr bigint, item_nbr bigint, unit_sales float, "
        "onpromotion string, item_weight double",
        required="id sale_date dataset store_nbr item_nbr",
    ),
    "auctions": TableSpec(
        "sales_id bigint, sale_price double, sale_date timestamp_ntz, machine_id bigint, model_id bigint, "
        "auctioneer int, year_made int, machine_hours double, usage_band string, model_desc string, "
        "base_model string, secondary_desc string, model_descriptor string, product_size string, enclosure string, "
        "coupler_system string, hydraulics_flow string",
        free_text=True,
        required="sales_id sale_price sale_date machine_id model_id",
    ),
    "movie_ratings": TableSpec(
        "user_id bigint, movie_id bigint, rating float, rated_at timestamp_ntz",
        required="user_id movie_id rated_at",
    ),
    "movie_reviews": TableSpec(
        "review_id bigint, dataset string, folder string, body string",
        "\t",
        quoted=False,
        required="review_id",
    ),
    "face_crops": TableSpec(
        "line_no bigint, mid string, search_rank int, url string, page_url string, face_id string, "
        "face_rect string, face_data string",
        "\t",
        header=False,
        quoted=False,
        required="line_no",
    ),
    "face_names": TableSpec(
        "mid string, tagged_name string", "\t", header=False, quoted=False
    ),
    "xray_index": TableSpec(
        "image string, findings string, follow_up string, patient_id string, age string, view_position string, "
        "width string, height string, study_time string, listed_in string",
        free_text=True,
        required="image patient_id",
    ),
    "image_scores": TableSpec(
        "image_id bigint, aug_round int, task string, true_class int, true_tags array<int>, loss_weight double, "
        "log_probs array<float>"
    ),
    "embeddings": TableSpec("vec_id bigint, embedding array<float>, label int"),
}


def is_text_table(spark: SparkSession, input_dir: str, name: str) -> bool:
    """Return whether a table must be parsed from text. Jobs that reread such a table should materialize it first."""
    return not files.exists(spark, files.join_path(input_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, from the first of these that exists:

    * ``<name>.parquet``;
    * ``<name>.csv``, or ``<name>.tsv`` for the tab-separated tables;
    * ``<name>_train.csv`` and ``<name>_test.csv``, with the ``dataset`` column set to the split name.

    Each path may be a single file or a directory of files.
    """
    spec = TABLES[name]
    if not is_text_table(spark, input_dir, name):
        return spark.read.schema(spec.columns).parquet(
            files.join_path(input_dir, f"{name}.parquet")
        )

    text_path = files.join_path(input_dir, f"{name}.{spec.extension}")
    if files.exists(spark, text_path):
        return spec.read_text(spark, text_path)

    paths = {
        split: files.join_path(input_dir, f"{name}_{split}.{spec.extension}")
        for split in ("train", "test")
    }
    split_dfs = [
        spec.read_text(spark, path).withColumn("dataset", lit(split))
        for split, path in paths.items()
        if files.exists(spark, path)
    ]
    if not split_dfs:
        raise FileNotFoundError(
            f"{input_dir} holds neither {name}.parquet nor {name}.{spec.extension}."
        )
    return reduce(DataFrame.unionByName, split_dfs)
