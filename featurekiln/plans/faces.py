"""Jobs that filter, label and store photos from a face crop dataset and split them for training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    isnull,
    length,
    lit,
    md5,
    translate,
    try_divide,
    when,
)

from featurekiln.functions.images import parse_jpeg_header
from featurekiln.functions.pixels import preprocess_image
from featurekiln.functions.strings import (
    decode_base64,
    escape_name,
    strip_suffix,
    zero_pad,
)
from featurekiln.functions.values import fill_null, shuffle_key
from featurekiln.operators.frames import append, materialize, ensure_parallelism
from featurekiln.operators.images import decode_images, resize_into_store
from featurekiln.operators.joins import anti_join, join_table, semi_join
from featurekiln.operators.labels import class_list
from featurekiln.operators.ordering import (
    drop_boundary_groups,
    most_frequent_keys,
    number_runs,
    number_within,
)
from featurekiln.operators.profiling import value_counts
from featurekiln.operators.sampling import SEED, split_by_quota
from featurekiln.session import run_concurrently
from featurekiln.sources.delimited import read_delimited
from featurekiln.sources.files import new_scratch_path
from featurekiln.sources.folders import list_class_files, write_files
from featurekiln.sources.runs import Run
from featurekiln.sources.tables import read_table

FIRST_FACE_ID = "FaceId-0"
ENGLISH_TAG = "@en"
MIN_PHOTOS_PER_PERSON = 31
TOP_N_PEOPLE = 100


def is_first_face() -> Column:
    return col("face_id").eqNullSafe(FIRST_FACE_ID)


def filter_single_face_photos(crops: DataFrame) -> DataFrame:
    """Keep only crops from single-face photos, since the label is ambiguous when a photo has several faces."""
    return anti_join(
        crops.filter(is_first_face()), crops.filter(~is_first_face()), "url"
    )


def read_english_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each person's first English name in sort order, if any, as ``short_name`` with underscores for spaces."""
    english_names = read_table(spark, input_dir, "face_names").filter(
        col("tagged_name").endswith(ENGLISH_TAG)
    )
    name = strip_suffix(F.min("tagged_name"), ENGLISH_TAG)
    return english_names.groupBy("mid").agg(
        translate(name, " ", "_").alias("short_name")
    )


def _read_face_crops(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "face_crops")


def _decode_images(crops: DataFrame) -> DataFrame:
    return ensure_parallelism(crops, "line_no").select(
        "line_no", decode_base64("face_data").alias("image")
    )


def _parse_header_dimensions(crops: DataFrame) -> DataFrame:
    headers = _decode_images(crops).withColumn("header", parse_jpeg_header("image"))
    return headers.select("line_no", "header.width", "header.height").dropna()


def _number_photos(crops: DataFrame, output_column: str, min_photos: int) -> DataFrame:
    """Number each person's photos in source order, keeping only people with at least ``min_photos``."""
    numbered = number_within(crops, ["mid"], ["line_no"], output_column, size="_photos")
    return numbered.filter(col("_photos") >= min_photos).drop("_photos")


def _write_train_test_lists(run: Run, photos: DataFrame, *columns: str) -> None:
    """Write test and non-test photos to separate lists so the test set can be held out."""
    is_test = col("split") == "test"
    splits = {
        "test_list": photos.filter(is_test),
        "train_list": photos.filter(~is_test),
    }
    run_concurrently(
        run.spark,
        [
            partial(run.save_csv, name, df.select(*columns), header=False)
            for name, df in splits.items()
        ],
    )


def extract_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_files: bool = False,
) -> DataFrame:
    """Decode, name and index the single-face photos of people who have at least ``MIN_PHOTOS_PER_PERSON`` of them.

    Saves ``english_names``, the ``index`` CSV, the ``single_face_share`` report and ``images``. ``images`` is a table
    with a ``path`` built from the person ID and image name or, with ``as_files``, a directory of files at those paths.
    Rows are filtered and numbered without their image data, which is joined back only once.
    """
    crops = _read_face_crops(spark, input_dir)
    with Run.start(spark, output_dir) as run:
        names, single_faces = run_concurrently(
            spark,
            [
                lambda: run.save("english_names", read_english_names(spark, input_dir)),
                lambda: materialize(
                    filter_single_face_photos(crops).select("line_no", "mid", "url")
                ),
            ],
        )
        named_photos = join_table(
            _number_photos(single_faces, "name_ct", MIN_PHOTOS_PER_PERSON), names
        )
        photo_number = zero_pad("name_ct", 4)
        save_name = concat("short_name", lit("-"), photo_number).alias("save_name")
        index = materialize(
            named_photos.select(
                "line_no", "mid", "url", "short_name", "name_ct", save_name
            )
        )

        path = concat(
            escape_name("mid"),
            lit("/"),
            escape_name(coalesce("save_name", photo_number)),
            lit(".jpg"),
        )
        photos = (
            _decode_images(crops.filter(is_first_face()))
            .join(index, "line_no")
            .withColumn("path", path)
        )
        stored = materialize(photos) if as_files else run.save("images", photos)
        if as_files:
            decoded = stored.dropna(subset="image")
            run.write(
                "images",
                lambda directory: write_files(
                    decoded, directory, col("path"), col("image")
                ),
            )
        _, n_single_faces, n_crops = run_concurrently(
            spark,
            [
                lambda: run.save_csv("index", index.drop("line_no")),
                single_faces.count,
                crops.count,
            ],
        )
        run.report(
            "single_face_share",
            {
                "n_lines": n_crops,
                "share": n_single_faces / n_crops if n_crops else None,
            },
        )
    return stored.select(
        *index.columns,
        length("image").alias("n_bytes"),
        md5("image").alias("image_md5"),
    )


def number_photos_by_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign file names in a dataset slice by numbering photos within each consecutive run of the same name.

    The people in the slice's first and last rows are excluded, as some of their rows may fall outside the slice.
    """
    crops = drop_boundary_groups(_read_face_crops(spark, input_dir), "mid", "line_no")
    single_faces, names = run_concurrently(
        spark,
        [
            lambda: filter_single_face_photos(crops).select("line_no", "mid"),
            lambda: materialize(read_english_names(spark, input_dir)),
        ],
    )
    numbered = number_runs(
        join_table(single_faces, names), "short_name", ["line_no"], "run_ct"
    )
    return numbered.withColumn(
        "file_name", concat("short_name", lit("_"), zero_pad("run_ct", 3), lit(".jpg"))
    )


def _select_top_people_photos(
    spark: SparkSession, input_dir: str, n_people: int
) -> DataFrame:
    single_faces, names = run_concurrently(
        spark,
        [
            lambda: materialize(
                filter_single_face_photos(_read_face_crops(spark, input_dir)).select(
                    "line_no", "mid"
                )
            ),
            lambda: materialize(read_english_names(spark, input_dir)),
        ],
    )
    named_photos = materialize(
        join_table(
            _number_photos(single_faces, "name_ct", MIN_PHOTOS_PER_PERSON),
            names,
            how="inner",
        )
    )
    top_names = materialize(
        most_frequent_keys(named_photos, "short_name", n_people, "n_photos")
    )
    return join_table(named_photos, top_names, how="inner").select(
        "line_no",
        "short_name",
        "n_photos",
        "name_ct",
        format_string("%s-%04d.jpg", translate("short_name", "'", ""), "name_ct").alias(
            "file_name"
        ),
        split_by_quota("name_ct", {"test": 21, "valid": 21}).alias("split"),
    )


def split_top_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_people: int = TOP_N_PEOPLE,
) -> DataFrame:
    """Build training, validation and test lists for the names with the most single-face photos.

    Saves the ``labels``, ``train_list`` and ``test_list`` CSVs.
    """
    photos = _select_top_people_photos(spark, input_dir, n_people)
    with Run.start(spark, output_dir) as run:
        run.save_csv(
            "labels",
            photos.filter("split != 'test'").select(
                "file_name", "short_name", "name_ct"
            ),
        )
        _write_train_test_lists(run, photos, "file_name")
    return photos


def split_frequent_people(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    count_threshold: int = 100,
) -> DataFrame:
    """Split photos with fixed per-person test and validation quotas, for people with over ``count_threshold`` photos.

    Saves the ``train_list`` and ``test_list`` CSVs and the ``rows_per_split`` report.
    """
    numbered = _number_photos(
        _read_face_crops(spark, input_dir).select("line_no", "mid"),
        "photo_no",
        count_threshold + 1,
    )
    photos = materialize(
        numbered.withColumn(
            "split", split_by_quota("photo_no", {"test": 20, "valid": 20})
        )
    )
    with Run.start(spark, output_dir) as run:
        _write_train_test_lists(run, photos, "line_no", "mid")
        run.report("rows_per_split", value_counts(photos, "split"))
    return photos


def compute_collection_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a one-row summary: counts, distinct URL ratio, single-face share and people with over 10 or 100 photos."""
    crops = _read_face_crops(spark, input_dir)
    n_rows = col("n_rows")
    zero = lit(0).cast("bigint")
    person_stats = value_counts(crops, "mid").agg(
        fill_null(F.sum(n_rows), zero).alias("n_lines"),
        count("*").alias("n_people"),
        *[
            count_if(n_rows > threshold).alias(f"people_over_{threshold}")
            for threshold in (10, 100)
        ],
    )
    first_face = is_first_face()
    url_stats = crops.groupBy("url").agg(
        count_if(first_face).alias("first"), bool_and(first_face).alias("alone")
    )
    n_single_faces = when(col("alone") | isnull("url"), col("first"))
    photo_stats = url_stats.agg(
        count("url").alias("n_urls"),
        fill_null(F.sum(n_single_faces), zero).alias("n_single"),
    )
    stats = append([person_stats, photo_stats])
    return stats.agg(*[F.max(name).alias(name) for name in stats.columns]).select(
        "n_lines",
        "n_people",
        "n_urls",
        try_divide("n_urls", "n_lines").alias("url_ratio"),
        try_divide("n_single", "n_lines").alias("single_face_share"),
        "people_over_10",
        "people_over_100",
    )


def extract_image_dimensions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read each image's width and height from its JPEG header, without decoding any pixels.

    Saves a ``listing`` in the 'name | width | height' format that image tools produce, and the ``smallest`` report.
    """
    crops = _read_face_crops(spark, input_dir)
    entries = _parse_header_dimensions(crops).select(
        format_string("%d.jpg | %d | %d", "line_no", "width", "height")
    )
    with Run.start(spark, output_dir) as run:
        listing_path = run.write("listing", entries.write.text)
        sizes = read_delimited(
            spark,
            listing_path,
            "name string, width int, height int",
            "|",
            header=False,
            trim=True,
        )
        run.report(
            "smallest",
            sizes.agg(F.min("width").alias("width"), F.min("height").alias("height")),
        )
    sizes = sizes.select(
        strip_suffix("name", ".jpg").cast("bigint").alias("line_no"), "width", "height"
    )
    return crops.select("line_no", "mid").join(sizes, "line_no")


def compute_size_histogram(
    spark: SparkSession, input_dir: str, bin_pixels: int = 8
) -> DataFrame:
    """Compute histograms of image width and height to help choose a target size for training."""
    dimensions = _parse_header_dimensions(_read_face_crops(spark, input_dir)).unpivot(
        [], ["width", "height"], "side", "pixels"
    )
    bin_start = col("pixels") - col("pixels") % bin_pixels
    return dimensions.groupBy("side", bin_start.alias("from_pixels")).agg(
        count("*").alias("n_images")
    )


def resize_face_images(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shorter_side: int = 41,
) -> DataFrame:
    """Resize all images to the same shorter side up front to avoid resizing in every training batch.

    Saves the RGB pixels under ``<output_dir>/<shorter_side>``. Reruns skip images that are already stored.
    """
    images = _decode_images(_read_face_crops(spark, input_dir))
    resized = resize_into_store(
        images,
        "line_no",
        "image",
        output_dir or new_scratch_path(spark, "resized"),
        shorter_side,
    )
    return resized.select(
        "line_no",
        col("width").alias("new_width"),
        col("height").alias("new_height"),
        "mean_level",
    )


def prepare_model_input(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    image_size: int = 32,
) -> DataFrame:
    """Build normalized pixel arrays with class indexes and split assignments for the people with the most photos.

    Training images are randomly augmented with a fixed seed for reproducibility. Saves ``classes`` and ``arrays``,
    the latter partitioned by split. ``denormalize_pixels`` reverses the normalization.
    """
    photos = materialize(
        _select_top_people_photos(spark, input_dir, TOP_N_PEOPLE).select(
            "line_no", "split", "short_name"
        )
    )
    selected_crops = semi_join(_read_face_crops(spark, input_dir), photos, "line_no")
    seed = when(col("split") == "train", shuffle_key(SEED, "line_no"))
    pixels = preprocess_image(col("image"), image_size, seed).alias("pixels")
    images = decode_images(
        ensure_parallelism(_decode_images(selected_crops), "line_no"),
        "line_no",
        "image",
    )
    with Run.start(spark, output_dir) as run:
        labelled = join_table(
            photos, run.save("classes", class_list(photos, "short_name").rows)
        )
        columns = ["line_no", "split", col("label_index").cast("int"), pixels]
        return run.save(
            "arrays",
            images.join(labelled, "line_no").select(columns),
            partition_by=["split"],
        )


def label_files_by_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a class index to each file in a dataset with one subdirectory per class. Saves the ``classes`` table."""
    listing = materialize(
        list_class_files(spark, input_dir).select("file_name", "label")
    )
    classes, n_classes = class_list(listing, "label")
    if n_classes == 0:
        raise FileNotFoundError(
            f"The folder {input_dir} holds no class folder with files in it."
        )
    with Run.start(spark, output_dir) as run:
        return join_table(listing, run.save("classes", classes))
