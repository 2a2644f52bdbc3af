"""Test image size extraction, resizing and storage using synthetic JPEGs encoded by the JVM."""

import base64
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, md5, struct

from featurekiln.functions.images import parse_jpeg_header
from featurekiln.functions.pixels import denormalize_pixels, preprocess_image
from featurekiln.operators.images import decode_images, resize_into_store
from featurekiln.plans import faces
from featurekiln.sources.runs import Run
from tests.comparison import assert_same_rows, load_table
from tests.odd_tables import write_modified_table


def draw_jpeg(spark, width: int, height: int, grey: bool = False) -> bytes:
    """Return a JPEG with a red left half and a black right half, optionally in greyscale."""
    jvm = spark._jvm
    image_class = jvm.java.awt.image.BufferedImage
    image = image_class(
        width, height, image_class.TYPE_BYTE_GRAY if grey else image_class.TYPE_INT_RGB
    )
    graphics = image.createGraphics()
    graphics.setColor(jvm.java.awt.Color.RED)
    graphics.fillRect(0, 0, width // 2, height)
    output_stream = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpg", output_stream)
    return bytes(output_stream.toByteArray())


def insert_jpeg_comment(image: bytes, comment: bytes) -> bytes:
    return (
        image[:2]
        + b"\xff\xff\xfe"
        + (len(comment) + 2).to_bytes(2, "big")
        + comment
        + image[2:]
    )


@pytest.fixture(scope="module")
def pictures(spark):
    """Return three valid JPEGs (the last with an embedded thumbnail), followed by deliberately invalid inputs."""
    wide = draw_jpeg(spark, 300, 100)
    with_thumbnail = insert_jpeg_comment(
        draw_jpeg(spark, 48, 48), draw_jpeg(spark, 8, 8)
    )
    return [
        wide,
        draw_jpeg(spark, 16, 30, grey=True),
        with_thumbnail,
        wide[:-200],
        wide[:40],
        b"<html>",
        b"",
        None,
    ]


@pytest.fixture(scope="module")
def picture_dir(pictures, small_dir, tmp_path_factory):
    payloads = [
        image and base64.b64encode(image).decode() or None for image in pictures
    ] + ["not base64"]
    rows = [
        {"line_no": line_no, "mid": "m", "face_data": payload}
        for line_no, payload in enumerate(payloads)
    ]
    return write_modified_table(
        small_dir, tmp_path_factory.mktemp("pictures"), "face_crops", lambda _: rows
    )


def test_parse_jpeg_header_returns_dimensions(spark, pictures):
    headers = (
        spark.createDataFrame([(data,) for data in pictures], "data binary")
        .select(parse_jpeg_header("data"))
        .collect()
    )
    expected = [(300, 100, True), (16, 30, True), (48, 48, True), (300, 100, False)]
    assert [tuple(header) for (header,) in headers] == expected + [
        (None, None, False)
    ] * 4


def test_image_dimensions_are_extracted_and_listed(spark, picture_dir, output_dir):
    dimensions_df = faces.extract_image_dimensions(spark, picture_dir, output_dir)
    assert_same_rows(
        dimensions_df,
        [(0, "m", 300, 100), (1, "m", 16, 30), (2, "m", 48, 48), (3, "m", 300, 100)],
    )
    run = Run.latest(spark, output_dir)
    assert ("1.jpg | 16 | 30",) in spark.read.text(run.path("listing")).collect()
    assert run.load_json("smallest") == [{"width": 16, "height": 30}]
    histogram = faces.compute_size_histogram(spark, picture_dir, bin_pixels=50)
    assert_same_rows(
        histogram,
        [("width", 0, 2), ("width", 300, 2), ("height", 0, 2), ("height", 100, 2)],
    )


def test_valid_images_are_resized_to_rgb(spark, picture_dir, output_dir):
    resized = sorted(faces.resize_face_images(spark, picture_dir, output_dir).collect())
    assert [row[:3] for row in resized] == [(0, 123, 41), (1, 41, 76), (2, 41, 41)]
    assert [row.mean_level for row in resized] == pytest.approx(
        [255 / 6, 255 * 0.3 / 2, 255 / 6], abs=1.5
    )
    stored = (
        spark.read.parquet(f"{output_dir}/41/wave-000000").where("line_no = 0").first()
    )
    pixels = np.frombuffer(stored.rgb, np.uint8).reshape(41, 123, 3)
    assert np.allclose(pixels[:, :55], [255, 0, 0], atol=6) and np.allclose(
        pixels[:, 70:], 0, atol=6
    )


def test_truncated_jpeg_is_dropped_even_with_end_marker(spark, pictures, output_dir):
    # Deliberately truncated, removing anything from a few bytes to most of the pixel data.
    truncated = [pictures[0][:-n_bytes] + b"\xff\xd9" for n_bytes in (4, 30, 400)] + [
        pictures[2][:-20] + b"\xff\xd9"
    ]
    df = spark.createDataFrame(
        list(enumerate([pictures[0] + b"trailing bytes", *truncated])),
        "id bigint, data binary",
    )
    assert_same_rows(
        resize_into_store(df, "id", "data", output_dir, 10).select("id"), [(0,)]
    )


def test_decoding_matches_spark_image_source_and_runs_once_without_shuffle(
    spark, pictures, tmp_path
):
    # The last image has a forged header that declares 65,000 by 65,000 pixels.
    size_offset = pictures[0].index(b"\xff\xc0") + 5
    oversized = (
        pictures[0][:size_offset]
        + (65_000).to_bytes(2, "big") * 2
        + pictures[0][size_offset + 4 :]
    )
    df = spark.createDataFrame(
        list(enumerate([*pictures, oversized])), "id bigint, data binary"
    )
    decoded_df = decode_images(df, "id", "data")
    for index, image in enumerate(pictures[:3]):
        (tmp_path / f"{index}.jpg").write_bytes(image)
    fields = ["image.width", "image.height", md5("image.data").alias("pixels")]
    assert_same_rows(
        decoded_df.select(fields),
        spark.read.format("image").load(str(tmp_path)).select(fields),
    )
    plan = decoded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("JpegDecoder") == 1 and "Exchange" not in plan


def test_preprocess_image_uses_area_averaging_and_augments_only_with_seed(spark):
    # A synthetic greyscale image of 4 rows and 10 columns, with intensity increasing from left to right.
    gradient = bytes(25 * column for _ in range(4) for column in range(10))
    image = struct(
        lit(10).alias("width"), lit(4).alias("height"), lit(gradient).alias("data")
    )
    seeds = spark.createDataFrame(
        [(None,), (-5,), (-5,), (6,)], "seed bigint"
    ).coalesce(1)
    df = seeds.select(preprocess_image(image, 2, col("seed")).alias("pixels")).select(
        "*", denormalize_pixels("pixels")
    )
    (
        (normalised, intensities),
        (_, augmented),
        (_, same_seed_pixels),
        (_, other_seed_pixels),
    ) = df.collect()
    assert intensities == pytest.approx([112.5 / 255, 162.5 / 255] * 6, abs=1e-6)
    assert normalised[::4] == pytest.approx(
        (112.5 / 255 - np.array([0.485, 0.456, 0.406])) / [0.229, 0.224, 0.225],
        abs=1e-6,
    )
    assert (
        augmented == same_seed_pixels != other_seed_pixels
        and augmented != intensities
        and -1e-6 < min(augmented) < max(augmented) < 1 + 1e-6
    )


def test_model_input_preserves_split_assignment(spark, medium_dir, output_dir):
    photos = faces.split_top_people(spark, medium_dir).toPandas().set_index("line_no")
    model_input = (
        faces.prepare_model_input(spark, medium_dir, output_dir)
        .toPandas()
        .set_index("line_no")
    )
    assert 0.9 * len(photos) < len(model_input) and set(
        model_input.pixels.map(len)
    ) == {3072}
    assert (model_input.split == photos.split[model_input.index]).all() and set(
        model_input.split
    ) == {"train", "valid", "test"}
    assert (
        model_input.label_index
        == photos.short_name.rank(method="dense")[model_input.index] - 1
    ).all()
    std_by_split = model_input.pixels.map(np.std).groupby(model_input.split).mean()
    assert std_by_split["train"] == pytest.approx(std_by_split["test"], rel=0.25)
    assert (
        Run.latest(spark, output_dir).load("classes").count()
        == photos.short_name.nunique()
    )


def test_resize_skips_already_stored_images(spark, pictures, output_dir):
    def resize(images):
        df = spark.createDataFrame(list(enumerate(images)), "id bigint, data binary")
        return resize_into_store(
            df, "id", "data", output_dir, 10, images_per_wave=2
        ).select("id", "width")

    resize(pictures[:1])
    assert_same_rows(resize([pictures[2]] * 4), [(0, 30), (1, 10), (2, 10), (3, 10)])


def test_extracted_images_do_not_overwrite_each_other(spark, odd_dir, output_dir):
    photos = (
        faces.extract_images(spark, odd_dir, output_dir, as_files=True)
        .dropna(subset="n_bytes")
        .toPandas()
    )
    assert (
        photos.save_name.dropna().duplicated().any() and photos.save_name.isna().any()
    )
    payloads = (
        load_table(odd_dir, "face_crops").set_index("line_no").face_data[photos.line_no]
    )
    files = Path(urlparse(Run.latest(spark, output_dir).path("images")).path).glob(
        "*/*.jpg"
    )
    assert sorted(file.read_bytes() for file in files) == sorted(
        map(base64.b64decode, payloads)
    )
