"""Read and write multi-file datasets whose file and folder names encode data.

Executors list the class folders and read the files through the Hadoop FileSystem API, so file names are never collected
to the driver. A dataset may have a manifest: a Parquet table ``<folder>.manifest`` with the relative ``path`` of every
file. The manifest replaces directory listing, which helps when a single folder contains many millions of files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    make_valid_utf8,
    regexp_replace,
    substring_index,
)
from pyspark.sql.types import StructType

from featurekiln.functions.jvm import register_java_udf
from featurekiln.functions.strings import percent_decode, unescape_name
from featurekiln.sources import files
from featurekiln.sources.delimited import read_delimited

MAX_FILE_LENGTH_CONF = "spark.sql.sources.binaryFile.maxLength"
VISIBLE_CLASS_FILE_PATTERN = r"\A[^./][^/]*/[^./][^/]*\z"
WRITE_BUFFER_BYTES = 2**16
REMEMBERED_FOLDERS = 2**16


def _strip_extension(file_name: Column) -> Column:
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    tag: str = "file_name",
    **options,
) -> DataFrame:
    """Read all CSV files in a folder into one DataFrame, with the source file's stem as the first column."""
    df = read_delimited(spark, folder, schema, pathGlobFilter="*.csv", **options)
    # Spark reports the file name URI-encoded, so percent-decode it before undoing the name's own escaping.
    source_name = unescape_name(
        _strip_extension(percent_decode(col("_metadata.file_name")))
    )
    return df.select(source_name.alias(tag), "*")


def get_manifest_path(folder: str) -> str:
    return f"{str(folder).rstrip('/')}.manifest"


def _filter_class_files(listing: DataFrame, classes: Sequence[str] | None) -> DataFrame:
    """Filter a listing to non-hidden files in the requested classes, adding ``file_name`` and ``label``."""
    file_name = substring_index("path", "/", -1)
    label = unescape_name(substring_index("path", "/", 1))
    labelled = listing.filter(
        col("path").rlike(VISIBLE_CLASS_FILE_PATTERN)
    ).withColumns({"file_name": file_name, "label": label})
    return (
        labelled
        if classes is None
        else labelled.filter(col("label").isin(list(classes)))
    )


def _to_absolute_path(
    spark: SparkSession, folder: str, relative: Column | str
) -> Column:
    return concat(lit(files.join_path(files.qualify_path(spark, folder), "")), relative)


def _scan(spark: SparkSession, folder: str, classes: Sequence[str] | None) -> DataFrame:
    """List the ``path`` of every file in the requested class folders, distributing the folders across tasks."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The folder {folder} does not exist.")
    list_names = register_java_udf(spark, "FolderLister", "array<string>")

    def explode_entries(relative: Column | str, folders_only: bool) -> Column:
        return explode(
            list_names(_to_absolute_path(spark, folder, relative), lit(folders_only))
        )

    class_folders = (
        spark.range(0, 1, 1, 1)
        .select(explode_entries(lit(""), True).alias("parent"))
        .filter("parent NOT LIKE '.%'")
    )
    if classes is not None:
        class_folders = class_folders.filter(
            unescape_name(col("parent")).isin(list(classes))
        )
    repartitioned = class_folders.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned.withColumn(
        "name", explode_entries("parent", False)
    ).selectExpr("concat(parent, '/', name) AS path")


def _read_manifest_paths(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema("path string")
        .parquet(files.escape_glob(get_manifest_path(folder)))
        .distinct()
    )


def list_class_files(
    spark: SparkSession, folder: str, classes: Sequence[str] | None = None
) -> DataFrame:
    """List a dataset with one subfolder per class, returning the relative ``path``, ``file_name`` and ``label``.

    Covers all subfolders, or only ``classes`` if given, without opening the files. Empty files are included. Entries
    starting with a dot and files at any other depth are skipped.
    """
    if files.exists(spark, get_manifest_path(folder)):
        return _filter_class_files(_read_manifest_paths(spark, folder), classes)
    return _filter_class_files(_scan(spark, folder, classes), classes)


def read_class_documents(
    spark: SparkSession, folder: str, classes: Sequence[str] | None = None
) -> DataFrame:
    """Read each UTF-8 file from ``list_class_files`` as ``path``, ``name`` (no extension), ``label`` and ``text``."""
    documents = _read_file_contents(list_class_files(spark, folder, classes), folder)
    name = unescape_name(_strip_extension(col("file_name")))
    text = make_valid_utf8(col("content").cast("string"))
    return documents.select("path", name.alias("name"), "label", text.alias("text"))


def _get_folder_uri(spark: SparkSession, folder: str) -> str:
    return quote(files.qualify_path(spark, folder), safe=":/@")


def _read_file_contents(listing: DataFrame, folder: str) -> DataFrame:
    """Add the ``content`` of the file at each relative ``path``, subject to Spark's binary file size limit."""
    spark = listing.sparkSession
    read_file = register_java_udf(spark, "WholeFileReader", "binary")
    max_bytes = lit(int(spark.conf.get(MAX_FILE_LENGTH_CONF)))
    repartitioned = listing.repartition(spark.sparkContext.defaultParallelism, "path")
    return repartitioned.withColumn(
        "content", read_file(_to_absolute_path(spark, folder, "path"), max_bytes)
    )


def write_files(df: DataFrame, folder: str, path: Column, content: Column) -> int:
    """Write each row's binary ``content`` to its relative ``path`` in a new folder and return the file count.

    Rows that share a path must be consecutive within one partition; their contents are concatenated in order. Path
    segments derived from data should be escaped with ``escape_name``. A retried task overwrites the same files.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"The folder {folder} exists already.")
    files.make_folder(spark, folder)
    uri = _get_folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"].to_pylist())
        )
        n_files = 0
        make_folder = lru_cache(REMEMBERED_FOLDERS)(fs.create_dir)
        for relative_path, chunks in groupby(rows, key=lambda row: row[0]):
            target_path = posixpath.normpath(posixpath.join(root, relative_path))
            if not target_path.startswith(f"{root}/"):
                raise ValueError(f"A path leads out of {root}.")
            make_folder(posixpath.dirname(target_path))
            with fs.open_output_stream(
                target_path, compression=None, buffer_size=WRITE_BUFFER_BYTES
            ) as stream:
                stream.writelines(data or b"" for _, data in chunks)
            n_files += 1
        yield pa.RecordBatch.from_pydict({"n_files": [n_files]})

    file_counts = df.select(path.alias("path"), content.alias("content")).mapInArrow(
        write_partition, "n_files bigint"
    )
    return file_counts.agg(F.sum("n_files")).first()[0] or 0
