"""Sample texts and DataFrame helpers for tests. All data is synthetic, including edge cases and corrupted inputs."""

import random

from pyspark.sql import DataFrame, SparkSession

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "It's  two\n\n\nlines , isn't it ?  ",
    "tab\tseparated\x00with a NUL\x1cand\xa0no-break spaces 　 here\x85 too",
    "ÉCOLE école école İstanbul ΟΔΟΣ straße",
    "日本語のテキスト、そして 한국어 and 🙂👩‍👩‍👧 emoji \U00031350՘",
    "a <|endoftext|>  <|endoftext|>b<|startoftext|>, <|endoftext",
    "12345.678,9 ... !!! a.b,c. ?, 's 'll",
    "=" * 3000 + "a" * 3000,
    "very long " * 30_000,
]


def generate_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str, partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it does not start a Python worker."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    columns = [
        pa.array(values, field.type)
        for values, field in zip(zip(*rows), empty_table.schema)
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=empty_table.schema) if rows else empty_table
    ).repartition(partitions)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")
