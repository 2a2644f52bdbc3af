"""Corpus preprocessing: quality filtering, language ID, near-deduplication, decontamination and BPE tokenization.

Each stage takes the output of the previous stage and fits whatever it needs on those documents only. In every stage,
empty input produces empty output, and columns outside the ``documents`` schema pass through regardless of name.
Duplicate rows are kept or dropped together, because filtering depends on a row's id and text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from featurekiln.llm.bpe import ByteBpe, encode_texts
from featurekiln.llm.corpus import (
    filter_rows,
    sanitize_text,
    read_corpus,
    stage,
    temp_column_name,
)
from featurekiln.llm.decontamination import flag_contaminated
from featurekiln.llm.jaccard_join import drop_near_duplicates
from featurekiln.llm.jobs import BYTE_TOKENIZER
from featurekiln.llm.language_id import LanguageProfiles
from featurekiln.llm.pieces import count_ids, tokenizer_path
from featurekiln.llm.quality_rules import apply_quality_rules, learn_quality_rules
from featurekiln.operators.frames import ensure_parallelism

MIN_LANGUAGE_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from ``labels``, including null and empty texts."""
    docs = ensure_parallelism(docs)
    rules = learn_quality_rules(docs, read_corpus(spark, sf_dir, "labels"))
    return filter_rows(docs, lambda df: apply_quality_rules(df, rules).filter("kept"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or score too low against every language in the ``lang`` column.

    A null ``lang`` does not by itself exclude a document. If ``lang`` is always null, only the letter check applies.
    """
    docs = ensure_parallelism(docs)
    profiles = LanguageProfiles.fit(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_rows(
        docs,
        lambda df: profiles.identify(df).filter(col("score") >= MIN_LANGUAGE_SCORE),
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard threshold 0.8).

    Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Null and empty texts are kept."""
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    return filter_rows(
        ensure_parallelism(docs),
        lambda df: flag_contaminated(df, benchmark_df).filter("NOT contaminated"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed ``token_ids``, ``n_tokens`` and the round-trip check ``decodes_back``, treating null text as empty.

    Only existing columns with these three names are overwritten.
    """
    backup_col = temp_column_name()
    tokenizer = ByteBpe.load(spark, tokenizer_path(BYTE_TOKENIZER))
    encoded_df = encode_texts(
        ensure_parallelism(docs).withColumnRenamed("decoded", backup_col),
        tokenizer,
        decode_again=True,
    )
    new_columns = {
        "n_tokens": count_ids("token_ids"),
        "decodes_back": col("decoded") == sanitize_text("text"),
    }
    return (
        encoded_df.withColumns(new_columns)
        .drop("decoded")
        .withColumnRenamed(backup_col, "decoded")
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
