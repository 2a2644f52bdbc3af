"""Jobs that run the operators on the full corpus tables in ``input_dir`` with production parameters.

Most jobs return one row per document or page. Jobs that write files create a new directory under ``output_dir``, or
under the shared scratch directory by default, then read the files back and return a report on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, explode, length, lit, sha2

from featurekiln.llm import (
    bpe,
    chat,
    html_extraction,
    quality_rules,
    sharding,
    spelling,
    token_store,
    url_filter,
    warc,
)
from featurekiln.llm.corpus import sanitize_text, read_corpus
from featurekiln.llm.decontamination import flag_contaminated
from featurekiln.llm.hard_negatives import mine_hard_negatives
from featurekiln.llm.jaccard_join import count_near_duplicates, group_near_duplicates
from featurekiln.llm.language_id import LanguageProfiles
from featurekiln.llm.pieces import count_ids, tokenizer_path
from featurekiln.llm.set_partitions import Similarity
from featurekiln.operators.frames import small_frame, ensure_parallelism
from featurekiln.sources.files import join_path, new_scratch_path

N_SHARDS = 24
END_OF_DOCUMENT = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, percent=90)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _resolve_output_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return join_path(output_dir, name) if output_dir else new_scratch_path(spark, name)


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, notices, ads and user comments."""
    extracted = html_extraction.extract_main_text(
        ensure_parallelism(read_corpus(spark, input_dir, "pages"))
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_blocks",
    )


def shuffled_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into 24 shards with equal row counts, and return each one's position, size and checksum.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` is the metric the shards are balanced on. Changing
    the shard count reassigns all rows, so ``grown_shard`` (a row's shard after adding one more) is null.
    """
    assigned = sharding.assign_shards(
        read_corpus(spark, input_dir, "documents"), ["doc_id"], N_SHARDS, seed
    )
    stored = sharding.write_shards(
        assigned, _resolve_output_dir(spark, output_dir, "shards")
    )
    text_bytes = sanitize_text("text").cast("binary")
    return stored.select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, and return each one's start offset, token count and token checksum."""
    store_dir = _resolve_output_dir(spark, output_dir, "tokens")
    docs = read_corpus(spark, input_dir, "documents")
    token_store.write_token_store(
        docs, store_dir, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    return token_store.read_token_store(spark, store_dir).select(
        col("key").alias("doc_id"),
        "start",
        count_ids("token_ids").alias("n_tokens"),
        crc32("token_ids").alias("ids_crc32"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return group_near_duplicates(
        ensure_parallelism(read_corpus(spark, input_dir, "documents")),
        NEAR_DUPLICATE_SIMILARITY,
    )


def near_duplicate_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's near duplicates, so that duplicates can be downweighted instead of dropped."""
    return count_near_duplicates(
        ensure_parallelism(read_corpus(spark, input_dir, "documents")),
        NEAR_DUPLICATE_SIMILARITY,
    )


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on two thirds of the corpus; the rest is ``held_out``."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = ensure_parallelism(read_corpus(spark, input_dir, "documents")).withColumn(
        "held_out", is_held_out
    )
    profiles = LanguageProfiles.fit(docs.filter(~col("held_out")))
    return profiles.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the token ids and decoded text."""
    tokenizer = bpe.ByteBpe.load(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = ensure_parallelism(read_corpus(spark, input_dir, "documents"))
    return bpe.encode_texts(docs, tokenizer, decode_again=True).select(
        "doc_id",
        count_ids("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document against the fixed quality rules and a decision list learned from the quality labels."""
    docs = ensure_parallelism(read_corpus(spark, input_dir, "documents"))
    rules = quality_rules.learn_quality_rules(
        docs, read_corpus(spark, input_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.apply_quality_rules(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def web_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC records, and return each record's type and verified payload size and digest."""
    archive_dir = _resolve_output_dir(spark, output_dir, "archive")
    warc.archive_pages(read_corpus(spark, input_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        warc.header_field("header", "Page-ID").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        warc.header_field("header", "WARC-Type").alias("record_type"),
        warc.header_field("header", "Refers-To-Page-ID")
        .cast("bigint")
        .alias("refers_to"),
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, and return the match details for contaminated documents."""
    docs = ensure_parallelism(read_corpus(spark, input_dir, "documents"))
    flagged = flag_contaminated(docs, read_corpus(spark, input_dir, "benchmark"))
    return flagged.select(
        "doc_id",
        "contaminated",
        "item_id",
        "overlap",
        "cosine",
        "answer_found",
        "word_offset",
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES`` and character models trained on the URLs the rules match."""
    rules = small_frame(spark, URL_RULES, "verdict string, host string, path string")
    pages = read_corpus(spark, input_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules).drop("url")


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each word in the documents to its canonical spelling and to the root of its group of spelling variants."""
    docs = ensure_parallelism(read_corpus(spark, input_dir, "documents"))
    occurrences = docs.select(explode(spelling.extract_words("text")).alias("word"))
    return spelling.group_spellings(spelling.count_words(occurrences))


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render the conversations as training text, with a loss mask over the assistant turns."""
    return chat.format_chats(
        chat.to_event_log(read_corpus(spark, input_dir, "conversations"))
    )


def hard_negatives(
    spark: SparkSession, input_dir: str, anchor_every: int = 100
) -> DataFrame:
    """Mine training triplets from all embeddings, for the anchors whose id is a multiple of ``anchor_every``."""
    return mine_hard_negatives(
        read_corpus(spark, input_dir, "embeddings"), col("vec_id") % anchor_every == 0
    )
