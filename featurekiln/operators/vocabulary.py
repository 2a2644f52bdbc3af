"""Term counts, vocabularies and token-to-id mapping. Each document is a row with a key and a token array."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from featurekiln.functions.values import fill_null
from featurekiln.operators.frames import materialize, small_frame
from featurekiln.operators.joins import fits_broadcast, join_table
from featurekiln.operators.ordering import NumberedRows, number_rows, top_rows

# Reserved tokens of a language model vocabulary, in id order.
RESERVED_TOKENS = ("_bos_", "_pad_", "_eos_", "_unk_")
BEGIN_ID, PAD_ID, END_ID, UNKNOWN_ID = range(len(RESERVED_TOKENS))


def build_token_windows(tokens: Column | str, window_size: int) -> Column:
    """Build a sliding window starting at each token, as a struct of 'w0', 'w1' and so on, null-padded at the end."""
    shifted = [
        F.slice(tokens, offset + 1, size(tokens)).alias(f"w{offset}")
        for offset in range(window_size)
    ]
    return arrays_zip(*shifted)


def explode_terms(
    documents: DataFrame, tokens_col: str, max_ngram: int = 1
) -> DataFrame:
    """Explode the token array into one ``term`` row per space-separated n-gram of 1 to ``max_ngram`` tokens."""
    other_cols = [name for name in documents.columns if name != tokens_col]
    windows = documents.select(
        *other_cols, inline(build_token_windows(tokens_col, max_ngram))
    )
    ngrams = [col("w0")]
    for offset in range(1, max_ngram):
        ngrams.append(concat(ngrams[-1], lit(" "), col(f"w{offset}")))
    return windows.select(*other_cols, explode(array(*ngrams)).alias("term")).filter(
        col("term").isNotNull()
    )


def count_terms(documents: DataFrame, tokens_col: str, max_ngram: int = 1) -> DataFrame:
    """Build the term-document matrix in long format: the documents' other columns, ``term`` and ``occurrences``.

    Documents should be partitioned by their key, which avoids a shuffle.
    """
    terms = explode_terms(documents, tokens_col, max_ngram)
    return terms.groupBy(*terms.columns).agg(
        count("*").cast("int").alias("occurrences")
    )


def explode_bigrams(documents: DataFrame, tokens_col: str) -> DataFrame:
    """Explode each document's token array into one row per bigram, as ``token`` and ``next_token``."""
    other_cols = [name for name in documents.columns if name != tokens_col]
    bigrams = documents.select(
        *other_cols,
        inline(build_token_windows(tokens_col, 2)).alias("token", "next_token"),
    )
    return bigrams.filter(col("next_token").isNotNull())


def get_top_k_terms(
    counts: DataFrame, term_col: str, count_col: str, k: int
) -> DataFrame:
    """Return the rows of the ``k`` most frequent terms, unordered, breaking ties by the smaller term.

    The cutoff frequency is found from a histogram of the counts, so only terms tied at the cutoff need sorting.
    """
    counts = materialize(counts)
    histogram = (
        counts.groupBy(count_col)
        .agg(count("*"))
        .orderBy(desc(count_col))
        .limit(k + 1)
        .collect()
    )
    quota = k
    for freq, n_terms in histogram:
        if n_terms > quota:
            tied = number_rows(
                counts.filter(col(count_col) == freq), [term_col], "_place"
            ).rows
            return counts.filter(col(count_col) > freq).unionByName(
                tied.filter(col("_place") < quota).drop("_place")
            )
        quota -= n_terms
    return counts


def index_terms(
    df: DataFrame,
    term_col: str,
    count_col: str,
    id_col: str,
    max_terms: int | None = None,
) -> NumberedRows:
    """Assign zero-based term ids in code point order, optionally keeping only the ``max_terms`` most frequent."""
    selected_terms = (
        df if max_terms is None else get_top_k_terms(df, term_col, count_col, max_terms)
    )
    return number_rows(selected_terms, [term_col], id_col)


def fit_vocabulary(
    documents: DataFrame, tokens_col: str, max_tokens: int = 50_000, more_than: int = 0
) -> DataFrame:
    """Build a language model vocabulary with columns ``token``, ``id`` and ``frequency``.

    Reserved tokens get the first ids, followed by up to ``max_tokens`` tokens whose frequency exceeds ``more_than``.
    These are ordered by descending frequency, with ties in code point order.
    """
    by_token = explode_terms(documents.select(tokens_col), tokens_col).groupBy(
        col("term").alias("token")
    )
    frequent = by_token.agg(count("*").alias("frequency")).filter(
        col("frequency") > more_than
    )
    frequent = frequent.filter(~col("token").isin(*RESERVED_TOKENS))
    ranked = top_rows(frequent, [desc("frequency"), "token"], max_tokens)
    learned = ranked.select(
        "token", (col("place") - 1 + len(RESERVED_TOKENS)).alias("id"), "frequency"
    )
    reserved = [(token, token_id, 0) for token_id, token in enumerate(RESERVED_TOKENS)]
    return small_frame(
        documents.sparkSession, reserved, "token string, id int, frequency bigint"
    ).unionByName(learned)


def lookup_token_ids(
    documents: DataFrame,
    key: str,
    tokens_col: str,
    vocabulary: DataFrame,
    output_col: str,
    unknown: int = UNKNOWN_ID,
) -> DataFrame:
    """Add an id array for a non-null token array, using a materialized vocabulary of ``token`` and ``id``.

    A vocabulary within the broadcast limit is applied map-side, without a shuffle. A larger one is joined to the
    exploded tokens, which are then regrouped by ``key``.
    """
    lookup_df = vocabulary.select("token", col("id").cast("int"))
    if fits_broadcast(lookup_df):
        return documents.withColumn(
            output_col, _make_broadcast_lookup_udf(lookup_df, unknown)(tokens_col)
        )
    exploded = documents.select(key, posexplode(tokens_col).alias("_place", "token"))
    position_and_id = struct("_place", fill_null("id", unknown).alias("id"))
    token_ids = join_table(exploded, lookup_df, "token").select(
        key, position_and_id.alias("_id")
    )
    id_arrays = token_ids.groupBy(key).agg(
        sort_array(collect_list("_id"))["id"].alias(output_col)
    )
    joined = documents.join(id_arrays, key, "left")
    return joined.select(
        *documents.columns,
        coalesce(output_col, array().cast("array<int>")).alias(output_col),
    )


def _make_broadcast_lookup_udf(lookup_df: DataFrame, unknown: int):
    lookup_bc = lookup_df.sparkSession.sparkContext.broadcast(lookup_df.toArrow())

    def lookup_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_tokens, vocab_ids = (
            column.combine_chunks() for column in lookup_bc.value.columns
        )
        for batch in batches:
            token_ids = vocab_ids.take(
                pc.index_in(batch.values, vocab_tokens)
            ).fill_null(unknown)
            yield pa.ListArray.from_arrays(batch.offsets, token_ids)

    return arrow_udf(lookup_ids, "array<int>")
