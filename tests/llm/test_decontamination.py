"""Test latent semantic analysis, longest common subsequence (LCS) matching and end-to-end contamination detection."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from featurekiln.llm import jobs
from featurekiln.llm.decontamination import (
    BenchmarkPassage,
    Thresholds,
    lcs_length,
    flag_contaminated,
)
from featurekiln.llm.latent_space import (
    FREQUENCY_BUCKETS,
    Passages,
    Terms,
    Vocabulary,
    inverse_document_frequencies,
    truncated_svd,
)
from tests.comparison import (
    assert_same_rows,
    load_table,
    get_physical_plan,
    collect_rows,
)
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_df, generate_words

ITEMS_SCHEMA = "item_id bigint, text string"


def generate_paraphrase(words: list[str], rng: random.Random) -> list[str]:
    """Simulate a paraphrase by replacing every sixth word and inserting two words at random positions."""
    words = [f"other{i}" if i % 6 == 2 else word for i, word in enumerate(words)]
    for _ in range(2):
        words.insert(rng.randrange(len(words)), "indeed")
    return words


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        first, second = (rng.choices(range(5), k=rng.randrange(70)) for _ in range(2))
        dp = np.zeros((len(first) + 1, len(second) + 1), int)
        for row, column in np.ndindex(len(first), len(second)):
            diagonal = dp[row, column] + (first[row] == second[column])
            dp[row + 1, column + 1] = max(
                diagonal, dp[row, column + 1], dp[row + 1, column]
            )
        assert (
            lcs_length(
                BenchmarkPassage(0, first, np.array([])).places, len(first), second
            )
            == dp[-1, -1]
        )


def test_distributed_svd_approximates_exact_svd(cramped):
    texts = [
        " ".join(f"{word}t{seed % 6}" for word in generate_words(seed, 70, 12))
        for seed in range(60)
    ]
    docs_df = documents(cramped, [*texts, None])
    terms = Terms.of(pa.array(texts))
    idf = inverse_document_frequencies(docs_df)
    doc_freq = sum(texts[0].split()[0] in text.split() for text in texts)
    assert np.isclose(
        idf[terms.hashes[terms.codes[0]] % FREQUENCY_BUCKETS],
        1 + np.log(62 / (1 + doc_freq)),
    )

    vocabulary = Vocabulary(np.unique(terms.hashes), idf)
    passages = Passages(terms, vocabulary)
    matrix = (
        passages.times(np.diag(vocabulary.weights()[:, 0])) / passages.length[:, None]
    )
    singular_values, components = truncated_svd(
        docs_df.withColumn("weight", lit(1.0)), vocabulary, rank=6
    )
    assert np.allclose(
        np.linalg.norm(matrix @ components, axis=0),
        np.linalg.svdvals(matrix)[:6],
        rtol=0.01,
    )
    assert np.allclose(singular_values, np.linalg.svdvals(matrix)[:6], rtol=0.01)


def test_search_recall_against_all_pairs_baseline(spark, small_dir):
    rng = random.Random(0)
    items = load_table(small_dir, "benchmark")
    tokenized_docs = [
        text.split()[:150] for text in load_table(small_dir, "documents").text[:120]
    ]
    for tokens, item in zip(tokenized_docs, [*items.text] * 2):
        offset = rng.randrange(len(tokens) + 1)
        tokens[offset:offset] = generate_paraphrase(item.upper().split(), rng)
    docs_df = documents(spark, list(map(" ".join, tokenized_docs)))
    benchmark_df = spark.createDataFrame(items)

    def get_flagged_ids(thresholds: Thresholds) -> set:
        result_df = flag_contaminated(docs_df, benchmark_df, thresholds=thresholds)
        return set(collect_rows(result_df.filter("contaminated").select("doc_id")))

    flagged_ids = get_flagged_ids(Thresholds())
    baseline_ids = get_flagged_ids(Thresholds(cosine_share=-np.inf))
    assert len(baseline_ids) >= 2 * len(items) and flagged_ids <= baseline_ids
    assert len(flagged_ids) >= 0.97 * len(baseline_ids)


def reference_lcs_length(first: list[str], second: list[str]) -> int:
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row, row = row, [0]
        for i, other_word in enumerate(second):
            row.append(
                max(prev_row[i] + (word == other_word), prev_row[i + 1], row[-1])
            )
    return row[-1]


def test_large_benchmark_recall_against_reference_lcs(spark):
    rng = random.Random(0)
    # Synthetic words with a Zipf-like distribution: a few are very common and most are rare.
    items = [
        [f"w{int(60_000 ** rng.random())}" for _ in range(30)] for _ in range(14_400)
    ]
    items, fillers = items[:14_000], items[14_000:]
    texts = [
        filler[:9] + generate_paraphrase(item, rng)
        for filler, item in zip(fillers[:200], items)
    ] + fillers[200:]
    expected = {
        doc_id
        for doc_id, text in enumerate(texts)
        if reference_lcs_length(items[doc_id], text) >= 0.6 * 30
    }
    benchmark_df = create_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    result_df = flag_contaminated(
        documents(spark, list(map(" ".join, texts))), benchmark_df
    )
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Scan parquet" not in get_physical_plan(result_df)
    flagged = set(
        collect_rows(result_df.filter("contaminated").select("doc_id", "item_id"))
    )
    assert (
        len(expected) == 200
        and flagged <= set(zip(expected, expected))
        and len(flagged) >= 0.97 * 200
    )


def test_short_items_require_exact_phrase_and_answer_match(spark):
    items = [
        (1, "What is the capital of Burkina Faso?", "Ouagadougou"),
        (2, "Zwölf Boxkämpfer", None),
    ]
    cases = [
        ("Quiz: WHAT is the capital of Burkina-Faso? It is Ouagadougou.", 1),
        ("What is the capital of Burkina Faso? I forget.", None),
        ("What is the capital of Faso, Burkina? Ouagadougou.", None),
        ("Es sind zwölf", None),
        ("Boxkämpfer, zwölf Boxkämpfer!", 2),
    ]
    docs_df = (
        documents(spark, [text for text, _ in cases])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    result_df = flag_contaminated(
        docs_df,
        create_df(spark, items, f"{ITEMS_SCHEMA}, reply string"),
        answer="reply",
    )
    assert_same_rows(result_df.select("text", "item_id"), cases)


def test_handles_edge_case_rows_with_small_blocks_and_answers(cramped):
    question = generate_words(1, 30)
    long_item = generate_words(2, 200)
    partial_match = " ".join(
        word if i % 2 else "something" for i, word in enumerate(question)
    )
    shuffled = " ".join(random.Random(0).sample(question, len(question)))
    items = [(1, " ".join(question), "Forty two")] * 2 + [
        (2, " ".join(long_item), None),
        (3, None, None),
        (4, "very very long", ""),
        (None, shuffled, ""),
    ]
    cases = [(text, None) for text in [*EDGE_CASE_TEXTS, partial_match, shuffled]] + [
        (f"{partial_match} and much later on: forty-two!", 1),
        (", ".join(question), 1),
        (EDGE_CASE_TEXTS[-1] + " ".join(long_item[100:140]), 2),
    ]
    docs_df = create_df(
        cramped,
        [(None, text, "mine") for text, _ in cases * 2],
        "doc_id bigint, text string, item_id string",
    )
    result_df = flag_contaminated(
        docs_df,
        create_df(cramped, items, f"{ITEMS_SCHEMA}, reply string"),
        answer="reply",
        block_bytes=100,
    )
    assert_same_rows(
        result_df.select("text", "item_id", "contaminated"),
        [(*case, case[1] is not None) for case in cases * 2],
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        flag_contaminated(
            documents(spark, []), create_df(spark, [(1, "an item")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert collect_rows(
        flag_contaminated(
            documents(spark, ["a text"]), create_df(spark, [], ITEMS_SCHEMA)
        ).select("contaminated")
    ) == [(False,)]


def test_job_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = list(map(normalize, load_table(medium_dir, "benchmark").text))
    docs = load_table(medium_dir, "documents")
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in zip(docs.doc_id, map(normalize, docs.text))
    ]
    assert_same_rows(
        jobs.benchmark_leaks(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )
