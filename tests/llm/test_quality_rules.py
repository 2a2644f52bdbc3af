"""Tests for text statistics (against hand-computed values and SQL) and the quality rules learned from them."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from featurekiln.llm import jobs, jobs_sql
from featurekiln.llm.corpus import read_corpus
from featurekiln.llm.decision_list import DecisionList
from featurekiln.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_df, generate_words
from tests.odd_tables import write_modified_table

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_match_hand_computed_values(cramped):
    filler = [f"{i:02d}" for i in range(40)]
    cases = [
        (None, 0, 0, 0, 0, 0, True),
        ("é\xa0é #<a>\n \n \né\xa0é #<a>\né\xa0é #<a>\r", 6, 21, 9, 1, 0, True),
        ("a a a a a", 5, 5, 0, 0, 0, True),
        ("a a a a a a A", 7, 7, 0, 0, 6, True),
        (" ".join(["a b c d e", *filler, "a b\nc d e"]), 50, 90, 0, 0, 10, False),
        (" ".join(["a b c d e", *filler[1:], "a b c d e"]), 49, 88, 0, 0, 10, True),
    ] * 2
    result_df = apply_quality_rules(
        create_df(
            cramped,
            [(text, "mine") for text, *_ in cases],
            "text string, n_words string",
        ),
        DecisionList(),
    )
    assert_same_rows(
        result_df.select("text", *BASE_COLUMNS, "kept"),
        [(*case, not case[-1]) for case in cases],
    )
    assert get_physical_plan(result_df.where("kept")).count("ArrowEvalPython") == 1


def test_learns_conjunctions_from_noisy_labels_and_evaluates_them_in_spark(spark):
    rng = np.random.default_rng(0)
    samples_pdf = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    samples_pdf["truth"] = (samples_pdf.a > 0.9) | (samples_pdf.b > 0.6) & (
        samples_pdf.c <= 0.2
    )
    noise = rng.random(3000) < 0.05
    features = {name: samples_pdf[name].to_numpy()[:3000] for name in "abcd"}
    model = DecisionList.learn(features, samples_pdf.truth.to_numpy()[:3000] ^ noise)
    assert sorted(
        sorted(condition.feature for condition in rule.conditions)
        for rule in model.rules
    ) == [["a"], ["b", "c"]]

    held_out_df = spark.createDataFrame(samples_pdf[3000:]).withColumn(
        "rule", model.first_match({name: col(name) for name in features})
    )
    assert held_out_df.where(col("rule").isNotNull() != col("truth")).count() < 30
    first_rule_sql = str(model.rules[0])
    assert held_out_df.where(first_rule_sql).select("rule").distinct().collect() == [
        (first_rule_sql,)
    ]
    assert DecisionList.learn(features, noise).rules == ()


def test_edge_case_labels_and_empty_tables(spark):
    texts = [
        " ".join(generate_words(seed, 30)).replace("w", "#" if seed % 3 == 0 else "w")
        for seed in range(60)
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(60)] * 2 + [
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = documents(spark, texts).union(documents(spark, [*texts, None]))
    (rule,) = learn_quality_rules(
        docs_df, create_df(spark, labels, LABELS_SCHEMA)
    ).rules
    assert (rule.n_covered, rule.n_bad) == (20, 20)
    assert (
        learn_quality_rules(
            docs_df, create_df(spark, labels, LABELS_SCHEMA), max_labelled=30
        )
        .rules[0]
        .n_covered
        < 20
    )
    assert (
        learn_quality_rules(docs_df, create_df(spark, [], LABELS_SCHEMA))
        == DecisionList()
    )
    empty_df = documents(spark, [])
    assert (
        apply_quality_rules(
            empty_df,
            learn_quality_rules(empty_df, create_df(spark, labels, LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_learned_rules_outperform_base_rules_on_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    eval_pdf = (
        apply_quality_rules(
            docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), rules
        )
        .drop("text")
        .toPandas()
    )
    assert (eval_pdf.kept == eval_pdf.quality).mean() > max(
        0.9, (eval_pdf.base_failed != eval_pdf.quality).mean() + 0.05
    )
    assert eval_pdf.query("quality == 1 and not base_failed").kept.mean() > 0.98


def test_quality_job_matches_sql(spark, small_dir, tmp_path):
    edge_case_rows = [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_modified_table(small_dir, tmp_path, "labels", list)
    data_dir = write_modified_table(
        small_dir, tmp_path, "documents", lambda rows: rows + edge_case_rows
    )
    assert_matches_sql(
        jobs.quality_verdicts(spark, data_dir).select("doc_id", *BASE_COLUMNS),
        jobs_sql.QUALITY_STATISTICS_SQL,
        data_dir,
    )


def test_first_rule_matches_exhaustive_threshold_search():
    rng = np.random.default_rng(0)
    features = {name: rng.integers(12, size=3000).astype(float) for name in "abc"}
    is_bad = rng.random(3000) < np.where(features["b"] > 8, 0.95, 0.03)
    candidate_masks = [
        (values > threshold) == above
        for values in features.values()
        for threshold in range(12)
        for above in (False, True)
    ]
    (rule,) = DecisionList.learn(features, is_bad, max_conditions=1).rules
    assert (
        rule.conditions[0].holds(features)
        == min(candidate_masks, key=lambda mask: (mask != is_bad).sum())
    ).all()
