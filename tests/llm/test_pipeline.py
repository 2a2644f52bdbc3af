"""Tests that each pipeline stage drops exactly the documents it should."""

import random

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from featurekiln.llm.corpus import TABLE_SCHEMAS, read_corpus, stage
from tests.comparison import assert_same_rows, load_table
from tests.llm.samples import create_df

# User columns whose names collide with columns used by the operators.
CONFLICTING_COLUMNS = [
    "kept",
    "score",
    "n_words",
    "item_id",
    "contaminated",
    "id",
    "row",
    "component_id",
    "decoded",
]


def test_injected_documents_are_dropped_at_expected_stage(spark, medium_dir):
    words = " ".join(
        load_table(medium_dir, "documents").query("lang == 'en'").text
    ).split()
    vocabulary = [
        word for word in dict.fromkeys(words) if word.isalpha() and word.islower()
    ]
    random.Random(0).shuffle(vocabulary)
    text_a = " ".join(vocabulary[:200])
    text_b = " ".join(vocabulary[200:400])
    benchmark_text = load_table(medium_dir, "benchmark").text[0]
    # Synthetic documents, each paired with the stage that should drop it (None if it should be retained).
    cases = [
        (text_a, None),
        (" ".join(vocabulary[400:]), None),
        (None, "quality_rules"),
        ("", "quality_rules"),
        (text_b.replace(" ", "$$$ "), "quality_rules"),
        (
            " ".join(
                "абвгдежзик"[i % 10] * 3 + "лмнопрстуф"[i // 10] * 2 for i in range(100)
            ),
            "language_id",
        ),
        (text_a, "jaccard_join"),
        (text_a + " and so on", "jaccard_join"),
        (f"{text_b} {benchmark_text}", "decontamination"),
    ]
    rows = [(5000 + i, text, None, None, None) for i, (text, _) in enumerate(cases)]
    docs_df = read_corpus(spark, medium_dir, "documents").union(
        create_df(spark, [*rows, rows[0]], TABLE_SCHEMAS["documents"])
    )
    docs_df = stage(
        docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    )
    schema, remaining = docs_df.dtypes, dict(enumerate(cases, 5000))
    for stage_name, step in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == schema
        docs_df = stage(step(spark, docs_df, medium_dir))
        remaining = {
            doc_id: case for doc_id, case in remaining.items() if case[1] != stage_name
        }
        assert {
            row.doc_id
            for row in docs_df.filter("doc_id >= 5000").select("doc_id").collect()
        } == set(remaining), stage_name
    assert docs_df.count() == docs_df.select("text").distinct().count() > 650
    assert_same_rows(
        docs_df.select(
            "decodes_back", col("n_tokens") > 0, *CONFLICTING_COLUMNS
        ).distinct(),
        [(True, True, *["mine"] * len(CONFLICTING_COLUMNS))],
    )


@pytest.mark.parametrize(
    "step", [step for _, step in corpus_pipeline.PIPELINE_STAGES[1:]]
)
def test_downstream_stages_handle_all_null_rows(spark, small_dir, step):
    result_df = step(
        spark,
        create_df(spark, [(None,) * 5] * 2, TABLE_SCHEMAS["documents"]),
        small_dir,
    )
    assert result_df.count() == (
        0 if step is corpus_pipeline.keep_known_languages else 2
    )


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        read_corpus(spark, small_dir, table_name).filter(
            lit(table_name != "documents")
        ).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
