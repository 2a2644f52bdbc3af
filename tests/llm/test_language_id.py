"""Tests for rank-order n-gram language profiles: agreement with a brute-force reference and held-out accuracy."""

import tracemalloc
import unicodedata
import zlib
from collections import Counter

import pytest

from featurekiln.llm import jobs, language_id
from featurekiln.llm.language_id import LanguageProfiles
from tests.comparison import assert_same_rows, load_table
from tests.llm.samples import EDGE_CASE_TEXTS, documents, create_df
from tests.odd_tables import write_modified_table

LABELLED_SCHEMA = "text string, lang string"
SAMPLES = {
    "en": "The cat isn't on the long mat, is it?",
    "fr": "Où est l'école? Très loin.",
    "ja": "日本語のテキストです",
}


def build_ngram_profile(text: str, profile_size: int) -> list[str]:
    letters = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    words = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:profile_size]


def brute_force_language_id(
    text: str | None, samples: dict[str, str], profile_size: int, doc_profile_size: int
) -> tuple[str, float]:
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_profile = build_ngram_profile(text, doc_profile_size)
    distances = {}
    for language, sample in sorted(samples.items()):
        lang_profile = build_ngram_profile(sample, profile_size)
        distances[language] = sum(
            (
                abs(lang_profile.index(ngram) - rank)
                if ngram in lang_profile
                else profile_size
            )
            for rank, ngram in enumerate(doc_profile)
        )
    best_language = min(distances, key=distances.get)
    return best_language, 1 - distances[best_language] / (
        len(doc_profile) * profile_size
    )


def test_edge_case_languages_and_scores_match_brute_force(cramped):
    samples = SAMPLES | {"zz": SAMPLES["en"]}
    labelled_rows = [
        *[(text, language) for language, text in samples.items()] * 2,
        (None, "de"),
        ("no label", None),
    ]
    profiles = LanguageProfiles.fit(
        create_df(cramped, labelled_rows, LABELLED_SCHEMA), size=40
    )
    texts = [*EDGE_CASE_TEXTS, "123 !", "\u0301", "ЖЖЖ", *SAMPLES.values()] * 2
    docs_df = create_df(
        cramped, [(text, "mine") for text in texts], "text string, score string"
    )
    predictions_df = profiles.identify(docs_df, document_size=25).select(
        "text", "lang_pred", "score"
    )
    assert_same_rows(
        predictions_df,
        [(text, *brute_force_language_id(text, samples, 40, 25)) for text in texts],
    )


@pytest.mark.parametrize("piece_length", [1, 2, 3, 7])
def test_ngram_counts_are_independent_of_chunk_boundaries(monkeypatch, piece_length):
    texts = [
        *EDGE_CASE_TEXTS[1:-2],
        "123 456 789 !",
        "\u0301" * 9,
        "\u0301" * 9 + " a",
        *SAMPLES.values(),
    ]
    expected = [
        dict(zip(*ngram_counts))
        for ngram_counts in language_id._count_ngrams_per_text(texts)
    ]
    monkeypatch.setattr(language_id, "PIECE_LENGTH", piece_length)
    assert [
        dict(zip(*ngram_counts))
        for ngram_counts in language_id._count_ngrams_per_text(texts)
    ] == expected
    combined_counts = [
        Counter(dict(zip(*ngram_counts)))
        for ngram_counts in language_id._count_ngrams_combined(texts)
    ]
    assert sum(combined_counts, Counter()) == sum(map(Counter, expected), Counter())


def test_ngram_counting_uses_bounded_memory_on_30_mb_text():
    sentence = "a very long text it is "
    repeats = 1_300_000
    text = sentence * repeats
    tracemalloc.start()
    (ngrams, counts), (sentence_ngrams, sentence_counts) = (
        language_id._count_ngrams_per_text([text, sentence])
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert dict(zip(ngrams, counts)) == dict(
        zip(sentence_ngrams, sentence_counts * repeats)
    )
    assert peak_bytes < 3 * len(text)


def test_empty_tables(spark):
    empty_profiles = LanguageProfiles.fit(create_df(spark, [], LABELLED_SCHEMA))
    assert_same_rows(
        empty_profiles.identify(documents(spark, ["text"])), [(0, "text", "und", 0.0)]
    )
    assert empty_profiles.identify(documents(spark, [])).collect() == []


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    def mislabel_held_out(rows: list[dict]) -> list[dict]:
        return [
            row | {"lang": "xx", "source": None} if is_held_out(row["doc_id"]) else row
            for row in reversed(rows)
        ]

    predictions = jobs.predicted_languages(spark, medium_dir).toArrow()
    eval_pdf = predictions.to_pandas().merge(load_table(medium_dir, "documents"))
    assert (
        eval_pdf.held_out == eval_pdf.doc_id.map(is_held_out)
    ).all() and eval_pdf.score.between(0, 1).all()
    assert (eval_pdf.lang_pred == eval_pdf.lang)[eval_pdf.held_out].mean() > 0.98
    assert_same_rows(
        jobs.predicted_languages(
            spark,
            write_modified_table(medium_dir, tmp_path, "documents", mislabel_held_out),
        ),
        predictions,
    )
