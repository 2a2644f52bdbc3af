"""Tests for URL rule matching, Markov model scoring and held-out accuracy. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest

from featurekiln.llm import jobs
from featurekiln.llm.url_filter import (
    CALIBRATION_FOLDS,
    END,
    START,
    UrlModels,
    classify_urls,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.samples import create_df
from tests.odd_tables import write_modified_table

RULES_SCHEMA = "verdict string, host string, path string"
CASES = [
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "HTTPS://A.B.Example.COM/en/?x=/#y",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/2#top",
        "m.www.example.com",
        "/en/2",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", "block"),
    (
        "http://É🙂.net/es/" + "long/" * 20_000,
        "É🙂.net",
        "/es/" + "long/" * 20_000,
        "net/es/",
        "block",
    ),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("http://planet/es/", "planet", "/es/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def log_likelihood(url: str, training_urls: list[str], order: int) -> float:
    def get_ngrams(text: str) -> list[str]:
        return [
            (START * order + text + END)[start : start + order + 1]
            for start in range(len(text) + 1)
        ]

    transition_counts = defaultdict(Counter)
    log_prob_sum = 0.0
    for ngram in [ngram for text in training_urls for ngram in get_ngrams(text)]:
        for start in range(order + 1):
            transition_counts[ngram[start:-1]][ngram[-1]] += 1
    for ngram in get_ngrams(url):
        prob = 1 / 256
        for counts in filter(
            None,
            [
                transition_counts[ngram[start:-1]]
                for start in reversed(range(order + 1))
            ],
        ):
            prob = (counts[ngram[-1]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        log_prob_sum += math.log(prob)
    return log_prob_sum / (len(url) + 1)


@pytest.mark.parametrize("order", [0, 3])
def test_scores_match_reference_with_and_without_broadcast(cramped, order):
    allowed_urls = ["news.org/a", "new.org/abc", "wiki.org/🙂"]
    blocked_urls = ["win.bet/aaa", "bet.win/7"]
    unseen_urls = ["", "🙂win.org", "zzz"]
    labelled_df = create_df(
        cramped,
        [(url, url in blocked_urls) for url in allowed_urls + blocked_urls],
        "url string, rejected boolean",
    )
    urls_df = create_df(
        cramped,
        [(url,) for url in allowed_urls + blocked_urls + unseen_urls],
        "url string",
    )
    scores = collect_rows(
        UrlModels.fit(labelled_df, order, min_context_count=1).score(
            urls_df, broadcast_windows=10
        )
    )
    assert len(scores) == 8
    for url, score in scores:
        assert (
            abs(
                score
                - log_likelihood(url, blocked_urls, order)
                + log_likelihood(url, allowed_urls, order)
            )
            < 1e-8
        )


def test_models_classify_hosts_without_matching_rule(spark):
    rng = random.Random(0)
    words = {
        "block": "casino bonus pills jackpot poker".split(),
        "allow": "science library garden history recipe".split(),
    }
    rows = [
        (
            f"http://{'-'.join(rng.sample(words[label], 2))}{i}.com/{rng.choice(words[label])}",
            label,
            1,
        )
        for i, label in enumerate(["allow", "allow", "block"] * 120)
    ]
    rules_df = create_df(
        spark,
        [(label, url.split("/")[2], None) for url, label, _ in rows[:240]]
        + [(None, None, None)],
        RULES_SCHEMA,
    )
    classified_pdf = classify_urls(
        create_df(spark, rows, "url string, truth string, score int"), rules_df
    ).toPandas()
    unmatched_pdf = classified_pdf[classified_pdf.rule.isna()]
    assert (
        len(unmatched_pdf) == 120
        and (unmatched_pdf.verdict == unmatched_pdf.truth).mean() > 0.97
    )


def test_probabilities_and_verdicts_match_bayes_rule_on_held_out_scores(spark):
    rng = random.Random(1)
    alphabets = {"allow": "abcdefg", "block": "cdefghi"}
    hosts = [
        (label, "".join(rng.choices(alphabets[label], k=12)))
        for label in ["allow", "allow", "block"] * 120
    ]
    rules_df = create_df(spark, [(*host, "/") for host in hosts[:240]], RULES_SCHEMA)
    classified_df = classify_urls(
        create_df(spark, [(f"http://{host}/",) for _, host in hosts], "url string"),
        rules_df,
        order=1,
    )
    rows = classified_df.selectExpr(
        "*", f"pmod(xxhash64(url), {CALIBRATION_FOLDS}) = 0 AS is_held_out"
    ).collect()

    held_out = [row for row in rows if row.rule and row.is_held_out]
    scores_by_label = {
        label: [row.score for row in held_out if row.verdict == label]
        for label in alphabets
    }
    variance = fmean(
        (row.score - fmean(scores_by_label[row.verdict])) ** 2 for row in held_out
    )
    min_block_score = fmean(scores_by_label["block"]) - 2 * pstdev(
        scores_by_label["block"]
    )
    unmatched_rows = [row for row in rows if not row.rule]
    for row in unmatched_rows:
        allow_weight, block_weight = (
            len(scores) * math.exp(-((row.score - fmean(scores)) ** 2) / 2 / variance)
            for scores in scores_by_label.values()
        )
        assert row.block_probability == pytest.approx(
            block_weight / (allow_weight + block_weight)
        )
        assert (row.verdict == "block") == (
            block_weight >= 9 * allow_weight and row.score >= min_block_score
        )
    assert {row.verdict for row in unmatched_rows} == {"allow", "block"}


def test_block_rule_wins_ties_and_default_is_allow_without_training_data(spark):
    rules_df = create_df(
        spark, [("allow", "a.com", "/"), ("block", "A.com", "/")], RULES_SCHEMA
    )
    classified_df = classify_urls(
        create_df(spark, [("http://a.com/",), ("http://b.com/",)], "url string"),
        rules_df,
    )
    assert_same_rows(
        classified_df.select("host", "verdict", "block_probability"),
        [("a.com", "block", None), ("b.com", "allow", None)],
    )
    assert (
        classify_urls(
            create_df(spark, [], "url string"), create_df(spark, [], RULES_SCHEMA)
        ).collect()
        == []
    )


def test_job_applies_rules_without_python_udfs(spark, small_dir, tmp_path):
    extra_rows = [
        {"page_id": -1 - i, "url": url} for i, (url, *_) in enumerate(CASES * 2)
    ]
    result_df = jobs.url_verdicts(
        spark,
        write_modified_table(
            small_dir, tmp_path, "pages", lambda rows: rows + extra_rows
        ),
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    rows_by_id = {row.page_id: row for row in result_df.collect()}
    assert len(rows_by_id) == 50 + len(extra_rows) and {
        row.verdict for row in rows_by_id.values()
    } == {"allow", "block"}
    for i, (_, *expected) in enumerate(CASES * 2):
        row = rows_by_id[-1 - i]
        assert [row.host, row.path, row.rule, row.rule and row.verdict] == expected
