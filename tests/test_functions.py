"""Test column expressions against known values and Python reference implementations."""

import math
import random
import re
import string
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit

from featurekiln.functions import arrays, dates, metrics, strings, text, values
from featurekiln.functions.metrics import SetOverlap
from featurekiln.plans import review_language
from tests.comparison import load_table
from tests.odd_tables import EDGE_CASE_NAMES, EDGE_CASE_TEXTS


def evaluate_expressions(spark, inputs, data_type, *expressions):
    """Evaluate the expressions for each input, which is exposed as column ``x``."""
    df = (
        spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        .coalesce(1)
        .select(*expressions)
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in df.collect()]


def test_date_parts_match_pandas_in_any_time_zone(cramped):
    timestamps = pd.Series(
        pd.date_range("1967-12-25 00:30", periods=3000, freq="173h7s")
    )
    parts = dates.date_parts("x", dates.ALL_DATE_PARTS)
    inputs = [timestamp.to_pydatetime() for timestamp in timestamps]
    actual = pd.DataFrame(
        evaluate_expressions(cramped, inputs, "timestamp_ntz", *parts.values()),
        columns=dates.ALL_DATE_PARTS,
    )
    special_cases = {
        "week": timestamps.dt.isocalendar().week,
        "elapsed": timestamps.astype("int64") // 10**9,
    }
    for part in dates.ALL_DATE_PARTS:
        assert (
            actual[part].tolist()
            == (
                special_cases[part]
                if part in special_cases
                else getattr(timestamps.dt, part)
            ).tolist()
        ), part


def test_date_part_names_strip_date_suffix(spark):
    assert list(dates.date_parts("sale_date", ["year", "is_year_end"])) == [
        "sale_year",
        "sale_is_year_end",
    ]
    assert list(dates.date_parts("Date", ["year"])) == ["year"]
    assert list(dates.date_parts("dated", ["year", "is_year_end"], flag_prefix="")) == [
        "datedyear",
        "is_year_end",
    ]
    with pytest.raises(ValueError, match="fortnight"):
        dates.date_parts("x", ["fortnight"])


def test_out_of_range_date_components_roll_over(spark):
    (actual,) = evaluate_expressions(
        spark,
        [2010],
        "int",
        dates.combine_date("x", 14, 31),
        dates.combine_date("x", 0, 0),
        dates.combine_date(10_000),
        dates.combine_timestamp(
            "x", weeks=1, hours=25, milliseconds=1, nanoseconds=2500
        ),
    )
    assert actual == (
        date(2011, 3, 3),
        date(2009, 11, 30),
        None,
        datetime(2010, 1, 9, 1, 0, 0, 1002),
    )


def test_iso_week_mondays(spark):
    years = list(range(1595, 2410, 3))
    mondays = evaluate_expressions(spark, years, "int", dates.iso_week_monday("x", 53))
    assert mondays == [
        date.fromisocalendar(year, 1, 1) + timedelta(weeks=52) for year in years
    ]


def test_null_and_non_finite_numbers(spark):
    inputs = [None, math.nan, math.inf, -2.0, 0.0, 30.0]
    assert evaluate_expressions(
        spark, inputs, "double", values.finite_or_null("x")
    ) == [None, None, None, -2.0, 0.0, 30.0]
    assert evaluate_expressions(spark, inputs, "double", values.differs("x", 0.0)) == [
        True,
        True,
        True,
        True,
        False,
        True,
    ]
    assert evaluate_expressions(
        spark, [None, -2, 5, 30], "int", values.clip("x", 0, 24)
    ) == [None, 0, 5, 24]


def test_split_part_and_zero_pad(spark):
    parts = evaluate_expressions(
        spark,
        ["a.b.c", "a", None],
        "string",
        *[strings.split_part("x", ".", index) for index in (0, 2, -1)],
    )
    assert parts == [("a", "c", "c"), ("a", None, "a"), (None, None, None)]
    assert evaluate_expressions(spark, [7, 12345], "int", strings.zero_pad("x", 4)) == [
        "0007",
        "12345",
    ]


def test_escaped_names_are_path_safe_and_round_trip(spark):
    names = [*EDGE_CASE_NAMES, "..", "%", "plain-name.1"]
    actual = evaluate_expressions(
        spark,
        names,
        "string",
        strings.escape_name("x"),
        strings.unescape_name(strings.escape_name("x")),
    )
    assert all(
        re.fullmatch(r"[A-Za-z0-9%][\w%.-]*", escaped, re.ASCII)
        for escaped, _ in actual
    )
    assert [restored for _, restored in actual] == names
    assert evaluate_expressions(
        spark, ["100% a+b"], "string", strings.unescape_name("x")
    ) == ["100% a+b"]


def reference_tokenize(body: str, punctuation: str) -> list[str]:
    return "".join(
        f" {character} " if character in punctuation else character
        for character in body
    ).split()


def test_punctuation_includes_all_ascii_punctuation_except_backslash():
    assert [character for character in text.PUNCTUATION if character.isascii()] == list(
        string.punctuation.replace("\\", "")
    )


def test_tokenize_lowercases_with_full_unicode_rules(spark):
    bodies = [*EDGE_CASE_TEXTS, "ΟΔΟΣ İstanbul STRAẞE", string.printable]
    expected = [
        reference_tokenize((body or "").lower(), text.PUNCTUATION) for body in bodies
    ]
    assert evaluate_expressions(spark, bodies, "string", text.tokenize("x")) == expected


def reference_tokenize_with_markers(body: str | None) -> list[str]:
    body = re.sub(r"(?i)<\s*br\s*/?>", "\n", body or "")
    body = re.sub(
        r"(\S)\1{3,}", lambda match: f" tk_rep {len(match[0])} {match[1]} ", body
    )
    body = re.sub(
        r"(\b\w+\W+)(\1{3,})",
        lambda match: f" tk_wrep {1 + len(match[2].split())} {match[1]} ",
        body,
    )
    body = "".join(
        " t_up " * (len(segment) > 2 and segment.isupper()) + segment.lower()
        for segment in re.split(r"\b", body)
    )
    return reference_tokenize(body, text.PUNCTUATION.replace("_", ""))


def test_special_tokens_mark_repetition_and_uppercase(spark):
    (tokens,) = evaluate_expressions(
        spark,
        ["Sooooo BAD<BR />no no no no OK"],
        "string",
        text.tokenize_with_special_tokens("x"),
    )
    assert tokens == "s tk_rep 5 o t_up bad tk_wrep 4 no ok".split()


def test_special_tokens_match_reference_on_random_text(spark):
    # Synthetic fragments that exercise the edge cases of every tokenization rule.
    fragments = [*"aBÉΣß_7½Ⓐ!- \n\xa0😀", "<br>", "no no ", "aaa", "A-A-"]
    rng = random.Random(1)
    bodies = [
        "".join(rng.choices(fragments, k=12)) * rng.choice([1, 1, 4])
        for _ in range(3000)
    ]
    assert evaluate_expressions(
        spark, bodies, "string", text.tokenize_with_special_tokens("x")
    ) == [reference_tokenize_with_markers(body) for body in bodies]


def test_special_tokens_match_reference_on_all_reviews(spark, odd_dir):
    reviews = load_table(odd_dir, "movie_reviews")
    expected = {
        review_id: reference_tokenize_with_markers(body)
        for review_id, body in zip(reviews.review_id, reviews.body)
    }
    assert (
        dict(review_language.tokenize_reviews_with_markers(spark, odd_dir).collect())
        == expected
    )


def test_vector_arithmetic(spark):
    scaled = arrays.normalize("x", [1.0, 2.0], 2.0)
    (actual,) = evaluate_expressions(
        spark,
        [[3.0, -4.0]],
        "array<float>",
        arrays.dot("x", [10, 10]),
        arrays.norm("x"),
        arrays.norm("x", 1),
        arrays.l2_normalize("x"),
        scaled,
        arrays.denormalize(scaled, [1.0, 2.0], 2.0),
    )
    assert actual == (-10.0, 5.0, 7.0, [0.6, -0.8], [1.0, -3.0], [3.0, -4.0])
    assert evaluate_expressions(
        spark, [[0.0, 0.0]], "array<float>", arrays.l2_normalize("x")
    ) == [None]


def test_is_finite_vector_requires_expected_length_and_finite_elements(spark):
    vectors = [
        [1.0, -2.0],
        [1.0],
        None,
        *[[1.0, invalid] for invalid in (None, math.nan, math.inf, -math.inf)],
    ]
    assert (
        evaluate_expressions(
            spark, vectors, "array<float>", arrays.is_finite_vector("x", 2)
        )
        == [True] + [False] * 6
    )


def test_softmax_is_numerically_stable_for_large_logits(spark):
    actual = evaluate_expressions(
        spark,
        [[1e4, 1e4 - 1, -1e4]],
        "array<double>",
        arrays.softmax("x"),
        arrays.log_softmax("x"),
    )
    [(probs, log_probs)] = actual
    assert probs == pytest.approx([1 / (1 + math.exp(-1)), 1 / (1 + math.e), 0.0])
    assert np.isfinite(log_probs).all()


def test_array_ranking_and_padding(spark):
    actual = evaluate_expressions(
        spark,
        [[5, 9, 9, 1], []],
        "array<int>",
        arrays.argmax("x"),
        arrays.top_k_indices("x", 3),
        arrays.pad_or_truncate("x", 3),
        arrays.pad_or_truncate("x", 5, filler=1, in_front=False),
        arrays.add_boundary_tokens("x", 0, 2, backwards=True),
        arrays.n_hot("x", 6),
    )
    assert actual == [
        (
            1,
            [1, 2, 0],
            [9, 9, 1],
            [5, 9, 9, 1, 1],
            [0, 1, 9, 9, 5, 2],
            [0, 1, 0, 0, 0, 1],
        ),
        (None, [], [0, 0, 0], [1] * 5, [0, 2], [0] * 6),
    ]


def test_losses_match_known_values(spark):
    df = spark.createDataFrame(
        [(0.9, 1), (0.1, 0), (0.2, 0), (0.8, 1)], "p double, y int"
    )
    assert df.agg(avg(metrics.binary_surprise("p", "y"))).first()[0] == pytest.approx(
        0.164252, abs=1e-6
    )
    targets = lit([0, 1, 0])
    weights = lit([1.0, 3.0, 1.0])
    losses = metrics.cross_entropy("x", targets), metrics.cross_entropy(
        "x", targets, weights
    )
    (actual,) = evaluate_expressions(
        spark, [[0.0, 0.75, 0.25]], "array<double>", *losses
    )
    assert actual == pytest.approx((-math.log(0.75), -3 * math.log(0.75)))


def test_undefined_metrics_are_null(spark):
    constant_target_df = spark.range(0, 999, 1, 7).select(
        lit(0.1).alias("y"), col("id").alias("p")
    )
    empty_overlap = SetOverlap(lit(0), lit(0), lit(0)).summed()
    set_scores = [
        empty_overlap.f_beta(),
        empty_overlap.jaccard(),
        empty_overlap.f_beta_or_zero(),
        empty_overlap.dice(1),
    ]
    scores = constant_target_df.agg(metrics.r2("p", "y"), *set_scores)
    assert tuple(scores.first()) == (None, None, None, 0.0, 1.0)
