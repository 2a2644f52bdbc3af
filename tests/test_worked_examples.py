"""Tests that compare job output on small synthetic datasets with hand-computed results."""

from datetime import date, datetime
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featurekiln.plans import (
    retail,
    scores,
)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def log_probs(n_classes: int, *leading_probs: float) -> list[float]:
    return np.log(
        [*leading_probs, *[1e-20] * (n_classes - len(leading_probs))]
    ).tolist()


def january(day: int) -> date:
    """Return the given day in January 2014. ISO week 2 starts on Monday the 6th."""
    return date(2014, 1, day)


# Person a has 44 rows, between those of b and c. The first of them shares its photo with a second face.
FACE_CROP_ROWS = [
    ("b", "b1", "FaceId-0"),
    ("a", "group", "FaceId-0"),
    *[("a", None, "FaceId-0")] * 43,
    ("c", "group", None),
]
ROWS_BY_TABLE = {
    "store_days": make_records(
        "store sale_date dataset sales promo state_holiday",
        *[(1, january(6), "train", 10, 1, "0")] * 2,
        (1, january(8), "train", 0, 0, None),
        (1, january(13), "train", 30, 0, "0"),
        (1, january(14), "test", None, 1, "0"),
        (2, january(6), "train", 5, None, "0"),
    ),
    "stores": make_records(
        "store state state_name competition_since_year competition_since_month promo2_since_year promo2_since_week",
        (1, "HB,NI", "North", 2013, 11, 2014, 1),
    ),
    "search_trends": make_records(
        "file_name week_range trend",
        ("Chain_ZZ_NI", "2014-01-12 - 2014-01-18", 70),
        ("Chain_ZZ", "2014-01-12 - 2014-01-18", 50),
        ("Chain_ZZ", "soon", 99),
    ),
    "state_weather": make_records(
        "file_name obs_date mean_temp", *[("North", january(6), -3)] * 2
    ),
    "face_crops": make_records(
        "line_no mid url face_id",
        *[(10 * i, *row) for i, row in enumerate(FACE_CROP_ROWS)],
    ),
    "face_names": make_records(
        "mid tagged_name", ("a", "Zed@en"), ("a", "Al O'Day@en"), ("a", "Aa@en-GB")
    ),
    "image_scores": make_records(
        "image_id aug_round task true_class true_tags loss_weight log_probs",
        *[(1, 0, "breed", 0, None, 2.0, log_probs(12, 0.4, 0.6))] * 2,
        (1, 1, "breed", 0, None, 2.0, log_probs(12, 0.8, 0.2)),
        (2, 0, "breed", 0, None, None, log_probs(12, 0.25, 0.75)),
        (3, 0, "breed", 1, None, 1.0, log_probs(12, 0.1, 0.9)),
        (4, 0, "breed", 1, None, 1.0, log_probs(11, 0.1, 0.9)),
        (5, 0, "tags", None, [0, 1], None, log_probs(17, 0.9, 0.205)),
        (6, 0, "tags", None, None, None, log_probs(17, 0.6, 0.1)),
    ),
    "movie_ratings": make_records(
        "user_id movie_id rating rated_at",
        (9, 7, 4.0, datetime(2010, 1, 1)),
        (3, 8, None, datetime(2010, 1, 2)),
        *[(3, 7, 2.0, datetime(2010, 1, 3))] * 2,
    ),
    "grocery_units": make_records(
        "id sale_date dataset store_nbr item_nbr unit_sales onpromotion",
        (3, january(1), "train", 1, 1, 3.0, "True"),
        (1, january(2), "train", 1, 1, -2.0, None),
        (2, january(31), "train", 1, 1, 4.0, "False"),
    ),
    "xray_index": make_records(
        "image findings patient_id view_position width height",
        ("b", "Mass|Pneumonia|Mass", "7", "PA", " 10 ", "2.5"),
        ("a", None, "7", "PA", "n/a", "3"),
        ("c", "Mass", "07", "pa", None, None),
    ),
    "movie_reviews": make_records(
        "review_id dataset folder body",
        (1, "train", "pos", "Go go, it's"),
        (2, "train", "neg", "go no"),
        (3, "test", "pos", "go new"),
    ),
    "auctions": make_records(
        "sales_id sale_price sale_date year_made machine_hours usage_band enclosure",
        (1, 1.0, datetime(2010, 3, 31), 2000, 10.0, "Low", "open"),
        (2, 3.0, datetime(2011, 1, 1), 2000, None, "High", "Closed"),
        (3, 0.0, datetime(2011, 1, 2), 1000, 30.0, None, None),
    ),
}
BREED_LOSSES = [-log(0.6), -log(0.25), -log(0.9)]
MEAN_LOSSES = [sum(BREED_LOSSES[:2]) / 2, BREED_LOSSES[2]]


def test_join_produces_no_duplicate_columns(spark, small_dir):
    columns = retail.join_raw_tables(spark, small_dir).columns
    assert len(set(columns)) == len(columns) and not [
        name for name in columns if name.endswith("_y")
    ]
