"""Inject synthetic nulls, duplicates, hot keys and edge-case values into the smallest sample tables."""

from __future__ import annotations

import base64
import random
from datetime import date, datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULL_COLUMNS = {
    "store_days": "store sale_date dataset day_of_week",
    "stores": "store",
    "search_trends": "file_name week_range",
    "state_weather": "file_name obs_date",
    "grocery_units": "id sale_date dataset store_nbr item_nbr",
    "auctions": "sales_id sale_price sale_date machine_id model_id",
    "movie_ratings": "user_id movie_id rated_at",
    "movie_reviews": "review_id dataset folder",
    "face_crops": "line_no mid",
    "face_names": "mid",
    "xray_index": "image patient_id",
    "image_scores": "image_id aug_round task",
    "embeddings": "vec_id",
}
HUGE_ID = 2**62 + 1
EDGE_CASE_NAMES = [
    "",
    ".hidden",
    "_hidden",
    "a/b\\c",
    "50% + *?[x]{y}",
    "Ünï cödé 😀",
    "a=b:c.csv",
    "%41",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\N{NO-BREAK SPACE}",
    "One",
    "<b>Bo</b>ld&amp;co. &#39; <not a tag. Next!\N{EM SPACE}Why?  ... 1 < 2 > 0. \r\n",
    "“Don’t” it's a\\b _unk_ ½ £5 naïve \N{KELVIN SIGN}elvin 😀 \N{FULLWIDTH LATIN SMALL LETTER A} ЖУК",
    " ".join(f"w{i}" for i in range(900)),
]


def _overwrite_values(rows: list[dict], start: int, column: str, values: list) -> None:
    for row, value in zip(rows[start:], values):
        row[column] = value


def _add_store_days_edge_cases(rows: list[dict]) -> list[dict]:
    template = rows[0] | {"dataset": "train", "sales": 100}
    days = [
        date(2014, 12, 29),
        date(2014, 1, 1),
        date(2014, 8, 1),
        date(2014, 9, 17),
        date(2014, 9, 18),
    ]
    extra_rows = [
        template | {"store": store, "sale_date": day}
        for store in (*range(90, 97), HUGE_ID)
        for day in days
    ]
    _overwrite_values(extra_rows, 0, "sales", [-5, 0, None])
    _overwrite_values(extra_rows, 5, "promo", [None] * 5 + [7, -1])
    _overwrite_values(extra_rows, 10, "dataset", ["later", "test"])
    _overwrite_values(extra_rows, 15, "state_holiday", ["", "0 ", None])
    return rows + extra_rows + [rows[3]] * 800


def _add_stores_edge_cases(rows: list[dict]) -> list[dict]:
    extra_rows = [rows[0] | {"store": store} for store in range(90, 96)]
    _overwrite_values(
        extra_rows, 0, "competition_since_year", [2013, 2015, 12_000, -3, 1989, 1]
    )
    _overwrite_values(
        extra_rows, 0, "competition_since_month", [14, -20, 1, 2**31 - 1, 13, 1]
    )
    _overwrite_values(
        extra_rows, 0, "promo2_since_year", [2014, 2014, 2**31 - 1, 1500, 2009, 10_000]
    )
    _overwrite_values(extra_rows, 0, "promo2_since_week", [53, -4, 1, 0, 2**31 - 1, -3])
    _overwrite_values(extra_rows, 0, "competition_distance", [nan, inf, -0.0, 0.0])
    _overwrite_values(extra_rows, 0, "state", [None, "NI", "HB,NI", ""])
    return rows + extra_rows


def _add_search_trends_edge_cases(rows: list[dict]) -> list[dict]:
    weeks = [
        "2014-12-28",
        "2014-02-30 - 2014-03-08",
        "2014-1-5 - 2014-1-11",
        " 2014-07-29 - x",
        "2014-07-30 - x",
    ]
    files = ["Chain_ZZ", "Chain_ZZ_", "Other", "Chain_ZZ_NI_old", "Chain_ZZ_HB,NI"]
    extra_rows = [
        {"file_name": name, "week_range": week, "trend": 101 + len(name)}
        for name in files
        for week in weeks
    ]
    return rows + extra_rows


def _add_state_weather_edge_cases(rows: list[dict]) -> list[dict]:
    extra_rows = [rows[0] | {"file_name": name} for name in EDGE_CASE_NAMES]
    _overwrite_values(
        extra_rows,
        0,
        "weather_events",
        ["", " padded ", 'a "b", c', "two\nlines", "back\\slash\\", "weather_events"],
    )
    return rows + extra_rows + extra_rows[:2]


def _add_grocery_units_edge_cases(rows: list[dict]) -> list[dict]:
    rows = rows[::3]
    for row in rows[::3]:
        row.update(store_nbr=1, item_nbr=HUGE_ID)
    _overwrite_values(rows, 10, "unit_sales", [nan, inf, -inf, -0.0, 1e6])
    _overwrite_values(rows, 20, "onpromotion", ["true", "True ", ""])
    _overwrite_values(
        rows,
        30,
        "sale_date",
        [date(1969, 12, 31), date(2016, 2, 29), date(2016, 10, 16)],
    )
    return rows + [
        rows[0]
        | {"id": HUGE_ID, "dataset": "later", "unit_sales": None, "onpromotion": None}
    ]


def _add_auctions_edge_cases(rows: list[dict]) -> list[dict]:
    _overwrite_values(rows, 10, "sale_price", [0.0, -1.0, nan, inf])
    _overwrite_values(rows, 20, "machine_hours", [nan, inf, -0.0, 1e12])
    _overwrite_values(
        rows,
        30,
        "sale_date",
        [datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(2004, 11, 2, 0, 30)],
    )
    _overwrite_values(
        rows,
        40,
        "model_desc",
        [*EDGE_CASE_NAMES, "\N{FULLWIDTH LATIN SMALL LETTER A}", "#NA#"],
    )
    _overwrite_values(rows, 50, "coupler_system", ["nan", ""])
    _overwrite_values(rows, 60, "sale_price", [5000.0] * 40)
    _overwrite_values(rows, 60, "year_made", [1940] * 40)
    for row in rows:
        row["hydraulics_flow"] = None
        row["auctioneer"] = row["auctioneer"] or 1
    rows[-1].update(auctioneer=None, sale_date=datetime(2012, 1, 1), enclosure="Unseen")
    return rows


def _add_movie_ratings_edge_cases(rows: list[dict]) -> list[dict]:
    extra_rows = [
        rows[0] | {"user_id": HUGE_ID + i % 2, "movie_id": -HUGE_ID - i}
        for i in range(6)
    ]
    _overwrite_values(extra_rows, 0, "rating", [nan, inf, None])
    return rows + extra_rows + [rows[1]] * 700


def _add_movie_reviews_edge_cases(rows: list[dict]) -> list[dict]:
    dataset_folders = [
        ("train", "pos"),
        ("test", "neg"),
        ("train", "other"),
        ("later", "pos"),
    ]
    reviews = [
        (dataset, folder, body)
        for dataset, folder in dataset_folders
        for body in EDGE_CASE_TEXTS
    ]
    return rows + [
        {"review_id": HUGE_ID - i, "dataset": dataset, "folder": folder, "body": body}
        for i, (dataset, folder, body) in enumerate(reviews)
    ]


def _add_face_crops_edge_cases(rows: list[dict]) -> list[dict]:
    image = next(
        row["face_data"] for row in rows if (row["face_data"] or "").endswith("==")
    )
    truncated_image = base64.b64encode(base64.b64decode(image)[:-6]).decode()
    mids = (
        ["twin.1"] * 40
        + ["twin.2"] * 35
        + EDGE_CASE_NAMES
        + ["twin.1"] * 90
        + ["nameless"] * 32
        + ["last"]
    )
    extra_rows = [
        {
            "line_no": 10**10 + 7 * i,
            "mid": mid,
            "url": f"u{i}",
            "face_id": "FaceId-0",
            "face_data": image,
        }
        for i, mid in enumerate(mids)
    ]
    _overwrite_values(
        extra_rows,
        0,
        "face_data",
        [
            "",
            image + "\n",
            image.rstrip("="),
            "====",
            "QQ==QQ==",
            truncated_image,
            None,
        ],
    )
    _overwrite_values(extra_rows, 10, "url", [None, None, "", "shared"])
    _overwrite_values(extra_rows, 100, "url", [None, "shared", rows[5]["url"]])
    _overwrite_values(extra_rows, 100, "face_id", [None, "faceid-0", "FaceId-1"])
    return rows + extra_rows


def _add_face_names_edge_cases(rows: list[dict]) -> list[dict]:
    names_by_mid = {
        "twin.1": ["Jo O'Twin/Jr@en", "Jo O'Twin/Jr@en", "Zed@en", "Al@en-GB"],
        "twin.2": ["Jo_O'Twin/Jr@en", "Al@EN"],
        "nameless": ["Al@en ", "Al@en\n", None],
        "": ["@en"],
    }
    return rows + [
        {"mid": mid, "tagged_name": name}
        for mid, names in names_by_mid.items()
        for name in names
    ]


def _add_xray_index_edge_cases(rows: list[dict]) -> list[dict]:
    _overwrite_values(
        rows,
        0,
        "findings",
        [
            "|",
            "b|B| b|b||",
            "BronchoPNEUMOnia",
            "Ünï|😀|\N{FULLWIDTH LATIN SMALL LETTER A}",
        ],
    )
    _overwrite_values(
        rows,
        0,
        "width",
        ["+1.5", "-2", "1e3", "1.", ".5", "\t7", "7\n", "NaN", "٣", "9" * 30],
    )
    timestamps = [
        "2010-08-31",
        "2010-10-17 00:30:00",
        "2011-02-29",
        "2010-01-01 24:00:00",
        "2010-01-01T00:00:60",
    ]
    timestamps += [
        "02/03/2010 04:05",
        "2/3/2010",
        " 2010-01-01",
        "2010-01-01\n",
        "0000-01-01",
        "1582-10-10",
        "2010-1-1",
    ]
    _overwrite_values(rows, 0, "study_time", timestamps)
    for row in rows[::3]:
        row["patient_id"] = "07"
    return rows


def _add_image_scores_edge_cases(rows: list[dict]) -> list[dict]:
    vectors = [
        [-1.0] * 12,
        [-1.0] * 11 + [None],
        [0.5] + [-1.0] * 11,
        [-inf] * 12,
        [-90.0] * 11 + [0.0],
        [-1.0] * 17,
    ]
    extra_rows = [
        {
            "image_id": HUGE_ID + 100 * i + n_classes,
            "aug_round": aug_round,
            "task": task,
            "true_class": true_class,
        }
        | {
            "true_tags": [3, 3, 99, None, -1],
            "loss_weight": nan,
            "log_probs": [-2.0] * (n_classes - 12) + vector,
        }
        for task, n_classes in (("breed", 12), ("tags", 17))
        for i, vector in enumerate(vectors)
        for aug_round, true_class in ((0, 3 if i else 12), (2, 5))
    ]
    return rows + extra_rows + [rows[0]] * 200


def _add_embeddings_edge_cases(rows: list[dict]) -> list[dict]:
    rows = rows[:240]
    valid_vector = rows[100]["embedding"] or rows[101]["embedding"]
    _overwrite_values(
        rows,
        0,
        "embedding",
        [
            [0.0] * 64,
            valid_vector[:63],
            valid_vector[:63] + [nan],
            valid_vector[:63] + [None],
            [],
        ],
    )
    _overwrite_values(rows, 20, "embedding", [[value * 4096 for value in valid_vector]])
    _overwrite_values(rows, 120, "embedding", [valid_vector] * 80)
    _overwrite_values(rows, 30, "label", [-7, 500])
    return rows


EDGE_CASE_INJECTORS = {
    "store_days": _add_store_days_edge_cases,
    "stores": _add_stores_edge_cases,
    "search_trends": _add_search_trends_edge_cases,
    "state_weather": _add_state_weather_edge_cases,
    "grocery_units": _add_grocery_units_edge_cases,
    "auctions": _add_auctions_edge_cases,
    "movie_ratings": _add_movie_ratings_edge_cases,
    "movie_reviews": _add_movie_reviews_edge_cases,
    "face_crops": _add_face_crops_edge_cases,
    "face_names": _add_face_names_edge_cases,
    "xray_index": _add_xray_index_edge_cases,
    "image_scores": _add_image_scores_edge_cases,
    "embeddings": _add_embeddings_edge_cases,
}


def _inject_nulls(row: dict, non_null_columns: list[str]) -> dict:
    """Set about 3% of nullable values to null, seeded by the row's key so that duplicate rows stay identical."""
    rng = random.Random(repr([row[name] for name in non_null_columns]))
    return {
        name: value if name in non_null_columns or rng.random() > 0.03 else None
        for name, value in row.items()
    }


def write_edge_case_tables(sample_dir: str, output_dir: str) -> None:
    for name, inject_edge_cases in EDGE_CASE_INJECTORS.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = inject_edge_cases(
            [
                _inject_nulls(row, NON_NULL_COLUMNS[name].split())
                for row in sample.to_pylist()
            ]
        )
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), f"{output_dir}/{name}.parquet"
        )


def write_modified_table(source_dir: str, output_dir, name: str, transform) -> str:
    """Apply ``transform`` to a table's list of rows, write the result to ``output_dir`` and return that path."""
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(transform(table.to_pylist()), table.schema),
        output_dir / f"{name}.parquet",
    )
    return str(output_dir)
