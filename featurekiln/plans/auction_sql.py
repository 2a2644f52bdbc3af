"""DuckDB SQL equivalents of the auction jobs that have exact results."""

from __future__ import annotations

from featurekiln.plans.auction_tables import ID_COLUMNS, NUMERIC_COLUMNS, TEXT_COLUMNS
from featurekiln.plans.auction_trees import FEATURES
from featurekiln.plans.common_sql import (
    date_parts_sql,
    code,
    category_code_sql,
    finite_or_null_sql,
    listed,
    impute_median_sql,
    standardize_sql,
)

_HAS_VALID_PRICE = "isfinite(sale_price) AND sale_price > 0"
_IMPUTED_NUMERIC_COLUMNS = listed(impute_median_sql("{0}") + " AS {0}", NUMERIC_COLUMNS)

PREPROCESSED_SALES = f"""
SELECT sales_id, CASE WHEN {_HAS_VALID_PRICE} THEN ln(sale_price) END AS log_price, machine_id, model_id, {_IMPUTED_NUMERIC_COLUMNS},
       {listed(finite_or_null_sql("auctions.{0}") + " IS NULL AS {0}_na", NUMERIC_COLUMNS)},
       coalesce(list_position(['High', 'Medium', 'Low'], usage_band), 0) AS usage_band,
       {listed(code("{0}") + " AS {0}", TEXT_COLUMNS[1:])}, {date_parts_sql("sale_date")}
FROM auctions
"""


def _holdout_numeric_sql(column: str) -> str:
    has_missing = (
        f"(SELECT bool_or({finite_or_null_sql(column)} IS NULL) FROM training)"
    )
    training_median, holdout_median = (
        f"(SELECT median({finite_or_null_sql(column)}) FROM {table})"
        for table in ("training", "latest")
    )
    imputed = f"""coalesce({finite_or_null_sql(column)}, if({has_missing}, {training_median}, {holdout_median}), 0) AS x,
                 ({finite_or_null_sql(column)} IS NULL)::int AS flag"""
    return f"""(
    WITH known AS (SELECT {imputed} FROM training), held AS (SELECT sales_id, {imputed} FROM latest)
    SELECT sales_id, '{column}' AS feature, {standardize_sql("x", "known")} AS value FROM held
    UNION ALL SELECT sales_id, '{column}_na', {standardize_sql("flag", "known")} FROM held WHERE {has_missing})"""


HOLDOUT_ENCODING = """
WITH marked AS (
    SELECT *, row_number() OVER (ORDER BY sale_date DESC, sales_id DESC) <= least(12000, count(*) OVER () // 4) AS late
    FROM auctions),
training AS MATERIALIZED (FROM marked WHERE NOT late), latest AS MATERIALIZED (FROM marked WHERE late)
""" + " UNION ALL ".join(
    [
        *map(_holdout_numeric_sql, NUMERIC_COLUMNS),
        *[
            f"SELECT sales_id, '{column}', {category_code_sql(column, 'training')} FROM latest"
            for column in TEXT_COLUMNS
        ],
    ]
)

_UNPIVOTED_TEXT_COLUMNS = " UNION ALL ".join(
    f"SELECT sales_id, {position} AS place, '{column}' AS name, {column} AS value FROM auctions"
    for position, column in enumerate(TEXT_COLUMNS)
)

ONE_HOT_TABLE = f"""
WITH cells AS ({_UNPIVOTED_TEXT_COLUMNS}),
known AS (
    SELECT place, list_sort(list_distinct(list(value))) AS levels, len(levels) <= 7 AS narrow FROM cells GROUP BY 1)
SELECT sales_id,
       coalesce(flatten(list([(level IS NOT DISTINCT FROM value)::int FOR level IN levels || [NULL]] ORDER BY place)
                        FILTER (narrow)), []) AS indicators,
       coalesce(list(name || '_' || coalesce(value, 'nan') ORDER BY place) FILTER (narrow), []) AS hot_names,
       coalesce(list(coalesce(list_position(levels, value), 0) ORDER BY place) FILTER (NOT narrow), []) AS codes
FROM cells JOIN known USING (place) GROUP BY sales_id
"""

_OUT_OF_RANGE_IMPUTATION = f"coalesce({finite_or_null_sql('{0}')}, coalesce(max({finite_or_null_sql('{0}')}) OVER (), 0) + 100) AS {{0}}"

NETWORK_INPUTS = f"""
WITH filled AS (
    SELECT sales_id, {listed(_OUT_OF_RANGE_IMPUTATION, NUMERIC_COLUMNS)}, {listed("coalesce({0}, '#NA#') AS {0}", TEXT_COLUMNS)}
    FROM auctions)
SELECT sales_id, [{listed(standardize_sql("{0}", "filled"), NUMERIC_COLUMNS)}] AS conts,
       [{listed(code("{0}") + " - 1", TEXT_COLUMNS)}] AS cats
FROM filled
"""

_AVERAGE_RANK = "rank() OVER (ORDER BY {0} NULLS FIRST) + (count(*) OVER (PARTITION BY {0}) - 1) / 2 AS {0}"
_RANKED_FEATURES = [
    *ID_COLUMNS,
    *NUMERIC_COLUMNS,
    *TEXT_COLUMNS,
    "sale_date",
    "sale_year",
    "age",
]

RANK_CORRELATION = f"""
WITH features AS (
    SELECT *, year(sale_date) AS sale_year, sale_year - greatest(year_made, 1950) AS age
    FROM (SELECT * REPLACE ({_IMPUTED_NUMERIC_COLUMNS}) FROM auctions)),
ranks AS (
    UNPIVOT (SELECT sales_id AS sale, {listed(_AVERAGE_RANK, _RANKED_FEATURES)} FROM features)
    ON COLUMNS(* EXCLUDE sale) INTO NAME feature VALUE place),
measured AS (
    SELECT a.feature, b.feature AS other_feature, round(corr(a.place, b.place), 4) AS rho
    FROM ranks a JOIN ranks b USING (sale)
    GROUP BY 1, 2 HAVING min(a.place) < max(a.place) AND min(b.place) < max(b.place)),
names AS (SELECT {_RANKED_FEATURES} AS listed, unnest(listed) AS feature)
SELECT feature, other_feature, rho, coalesce(rho > 0.5, false) AS redundant
FROM (SELECT feature, unnest(listed) AS other_feature FROM names) LEFT JOIN measured USING (feature, other_feature)
WHERE feature <> other_feature
"""

_TREE_INPUT = f"""
level0 AS MATERIALIZED (
    SELECT 'T' AS path, ln(sale_price) AS y,
           [machine_id, {listed(impute_median_sql("{0}"), FEATURES[1:3])}, {listed(code("{0}"), FEATURES[3:6])},
            year(sale_date)]::double[] AS x
    FROM auctions WHERE {_HAS_VALID_PRICE})"""

_WEIGHTED_STDDEV = "count(*) OVER {0} * if(min(y) OVER {0} < max(y) OVER {0}, stddev_pop(y) OVER {0}, 0)"
_SUM_SQUARED_ERRORS = (
    "count(*) OVER {0} * if(min(y) OVER {0} < max(y) OVER {0}, var_pop(y) OVER {0}, 0)"
)


def _best_splits_sql(
    level: int, partition_key: str, criterion: str, min_leaf_size: int
) -> str:
    return f"""
splits{level} AS MATERIALIZED (
    SELECT DISTINCT ON ({partition_key}) * FROM (
        SELECT * FROM (
            SELECT path, place, x[place] AS threshold, {criterion.format("below")} + {criterion.format("above")} AS score,
                   count(*) OVER below AS n_left, count(*) OVER above AS n_right
            FROM (SELECT *, unnest(range(1, 8)) AS place FROM level{level})
            WINDOW sorted AS (PARTITION BY path, place ORDER BY x[place]),
                   below AS (sorted RANGE UNBOUNDED PRECEDING),
                   above AS (sorted RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP))
        WHERE least(n_left, n_right) >= {min_leaf_size}
        QUALIFY score <= min(score) OVER (PARTITION BY {partition_key}) * (1 + 1e-9))
    ORDER BY {partition_key}, place, threshold)"""


def _tree_sql(max_depth: int, criterion: str, min_leaf_size: int) -> str:
    ctes, node_queries = [_TREE_INPUT], []
    for level in range(max_depth + 1):
        node_stats = f"""
SELECT path, count(*) AS n_rows, avg(y) AS mean_target, var_pop(y) AS mse FROM level{level} GROUP BY path"""
        if level == max_depth:
            node_queries.append(node_stats)
            break
        ctes += [
            _best_splits_sql(level, "path", criterion, min_leaf_size),
            f"""
level{level + 1} AS MATERIALIZED (
    SELECT path || if(x[place] <= threshold, 'L', 'R') AS path, y, x
    FROM level{level} JOIN splits{level} USING (path))""",
        ]
        node_queries.append(
            f"SELECT *, {FEATURES}[place] AS feature FROM ({node_stats}) LEFT JOIN splits{level} USING (path)"
        )
    return f"WITH {','.join(ctes)} " + " UNION ALL BY NAME ".join(node_queries)


BEST_SPLITS = f"""
WITH {_TREE_INPUT}, {_best_splits_sql(0, "place", _WEIGHTED_STDDEV, 6)}
SELECT {FEATURES}[place] AS feature, threshold, score, n_left, n_right
FROM range(1, 8) places(place) LEFT JOIN splits0 USING (place)
"""

EXACT_TREE = f"SELECT path, feature, threshold, score, n_rows, mean_target FROM ({_tree_sql(6, _WEIGHTED_STDDEV, 6)})"

TREE_RULES = f"SELECT path, feature, threshold, n_rows, mean_target, mse FROM ({_tree_sql(3, _SUM_SQUARED_ERRORS, 1)})"

PRICE_BY_YEAR_MADE = f"""
SELECT year_made, count(*) AS n_sales, avg(sale_price) AS mean_price,
       stddev_samp(sale_price) / sqrt(count(*)) AS standard_error, min(sale_price) AS min_price,
       max(sale_price) AS max_price, avg(year(sale_date) - greatest(year_made, 1950)) AS mean_age
FROM auctions WHERE year_made > 1930 AND {_HAS_VALID_PRICE} GROUP BY year_made
"""
