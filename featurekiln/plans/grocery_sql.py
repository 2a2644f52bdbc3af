"""DuckDB SQL equivalents of the grocery jobs that have exact results."""

from __future__ import annotations

from featurekiln.plans.common_sql import date_parts_sql, finite_or_null_sql

PREPROCESSED_SALES = f"""
SELECT id, dataset, store_nbr, item_nbr, onpromotion IS NOT DISTINCT FROM 'True' AS onpromotion,
       CASE WHEN isfinite(unit_sales) THEN ln(1 + greatest(unit_sales::double, 0)) END AS log_units,
       {date_parts_sql("sale_date")}
FROM grocery_units
"""


def _numeric_profile_sql(column: str) -> str:
    return f"""
    SELECT dataset, '{column}' AS column_name, count(x) AS n_values, count(DISTINCT x) AS n_distinct,
           NULL::varchar AS top, NULL::bigint AS top_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM (SELECT dataset, {finite_or_null_sql(column)} AS x FROM grocery_units) GROUP BY dataset"""


def _text_profile_sql(column: str) -> str:
    return f"""
    SELECT dataset, '{column}' AS column_name, coalesce(sum(n), 0)::bigint AS n_values, count(x) AS n_distinct,
           first(x ORDER BY n DESC NULLS LAST, x) AS top, max(n) AS top_count
    FROM (SELECT dataset, {column}::varchar AS x, nullif(count({column}), 0) AS n FROM grocery_units GROUP BY ALL)
    GROUP BY dataset"""


EXACT_PROFILE = " UNION ALL BY NAME ".join(
    [
        *map(_numeric_profile_sql, ["store_nbr", "item_nbr", "unit_sales"]),
        *map(_text_profile_sql, ["sale_date", "onpromotion"]),
    ]
)

RUNNING_AVERAGES = """
SELECT id, store_nbr, item_nbr, row_number() OVER series AS step,
       avg(unit_sales::double) OVER (series ROWS 6 PRECEDING) AS running_mean,
       list_reduce(list(unit_sales::double) OVER (series ROWS UNBOUNDED PRECEDING),
                   lambda average, value: 0.98 * average + 0.02 * value, 0::double)
           / (1 - pow(0.98, step)) AS smoothed
FROM grocery_units WHERE isfinite(unit_sales)
WINDOW series AS (PARTITION BY store_nbr, item_nbr ORDER BY sale_date, id)
"""

FORECAST_ERRORS = """
WITH scored AS (
    SELECT store_nbr, greatest(unit_sales::double, 0) AS y,
           lag(y) OVER (PARTITION BY store_nbr, item_nbr ORDER BY sale_date, id) AS p,
           if(isfinite(item_weight) AND item_weight > 0, item_weight, 1) AS w
    FROM grocery_units WHERE isfinite(unit_sales) QUALIFY p IS NOT NULL)
SELECT store_nbr, count(*) AS n_rows, avg((p - y) ** 2) AS mse, sqrt(mse) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2, sum(abs(p - y)) AS l1,
       sqrt(sum((p - y) ** 2)) AS l2, cbrt(sum(abs(p - y) ** 3)) AS l3,
       sqrt(avg((ln(1 + p) - ln(1 + y)) ** 2)) AS rmsle,
       sqrt(sum(w * (ln(1 + p) - ln(1 + y)) ** 2) / sum(w)) AS weighted_rmsle,
       sqrt(avg(((p - y) / y) ** 2) FILTER (y > 0)) AS rmspe
FROM scored GROUP BY store_nbr
"""
