"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from __future__ import annotations


def date_parts_sql(timestamp: str) -> str:
    date = f"{timestamp}::date"
    return f"""
        year({date})::int AS sale_year, month({date})::int AS sale_month, week({date})::int AS sale_week,
        day({date})::int AS sale_day, (isodow({date}) - 1)::int AS sale_dayofweek,
        dayofyear({date})::int AS sale_dayofyear,
        month({date} + 1) <> month({date}) AS is_month_end, month({date} - 1) <> month({date}) AS is_month_start,
        quarter({date} + 1) <> quarter({date}) AS is_quarter_end,
        quarter({date} - 1) <> quarter({date}) AS is_quarter_start,
        year({date} + 1) <> year({date}) AS is_year_end, year({date} - 1) <> year({date}) AS is_year_start,
        floor(epoch({timestamp}))::bigint AS sale_elapsed"""


def finite_or_null_sql(column: str) -> str:
    return f"CASE WHEN isfinite({column}::double) THEN {column}::double END"


def impute_median_sql(column: str) -> str:
    return f"coalesce({finite_or_null_sql(column)}, median({finite_or_null_sql(column)}) OVER (), 0)"


def code(column: str) -> str:
    """Build SQL for a 1-based category code from the column's own sorted distinct values; null maps to 0."""
    return f"(CASE WHEN {column} IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY {column} NULLS LAST) END)::int"


def category_code_sql(column: str, table: str) -> str:
    """Build SQL for a 1-based category code fitted on ``table``; null and unseen values map to 0."""
    categories = (
        f"(SELECT list_sort(list_distinct(list(known.{column}))) FROM {table} known)"
    )
    return f"coalesce(list_position({categories}, {column}), 0)"


def standardize_sql(column: str, table: str) -> str:
    stddev = (
        f"CASE WHEN min({column}) < max({column}) THEN stddev_pop({column}) ELSE 1 END"
    )
    return f"({column} - (SELECT avg({column}) FROM {table})) / (SELECT {stddev} FROM {table})"


def listed(template: str, columns) -> str:
    """Substitute each column name for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(column) for column in columns)
