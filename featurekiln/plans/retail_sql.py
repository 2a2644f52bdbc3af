"""DuckDB SQL equivalents of the retail jobs that have exact results."""

from __future__ import annotations

from featurekiln.plans.common_sql import (
    category_code_sql,
    finite_or_null_sql,
    listed,
    standardize_sql,
)
from featurekiln.plans.retail import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    RAW_TABLES,
)
from featurekiln.sources.tables import TABLES

JOINED_TABLE = r"""
WITH weeks AS (
    SELECT file_name, trend, string_split(file_name, '_')[3] AS piece,
           CASE WHEN regexp_full_match(split_part(week_range, ' - ', 1), '\d{4}-\d\d-\d\d')
                THEN try_cast(split_part(week_range, ' - ', 1) AS date) END AS week_start
    FROM search_trends),
by_state AS (
    SELECT CASE piece WHEN 'NI' THEN 'HB,NI' ELSE piece END AS state, year(week_start) AS y, week(week_start) AS w,
           max(trend) AS trend
    FROM weeks GROUP BY ALL),
national AS (
    SELECT year(week_start) AS y, week(week_start) AS w, max(trend) AS trend
    FROM weeks WHERE file_name = 'Chain_ZZ' GROUP BY ALL)
SELECT d.store, sale_date, dataset, sales, year(sale_date)::int AS sale_year, month(sale_date)::int AS sale_month,
       week(sale_date)::int AS sale_week, day(sale_date)::int AS sale_day,
       d.state_holiday IS DISTINCT FROM '0' AS state_holiday, store_type, assortment, promo_interval, s.state,
       competition_distance, t.trend, n.trend AS trend_national, o.* EXCLUDE (file_name, obs_date)
FROM (SELECT DISTINCT * FROM store_days) d
LEFT JOIN stores s ON s.store = d.store
LEFT JOIN by_state t ON t.state IS NOT DISTINCT FROM s.state AND t.y = year(sale_date) AND t.w = week(sale_date)
LEFT JOIN national n ON n.y = year(sale_date) AND n.w = week(sale_date)
LEFT JOIN (SELECT DISTINCT * FROM state_weather) o ON o.file_name = s.state_name AND o.obs_date = sale_date
"""

COMPETITION_AND_PROMO_AGES = """
WITH filled AS (
    SELECT store, sale_date, coalesce(competition_since_year, 1900) AS rival_year,
           coalesce(promo2_since_year, 1900) AS promo_year,
           rival_year::bigint * 12 + coalesce(competition_since_month, 1) - 1 AS months,
           CASE WHEN abs(promo_year::bigint) < 100000
                THEN date_trunc('week', make_date(promo_year, 1, 4))::date - DATE '0001-01-01' END
               + 7 * (coalesce(promo2_since_week, 1)::bigint - 1) AS days
    FROM (SELECT DISTINCT store, sale_date FROM store_days) LEFT JOIN stores USING (store)),
aged AS (
    SELECT *, CASE WHEN months BETWEEN 12 AND 119999 THEN make_date(months // 12, months % 12 + 1, 15) END AS rival,
           CASE WHEN days BETWEEN 0 AND 3652058 THEN DATE '0001-01-01' + days::int END AS promo,
           CASE WHEN rival_year >= 1990 AND sale_date > rival THEN sale_date - rival ELSE 0 END::int AS rival_days,
           CASE WHEN promo_year >= 1990 AND sale_date > promo THEN sale_date - promo ELSE 0 END::int AS promo_days
    FROM filled)
SELECT store, sale_date, rival AS competition_since, promo AS promo2_since, rival_year AS competition_since_year,
       promo_year AS promo2_since_year, rival_days AS competition_days_open,
       least(24, rival_days // 30) AS competition_months_open, promo_days AS promo2_days,
       least(25, promo_days // 7) AS promo2_weeks
FROM aged
"""

_EVENT_COLUMNS = """
    coalesce(sale_date - max(CASE WHEN is_{0} THEN sale_date END) OVER (series ROWS UNBOUNDED PRECEDING), 0)::int
        AS after_{0},
    coalesce(sale_date - min(CASE WHEN is_{0} THEN sale_date END)
        OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0)::int AS before_{0},
    sum(is_{0}::int) OVER (series ROWS 6 PRECEDING)::int AS {0}_bw,
    sum(is_{0}::int) OVER (series ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)::int AS {0}_fw"""

EVENT_TABLE = f"""
SELECT store, sale_date, {listed(_EVENT_COLUMNS, ["promo", "state_holiday", "school_holiday"])}
FROM (SELECT DISTINCT store, dataset, sale_date, promo <> 0 AS is_promo, school_holiday <> 0 AS is_school_holiday,
             state_holiday IS DISTINCT FROM '0' AS is_state_holiday
      FROM store_days)
WINDOW series AS (PARTITION BY store, dataset ORDER BY sale_date)
"""

_WEEK_WINDOW_COUNTS = """
    (count(*) FILTER (other.is_{0} AND other.sale_date <= own.sale_date))::int AS {0}_bw,
    (count(*) FILTER (other.is_{0} AND other.sale_date >= own.sale_date))::int AS {0}_fw"""

CALENDAR_WEEK_COUNTS = f"""
WITH days AS (
    SELECT DISTINCT store, dataset, sale_date, true AS is_days, promo <> 0 AS is_promo,
           school_holiday <> 0 AS is_school_holiday, state_holiday IS DISTINCT FROM '0' AS is_state_holiday
    FROM store_days)
SELECT store, own.sale_date, {listed(_WEEK_WINDOW_COUNTS, ["days", "promo", "state_holiday", "school_holiday"])}
FROM days own JOIN days other USING (store, dataset)
WHERE abs(other.sale_date - own.sale_date) <= 6
GROUP BY store, own.sale_date
"""

_DAYS_SINCE = """
    coalesce(sale_date - max(sale_date) FILTER (is_{0}) OVER (PARTITION BY store, dataset, life ORDER BY sale_date), 0)
        ::int AS after_{0}"""

# A series' state resets after a gap of more than two years between rows; ``life`` numbers the resulting sessions.
DAYS_SINCE_EVENTS_WITH_TTL = f"""
WITH days AS (
    SELECT DISTINCT store, dataset, sale_date, promo <> 0 AS is_promo, school_holiday <> 0 AS is_school_holiday,
           state_holiday IS DISTINCT FROM '0' AS is_state_holiday
    FROM store_days),
gaps AS (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY store, dataset ORDER BY sale_date) AS gap FROM days),
lives AS (SELECT *, count(*) FILTER (gap > 730) OVER (PARTITION BY store, dataset ORDER BY sale_date) AS life FROM gaps)
SELECT store, sale_date, {listed(_DAYS_SINCE, ["promo", "state_holiday", "school_holiday"])} FROM lives
"""

FEATURE_TABLE = f"""
SELECT store, sale_date, dataset, test_id, day_of_week, sales, promo, school_holiday,
       j.* EXCLUDE (store, sale_date, dataset, sales),
       a.* EXCLUDE (store, sale_date, competition_since, promo2_since), e.* EXCLUDE (store, sale_date)
FROM (SELECT DISTINCT store, sale_date, test_id, day_of_week, promo, school_holiday FROM store_days)
JOIN ({JOINED_TABLE}) j USING (store, sale_date)
JOIN ({COMPETITION_AND_PROMO_AGES}) a USING (store, sale_date)
JOIN ({EVENT_TABLE}) e USING (store, sale_date)
WHERE sales IS DISTINCT FROM 0
"""

JOIN_AUDIT = f"WITH joined AS ({JOINED_TABLE})" + " UNION ALL ".join(
    f"""
    SELECT dataset, '{column}' AS checked_column, count(*) AS n_days, count(*) - count({column}) AS n_missing,
           count(DISTINCT store) FILTER ({column} IS NULL) AS n_stores_affected
    FROM joined GROUP BY dataset"""
    for column in ("state", "store_type", "trend", "trend_national", "mean_temp")
)

EMBEDDING_SIZES = f"""
SELECT feature, cardinality, least(50, (cardinality + 1) // 2)::int AS width
FROM (UNPIVOT (SELECT {listed("count(DISTINCT {0}) + 1 AS {0}", CATEGORICAL_FEATURES)}
               FROM ({FEATURE_TABLE}) WHERE dataset = 'train')
      ON COLUMNS(*) INTO NAME feature VALUE cardinality)
"""

MODEL_INPUT = f"""
WITH filled AS MATERIALIZED (
    SELECT * REPLACE ({listed(f"coalesce({finite_or_null_sql('{0}')}, 0) AS {{0}}", CONTINUOUS_FEATURES)}) FROM ({FEATURE_TABLE})),
training AS MATERIALIZED (FROM filled WHERE dataset = 'train')
SELECT store, sale_date,
       CASE WHEN dataset <> 'train' THEN 'test' WHEN sale_date BETWEEN '2014-08-01' AND '2014-09-17' THEN 'valid'
            ELSE 'train' END AS split,
       [{listed(category_code_sql("{0}", "training"), CATEGORICAL_FEATURES)}]::bigint[] AS cats,
       [{listed(standardize_sql("{0}", "training"), CONTINUOUS_FEATURES)}] AS conts,
       CASE WHEN sales > 0 THEN ln(sales) END AS log_sales
FROM filled
"""


def _column_summary_sql(table: str, column: str, data_type: str) -> str:
    value_sql = (
        f"CASE WHEN NOT isnan({column}) THEN {column} END"
        if data_type == "double"
        else column
    )
    kind_sql = {"date": "'date'", "string": "NULL"}.get(data_type, "'numeric'")
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count({value_sql}) AS n_values,
           count(DISTINCT {value_sql}) AS n_distinct, count(*) - n_values AS n_missing,
           100 * n_missing / nullif(count(*), 0) AS missing_pct,
           CASE n_distinct WHEN 1 THEN 'constant' WHEN 2 THEN 'bool'
                ELSE coalesce({kind_sql}, if(n_distinct = n_values, 'unique', 'categorical')) END AS kind
    FROM {table}"""


TABLE_SUMMARY = " UNION ALL ".join(
    _column_summary_sql(table, *column.split())
    for table in RAW_TABLES
    for column in TABLES[table].columns.split(",")
)
