"""DuckDB SQL equivalents of the rating jobs that have exact results."""

from __future__ import annotations

_RATINGS_CTE = """rated AS MATERIALIZED (
    SELECT DISTINCT user_id, movie_id, rating::double AS rating FROM movie_ratings WHERE isfinite(rating))"""

CONTIGUOUS_IDS = """
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY rated_at, user_id, movie_id) AS place
    FROM (SELECT DISTINCT * FROM movie_ratings)),
firsts AS (
    SELECT *, min(place) OVER (PARTITION BY user_id) AS of_user, min(place) OVER (PARTITION BY movie_id) AS of_movie
    FROM ordered)
SELECT user_id, movie_id, dense_rank() OVER (ORDER BY of_user) - 1 AS user_index,
       dense_rank() OVER (ORDER BY of_movie) - 1 AS movie_index, rating::double AS rating
FROM firsts
"""

TOP_CROSSTAB = f"""
WITH {_RATINGS_CTE},
users AS (SELECT user_id, count(*) AS n_user_ratings FROM rated GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15),
films AS (SELECT movie_id, count(*) AS n_movie_ratings FROM rated GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15),
cells AS (SELECT *, unnest((SELECT list(films) FROM films), recursive := true) FROM users)
SELECT user_id, movie_id, n_user_ratings, n_movie_ratings, rating FROM cells LEFT JOIN rated USING (user_id, movie_id)
"""

_BIAS_ITERATION_CTES = ",".join(
    f"""
films{iteration} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_ratings, sum(residual - u.bias) / (count(*) + 10) AS bias
    FROM residuals JOIN users{iteration - 1} u USING (user_id) GROUP BY 1),
users{iteration} AS MATERIALIZED (
    SELECT user_id, sum(residual - f.bias) / (count(*) + 10) AS bias
    FROM residuals JOIN films{iteration} f USING (movie_id) GROUP BY 1)"""
    for iteration in range(1, 11)
)

MOVIE_BIAS_RANKING = f"""
WITH {_RATINGS_CTE},
residuals AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS residual FROM rated),
users0 AS (SELECT DISTINCT user_id, 0 AS bias FROM rated), {_BIAS_ITERATION_CTES},
popular AS (
    SELECT *, unnest(['best', 'worst']) AS side FROM (FROM films10 ORDER BY n_ratings DESC, movie_id LIMIT 3000))
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY round(bias, 9) * if(side = 'best', -1, 1), movie_id)::int AS place,
       movie_id, n_ratings, bias
FROM popular QUALIFY place <= 15
"""
