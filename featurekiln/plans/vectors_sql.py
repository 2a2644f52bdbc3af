"""DuckDB SQL equivalents of the vector jobs that have exact results."""

from __future__ import annotations

_VECTORS_CTE = """
vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::double[] AS x FROM embeddings
    WHERE len(embedding) = 64 AND len([entry FOR entry IN embedding IF isfinite(entry)]) = 64),
entries AS (SELECT vec_id, label, (generate_subscripts(x, 1) - 1)::int AS i, unnest(x) AS entry FROM vectors)"""

STANDARDIZED_VECTORS = f"""
WITH {_VECTORS_CTE},
sides AS (
    SELECT vec_id, if(row_number() OVER (ORDER BY vec_id) <= count(*) OVER () * 4 // 5, 'train', 'valid') AS split
    FROM vectors),
scaled AS (
    SELECT *, entry > avg(known) OVER at_place AS above,
           (entry - avg(known) OVER ()) / coalesce(nullif(stddev_pop(known) OVER (), 0), 1) AS by_all,
           (entry - avg(known) OVER at_place) / coalesce(nullif(stddev_pop(known) OVER at_place, 0), 1) AS by_place
    FROM (SELECT *, CASE WHEN split = 'train' THEN entry END AS known FROM entries JOIN sides USING (vec_id))
    WINDOW at_place AS (PARTITION BY i))
SELECT vec_id, split, list(by_all ORDER BY i) FILTER (by_all NOTNULL) AS overall,
       list(by_place ORDER BY i) FILTER (by_place NOTNULL) AS per_position, sum(above::int)::int AS n_above
FROM scaled GROUP BY ALL
"""

GRAM_MATRIX = f"""
WITH {_VECTORS_CTE}
SELECT a.i, b.i AS j, sum(a.entry * b.entry) AS product, sum(product) OVER (PARTITION BY a.i) AS row_total,
       sum(a.entry) * sum(b.entry) AS outer_product
FROM entries a JOIN entries b USING (vec_id) GROUP BY 1, 2
"""

LINEAR_LAYER_SCORES = f"""
WITH {_VECTORS_CTE},
weights AS (SELECT label AS unit, i, avg(entry) AS weight FROM entries WHERE label IS NOT NULL GROUP BY ALL),
scores AS (SELECT vec_id, unit, sum(entry * weight) AS score FROM entries JOIN weights USING (i) GROUP BY ALL),
shifted AS (SELECT *, score - max(score) OVER (PARTITION BY vec_id) AS lower_by FROM scores)
SELECT vec_id, unit, score, 1 / (1 + exp(-score)) AS sigmoid, tanh(score) AS tanh, greatest(score, 0) AS relu,
       min(unit) OVER () + sigmoid * (max(unit) OVER () - min(unit) OVER ()) AS ranged,
       exp(lower_by) / sum(exp(lower_by)) OVER own AS softmax, lower_by - ln(sum(exp(lower_by)) OVER own) AS log_softmax
FROM shifted WINDOW own AS (PARTITION BY vec_id)
"""

ANALOGY_SEARCH = f"""
WITH {_VECTORS_CTE},
units AS MATERIALIZED (
    SELECT vec_id, row_number() OVER (ORDER BY vec_id) AS number, [entry / length FOR entry IN x] AS v
    FROM (SELECT *, sqrt(list_dot_product(x, x)) AS length FROM vectors) WHERE length > 0),
asked AS (
    SELECT *, (SELECT v FROM units WHERE number = 1) AS a, (SELECT v FROM units WHERE number = 2) AS b,
           (SELECT v FROM units WHERE number = 3) AS c
    FROM units),
scored AS (
    SELECT 'similar' AS method, vec_id, list_dot_product(v, a) AS score FROM asked WHERE number > 1 AND c NOTNULL
    UNION ALL
    SELECT 'additive', vec_id, list_cosine_similarity(v, [a[i] + b[i] - c[i] FOR i IN range(1, 65)])
    FROM asked WHERE number > 3
    UNION ALL
    SELECT 'multiplicative', vec_id,
           (1 + list_dot_product(v, a)) * (1 + list_dot_product(v, b)) / 4 / ((1 + list_dot_product(v, c)) / 2 + 1e-6)
    FROM asked WHERE number > 3)
SELECT method, row_number() OVER (PARTITION BY method ORDER BY round(score, 9) DESC, vec_id)::int AS place,
       vec_id, score
FROM scored QUALIFY place <= 10
"""
