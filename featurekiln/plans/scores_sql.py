"""DuckDB SQL equivalents of the classifier evaluation reports."""

from __future__ import annotations


def _valid_scores_cte(task: str, n_outputs: int) -> str:
    return f"""
usable AS (
    SELECT DISTINCT *, [exp(x::double) FOR x IN log_probs] AS p FROM image_scores
    WHERE task = '{task}' AND len(log_probs) = {n_outputs}
      AND len([x FOR x IN log_probs IF isfinite(x) AND x <= 0]) = {n_outputs}),
averaged AS (
    SELECT image_id, count(*)::int AS n_rounds, [{", ".join(f"avg(p[{i + 1}])" for i in range(n_outputs))}] AS p,
           first(true_class ORDER BY aug_round) AS true_class, first(true_tags ORDER BY aug_round) AS true_tags,
           first(loss_weight ORDER BY aug_round) AS loss_weight
    FROM usable GROUP BY image_id)"""


_PREDICTED_CLASS = "(list_position(p, list_max(p)) - 1)::int AS predicted_class"
_BREED_PREDICTIONS_CTE = f"{_valid_scores_cte('breed', 12)}, judged AS (SELECT *, {_PREDICTED_CLASS} FROM averaged WHERE true_class BETWEEN 0 AND 11)"


def _image_tags_cte(source_relation: str) -> str:
    return f"""{_valid_scores_cte("tags", 17)},
cells AS (
    SELECT image_id, tag::int AS tag, p[tag + 1] AS q, (q > 0.5)::int AS h,
           coalesce(list_contains(true_tags, tag), false)::int AS t
    FROM (SELECT *, unnest(range(17)) AS tag FROM {source_relation})),
trials AS (
    SELECT image_id, pct,
           coalesce(5 * sum(t * (q > pct / 100)::int) / nullif(sum(4 * t + (q > pct / 100)::int), 0), 0) AS f2
    FROM (SELECT *, unnest(range(17, 24)) AS pct FROM cells) GROUP BY ALL)"""


TTA_PREDICTIONS = f"""
WITH {_valid_scores_cte("breed", 12)}
SELECT image_id, n_rounds, p AS probabilities, {_PREDICTED_CLASS},
       [(entry.i - 1)::int FOR entry IN list_sort([{{'lower': -p[i], 'i': i}} FOR i IN range(1, 13)])[:10]]
           AS top_classes,
       [round_even(x * 100, 0)::int FOR x IN list_reverse_sort(p)[:10]] AS top_percents,
       predicted_class = true_class AS correct
FROM averaged
"""

CONFUSION_MATRIX = f"""
WITH {_BREED_PREDICTIONS_CTE}
SELECT true_class, predicted_class, count(image_id) AS n_images,
       n_images / nullif(sum(n_images) OVER (PARTITION BY true_class), 0) AS row_share
FROM (SELECT (range // 12)::int AS true_class, (range % 12)::int AS predicted_class FROM range(144))
LEFT JOIN judged USING (true_class, predicted_class) GROUP BY 1, 2
"""

CLASSIFICATION_REPORT = f"""
WITH {_BREED_PREDICTIONS_CTE},
classes AS (
    SELECT class::varchar AS class_name,
           coalesce(avg((true_class = class)::int) FILTER (predicted_class = class), 0) AS "precision",
           coalesce(avg((predicted_class = class)::int) FILTER (true_class = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (true_class = class) AS support
    FROM (SELECT *, unnest(list_distinct([true_class, predicted_class])) AS class FROM judged) GROUP BY class)
FROM classes
UNION ALL
SELECT 'average', weighted_avg("precision", support), weighted_avg(recall, support), weighted_avg(f1, support),
       sum(support)::bigint
FROM classes HAVING count(*) > 0
"""

LOSS_SUMMARY = f"""
WITH {_BREED_PREDICTIONS_CTE}
SELECT count(*) AS n_images, avg((predicted_class = true_class)::int) AS accuracy, avg(loss) AS log_loss,
       avg(loss * if(isfinite(loss_weight), loss_weight, 1)) AS weighted_loss
FROM (SELECT *, -ln(greatest(p[true_class + 1], 1e-15)) AS loss FROM judged)
"""

DIAGNOSTIC_EXAMPLES = f"""
WITH {_valid_scores_cte("breed", 12)},
plain AS (
    SELECT *, {_PREDICTED_CLASS}, p[true_class + 1] AS probability FROM usable
    WHERE aug_round = 0 AND true_class BETWEEN 0 AND 11),
kinds AS (
    SELECT *, 'most_correct' AS kind, -probability AS ranked_by FROM plain WHERE predicted_class = true_class
    UNION ALL SELECT *, 'most_incorrect', probability FROM plain WHERE predicted_class <> true_class
    UNION ALL SELECT *, 'most_uncertain', abs(probability - 1 / 12) FROM plain)
SELECT true_class, kind, row_number() OVER (PARTITION BY true_class, kind ORDER BY ranked_by, image_id)::int AS place,
       image_id, probability
FROM kinds QUALIFY place <= 4
"""

CLASS_ACCURACY = f"""
WITH {_valid_scores_cte("breed", 12)}
SELECT aug_round, true_class, count(*) AS n_images, count(*) FILTER (predicted_class = true_class) AS n_correct,
       n_correct / n_images AS accuracy
FROM (SELECT *, {_PREDICTED_CLASS} FROM usable WHERE true_class BETWEEN 0 AND 11) GROUP BY 1, 2
"""

MULTILABEL_METRICS = f"""
WITH {_image_tags_cte("averaged")},
images AS (SELECT sum(h * t) / (sum(h) + 1e-9) AS p, sum(h * t) / (sum(t) + 1e-9) AS r FROM cells GROUP BY image_id)
SELECT count(DISTINCT image_id) AS n_images, avg((h = t)::int) AS accuracy,
       sum(h * t) / nullif(sum(h), 0) AS "precision",
       sum(h * t) / nullif(sum(t), 0) AS recall, 2 * "precision" * recall / nullif("precision" + recall, 0) AS f1,
       5 * "precision" * recall / nullif(4 * "precision" + recall, 0) AS f2,
       avg(-ln(greatest(if(t = 1, q, 1 - q), 1e-15))) AS binary_loss,
       (SELECT avg(5 * p * r / (4 * p + r + 1e-9)) FROM images) AS image_f2
FROM cells
"""

THRESHOLD_SEARCH = f"""
WITH {_image_tags_cte("averaged")}
SELECT pct::int AS threshold_pct, avg(f2) AS f2,
       row_number() OVER (ORDER BY round(avg(f2), 12) DESC, pct) = 1 AS is_best
FROM trials GROUP BY pct
"""

TAG_OVERLAP = f"""
WITH {_image_tags_cte("averaged")}
SELECT tag, sum(h * t) / nullif(sum(h + t - h * t), 0) AS jaccard, 2 * sum(h * t) / nullif(sum(h + t), 0) AS dice,
       (2 * sum(h * t) + 1) / (sum(h + t) + 1) AS smooth_dice, 2 * sum(q * t) / nullif(sum(q + t), 0) AS soft_dice,
       2 * sum(q * t) / nullif(sum(q * q + t), 0) AS squared_dice
FROM cells GROUP BY tag
"""

BATCHED_METRICS = f"""
WITH {_image_tags_cte("(FROM usable WHERE aug_round = 0)")},
batches AS (SELECT image_id, (row_number() OVER (ORDER BY image_id) - 1) // 64 AS batch FROM cells GROUP BY image_id),
per_batch AS (
    SELECT 'accuracy' AS metric, count(DISTINCT image_id) AS n, avg((h = t)::int) AS value
    FROM cells JOIN batches USING (image_id) GROUP BY batch
    UNION ALL
    SELECT 'best_f2', max(n), max(f2)
    FROM (SELECT batch, count(*) AS n, avg(f2) AS f2 FROM trials JOIN batches USING (image_id) GROUP BY batch, pct)
    GROUP BY batch)
SELECT metric, count(*) AS n_batches, sum(n)::bigint AS n_images, weighted_avg(value, n) AS value
FROM per_batch GROUP BY metric
"""

CLASS_WEIGHTED_LOSS = f"""
WITH {_BREED_PREDICTIONS_CTE},
classes AS (
    SELECT true_class, count(*) AS n_images, avg(-ln(greatest(p[true_class + 1], 1e-15))) AS mean_loss
    FROM judged GROUP BY true_class)
SELECT true_class, n_images, sum(n_images) OVER () / (count(*) OVER () * n_images) AS class_weight, mean_loss,
       mean_loss / count(*) OVER () AS contribution, avg(mean_loss) OVER () AS weighted_loss
FROM classes
"""
