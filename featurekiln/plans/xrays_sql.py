"""DuckDB SQL equivalents of the chest X-ray jobs that have exact results."""

from __future__ import annotations

_LABELLED_CTE = """
labelled AS (
    SELECT *, list_sort(list_distinct([x FOR x IN string_split(coalesce(findings, ''), '|') IF x <> ''])) AS label_list
    FROM xray_index)"""

LABEL_MATRIX = f"""
WITH {_LABELLED_CTE},
known AS (SELECT *, (SELECT list_sort(list_distinct(flatten(list(label_list)))) FROM labelled) AS classes FROM labelled)
SELECT image, label_list, [list_contains(label_list, label)::int FOR label IN classes] AS n_hot,
       CASE WHEN bool_and(len(label_list) = 1) OVER () THEN list_position(classes, label_list[1]) - 1 END AS class_index
FROM known
"""

PNEUMO_DATASET = """
SELECT image, if(contains(lower(findings), 'pneumo'), 'pneumo', 'no pneumo') AS label,
       if(row_number() OVER (ORDER BY image) <= count(*) OVER () // 2, 'train', 'test') AS split
FROM xray_index WHERE view_position = 'PA'
"""

PATIENT_TOTALS = r"""
SELECT patient_id, count(*) AS n_images, count(size) AS n_sized, sum(size) AS size_total
FROM (SELECT patient_id,
             CASE WHEN regexp_full_match(width, ' *[+-]?\d+(\.\d+)? *')
                   AND regexp_full_match(height, ' *[+-]?\d+(\.\d+)? *')
                  THEN width::double + height::double END AS size
      FROM xray_index)
GROUP BY patient_id
"""

STUDY_TIME_PARTS = r"""
WITH parsed AS (
    SELECT image,
           CASE WHEN regexp_full_match(study_time, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4} \d\d?:\d\d')
                THEN try_strptime(study_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M'])
           END AS moment
    FROM xray_index)
SELECT image, CASE WHEN year(moment) > 0 THEN moment END AS studied_at, year(studied_at)::int AS study_year,
       month(studied_at)::int AS study_month, (isodow(studied_at) - 1)::int AS study_dayofweek,
       hour(studied_at)::int AS study_hour, minute(studied_at)::int AS study_minute,
       second(studied_at)::int AS study_second, epoch(studied_at)::bigint AS study_elapsed,
       date_trunc('month', studied_at) + INTERVAL 6 MONTH + (studied_at - date_trunc('month', studied_at))
           AS half_year_later
FROM parsed
"""

LABEL_FREQUENCIES = f"""
WITH {_LABELLED_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, label) AS place, label, count(*) AS n_images
FROM (SELECT unnest(label_list) AS label FROM labelled) GROUP BY label
"""

PATIENT_OVERLAP = """
WITH pool AS (SELECT patient_id FROM xray_index WHERE listed_in = 'train_val'),
test AS (SELECT patient_id FROM xray_index WHERE listed_in IS DISTINCT FROM 'train_val'),
sides AS (
    SELECT patient_id, 'pool' AS side FROM (FROM pool EXCEPT FROM test)
    UNION ALL SELECT patient_id, 'test' FROM (FROM test EXCEPT FROM pool)
    UNION ALL SELECT patient_id, 'both' FROM (FROM pool INTERSECT FROM test))
SELECT *, (SELECT count(*) FROM pool WHERE pool.patient_id = sides.patient_id) AS n_pool_images,
       (SELECT count(*) FROM test WHERE test.patient_id = sides.patient_id) AS n_test_images
FROM sides
"""
