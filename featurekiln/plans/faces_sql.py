"""DuckDB SQL equivalents of the face jobs that have exact results."""

from __future__ import annotations

_NAMES_CTE = """
names AS (
    SELECT mid, replace(left(min(tagged_name), -3), ' ', '_') AS short_name
    FROM face_names WHERE suffix(tagged_name, '@en') GROUP BY mid)"""


def _single_faces_cte(table: str) -> str:
    return f"""
singles AS (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY line_no) - 1 AS name_ct,
           count(*) OVER (PARTITION BY mid) AS n_lines
    FROM {table} own
    WHERE face_id = 'FaceId-0'
      AND NOT EXISTS (FROM {table} other WHERE other.url = own.url AND other.face_id IS DISTINCT FROM 'FaceId-0'))"""


PHOTO_INDEX = f"""
WITH {_NAMES_CTE}, {_single_faces_cte("face_crops")}
SELECT line_no, mid, url, short_name, name_ct FROM singles LEFT JOIN names USING (mid)
"""

IMAGE_EXTRACT = f"""
WITH {_NAMES_CTE}, {_single_faces_cte("face_crops")},
decoded AS (
    SELECT *, CASE WHEN regexp_full_match(face_data, '([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?')
                   THEN from_base64(face_data) END AS image
    FROM singles WHERE n_lines >= 31)
SELECT line_no, mid, url, short_name, name_ct, short_name || printf('-%04d', name_ct) AS save_name,
       octet_length(image)::int AS n_bytes, md5(image) AS image_md5
FROM decoded LEFT JOIN names USING (mid)
"""

RUN_NUMBERING = f"""
WITH {_NAMES_CTE},
inner_lines AS (
    FROM face_crops
    WHERE mid NOT IN (SELECT unnest([arg_min(mid, line_no), arg_max(mid, line_no)]) FROM face_crops)),
{_single_faces_cte("inner_lines")},
runs AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - row_number() OVER (PARTITION BY short_name ORDER BY line_no) AS run
    FROM singles LEFT JOIN names USING (mid))
SELECT line_no, mid, short_name,
       if(short_name IS NULL, 0, row_number() OVER (PARTITION BY short_name, run ORDER BY line_no) - 1) AS run_ct,
       short_name || printf('_%03d.jpg', run_ct) AS file_name
FROM runs
"""

TOP_PEOPLE_SPLIT = f"""
WITH {_NAMES_CTE}, {_single_faces_cte("face_crops")},
kept AS (FROM singles JOIN names USING (mid) WHERE n_lines >= 31),
top AS (SELECT short_name, count(*) AS n_photos FROM kept GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100)
SELECT line_no, short_name, n_photos, name_ct,
       replace(short_name, '''', '') || printf('-%04d.jpg', name_ct) AS file_name,
       CASE WHEN name_ct <= 20 THEN 'test' WHEN name_ct <= 41 THEN 'valid' ELSE 'train' END AS split
FROM kept JOIN top USING (short_name)
"""

FREQUENT_PEOPLE_SPLIT = """
SELECT line_no, mid, row_number() OVER (PARTITION BY mid ORDER BY line_no) - 1 AS photo_no,
       CASE WHEN photo_no < 20 THEN 'test' WHEN photo_no < 40 THEN 'valid' ELSE 'train' END AS split
FROM face_crops QUALIFY count(*) OVER (PARTITION BY mid) > 100
"""

COLLECTION_STATS = f"""
WITH {_single_faces_cte("face_crops")}, people AS (SELECT count(*) AS n FROM face_crops GROUP BY mid)
SELECT count(*) AS n_lines, count(DISTINCT mid) AS n_people, count(DISTINCT url) AS n_urls,
       n_urls / nullif(count(*), 0) AS url_ratio,
       (SELECT count(*) FROM singles) / nullif(count(*), 0) AS single_face_share,
       (SELECT count(*) FROM people WHERE n > 10) AS people_over_10,
       (SELECT count(*) FROM people WHERE n > 100) AS people_over_100
FROM face_crops
"""
