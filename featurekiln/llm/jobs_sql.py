"""DuckDB reference queries for the jobs that can be expressed in SQL.

The queries are written from the job specifications, and the tests compare job output against them.
"""

WEB_ARCHIVE_SQL = """
WITH records AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id > first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM records
"""

SHINGLE_LINKS_CTE = r"""
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 90 * (one.n + other.n - common)
)"""

NEAR_DUPLICATE_COUNTS_SQL = f"""
WITH {SHINGLE_LINKS_CTE}
SELECT doc_id, count(b) AS n_links FROM documents LEFT JOIN links ON a = doc_id AND b != doc_id GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE {SHINGLE_LINKS_CTE}, reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT b, origin FROM reached JOIN links ON a = doc_id
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

QUALITY_STATISTICS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)
"""
