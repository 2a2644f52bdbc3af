"""DuckDB SQL equivalents of the review jobs that produce exact results.

DuckDB lowercases each character independently, so these queries differ from Spark on a word-final capital sigma and
on the dotted capital I.
"""

from __future__ import annotations

from featurekiln.functions.text import PUNCTUATION

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_PUNCTUATION_CHARS = "".join(rf"\x{{{ord(char):x}}}" for char in PUNCTUATION)

_TOKENIZED_CTE = rf"""
tokenized AS MATERIALIZED (
    SELECT review_id, dataset, folder, (folder = 'pos')::int AS label,
           regexp_extract_all(regexp_replace(lower(coalesce(body, '')), '([{_PUNCTUATION_CHARS}])', ' \1 ', 'g'), '[^{WHITESPACE_CHARS}]+')
               AS tokens
    FROM movie_reviews),
labelled AS (FROM tokenized WHERE folder IN ('neg', 'pos') AND dataset IN ('train', 'test'))"""

_N_NEG, _N_POS = (
    f"(SELECT count(*) FROM labelled WHERE dataset = 'train' AND label = {label})"
    for label in (0, 1)
)


def _log_count_ratio_sql(neg_count: str, pos_count: str) -> str:
    return f"ln((({pos_count} + 1) / ({_N_POS} + 1)) / (({neg_count} + 1) / ({_N_NEG} + 1)))"


def _term_counts_cte(max_ngram_size: int) -> str:
    ngrams = " || ".join(
        f"[array_to_string(tokens[i:i + {offset}], ' ') FOR i IN range(1, len(tokens) + 1 - {offset})]"
        for offset in range(max_ngram_size)
    )
    return f"""
counts AS MATERIALIZED (
    SELECT *, count(*)::int AS n FROM (SELECT review_id, dataset, label, unnest({ngrams}) AS term FROM labelled)
    GROUP BY ALL)"""


def _clean_words_sql(text: str) -> str:
    without_html = f"regexp_replace(regexp_replace({text}, '</?[A-Za-z][^<>]*>', '', 'g'), '&#?[A-Za-z0-9]+;', ' ', 'g')"
    return f"[lower(word) FOR word IN regexp_extract_all({without_html}, '[A-Za-z]+')]"


def _token_ids_cte(count_threshold: int) -> str:
    return f"""
ids AS (
    SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) + 3)::int AS id
    FROM (SELECT unnest(tokens) AS token FROM tokenized WHERE dataset = 'train')
    GROUP BY token HAVING count(*) > {count_threshold} QUALIFY id < 50004),
encoded AS (
    SELECT review_id, dataset, folder, label, coalesce(found, []) AS found
    FROM tokenized LEFT JOIN (
        SELECT review_id, list(coalesce(id, 3) ORDER BY place) AS found
        FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized)
        LEFT JOIN ids USING (token) GROUP BY review_id) USING (review_id))"""


_TERMS_CTE = f"""
terms AS (
    SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, occurrences, neg_reviews, pos_reviews
    FROM (SELECT term, sum(n)::bigint AS occurrences, count(*) FILTER (label = 0) AS neg_reviews,
                 count(*) FILTER (label = 1) AS pos_reviews
          FROM counts WHERE dataset = 'train' GROUP BY term ORDER BY occurrences DESC, term LIMIT 800000))"""

TERM_MATRIX = f"""
WITH {_TOKENIZED_CTE}, {_term_counts_cte(1)}
SELECT review_id, dataset, term AS token, token_index, n AS occurrences
FROM counts JOIN (SELECT term, row_number() OVER (ORDER BY term) - 1 AS token_index
                  FROM counts WHERE dataset = 'train' GROUP BY term) USING (term)
"""

NGRAM_RATIOS = f"""
WITH {_TOKENIZED_CTE}, {_term_counts_cte(3)}, {_TERMS_CTE}
SELECT *, {_log_count_ratio_sql("neg_reviews", "pos_reviews")} AS ratio FROM terms
"""

PADDED_BAGS = f"""
WITH {_TOKENIZED_CTE}, {_term_counts_cte(3)}, {_TERMS_CTE},
bags AS (
    SELECT review_id, list((term_index + 1)::int ORDER BY term) AS ids, list(n ORDER BY term) AS ns
    FROM counts JOIN terms USING (term) GROUP BY review_id)
SELECT review_id, label, list_concat(repeat([0], 2000), ids)[-2000:] AS term_ids,
       list_concat(repeat([0], 2000), ns)[-2000:] AS term_counts, least(coalesce(len(ids), 0), 2000)::int AS n_terms
FROM labelled LEFT JOIN bags USING (review_id)
"""

NAIVE_BAYES = f"""
WITH {_TOKENIZED_CTE}, {_term_counts_cte(1)},
ratios AS (
    SELECT term, {_log_count_ratio_sql("sum(n * (1 - label))", "sum(n * label)")} AS by_count,
           {_log_count_ratio_sql("sum(1 - label)", "sum(label)")} AS by_presence
    FROM counts WHERE dataset = 'train' GROUP BY term),
evidence AS (
    SELECT review_id, sum(n * by_count) AS counted, sum(by_presence) AS present
    FROM counts JOIN ratios USING (term) GROUP BY review_id),
tested AS (SELECT *, ln(nullif({_N_POS}, 0) / nullif({_N_NEG}, 0)) AS prior FROM labelled WHERE dataset = 'test')
SELECT review_id, label, prior + coalesce(counted, 0) AS count_score, (count_score > 0)::int AS count_prediction,
       prior + coalesce(present, 0) AS presence_score, (presence_score > 0)::int AS presence_prediction
FROM tested LEFT JOIN evidence USING (review_id)
"""

TOKEN_IDS = f"""
WITH {_TOKENIZED_CTE}, {_token_ids_cte(0)}
SELECT review_id, [0] || found || [2] AS token_ids, len([id FOR id IN found IF id = 3])::int AS n_unknown FROM encoded
"""

LANGUAGE_MODEL_BATCHES = f"""
WITH {_TOKENIZED_CTE}, {_token_ids_cte(10)},
stream AS (
    SELECT id, row_number() OVER whole - 1 AS at_place, lead(id) OVER whole AS next_id, count(*) OVER () // 64 AS length
    FROM (SELECT review_id, unnest(found || [2]) AS id, generate_subscripts(found || [2], 1) AS place
          FROM encoded WHERE dataset = 'train')
    WINDOW whole AS (ORDER BY review_id, place))
SELECT at_place % length // 70 AS batch, (at_place // length)::int AS lane, list(id ORDER BY at_place) AS inputs,
       list(next_id ORDER BY at_place) AS targets
FROM stream WHERE at_place < 64 * length AND at_place % length < length - 1 GROUP BY 1, 2
"""

NEXT_WORD_TABLE = f"""
WITH split AS (
    SELECT regexp_extract_all(lower(regexp_replace(body, '[^A-Za-z''{WHITESPACE_CHARS}]', '', 'g')), '[^{WHITESPACE_CHARS}]+') AS words
    FROM movie_reviews)
SELECT word, next_word, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY word) AS probability
FROM (SELECT unnest(words) AS word, unnest(words[2:]) AS next_word FROM split)
WHERE next_word IS NOT NULL GROUP BY word, next_word
"""

BIGRAM_PERPLEXITY = f"""
WITH {_TOKENIZED_CTE},
pairs AS (FROM (SELECT dataset, folder, unnest(tokens) AS a, unnest(tokens[2:]) AS b FROM tokenized) WHERE b NOTNULL),
outcomes AS (SELECT count(DISTINCT a) + 1 FROM (SELECT unnest(tokens) AS a FROM tokenized WHERE dataset = 'train')),
chances AS (
    SELECT dataset, folder, (count(*) FILTER (dataset = 'train') OVER (PARTITION BY a, b) + 1)
               / (count(*) FILTER (dataset = 'train') OVER (PARTITION BY a) + (FROM outcomes)) AS probability
    FROM pairs)
SELECT dataset, folder, count(*) AS n_pairs, avg(-ln(probability)) AS mean_loss, exp(mean_loss) AS perplexity
FROM chances GROUP BY dataset, folder
"""

CLEAN_WORD_COUNTS = f"""
WITH words AS (
    SELECT review_id, unnest({_clean_words_sql("body")}) AS word
    FROM movie_reviews WHERE dataset = 'train' AND folder IN ('neg', 'pos'))
SELECT word, (row_number() OVER (ORDER BY word) - 1)::int AS word_index, occurrences, n_reviews
FROM (SELECT word, count(*) AS occurrences, count(DISTINCT review_id) AS n_reviews
      FROM words WHERE len(word) > 1 GROUP BY word ORDER BY occurrences DESC, word LIMIT 5000)
"""

SENTENCE_TABLE = rf"""
WITH trimmed AS (SELECT review_id, regexp_replace(body, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS text FROM movie_reviews),
cut AS (
    SELECT review_id,
           string_split(regexp_replace(text, '([.?!])[{WHITESPACE_CHARS}]+', '\1' || chr(65535), 'g'), chr(65535)) AS pieces
    FROM trimmed WHERE text <> '')
SELECT review_id, (place - 1)::int AS sentence_no, {_clean_words_sql("piece")} AS words
FROM (SELECT review_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM cut)
"""

TOP_NEXT_WORDS = f"""
SELECT word, row_number() OVER (PARTITION BY word ORDER BY occurrences DESC, next_word)::int AS place, next_word,
       probability
FROM ({NEXT_WORD_TABLE}) QUALIFY place <= 10
"""

TOKEN_STREAM = f"""
WITH {_TOKENIZED_CTE}, ended AS (SELECT review_id, tokens || ['_eos_'] AS tokens FROM tokenized WHERE dataset = 'train')
SELECT row_number() OVER (ORDER BY review_id, place) - 1 AS "position", review_id, token
FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM ended)
"""

CLASS_TERM_SHARES = f"""
WITH {_TOKENIZED_CTE}
SELECT token, label, count(*) AS occurrences, count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM (SELECT unnest(tokens) AS token, label FROM labelled WHERE dataset = 'train') GROUP BY token, label
"""

WORD_ONE_HOT = f"""
SELECT review_id, word, count(*) OVER (PARTITION BY review_id)::int AS vector_size,
       (row_number() OVER (PARTITION BY review_id ORDER BY word) - 1)::int AS hot_index
FROM (
    SELECT DISTINCT review_id,
           unnest(regexp_extract_all(lower(regexp_replace(body, '[^A-Za-z''{WHITESPACE_CHARS}]', '', 'g')), '[^{WHITESPACE_CHARS}]+')) AS word
    FROM movie_reviews)
"""
