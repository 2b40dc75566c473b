"""Reference implementations of the review queries in DuckDB SQL, used by the tests to verify query results."""

from siftwork.plans.sql_fragments import WHITESPACE_CHARS, top_log_odds

PARSED_BLOCKS = rf"""
SELECT *,
       CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}년 [0-9][0-9]?월 [0-9][0-9]?일') AND date_text >= '0001'
            THEN try_strptime(date_text, '%Y년 %m월 %d일')::DATE END AS review_date,
       try_cast(regexp_extract(rating_label, '([0-9]+(?:\.[0-9]+)?)개를?[{WHITESPACE_CHARS}]*받았습니다', 1) AS DOUBLE)
           AS rating,
       CASE WHEN review_date >= '2026-01-01' THEN '원복_완료_후'
            WHEN review_date >= '2025-09-23' THEN '개편_직후_반발'
            WHEN review_date >= '2023-01-01' THEN '개편_이전' END AS period,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' END AS sentiment
FROM review_blocks
"""

VALIDATED_FIELDS = f"""
SELECT seq, review_date, review_date::VARCHAR AS iso_date, rating, period, sentiment,
       CASE WHEN review_date IS NULL THEN 'bad_date' WHEN content IS NULL THEN 'no_content'
            WHEN period IS NULL THEN 'too_early' ELSE 'ok' END AS status
FROM ({PARSED_BLOCKS})
"""

DEDUPLICATED_REVIEWS = f"""
SELECT * FROM ({PARSED_BLOCKS}) WHERE review_date IS NOT NULL AND content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, device, review_date, content ORDER BY seq) = 1
"""

_ADMITTED = f"""(
    SELECT seq, app_id, device, review_date, rating, period, content, sentiment FROM ({DEDUPLICATED_REVIEWS})
    WHERE period IS NOT NULL QUALIFY row_number() OVER (PARTITION BY app_id, device, period ORDER BY seq) <= 500
)"""

ADMITTED_REVIEWS = f"SELECT * EXCLUDE (sentiment) FROM {_ADMITTED}"

PERIOD_SUMMARY = f"""
SELECT app_id, period, count(*) AS n_reviews, count(*) FILTER (rating >= 4) AS n_positive,
       count(*) FILTER (rating <= 2) AS n_negative, count(*) - count(rating) AS n_unrated,
       avg(rating) AS avg_rating
FROM ({DEDUPLICATED_REVIEWS}) WHERE period IS NOT NULL GROUP BY ALL
"""

DEVICE_OVERLAP = f"""
SELECT app_id, count(*) AS n_rows, count(DISTINCT (review_date, content, device)) AS n_device_reviews,
       count(DISTINCT (review_date, content)) AS n_reviews,
       count(DISTINCT (review_date, content)) FILTER (device > first_device) AS n_shared
FROM (
    SELECT *, min(device) OVER (PARTITION BY app_id, review_date, content) AS first_device
    FROM ({PARSED_BLOCKS}) WHERE review_date IS NOT NULL AND content IS NOT NULL
) GROUP BY app_id
"""

_NOUN_EXTRACTION_CTE = """
WITH RECURSIVE forms AS (
    SELECT form, bool_or(tag IN ('NNG', 'NNP', 'USER')) AND NOT bool_or(tag = 'EXCLUDED') AS is_noun,
           is_noun AND length(form) >= 2 AND NOT bool_or(tag = 'STOP_KO') AS is_term
    FROM lexicon WHERE tag <> 'STOP_EN' AND form <> '' GROUP BY form
), substrings AS (
    SELECT seq, start, substring(content, start, unnest((SELECT list(DISTINCT length(form)) FROM forms))) AS form
    FROM (SELECT seq, content, unnest(generate_series(1, length(content))) AS start FROM review_blocks)
), hits AS MATERIALIZED (
    SELECT seq, start, max(form) AS form, row_number() OVER (PARTITION BY seq ORDER BY start) AS hit_no
    FROM substrings JOIN forms USING (form) GROUP BY seq, start
), walk(seq, hit_no, reached, is_consumed) AS (
    SELECT seq, 0::BIGINT, 1::BIGINT, false FROM review_blocks
    UNION ALL
    SELECT hits.seq, hits.hit_no, if(start >= reached, start + length(form), reached), start >= reached
    FROM walk JOIN hits ON hits.seq = walk.seq AND hits.hit_no = walk.hit_no + 1
), found AS (
    SELECT seq, start, form, is_term FROM walk JOIN hits USING (seq, hit_no) JOIN forms USING (form)
    WHERE is_consumed AND is_noun
), noun_lists AS (
    SELECT seq, coalesce(list(form ORDER BY start) FILTER (form IS NOT NULL), []) AS nouns,
           coalesce(string_agg(form, ' ' ORDER BY start), '') AS nouns_text
    FROM review_blocks LEFT JOIN found USING (seq) WHERE content IS NOT NULL GROUP BY seq
), app_counts AS (
    SELECT app_id, form AS term, count(*) AS n_occurrences, count(DISTINCT seq) AS n_reviews
    FROM review_blocks JOIN found USING (seq) WHERE is_term GROUP BY ALL
)"""

NOUNS = f"{_NOUN_EXTRACTION_CTE} SELECT * FROM noun_lists"

NOUN_COUNTS = f"{_NOUN_EXTRACTION_CTE} SELECT * FROM app_counts"

APP_TERMS = f"{_NOUN_EXTRACTION_CTE} {top_log_odds('app_counts', 'app_id')}"

COMPOUND_CANDIDATES = f"""{_NOUN_EXTRACTION_CTE}
SELECT one.form AS first_noun, two.form AS second_noun, count(*) AS n_occurrences
FROM found one JOIN found two ON one.seq = two.seq AND one.start + length(one.form) = two.start GROUP BY ALL
"""

MERGED_REVIEWS = f"""{_NOUN_EXTRACTION_CTE}
SELECT admitted.*, nouns_text AS nouns
FROM {_ADMITTED} admitted JOIN noun_lists USING (seq) WHERE sentiment IS NOT NULL
"""

_GROUP_COUNTS = f"""{_NOUN_EXTRACTION_CTE},
labelled AS (FROM {_ADMITTED} WHERE sentiment IS NOT NULL),
counts AS (
    SELECT app_id, period, sentiment, form AS term, count(*) AS n_occurrences
    FROM labelled JOIN found USING (seq) WHERE is_term GROUP BY ALL
)"""

FREQUENCY_CLOUDS = f"""{_GROUP_COUNTS}
SELECT *, n_occurrences / max(n_occurrences) OVER cloud AS weight
FROM counts WINDOW cloud AS (PARTITION BY app_id, period, sentiment)
QUALIFY row_number() OVER (cloud ORDER BY n_occurrences DESC, term) <= 100
"""

DISTINCTIVE_TERMS = f"""{_GROUP_COUNTS}
SELECT top.*, z / max(z) OVER (PARTITION BY app_id, period, sentiment) AS weight, n_reviews
FROM ({top_log_odds("counts", "app_id, period, sentiment", within="app_id")}) top
JOIN (SELECT app_id, period, sentiment, count(*) AS n_reviews FROM labelled GROUP BY ALL)
    USING (app_id, period, sentiment)
"""
