"""Reference DuckDB SQL for the document queries. The tests compare each query's result against it."""

from siftwork.plans.sql_fragments import ENGLISH_STOP_WORDS, WHITESPACE_CHARS

WORD_COUNTS = f"""
SELECT lang, word, count(*) AS n_occurrences
FROM (SELECT lang, unnest(regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+')) AS word FROM documents) GROUP BY ALL
"""

CLOUD_WEIGHTS = rf"""
WITH tokens AS (
    SELECT lang, regexp_replace(lower(unnest(regexp_extract_all(text, '[\pL\pN_][\pL\pN_'']*'))), '''s$', '')
               AS token
    FROM documents
), kept AS (
    SELECT lang, token, count(*) AS n FROM tokens
    WHERE length(token) >= 2 AND NOT regexp_full_match(token, '\pN+') AND token NOT IN {ENGLISH_STOP_WORDS}
    GROUP BY ALL
), merged AS (
    SELECT kept.lang, coalesce(singular.token, kept.token) AS term, sum(kept.n)::BIGINT AS n_occurrences
    FROM kept LEFT JOIN (FROM kept WHERE token NOT LIKE '%s') singular
        ON kept.lang IS NOT DISTINCT FROM singular.lang AND kept.token = singular.token || 's'
    GROUP BY ALL
)
SELECT *, n_occurrences / max(n_occurrences) OVER (PARTITION BY lang) AS weight
FROM merged QUALIFY row_number() OVER (PARTITION BY lang ORDER BY n_occurrences DESC, term) <= 200
"""
