"""DuckDB reference SQL for the tweet queries. Tests compare each query's output with its SQL equivalent."""

from siftwork.plans.sql_fragments import (
    ENGLISH_STOP_WORDS,
    WHITESPACE_CHARS,
    top_log_odds,
)

LABEL_COUNTS = """
SELECT target, count(*) AS n_tweets, count(*) / sum(count(*)) OVER () AS share,
       (row_number() OVER (ORDER BY count(*) DESC, target) - 1)::INT AS position
FROM tweets WHERE target IS NOT NULL GROUP BY target
"""

_TOKENISED = rf"""(
    SELECT *, CASE target WHEN 0 THEN 'negative' WHEN 4 THEN 'positive' END AS sentiment,
           regexp_replace(coalesce(text, ''), 'http[^{WHITESPACE_CHARS}]+|www\.[^{WHITESPACE_CHARS}]+', '', 'g')
               .regexp_replace('@[\pL\pN_]+', '', 'g')
               .regexp_replace('[^a-zA-Z{WHITESPACE_CHARS}]', '', 'g')
               .regexp_replace('[{WHITESPACE_CHARS}]+', ' ', 'g').trim().lower() AS clean_text,
           regexp_extract_all(clean_text, '[^ ]+') AS tokens,
           [token FOR token IN tokens IF NOT list_contains(stop_words, token)] AS terms
    FROM (SELECT *, (SELECT coalesce(list(form), []) FROM {ENGLISH_STOP_WORDS}) AS stop_words FROM tweets)
)"""

CLEAN_TOKENS = f"""
SELECT tweet_id, target, clean_text, tokens, terms, coalesce(array_to_string(terms, ' '), '') AS terms_text
FROM {_TOKENISED}
"""

TERM_OCCURRENCES = f"""
SELECT sentiment, tweet_id, date_text, unnest(range(len(terms)))::INT AS term_no, unnest(terms) AS term
FROM {_TOKENISED} WHERE sentiment IS NOT NULL
"""

TERM_COUNTS = f"SELECT sentiment, term, count(*) AS n_occurrences FROM ({TERM_OCCURRENCES}) GROUP BY ALL"

TOP_TERMS = f"""
SELECT *, (row_number() OVER (PARTITION BY sentiment ORDER BY n_occurrences DESC, term) - 1)::INT AS position
FROM ({TERM_COUNTS}) QUALIFY position < 40
"""

DISTINCTIVE_TERMS = top_log_odds(f"({TERM_COUNTS})", "sentiment")

COLLOCATIONS = f"""
WITH counts AS (
    SELECT *, sum(n_occurrences) OVER (PARTITION BY sentiment)::DOUBLE AS n FROM ({TERM_COUNTS})
), pairs AS (
    SELECT sentiment, first_term, second_term, count(*) AS k
    FROM (SELECT sentiment, unnest(tokens) AS first_term, unnest(tokens[2:]) AS second_term FROM {_TOKENISED})
    GROUP BY ALL
), margins AS (
    SELECT pairs.*, one.n_occurrences::DOUBLE AS a, two.n_occurrences::DOUBLE AS b, one.n
    FROM pairs JOIN counts one ON one.sentiment = pairs.sentiment AND one.term = first_term
    JOIN counts two ON two.sentiment = pairs.sentiment AND two.term = second_term
    WHERE one.n_occurrences < one.n
), scored AS (
    SELECT *, [[k, a * b], [a - k, a * (n - b)], [b - k, (n - a) * b], [n - a - b + k, (n - a) * (n - b)]] AS cells,
           2 * list_sum([cell[1] * ln(cell[1] / (cell[2] / n)) FOR cell IN cells IF cell[1] > 0]) AS score
    FROM margins
)
SELECT sentiment, first_term, second_term, k AS n_pairs, score FROM scored WHERE score > 30
"""
