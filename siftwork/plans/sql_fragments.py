"""DuckDB SQL fragments shared by the ``equivalent_sql`` modules of several datasets."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"

ENGLISH_STOP_WORDS = "(SELECT form FROM lexicon WHERE tag = 'STOP_EN')"


def top_log_odds(counts_table: str, group_cols: str, within: str = "true") -> str:
    """Build a query for the top 100 terms per group by log-odds z-score.

    ``counts_table`` must contain ``group_cols``, ``term`` and ``n_occurrences``.
    """
    return f"""
    SELECT {group_cols}, term, n_occurrences, z FROM (
        SELECT *, n_occurrences AS yi, y - yi AS yj, n - ni AS nj, 200 * y / n AS a,
               CASE WHEN ni < n AND y < n THEN
                   (ln((yi + a) / (ni + 200 - yi - a)) - ln((yj + a) / (nj + 200 - yj - a)))
                   / sqrt(1 / (yi + a) + 1 / (yj + a))
               END AS z
        FROM (
            SELECT *, sum(n_occurrences) OVER (PARTITION BY {within}, term)::DOUBLE AS y,
                   sum(n_occurrences) OVER (PARTITION BY {group_cols})::DOUBLE AS ni,
                   sum(n_occurrences) OVER (PARTITION BY {within})::DOUBLE AS n
            FROM {counts_table}
        )
    ) WHERE z > 1.96 QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY z DESC, term) <= 100
    """
