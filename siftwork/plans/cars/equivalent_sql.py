"""Reference DuckDB SQL for the car queries. The tests compare each query's result against it."""

_MEASURES = "mpg cyl disp hp drat wt qsec vs am gear carb wheels co2".split()
_DOUBLES = "mpg disp drat wt qsec co2".split()

_UNPIVOT_CTE = "WITH cells AS ({})".format(
    " UNION ALL ".join(
        f"SELECT car_id, '{name}' AS column_name, CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END AS v "
        "FROM cars"
        for name in _MEASURES
    )
)

SUMMARY_STATISTICS = f"""{_UNPIVOT_CTE}
SELECT column_name, count(v) AS n_present, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM (SELECT unnest({_MEASURES}) AS column_name) LEFT JOIN cells USING (column_name) GROUP BY column_name
"""

COLUMN_INFO = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position,
               replace(lower(typeof(min({name}))), 'varchar', 'string').replace('integer', 'int') AS data_type,
               count(*) AS n_rows, count({name}) FILTER ({nan_filter}) AS n_present,
               count(DISTINCT {name}) FILTER ({nan_filter}) AS n_distinct
        FROM cars"""
    for position, name in enumerate(["car_id", "model", *_MEASURES])
    for nan_filter in [f"NOT isnan({name})" if name in _DOUBLES else "true"]
)

WITHOUT_NAN = "SELECT * REPLACE ({}) FROM cars".format(
    ", ".join(
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in _DOUBLES
    )
)

HEAD_AND_TAIL = " UNION ALL ".join(
    f"""SELECT '{side}' AS side, (row_number() OVER (ORDER BY car_id) - 1)::INT AS position, *
        FROM ({WITHOUT_NAN} ORDER BY car_id {direction} LIMIT 5)"""
    for side, direction in (("head", "ASC"), ("tail", "DESC"))
)

HISTOGRAMS = f"""{_UNPIVOT_CTE},
ranges AS (
    SELECT column_name, min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
    FROM cells WHERE v IS NOT NULL GROUP BY column_name
), bins AS (
    SELECT column_name, bin_no::INT AS bin_no, lo + bin_no * ((hi - lo) / 10) AS bin_low,
           if(bin_no = 9, hi, lo + (bin_no + 1) * ((hi - lo) / 10)) AS bin_high
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM ranges)
)
SELECT column_name, bin_no, bin_low, bin_high,
       count(*) FILTER (v >= bin_low AND (v < bin_high OR bin_no = 9)) AS n_values
FROM bins JOIN cells USING (column_name) GROUP BY ALL
"""

SCATTER_POINTS = f"""{_UNPIVOT_CTE}
SELECT column_name AS x_column, v AS x, hp, count(*) AS n_cars
FROM cells JOIN cars USING (car_id)
WHERE column_name IN ('cyl', 'mpg') AND v IS NOT NULL AND hp IS NOT NULL GROUP BY ALL
"""

CORRELATIONS = f"""{_UNPIVOT_CTE},
pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_pairs,
           CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS r
    FROM cells a JOIN cells b USING (car_id) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY 1, 2
)
SELECT column_a, column_b, coalesce(n_pairs, 0) AS n_pairs, r
FROM (SELECT column_a, unnest({_MEASURES}) AS column_b FROM (SELECT unnest({_MEASURES}) AS column_a))
LEFT JOIN pairs USING (column_a, column_b)
"""

GEAR_COUNTS = """
WITH known AS (SELECT gear, am FROM cars WHERE gear IS NOT NULL AND am IS NOT NULL),
grid AS (SELECT DISTINCT gear, unnest((SELECT list(DISTINCT am) FROM known)) AS am FROM known)
SELECT gear, am, (SELECT count(*) FROM known WHERE known.gear = grid.gear AND known.am = grid.am) AS n_cars
FROM grid
"""
