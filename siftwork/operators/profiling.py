"""Profiling for any DataFrame: column metadata, summary statistics, histograms, correlations and crosstabs.

Null, NaN and infinite numbers are treated as missing. Results are in long format, one row per column, bin or pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    nanvl,
    percentile,
    pmod,
    posexplode,
    sequence,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    NumericType,
    ShortType,
    StructField,
)

from siftwork.functions.numbers import finite_or_null, is_finite
from siftwork.operators.bounded import collect_rows_if_small
from siftwork.operators.columns import column
from siftwork.operators.quantiles import exact_quantiles
from siftwork.operators.ranking import with_position
from siftwork.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_bucket_id,
    quantile_sketch,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_MAX_LITERAL_VALUES = 1_000
_VALUE_BLOCKS = 256


def numeric_columns(df: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    fields = (field for field in df.schema if isinstance(field.dataType, NumericType))
    return [field.name for field in fields if field.name not in excluding]


def _to_double_array(measures: Sequence[str]) -> Column:
    return array(*(column(name).cast("double") for name in measures)).cast(
        "array<double>"
    )


def _column_name_at(index_col: str, names: Sequence[str]) -> Column:
    return get(lit(list(names)).cast("array<string>"), index_col)


def _unpivot_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to (``measure``, ``value``) rows. ``measure`` is an index, which is faster to group by than a name."""
    unpivoted = df.select(
        posexplode(_to_double_array(measures)).alias("measure", "value")
    )
    return unpivoted.withColumn("value", finite_or_null("value"))


def _with_column_names(
    stats: DataFrame, names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Prepend ``column_name``. Columns without statistics also get a row, with ``count_cols`` set to 0."""
    indices = stats.sparkSession.range(0, len(names), numPartitions=1)
    joined = indices.select(col("id").cast("int").alias("measure")).join(
        stats, "measure", "left"
    )
    return joined.fillna(0, list(count_cols)).select(
        _column_name_at("measure", names).alias("column_name"), "*"
    )


def _to_comparable_value(field: StructField) -> Column:
    """Encode a value as ``number`` if its type casts losslessly to double, else as ``text``. NaN is null in both."""
    value, null = column(field.name), lit(None)
    fits_double = isinstance(
        field.dataType, (ByteType, ShortType, IntegerType, FloatType, DoubleType)
    )
    number, text = (
        (nanvl(value.cast("double"), null), null) if fits_double else (null, value)
    )
    return struct(
        number.cast("double").alias("number"), text.cast("string").alias("text")
    )


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count, and exact non-missing and distinct counts."""
    unpivoted = df.select(
        posexplode(array(*map(_to_comparable_value, df.schema))).alias(
            "measure", "value"
        )
    )
    frequencies = unpivoted.groupBy("measure", "value.number", "value.text").count()
    is_present = isnotnull("number") | isnotnull("text")
    counts = frequencies.groupBy("measure").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(is_present, col("count"))).alias("n_present"),
        count_if(is_present).alias("n_distinct"),
    )
    types = [type_name for _, type_name in df.dtypes]
    return _with_column_names(counts, df.columns, counts.columns[1:]).select(
        "column_name",
        col("measure").alias("position"),
        _column_name_at("measure", types).alias("data_type"),
        *counts.columns[1:],
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's count, mean, sample standard deviation, min, max and exact interpolated quartiles."""
    values = _unpivot_measures(df, measures).dropna()
    min_value = F.min("value")
    max_value = F.max("value")
    stddev = stddev_samp("value")
    # Special-case constant columns, because merging partial moments introduces floating-point error.
    moments = values.groupBy("measure").agg(
        F.count("*").alias("n_present"),
        when(min_value == max_value, min_value).otherwise(avg("value")).alias("mean"),
        when(min_value == max_value, stddev * 0).otherwise(stddev).alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )
    stats = moments.join(
        exact_quantiles(values, "measure", "value", QUARTILES), "measure"
    )
    return _with_column_names(stats, measures, ["n_present"]).select(
        "column_name", "n_present", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def describe_approx(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's exact count and approximate quartiles and distinct count, in one pass with no sort."""
    value = col("value")
    buckets = (
        _unpivot_measures(df, measures)
        .dropna()
        .select("*", merge_bucket_id())
        .groupBy("measure", "_branch")
    )
    sketches = buckets.agg(
        F.count("*").alias("n"),
        quantile_sketch(value).alias("quantiles"),
        distinct_sketch(value).alias("distinct"),
    )
    # Explode each bucket into one row for its count and distinct sketch, plus one row per quantile point.
    sketch_entries = concat(
        array(struct(lit(None).cast("double").alias("point"), "distinct")),
        transform(
            "quantiles",
            lambda point: struct(point.alias("point"), lit(None).alias("distinct")),
        ),
    )
    stats = (
        sketches.select("measure", "n", inline(sketch_entries))
        .groupBy("measure")
        .agg(
            F.sum(when(isnull("point"), col("n"))).alias("n_present"),
            *(
                percentile("point", fraction, col("n")).alias(name)
                for name, fraction in QUARTILES.items()
            ),
            distinct_estimate("distinct").alias("approx_distinct"),
        )
    )
    return _with_column_names(stats, measures, ["n_present", "approx_distinct"]).drop(
        "measure"
    )


def histograms(df: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram per measure, including empty bins. The last bin includes its upper edge.

    A constant measure uses a range of width 1 centred on its value. A measure with no values has no bins.
    """
    values = _unpivot_measures(df, measures).dropna()
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    high = col("high")
    value = col("value")
    bin_no = col("bin_no")
    width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return when(index < bins, low + index * width).otherwise(high)

    # Compare against the bin edges, because dividing by the width can put a boundary value in the wrong bin.
    bin_index = sum(
        ((value >= low + index * width).cast("int") for index in range(1, bins)), lit(0)
    )
    # The broadcast side has one row per measure.
    binned = values.join(broadcast(ranges), "measure").groupBy(
        "measure", low, high, bin_index.alias("bin_no")
    )
    counts_by_bin = map_from_entries(collect_list(struct(bin_no, "count"))).alias(
        "counts"
    )
    all_bins = explode(sequence(lit(0), lit(bins - 1)))
    return (
        binned.count()
        .groupBy("measure", low, high)
        .agg(counts_by_bin)
        .withColumn("bin_no", all_bins)
        .select(
            _column_name_at("measure", measures).alias("column_name"),
            bin_no,
            bin_edge(bin_no).alias("bin_low"),
            bin_edge(bin_no + 1).alias("bin_high"),
            coalesce(try_element_at("counts", bin_no), lit(0)).alias("n_values"),
        )
    )


def scatter_points(
    df: DataFrame, x_columns: Sequence[str], y_column: str, count_col: str
) -> DataFrame:
    """Return the distinct scatter plot points of each of ``x_columns`` against ``y_column``, with their counts."""
    y = column(y_column)
    points = df.select(posexplode(_to_double_array(x_columns)).alias("plot", "x"), y)
    counts = (
        points.filter(is_finite("x") & is_finite(y.cast("double")))
        .groupBy("plot", "x", y)
        .count()
    )
    return counts.select(
        _column_name_at("plot", x_columns).alias("x_column"),
        "x",
        y,
        col("count").alias(count_col),
    )


def correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of measures, over the ``n_pairs`` pairwise-complete rows.

    ``r`` is null if either measure is constant across those rows. The upper triangle of the matrix is
    aggregated in one pass and then mirrored.
    """
    a = col("a")
    b = col("b")
    x = col("x")
    y = col("y")
    value_pairs = (
        df.select(_to_double_array(measures).alias("row"))
        .select("row", posexplode("row").alias("a", "x"))
        .filter(is_finite(x))
        .select(
            a, x, posexplode(F.slice("row", a + 1, len(measures))).alias("step", "y")
        )
        .filter(is_finite(y))
        .withColumn("b", a + col("step"))
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    raw_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped_r = when(a == b, 1.0).when(F.abs(raw_r) > 1, signum(raw_r)).otherwise(raw_r)
    triangle = value_pairs.groupBy(a, b).agg(
        F.count("*").alias("n_pairs"), when(both_vary, clamped_r).alias("r")
    )

    dim = max(len(measures), 1)
    matrix = df.sparkSession.range(0, len(measures) ** 2, numPartitions=1).select(
        floor(col("id") / dim).cast("int").alias("first"),
        (col("id") % dim).cast("int").alias("second"),
    )
    join_condition = (a == least("first", "second")) & (
        b == greatest("first", "second")
    )
    return matrix.join(triangle, join_condition, "left").select(
        _column_name_at("first", measures).alias("column_a"),
        _column_name_at("second", measures).alias("column_b"),
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        finite_or_null("r").alias("r"),
    )


def value_counts(df: DataFrame, value_col: str, count_col: str) -> DataFrame:
    """Count each non-null value, adding its ``share`` of the total and its ``position`` by descending count."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(value_col)
        .agg(F.count("*").alias(count_col))
    )
    ranked = with_position(counts, [desc(count_col), value_col])
    share = col(count_col) / ranked.agg(F.sum(count_col)).scalar()
    return ranked.select(
        value_col, count_col, share.alias("share"), col("position").cast("int")
    )


def _count_category_pairs(df: DataFrame, row_col: str, pivot_col: str) -> DataFrame:
    return (
        df.select(column(row_col), column(pivot_col))
        .toDF("row", "value")
        .dropna()
        .groupBy("row", "value")
        .count()
    )


def crosstab(df: DataFrame, col1: str, col2: str, count_col: str) -> DataFrame:
    """Count every combination of two categorical columns, including zero counts. Rows missing either are ignored."""
    counts = _count_category_pairs(df, col1, col2)
    values = counts.select("value").distinct()
    collected_values = collect_rows_if_small(values, _MAX_LITERAL_VALUES)
    if collected_values is not None:
        values_array = lit([value for (value,) in collected_values]).cast(
            f"array<{values.dtypes[0][1]}>"
        )
        cells = counts.select("row", explode(values_array))
    else:
        row_keys = (
            counts.select("row")
            .distinct()
            .withColumn("block", explode(lit(list(range(_VALUE_BLOCKS)))))
        )
        cells = row_keys.join(
            values, col("block") == pmod(F.hash("value"), lit(_VALUE_BLOCKS))
        ).drop("block")
    return (
        counts.union(cells.select("*", lit(0)))
        .groupBy("row", "value")
        .sum("count")
        .toDF(col1, col2, count_col)
    )


def pivot_counts(df: DataFrame, row_col: str, pivot_col: str) -> DataFrame:
    """Return ``crosstab`` in wide format. Like ``pivot``, it raises above ``spark.sql.pivotMaxValues`` values."""
    counts = _count_category_pairs(df, row_col, pivot_col)
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = collect_rows_if_small(counts.select("value").distinct(), limit)
    if pivot_values is None:
        raise ValueError(
            f"{pivot_col} has more than {limit} values, too many for the columns of a pivot"
        )

    def get_count(value: object) -> Column:
        count = try_element_at(
            "counts", lit(value).cast(counts.schema["value"].dataType)
        )
        return coalesce(count, lit(0)).alias(f"{pivot_col}_{value}")

    by_row = counts.groupBy("row").agg(
        map_from_entries(collect_list(struct("value", "count"))).alias("counts")
    )
    return by_row.select(
        col("row").alias(row_col),
        *(get_count(value) for (value,) in sorted(pivot_values)),
    )
