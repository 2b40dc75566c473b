"""Profiling job for the cars table. Writes a directory of small report tables for use with any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from siftwork.operators import profiling
from siftwork.operators.columns import column, nan_as_null
from siftwork.progress import phase
from siftwork.sources.csv_files import rename_blank_header, read_csv, detect_line_ending
from siftwork.sources.outputs import run_concurrently, write_reports

# Common placeholders for missing numeric values in exported data.
NULL_MARKERS = ("NA", "N/A", "n/a", "null", "NULL", "None")


def read_car_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read cars from CSV files with a header, inferring the schema. The unnamed column is renamed to ``model``.

    NaN is converted to null. Columns containing only numbers and null markers, which Spark infers as strings,
    are cast to double.
    """
    cars = rename_blank_header(
        read_csv(spark, path, line_end=detect_line_ending(spark, path)), "model"
    )
    text_cols = {
        name: column(name)
        for name, type_name in cars.dtypes
        if type_name == "string" and name != "model"
    }
    count_exprs = (
        count_if(col.try_cast("double").isNull() & ~col.isin(*NULL_MARKERS))
        for col in text_cols.values()
    )
    non_numeric_counts = cars.agg(*count_exprs).first() if text_cols else []
    casts = {
        name: col.try_cast("double")
        for (name, col), n in zip(text_cols.items(), non_numeric_counts)
        if not n
    }
    return nan_as_null(cars.withColumns(casts))


def get_measure_columns(cars: DataFrame) -> list[str]:
    return profiling.numeric_columns(cars, excluding=["car_id"])


def horsepower_points(cars: DataFrame) -> DataFrame:
    """Return scatter plot points for cylinders and fuel economy against horsepower."""
    return profiling.scatter_points(cars, ["cyl", "mpg"], "hp", "n_cars")


def gear_tables(cars: DataFrame) -> dict[str, DataFrame]:
    """Count cars by gears and transmission, in both long and wide format."""
    long_df, wide_df = run_concurrently(
        cars.sparkSession,
        lambda: profiling.crosstab(cars, "gear", "am", "n_cars"),
        lambda: profiling.pivot_counts(cars, "gear", "am"),
    )
    return {"gear_counts": long_df, "gear_crosstab": wide_df}


def run_profile(cars: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the profile tables under ``output_dir`` and return the written tables by name."""
    spark = cars.sparkSession
    measures = get_measure_columns(cars)
    builders = [
        lambda: {"statistics": profiling.describe(cars, measures)},
        lambda: gear_tables(cars),
        lambda: {
            "columns": profiling.column_info(cars),
            "scatter_points": horsepower_points(cars),
        },
        lambda: {"histograms": profiling.histograms(cars, measures)},
        lambda: {"correlations": profiling.correlations(cars, measures)},
    ]
    with phase("Profile"):
        written = run_concurrently(
            spark,
            *(lambda fn=fn: write_reports(spark, fn(), output_dir) for fn in builders),
        )
    return {name: table for reports in written for name, table in reports.items()}
