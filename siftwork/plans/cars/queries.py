"""Queries over the ``cars`` table. Every numeric column except the ID is treated as a measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwork.models.kmeans import with_segment
from siftwork.models.least_squares import fit_linear
from siftwork.operators import profiling
from siftwork.operators.columns import nan_as_null
from siftwork.operators.ranking import head_and_tail
from siftwork.plans.cars.profile import (
    gear_tables,
    horsepower_points,
    get_measure_columns,
    run_profile,
)
from siftwork.sources.outputs import write_reports
from siftwork.sources.storage import scratch_folder
from siftwork.sources.tables import read_table, repartition_small_input


def _read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars")


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profile and return the summary statistics for every measure."""
    return run_profile(
        _read_cars(spark, data_dir), scratch_folder(spark, "car-profile")
    )["statistics"]


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and distinct counts, for exploring a table too large to sort."""
    cars = _read_cars(spark, data_dir)
    return profiling.describe_approx(
        repartition_small_input(cars), get_measure_columns(cars)
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and each column's data type, non-missing count and distinct count."""
    return profiling.column_info(_read_cars(spark, data_dir))


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first and last five cars in source order, with NaN converted to null."""
    return nan_as_null(head_and_tail(_read_cars(spark, data_dir), "car_id"))


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for every measure."""
    cars = _read_cars(spark, data_dir)
    return profiling.histograms(cars, get_measure_columns(cars))


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted scatter plot points for cylinders and fuel economy against horsepower."""
    return horsepower_points(_read_cars(spark, data_dir))


def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of measures."""
    cars = _read_cars(spark, data_dir)
    return profiling.correlations(
        repartition_small_input(cars), get_measure_columns(cars)
    )


def gear_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts by gears and transmission in long and wide format, and return the zero-filled long table."""
    tables = gear_tables(_read_cars(spark, data_dir))
    return write_reports(spark, tables, scratch_folder(spark, "car-gears"))[
        "gear_counts"
    ]


def gear_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot car counts to one row per number of gears and one zero-filled column per transmission type."""
    return profiling.pivot_counts(_read_cars(spark, data_dir), "gear", "am")


def mpg_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple linear regression of fuel economy on weight, horsepower and transmission."""
    return fit_linear(
        _read_cars(spark, data_dir), "mpg", ["wt", "hp", "am"], count="n_cars"
    )


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cars into three segments by mpg, displacement, horsepower and weight, in ascending horsepower order."""
    segmented = with_segment(
        _read_cars(spark, data_dir), ["mpg", "disp", "hp", "wt"], 3, ordered_by="hp"
    )
    return segmented.select("car_id", "segment")
