import math

import numpy as np
import pandas as pd
import pytest

from siftwork.plans.cars import queries
from siftwork.plans.cars.profile import read_car_csv, run_profile
from tests.support import assert_rows


def load_numeric_columns(data_dir):
    cars = (
        pd.read_parquet(f"{data_dir}/cars.parquet")
        .set_index("car_id")
        .drop(columns="model")
        .astype(float)
    )
    return cars.where(np.isfinite(cars))


def test_approximate_statistics_are_within_error_bounds(spark, data_dir):
    cars = load_numeric_columns(data_dir)
    rows = queries.profile_approx(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(cars.columns)
    for row in rows:
        values = sorted(cars[row.column_name].dropna())
        n = len(values)
        assert row.n_present == n and row.approx_distinct == pytest.approx(
            len(set(values)), rel=0.05
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = math.ceil((quantile + 0.01) * n)
            assert (
                values[min_rank - 1] <= estimate <= values[max_rank - 1]
                if n
                else estimate is None
            )


def test_pivot_matches_pandas_crosstab(spark, data_dir):
    cars = load_numeric_columns(data_dir)
    expected = pd.crosstab(cars.gear, cars.am)
    pivot_df = queries.gear_pivot(spark, data_dir)
    assert pivot_df.columns == [
        "gear",
        *(f"am_{value:.0f}" for value in expected.columns),
    ]
    assert_rows(
        pivot_df,
        [(int(gear), *counts.tolist()) for gear, counts in expected.iterrows()],
    )


def test_regression_matches_numpy_least_squares(spark, sample_dir):
    cars = load_numeric_columns(sample_dir)[["mpg", "wt", "hp", "am"]].dropna()
    design_matrix = cars.assign(intercept=1.0)[["intercept", "wt", "hp", "am"]]
    coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, cars.mpg)
    r_squared = float(1 - rss / (len(cars) * cars.mpg.var(ddof=0)))
    expected = [
        (name, value, len(cars), r_squared)
        for name, value in zip(design_matrix, coefficients.tolist())
    ]
    assert_rows(queries.mpg_regression(spark, sample_dir), expected)


def test_regression_returns_nulls_with_too_few_complete_rows(
    spark, awkward_dir, empty_dir
):
    for data_dir, n_cars in ((awkward_dir, 2), (empty_dir, 0)):
        expected = [
            (name, None, n_cars, None) for name in ("intercept", "wt", "hp", "am")
        ]
        assert_rows(queries.mpg_regression(spark, data_dir), expected)


def test_segments_are_converged_compact_and_ordered_by_horsepower(spark, data_dir):
    cars = load_numeric_columns(data_dir)[["mpg", "disp", "hp", "wt"]]
    segments = queries.segments(spark, data_dir).toPandas().set_index("car_id").segment
    complete_cars = cars.dropna()
    assert sorted(segments.index) == sorted(cars.index) and set(
        segments.dropna().index
    ) == set(complete_cars.index)
    if len(complete_cars):
        points = ((complete_cars - complete_cars.mean()) / complete_cars.std()).fillna(
            0
        )
        labels = segments[points.index].astype(int)
        centroids = points.groupby(labels).mean()
        squared_distances = np.square(
            points.to_numpy()[:, None] - centroids.to_numpy()
        ).sum(axis=2)
        assert list(centroids.index) == list(
            range(min(3, len(points.drop_duplicates())))
        )
        assert (
            centroids.hp.is_monotonic_increasing
            and (squared_distances.argmin(axis=1) == labels).mean() >= 0.99
        )
        assert (
            squared_distances[range(len(labels)), labels].sum()
            <= 0.3 * np.square(points.to_numpy()).sum()
        )


def test_profiles_csv_with_row_labels(spark, tmp_path):
    lines = [
        '"",mpg,cyl,hp,gear,am,co2,"0.60 s"',
        *(f'"Comet, {n}",{n},4,{n * 50},3,{n // 4},,7' for n in range(1, 5)),
    ]
    (tmp_path / "cars.csv").write_text("\n".join(lines))
    cars_df = read_car_csv(spark, str(tmp_path / "cars.csv"))
    assert (
        cars_df.dtypes[:2] == [("model", "string"), ("mpg", "int")]
        and dict(cars_df.dtypes)["co2"] == "double"
    )

    profile = run_profile(cars_df, str(tmp_path / "profile"))
    assert {path.name for path in tmp_path.glob("profile/*")} == set(profile) and len(
        profile
    ) == 7
    quartiles_df = (
        profile["statistics"].where("column_name = 'mpg'").select("p25", "p50", "p75")
    )
    assert_rows(quartiles_df, [(1.75, 2.5, 3.25)])
    assert_rows(profile["gear_crosstab"], [(3, 3, 1)])


def test_na_markers_become_null_only_in_numeric_columns(spark, tmp_path):
    (tmp_path / "cars.csv").write_text(",hp,origin\nNA,NA,NA\nComet,90,EU\n")
    assert_rows(
        read_car_csv(spark, str(tmp_path / "cars.csv")),
        [("NA", None, "NA"), ("Comet", 90.0, "EU")],
    )
