import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum

from siftwork.models import svm
from siftwork.models.kmeans import with_segment
from siftwork.models.least_squares import fit_linear
from siftwork.models.naive_bayes import NaiveBayes
from siftwork.sources.tables import create_small_dataframe, read_table
from tests.support import assert_rows

NO_FIT = [(None, None)] * 3


@pytest.mark.parametrize(
    ("second", "response", "expected"),
    [
        ("id % 7", "1e6 + 2 * a - 3 * b", [(1e6, 1.0), (2.0, 1.0), (-3.0, 1.0)]),
        ("id % 7", "0.1D", [(0.1, None), (0.0, None), (0.0, None)]),
        ("0.1D", "a", NO_FIT),
        ("id * 0.3D + 1", "a", NO_FIT),
        ("NULL::double", "a", NO_FIT),
    ],
)
def test_least_squares(spark, second, response, expected):
    df = (
        spark.range(100)
        .selectExpr("id AS a", f"{second} AS b")
        .selectExpr("*", f"{response} AS y")
    )
    assert_rows(
        fit_linear(df, "y", ["a", "b"], "n").select("coefficient", "r_squared"),
        expected,
    )


@pytest.mark.parametrize(
    ("values", "segments"),
    [
        ([5, 5, 5], [0, 0, 0]),
        ([9, 1, 9, None], [1, 0, 1, None]),
        ([0] * 20 + [1] * 20 + [1000] * 40, [0] * 20 + [1] * 20 + [2] * 40),
    ],
)
def test_kmeans_handles_few_distinct_points(spark, values, segments):
    df = create_small_dataframe(
        spark, [(value, 0.1) for value in values], "x int, constant double"
    )
    assert_rows(
        with_segment(df, ["x", "constant"], 3, "x").drop("constant"),
        zip(values, segments),
    )


def test_kmeans_reinitializes_all_empty_clusters(spark):
    df = create_small_dataframe(spark, zip([*range(10), *range(1000, 1010)]), "x int")
    assert with_segment(df, ["x"], 5, "x").select("segment").distinct().count() == 5


def test_kmeans_is_independent_of_partitioning(spark, sample_dir):
    cars = read_table(spark, sample_dir, "cars")
    features = ["mpg", "disp", "hp", "wt"]
    expected = (
        with_segment(cars, features, 3, "hp").select("car_id", "segment").collect()
    )
    assert_rows(
        with_segment(cars.repartition(5), features, 3, "hp").select(
            "car_id", "segment"
        ),
        expected,
    )


def create_examples_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "key int, terms array<string>, is_positive boolean"
    )


def test_naive_bayes_handles_class_imbalance(spark):
    train_df = create_examples_df(
        spark, [(0, ["good", "app"], True)] * 200 + [(1, ["bad", "app"], False)] * 2
    )
    model = NaiveBayes.train(train_df, "terms", col("is_positive"))
    test_df = create_examples_df(
        spark,
        [
            (n, terms, None)
            for n, terms in enumerate([["bad", "app"], ["app"], [], ["good"]])
        ],
    )
    signs = model.with_score(test_df, "terms").select("key", signum("score"))
    assert_rows(signs, enumerate([-1.0, 0.0, 0.0, 1.0]))


def compute_overall_accuracy(fold_metrics):
    return fold_metrics.agg(F.sum("n_correct") / F.sum("n_test")).first()[0]


def test_svm_classifies_separable_data_across_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(svm, "_MIN_ROWS_PER_TASK", 10)
    df = create_examples_df(
        spark,
        [
            (n, ["good" if n % 2 else "bad", f"noise{n % 7}"], bool(n % 2))
            for n in range(300)
        ],
    )
    fold_metrics = svm.cross_validate(
        df.repartition(6), "terms", col("is_positive"), "key", 3, n_features=1024
    )
    assert_rows(fold_metrics, [(fold, 200, 100, 100, 1.0) for fold in range(3)])


def test_svm_does_not_leak_test_fold_into_training(spark):
    rng = random.Random(1)
    df = create_examples_df(
        spark, [(n, [f"only{n}"], rng.random() < 0.5) for n in range(600)] * 5
    )
    assert (
        compute_overall_accuracy(
            svm.cross_validate(df, "terms", col("is_positive"), "key", 5, penalty=0.1)
        )
        < 0.6
    )


def test_svm_raises_when_not_converged(spark):
    df = create_examples_df(
        spark,
        [
            (n, ["good" if n % 3 else "bad", f"noise{n % 7}"], bool(n % 3))
            for n in range(300)
        ],
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        svm.cross_validate(df, "terms", col("is_positive"), "key", 2, max_passes=1)
