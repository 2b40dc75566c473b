"""End-to-end classification job: split the labelled rows, train and evaluate a model, and label every row.

The job overwrites ``model``, ``predictions`` and ``accuracy`` under its output directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from siftwork.models.naive_bayes import NaiveBayes
from siftwork.progress import phase
from siftwork.sources.outputs import run_concurrently, write_report

_TEST_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class LabellingResults:
    """The outputs of a run, as written to storage."""

    predictions: DataFrame
    accuracy: DataFrame


def build_accuracy_report(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with ``n_test``, ``accuracy`` and ``balanced_accuracy``, which weights all classes equally."""
    class_counts_df = predictions_df.groupBy(label_col).agg(
        count("*").alias("n"),
        count_if(col(label_col) == col(prediction_col)).alias("n_right"),
    )
    return class_counts_df.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_test"),
        (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        avg(col("n_right") / col("n")).alias("balanced_accuracy"),
    )


def _predict(
    df: DataFrame, terms_col: str, model: NaiveBayes, classes: tuple
) -> DataFrame:
    negative, positive = classes
    predicted = when(col("score") > 0, positive).otherwise(negative)
    return model.with_score(df, terms_col).withColumn("predicted", predicted)


def train_and_label(
    df: DataFrame,
    terms_col: str,
    label_col: str,
    classes: tuple,
    split_key: str,
    output_dir: str,
) -> LabellingResults:
    """Train a classifier and replace ``terms_col`` with ``role``, ``score`` and ``predicted`` columns.

    ``classes`` holds the negative and positive values of ``label_col``; rows with any other value are "unlabelled".
    Labelled rows whose ``split_key`` is divisible by 5 are held out as "test" and the rest are used for training.
    Splitting by key prevents duplicates from leaking between the two sets.
    """
    role = (
        when(~col(label_col).isin(*classes).eqNullSafe(True), "unlabelled")
        .when(col(split_key) % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    df = df.withColumn("role", role)
    with phase("Train"):
        model = NaiveBayes.train(
            df.filter(col("role") == "train"), terms_col, col(label_col) == classes[1]
        )
    with phase("Label"):
        predictions_df, _ = run_concurrently(
            df.sparkSession,
            lambda: write_report(
                _predict(df, terms_col, model, classes).drop(terms_col),
                f"{output_dir}/predictions",
            ),
            lambda: model.save(df.sparkSession, f"{output_dir}/model"),
        )
    with phase("Test"):
        accuracy_df = build_accuracy_report(
            predictions_df.filter(col("role") == "test"), label_col, "predicted"
        )
        return LabellingResults(
            predictions_df, write_report(accuracy_df, f"{output_dir}/accuracy")
        )


def label_with_saved_model(
    df: DataFrame, terms_col: str, classes: tuple, output_dir: str
) -> DataFrame:
    """Add ``score`` and ``predicted`` using the model that an earlier run saved under ``output_dir``."""
    return _predict(
        df, terms_col, NaiveBayes.load(df.sparkSession, f"{output_dir}/model"), classes
    )
