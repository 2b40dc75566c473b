"""Binary naive Bayes text classifier, trained in a single aggregation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count_if, explode

from siftwork.functions.text import hash_terms
from siftwork.operators.columns import with_columns_evaluated_once
from siftwork.sources.outputs import write_report
from siftwork.sources.storage import escape_glob_path


@dataclass(frozen=True)
class NaiveBayes:
    """A model with one positive-class log-odds weight per hashed term. Its size does not depend on the data."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        terms_col: str,
        is_positive: Column,
        n_features: int = 1 << 18,
        smoothing: float = 3.0,
    ) -> NaiveBayes:
        """Fit the model from the document frequency of each feature in each class.

        The counts of both classes are scaled to the same total to correct for class imbalance.
        """
        exploded_df = train_df.select(
            is_positive.alias("is_positive"), explode(hash_terms(terms_col, n_features))
        )
        counts_df = exploded_df.groupBy("col").agg(
            count_if(~col("is_positive")), count_if("is_positive")
        )
        features, *class_counts = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts = np.zeros((2, n_features))
        counts[:, features] = class_counts
        totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_negative, log_positive = np.log(counts * totals.mean() / totals + smoothing)
        return cls(log_positive - log_negative)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        return cls(np.array(spark.read.parquet(escape_glob_path(path)).first().weights))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a single Parquet row."""
        write_report(spark.createDataFrame(pa.table({"weights": [self.weights]})), path)

    def with_score(self, df: DataFrame, terms_col: str) -> DataFrame:
        """Add ``score``, the log-odds of the positive class, or 0 if no term is known. Requires no shuffle."""
        broadcast_weights = df.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def sum_weights(features: pa.Array) -> pa.Array:
            row_indices = np.repeat(
                np.arange(len(features)), features.value_lengths().fill_null(0)
            )
            sums = np.bincount(
                row_indices,
                broadcast_weights.value[features.flatten().to_numpy()],
                minlength=len(features),
            )
            return pa.array(sums, pa.float64())

        return with_columns_evaluated_once(
            df, score=sum_weights(hash_terms(terms_col, len(self.weights)))
        )
