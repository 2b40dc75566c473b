"""Latent Dirichlet allocation for short documents, fitted by online variational Bayes (Hoffman et al., 2010).

MLlib's ``LDA`` runs inference one document at a time, which for a handful of terms is mostly overhead. Here each task
processes thousands at once, and Spark aggregates their expected counts. Priors, tolerance and random sampling match
``LDA``, so the same seed gives the same topics with either implementation.
"""

from __future__ import annotations

import json
import math
import struct
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    transform,
)

from siftwork.models.topic_mixtures import VariationalInference, dirichlet_expectation
from siftwork.operators.terms import COUNT, term_counts
from siftwork.sources.storage import persisted

# Both the number of partitions and their size grow with the square root of the document count.
_MAX_SINGLE_PARTITION_TEXTS = 1_000
# Batches are as large as the corpus, so each pass can almost entirely replace the previous estimate.
_LEARNING_DECAY = 0.01
_LEARNING_OFFSET = 1024
# The seed a fitted MLlib model uses to initialise every document's topic mixture.
_MIXTURE_SEED = 1_421_925_485
_BYTES_AT_ONCE = 4 << 20


def _init_random_weights(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Return a row of random initial weights for each seed."""
    sc, rows = spark.sparkContext, []
    commons_math = sc._jvm.org.apache.commons.math3
    rng_class = commons_math.random.MersenneTwister
    gamma_class = commons_math.distribution.GammaDistribution
    key = sc._gateway.new_array(sc._jvm.int, 2)
    to_string = sc._jvm.java.util.Arrays.toString
    for seed in seeds:
        key[0], key[1] = struct.unpack(">ii", (seed % 2**64).to_bytes(8))
        # Serialise the samples to a string to fetch them from the JVM in one call.
        rows.append(
            json.loads(to_string(gamma_class(rng_class(key), 100.0, 0.01).sample(size)))
        )
    return np.array(rows)


def _group_batches(batches: Iterator) -> Iterator[list]:
    """Group consecutive Arrow batches into size-bounded lists, so that each length bucket gets more documents."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.nbytes
        if buffer_bytes >= _BYTES_AT_ONCE:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _encode_features(
    docs: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened vocabulary indices of all known features, and their count per document."""
    vocab_indices = (
        pc.index_in(docs.flatten(), pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    doc_ids = np.repeat(
        np.arange(len(docs)), docs.value_lengths().fill_null(0).to_numpy()
    )
    return vocab_indices[vocab_indices >= 0], np.bincount(
        doc_ids[vocab_indices >= 0], minlength=len(docs)
    )


@dataclass(frozen=True)
class TopicModel:
    """An LDA model whose ``weights`` have a row per ``vocabulary`` feature and a column per topic of the ``prior``.

    ``names`` holds the term for each feature; on a hash collision, the most frequent term is used.
    """

    features: Column
    names: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    prior: np.ndarray

    def leading_terms(self, size: int) -> list[list[str]]:
        """Return the ``size`` most probable terms of each topic."""
        return [
            [self.names[index] for index in np.argsort(-topic, kind="stable")[:size]]
            for topic in self.weights.T
        ]

    def with_mixture(self, docs_df: DataFrame) -> DataFrame:
        """Add ``mixture``: the document's topic proportions, or all zeros if it has no terms."""
        broadcast_params = _broadcast_model(docs_df.sparkSession, self, [_MIXTURE_SEED])

        @arrow_udf("array<double>")
        def infer_mixtures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, likelihoods, prior, (initial_weights,) = broadcast_params.value
            for batch_group in _group_batches(batches):
                proportions = VariationalInference(
                    likelihoods, prior, initial_weights
                ).mixtures(*_encode_features(pa.concat_arrays(batch_group), vocabulary))
                yield pa.ListArray.from_arrays(
                    np.arange(0, proportions.size + 1, len(prior)), proportions.ravel()
                )

        return docs_df.withColumn("mixture", infer_mixtures(self.features))


def _broadcast_model(
    spark: SparkSession, model: TopicModel, seeds: Iterable[int]
) -> Broadcast:
    """Broadcast the model parameters needed for inference, with initial weights for each seed."""
    initial_weights = _init_random_weights(spark, seeds, len(model.prior))
    return spark.sparkContext.broadcast(
        (
            model.vocabulary,
            np.exp(dirichlet_expectation(model.weights)),
            model.prior,
            initial_weights,
        )
    )


def _run_e_step(
    sample_df: DataFrame, model: TopicModel, seeds: Iterable[int]
) -> np.ndarray:
    """Sum ``VariationalInference.totals`` over the sample, with a seed per partition. Duplicates are inferred once."""
    broadcast_params = _broadcast_model(sample_df.sparkSession, model, seeds)
    shape = (len(model.vocabulary) + 2, len(model.prior))
    topic_cols = [f"topic_{topic}" for topic in range(len(model.prior))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, likelihoods, prior, initial_weights = broadcast_params.value
        inference = VariationalInference(
            likelihoods, prior, initial_weights[TaskContext.get().partitionId()]
        )
        totals = np.zeros(shape)
        for batch in map(pa.concat_batches, _group_batches(batches)):
            _, first_indices, sample_counts = np.unique(
                batch["_text"].to_numpy(), return_index=True, return_counts=True
            )
            totals += inference.totals(
                *_encode_features(batch["_features"].take(first_indices), vocabulary),
                sample_counts,
            )
        nonzero_fields = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_fields, *totals[nonzero_fields].T], ["field", *topic_cols]
        )

    partial_df = sample_df.mapInArrow(
        aggregate_partition,
        ", ".join(["field bigint", *(f"{name} double" for name in topic_cols)]),
    )
    fields, *sums = (
        column.to_numpy()
        for column in partial_df.groupBy("field").sum(*topic_cols).toArrow().columns
    )
    broadcast_params.destroy()
    totals = np.zeros(shape)
    totals[fields] = np.column_stack(sums)
    return totals


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Approximate the trigamma function by a truncated series plus an integral for the tail."""
    return (1 / np.add.outer(x, np.arange(10_000)) ** 2).sum(axis=-1) + 1 / (
        x + 9_999.5
    )


def _update_model(
    model: TopicModel, totals: np.ndarray, learning_rate: float
) -> TopicModel:
    """Return the model updated from one pass's expected counts. The prior takes a Newton step if it stays positive."""
    weights = (1 - learning_rate) * model.weights + learning_rate * (
        totals[:-2] + 1 / len(model.prior)
    )
    gradient = totals[-2] / totals[-1] - dirichlet_expectation(model.prior)
    curvature = _trigamma(model.prior)
    correction = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(model.prior.sum())
    )
    prior = model.prior + learning_rate * (gradient - correction) / curvature
    return replace(
        model, weights=weights, prior=prior if (prior > 0).all() else model.prior
    )


def fit_topics(
    docs_df: DataFrame,
    key: str,
    terms_col: str,
    n_topics: int,
    seed: int,
    n_features: int = 1 << 17,
    n_passes: int = 12,
) -> TopicModel:
    """Fit a topic model on all terms of the documents, in ``n_passes`` passes regardless of corpus size.

    Terms are hashed to at most ``n_features``, which bounds the model size without dropping any. Each pass draws a
    corpus-sized sample with replacement. Spark samples per partition, so the documents are first repartitioned and
    sorted by their unique ``key``, with a partition count derived from the document count: the same seed then gives
    the same topics on any cluster. At least one document must have a term.
    """

    def hash_term(term: Column) -> Column:
        return pmod(F.hash(term), lit(n_features))

    spark = docs_df.sparkSession
    most_frequent_term = max_by("term", F.struct(COUNT, "term"))
    vocabulary_df = (
        term_counts(docs_df, [], terms_col)
        .groupBy(hash_term(col("term")).cast("string"))
        .agg(most_frequent_term)
    )
    vocabulary, names = map(list, zip(*sorted(vocabulary_df.collect())))
    features = transform(terms_col, hash_term)
    n_partitions = math.ceil(math.sqrt(docs_df.count() / _MAX_SINGLE_PARTITION_TEXTS))
    partitioned_df = (
        docs_df.select(key, features.alias("_features"))
        .repartition(n_partitions, key)
        .sortWithinPartitions(key)
    )

    rng = spark.sparkContext._jvm.java.util.Random(seed)
    seeds = deque(rng.nextLong() for _ in range(1 + 2 * n_passes))
    weights = (
        _init_random_weights(spark, [seeds.popleft()], n_topics * len(names))
        .reshape(n_topics, -1)
        .T
    )
    model = TopicModel(
        features,
        names,
        np.array(vocabulary, np.int32),
        weights,
        np.full(n_topics, 1 / n_topics),
    )
    n_updates = 0
    with persisted(
        partitioned_df.select(monotonically_increasing_id().alias("_text"), "_features")
    ) as indexed_df:
        n_tasks = indexed_df.rdd.getNumPartitions()
        for _ in range(n_passes):
            sample_df = indexed_df.sample(True, 1.0, seeds.popleft())
            totals = _run_e_step(sample_df, model, range(seeds[0], seeds[0] + n_tasks))
            # The sample can be empty for a very small corpus.
            if totals.any():
                seeds.popleft()
                n_updates += 1
                model = _update_model(
                    model, totals, (_LEARNING_OFFSET + n_updates) ** -_LEARNING_DECAY
                )
    return model
