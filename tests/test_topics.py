"""Check that the topic model matches MLlib's LDA and uses vectorised inference. All texts are synthetic."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel

from siftwork.models import topic_mixtures, topics
from siftwork.sources.tables import create_small_dataframe
from tests.support import get_query_plan, settings

SCHEMA = "id bigint, terms array<string>"


def create_topic_texts_df(spark, n_texts):
    rng = random.Random(1)
    topic_terms = [
        [f"word{n}" for n in range(start, start + 15)] for start in (0, 10, 20)
    ]
    rows = [
        (n, rng.choices(topic_terms[n % 3], k=rng.choice([1, 2, 3, 5, 8, 60])))
        for n in range(n_texts)
    ]
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.mark.parametrize(("n_texts", "partitions"), [(1, 1), (1_500, 2)])
def test_topics_and_mixtures_match_mllib(spark, n_texts, partitions):
    train_df = create_topic_texts_df(spark, n_texts)
    inference_df = train_df.union(
        create_small_dataframe(
            spark, [(-1, []), (-2, ["unseen"]), (-3, ["unseen", "word1"])], SCHEMA
        )
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        with patch.object(topics, "_BYTES_AT_ONCE", 15_000):
            model = topics.fit_topics(train_df, "id", "terms", n_topics=3, seed=7)
            actual_mixtures = [
                row.mixture
                for row in model.with_mixture(inference_df).orderBy("id").collect()
            ]

    vectorise = CountVectorizerModel.from_vocabulary(
        model.names, "terms", "features"
    ).transform
    partitioned_df = train_df.repartition(partitions, "id").sortWithinPartitions("id")
    mllib_model = LDA(
        k=3, seed=7, maxIter=12, subsamplingRate=1.0, learningDecay=0.01
    ).fit(vectorise(partitioned_df))
    expected_mixtures = [
        row.topicDistribution.toArray()
        for row in mllib_model.transform(vectorise(inference_df))
        .orderBy("id")
        .collect()
    ]
    np.testing.assert_allclose(
        model.weights, mllib_model.topicsMatrix().toArray(), rtol=1e-6
    )
    np.testing.assert_allclose(
        model.prior, mllib_model.estimatedDocConcentration().toArray(), rtol=1e-6
    )
    np.testing.assert_allclose(actual_mixtures, expected_mixtures, rtol=1e-6)


def test_mixture_inference_uses_arrow_batches_without_shuffle(spark):
    texts_df = create_topic_texts_df(spark, 30).repartition(2).localCheckpoint()
    plan = get_query_plan(
        topics.fit_topics(
            texts_df, "id", "terms", n_topics=3, seed=7, n_passes=1
        ).with_mixture(texts_df)
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "UDF(" not in plan
        and "Exchange" not in plan
    )


def test_inference_step_count_is_independent_of_batch_size():
    inference = topic_mixtures.VariationalInference(
        np.array([[0.7, 0.2], [0.3, 0.8]]), np.full(2, 0.5), np.ones(2)
    )

    def count_steps(n_texts):
        with patch.object(
            topic_mixtures, "_assignment", wraps=topic_mixtures._assignment
        ) as assignment_spy:
            inference.mixtures(np.tile([0, 1, 1], n_texts), np.full(n_texts, 3))
        return assignment_spy.call_count

    assert count_steps(1_000) == count_steps(1) > 1
