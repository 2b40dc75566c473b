"""Test that results are recomputed identically after executors lose their shuffle output and cached blocks."""

import pytest

from siftwork.plans.cars import queries as cars
from siftwork.plans.shop import matching, selections
from siftwork.plans.tweets import queries as tweets
from tests.support import assert_rows, settings

MULTI_PARTITION_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def drop_shuffle_files_and_caches(spark):
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        selections.customers_sorted,
        matching.customer_order_reconcile,
        tweets.token_sample,
        cars.segments,
    ],
)
def test_result_is_recomputed_identically(spark, sample_dir, query):
    with settings(spark, MULTI_PARTITION_SHUFFLE_CONF):
        result = query(spark, sample_dir)
        expected = result.collect()
        drop_shuffle_files_and_caches(spark)
        assert_rows(result, expected)
