"""SparkSession setup and the default configuration that the jobs are designed for."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Adaptive query execution splits skewed join partitions and uses runtime statistics to decide on broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Call site capture adds milliseconds of overhead to every Column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return the overrides for local mode: one shuffle partition per core.

    Streaming state and cached DataFrames would otherwise keep Spark's default of 200 partitions.
    """
    return (
        {SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def build_session(
    app_name: str = "siftwork",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the default ``SETTINGS`` and any overrides in ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_missing_settings(spark, get_local_settings(spark))
    return spark
