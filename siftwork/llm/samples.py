"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from siftwork.operators.bounded import checkpoint_for_join


def sample_texts(labelled: DataFrame, size: int) -> DataFrame:
    """Uniformly sample at most ``size`` distinct ``text`` values per ``label``.

    Texts are hashed into ``size`` buckets, and the minimum hash in each bucket is selected. The sample is independent
    of row order and duplicates, frequent labels cause no skew, and only the sampled texts are shuffled.
    """
    row_hash = xxhash64("label", "text")
    min_hashes = (
        labelled.groupBy("label", pmod(row_hash, lit(size)))
        .agg(F.min(row_hash).alias("drawn"))
        .select("drawn")
    )
    return (
        labelled.select("label", "text")
        .join(checkpoint_for_join(min_hashes), row_hash == col("drawn"), "left_semi")
        .distinct()
    )
