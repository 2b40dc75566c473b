"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from siftwork.operators.joins import with_parent
from siftwork.sources.storage import checkpoint


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return with_parent(edges, grandparents, "parent", "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    node_to_relink = when(col("parent") == col("lowest"), col("node")).otherwise(
        col("parent")
    )
    return (
        with_parent(edges, _get_min_parents(edges), "node")
        .select(node_to_relink, "lowest")
        .toDF("node", "parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    is_inner = ((F.max("is_child") == 1) & (count("*") > 1)).alias("is_inner")
    return endpoints.groupBy("end").agg(is_inner).filter("is_inner").count() == 0


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges between ``left`` and ``right``, map each ``node`` to its ``root``, the smallest node in its component.

    Roots have no row of their own. The iteration count is logarithmic in practice, even for long chains. No step
    collects a node's neighbours: minima use partial aggregation, and the edges of high-degree nodes are salted.
    """
    edges = pairs.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("parent")
    )
    edges = checkpoint(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges.withColumnRenamed("parent", "root")
