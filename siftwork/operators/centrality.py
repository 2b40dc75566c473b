"""TextRank (Mihalcea and Tarau, 2004): the centrality of each term in its group's co-occurrence graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from siftwork.operators.bounded import MAX_NARROW_ROWS, broadcast_if_small
from siftwork.operators.joins import salt_skewed_keys
from siftwork.session import shuffle_partitions
from siftwork.sources.storage import checkpoint, persisted

# A graph with this many links takes about 300 MB in a Python worker.
MAX_LINKS_PER_TASK = 2_000_000

_CHECKPOINT_INTERVAL = 6


def build_cooccurrence_links(
    df: DataFrame, group_col: str, terms_col: str
) -> DataFrame:
    """Count how often each pair of distinct terms ``low`` < ``high`` is adjacent in each group, as ``weight``."""
    bigrams_df = df.select(
        group_col, terms_col, posexplode(terms_col).alias("place", "term")
    ).select(group_col, "term", get(terms_col, col("place") + 1).alias("next"))
    return (
        bigrams_df.filter(col("term") != col("next"))
        .groupBy(
            group_col,
            least("term", "next").alias("low"),
            greatest("term", "next").alias("high"),
        )
        .agg(count("*").alias("weight"))
    )


def _rank_in_tasks(
    links_df: DataFrame, group_col: str, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration on each group's graph within a single task."""

    def rank_graph(graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*graph["low"].chunks, *graph["high"].chunks]
        ).dictionary_encode()
        source = endpoints.indices.to_numpy().astype(np.intp)
        target = np.roll(source, len(graph))
        weight = np.tile(graph["weight"].to_numpy(), 2)
        n_links = np.bincount(source, weight)
        n_terms = len(n_links)
        transition_weight = damping * weight / n_links[source]
        score = np.full(n_terms, 1 / n_terms)
        max_change = np.inf
        while max_change > tolerance:
            prev_score = score
            score = (1 - damping) / n_terms + np.bincount(
                target, transition_weight * score[source]
            )
            max_change = np.max(np.abs(score - prev_score) / score)
        columns = [
            pa.repeat(graph[group_col][0], n_terms),
            endpoints.dictionary,
            n_links.astype(np.int64),
            score,
        ]
        return pa.table(columns, [group_col, "term", "n_links", "score"])

    schema = f"{links_df.select(group_col).schema.toDDL()}, term string, n_links bigint, score double"
    return links_df.groupBy(group_col).applyInArrow(rank_graph, schema)


def _rank_by_joins(
    links_df: DataFrame, group_col: str, damping: float, tolerance: float
) -> DataFrame:
    """Run distributed power iteration on all graphs, with a join and an aggregation per iteration.

    Scores start at each term's normalised weighted degree. To avoid skew, the edges of high-degree terms stay spread
    across tasks: a small score table is broadcast, and a large one is joined on salted keys.
    """
    directed_edges = array(
        struct(col("low").alias("term"), col("high").alias("target")),
        struct(col("high").alias("term"), col("low").alias("target")),
    )
    node_keys = [group_col, "term"]
    edges_df = links_df.select(group_col, inline(directed_edges), "weight")
    degrees_df = edges_df.groupBy(*node_keys).agg(F.sum("weight").alias("n_links"))
    graph_sizes_df = degrees_df.groupBy(group_col).agg(
        count("*").alias("n_terms"), F.sum("n_links").alias("all_links")
    )
    initial_score = (col("n_links") / col("all_links")).alias("score")
    scores_df = checkpoint(
        degrees_df.join(broadcast_if_small(graph_sizes_df), group_col).select(
            *node_keys, "n_links", "n_terms", initial_score
        )
    )

    join_keys, all_salts = node_keys, None
    if scores_df.count() > MAX_NARROW_ROWS:
        join_keys, (edges_df, all_salts) = [*node_keys, "_salt"], salt_skewed_keys(
            edges_df, "term"
        )
        edges_df = edges_df.repartition(
            shuffle_partitions(links_df.sparkSession), *join_keys
        )

    def update_scores(current_df: DataFrame) -> DataFrame:
        source_scores_df = (
            broadcast(current_df)
            if all_salts is None
            else current_df.withColumn("_salt", all_salts)
        )
        incoming_score = F.sum(col("score") * col("weight") / col("n_links"))
        score = ((1 - damping) / F.max("n_terms") + damping * incoming_score).alias(
            "score"
        )
        # The graph is undirected, so a term's weighted in-degree equals its weighted out-degree.
        grouped_by_target = edges_df.join(source_scores_df, join_keys).groupBy(
            group_col, col("target").alias("term")
        )
        return grouped_by_target.agg(
            F.sum("weight").alias("n_links"), F.max("n_terms").alias("n_terms"), score
        )

    with persisted(edges_df):
        max_change = np.inf
        while max_change > tolerance:
            prev_scores_df = scores_df
            for _ in range(_CHECKPOINT_INTERVAL):
                scores_df = update_scores(scores_df)
            scores_df = checkpoint(scores_df)
            changes_df = (
                scores_df.union(prev_scores_df)
                .groupBy(*node_keys)
                .agg((1 - F.min("score") / F.max("score")).alias("change"))
            )
            max_change = changes_df.agg(F.max("change")).first()[0]
    return scores_df.select(*node_keys, "n_links", "score")


def text_rank(
    links_df: DataFrame,
    group_col: str,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return each linked ``term`` with its total link weight ``n_links`` and a ``score``; scores sum to 1 per group.

    Iteration stops when no score's relative change exceeds ``tolerance``. The links of each group are counted
    first: a graph within ``max_links_per_task`` is ranked in a single task, which saves dozens of shuffles,
    and larger graphs are distributed across the cluster. The group column must not be null.
    """
    links_df = checkpoint(links_df)
    large_groups_df = broadcast_if_small(
        links_df.groupBy(group_col)
        .count()
        .filter(col("count") > max_links_per_task)
        .select(group_col)
    )
    if large_groups_df.isEmpty():
        return _rank_in_tasks(links_df, group_col, damping, tolerance)
    return _rank_in_tasks(
        links_df.join(large_groups_df, group_col, "left_anti"),
        group_col,
        damping,
        tolerance,
    ).union(
        _rank_by_joins(
            links_df.join(large_groups_df, group_col, "left_semi"),
            group_col,
            damping,
            tolerance,
        )
    )
