"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two texts are connected by an edge if they share an LSH bucket in any band and their exact weighted Jaccard similarity
meets the threshold. A duplicate class is a connected component of that graph. A pair within a bucket is skipped only
if it is already known to be connected, but candidate pairs are never materialised:

1. Exact duplicates are collapsed into one text.
2. Each text is verified against its pivot, the best-connected text that it shares a bucket with. This resolves a
   cluster of near duplicates in linear time, regardless of its size.
3. Unresolved pairs are compared in tiles of two size-bounded blocks, which emit only spanning edges.

Every join on a bucket, pivot, class or text is salted, since any of these keys may be heavily skewed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from siftwork.llm.components import find_connected_components
from siftwork.llm.shingles import ShingleWeights
from siftwork.llm.tables import filter_by_document_keys, text_key
from siftwork.llm.weighted_minhash import WeightedMinHashSampler, WeightedSets
from siftwork.operators.bounded import MAX_NARROW_ROWS, checkpoint_for_join
from siftwork.operators.joins import salt_skewed_keys, with_parent
from siftwork.sources.storage import checkpoint

# Per-row overhead added to each text's size when sizing blocks. It caps the row count in blocks of short texts.
_ROW_BYTES = 2048
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityRules:
    """Near-duplicate detection settings. The default bands give 99.8% recall for pairs exactly at the threshold.

    ``block_bytes`` and ``max_broadcast_rows`` only affect performance and never change the resulting classes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rare_share: float = 0.001
    n_bands: int = 20
    band_samples: int = 6
    block_bytes: int = 2 << 20
    max_broadcast_rows: int = MAX_NARROW_ROWS


def _compute_lsh_bands(weights: ShingleWeights, rules: SimilarityRules) -> Column:
    @arrow_udf("array<bigint>")
    def minhash_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sampler = WeightedMinHashSampler(rules.n_bands * rules.band_samples)
        for texts in batches:
            bands = [
                sampler.bands(*weighted_set, rules.n_bands)
                for weighted_set in weights.weighted(texts)
            ]
            yield pa.array(bands, pa.list_(pa.int64()))

    return minhash_bands("text")


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts. ``company`` is the total size of a text's shared buckets."""
    members = texts.select(explode("bands").alias("bucket"), "text_no")
    collisions = with_parent(
        members,
        members.groupBy("bucket").count().filter("count > 1").hint("shuffle_hash"),
        "bucket",
    )
    return collisions.select(
        "bucket",
        "text_no",
        F.sum("count").over(Window.partitionBy("text_no")).alias("company"),
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    bucket_pivots = members.groupBy("bucket").agg(
        F.max(struct("company", "text_no")).alias("best")
    )
    return (
        with_parent(members, bucket_pivots, "bucket")
        .groupBy("text_no")
        .agg(F.max("best")["text_no"].alias("pivot"))
    )


def _join_texts(
    candidates: DataFrame, documents: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return text_no, bands and text for each candidate, reading the text from the first document that has it."""
    candidates = checkpoint_for_join(
        candidates.select("text_no", "bands", "first_id", "text_key"),
        rules.max_broadcast_rows,
    )
    join_condition = col("doc_id").eqNullSafe(col("first_id")) & (
        text_key() == col("text_key")
    )
    return (
        documents.join(candidates, join_condition)
        .select("text_no", "bands", "text")
        .dropDuplicates(["text_no"])
    )


def _assign_blocks(
    texts: DataFrame, group_cols: list[str], rules: SimilarityRules
) -> DataFrame:
    """Hash-partition each group of texts into as many blocks as its size requires.

    Return each text_no with a ``block`` struct of its group (``camp``) and partition number (``part``).
    """
    sizes = texts.groupBy(*group_cols).agg(
        ceil(F.sum(col("n_bytes") + _ROW_BYTES) / rules.block_bytes).alias("n_parts")
    )
    part = pmod(xxhash64("text_no"), "n_parts").alias("part")
    block = struct(struct(*group_cols, "n_parts").alias("camp"), part)
    texts, all_salts = salt_skewed_keys(texts.select("text_no", *group_cols), "pivot")
    return texts.join(
        sizes.withColumn("_salt", all_salts), [*group_cols, "_salt"]
    ).select("text_no", block.alias("block"))


def _build_pivot_tiles(candidates: DataFrame, rules: SimilarityRules) -> DataFrame:
    """Build tiles that each contain a pivot and one block of the texts assigned to it."""
    non_pivots = _assign_blocks(candidates.filter("text_no != pivot"), ["pivot"], rules)
    sides = posexplode(array("block.camp.pivot", "text_no")).alias("party", "text_no")
    return non_pivots.select(col("block").alias("tile"), sides).distinct()


def _build_unresolved_tiles(
    candidates: DataFrame,
    members: DataFrame,
    pivot_edges: DataFrame,
    rules: SimilarityRules,
) -> DataFrame:
    """Build tiles that cover every pair of texts in a bucket, except pairs already resolved to the same pivot."""
    matched = pivot_edges.select(col("right").alias("text_no"), "left")
    is_resolved = isnotnull("left") | (col("text_no") == col("pivot"))
    flagged = candidates.join(matched, "text_no", "left").withColumn(
        "settled", is_resolved
    )
    member_blocks = checkpoint(
        members.join(
            _assign_blocks(flagged, ["pivot", "settled"], rules), "text_no"
        ).drop("company")
    )
    groups = member_blocks.select("bucket", col("block.camp").alias("camp")).distinct()
    unresolved = (
        with_parent(member_blocks, groups, "bucket")
        .filter("NOT (camp = block.camp AND camp.settled)")
        .drop("bucket")
    )
    comparisons = unresolved.distinct().withColumn(
        "part", explode(sequence(lit(0), col("camp.n_parts") - 1))
    )
    block = col("block")
    other_block = struct("camp", "part")
    side = when(block == other_block, col("text_no")).otherwise(
        (block < other_block).cast("long")
    )
    tile = array(least(block, other_block), greatest(block, other_block))
    return comparisons.select(tile.alias("tile"), side.alias("party"), "text_no")


def _verified_links(
    tiles: DataFrame, texts: DataFrame, weights: ShingleWeights, rules: SimilarityRules
) -> DataFrame:
    """Return spanning edges (``left``, ``right``) that connect the similar texts in each tile.

    Texts are compared only if they share a bucket and are on different sides of the tile, as given by ``party``.
    """

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("party")
        text_ids = tile["text_no"].to_numpy()
        sides = tile["party"].to_numpy()
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        shingle_sets = WeightedSets(
            list(weights.weighted(tile["text"].combine_chunks()))
        )
        components = np.arange(len(tile))
        left = []
        right = []
        for row, start in enumerate(
            np.searchsorted(sides, sides[sides < sides[-1]], side="right")
        ):
            candidates = start + np.flatnonzero(
                (components[start:] != components[row])
                & (bands[start:] == bands[row]).any(axis=1)
            )
            matches = candidates[
                shingle_sets.jaccard(row, candidates)
                >= rules.threshold - _ROUNDING_TOLERANCE
            ]
            if len(matches):
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                components[np.isin(components, matched_components)] = components[row]
                left += [row] * len(first_indices)
                right += matches[first_indices].tolist()
        return pa.table({"left": text_ids[left], "right": text_ids[right]})

    return (
        tiles.join(texts, "text_no")
        .groupBy("tile")
        .applyInArrow(find_spanning_edges, "left bigint, right bigint")
    )


def _find_duplicate_edges(
    documents: DataFrame,
    texts: DataFrame,
    weights: ShingleWeights,
    rules: SimilarityRules,
) -> DataFrame:
    members = checkpoint(_find_candidate_buckets(texts))
    candidates = checkpoint(texts.join(_select_pivots(members), "text_no"))
    candidate_texts = checkpoint(_join_texts(candidates, documents, rules))
    pivot_edges = checkpoint(
        _verified_links(
            _build_pivot_tiles(candidates, rules), candidate_texts, weights, rules
        )
    )
    unresolved_tiles = _build_unresolved_tiles(candidates, members, pivot_edges, rules)
    return pivot_edges.union(
        _verified_links(unresolved_tiles, candidate_texts, weights, rules)
    )


def _assign_duplicate_classes(
    documents: DataFrame, rules: SimilarityRules
) -> DataFrame:
    """Return each row's doc_id and text_key, with those of its class's canonical document in ``first``."""
    documents = documents.select("doc_id", "text")
    weights = ShingleWeights.fit(documents, rules.shingle_words, rules.rare_share)
    signature_cols = {
        "text_key": text_key(),
        "n_bytes": octet_length("text"),
        "bands": _compute_lsh_bands(weights, rules),
    }
    signatures = checkpoint(documents.withColumns(signature_cols).drop("text"))
    texts = signatures.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"),
        first("n_bytes").alias("n_bytes"),
        first("bands").alias("bands"),
    )
    texts = checkpoint(texts.withColumn("text_no", monotonically_increasing_id()))

    roots = find_connected_components(
        _find_duplicate_edges(documents, texts, weights, rules)
    ).withColumnRenamed("node", "text_no")
    sort_key = struct(
        isnull("first_id").alias("lacks_id"),
        col("first_id").alias("doc_id"),
        "text_key",
    )
    root = coalesce("root", "text_no").alias("root")
    text_roots = checkpoint(
        texts.join(roots, "text_no", "left").select(root, sort_key.alias("own"))
    )
    canonical_keys = text_roots.groupBy("root").agg(F.min("own").alias("first"))
    # Hex-encode the key because Spark can find frequent values in string columns, but not in binary columns.
    classes = with_parent(text_roots, canonical_keys, "root").select(
        F.hex("own.text_key").alias("digest"), "first"
    )
    return with_parent(
        signatures.select("doc_id", "text_key", F.hex("text_key").alias("digest")),
        classes,
        "digest",
    )


def find_near_duplicate_classes(
    documents: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Return the doc_id and ``class_id`` of every input row, where ``class_id`` is the lowest doc_id in its class.

    A text with no words is grouped only with its exact duplicates, and null is treated as empty. Repeated rows count
    as exact duplicates. Rows with a null doc_id are included; a class containing only such rows has a null id.
    """
    return _assign_duplicate_classes(documents, rules).select(
        "doc_id", col("first.doc_id").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, rules: SimilarityRules = SimilarityRules()
) -> DataFrame:
    """Keep the row with the lowest doc_id in each class from ``find_near_duplicate_classes``, with all its columns.

    Ties between different texts go to the lower digest. Among rows with the same id and text, an arbitrary one is kept.
    """
    is_canonical = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_key") == col("first.text_key")
    )
    key_counts = (
        _assign_duplicate_classes(documents, rules)
        .groupBy("doc_id", "text_key", is_canonical.alias("is_first"))
        .count()
    )
    duplicate_keys = checkpoint(key_counts.filter("count > 1 OR NOT is_first"))
    unique_documents = filter_by_document_keys(
        documents, duplicate_keys, "left_anti", rules.max_broadcast_rows
    )
    repeated_canonical_keys = duplicate_keys.filter("is_first")
    if not repeated_canonical_keys.count():
        return unique_documents
    deduplicated = filter_by_document_keys(
        documents, repeated_canonical_keys, "left_semi", rules.max_broadcast_rows
    ).dropDuplicates(["doc_id", "text"])
    return unique_documents.union(deduplicated)
