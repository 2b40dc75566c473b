import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import count

from siftwork.llm import near_duplicates, queries
from siftwork.llm.components import find_connected_components
from siftwork.llm.near_duplicates import (
    SimilarityRules,
    drop_near_duplicates,
    find_near_duplicate_classes,
)
from siftwork.llm.shingles import ShingleWeights
from siftwork.llm.weighted_minhash import WeightedMinHashSampler, WeightedSets
from siftwork.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, records


def compute_shingle_weights(texts, rare_share=0.001):
    counts_by_text = {}
    for text in texts:
        words = regex.findall(r"[\pL\pM\pN]+", text.lower())
        counts_by_text[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
    doc_freq = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    idf = {
        shingle: 1 + math.log(len(texts) / max(n, rare_share * len(texts)))
        for shingle, n in doc_freq.items()
    }
    return {
        text: {
            shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()
        }
        for text, counts in counts_by_text.items()
    }


def brute_force_clusters(rows):
    rows = [(doc_id, text or "") for doc_id, text in rows]
    weights = compute_shingle_weights([text for _, text in rows])
    inverted_index = defaultdict(list)
    for text, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(text)
    clusters = {text: {text} for text in weights}
    for left, right in {
        pair
        for group in set(map(tuple, inverted_index.values()))
        for pair in combinations(group, 2)
    }:
        intersection = sum(
            min(weights[left][shingle], weights[right][shingle])
            for shingle in weights[left].keys() & weights[right].keys()
        )
        if intersection >= (0.8 - 1e-9) * (
            sum(weights[left].values()) + sum(weights[right].values()) - intersection
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    rows_with_id = [(doc_id, text) for doc_id, text in rows if doc_id is not None]
    return [
        (
            doc_id,
            min(
                (
                    other_id
                    for other_id, other_text in rows_with_id
                    if other_text in clusters[text]
                ),
                default=None,
            ),
        )
        for doc_id, text in rows
    ]


def build_near_duplicate_corpus():
    """Build rows with variants above and below the threshold, chained edits, exact duplicates and a shared passage."""
    base = generate_text(1, 300)
    chain = [generate_text(2, 300)]
    for step in range(25):
        chain.append(edited(chain[-1], 500 + step, 2))
    texts = [edited(base, seed, seed % 9) for seed in range(120)] + chain
    texts += [edited(text, 700 + seed, 1) for seed, text in enumerate(texts[:40])]
    texts += [
        f"{generate_text(3, 100)} {generate_text(1000 + seed, 60)}"
        for seed in range(40)
    ] + [generate_text(4, 50)] * 100
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (950, "One!"),
        (951, generate_text(906, 30_000) + " and more"),
    ]


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row.doc_id, row.text) for row in records(sample_dir, "documents")]
    assert_rows(
        queries.duplicate_classes(spark, sample_dir), brute_force_clusters(rows)
    )


@pytest.mark.parametrize(
    "rules",
    [SimilarityRules(), SimilarityRules(block_bytes=30_000, max_broadcast_rows=0)],
)
def test_clusters_are_independent_of_block_size_and_broadcast_limit(spark, rules):
    rows = build_near_duplicate_corpus()
    assert_rows(
        find_near_duplicate_classes(
            with_conflicting_columns(documents(spark, rows)), rules
        ),
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize(
    "rules", [SimilarityRules(), SimilarityRules(max_broadcast_rows=0)]
)
def test_deduplication_keeps_one_row_per_cluster(spark, rules):
    text = generate_text(1, 200)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (7, text),
        (5, edited(text, 1, 1)),
        (5, edited(text, 2, 1)),
        (None, text),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(df, rules)
    assert deduplicated_df.columns == df.columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (5, 900, 902, 903, 904, 905, 906, 907, 908, 908, None)],
    )


def test_large_cluster_is_verified_with_bounded_tiles_and_linear_work(
    spark, monkeypatch
):
    original_verify = near_duplicates._verified_links
    tile_sizes = []

    def verify_spy(tiles_df, *args):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", verify_spy)
    texts = [f"{generate_text(1, 300)} copy{i}" for i in range(1500)]
    clusters_df = find_near_duplicate_classes(
        documents(spark, texts), SimilarityRules(block_bytes=200_000)
    )
    assert clusters_df.groupBy("class_id").count().collect() == [(0, 1500)]
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 1600


def test_shingle_weights_match_exact_computation(spark):
    texts = [text or "" for _, text in build_near_duplicate_corpus()]
    model = ShingleWeights.fit(documents(spark, texts), rare_share=0.02)
    expected = compute_shingle_weights(texts, 0.02)
    for text, (_, weights) in zip(texts, model.weighted(pa.array(texts)), strict=True):
        assert np.allclose(np.sort(weights), sorted(expected[text].values()))


@pytest.mark.parametrize("size, scale", [(3, 1.0), (200, 1.3), (200, 4.0), (6000, 0.6)])
def test_minhash_collision_rate_approximates_weighted_jaccard(size, scale):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(1500)
    shingles = rng.integers(0, 2**64, size, np.uint64)
    weights = rng.uniform(0.5, 12, size)
    sets = [
        (shingles, weights),
        (
            shingles[size // 5 :],
            (weights * scale * rng.uniform(0.7, 1.3, size))[size // 5 :],
        ),
    ]
    collision_rate = np.mean(sampler.samples(*sets[0]) == sampler.samples(*sets[1]))
    assert collision_rate == pytest.approx(
        WeightedSets(sets).jaccard(0, np.array([1]))[0], abs=0.04
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (7000, 7000),
    ]
    components_df = find_connected_components(
        create_small_dataframe(spark, edges, "left bigint, right bigint")
    )
    assert sorted(components_df.groupBy("root").agg(count("*")).collect()) == [
        (0, 399),
        (1000, 300),
    ]
