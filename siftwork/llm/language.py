"""Nearest-centroid language identification on TF-IDF character n-grams, with multiple centroids per language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, floor
from pyspark.sql.pandas.types import from_arrow_type

from siftwork.llm.batches import (
    CodePointEncoder,
    slice_by_bytes,
    limit_arrow_batch_size,
)
from siftwork.llm.samples import sample_texts

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)
_FEATURE_BITS = 14
_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ROWS_PER_BATCH = 64
_KMEANS_ITERATIONS = 10


def _count_ngrams(texts: pa.Array, encoder: CodePointEncoder) -> Iterator[np.ndarray]:
    """Yield count matrices of hashed n-grams over letters and word separators, one row per text in input order."""
    for chunk in slice_by_bytes(texts):
        symbols, offsets = encoder.encode(chunk)
        # Collapse each run of non-letters into one separator so that digits and symbols carry no weight.
        keep_indices = np.flatnonzero(
            np.concatenate([[True], (symbols[1:] | symbols[:-1]) != 0])
        )
        symbols = symbols[keep_indices].view(np.uint32)
        offsets = np.searchsorted(keep_indices, offsets, side="right") - 1
        ngram_ids, hashes = [], np.zeros(len(symbols) + 1, np.uint32)
        for shift in range(_MAX_NGRAM_SIZE):
            hashes = (
                (hashes[:-1] ^ (hashes[:-1] >> 15)) + symbols[shift:] + np.uint32(1)
            ) * _HASH_MULTIPLIER
            ngram_ids.append(hashes >> (32 - _FEATURE_BITS))
        spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
        for first_row in range(0, len(spans), _ROWS_PER_BATCH):
            counts = np.zeros(
                (
                    len(batch_spans := spans[first_row : first_row + _ROWS_PER_BATCH]),
                    _FEATURES,
                ),
                np.float32,
            )
            for row, (start, stop) in enumerate(batch_spans):
                if start < stop:
                    feature_ids = [
                        ids[start : stop + 1 - shift]
                        for shift, ids in enumerate(ngram_ids)
                    ]
                    counts[row] = np.bincount(
                        np.concatenate(feature_ids), minlength=_FEATURES
                    )
            yield counts


def _build_letter_encoder() -> CodePointEncoder:
    return CodePointEncoder(r"\pL")


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors. Square-root scaling keeps a repeated word from dominating a text."""
    return _l2_normalise(np.sqrt(counts) * idf)


def _fit_spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return spherical k-means centroids, initialised from quantile bins of distance to the mean."""
    clusters = (
        np.argsort(np.argsort(vectors @ vectors.mean(axis=0), kind="stable"))
        * n_clusters
        // len(vectors)
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _l2_normalise(
            (clusters == np.unique(clusters)[:, None]).astype(np.float32) @ vectors
        )
        clusters = (vectors @ centroids.T).argmax(axis=1)
    return centroids


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalised ``centroids`` labelled by ``languages``. Model size depends only on the number of languages."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    # Expected cosine similarity per language, as a function of the log of a text's distinct n-gram count.
    usual_cosines: dict[str, tuple[list[float], list[float]]]

    def nearest(
        self, texts: pa.Array, encoder: CodePointEncoder
    ) -> Iterator[tuple[str, float, float]]:
        """Yield (nearest centroid's language, cosine similarity, log distinct n-gram count) for each text."""
        for counts in _count_ngrams(texts, encoder):
            log_sizes = np.log2(1 + np.count_nonzero(counts, axis=1))
            for cosines, log_size in zip(
                _compute_tfidf(counts, self.idf) @ self.centroids.T, log_sizes.tolist()
            ):
                if log_size and self.languages:
                    yield self.languages[cosines.argmax()], min(
                        round(float(cosines.max()), 4), 1.0
                    ), log_size
                else:
                    yield UNDETERMINED, 0.0, log_size

    def identify(self, text: Column | str, tolerance: float = 0.5) -> Column:
        """Return the predicted ``lang``, cosine similarity ``score`` and ``rejected`` flag for each full text.

        Short texts are far from every centroid, so a text is rejected if its score is below ``tolerance`` times the
        expected score for its size and language. Null texts and texts without letters are labelled "und" with
        score 0 and rejected. A model with no languages labels all other texts "und" too, but accepts them.
        Ties between languages are broken alphabetically.
        """

        def build_prediction(
            language: str, cosine: float, log_size: float
        ) -> tuple[str, float, bool]:
            expected_cosine = np.interp(
                log_size, *self.usual_cosines.get(language, ([0], [0]))
            )
            return (
                language,
                cosine,
                bool(not log_size or cosine < tolerance * expected_cosine),
            )

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _build_letter_encoder()
            for texts in batches:
                yield pa.array(
                    [
                        build_prediction(*match)
                        for match in self.nearest(texts, encoder)
                    ],
                    _PREDICTION_TYPE,
                )

        return identify_language(text)


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _build_letter_encoder()
        totals = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            totals[_FEATURES] += len(batch)
            for counts in _count_ngrams(batch["text"], encoder):
                totals[:_FEATURES] += np.count_nonzero(counts, axis=0)
        yield pa.record_batch(
            {"feature": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, n bigint"
    )
    totals = np.zeros(_FEATURES + 1)
    for feature, total in partial_counts_df.groupBy("feature").sum("n").collect():
        totals[feature] = total
    return (1 + np.log((1 + totals[_FEATURES]) / (1 + totals[:_FEATURES]))).astype(
        np.float32
    )


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, centroids_per_language: int
) -> tuple[list[str], np.ndarray]:
    def cluster_language(rows: pa.Table) -> pa.Table:
        texts = rows["text"].combine_chunks().sort()
        vectors = np.concatenate(
            [
                _compute_tfidf(counts, idf)
                for counts in _count_ngrams(texts, _build_letter_encoder())
            ]
        )
        centroids = [
            centroid.tobytes()
            for centroid in _fit_spherical_kmeans(vectors, centroids_per_language)
        ]
        return pa.table(
            {"label": rows["label"][: len(centroids)], "centroid": centroids}
        )

    rows = sorted(
        sample_df.groupBy("label")
        .applyInArrow(cluster_language, "label string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(b"".join(row.centroid for row in rows), np.float32)
    return [row.label for row in rows], centroids.reshape(-1, _FEATURES)


def _compute_rejection_curves(
    labelled_df: DataFrame, model: LanguageModel
) -> dict[str, tuple[list[float], list[float]]]:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _build_letter_encoder()
        for batch in filter(len, batches):
            columns = zip(*model.nearest(batch["text"], encoder))
            yield pa.record_batch(
                [pa.array(column) for column in columns], ["lang", "cosine", "size"]
            )

    scored_df = labelled_df.select("text").mapInArrow(
        score_batches, "lang string, cosine double, size double"
    )
    size_bins_df = scored_df.groupBy("lang", floor("size")).agg(
        F.round(avg("size"), 3), F.round(avg("cosine"), 3)
    )
    curves = defaultdict(lambda: ([0.0], [0.0]))
    for language, _, log_size, cosine in sorted(size_bins_df.collect()):
        curves[language][0].append(log_size)
        curves[language][1].append(cosine)
    return dict(curves)


def fit_language_model(
    documents: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 800,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``. No other column is read.

    Document frequencies and rejection curves are computed from all such rows. Centroids are fitted on at most
    ``sample_per_language`` distinct, untruncated texts per language, regardless of its share of the corpus.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages, to bound the size of the model sent to each task.
    """
    labelled_df = documents.select(col("lang").alias("label"), "text").dropna()
    if documents.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    labelled_df = limit_arrow_batch_size(labelled_df.where(col("text").rlike(r"\p{L}")))
    idf = _compute_idf(labelled_df)
    sample_df = sample_texts(labelled_df, sample_per_language)
    model = LanguageModel(
        idf, *_fit_centroids(sample_df, idf, centroids_per_language), usual_cosines={}
    )
    return replace(model, usual_cosines=_compute_rejection_curves(labelled_df, model))
