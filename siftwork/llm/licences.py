"""Licence notice detection using a positional inverted index of each template's rarest words."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from siftwork.llm.batches import (
    slice_by_bytes,
    limit_arrow_batch_size,
    from_utf8_buffer,
    to_utf8_buffer,
)
from siftwork.llm.licence_templates import MARKER_PHRASES, NOTICE_TEMPLATES

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})
# Word characters are ASCII letters, ASCII digits and all non-ASCII characters. Only A to Z are lower-cased.
_WORD_BYTES = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalnum() for byte in range(128)]
    + [*range(128, 256)],
    "u1",
)
_SLICE_BYTES = 1 << 20
_NUM_ANCHORS = 4


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenise the texts, returning a flat array of words and each text's offsets into it."""
    data, offsets = to_utf8_buffer(texts)
    normalised = _WORD_BYTES.take(data)
    is_word_byte = normalised != 0
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = normalised[is_word_byte]
    words = from_utf8_buffer(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise like ``_words``, but return vocabulary ids, with -1 for out-of-vocabulary words."""
    words, offsets = _words(texts)
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy(), offsets


def _count_document_frequencies(
    documents: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each vocabulary word and the total document count."""
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            counts[vocab_size] += len(batch)
            for texts in slice_by_bytes(batch["text"], _SLICE_BYTES):
                word_ids, offsets = _encode_words(texts, vocabulary)
                in_vocab = np.flatnonzero(word_ids >= 0)
                pairs = np.unique(
                    np.searchsorted(offsets, in_vocab, side="right") * vocab_size
                    + word_ids[in_vocab]
                )
                counts[:vocab_size] += np.bincount(
                    pairs % vocab_size, minlength=vocab_size
                )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "n": counts})

    partial_counts = limit_arrow_batch_size(documents.select("text")).mapInArrow(
        count_partition, "word bigint, n bigint"
    )
    totals = dict(partial_counts.groupBy("word").sum("n").collect())
    return np.array(
        [totals.get(word_id, 0) for word_id in range(vocab_size)]
    ), totals.get(vocab_size, 0)


@dataclass(frozen=True)
class _Template:
    label: str
    words: list[int]
    weights: list[float]
    key_phrases: list[range]
    # Positions of key-phrase words, rarest first. Every match must contain them, so the index has no false negatives.
    anchors: list[int]

    @classmethod
    def parse(
        cls, label: str, template_text: str, vocabulary: pa.Array, idf: np.ndarray
    ) -> _Template:
        word_ids, offsets = _encode_words(
            pa.array(re.split("[{}]", template_text)), vocabulary
        )
        phrases = [
            range(start, stop)
            for start, stop in zip(offsets[1::2], offsets[2::2])
            if start < stop
        ]
        if not phrases:
            raise ValueError(f"A template for {label} has no key phrase")
        positions_by_idf = np.argsort(-idf[word_ids], kind="stable").tolist()
        anchors = [
            pos for pos in positions_by_idf if any(pos in phrase for phrase in phrases)
        ][:_NUM_ANCHORS]
        return cls(label, word_ids.tolist(), idf[word_ids].tolist(), phrases, anchors)

    def score(self, window: list[int], slack: int) -> float:
        """Return the fraction of the template's weight matched in a window that starts ``slack`` words before it.

        The score is 0 unless every key phrase appears contiguously in the window.
        """
        for phrase in self.key_phrases:
            expected = self.words[phrase.start : phrase.stop]
            shifts = [slack] if self.anchors[0] in phrase else range(2 * slack + 1)
            if all(
                window[phrase.start + shift : phrase.stop + shift] != expected
                for shift in shifts
            ):
                return 0.0
        matched = (
            word_id in window[pos : pos + 2 * slack + 1]
            for pos, word_id in enumerate(self.words)
        )
        return sum(
            weight for weight, is_matched in zip(self.weights, matched) if is_matched
        ) / sum(self.weights)


class LicenceIndex:
    """An inverted index of licence templates, keyed by their words with the lowest document frequency."""

    def __init__(self, vocabulary: pa.Array, templates: list[_Template]):
        self._vocabulary = vocabulary
        self._templates = templates
        self._postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            for anchor_pos in template.anchors:
                self._postings[template.words[anchor_pos]].append(
                    (template_id, anchor_pos)
                )
        # The extra trailing entry handles the id -1 of out-of-vocabulary words.
        self._is_anchor = np.isin(np.arange(len(vocabulary) + 1), list(self._postings))
        rarest_word_ids = [
            template.words[template.anchors[0]] for template in templates
        ]
        self._is_rarest = np.isin(np.arange(len(vocabulary) + 1), rarest_word_ids)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        templates: Sequence[tuple[str, str]] = MARKER_PHRASES + NOTICE_TEMPLATES,
    ) -> LicenceIndex:
        """Index (label, text) templates, weighting words by inverse document frequency across all ``documents``.

        Only one count per template word is shuffled, so the index size depends only on the templates.
        """
        vocabulary = _words(pa.array([text for _, text in templates], pa.string()))[
            0
        ].unique()
        frequencies, n_documents = _count_document_frequencies(documents, vocabulary)
        idf = 1 + np.log((1 + n_documents) / (1 + frequencies))
        return cls(
            vocabulary,
            [
                _Template.parse(label, text, vocabulary, idf)
                for label, text in templates
            ],
        )

    def _candidates(
        self, word_ids: np.ndarray, slack: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (template id, start position) wherever all of a template's anchors align within ``slack`` words."""
        positions = np.flatnonzero(self._is_anchor[word_ids])
        hits = {
            (template_id, anchor_pos, text_pos - anchor_pos)
            for text_pos, word_id in zip(
                positions.tolist(), word_ids[positions].tolist()
            )
            for template_id, anchor_pos in self._postings[word_id]
        }
        for template_id, anchor_pos, start in hits:
            rarest, *others = self._templates[template_id].anchors
            nearby = range(start - slack, start + slack + 1)
            if anchor_pos == rarest and all(
                any((template_id, other, pos) in hits for pos in nearby)
                for other in others
            ):
                yield template_id, start

    def _matches(
        self, word_ids: np.ndarray, min_score: float, slack: int
    ) -> list[tuple]:
        matches = []
        for template_id, start in self._candidates(word_ids, slack):
            template = self._templates[template_id]
            window_start = start - slack
            window_stop = start + len(template.words) + slack
            window = [-1] * max(-window_start, 0) + word_ids[
                max(window_start, 0) : window_stop
            ].tolist()
            if (score := template.score(window, slack)) and score >= min_score:
                matches.append((template.label, template_id, max(start, 0), score))
        return sorted(matches, key=lambda match: (match[2], match[1]))

    def scan(
        self, text: Column | str, min_score: float = 0.7, slack: int = 4
    ) -> Column:
        """Scan each full text and return ``n_words`` and all ``matches`` (label, template id, start word, score).

        A match must contain every key phrase of its template and at least ``min_score`` of the template's weight,
        with each word within ``slack`` words of its expected position. Matches may overlap. Null and empty texts
        have no words and no matches.
        """

        @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
        def scan_licences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in slice_by_bytes(batch, _SLICE_BYTES):
                    word_ids, offsets = _encode_words(texts, self._vocabulary)
                    matches = [[]] * len(texts)
                    for row in np.unique(
                        np.searchsorted(
                            offsets, np.flatnonzero(self._is_rarest[word_ids]), "right"
                        )
                        - 1
                    ):
                        matches[row] = self._matches(
                            word_ids[offsets[row] : offsets[row + 1]], min_score, slack
                        )
                    yield pa.array(
                        list(zip(np.diff(offsets).tolist(), matches)), _SCAN_RESULT_TYPE
                    )

        return scan_licences(text)
