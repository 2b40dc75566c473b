"""Run pretrained tokenizers in Spark tasks, and find split points that do not change a text's tokenization."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from siftwork.llm.batches import (
    SLICE_BYTES,
    slice_by_bytes,
    ragged_indices,
    from_utf8_buffer,
    to_utf8_buffer,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 12 << 20
# Chinese and Japanese commas and full stop.
_CJK_PUNCTUATION = "、，。"
_SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")
_PROBE_TEXT = (
    "It's one of the 12,345 «naïve» tests.\n\n  Twice,  e.g. 漢字 (x_1 = -2) in a row "
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialised with each task so that executors need no local copy."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(
        cls, name: str = DEFAULT_VOCABULARY, folder: str | None = None
    ) -> Vocabulary:
        """Read a Hugging Face ``.json`` or SentencePiece ``.model`` tokenizer, by default from ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model tokenizer")
        return cls(path.read_bytes(), path.suffix == ".model")

    def load(self) -> Tokenizer | SentencePieceProcessor:
        if self.is_sentencepiece:
            return SentencePieceProcessor(model_proto=self.content)
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class LengthEncoder:
    """Counts tokens and splits long texts at single spaces between words, which tokens are not expected to cross.

    Splitting is disabled if it changes the tokenization of a probe text that includes the tokenizer's added tokens.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.load()
        self._is_sentencepiece = vocabulary.is_sentencepiece
        added_tokens = (
            {} if self._is_sentencepiece else self._tokenizer.get_added_tokens_decoder()
        )
        probe = _PROBE_TEXT + "".join(
            f"{token.content} and " for token in added_tokens.values()
        )
        self._can_cut = (
            list(chain(*self._ids(list(self._cut(probe, 1))))) == self._ids([probe])[0]
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return (
            self._encode(texts)
            if self._is_sentencepiece
            else [encoding.ids for encoding in self._encode(texts)]
        )

    def _encode(self, texts: list[str]) -> list:
        if self._is_sentencepiece:
            return self._tokenizer.encode(texts, num_threads=1)
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _cut(self, text: str, part_chars: int) -> Iterator[str]:
        start = 0
        while space := _SINGLE_SPACE.search(text, start + part_chars):
            yield text[start : space.start()]
            # SentencePiece automatically prepends a space to each input.
            start = space.end() if self._is_sentencepiece else space.start()
        yield text[start:]

    def parts(self, text: str, part_chars: int) -> list[str]:
        """Split the text into chunks, each ending at the first safe split point after ``part_chars`` characters."""
        return list(self._cut(text, part_chars)) if self._can_cut else [text]

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(tokens) for tokens in self._encode(texts)]


def _find_multibyte_split_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Find safe split points after the three-byte UTF-8 characters at ``starts``, as needed for most Asian scripts."""
    first, second, third = (
        data[starts + offset].astype(np.int32) for offset in range(3)
    )
    code_points = (first & 0x0F) << 12 | (second & 0x3F) << 6 | (third & 0x3F)
    # All three-byte whitespace characters lie between the Ogham space mark and the ideographic space.
    is_visible = (code_points < 0x1680) | (code_points > 0x3000)
    is_hiragana_or_han = ((code_points >= 0x3041) & (code_points <= 0x3096)) | (
        (code_points >= 0x4E00) & (code_points <= 0x9FA5)
    )
    before_space = np.isin(data.take(starts + 3, mode="clip"), list(b" \n"))
    before_punct = np.append(
        (np.diff(starts) == 3)
        & np.isin(code_points[1:], [*map(ord, _CJK_PUNCTUATION)]),
        False,
    )
    return starts[(is_visible & before_space) | (is_hiragana_or_han & before_punct)] + 3


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level pre-tokenizer is guaranteed to start a new word.

    A new word starts at a space or line feed after non-whitespace, and at a comma or full stop after a letter.
    """
    split_mask = np.zeros(len(data) + 1, bool)
    for start in range(2, len(data), SLICE_BYTES):
        block = data[start - 2 : start + SLICE_BYTES]
        lead = block[:-2]
        prev = block[1:-1]
        curr = block[2:]
        # No two-byte character at or above U+00C0 is whitespace.
        after_visible = ((prev > 0x20) & (prev < 0x7F)) | (
            (lead >= 0xC3) & (lead <= 0xDF)
        )
        after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
        is_space = (curr == ord(" ")) | (curr == ord("\n"))
        is_punct = (curr == ord(",")) | (curr == ord("."))
        split_mask[start : start + len(curr)] = (is_space & after_visible) | (
            is_punct & after_letter
        )
        if lead.max() >= 0xE0 and len(
            three_byte_starts := np.flatnonzero(lead >> 4 == 0xE)
        ):
            split_mask[
                _find_multibyte_split_points(data, start - 2 + three_byte_starts)
            ] = True
    return split_mask


class UnsuitableTokenizerError(ValueError):
    """Raised when a tokenizer does not support word-by-word encoding."""


class IdEncoder:
    """Encodes batches of texts to byte-level BPE token ids, using a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = tokenizer = vocabulary.load()
        pre_tokenizer = getattr(tokenizer, "pre_tokenizer", None)
        is_supported = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if not is_supported or tokenizer.normalizer is not None:
            raise UnsuitableTokenizerError(
                "Only byte-level BPE that neither normalises nor prefixes text will do"
            )
        self._token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            if (
                token.lstrip
                or token.rstrip
                or re.search(rf"[ \n,.{_CJK_PUNCTUATION}]", token.content)
            ):
                raise UnsuitableTokenizerError(
                    f"The added token {token.content!r} reaches across words"
                )
            self._token_bytes[token_id] = len(token.content.encode())
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Encode new words and cache their ids. Per-word token counts are derived from the tokens' byte lengths."""
        ids, counts = [self._ids], [self._counts]
        for word_batch in slice_by_bytes(words, 1 << 13):
            data, offsets = to_utf8_buffer(word_batch)
            # Concatenate adjacent words that the tokenizer will split anyway, which halves its work.
            needs_split = ~_find_safe_split_points(data)[offsets]
            batch = [from_utf8_buffer(data, offsets[needs_split]).to_pylist()]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.diff(
                    np.searchsorted(
                        self._token_bytes[ids[-1]].cumsum(), offsets, side="right"
                    )
                )
            )
        self._ids, self._counts = np.concatenate(ids), np.concatenate(counts)

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, adding any missing words to the cache."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        n_cached = len(self._words)
        merged = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = merged.dictionary
        self._learn(self._words[n_cached:])
        return merged.indices.to_numpy()[n_cached:]

    def _words_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache indices of the words in all texts, and each text's offsets into that array."""
        data, text_offsets = to_utf8_buffer(texts)
        split_points = _find_safe_split_points(data)
        split_points[text_offsets] = True
        split_points = np.flatnonzero(split_points)
        return self._numbers(from_utf8_buffer(data, split_points)), np.searchsorted(
            split_points, text_offsets
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's token ids, identical to encoding the full text without special tokens."""
        word_indices, offsets = self._words_of(texts)
        ids = self._ids
        counts = self._counts
        starts = self._counts.cumsum() - self._counts
        for indices in np.split(word_indices, offsets[1:-1]):
            yield ids[ragged_indices(starts[indices], counts[indices])]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's token count without materialising its ids."""
        word_indices, offsets = self._words_of(texts)
        return np.diff(np.append(0, self._counts[word_indices].cumsum())[offsets])
