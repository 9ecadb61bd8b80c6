"""Batch tokenization from a `tokenizers` definition, with a cache to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillflow.llm.ragged import RaggedArray, chunk_by_size
from tillflow.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Maximum words cached per worker, at about 50 bytes each. Frequent words tend to appear before the cache fills.
CACHED_WORDS = 2_000_000

# Bytes of text converted to Python objects at a time.
_CHUNK_BYTES = 2**18

_WHITESPACE_TEST_TEXT = " It's  a\tprobe:\n\n12 3,4 ?! ' s\x0b\u0301e\x0cÉté\r\n世 界 "


def read_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer's JSON. A bare file name is resolved against the `TOKENIZER_DIR` environment variable."""
    path = path or DEFAULT_TOKENIZER
    resolved_path = (
        Path(path) if os.path.dirname(path) else Path(os.environ["TOKENIZER_DIR"], path)
    )
    return resolved_path.read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace is only a separator, so that encoding word by word matches encoding the whole text."""
    if any(
        len(token.content.split()) != 1
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    word_encoding = tokenizer.encode(
        _WHITESPACE_TEST_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    return (
        word_encoding.ids
        == tokenizer.encode(_WHITESPACE_TEST_TEXT, add_special_tokens=False).ids
    )


class _PreallocatedBuffer:
    """A fixed-capacity row buffer, allocated once to avoid the heap fragmentation caused by resizing arrays."""

    def __init__(self, dtype: type, values_per_row: int):
        self._values = np.empty(CACHED_WORDS * values_per_row, dtype)
        self._offsets = np.zeros(CACHED_WORDS + 1, np.int64)
        self._n_rows = 0

    def rows(self) -> RaggedArray:
        return RaggedArray(
            self._values[: self._offsets[self._n_rows]],
            self._offsets[: self._n_rows + 1],
        )

    def has_room_for(self, more: RaggedArray) -> bool:
        n_values = self._offsets[self._n_rows] + len(more.values)
        return self._n_rows + len(more) < len(self._offsets) and n_values <= len(
            self._values
        )

    def append(self, more: RaggedArray) -> None:
        start = self._offsets[self._n_rows]
        self._values[start : start + len(more.values)] = more.values
        self._offsets[self._n_rows : self._n_rows + len(more) + 1] = (
            start + more.offsets
        )
        self._n_rows += len(more)


class TextEncoder:
    """Encodes texts with `encode_fn`: word by word with caching if the tokenizer allows it, otherwise whole."""

    def __init__(
        self, tokenizer: Tokenizer, encode_fn: Callable[[list[str]], RaggedArray]
    ):
        self._encode = encode_fn
        self._by_word = ignores_whitespace(tokenizer)
        self._known_words = _PreallocatedBuffer(np.uint8, values_per_row=16)
        self._known_ids = _PreallocatedBuffer(np.int32, values_per_row=5)

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        segments, segment_tokens = self._pieces(texts)
        return segments.expanded(segment_tokens)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        segments, segment_tokens = self._pieces(texts)
        return segments.holding(segment_tokens.lengths()[segments.values]).reduce(
            np.add
        )

    def _pieces(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's segment indices and each segment's token ids. A segment is a word or a whole text."""
        if not self._by_word:
            return RaggedArray(
                np.arange(len(texts)), np.arange(len(texts) + 1)
            ), self._encode_all(texts)

        words, vocabulary = split_words(texts)
        vocab_indices = (
            pc.index_in(
                self._known_words.rows().to_bytes(), vocabulary.cast(pa.binary())
            )
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        segment_indices = np.full(len(vocabulary), -1)
        segment_indices[vocab_indices[cache_hits]] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(segment_indices < 0)
        segment_indices[cache_misses] = len(cache_hits) + np.arange(len(cache_misses))

        new_words = vocabulary.take(cache_misses)
        new_ids = self._encode_all(new_words)
        segment_tokens = RaggedArray.stacked(
            [self._known_ids.rows().take(cache_hits), new_ids]
        )
        self._remember(RaggedArray.of_bytes(new_words), new_ids)
        return words.holding(segment_indices[words.values]), segment_tokens

    def _encode_all(self, strings: pa.Array) -> RaggedArray:
        chunks = chunk_by_size(pc.binary_length(strings).to_numpy(), _CHUNK_BYTES)
        return RaggedArray.stacked(
            [
                self._encode(strings[chunk].to_numpy(zero_copy_only=False).tolist())
                for chunk in chunks
            ]
        )

    def _remember(self, words: RaggedArray, ids: RaggedArray) -> None:
        if self._known_words.has_room_for(words) and self._known_ids.has_room_for(ids):
            self._known_words.append(words)
            self._known_ids.append(ids)
