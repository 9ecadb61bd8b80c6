"""Split batches of texts into dictionary-encoded words, so that expensive steps run once per distinct word."""

import string
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import translate

from tillflow.llm.ragged import RaggedArray

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with evenly distributed bits, for polynomial hashes modulo 2**64.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's word indices and the vocabulary they refer to."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    words = RaggedArray.of(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    # Leading or trailing whitespace produces an empty string.
    empty_index = encoded.dictionary.index("").as_py()
    return (
        words if empty_index < 0 else words.where(words.values != empty_index)
    ), encoded.dictionary


def normalize_code_points(words: pa.Array, categories: str) -> RaggedArray:
    """Return each word's lowercase code points, zero-terminated. Those outside the Unicode `categories` become 0."""
    utf8 = RaggedArray.of_bytes(words)
    text = np.insert(utf8.values, utf8.offsets[1:], 0).tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lookup[code_points] = 1
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in categories
            else 0
        )
        for character in map(chr, distinct_code_points.tolist())
    ]
    return RaggedArray.of(lookup[code_points], pc.utf8_length(words).to_numpy() + 1)


def ngram_hashes(
    word_hashes: RaggedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, truncated at the row end, and a mask of complete n-grams."""
    remaining = word_hashes.spread(word_hashes.offsets[1:]) - np.arange(
        len(word_hashes.values)
    )
    has_next = remaining[:-1] > 1
    hashes = word_hashes.values.copy()
    for _ in range(ngram_size - 1):
        hashes[:-1] = word_hashes.values[:-1] + hashes[1:] * HASH_BASE * has_next
    return hashes, remaining >= ngram_size


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
