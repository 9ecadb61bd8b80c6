"""Character-level interpolated Kneser-Ney models, stored in sorted hash arrays.

Text is tokenized into runs of lowercased letters. Each letter and end-of-token marker is predicted from the preceding
characters in the same token. Code point 0 serves as both the end-of-token marker and the left padding.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm.ragged import RaggedArray, find_sorted_indices
from tillflow.llm.words import HASH_BASE, normalize_code_points, split_words

# Unigrams back off to a uniform distribution over 2**12 characters.
UNIFORM_BITS = 12.0


@dataclass(frozen=True)
class Ngrams:
    """Character n-grams of a batch of texts, with each distinct word and n-gram stored once."""

    words_of_texts: RaggedArray
    ngrams_of_words: RaggedArray
    characters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Ngrams:
        """Extract the n-gram that ends at each predicted character."""
        words, vocabulary = split_words(texts)
        normalized = normalize_code_points(vocabulary, "LM")
        collapsed = normalized.where(
            (normalized.values != 0) | (np.roll(normalized.values, 1) != 0)
        )
        code_points = collapsed.values

        hashes = code_points.astype(np.uint64)
        multipliers = HASH_BASE * (code_points[:-1] != 0)
        for _ in range(order - 1):
            hashes[1:] = hashes[:-1] * multipliers + code_points[1:]
        encoded = pa.array(hashes).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy()

        end_positions = np.empty(len(encoded.dictionary), np.int64)
        end_positions[ngram_ids] = np.arange(len(ngram_ids))
        characters = np.pad(code_points, (order - 1, 0))[
            end_positions[:, None] + np.arange(order)
        ]
        for column in range(order - 3, -1, -1):
            characters[:, column] *= characters[:, column + 1] != 0
        return cls(words, collapsed.holding(ngram_ids), characters)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct n-gram across all texts."""
        word_counts = np.bincount(
            self.words_of_texts.values, minlength=len(self.ngrams_of_words)
        )
        weights = self.ngrams_of_words.spread(word_counts)
        return np.bincount(
            self.ngrams_of_words.values, weights, len(self.characters)
        ).astype(np.int64)

    def sum_by_text(self, ngram_values: np.ndarray) -> np.ndarray:
        """Sum `ngram_values` over all n-grams of each text."""
        word_sums = self.ngrams_of_words.holding(
            ngram_values[self.ngrams_of_words.values]
        ).reduce(np.add)
        return self.words_of_texts.holding(
            word_sums[self.words_of_texts.values]
        ).reduce(np.add)


def _hash_ngrams(characters: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(characters), np.uint64)
    for column in characters.T:
        hashes = hashes * HASH_BASE + column
    return hashes


def estimate_discount(n1: int, n2: int) -> float:
    """Estimate a level's discount from the number of n-grams with count 1 (`n1`) and count 2 (`n2`)."""
    return (n1 + 1) / (n1 + 2 * n2 + 2)


@dataclass(frozen=True)
class NgramLevel:
    """Lookup tables for one n-gram order. Each value array ends with an extra default entry for missing hashes."""

    ngrams: np.ndarray
    discounted_shares: np.ndarray
    contexts: np.ndarray
    backoff_weights: np.ndarray

    @classmethod
    def estimate(cls, characters: np.ndarray, counts: np.ndarray) -> NgramLevel:
        """Estimate a level by absolute discounting, assigning each context's freed probability mass to lower orders."""
        discount = estimate_discount(
            np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
        )
        _, context_ids = np.unique(
            _hash_ngrams(characters[:, :-1]), return_inverse=True
        )
        return cls.of(
            characters, counts, np.bincount(context_ids, counts)[context_ids], discount
        )

    @classmethod
    def of(
        cls,
        characters: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray,
        discount: float,
    ) -> NgramLevel:
        """Build a level from n-grams and their unpruned context totals. The mass of pruned n-grams also backs off."""
        contexts, context_ids = np.unique(
            _hash_ngrams(characters[:, :-1]), return_inverse=True
        )
        ngrams, sort_indices = np.unique(_hash_ngrams(characters), return_index=True)
        discounted = (counts - discount) / context_totals
        probs = discounted[sort_indices]
        weights = 1 - np.bincount(context_ids, discounted)
        return cls(
            ngrams,
            np.append(probs, 0).astype(np.float32),
            contexts,
            np.append(weights, 1).astype(np.float32),
        )

    @classmethod
    def merged(cls, chunks: Sequence[NgramLevel]) -> NgramLevel:
        """Merge chunks with disjoint contexts into one level."""
        prob_table = _merged(
            [(chunk.ngrams, chunk.discounted_shares) for chunk in chunks], absent=0
        )
        return cls(
            *prob_table,
            *_merged(
                [(chunk.contexts, chunk.backoff_weights) for chunk in chunks], absent=1
            ),
        )


def _merged(
    tables: Sequence[tuple[np.ndarray, np.ndarray]], absent: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.concatenate([np.empty(0, np.uint64), *(hashes for hashes, _ in tables)])
    values = np.concatenate(
        [*(values[:-1] for _, values in tables), np.float32([absent])]
    )
    sort_indices = hashes.argsort()
    return hashes[sort_indices], values[np.append(sort_indices, -1)]


def estimate(characters: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Estimate a model from the counts of distinct highest-order n-grams. Levels are returned lowest order first."""
    levels = []
    while characters.shape[1]:
        levels.insert(0, NgramLevel.estimate(characters, counts))
        # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
        _, first_indices, counts = np.unique(
            _hash_ngrams(characters[:, 1:]), return_index=True, return_counts=True
        )
        characters = characters[first_indices, 1:]
    return levels


def code_lengths(
    models: Sequence[list[NgramLevel]], characters: np.ndarray
) -> np.ndarray:
    """Return the negative log2 probability of each n-gram's last character given its context, for each model."""
    probs = np.full((len(models), len(characters)), 2**-UNIFORM_BITS)
    for length, levels in enumerate(zip(*models, strict=True), start=1):
        ngrams, ngram_ids = np.unique(
            _hash_ngrams(characters[:, -length:]), return_inverse=True
        )
        contexts, context_ids = np.unique(
            _hash_ngrams(characters[:, -length:-1]), return_inverse=True
        )
        for model_probs, level in zip(probs, levels, strict=True):
            model_probs *= level.backoff_weights[
                find_sorted_indices(level.contexts, contexts)
            ][context_ids]
            model_probs += level.discounted_shares[
                find_sorted_indices(level.ngrams, ngrams)
            ][ngram_ids]
    return -np.log2(probs)


def cross_entropies(
    models: Sequence[list[NgramLevel]], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cross-entropy under each model (bits per character) and its number of predicted characters."""
    ngrams = Ngrams.of(texts, order)
    lengths = ngrams.sum_by_text(np.ones(len(ngrams.characters), np.int32))
    total_bits = np.array(
        [
            ngrams.sum_by_text(ngram_bits)
            for ngram_bits in code_lengths(models, ngrams.characters)
        ]
    )
    return (
        total_bits.reshape(len(models), len(texts)) / np.maximum(lengths, 1)
    ).T, lengths
