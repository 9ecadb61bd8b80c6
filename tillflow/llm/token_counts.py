"""Token counting with vectorized byte-pair encoding (BPE).

All pre-tokens in a batch are stored in one ragged array of symbols. Each step merges the lowest-ranked pair of every
sequence at once. A sequence with no mergeable pair is removed from the array, and its remaining symbols are its tokens.
The `tokenizers` library only normalizes and pre-tokenizes, so its Unicode tables determine pre-token boundaries.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillflow.llm.ragged import RaggedArray, find_sorted_indices, run_starts, runs
from tillflow.llm.tasks import WorkerCachedBroadcast, map_texts
from tillflow.llm.tokenizing import (
    TextEncoder,
    load_tokenizer,
    read_tokenizer_definition,
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the number of ids `tokenizers` would produce for the text without adding special tokens.

    Special tokens already in the text count as one token each. Null or empty text has zero tokens, and no text is
    truncated. Rows are counted independently, so duplicates are preserved and empty input gives empty output. Other
    columns pass through, except that an existing `n_tokens` is replaced.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    _require_plain_bpe(json.loads(definition))
    encoder = WorkerCachedBroadcast(
        docs_df.sparkSession, lambda: build_bpe_encoder(definition)
    )
    return docs_df.withColumn(
        "n_tokens",
        map_texts(
            lambda texts: pa.array(encoder.get().counts(texts)), text_col, "bigint"
        ),
    )


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in definition["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if model["type"] != "BPE" or unsupported or not definition["pre_tokenizer"]:
        raise ValueError(
            f"only plain BPE with a pre-tokenizer is supported, not {model['type']} with {unsupported}"
        )


def build_bpe_encoder(definition: str) -> TextEncoder:
    """Build a vectorized BPE encoder from a tokenizer definition."""
    tokenizer = load_tokenizer(definition)
    model = json.loads(definition)["model"]
    symbol_encoder = SymbolEncoder(tokenizer, model)
    merge_table = MergeTable(model)

    def encode(strings: list[str]) -> RaggedArray:
        pre_tokens, symbols = symbol_encoder.spell(strings)
        return pre_tokens.expanded(merge_table.apply(symbols))

    return TextEncoder(tokenizer, encode)


class SymbolEncoder:
    """Splits strings into pre-tokens and encodes each distinct pre-token as its initial BPE symbols."""

    def __init__(self, tokenizer: Tokenizer, model: dict):
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner = self._alphabet(model["vocab"], "")
        self._final = self._alphabet(
            model["vocab"], model.get("end_of_word_suffix") or ""
        )

    @staticmethod
    def _alphabet(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
        """Build a lookup from code point to symbol id (-1 if unknown). The last entry covers all higher code points."""
        symbols = {
            ord(token[0]): token_id
            for token, token_id in vocabulary.items()
            if token and token[1:] == suffix
        }
        lookup = np.full(max(symbols) + 2, -1, np.int32)
        lookup[list(symbols)] = list(symbols.values())
        return lookup

    def spell(self, strings: list[str]) -> tuple[RaggedArray, RaggedArray]:
        """Return each string's pre-token indices and each pre-token's symbols. Special tokens are indexed first."""
        special_indices = {
            content: index for index, content in enumerate(self._special_ids)
        }
        pre_token_indices: dict[str, int] = {}
        rows = []
        for string in strings:
            row = []
            for segment in self._specials.split(string):
                if segment in special_indices:
                    row.append(special_indices[segment])
                    continue
                for pre_token, _ in self._split(self._normalize(segment)):
                    row.append(
                        pre_token_indices.setdefault(
                            pre_token, len(special_indices) + len(pre_token_indices)
                        )
                    )
            rows.append(row)
        special_symbols = RaggedArray.of_lists(
            [[token_id] for token_id in self._special_ids.values()]
        )
        return RaggedArray.of_lists(rows), RaggedArray.stacked(
            [special_symbols, self._symbols(list(pre_token_indices))]
        )

    def _symbols(self, pre_tokens: list[str]) -> RaggedArray:
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols = RaggedArray.of(
            self._inner.take(code_points, mode="clip"),
            [len(pre_token) for pre_token in pre_tokens],
        )
        last_positions = symbols.offsets[1:] - 1
        symbols.values[last_positions] = self._final.take(
            code_points[last_positions], mode="clip"
        )
        return symbols.where(symbols.values >= 0)


class MergeTable:
    """The ranked merge rules of a BPE model, stored as sorted arrays."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._no_merge = len(merges)
        keys = left << 32 | right
        self._keys = np.sort(keys)
        self._ranks = np.append(np.argsort(keys), self._no_merge)

        # If a merge can create a lower-ranked pair, that pair must be merged before the original's other occurrences.
        creation_ranks = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(creation_ranks, self._merged, np.arange(len(merges)))
        self._one_at_a_time = bool(
            np.any(
                np.maximum(creation_ranks[left], creation_ranks[right])
                > np.arange(len(merges))
            )
        )

    def apply(self, sequences: RaggedArray) -> RaggedArray:
        """Apply merges to every sequence until no mergeable pairs remain."""
        row_indices = np.arange(len(sequences))
        ranks = self._pair_ranks(sequences, np.arange(len(sequences.values)))
        finished, finished_indices = [], []
        while True:
            min_ranks = sequences.holding(ranks).reduce(np.minimum)
            is_active = (min_ranks < self._no_merge) & (sequences.lengths() > 1)
            finished.append(sequences.take(np.flatnonzero(~is_active)))
            finished_indices.append(row_indices[~is_active])
            if not is_active.any():
                return RaggedArray.stacked(finished).take(
                    np.argsort(np.concatenate(finished_indices))
                )
            sequences, ranks = self._merge_lowest(
                sequences, ranks, min_ranks, is_active
            )
            row_indices = row_indices[is_active]

    def _merge_lowest(
        self,
        sequences: RaggedArray,
        ranks: np.ndarray,
        min_ranks: np.ndarray,
        is_active: np.ndarray,
    ) -> tuple[RaggedArray, np.ndarray]:
        """Merge the lowest-ranked pair in each active sequence and return those sequences with updated pair ranks."""
        keep_mask = sequences.spread(is_active)
        positions = self._disjoint(
            sequences,
            np.flatnonzero(keep_mask & (ranks == sequences.spread(min_ranks))),
        )
        keep_mask[positions + 1] = False
        kept_positions = np.flatnonzero(keep_mask)
        starts = np.searchsorted(kept_positions, sequences.offsets[:-1][is_active])
        merged = RaggedArray(
            sequences.values[kept_positions], np.append(starts, len(kept_positions))
        )

        new_positions = np.searchsorted(kept_positions, positions)
        merged.values[new_positions] = self._merged[ranks[positions]]
        changed_positions = np.concatenate(
            [new_positions, np.maximum(new_positions - 1, 0)]
        )
        ranks = ranks[kept_positions]
        ranks[changed_positions] = self._pair_ranks(merged, changed_positions)
        return merged, ranks

    def _disjoint(self, sequences: RaggedArray, positions: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs to merge in this step. In a run such as `aaaaa`, take every other pair."""
        if self._one_at_a_time:
            return positions[
                run_starts(np.searchsorted(sequences.offsets, positions, "right"))
            ]
        adjacent_runs = runs(
            positions, run_starts(positions - np.arange(len(positions)))
        )
        return positions[
            (positions - adjacent_runs.spread(positions[adjacent_runs.offsets[:-1]]))
            % 2
            == 0
        ]

    def _pair_ranks(self, sequences: RaggedArray, positions: np.ndarray) -> np.ndarray:
        """Look up the rank of the pair starting at each position. A sequence's last symbol gets the no-merge rank."""
        symbols = sequences.values
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[sequences.offsets] = True
        pair_keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        return np.where(
            is_boundary[positions + 1],
            self._no_merge,
            self._ranks[find_sorted_indices(self._keys, pair_keys)],
        )
