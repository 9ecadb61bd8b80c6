"""A Bloom filter built with Spark and queried with NumPy, used to prefilter rows before an exact join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftright

# Caps the filter at 32 MB. An overfilled filter passes more false positives to the join, but has no false negatives.
MAX_CELLS = 2**22

# The low bits of a hash select a cell, and six groups of its high bits select bits within that cell.
_SHIFTS = range(28, 64, 6)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of uniformly distributed 64-bit hashes. Lookups may return false positives."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, expected_items: int) -> BloomFilter:
        """Build a filter from a DataFrame with one `bigint` column, sized for `expected_items` distinct values."""
        cells = np.zeros(min(MAX_CELLS, 4 << expected_items.bit_length()), np.int64)
        hash_col = col(hashes.columns[0])
        one = lit(1).cast("bigint")
        bits = (
            call_function(
                "shiftleft", one, shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            )
            for shift in _SHIFTS
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
        cell_masks = hashes.groupBy(
            hash_col.bitwiseAND(len(cells) - 1).alias("cell")
        ).agg(bit_or(mask).alias("mask"))
        indices, masks = (column.to_numpy() for column in cell_masks.toArrow().columns)
        cells[indices] = masks
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed hashes that the filter might contain."""
        cells = self.cells[hashes & (len(self.cells) - 1)]
        candidates = np.flatnonzero(cells)
        for shift in _SHIFTS:
            candidates = candidates[
                (cells[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
            ]
        might_contain = np.zeros(len(hashes), bool)
        might_contain[candidates] = True
        return might_contain
