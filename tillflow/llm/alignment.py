"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from typing import NamedTuple

import numpy as np

from tillflow.llm.ragged import RaggedArray

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP = -1


class Alignments(NamedTuple):
    """The best alignment score for each pair and the word range `[start, end)` it covers in the window."""

    score: np.ndarray
    start: np.ndarray
    end: np.ndarray


def align(patterns: RaggedArray, windows: RaggedArray) -> Alignments:
    """Align each pattern with the window at the same index, breaking ties by earliest end, then latest start.

    The windows are concatenated, so each iteration fills one row of every score matrix. Each cell packs its score
    into the high bits and the start position of its alignment into the low bits.
    """
    longest_first = np.argsort(-patterns.lengths(), kind="stable")
    patterns = patterns.take(longest_first)
    windows = windows.take(longest_first)
    pattern_lengths = patterns.lengths()
    n_steps = pattern_lengths.max(initial=0)
    scale = int(windows.lengths().max(initial=0)) + 1

    positions = np.arange(len(windows.values)) - windows.spread(windows.offsets[:-1])
    pattern_start = windows.spread(patterns.offsets[:-1])
    # This bias reduces gaps in the pattern to a cumulative maximum. It jumps by more than any score between windows,
    # so scores cannot carry over from one window to the next.
    gap_bias = (
        -GAP * np.arange(len(positions))
        + (MATCH_SCORE * n_steps + 1) * windows.row_numbers()
    ) * scale
    initial_row = positions + 1
    row, best = initial_row, initial_row.copy()
    for step in range(n_steps):
        active = slice(windows.offsets[np.count_nonzero(pattern_lengths > step)])
        row = row[active]
        is_match = (
            windows.values[active] == patterns.values[pattern_start[active] + step]
        )
        diagonal = np.roll(row, 1) * (positions[active] > 0) + np.where(
            is_match, MATCH_SCORE * scale, MISMATCH_SCORE * scale
        )
        row = np.maximum(np.maximum(diagonal, row + GAP * scale), initial_row[active])
        row = np.maximum.accumulate(row + gap_bias[active]) - gap_bias[active]
        np.maximum(best[active], row, out=best[active])

    score, from_end = np.divmod(
        windows.holding(best // scale * scale + (scale - 1 - positions)).reduce(
            np.maximum
        ),
        scale,
    )
    end = np.where(score > 0, scale - from_end, 0)
    start = np.zeros_like(end)
    start[score > 0] = best[(windows.offsets[:-1] + end - 1)[score > 0]] % scale
    original_order = np.argsort(longest_first)
    return Alignments(score[original_order], start[original_order], end[original_order])
