"""Banded alignment of two sequences, with insertions and deletions as the only edit operations."""

from math import ceil

import numpy as np

_FIRST_BAND = 64


def min_required_matches(total_length: int, similarity: float) -> int:
    """Return the number of matches needed to reach `similarity`, given the combined length of both sequences."""
    return ceil(total_length * similarity / (1 + similarity) - 1e-9)


def meets_alignment_threshold(
    first: np.ndarray, second: np.ndarray, similarity: float
) -> bool:
    """Return whether any alignment matches in at least a `similarity` fraction of its columns. The result is exact.

    The band is widened until it contains such an alignment or covers every alignment within the edit budget.
    """
    min_matches = min_required_matches(len(first) + len(second), similarity)
    first, second = _filter_shared_items(first, second), _filter_shared_items(
        second, first
    )
    if min(len(first), len(second)) < min_matches:
        return False
    if np.array_equal(first, second):
        return True
    first, second = first.tolist(), second.tolist()
    max_lower = len(first) - min_matches
    max_upper = len(second) - min_matches
    band = _FIRST_BAND
    while (
        count_banded_matches(first, second, min(band, max_lower), min(band, max_upper))
        < min_matches
    ):
        if band >= max(max_lower, max_upper):
            return False
        band *= 8
    return True


def count_banded_matches(
    first: list[int], second: list[int], lower_band: int, upper_band: int
) -> int:
    """Return the length of the longest common subsequence within a diagonal band.

    Item i of `first` can only match items i - lower_band to i + upper_band of `second`. Each row of the dynamic
    programming table is a bit vector, with a zero bit wherever the score increases (Hyyrö, 2004).
    """
    width = lower_band + upper_band + 1
    all_ones = (1 << width) - 1
    top_bit = 1 << width - 1
    # Maps each item of `second` seen so far to a base column and a bitmask of its positions relative to that column.
    match_masks: dict[int, tuple[int, int]] = {}
    row, n_shifted_out = all_ones, 0
    for i in range(-upper_band, len(first)):
        band_start = i - lower_band
        band_end = i + upper_band
        if band_end < len(second):
            base, mask = match_masks.get(second[band_end], (band_end, 0))
            if base < band_start:
                base, mask = band_start, mask >> band_start - base
            match_masks[second[band_end]] = (
                (base, mask | 1 << band_end - base) if mask else (band_end, 1)
            )
        if i >= 0:
            base, mask = match_masks.get(first[i], (band_start, 0))
            matches = row & (
                mask << base - band_start
                if base >= band_start
                else mask >> band_start - base
            )
            row = (row + matches | row - matches) & all_ones
            n_shifted_out += ~row & 1
            row = row >> 1 | top_bit
    return n_shifted_out + width - row.bit_count()


def _filter_shared_items(items: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Drop items that are not in `others`. They can never match, so the score is unaffected."""
    others = np.sort(others)
    return (
        items[others.take(np.searchsorted(others, items), mode="clip") == items]
        if len(others)
        else others
    )
