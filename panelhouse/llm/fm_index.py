"""A bidirectional FM-index of delimited words, with search schemes that allow one error (Lam et al., 2009).

A pattern is represented by a suffix array interval in the text and one of equal size in the reversed text. The two
are kept in sync, so the pattern can be extended in either direction. All functions are vectorized over patterns.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from panelhouse.llm.arrays import lengths_to_offsets

DELIMITER = 0
LEFT, RIGHT = -1, 1
# Query batch size. The number of active patterns is at most batch size * alphabet size * word length.
QUERIES_PER_PASS = 8192


class Intervals(NamedTuple):
    """Suffix array intervals: start rank in the extension direction, start rank in the other, and occurrence count."""

    starts: np.ndarray
    opposite_starts: np.ndarray
    sizes: np.ndarray

    def turned(self) -> "Intervals":
        """Return the same patterns with the extension direction reversed."""
        return Intervals(self.opposite_starts, self.starts, self.sizes)

    def take(self, indices: np.ndarray) -> "Intervals":
        """Select patterns by index or boolean mask."""
        return Intervals(*(column[indices] for column in self))


class BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, stored as a wavelet matrix to scale to large alphabets."""

    def __init__(self, text: np.ndarray, max_pattern_length: int) -> None:
        symbols = text[_sort_rotations(text, max_pattern_length) - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_zero = symbols >> bit & 1 == 0
            self._levels.append((bit, lengths_to_offsets(is_zero).astype(np.int32)))
            symbols = np.append(symbols[is_zero], symbols[~is_zero])
        _, first_positions, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._place_to_rank = lengths_to_offsets(counts)[:-1] - first_positions

    def extend(self, patterns: Intervals, symbols: np.ndarray) -> Intervals:
        """Prepend a symbol to each pattern. Extended patterns that don't occur in the text have size 0."""
        for bit, zeros_before in self._levels:
            is_one = symbols >> bit & 1 == 1
            patterns = Intervals(
                *(
                    np.where(is_one, one, zero)
                    for zero, one in zip(*_split_intervals(patterns, zeros_before))
                )
            )
        return patterns._replace(starts=patterns.starts + self._place_to_rank[symbols])

    def branch(self, patterns: Intervals) -> tuple[np.ndarray, np.ndarray, Intervals]:
        """Return all one-symbol extensions that occur in the text, as parent pattern indices, symbols and intervals."""
        parents = np.arange(len(patterns.sizes))
        symbols = np.zeros(len(patterns.sizes), np.intp)
        for bit, zeros_before in self._levels:
            patterns = _concat_intervals(*_split_intervals(patterns, zeros_before))
            non_empty = np.flatnonzero(patterns.sizes)
            parents = np.tile(parents, 2)[non_empty]
            symbols = np.append(symbols, symbols | 1 << bit)[non_empty]
            patterns = patterns.take(non_empty)
        return (
            parents,
            symbols,
            patterns._replace(starts=patterns.starts + self._place_to_rank[symbols]),
        )


class WordIndex:
    """An FM-index of one or more words, which must be distinct and in code-point order. A word's id is its position."""

    def __init__(self, words: Sequence[str]) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        _, letters = np.unique(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
            return_inverse=True,
        )
        # `_bounds` holds the delimiter positions. In the cyclic text, the last delimiter coincides with the first.
        self._text = np.insert(
            letters.astype(np.int32) + 1, lengths_to_offsets(lengths), DELIMITER
        )
        self._bounds = lengths_to_offsets(lengths + 1)
        cyclic_text = self._text[:-1]
        max_length = lengths.max() + 2
        self._transforms = {
            LEFT: BurrowsWheelerTransform(cyclic_text, max_length),
            RIGHT: BurrowsWheelerTransform(cyclic_text[::-1], max_length),
        }

    def search(
        self, word_ids: np.ndarray, error_starts: np.ndarray, error_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Find the words one substitution or deletion away, and yield two-row arrays of query and matched word ids.

        The edit lies in the given position range, which must be within one half of the word. The other half is
        matched exactly, outward from the middle. The search then reverses direction and extends across the half with
        the error. Only the last letter in a run of equal letters is deleted, so disjoint ranges never match the same word.
        """
        starts = self._bounds[word_ids] + 1
        ends = self._bounds[word_ids + 1]
        midpoints = (starts + ends) // 2
        error_ranges = np.stack([starts + error_starts, starts + error_ends])
        directions = np.where(error_ranges[0] >= midpoints, RIGHT, LEFT)
        for direction in (LEFT, RIGHT):
            selected = np.flatnonzero(directions == direction)
            for batch_start in range(0, len(selected), QUERIES_PER_PASS):
                queries = selected[batch_start : batch_start + QUERIES_PER_PASS]
                positions = midpoints[queries] - (direction == LEFT)
                seeds = self._match_exactly(positions - direction, -direction)
                for query_indices, matches in self._match_with_error(
                    seeds.turned(), positions, direction, error_ranges[:, queries]
                ):
                    yield np.stack([word_ids[queries[query_indices]], matches])

    def _match_exactly(self, positions: np.ndarray, direction: int) -> Intervals:
        """Return the intervals of the substrings from `positions` up to and including the next delimiter."""
        patterns = np.zeros((3, len(positions)), np.int64)
        patterns[-1] = len(self._text) - 1
        active = np.arange(len(positions))
        while len(active):
            symbols = self._text[positions]
            patterns[:, active] = self._transforms[direction].extend(
                Intervals(*patterns[:, active]), symbols
            )
            active = active[symbols != DELIMITER]
            positions = positions[symbols != DELIMITER] + direction
        return Intervals(*patterns)

    def _match_with_error(
        self,
        exact: Intervals,
        positions: np.ndarray,
        direction: int,
        error_ranges: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Extend from `positions` to the next delimiter, yielding query indices and word ids of one-error matches."""
        transform = self._transforms[direction]
        text = self._text
        queries = np.arange(len(positions))
        inexact_queries = queries[:0]
        inexact = exact.take(queries[:0])
        while len(queries):
            next_symbols = text[positions[inexact_queries]]
            inexact = transform.extend(inexact, next_symbols)
            is_match = (inexact.sizes > 0) & (next_symbols == DELIMITER)
            is_active = (inexact.sizes > 0) & (next_symbols != DELIMITER)
            # Suffixes that start with a delimiter sort first, in word order, so their rank is the word id.
            yield inexact_queries[is_match], (
                inexact.starts if direction == LEFT else inexact.opposite_starts
            )[is_match]

            cursors = positions[queries]
            editable = np.flatnonzero(
                (error_ranges[0, queries] <= cursors)
                & (cursors < error_ranges[1, queries])
            )
            deletions = editable[text[cursors[editable]] != text[cursors[editable] + 1]]
            parents, symbols, extended = transform.branch(exact.take(editable))
            is_substitution = (symbols != text[cursors[editable[parents]]]) & (
                symbols != DELIMITER
            )
            inexact_queries = np.concatenate(
                [
                    inexact_queries[is_active],
                    queries[deletions],
                    queries[editable[parents[is_substitution]]],
                ]
            )
            inexact = _concat_intervals(
                inexact.take(is_active),
                exact.take(deletions),
                extended.take(is_substitution),
            )

            unfinished = np.flatnonzero(text[cursors] != DELIMITER)
            exact = transform.extend(exact.take(unfinished), text[cursors[unfinished]])
            queries = queries[unfinished]
            positions = positions + direction


def _split_intervals(
    patterns: Intervals, zeros_before: np.ndarray
) -> tuple[Intervals, Intervals]:
    """Map each interval to its 0-bit and 1-bit subintervals on the next level of the wavelet matrix."""
    starts, opposite_starts, sizes = patterns
    zero_starts = zeros_before[starts]
    n_zeros = zeros_before[starts + sizes] - zero_starts
    ones = Intervals(
        zeros_before[-1] + starts - zero_starts,
        opposite_starts + n_zeros,
        sizes - n_zeros,
    )
    return Intervals(zero_starts, opposite_starts, n_zeros), ones


def _concat_intervals(*parts: Intervals) -> Intervals:
    return Intervals(*map(np.concatenate, zip(*parts)))


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all rotations, sorted by at least `depth` leading symbols using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if ranks.max() >= 2**31:
            distinct, ranks = np.unique(ranks, return_inverse=True)
            if len(distinct) == len(text):
                break
        ranks = ranks * (ranks.max() + 1) + np.roll(ranks, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)
