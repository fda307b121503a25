"""Self-join a binary trie of 64-bit keys to find the pairs within a given Hamming distance."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of node pairs per step. The traversal is depth-first, so this bounds its memory usage.
PAIRS_PER_STEP = 2**16

_ALL_BITS = ~np.uint64(0)


class TrieForest(NamedTuple):
    """A forest of path-compressed binary tries. The leaves come first and have the same indices as their keys."""

    # The bits on the path from the root to each node, and a mask of the bit positions in that prefix.
    paths: np.ndarray
    decided: np.ndarray
    # Two rows holding each node's left and right child. The entries for leaves are unused.
    children: np.ndarray


def build_tries(keys: np.ndarray, is_run_start: np.ndarray) -> TrieForest:
    """Build one trie per run of ascending, distinct, unsigned keys. `is_run_start` flags the first key of each run.

    Each pair of adjacent keys in a run defines one internal node, at the highest bit in which they differ. Internal
    nodes are linked to their children bottom-up.
    """
    n_keys = len(keys)
    splits = np.flatnonzero(~is_run_start[1:])
    suffix_masks = keys[splits] ^ keys[splits + 1]
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_masks |= suffix_masks >> shift
    children = np.zeros((2, n_keys + len(splits)), np.int32)
    # For the first and last key of each completed subtree: its root node, and the index of the key at the other end.
    subtree_root = np.arange(n_keys)
    other_end = np.arange(n_keys)
    for level in np.unique(suffix_masks):
        nodes = np.flatnonzero(suffix_masks == level)
        inner_ends = np.stack([splits[nodes], splits[nodes] + 1])
        outer_ends = other_end[inner_ends]
        children[:, n_keys + nodes] = subtree_root[inner_ends]
        subtree_root[outer_ends], other_end[outer_ends] = (
            n_keys + nodes,
            outer_ends[::-1],
        )
    return TrieForest(
        np.append(keys, keys[splits]),
        np.append(np.full(n_keys, _ALL_BITS), ~suffix_masks),
        children,
    )


def find_close_pairs(tries: TrieForest, budget: int) -> Iterator[np.ndarray]:
    """Yield each pair of leaves in the same trie within Hamming distance `budget` exactly once, in two-row arrays.

    The traversal starts from the two children of every internal node and always expands the shallower node of a
    pair. A pair is pruned with all its descendants as soon as the distance between its prefixes exceeds `budget`.
    """
    paths, prefix_masks, children = tries
    pending = [children[:, prefix_masks != _ALL_BITS]]
    while pending:
        pairs = pending.pop()
        if pairs.shape[1] > PAIRS_PER_STEP:
            pending += np.array_split(pairs, 2, axis=1)
            continue
        left, right = pairs
        distances = np.bitwise_count(
            (paths[left] ^ paths[right]) & prefix_masks[left] & prefix_masks[right]
        )
        pairs = pairs[:, distances <= budget]
        shallow, deep = np.where(
            prefix_masks[pairs[0]] <= prefix_masks[pairs[1]], pairs, pairs[::-1]
        )
        is_internal = prefix_masks[shallow] != _ALL_BITS
        if not is_internal.all():
            yield pairs[:, ~is_internal]
        if is_internal.any():
            pending.append(
                np.stack(
                    [
                        children[:, shallow[is_internal]].ravel(),
                        np.tile(deep[is_internal], 2),
                    ]
                )
            )
