"""Order MinHash (Marcais et al., 2019): a locality-sensitive hash for the edit similarity of sequences."""

import numpy as np

from panelhouse.llm.arrays import enumerate_items, mix_hash, run_offsets

_POSITION_MASK = np.uint64(2**32 - 1)


def hash_shingle_occurrences(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each shingle with its occurrence index within its text, so that repeated shingles get distinct hashes."""
    row_indices, _ = enumerate_items(np.diff(offsets))
    order = np.argsort(shingles, kind="stable")
    occurrence_indices = np.empty(len(shingles), np.uint64)
    _, occurrence_indices[order] = enumerate_items(
        np.diff(run_offsets(shingles[order], row_indices[order]))
    )
    return mix_hash(shingles + occurrence_indices)


def compute_order_sketches(
    occurrence_hashes: np.ndarray,
    offsets: np.ndarray,
    n_sketches: int,
    sketch_size: int,
) -> np.ndarray:
    """Compute a sketch per text and hash function by hashing the `sketch_size` lowest-hash shingles in text order.

    Two texts share a sketch only if those shingles are identical and in the same order. Texts must be non-empty.
    """
    positions = np.arange(len(occurrence_hashes), dtype=np.uint64)
    lengths = np.diff(offsets)
    padded = np.append(occurrence_hashes, np.uint64(0))
    sketches = np.empty((len(lengths), n_sketches), np.uint64)
    for sketch_index, multiplier in enumerate(mix_hash(np.arange(n_sketches)) | 1):
        # Pack the position into the low bits so that the minimum also gives the argmin.
        values = occurrence_hashes * multiplier & ~_POSITION_MASK | positions
        selected_positions = np.full(
            (sketch_size, len(lengths)), len(occurrence_hashes)
        )
        for rank in range(sketch_size):
            has_more = lengths > rank
            min_positions = (
                np.minimum.reduceat(values, offsets[:-1]) & _POSITION_MASK
            )[has_more]
            selected_positions[rank, has_more], values[min_positions] = (
                min_positions,
                ~np.uint64(0),
            )
        sketch = np.full(len(lengths), multiplier)
        for shingles in padded[np.sort(selected_positions, axis=0)]:
            sketch = mix_hash(sketch ^ shingles)
        sketches[:, sketch_index] = sketch
    return sketches
