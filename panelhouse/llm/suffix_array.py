"""Suffix array construction by bucket-pointer refinement (Schürmann and Stoye, 2005)."""

import numpy as np

from panelhouse.llm.arrays import byte_grams, run_offsets, is_run_start

# Seven bytes plus their length fit in one 64-bit sort key.
GRAM_BYTES = 7
# Adjacent buckets are refined in batches of up to roughly this many suffixes.
SLAB_SUFFIXES = 2**14


def suffix_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the length of the suffix starting at each byte of the strings delimited by `offsets`."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the strings at `offsets`, sorted by suffix and then by position.

    Suffixes are first bucketed by their leading q-gram, and each gets a pointer to its bucket. A bucket whose
    suffixes share a prefix up to some offset is then sorted by the pointers of the suffixes at that offset, and its
    sub-buckets are refined at the next offset. Pointers are updated immediately, so later sorts reuse the ordering
    established so far and effectively compare far beyond their own offset.
    """
    n_suffixes = len(data)
    lengths = suffix_lengths(offsets)
    gram_lengths = np.minimum(lengths, GRAM_BYTES).astype(np.uint64)
    unused_bits = 64 - 8 * gram_lengths
    grams = byte_grams(data) >> unused_bits << unused_bits | gram_lengths
    suffixes = np.arange(n_suffixes)
    pointers = np.empty(n_suffixes, np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes in `slots` into buckets by key, and return the slots of non-singleton buckets."""
        order = np.argsort(keys)
        suffixes[slots] = sorted_suffixes = suffixes[slots][order]
        is_first = is_run_start(keys[order])
        pointers[sorted_suffixes] = np.maximum.accumulate(slots * is_first)
        return slots[~(is_first & np.append(is_first[1:], True))]

    def refine_buckets(slots: np.ndarray) -> None:
        offset = GRAM_BYTES
        while len(slots):
            positions = suffixes[slots]
            secondary_keys = n_suffixes + pointers.take(positions + offset, mode="clip")
            secondary_keys = np.where(
                lengths[positions] > offset, secondary_keys, positions
            )
            slots = split_buckets(
                slots, pointers[positions] * (2 * n_suffixes) + secondary_keys
            )
            offset += GRAM_BYTES

    unsorted_slots = split_buckets(np.arange(n_suffixes), grams)
    batch_offsets = run_offsets(pointers[suffixes[unsorted_slots]] // SLAB_SUFFIXES)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        refine_buckets(unsorted_slots[start:end])
    return suffixes


def group_equal_windows(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of all `width`-byte windows in sorted order, and group IDs shared by equal windows."""
    suffixes = build_suffix_array(data, offsets)
    starts = suffixes[suffix_lengths(offsets)[suffixes] >= width]
    grams = byte_grams(data)
    key_parts = (
        grams[starts + offset] >> 8 * max(offset + 8 - width, 0)
        for offset in range(0, width, 8)
    )
    return starts, np.cumsum(is_run_start(*key_parts)) - 1
