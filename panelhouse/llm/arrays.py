"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
# On longer ranges, patterns like the Thue-Morse sequence collide under any polynomial hash modulo a power of two.
_MAX_POLYNOMIAL_LENGTH = 127


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct inputs never collide."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `values[start:end]`, using a polynomial rolling hash for short ranges and xxHash for long ones.

    Equal ranges get equal hashes, even across arrays.
    """
    n_values = len(values)
    powers = np.cumprod(np.full(n_values + 1, GOLDEN_RATIO_64, np.uint64))
    prefix_sums = np.zeros(n_values + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[n_values - starts]
        * pow(GOLDEN_RATIO_64, -n_values, 2**64)
    )
    for i in np.flatnonzero(ends - starts > _MAX_POLYNOMIAL_LENGTH):
        hashes[i] = xxhash.xxh3_64_intdigest(
            values[starts[i] : ends[i]].astype(np.uint64)
        )
    return mix_hash(hashes + (ends - starts).astype(np.uint64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def enumerate_items(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's sequence index and its position within that sequence, given the sequence lengths."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - lengths_to_offsets(lengths)[sequence_ids],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def group_minima(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group. Group ids are zero-based."""
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of `values[i : i + width]` for every i."""
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def byte_grams(data: np.ndarray, n_padding: int = 0) -> np.ndarray:
    """Return the 8-byte n-gram at each position, plus `n_padding` positions past the end, as big-endian integers."""
    padded = np.concatenate([data, np.zeros(n_padding + 8, np.uint8)])
    return np.ndarray(len(data) + n_padding, ">u8", padded, strides=1).astype(np.uint64)
