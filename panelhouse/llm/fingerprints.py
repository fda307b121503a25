"""Document fingerprints using one-permutation MinHash.

Empty bins are filled by optimal densification (Shrivastava, 2017), and only the lowest bits of each bin are
stored (b-bit MinHash; Li and König, 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.arrays import mix_hash
from panelhouse.llm.texts import apply_text_udf, hash_shingles

_EMPTY_BIN = np.iinfo(np.uint64).max
# Approximate number of probes per densification round, across all empty bins.
_PROBES_PER_ROUND = 2**15


@dataclass(frozen=True)
class FingerprintFormat:
    """MinHash parameters. Only fingerprints of the same format can be compared."""

    n_bins: int = 256
    n_bits: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.n_bits not in (1, 2, 4, 8)
            or self.n_bins <= 0
            or self.n_bins * self.n_bits % 32
        ):
            raise ValueError(
                "n_bits must be 1, 2, 4 or 8, and the bins must fill whole 32-bit words."
            )


def add_fingerprints(
    docs: DataFrame, form: FingerprintFormat = FingerprintFormat()
) -> DataFrame:
    """Add the `fingerprint` of each row's `text`. Rows are processed independently, without a shuffle.

    Empty input gives an empty result. See `documents` for other columns and the memory usage of very long texts.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), form))


def fingerprint(text: Column, form: FingerprintFormat = FingerprintFormat()) -> Column:
    """Compute the bit-packed fingerprint of the full text's word shingles, ignoring case and whitespace differences.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have the same fingerprint.
    """
    text = F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))
    return apply_text_udf(
        lambda texts: _compute_fingerprints(texts, form), "binary", text
    )


def estimate_jaccard(
    left: Column, right: Column, form: FingerprintFormat = FingerprintFormat()
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their fingerprints, from 0 to 1.

    The estimate is corrected for random collisions between b-bit bin values. Returns null if either input is null.
    """
    low_bit_mask = sum(1 << shift for shift in range(0, 32, form.n_bits))

    def add_differing_bins(acc: Column, position: Column) -> Column:
        hex_words = (F.hex(side.substr(position, F.lit(4))) for side in (left, right))
        left_word, right_word = (
            F.conv(word, 16, 10).cast("bigint") for word in hex_words
        )
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(form.n_bits)),
            left_word.bitwiseXOR(right_word),
            lambda bits, n_merged: F.when(
                n_merged > 1, bits.bitwiseOR(F.shiftright(bits, 1))
            ).otherwise(bits),
            lambda bits: acc + F.bit_count(bits.bitwiseAND(low_bit_mask)),
        )

    positions = F.sequence(F.lit(1), F.lit(form.n_bins * form.n_bits // 8), F.lit(4))
    estimate = 1 - F.aggregate(positions, F.lit(0), add_differing_bins) / (
        form.n_bins * (1 - 2.0**-form.n_bits)
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.greatest(estimate, F.lit(0.0))
    )


def _compute_fingerprints(texts: pa.Array, form: FingerprintFormat) -> pa.Array:
    hashes, offsets = hash_shingles(texts, form.shingle_words)
    bin_indices = np.repeat(
        np.arange(len(texts)) * form.n_bins, np.diff(offsets)
    ) + _assign_bins(hashes, form.n_bins)
    min_hashes = np.full(len(texts) * form.n_bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, bin_indices, hashes)
    # Salt with the bin index. Otherwise, bins densified from the same source bin would all collide together.
    values = mix_hash(
        _densify(min_hashes, form.n_bins).reshape(-1, form.n_bins)
        + np.arange(form.n_bins, dtype=np.uint64)
    )
    bit_fields = (
        (values % 2**form.n_bits)
        .astype(np.uint8)
        .reshape(len(texts), -1, 8 // form.n_bits)
    )
    packed = np.bitwise_or.reduce(
        bit_fields << np.arange(0, 8, form.n_bits, dtype=np.uint8), axis=2
    )
    return pa.array([row.tobytes() for row in packed], pa.binary())


def _densify(min_hashes: np.ndarray, n_bins: int) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its hashed probe sequence, which all texts share."""
    densified = min_hashes.copy()
    is_filled = min_hashes != _EMPTY_BIN
    pending = np.flatnonzero(~is_filled)
    n_attempts = 0
    while len(pending):
        attempts = n_attempts + np.arange(
            min(max(_PROBES_PER_ROUND // len(pending), 1), n_attempts + 1)
        )
        bins = pending % n_bins
        source_bins = (pending - bins)[:, None] + _assign_bins(
            mix_hash(attempts * n_bins + bins[:, None]), n_bins
        )
        source_bins = source_bins[
            np.arange(len(pending)), is_filled[source_bins].argmax(axis=1)
        ]
        densified[pending] = min_hashes[source_bins]
        pending = pending[~is_filled[source_bins]]
        n_attempts = attempts[-1] + 1
    return densified


def _assign_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return ((hashes >> 32) * n_bins >> 32).astype(np.int64)
