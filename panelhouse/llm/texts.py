"""Vectorised processing of text blocks as flat arrays of bytes, characters, words and shingles."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelhouse.llm.arrays import (
    enumerate_items,
    lengths_to_offsets,
    hash_ranges,
    run_offsets,
)

# Small enough for a block's arrays to fit in the CPU cache. A longer text forms its own block.
BLOCK_BYTES = 256 * 1024
# Per-row overhead added to the text size, which caps the number of rows in a block.
ROW_BYTES = 512


class Characters(NamedTuple):
    """The concatenated code points of a block of texts, with a newline after each text."""

    codes: np.ndarray
    offsets: np.ndarray
    alphabet: np.ndarray

    def map(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Apply `func` to every character, calling it only once per distinct character."""
        lookup = np.zeros(self.alphabet[-1] + 1, dtype)
        lookup[self.alphabet] = [func(chr(code)) for code in self.alphabet.tolist()]
        return lookup.take(self.codes)


class Words(NamedTuple):
    """Word positions within `Characters`, and word hashes. `offsets` delimits the words of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty blocks by the size of the `text` column. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        block_offsets = run_offsets(lengths_to_offsets(sizes)[1:] // n_bytes)
        for start, end in zip(block_offsets, block_offsets[1:]):
            yield batch.slice(start, end - start)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `func` to a text column block by block, as an Arrow UDF. The column must not contain nulls."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(block["text"])
                for block in split_into_blocks([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply_to_blocks, result_type)(text)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def decode_texts(texts: pa.Array) -> Characters:
    """Decode a block of texts into code points."""
    strings = texts.to_pylist()
    codes = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    return Characters(
        codes,
        lengths_to_offsets([len(string) + 1 for string in strings]),
        np.flatnonzero(np.bincount(codes)),
    )


def fold_case(character: str) -> int:
    """Return a character's case-folded code point, or the first one if it folds to several."""
    return ord(character.casefold()[0])


def split_words(
    characters: Characters, char_classes: np.ndarray | None = None
) -> Words:
    """Split on whitespace, or into runs of the same non-zero class in `char_classes`. Hashes are case-insensitive."""
    if char_classes is None:
        char_classes = ~characters.map(str.isspace, bool)
    run_bounds = run_offsets(char_classes)
    word_runs = np.flatnonzero(char_classes[run_bounds[:-1]])
    starts = run_bounds[word_runs]
    ends = run_bounds[word_runs + 1]
    return Words(
        starts,
        ends,
        _hash_casefolded_ranges(characters, starts, ends),
        np.searchsorted(starts, characters.offsets),
    )


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `n_words` words, and each text's offsets into them.

    A text with fewer words, including none, produces a single shingle of all its words.
    """
    words = split_words(decode_texts(texts))
    counts = np.maximum(np.diff(words.offsets) - n_words + 1, 1)
    rows, positions = enumerate_items(counts)
    starts = words.offsets[rows] + positions
    ends = np.minimum(starts + n_words, words.offsets[rows + 1])
    return hash_ranges(words.hashes, starts, ends), lengths_to_offsets(counts)


def _hash_casefolded_ranges(
    characters: Characters, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash character ranges after full case folding, which expands `ß` and ligatures to multiple letters."""
    folded = characters.map(fold_case, np.uint64)
    insert_positions, extra_codes = [], []
    for code in characters.alphabet.tolist():
        for letter in chr(code).casefold()[1:]:
            insert_positions.append(np.flatnonzero(characters.codes == code) + 1)
            extra_codes.append(np.full(len(insert_positions[-1]), ord(letter)))
    if insert_positions:
        order = np.argsort(np.concatenate(insert_positions), kind="stable")
        insert_positions, extra_codes = (
            np.concatenate(insert_positions)[order],
            np.concatenate(extra_codes)[order],
        )
        folded = np.insert(folded, insert_positions, extra_codes)
        starts, ends = (
            bounds + np.searchsorted(insert_positions, bounds, "right")
            for bounds in (starts, ends)
        )
    return hash_ranges(folded, starts, ends)
