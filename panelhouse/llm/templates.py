"""Tokenize texts into templates, replacing numbers, names and units with typed placeholders."""

from typing import NamedTuple
from unicodedata import category, east_asian_width

import numpy as np
import pyarrow as pa

from panelhouse.llm.arrays import hash_ranges, run_offsets
from panelhouse.llm.texts import Characters, Words, decode_texts, split_words

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of time, length, mass, volume, currency and a few others. Currency symbols are detected by Unicode category.
UNIT_WORDS = """
    second seconds minute minutes hour hours day days week weeks month months year years
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonne tonnes
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    cent cents dollar dollars euro euros yen rupee rupees percent degree degrees watt watts volt volts
"""
UNIT_SIGNS = "%°"
# Stop words that are never treated as names, even when capitalised.
COMMON_WORDS = """
    a after all an and are as at before but by calculate compute do does each every find for from given how if in is
    it its of on or so suppose that the then there these this those to what when where which while who why with
"""

_OTHER, _LETTER, _DIGIT, _SIGN, _SYLLABLE = range(5)


class Lexicon(NamedTuple):
    """A lookup table from sorted word hashes to token types."""

    hashes: np.ndarray
    types: np.ndarray


class Tokens(NamedTuple):
    """The tokens of a block of texts and their types. Non-`LITERAL` tokens are template slots."""

    words: Words
    types: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, with each slot replaced by its type."""
        return np.where(self.types == LITERAL, self.words.hashes, self.types)

    def slot_values(self, positions: np.ndarray) -> np.ndarray:
        """Return the hashed slot values at `positions`, with the type encoded in the lowest two bits."""
        return (self.words.hashes[positions] << 2 | self.types[positions]).view(
            np.int64
        )


def build_lexicon(
    numbers: str = NUMBER_WORDS, units: str = UNIT_WORDS, common: str = COMMON_WORDS
) -> Lexicon:
    """Build a lexicon from three whitespace-separated word lists. The defaults are English."""
    words = split_words(decode_texts(pa.array([numbers, units, common])))
    types = np.repeat(
        np.array([NUMBER, UNIT, LITERAL], np.uint8), np.diff(words.offsets)
    )
    order = np.argsort(words.hashes, kind="stable")
    return Lexicon(
        np.append(words.hashes[order], ~np.uint64(0)),
        np.append(types[order], np.uint8(LITERAL)),
    )


def tokenize(characters: Characters, lexicon: Lexicon) -> tuple[Tokens, Tokens]:
    """Return two tokenizations: one with only literals and one with typed slots. Punctuation and case are ignored.

    Consecutive capitalised words form a single name slot, and a multi-word number forms a single number slot. East
    Asian scripts do not require spaces between words, so each of their characters is a separate token.
    """
    char_classes = characters.map(_classify_character, np.uint8)
    digit_positions = np.flatnonzero(char_classes == _DIGIT)
    digit_gaps = digit_positions[:-1][np.diff(digit_positions) == 2] + 1
    char_classes[
        digit_gaps[np.isin(characters.codes[digit_gaps], (ord("."), ord(",")))]
    ] = _DIGIT
    char_classes[np.flatnonzero(char_classes == _SYLLABLE)[::2]] += 1
    words = split_words(characters, char_classes)

    initials = characters._replace(codes=characters.codes[words.starts])
    types = initials.map(_token_type_from_initial, np.uint8)
    lexicon_indices = np.searchsorted(lexicon.hashes, words.hashes)
    types = np.where(
        lexicon.hashes[lexicon_indices] == words.hashes,
        lexicon.types[lexicon_indices],
        types,
    )
    return Tokens(words, np.zeros_like(types)), _merge_adjacent_slots(
        characters, words, types
    )


def _merge_adjacent_slots(
    characters: Characters, words: Words, types: np.ndarray
) -> Tokens:
    candidates = np.flatnonzero((types[1:] == types[:-1]) & (types[1:] != LITERAL)) + 1
    previous_ends = words.ends[candidates - 1]
    should_merge = (words.starts[candidates] == previous_ends + 1) & np.isin(
        characters.codes[previous_ends], (ord(" "), ord("-"))
    )
    is_group_start = np.ones(len(types), bool)
    is_group_start[candidates[should_merge]] = False
    group_offsets = run_offsets(np.cumsum(is_group_start))
    group_starts = group_offsets[:-1]
    group_ends = group_offsets[1:]
    hashes = hash_ranges(words.hashes, group_starts, group_ends)
    merged = Words(
        words.starts[group_starts],
        words.ends[group_ends - 1],
        hashes,
        np.searchsorted(group_starts, words.offsets),
    )
    return Tokens(merged, types[group_starts])


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if character in UNIT_SIGNS or category(character) == "Sc":
        return _SIGN
    if category(character)[0] not in "LM":
        return _OTHER
    return _SYLLABLE if east_asian_width(character) == "W" else _LETTER


def _token_type_from_initial(character: str) -> int:
    return {_DIGIT: NUMBER, _SIGN: UNIT}.get(
        _classify_character(character), NAME if character.isupper() else LITERAL
    )
