"""Synthetic text generators and helpers for the tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that the operators also use for intermediate columns.
CONFLICTING_COLUMN_NAMES = "doc_rank text_tag repeated node doc page size count draw digest shape label place payload".split()

# Synthetic languages, two per family. Languages in the same family share most of their syllables.
SYLLABLES = {
    "en": "th er an ing st wh ou ly ed sh",
    "de": "th er an ing st sch ung ei ä tz",
    "fr": "le que la re on eau é oi aux ç",
    "es": "le que la re on ción os ñ ado í",
}


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate random words. Different seeds are very unlikely to share a multi-word sequence."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, count: int, lang: str = "en") -> str:
    return " ".join(words(seed, count, lang))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def get_removed_spans(row) -> list[tuple[int, int]]:
    return [tuple(span) for span in row.removed_spans]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMN_NAMES` (each set to its name), columns named like operator outputs, and a map column with a dotted name."""
    output_columns = dict.fromkeys(
        "removed_spans class_id score fingerprint copy_no host n_leaks".split(),
        F.lit("?"),
    )
    dotted_map_column = {"a.b": F.create_map(F.lit(1), F.lit(2))}
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | output_columns
        | dotted_map_column
    )
