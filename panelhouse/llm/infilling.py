"""Fill-in-the-middle (FIM) examples: move a text's middle span to the end, so a model learns to infill from context.

All random choices derive from a hash of the seed and the document id, so task retries produce the same examples.
No shuffle is required.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.documents import (
    doc_rank,
    alias_input_columns,
    restore_input_columns,
    sanitized_text,
)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

# Unit patterns. A text is only split at unit boundaries.
WORD_OR_CHARACTER = "[A-Za-z]+|[^A-Za-z]"
CHARACTER = "(?s:.)"
LINE = r"[^\n]*\n|[^\n]+"

_SPLIT_FIELDS = "n_units", "middle_start", "middle_end"


class Sentinels(NamedTuple):
    """Sentinel tokens that precede each segment. No sentinel may contain or overlap another, or overlap itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingSettings:
    """Settings for splitting and formatting examples. Use a different seed for each epoch."""

    # A regex whose consecutive matches must cover any text and must never be empty.
    unit: str = WORD_OR_CHARACTER
    seed: int = 1
    transformed_percent: int = 90
    # The percentage of transformed texts that use suffix-prefix-middle (SPM) order.
    suffix_first_percent: int = 20
    markers: Sentinels = Sentinels()


def fill_in_middle(
    docs: DataFrame, settings: InfillingSettings = InfillingSettings()
) -> DataFrame:
    """Split each full text in three, and add `n_units`, `form`, `prefix_chars`, `middle_chars` and the example `output`.

    The two split points can fall on any unit boundary, including the start and end of the text; if they coincide, the
    middle is empty. `form` is `psm` (prefix, suffix, middle), `spm`, or `plain` for an unchanged text, whose segment
    lengths are null. Null and empty texts are plain with an empty output. Texts that contain a sentinel are also
    plain, to keep the transformation reversible.

    Rows with a null id are seeded by their text, and duplicate rows get identical results. A very long text uses about
    80 bytes of task memory per unit. Empty input gives an empty result. Other columns are passed through, unless they
    have the same name as a result column.
    """
    text, sentinels = F.col("text"), settings.markers
    digest = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), doc_rank().cast("string")), 256
    )
    df = alias_input_columns(docs, text=sanitized_text(), digest=digest)
    *split_draws, form_draw, order_draw = (
        F.conv(F.substring("digest", start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    )
    is_plain = reduce(or_, map(text.contains, sentinels), text == "") | (
        form_draw % 100 >= settings.transformed_percent
    )
    form = F.when(is_plain, PLAIN).when(
        order_draw % 100 < settings.suffix_first_percent, SUFFIX_FIRST
    )
    df = df.withColumns(
        {
            "cuts": _compute_split_points(settings.unit, text, *split_draws),
            "form": form.otherwise(PREFIX_FIRST),
        }
    )

    n_units, start, end = (F.col("cuts")[name] for name in _SPLIT_FIELDS)
    prefix = F.concat(F.lit(sentinels.prefix), F.left(text, start))
    suffix = F.concat(F.lit(sentinels.suffix), F.substr(text, end + 1))
    middle = F.concat(F.lit(sentinels.middle), F.substr(text, start + 1, end - start))
    is_transformed = F.col("form") != PLAIN
    context = F.when(F.col("form") == SUFFIX_FIRST, F.concat(suffix, prefix)).otherwise(
        F.concat(prefix, suffix)
    )
    result_columns = {
        "n_units": n_units,
        "form": F.col("form"),
        "prefix_chars": F.when(is_transformed, start),
        "middle_chars": F.when(is_transformed, end - start),
        "output": F.when(is_transformed, F.concat(context, middle)).otherwise(text),
    }
    return restore_input_columns(df.withColumns(result_columns), docs, *result_columns)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a fill-in-the-middle example."""
    context, middle = (
        F.substring_index(output, sentinels.middle, side) for side in (1, -1)
    )
    prefix = F.substring_index(
        F.substring_index(context, sentinels.prefix, -1), sentinels.suffix, 1
    )
    suffix = F.substring_index(
        F.substring_index(context, sentinels.suffix, -1), sentinels.prefix, 1
    )
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))


def _compute_split_points(
    unit: str, text: Column, first_draw: Column, second_draw: Column
) -> Column:
    """Return the unit count and both split offsets in code points, using the repeated captures of one regex match."""
    # Matches like `(unit)*`, but the atomic group discards backtracking state, which would overflow on millions of units.
    units_pattern = regex.compile(f"(?>({unit}){{1,1024}})*")
    if regex.fullmatch(unit, ""):
        raise ValueError(f"The unit {unit!r} may be empty.")

    def split_text(text: str, *draws: int) -> tuple[int, ...]:
        match = units_pattern.fullmatch(text)
        if match is None:
            raise ValueError(f"The unit {unit!r} doesn't cover every text.")
        ends = match.ends(1)
        split_indices = sorted(draw % (len(ends) + 1) for draw in draws)
        return len(ends), *(ends[n - 1] if n else 0 for n in split_indices)

    def split_batch(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        splits = map(
            split_text,
            (text.as_py() for text in texts),
            first_draws.to_pylist(),
            second_draws.to_pylist(),
        )
        return pa.array(
            list(splits), pa.struct(dict.fromkeys(_SPLIT_FIELDS, pa.int64()))
        )

    return F.arrow_udf(
        split_batch, ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
    )(text, first_draw, second_draw)
