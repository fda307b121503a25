"""String helpers for names and codes, and lookups in constant mappings."""

from collections.abc import Mapping
from itertools import chain
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def short_name(full_name: Column | str) -> Column:
    """The text before the first comma: `Norland, Rep. of` gives `Norland`."""
    return F.substring_index(full_name, ",", 1)


def is_null_or_empty(text: Column | str) -> Column:
    """Return true for null or an empty string. Whitespace does not count as empty."""
    return F.coalesce(text, F.lit("")) == ""


def map_lookup(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def safe_folder_name(code: Column) -> Column:
    """Convert a code to a folder name that is valid and unique on every file system.

    Simple codes are used as is. Others are sanitized and get a hash suffix, because file systems
    differ in how they handle case, spaces, long names and non-ASCII characters.
    """
    sanitized_prefix = F.substring(F.regexp_replace(code, "[^A-Za-z0-9.]", "_"), 1, 30)
    return F.when(code.rlike(r"^[A-Z0-9.]{0,60}[A-Z0-9]\z"), code).otherwise(
        F.concat_ws("-", sanitized_prefix, F.sha2(code, 256))
    )
