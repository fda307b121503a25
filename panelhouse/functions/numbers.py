"""Numeric parsing and comparison helpers. Missing values are always null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative differences up to this size are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9

# Log2 of the number of HyperLogLog registers; gives a standard error of 0.8%.
HLL_PRECISION_BITS = 14

# Optional sign and ASCII digits; leading and trailing spaces are allowed.
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"
# Optional sign, ASCII digits with an optional point, optional exponent; leading and trailing spaces are allowed.
DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def parse_decimals(texts: Column) -> Column:
    """Parse an array of spreadsheet cells as doubles. Anything other than a finite decimal becomes null.

    A plain cast is too lenient: it accepts `NaN`, `inf` and `7.5f`.
    """
    numbers = F.transform(
        texts, lambda text: F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    )
    return F.transform(numbers, finite_or_null)


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse a string of up to `max_digits` ASCII digits as an integer. Any other input becomes null."""
    return F.when(text.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change relative to `abs(previous)`, or null if that is zero or either input is null."""
    return F.try_divide(100 * (current - previous), F.abs(previous))


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places so that floating-point summation order does not affect comparisons."""
    return F.round(value, 6)


def total(count: str) -> Column:
    """Sum a count column, keeping its name and treating null as 0."""
    return F.coalesce(F.sum(count), F.lit(0)).alias(count)


def estimate_distinct(value: Column | str) -> Column:
    """Return an aggregate for the approximate distinct count of a non-null column, independent of row order.

    An unmerged HyperLogLog sketch gives an estimate that depends on update order. Taking its union with
    itself removes that dependence. Values are hashed first because the sketch ignores empty strings.
    """
    sketch = F.hll_sketch_agg(F.xxhash64(value), HLL_PRECISION_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
