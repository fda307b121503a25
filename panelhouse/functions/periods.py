"""Helpers for period labels and audit timestamps. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source data for this year is incomplete, so loads and KPIs exclude it.
INCOMPLETE_YEAR = 2022

# Audit timestamps are stored in UTC and displayed in the operators' time zone.
AUDIT_UTC_OFFSET_HOURS = -3


def is_year_label(label: Column) -> Column:
    """Return true if the label is exactly `YR` followed by four ASCII digits."""
    return label.rlike(r"^YR[0-9]{4}\z")


def parse_year_label(label: Column) -> Column:
    """Extract the year from a label that `is_year_label` accepts, e.g. 2021 from `YR2021`."""
    return F.substring(label, 3, 4).try_cast("bigint")


def format_year_label(year: Column) -> Column:
    """Format a year as a label, e.g. 2021 as `YR2021`."""
    return F.concat(F.lit("YR"), F.lpad(year.cast("string"), 4, "0"))


def audit_date(logged_at: Column) -> Column:
    """Convert a UTC timestamp to a date in the operators' time zone."""
    return _to_audit_time_zone(logged_at).cast("date")


def audit_time(logged_at: Column) -> Column:
    """Format a UTC timestamp as `HH:mm:ss` in the operators' time zone, truncating fractional seconds."""
    return F.substring(
        F.substring_index(_to_audit_time_zone(logged_at).cast("string"), " ", -1), 1, 8
    )


def _to_audit_time_zone(logged_at: Column) -> Column:
    return logged_at + F.expr(f"INTERVAL {AUDIT_UTC_OFFSET_HOURS} HOURS")
