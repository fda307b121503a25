from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelhouse.functions import continents, numbers, periods, text
from tests.sources import INF, NAN


@pytest.fixture
def evaluate(frame):
    """Return a helper that applies a column function to each value and collects the results in order."""

    def apply(column_fn, data_type, values):
        df = frame(f"x {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]

    return apply


def test_finite_or_null_converts_nan_and_infinities_to_null(evaluate):
    assert evaluate(numbers.finite_or_null, "double", [1.5, NAN, INF, -INF, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_parse_decimals_accepts_sign_point_exponent_and_surrounding_spaces(evaluate):
    cells = ["1.5", " -2 ", "+3.", ".25", "1E+3", "4e-1"]
    assert evaluate(numbers.parse_decimals, "array<string>", [cells]) == [
        [1.5, -2, 3, 0.25, 1000, 0.4]
    ]


def test_parse_decimals_returns_null_for_invalid_values(evaluate):
    cells = [
        "..",
        "",
        None,
        "NaN",
        "inf",
        "1,5",
        "7.5f",
        "1d",
        "0x1p3",
        "1e999",
        "1\n",
        "\t1",
        "٣",
        "1 2",
    ]
    cells.append("9" * 100_000 + "x")
    assert evaluate(numbers.parse_decimals, "array<string>", [cells]) == [
        [None] * len(cells)
    ]


def test_parse_digits_accepts_only_ascii_digits_up_to_max_length(evaluate):
    values = ["7", "07", "123", "", " 7", "+7", "7\n", "7.0", None]
    assert evaluate(lambda x: numbers.parse_digits(x, 2), "string", values) == [
        7,
        7,
        *[None] * 7,
    ]


def test_percent_change_is_relative_to_absolute_previous_value(evaluate):
    changes = evaluate(
        lambda x: numbers.percent_change(F.lit(-1.0), x),
        "double",
        [-2.0, 4.0, 0.0, None],
    )
    assert changes == [50, -125, None, None]


def test_year_labels_are_validated_parsed_and_formatted(evaluate):
    labels = ["YR1999", "yr1999", "YR1999 ", "YR1999\n", "YR199", "YR2021Q3", "1999"]
    assert evaluate(periods.is_year_label, "string", labels) == [True, *[False] * 6]
    assert evaluate(periods.parse_year_label, "string", ["YR1999", "YR0042"]) == [
        1999,
        42,
    ]
    assert evaluate(periods.format_year_label, "bigint", [1999, 42]) == [
        "YR1999",
        "YR0042",
    ]


def test_audit_date_and_time_use_utc_minus_three_even_in_session_timezone_dst_gap(
    evaluate,
):
    timestamps = [
        datetime(2023, 7, 5, 2, 59, 59, 999_999),
        datetime(2023, 3, 12, 5, 30),
        None,
    ]
    assert evaluate(periods.audit_date, "timestamp_ntz", timestamps) == [
        date(2023, 7, 4),
        date(2023, 3, 12),
        None,
    ]
    assert evaluate(periods.audit_time, "timestamp_ntz", timestamps) == [
        "23:59:59",
        "02:30:00",
        None,
    ]


def test_short_name_is_not_trimmed(evaluate):
    names = ["Norland, Rep. of", "Norland , Duchy", "Norland", ",", None]
    assert evaluate(text.short_name, "string", names) == [
        "Norland",
        "Norland ",
        "Norland",
        "",
        None,
    ]


def test_folder_names_are_unique_and_filesystem_safe(evaluate):
    codes = [
        "GDP.PC",
        "gdp.pc",
        " GDP.PC",
        "A/B",
        "A=B",
        "Ñ",
        "..",
        "L" * 300,
        "L" * 301,
    ]
    names = evaluate(text.safe_folder_name, "string", codes)
    assert names[0] == "GDP.PC"
    assert len({name.lower() for name in names}) == len(codes)
    assert all(
        name.isascii() and len(name) < 100 and not set(name) & set("/= ")
        for name in names
    )


def test_continent_lookups_require_exact_match(evaluate):
    assert evaluate(
        continents.continent_number, "string", ["Africa", "africa", None]
    ) == [6, None, None]
    assert evaluate(continents.spanish_name, "bigint", [5, 0, 2**40]) == [
        "Oceanía",
        None,
        None,
    ]
