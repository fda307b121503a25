"""Helpers that build source folders for tests. All countries, codes and values are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelhouse.sources import schemas

NAN, INF = math.nan, math.inf


def march_datetime(day: int, hour: int = 12) -> datetime:
    return datetime(2023, 3, day, hour)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema((schemas.INPUT_SCHEMAS | schemas.TABLE_SCHEMAS)[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_source(folder: Path, **tables: list[tuple]) -> str:
    """Write the given tables as Parquet, plus an empty table for each remaining input."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (dict.fromkeys(schemas.INPUT_SCHEMAS, []) | tables).items():
        pq.write_table(to_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def make_parameter_rows(first_id: int = 1, **parameters: list) -> list[tuple]:
    """Build `run_parameters` rows from lists of entries or (entry, detail) pairs."""
    rows = [
        (name, *(e if isinstance(e, tuple) else (e, None)))
        for name in parameters
        for e in parameters[name]
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, first_id)]


def make_sheet_row(
    sheet: str,
    country: str | None,
    series: str | None,
    cells: list,
    name: str | None = "N",
) -> tuple:
    """Build a sheet row, forward-filling the last cell through the final year."""
    return (
        sheet,
        name,
        country,
        "Series",
        series,
        *cells,
        *cells[-1:] * (36 - len(cells)),
    )


def make_sample_tables() -> dict[str, list[tuple]]:
    """Return source data for three countries and two indicators over five years, plus stale warehouse tables."""
    series = {
        ("AAAAA", "GDP.PC"): [10.0, 11.0, 12.0, 13.0, 14.0],
        ("AAAAA", "LIFE.TOTAL"): [70.0, None, 72.0, None, 77.0],
        ("BBBBB", "GDP.PC"): [1.0, 2.0, 3.0, 4.0, 5.0],
        ("BBBBB", "LIFE.TOTAL"): [60.0, None, None, None, 61.0],
        ("NOCAP", "GDP.PC"): [5.0, 5.0, 5.0, 5.0, 5.0],
    }
    obs_rows = [
        (*codes, f"YR{year}", v)
        for codes in series
        for year, v in enumerate(series[codes], 2017)
    ]
    return {
        "observations": [
            (obs_id, *row, march_datetime(1), None)
            for obs_id, row in enumerate(obs_rows, 1)
        ],
        "run_parameters": make_parameter_rows(
            countries=["AAAAA", "BBBBB", "NOCAP", "AAAAA"],
            indicators=["LIFE.TOTAL", "GDP.PC", "NO.SUCH"],
            classes=[("0", "No Imputado"), ("2", "Rentable"), ("x", "No number")],
        ),
        "country_catalog": [
            ("AAAAA", "Aland, Rep. of", "EEX", 50.0, 10.0, "New Town", "Europe"),
            ("BBBBB", "Béland", "ALX", 10.0, 100.0, "", "Asia"),
            ("NOCAP", "Nocapia", "ALX", 11.0, 101.0, None, "Asia"),
        ],
        "indicator_catalog": [
            ("GDP.PC", "Output per head", [("3", "Output")]),
            ("LIFE.TOTAL", "Life span", [("8", "Health"), ("22", "Trial")]),
        ],
        "dim_class": [(1, 0, "No Imputado"), (3, 2, "Rentable")],
        "dim_country": [(7, 3, 3, "AAAAA", "Aland", "Old Town", "EEX", 50.0, 10.0)],
        "dim_indicator": [(4, "GDP.PC", "Output, old wording")],
        "dim_category": [(1, "Output", 3), (2, "Hand-picked", None)],
        "indicator_category": [(4, 1), (4, 1), (4, 2), (9, 2)],
        "indicator_facts": [
            (10, 7, 4, 2016, 9.0),
            (11, 7, 4, 2017, 10.0),
            (12, 7, 4, 2018, 99.0),
        ],
        "audit_log": [
            (5, 2, "manual", "load_classes", "dim_class", 1, 0, 0, 0, march_datetime(1))
        ],
    }


def write_source_with_edge_cases(source_dir: Path, folder: Path) -> str:
    """Copy the source tables to `folder`, appending deliberately corrupt, ambiguous and duplicate rows."""
    for name, rows in _make_edge_case_rows().items():
        edge_case_table = to_arrow_table(name, rows)
        source_table = pq.read_table(source_dir / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_edge_case_rows() -> dict[str, list[tuple]]:
    indicators = [
        "pop.total",
        " GDP.PC ",
        "country_code",
        'A,"B"\nC',
        "`X`",
        "AÑO/1=%",
        "L" * 300,
        "#",
    ]
    indicators += ["__HIVE_DEFAULT_PARTITION__", "..", "007"]
    countries = [
        "ODD01",
        "odd01",
        " ODD01",
        "ODD\r\n2",
        "ODD03",
        "ODD04",
        "ODD05",
        "#ODD6",
        "ÖDD07",
        "NULL",
    ]
    year_labels = ["YR2020\n", "YR٢٠٢٠", "YR0001", "YR-202", "YR20211"]
    obs_rows = [("ODD01", code, "YR2020", 1.5) for code in [*indicators, ""]]
    obs_rows += [("ODD01", "POP.TOTAL", label, 2.0) for label in year_labels]
    obs_rows += [
        (code, "POP.TOTAL", f"YR{year}", year / 7)
        for code in countries
        for year in range(1995, 2023)
    ]
    obs_rows += [
        ("", "GDP.PC", f"YR{2017 + n}", value)
        for n, value in enumerate([5.0, -0.0, 1e-310, INF, -INF])
    ]
    obs_rows += [
        ("ODD03", "POP.URBAN", "YR2021", float(revision)) for revision in range(3000)
    ]
    observations = [
        (-obs_id, *row, march_datetime(12, 2), "🌍\nnote")
        for obs_id, row in enumerate(obs_rows, 1)
    ]

    numeric_strings = [
        "1e999",
        ".5",
        "5.",
        "+3",
        "\t1",
        "1\n",
        "٣",
        "0x10",
        "1d",
        " -2E-2 ",
        "-0",
        "1e",
        ".",
        "7",
    ]
    sheet_indicators = {
        "gdp": "GDP.PC",
        "growth": "POP.GROWTH",
        "age": "POP.SENIOR",
        "zone": "POP.URBAN",
    }
    sheet_indicators |= {
        "life": "LIFE.MALE",
        "health": "HEALTH.PUBLIC",
        "education": "EDU.NEW",
        "other": "GDP.PC",
    }
    sheet_rows = [
        make_sheet_row(sheet, "ODD01", code, numeric_strings)
        for sheet, code in sheet_indicators.items()
    ]
    sheet_rows += [
        make_sheet_row(sheet, "ODD03", code, ["70001"])
        for sheet, code in sheet_indicators.items()
    ]
    sheet_rows += [
        make_sheet_row(sheet, "", code, [None])
        for sheet, code in sheet_indicators.items()
    ]
    sheet_rows += [
        make_sheet_row("gdp", "ODD04", "GDP.GROWTH", ["21"], name=None),
        make_sheet_row("age", "ODD05", None, ["1"]),
    ]
    sheet_rows += [
        make_sheet_row("zone", "ODD05", "POP.SENIOR", ["1"]),
        make_sheet_row("life", "ODD05", "life.male", ["1"]),
    ]

    fact_rows = [(900, 2, 2021, float(n % 7)) for n in range(3000)]
    fact_rows += [
        (901, 3, year, value)
        for year, value in [(None, 1.0), (2021, INF), (2020, -INF), (2019, NAN)]
    ]
    fact_rows += [
        (902, 1, 2020, -0.0),
        (902, 5, 2020, 3.0),
        (902, 5, 2019, 0.0),
        (902, 90, 2020, 55.0),
    ]
    fact_rows += [
        (903, 3, 1990, 4.0),
        (999, 3, 2020, 1.0),
        (900, 91, 2020, NAN),
        (900, 99, 2020, 1.0),
    ]
    return {
        "observations": observations + observations[:1] * 3000,
        "run_parameters": make_parameter_rows(
            10**6,
            countries=[*countries, "", None, "ODD01"],
            indicators=[*indicators, "", "ML.OPS.CLUSTER"],
            classes=[
                ("007", "Last word"),
                ("1" * 19, "Long"),
                ("8\n", "Break"),
                ("9", ""),
                ("11", "é" * 50),
            ],
            selected=["Twin", "twin", "", None],
            aliases=[("N", "First"), ("N", "Second"), ("N", None), ("Second", "Third")],
            Countries=["ORVAX"],
        ),
        "country_catalog": [
            ("ODD01", ' "Odd"; land\nnorth , Rep.', "", 1.0, -0.0, " \\ ", "Asia"),
            ("odd01", ", Headless", "X", 1e-7, 2.0, "null", "Europe"),
            ("ODD\r\n2", "🌍" * 30, "XXX", 1.0, 2.0, "a\rb", "Africa"),
            ("ODD03", "🌍" * 31, "XXX", 1.0, 2.0, "C", "Africa"),
            ("ODD04", "Nanland", "XXX", NAN, INF, "C", "Oceania"),
            ("ODD05", "Lowland", "XXX", 1.0, 2.0, "C", "asia"),
            ("#ODD6", "Hashland", "XXX", 1.0, 2.0, "C", "Asia"),
            *[("ÖDD07", "Umlautia", "XXX", 1.0, 2.0, "C", "Asia")] * 3,
        ],
        "indicator_catalog": [
            (
                "pop.total",
                "",
                [
                    None,
                    ("03", "Zero first"),
                    (" 4", "Padded"),
                    ("0", "Nought"),
                    ("2", ""),
                ],
            ),
            ("L" * 300, "Overlong code", [("2", "Aid")]),
            ("ML.OPS.CLUSTER", "Derived", []),
        ],
        "year_sheets": sheet_rows
        + [make_sheet_row("inflation", "ODD01", "INFL.CONSUMER", ["2", "..", "4"])]
        * 1500,
        "indicator_facts": [(10**9 + n, *row) for n, row in enumerate(fact_rows)],
        "dim_country": [
            (900, 4, 3, "ODD01", ' Twin; "a"\n', "C", "XXX", NAN, 2.0),
            (901, 7, 3, "FAR01", "Twin", "C", "XXX", 1.0, 2.0),
            (902, 3, 99, "ODD03", "Twin", "C", "XXX", 1.0, 2.0),
            (903, 4, 40, "OLD01", "", "C", "XXX", 1.0, 2.0),
            (904, 1, 3, "EMPTY", "Factless", "C", "XXX", 1.0, 2.0),
        ],
        "dim_indicator": [
            (90, "LIFE.TOTAL", "Life span; again"),
            (91, "ONLY.NAN", "Urban_ratio"),
        ],
        "dim_category": [(50, "Towns again", 16)],
        "indicator_category": [(90, 5), (90, 5), (99, 1), (2, 77)],
        "dim_class": [(40, 2, "Rentable"), (41, 9, "Twice")],
        "audit_log": [
            *[(900, 70, None, None, None, None, None, None, None, None)] * 3,
            (
                900,
                70,
                "",
                "archive_files",
                "",
                1,
                None,
                2,
                3,
                datetime(2023, 3, 12, 5, 30, 0, 999_999),
            ),
            (
                900,
                70,
                "é",
                "load_facts",
                None,
                1,
                1,
                1,
                1,
                datetime(2023, 3, 12, 1, 30, 0, 500_000),
            ),
            (899, 71, "manual", "load_facts", None, 1, 1, 1, 1, None),
        ],
    }
