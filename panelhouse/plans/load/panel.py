"""Extract the configured countries and indicators from the feed and clean the resulting panel."""

from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from panelhouse.operators import cleaning
from panelhouse.operators.cleaning import DEFAULT_RULES, CleaningRules
from panelhouse.operators.joins import repartition_by_key, prefilter
from panelhouse.operators.reshape import (
    WIDE_KEYS,
    SeriesPanel,
    WidePanel,
    build_dense_panel,
)
from panelhouse.operators.revisions import get_current_cells, drop_superseded
from panelhouse.plans.load.parameters import read_listed_codes
from panelhouse.plans.steps import StepResult, load_step, run_steps
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.csv_files import CsvFile
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.schemas import BIGINT, DOUBLE, STRING, schema
from panelhouse.sources.warehouse import Warehouse

EXTRACTED_YEARS = 36
PANEL_INPUTS = ("observations", "run_parameters")

WIDE_FILE = "panel_wide"
RECORDS_FILE = "panel_long"
DESCRIBED_FILE = "panel_described"
DESCRIBED_KEY_HEADERS = ("Country", "Year")
RECORD_SCHEMA = schema(
    country_code=STRING, obs_year=BIGINT, indicator_code=STRING, obs_value=DOUBLE
)

HEADLINE_INDICATORS = {
    "pop_total": "POP.TOTAL",
    "life_total": "LIFE.TOTAL",
    "gdp_pc": "GDP.PC",
}


def extract_wide_panel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    n_years: int = EXTRACTED_YEARS,
) -> DataFrame:
    """Write the latest years of the listed countries as a dense CSV, one column per listed indicator.

    Every cell holds its latest revision, and every listed country has a row for every extracted
    year. Returns a summary of each written row: its non-null value count and three headline indicators.
    """
    return write_wide_panel.using(n_years=n_years, compress=False).run(
        Warehouse(spark, source_dir, warehouse_dir)
    )


def wide_panel_to_records(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract the wide file and unpivot it to one record per country, year and indicator.

    Records with null values are retained because cleaning needs to count them.
    """
    export_steps = (
        step.using(compress=False) for step in (write_wide_panel, write_panel_records)
    )
    return run_steps(Warehouse(spark, source_dir, warehouse_dir), *export_steps)


def export_described_panel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the wide panel for analysts, using indicator descriptions as column headers.

    Missing descriptions fall back to the indicator code, and duplicate headers get the code appended in brackets.
    Reads the export back and returns each indicator column's header, row and non-null counts, year range and mean.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    warehouse.require(*PANEL_INPUTS, "indicator_catalog")
    panel = extract_panel(warehouse)
    file = warehouse.file(DESCRIBED_FILE)
    listed_indicators = _non_blank_listed_codes(
        warehouse, "indicators", "indicator_code"
    )
    catalog = (
        warehouse.read("indicator_catalog")
        .select("indicator_code", "description")
        .distinct()
    )
    descriptions = dict(
        catalog.join(listed_indicators, "indicator_code", "left_semi").collect()
    )
    headers = _deduplicate_headers(
        {code: descriptions.get(code) or code for code in panel.indicators}
    )
    export_rows = panel.rows.withColumn(
        "period_label", F.substring("period_label", 3, 4)
    )
    file.write(
        WidePanel(export_rows, panel.indicators)
        .to_columns()
        .toDF(*DESCRIBED_KEY_HEADERS, *headers)
    )

    written = _read_wide_panel(file)
    year = F.when(F.col("value").isNotNull(), F.col("period_label").cast("bigint"))
    header_rows = zip(range(len(headers)), panel.indicators, written.indicators)
    column_stats = (
        written.rows.select(
            "period_label", F.posexplode("cells").alias("position", "value")
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.avg("value").alias("mean_value"),
        )
    )
    header_lookup = create_literal_df(
        spark,
        header_rows,
        schema(position=BIGINT, indicator_code=STRING, header=STRING),
    )
    return (
        header_lookup.join(column_stats, "position", "left")
        .drop("position")
        .fillna({"n_rows": 0, "n_values": 0})
    )


def clean_panel(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the records a load would store, with `is_imputed` marking nulls filled with the series mean.

    Low-coverage indicators and sparse series are dropped, so the result has no null values.
    """
    return cleaning.clean(
        extract_series(Warehouse(spark, source_dir, warehouse_dir)), rules
    )


def indicator_coverage(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count each listed indicator's cells, values and countries, and flag whether it meets the coverage threshold."""
    return cleaning.compute_indicator_coverage(
        extract_series(Warehouse(spark, source_dir, warehouse_dir)), rules
    )


def sparse_series_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether cleaning keeps, imputes, overrides or drops each listed series."""
    return cleaning.classify_series(
        extract_series(Warehouse(spark, source_dir, warehouse_dir)), rules
    )


def extract_series(warehouse: Warehouse, n_years: int = EXTRACTED_YEARS) -> SeriesPanel:
    """Return the latest revisions for the listed countries and indicators, one row per series."""
    countries = _non_blank_listed_codes(warehouse, "countries", "country_code")
    indicators = _non_blank_listed_codes(warehouse, "indicators", "indicator_code")
    return SeriesPanel.from_feed(
        warehouse.read("observations"), countries, indicators, n_years
    )


def extract_panel(
    warehouse: Warehouse,
    n_years: int = EXTRACTED_YEARS,
    released_before: date | None = None,
) -> WidePanel:
    """Return the latest revisions for the listed countries and indicators as a dense panel, one column per indicator.

    If `released_before` is set, return a point-in-time snapshot as of 00:00 UTC on that date.
    """
    feed = warehouse.read("observations")
    if released_before:
        feed = feed.filter(
            F.col("released_at") < F.lit(released_before).cast("timestamp_ntz")
        )
    countries = _non_blank_listed_codes(warehouse, "countries", "country_code")
    indicators = sorted(
        code
        for (code,) in _non_blank_listed_codes(
            warehouse, "indicators", "indicator_code"
        ).collect()
    )
    cells = get_current_cells(
        repartition_by_key(
            prefilter(feed.drop("footnote"), countries),
            "country_code",
            shrink=drop_superseded,
        )
    )
    return build_dense_panel(cells, countries, indicators, n_years)


@load_step("extract_panel", reads=PANEL_INPUTS)
def write_wide_panel(
    warehouse: Warehouse, n_years: int = EXTRACTED_YEARS, compress: bool = True
) -> StepResult:
    panel = extract_panel(warehouse, n_years)
    n_rows = warehouse.file(WIDE_FILE).write(panel.to_columns(), compress)
    written = _read_wide_panel(warehouse.file(WIDE_FILE))
    summary = written.rows.select(
        *WIDE_KEYS,
        F.size(F.array_compact("cells")).cast("bigint").alias("n_values"),
        *(written.cell(code).alias(name) for name, code in HEADLINE_INDICATORS.items()),
    )
    return StepResult(summary, RowCounts(n_rows))


@load_step("reshape_panel")
def write_panel_records(warehouse: Warehouse, compress: bool = True) -> StepResult:
    records = _read_wide_panel(warehouse.file(WIDE_FILE)).to_records()
    return StepResult(
        records, RowCounts(warehouse.file(RECORDS_FILE).write(records, compress))
    )


def _non_blank_listed_codes(
    warehouse: Warehouse, list_name: str, column: str
) -> DataFrame:
    return (
        read_listed_codes(warehouse, list_name, column)
        .filter(F.col(column) != "")
        .select(column)
    )


def _read_wide_panel(file: CsvFile) -> WidePanel:
    header = file.header()
    fields = [
        StructField(name, STRING if index < len(WIDE_KEYS) else DOUBLE)
        for index, name in enumerate(header)
    ]
    return WidePanel.from_columns(
        file.read(StructType(fields)), header[len(WIDE_KEYS) :]
    )


def _deduplicate_headers(headers_by_code: Mapping[str, str]) -> list[str]:
    """Append the indicator code to each duplicate header, repeating until all headers are unique."""
    headers = dict(headers_by_code)
    while True:
        counts = Counter([*DESCRIBED_KEY_HEADERS, *headers.values()])
        if max(counts.values()) == 1:
            return list(headers.values())
        headers = {
            code: f"{header} [{code}]" if counts[header] > 1 else header
            for code, header in headers.items()
        }
