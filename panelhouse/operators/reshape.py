"""Panel layouts: series (one row per series), wide (one row per country and year) and long (one record per cell)."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from panelhouse.concurrency import run_concurrently
from panelhouse.functions.periods import parse_year_label, format_year_label
from panelhouse.operators.joins import (
    join_lookup,
    checkpoint_with_key_filter,
    repartition_for_fan_out,
)
from panelhouse.operators.revisions import SERIES_KEYS, get_current_cells
from panelhouse.scratch import checkpoint, run_with_metrics

WIDE_KEYS = ("country_code", "period_label")

# One aggregate per label is the fastest pivot for a few labels, but every aggregate is evaluated for every cell.
MAX_SLOT_AGGREGATES = 64

# Indicator codes are batched into arrays of about this length for the cross join with countries.
CODES_PER_BLOCK = 1024


@dataclass(frozen=True)
class SeriesPanel:
    """A sparse grid of `countries`, `indicators` and `years`.

    `rows` has `country_code`, `indicator_code` and `values`, an array of (`obs_year`, `obs_value`) structs sorted
    by year. A series with no values may have no row.
    """

    rows: DataFrame
    countries: DataFrame
    indicators: DataFrame
    years: Sequence[int]

    @classmethod
    def from_feed(
        cls, feed: DataFrame, countries: DataFrame, indicators: DataFrame, n_years: int
    ) -> "SeriesPanel":
        """Build a panel of current cells for the given countries and indicators, over the latest `n_years` with data."""
        (countries, filter_by_country), (indicators, filter_by_indicator) = (
            run_concurrently(
                feed.sparkSession,
                lambda codes: checkpoint_with_key_filter(codes, codes.columns),
                (countries, indicators),
            )
        )
        cells = get_current_cells(
            filter_by_country(filter_by_indicator(feed.drop("footnote")))
        )
        series, years = _checkpoint_and_collect_years(
            _repartition_by_series(cells.filter(F.col("obs_value").isNotNull()))
        )
        return cls(series, countries, indicators, years[-n_years:])

    @classmethod
    def from_records(cls, records: DataFrame) -> "SeriesPanel":
        """Build a panel in a single pass from dense records, where missing values are null."""
        series, years = _checkpoint_and_collect_years(_repartition_by_series(records))
        countries, indicators = (series.select(key).distinct() for key in SERIES_KEYS)
        return cls(series, countries, indicators, years)

    @cached_property
    def series(self) -> DataFrame:
        """The rows with `values` filtered to non-null values within the panel's years."""
        values = F.filter(
            "values",
            lambda cell: cell["obs_value"].isNotNull()
            & cell["obs_year"].isin(*self.years),
        )
        return self.rows.withColumn("values", values)

    def every_series(self) -> DataFrame:
        """Return the cross product of country and indicator codes, including series with no values."""
        n_blocks = max(ceil(self.indicators.count() / CODES_PER_BLOCK), 1)
        by_block = self.indicators.groupBy(
            F.pmod(F.hash("indicator_code"), F.lit(n_blocks)).alias("block")
        )
        country_blocks = self.countries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        indicator_blocks = by_block.agg(
            F.to_json(F.collect_list("indicator_code")).alias("codes")
        )
        codes = F.explode(F.from_json("codes", "array<string>")).alias("indicator_code")
        return join_lookup(
            repartition_for_fan_out(country_blocks, *country_blocks.columns),
            indicator_blocks,
            ["block"],
        ).select("country_code", codes)


@dataclass(frozen=True)
class WidePanel:
    """Rows of `country_code`, `period_label` and a `cells` array in the order of `indicators`.

    Indicator codes contain dots and may differ only in case, so they are used as column names only on export.
    """

    rows: DataFrame
    indicators: Sequence[str]

    def cell(self, indicator: str) -> Column:
        """Return the value of one indicator, or null if it is not in the panel."""
        if indicator not in self.indicators:
            return F.lit(None).cast("double")
        return F.col("cells")[self.indicators.index(indicator)]

    def to_columns(self) -> DataFrame:
        """Return the panel with one column per indicator, named by its code."""
        cell_exprs = (f"cells[{position}]" for position in range(len(self.indicators)))
        return self.rows.selectExpr(*WIDE_KEYS, *cell_exprs).toDF(
            *WIDE_KEYS, *self.indicators
        )

    @classmethod
    def from_columns(cls, df: DataFrame, indicators: Sequence[str]) -> "WidePanel":
        """Build a panel from the two key columns followed by one column per indicator, matched by position."""
        value_columns = [f"_{position}" for position in range(len(indicators))]
        cells = (
            F.expr(f"array({', '.join(value_columns)})")
            .cast("array<double>")
            .alias("cells")
        )
        return cls(
            df.toDF(*WIDE_KEYS, *value_columns).select(*WIDE_KEYS, cells), indicators
        )

    def to_records(self) -> DataFrame:
        """Unpivot to one record per country, year and indicator, keeping null values."""
        cells = self.rows.select(
            "country_code",
            parse_year_label(F.col("period_label")).alias("obs_year"),
            F.posexplode("cells").alias("position", "obs_value"),
        )
        indicator_code = _constant_array(self.indicators, StringType())[
            F.col("position")
        ]
        return cells.select(
            "country_code",
            "obs_year",
            indicator_code.alias("indicator_code"),
            "obs_value",
        )


def build_dense_panel(
    cells: DataFrame, countries: DataFrame, indicators: Sequence[str], n_years: int
) -> WidePanel:
    """Pivot deduplicated cells into a dense grid of all `countries` and the latest `n_years` with data.

    Cells already partitioned by country are not shuffled again; others are shuffled before the pivot, while rows are still
    narrow. Each country's values end up in one partition, so later per-series aggregations can combine map-side.
    """
    keys = ["country_code", "obs_year"]
    indicator_cells = cells.filter(
        F.col("obs_value").isNotNull() & F.col("indicator_code").isin(*indicators)
    )
    selected_cells = indicator_cells.join(
        countries.hint("shuffle_hash"), "country_code", "left_semi"
    )
    pivoted = pivot_to_array(selected_cells, keys, "indicator_code", indicators).drop(
        "n_values"
    )
    pivoted, metrics = run_with_metrics(
        checkpoint, pivoted, years=F.collect_set("obs_year")
    )

    years = sorted(metrics["years"])[-n_years:]
    pivoted = pivoted.filter(F.col("obs_year").isin(*years))
    years_by_country = pivoted.groupBy("country_code").agg(
        F.collect_list("obs_year").alias("years")
    )
    all_years = F.lit(years).cast("array<bigint>")
    missing_years = F.coalesce(F.array_except(all_years, "years"), all_years)
    null_rows = (
        repartition_for_fan_out(countries, "country_code")
        .join(years_by_country.hint("merge"), "country_code", "left")
        .select("country_code", F.explode(missing_years).alias("obs_year"))
        .distinct()
        .withColumn(
            "cells", F.array_repeat(F.lit(None).cast("double"), len(indicators))
        )
    )
    grid = pivoted.unionByName(null_rows)
    rows = grid.select(
        "country_code",
        format_year_label(F.col("obs_year")).alias("period_label"),
        "cells",
    )
    return WidePanel(rows, indicators)


def pivot_to_array(
    cells: DataFrame, keys: Sequence[str], pivot_column: str, labels: Sequence
) -> DataFrame:
    """Pivot `obs_value` into a `cells` array per key, in the order of `labels`, with the non-null count as `n_values`.

    The input must have at most one cell per key and label, and `pivot_column` may contain only `labels`. Unlike
    Spark's `pivot`, which aggregates twice, this combines a key's cells before any shuffle.
    """
    label_array = _constant_array(labels, cells.schema[pivot_column].dataType)
    by_key = cells.withColumn(
        "_slot", F.array_position(label_array, F.col(pivot_column)).cast("int")
    ).groupBy(*keys)
    n_values = F.count("obs_value").alias("n_values")
    if len(labels) <= MAX_SLOT_AGGREGATES:
        aggregates_sql = ", ".join(
            f"max(obs_value) FILTER (WHERE _slot = {slot + 1})"
            for slot in range(len(labels))
        )
        return by_key.agg(
            F.expr(f"CAST(array({aggregates_sql}) AS array<double>) AS cells"), n_values
        )
    entries = F.sort_array(F.collect_list(F.struct("_slot", "obs_value"))).alias(
        "_entries"
    )
    padded = _pad_with_nulls(F.col("_entries"), len(labels))
    return by_key.agg(entries, n_values).select(
        *keys, padded.alias("cells"), "n_values"
    )


def _constant_array(values: Sequence, value_type: DataType) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(value_type))


def _repartition_by_series(cells: DataFrame) -> DataFrame:
    """Collect each series' cells into a sorted array. Its size is bounded by one cell per four-digit year."""
    return cells.groupBy(*SERIES_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("obs_year", "obs_value"))).alias("values")
    )


def _checkpoint_and_collect_years(series: DataFrame) -> tuple[DataFrame, list[int]]:
    series = checkpoint(series)
    return series, sorted(
        year
        for (year,) in series.select(F.explode("values.obs_year")).distinct().collect()
    )


def _pad_with_nulls(entries: Column, n_slots: int) -> Column:
    """Expand sorted sparse entries into a dense array of `n_slots` values, filling missing slots with null."""

    def null_array(count: Column) -> Column:
        return F.array_repeat(F.lit(None).cast("double"), count)

    def left_pad_entry(entry: Column, position: Column) -> Column:
        previous_slot = F.coalesce(F.get(entries, position - 1)["_slot"], F.lit(0))
        return F.concat(
            null_array(entry["_slot"] - previous_slot - 1), F.array(entry["obs_value"])
        )

    last_slot = F.element_at(entries, -1)["_slot"]
    return F.concat(
        F.flatten(F.transform(entries, left_pad_entry)), null_array(n_slots - last_slot)
    )
