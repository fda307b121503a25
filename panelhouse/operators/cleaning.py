"""Data quality rules that determine which series of an extracted panel are loaded.

The operators work on one row per series and count missing values without materializing them. They support
any number of countries and indicators.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.numbers import total
from panelhouse.functions.periods import INCOMPLETE_YEAR
from panelhouse.operators.joins import join_lookup
from panelhouse.operators.reshape import SeriesPanel
from panelhouse.operators.revisions import SERIES_KEYS


class Override(NamedTuple):
    """A constant that replaces the source values of one series."""

    country_code: str
    indicator_code: str
    value: float


@dataclass(frozen=True)
class CleaningRules:
    excluded_years: tuple[int, ...] = (INCOMPLETE_YEAR,)
    # An indicator is kept only if its value count across all countries and years exceeds this threshold.
    thin_limit: int = 1000
    # Maximum fraction of years that a series may be missing.
    max_missing_share: Fraction = Fraction(2, 5)
    # This city state has no rural area, so its rural growth is 0 rather than missing.
    overrides: tuple[Override, ...] = (Override("ULMIQ", "RURAL.GROWTH", 0.0),)

    def __post_init__(self) -> None:
        if len({override[:2] for override in self.overrides}) < len(self.overrides):
            raise ValueError("A series can have only one override.")

    def in_scope(self, panel: SeriesPanel) -> SeriesPanel:
        return replace(
            panel,
            years=[year for year in panel.years if year not in self.excluded_years],
        )

    def is_thin(self, n_values: Column) -> Column:
        return n_values <= self.thin_limit

    def is_sparse(self, n_missing: Column, n_years: Column | int) -> Column:
        return (
            n_missing * self.max_missing_share.denominator
            > n_years * self.max_missing_share.numerator
        )

    def is_overridden(self) -> Column:
        country = F.col("country_code")
        indicator = F.col("indicator_code")
        conditions = (
            (country == override.country_code) & (indicator == override.indicator_code)
            for override in self.overrides
        )
        return reduce(or_, conditions, F.lit(False))


DEFAULT_RULES = CleaningRules()


def compute_indicator_coverage(
    panel: SeriesPanel, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return `n_cells`, `n_values`, `n_countries` (those with a value) and `is_kept` for each indicator."""
    panel = rules.in_scope(panel)
    n_cells = F.lit(panel.countries.count() * len(panel.years)).cast("bigint")
    return (
        _series_value_counts(panel, panel.indicators)
        .filter(n_cells > 0)
        .groupBy("indicator_code")
        .agg(
            n_cells.alias("n_cells"),
            total("n_values"),
            F.count_if(F.col("n_values") > 0).alias("n_countries"),
        )
        .withColumn("is_kept", ~rules.is_thin(F.col("n_values")))
    )


def classify_series(
    panel: SeriesPanel, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return `n_years`, `n_missing` and `verdict` for each series, where `verdict` is how `clean` handles it."""
    panel = rules.in_scope(panel)
    n_years = F.lit(len(panel.years)).cast("bigint")
    counts_df = (
        _series_value_counts(panel, panel.every_series())
        .filter(n_years > 0)
        .groupBy(*SERIES_KEYS)
        .agg(total("n_values"))
    )
    valid_indicators_df = _filter_indicators_by_coverage(panel, rules).withColumn(
        "is_kept", F.lit(True)
    )
    n_missing = n_years - F.col("n_values")
    verdict = (
        F.when(F.col("is_kept").isNull(), "thin_indicator")
        .when(rules.is_overridden(), "overridden")
        .when(rules.is_sparse(n_missing, n_years), "sparse")
        .when(n_missing > 0, "imputed")
        .otherwise("complete")
    )
    return join_lookup(
        counts_df, valid_indicators_df, ["indicator_code"], "left"
    ).select(
        *SERIES_KEYS,
        n_years.alias("n_years"),
        n_missing.alias("n_missing"),
        verdict.alias("verdict")
    )


def clean(panel: SeriesPanel, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Drop low-coverage indicators, apply overrides, drop sparse series and impute missing values with the series mean.

    The order matters: an override doesn't count towards its indicator's coverage, but does exempt its
    series from the sparsity check. Means are summed in year order, so reruns produce exactly the
    same values. Returns one record per remaining series and year.
    """
    panel = rules.in_scope(panel)
    years = F.lit(panel.years).cast("array<bigint>")
    n_years = len(panel.years)
    n_values = F.size("values")
    is_usable = (n_values > 0) & ~rules.is_sparse(n_years - n_values, n_years)
    source_df = panel.series.filter(is_usable & ~rules.is_overridden())
    series_df = reduce(
        DataFrame.union,
        (
            _build_override_series(panel, years, override)
            for override in rules.overrides
        ),
        source_df,
    )
    mean = F.try_divide(
        F.aggregate("values.obs_value", F.lit(0.0), lambda acc, x: acc + x), n_values
    )
    exploded_df = (
        join_lookup(
            series_df,
            _filter_indicators_by_coverage(panel, rules),
            ["indicator_code"],
            "left_semi",
        )
        .select(
            *SERIES_KEYS,
            mean.alias("mean_value"),
            F.map_from_entries("values").alias("by_year")
        )
        .withColumn("obs_year", F.explode(years))
    )
    value = F.try_element_at("by_year", "obs_year")
    return exploded_df.select(
        "country_code",
        "obs_year",
        "indicator_code",
        F.coalesce(value, "mean_value").alias("obs_value"),
        value.isNull().alias("is_imputed"),
    )


def _filter_indicators_by_coverage(
    panel: SeriesPanel, rules: CleaningRules
) -> DataFrame:
    counts_df = panel.series.groupBy("indicator_code").agg(
        F.sum(F.size("values")).alias("n_values")
    )
    return counts_df.filter(~rules.is_thin(F.col("n_values"))).select("indicator_code")


def _series_value_counts(panel: SeriesPanel, keys_df: DataFrame) -> DataFrame:
    """Return `n_values` for each stored series, plus a zero-count row for each key in `keys_df`."""
    counts_df = panel.series.select(
        *keys_df.columns, F.size("values").alias("n_values")
    )
    return counts_df.union(keys_df.withColumn("n_values", F.lit(0)))


def _build_override_series(
    panel: SeriesPanel, years: Column, override: Override
) -> DataFrame:
    value = F.lit(float(override.value)).alias("obs_value")
    values = F.transform(years, lambda year: F.struct(year.alias("obs_year"), value))
    country_df = panel.countries.filter(F.col("country_code") == override.country_code)
    return country_df.select("country_code", F.lit(override.indicator_code), values)
