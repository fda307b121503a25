"""Tests for quantiles, distributions, correlations and approximate aggregates, checked against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelhouse import jobs
from panelhouse.functions.numbers import estimate_distinct
from panelhouse.operators import correlation, distributions
from panelhouse.operators.quantiles import exact_quantiles
from panelhouse.operators.scaling import Scaler
from tests.comparison import assert_rows_equal, assert_tables_equal
from tests.sources import INF, NAN, march_datetime

GROUPED_SCHEMA = "name string, value double"


def flatten_groups(**groups):
    return [(name, value) for name, values in groups.items() for value in values]


@pytest.mark.parametrize("max_sorted", [100_000, 3])
def test_quantiles_are_exact_across_distributions(frame, max_sorted):
    rng = np.random.default_rng(1)
    groups = {
        "single": [4.0],
        "constant": [0.1] * 50,
        "two_values": [1.0] * 30 + [2.0] * 30,
        "around_zero": [-1e-320, -0.0, 0.0, 5e-324, -3.0, 3.0],
        "vast": (
            rng.choice([-1, 1], 300) * 10.0 ** rng.uniform(-300, 300, 300)
        ).tolist(),
        "neighbouring_doubles": (1 + np.arange(500) * 2.0**-52).tolist()
        + [1.001, 1.000001],
        "heavy_tail": rng.standard_cauchy(3000).tolist(),
    }
    invalid_rows = flatten_groups(single=[None, NAN, INF, -INF], nothing=[NAN]) + [
        (None, 1.0)
    ]
    quantiles = {"least": 0, "low": 0.1, "median": 0.5, "high": 0.75, "most": 1}
    df = frame(GROUPED_SCHEMA, flatten_groups(**groups) + invalid_rows)
    actual = {
        row[0]: row[1:]
        for row in exact_quantiles(
            df, ["name"], "value", quantiles, max_sorted
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, list(quantiles.values())), rtol=1e-14
        )


def test_quantiles_with_too_many_groups_to_broadcast(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, -1, id % 400) AS key", "double(id) AS value"
    )
    expected_df = df.groupBy("key").agg(F.median("value").alias("median"))
    assert_tables_equal(
        exact_quantiles(df, ["key"], "value", {"median": 0.5}), expected_df
    )


def test_describe(frame):
    df = frame(
        GROUPED_SCHEMA,
        flatten_groups(four=[1.0, 2.0, 3.0, 4.0, NAN], one=[7.0], none=[None, INF]),
    )
    assert_rows_equal(
        distributions.describe(df, ["name"], "value"),
        [
            ("four", 4, 1, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
            ("one", 1, 0, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
            ("none", 0, 2, *[None] * 7),
        ],
    )


def test_value_on_iqr_fence_is_not_an_outlier(frame):
    df = frame(
        GROUPED_SCHEMA,
        flatten_groups(
            far=[1.0, 2.0, 3.0, 4.0, 100.0],
            fence=[-1.1, 2.0, 3.0, 4.0, 7.0],
            flat=[5.0] * 3,
        ),
    )
    assert_rows_equal(
        distributions.box_stats(df, ["name"], "value"),
        [
            ("far", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("fence", 5, 2.0, 3.0, 4.0, 2.0, 7.0, 1),
            ("flat", 3, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    )
    assert_rows_equal(
        distributions.find_outliers(df, ["name"], "value"),
        [("far", 100.0, "high"), ("fence", -1.1, "low")],
    )


def test_histogram_puts_max_in_last_bin_and_constant_in_first_bin(frame):
    df = frame(
        GROUPED_SCHEMA,
        flatten_groups(spread=[0.0, 4.0, 5.0, 10.0, NAN], flat=[3.0, 3.0]),
    )
    assert_rows_equal(
        distributions.histogram(df, ["name"], "value", bins=2),
        [
            ("spread", 0, 0.0, 5.0, 2),
            ("spread", 1, 5.0, 10.0, 2),
            ("flat", 0, 3.0, 3.0, 2),
            ("flat", 1, 3.0, 3.0, 0),
        ],
    )


def test_scaler_uses_population_stddev_and_maps_constant_column_to_zero(frame):
    df = frame("x double, flat double", [(1.0, 0.1), (2.0, 0.1), (3.0, 0.3 / 3)])
    z = 1.5**0.5
    scaler, df = Scaler.fit(df, df.columns)
    assert_rows_equal(scaler.transform(df), [(-z, 0.0), (0.0, 0.0), (z, 0.0)])


@pytest.mark.parametrize("tile_size", [100, 4])
def test_correlation_matrix_matches_pandas_when_merged_across_blocks(
    spark, as_if_large, tile_size
):
    rng = np.random.default_rng(2)
    wide_pdf = pd.DataFrame(
        rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4)), columns=list("abcd")
    )
    wide_pdf["far_from_zero"] = wide_pdf["a"] + 1e6
    wide_pdf["constant"] = 0.1
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.3)
    wide_pdf["early"], wide_pdf["late"] = wide_pdf["b"].where(
        wide_pdf.index < 50
    ), wide_pdf["c"].where(wide_pdf.index >= 50)
    wide_pdf["flat_when_early"] = np.where(wide_pdf.index < 50, 0.7, wide_pdf["d"])
    long_df = spark.createDataFrame(wide_pdf.reset_index().melt("index").dropna())

    corr = wide_pdf.corr()
    pair_counts = wide_pdf.notna().astype(int).T @ wide_pdf.notna().astype(int)
    expected = [
        (a, b, pair_counts[a][b], None if np.isnan(corr[a][b]) else corr[a][b])
        for a in wide_pdf
        for b in wide_pdf
    ]
    assert (
        np.isnan(corr["early"]["flat_when_early"]) and pair_counts["early"]["late"] == 0
    )
    assert_rows_equal(
        correlation.correlation_matrix(
            long_df, "index", "variable", "value", tile_size
        ),
        expected,
    )


def test_target_correlations_skip_incomplete_pairs_and_constants(frame):
    rows = [(1, 0.1, 1.0), (2, 0.1, 2.0), (3, 0.1, None), (4, 0.1, 3.0)] * 7
    actual_df = correlation.target_correlations(
        frame("x long, flat double, y double", rows), ["x", "flat", "y"], ["y"]
    )
    assert_rows_equal(
        actual_df,
        [
            ("x", "y", 21, (27 / 28) ** 0.5),
            ("flat", "y", 21, None),
            ("y", "y", 21, 1.0),
        ],
    )


def test_distinct_estimates_are_accurate_across_cardinalities_and_ignore_order_and_duplicates(
    spark,
):
    cardinalities = [1, 2, 40, 1000, 30_000, 110_000, 125_000, 600_000]
    df = (
        spark.range(1)
        .select(F.explode(F.lit(cardinalities)).alias("size"))
        .repartition(8)
    )
    df = df.select(
        "size",
        F.explode(F.sequence(F.lit(1), "size").cast("array<string>")).alias("code"),
    )
    estimates = df.groupBy("size").agg(estimate_distinct("code")).collect()
    assert all(
        abs(estimate - cardinality) <= 0.025 * cardinality
        for cardinality, estimate in estimates
    )
    duplicated_estimates_df = (
        df.union(df)
        .repartition(5, "code")
        .groupBy("size")
        .agg(estimate_distinct("code"))
    )
    assert_rows_equal(duplicated_estimates_df, estimates)


def test_approx_quartiles_are_within_rank_error_tolerance(spark, source):
    values = np.random.default_rng(3).lognormal(size=60_000)
    rows = [("BIG", value) for value in [*values, NAN, None, INF]] + [
        ("ONE", 2.0),
        (None, 1.0),
        ("NONE", NAN),
    ]
    observations = [
        (n, None, code, "junk", value, march_datetime(1), None)
        for n, (code, value) in enumerate(rows)
    ]
    large_group, singleton_group = sorted(
        jobs.approx_indicator_quartiles(
            spark, source(observations=observations)
        ).collect()
    )
    assert tuple(singleton_group) == ("ONE", 1, *[2.0] * 5)
    assert (large_group.n_values, large_group.min_value, large_group.max_value) == (
        len(values),
        values.min(),
        values.max(),
    )
    for p, estimate in (
        (0.25, large_group.q1),
        (0.5, large_group.median),
        (0.75, large_group.q3),
    ):
        assert (values <= estimate).mean() == pytest.approx(p, abs=0.001)


def test_reporting_countries_include_retracted_values_and_exclude_missing_values(
    spark, source
):
    rows = [(f"C{n}", "I", "YR2020", 1.0) for n in range(30)] + [
        ("C0", "I", "YR2020", 2.0)
    ] * 100
    rows += [
        ("C1", "I", "YR2021", 1.0),
        ("C1", "I", "YR2021", None),
        ("C2", "I", "YR2021", NAN),
    ]
    rows += [
        (None, "I", "YR2021", 1.0),
        ("C3", None, "YR2021", 1.0),
        ("C3", "I", "2021", 1.0),
    ]
    observations = [(n, *row, march_datetime(1), None) for n, row in enumerate(rows)]
    counts_df = jobs.approx_reporting_countries(
        spark, source(observations=observations)
    )
    assert_rows_equal(counts_df, [("I", 2020, 130, 30), ("I", 2021, 1, 1)])
