"""Tests comparing the clustering jobs with a brute-force reference on synthetic data, including edge cases."""

from typing import NamedTuple

import numpy as np
import pytest

from panelhouse import jobs
from panelhouse.errors import InputError, MissingInputError
from panelhouse.functions.continents import CONTINENTS
from panelhouse.plans.segments import sql
from panelhouse.plans.segments.features import FEATURES
from panelhouse.sources.schemas import BIGINT, STRING, schema
from panelhouse.sources.warehouse import Warehouse
from tests import brute_force
from tests.comparison import assert_rows_equal, assert_tables_equal, run_sql
from tests.sources import (
    INF,
    NAN,
    make_parameter_rows,
    make_sample_tables,
    write_source,
)

INDICATOR_CODES = "GDP.PC INFL.DEFLATOR LIFE.TOTAL POP.GROWTH POP.SENIOR POP.URBAN POP.TOTAL URBAN.GROWTH UNUSED".split()
PROMISE_FEATURE_INDICES = {
    name: FEATURES.index(name) for name in ("gdp_pc", "life_total", "senior_ratio")
}


class SegmentDataset(NamedTuple):
    source: str
    ids: list[int]
    raw: np.ndarray
    scaled: np.ndarray
    centroids: np.ndarray
    labels: np.ndarray

    def most_promising(self, labels: np.ndarray) -> int:
        return max(
            sorted(set(labels)),
            key=lambda j: self.scaled[labels == j][
                :, list(PROMISE_FEATURE_INDICES.values())
            ].mean(),
        )

    def envelope(self, member_mask: np.ndarray) -> list[tuple]:
        indicator_ids = [1, 2, None, 3, 4, 10, 11, 8]
        return list(
            zip(
                FEATURES,
                indicator_ids,
                self.raw[member_mask].min(axis=0),
                self.raw[member_mask].max(axis=0),
            )
        )


@pytest.fixture(scope="module")
def world(tmp_path_factory) -> SegmentDataset:
    """Generate 60 countries in four clusters, with missing values.

    No indicator maps to `infl_consumer`, so that feature is constant.
    """
    rng = np.random.default_rng(5)
    cluster_centers = rng.uniform(1, 10, (4, len(INDICATOR_CODES)))
    facts = [
        (
            country,
            indicator,
            year,
            float(cluster_centers[country % 4, indicator - 1] * rng.uniform(0.6, 1.4)),
        )
        for country in range(1, 61)
        for indicator in range(1, len(INDICATOR_CODES) + 1)
        for year in (2010, 2017, 2019, 2021)
        if rng.random() > 0.05
    ]
    facts += [(1, 1, 2019, 55.0)] * 200 + [
        (2, 1, None, 9e9),
        (3, 2, 2019, NAN),
        (4, 2, 2019, INF),
    ]
    facts += [
        (61, 9, 2020, 1.0),
        (62, 9, 2018, 2.0),
        (63, 1, 2001, 3.0),
        (64, 1, 2020, 3.0),
        (99, 1, 2020, 3.0),
    ]
    facts += [
        (5, 7, 2020, 0.0),
        (5, 5, 2020, 1.0),
        (6, 2, 2020, 4000.0),
        (7, 77, 2020, 1.0),
    ]
    source_dir = write_source(
        tmp_path_factory.mktemp("world"),
        indicator_facts=[(fact_id, *fact) for fact_id, fact in enumerate(facts)],
        dim_indicator=[
            (indicator_id, code, code.lower())
            for indicator_id, code in enumerate(INDICATOR_CODES, 1)
        ],
        dim_country=[
            (
                n,
                7 if n == 64 else 1 + n % 6,
                1 + n % 3,
                f"C{n}",
                f"Name {n % 50}",
                "",
                "",
                0.0,
                0.0,
            )
            for n in range(1, 66)
        ],
        dim_class=[(1, 0, "No Imputado"), (3, 2, "Rentable"), (8, 5, "Rentable")],
    )
    features_pdf = run_sql(
        f"{sql.COUNTRY_FEATURES} ORDER BY country_id", source_dir
    ).to_pandas()
    raw = features_pdf[list(FEATURES)].to_numpy()
    scaled = brute_force.standardize(raw)
    centroids = brute_force.fit_baseline_centroids(scaled, 5)
    labels, _ = brute_force.find_nearest_centroids(scaled, centroids)
    return SegmentDataset(
        source_dir, features_pdf["country_id"].tolist(), raw, scaled, centroids, labels
    )


def test_kmeans_fixed_start(spark, world):
    expected = zip(
        world.ids, *brute_force.find_nearest_centroids(world.scaled, world.centroids)
    )
    assert_rows_equal(jobs.kmeans_fixed_start(spark, world.source), list(expected))


def test_cluster_profiles(spark, world):
    expected = []
    for j in set(world.labels):
        members = world.scaled[world.labels == j]
        score = members[:, list(PROMISE_FEATURE_INDICES.values())].mean()
        expected.append(
            (
                j,
                len(members),
                *members.mean(axis=0),
                score,
                j == world.most_promising(world.labels),
            )
        )
    assert_rows_equal(jobs.cluster_profiles(spark, world.source), expected)


def test_segment_members(spark, world):
    expected = [
        (
            country_id,
            f"Name {country_id % 50}",
            CONTINENTS[country_id % 6].english,
            label,
            *features,
        )
        for country_id, label, features in zip(world.ids, world.labels, world.raw)
    ]
    assert_rows_equal(jobs.segment_members(spark, world.source), expected)


def test_cluster_box_stats(spark, world):
    expected = []
    for j in set(world.labels):
        for feature, feature_idx in PROMISE_FEATURE_INDICES.items():
            values = world.raw[world.labels == j, feature_idx]
            q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
            inliers = values[
                (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
            ]
            n_outliers = len(values) - len(inliers)
            expected.append(
                (
                    j,
                    feature,
                    len(values),
                    q1,
                    median,
                    q3,
                    inliers.min(),
                    inliers.max(),
                    n_outliers,
                )
            )
    assert_rows_equal(jobs.cluster_box_stats(spark, world.source), expected)


def test_cluster_histograms(spark, world):
    expected = []
    for feature, feature_idx in PROMISE_FEATURE_INDICES.items():
        edges = np.histogram_bin_edges(world.raw[:, feature_idx], 20)
        for j in set(world.labels):
            counts, _ = np.histogram(world.raw[world.labels == j, feature_idx], edges)
            expected += [
                (feature, j, bin_no, edges[bin_no], n)
                for bin_no, n in enumerate(counts)
                if n
            ]
    assert_rows_equal(jobs.cluster_histograms(spark, world.source), expected)


def test_historical_years_are_assigned_with_current_scaler_and_centroids(spark, world):
    yearly_pdf = run_sql(sql.YEARLY_FEATURES, world.source).to_pandas()
    scaled = brute_force.standardize(
        yearly_pdf[list(FEATURES)].to_numpy(), like=world.raw
    )
    expected = zip(
        yearly_pdf["country_id"],
        yearly_pdf["obs_year"],
        *brute_force.find_nearest_centroids(scaled, world.centroids),
    )
    assert 63 in set(yearly_pdf["country_id"]) - set(world.ids)
    assert_rows_equal(jobs.assign_country_years(spark, world.source), list(expected))


def test_silhouette_estimate(spark, world):
    scores = brute_force.silhouette_scores(world.scaled, world.labels)
    expected = [
        (j, sum(world.labels == j), scores[world.labels == j].mean())
        for j in sorted(set(world.labels))
    ]
    np.testing.assert_allclose(
        sorted(jobs.silhouette_estimate(spark, world.source).collect()),
        expected,
        atol=1e-6,
    )


def test_elbow_and_silhouette_curves_use_same_well_fitted_clusterings(spark, world):
    elbow_df = jobs.elbow_curve(spark, world.source)
    silhouette_pdf = (
        jobs.silhouette_curve(spark, world.source)
        .toArrow()
        .to_pandas()
        .sort_values("country_id")
    )
    assert sorted(set(silhouette_pdf["k"])) == list(range(2, 11))
    expected = []
    for k, assignments_pdf in silhouette_pdf.groupby("k"):
        labels = assignments_pdf["cluster_no"].to_numpy()
        assert assignments_pdf["country_id"].tolist() == world.ids
        brute_force.assert_good_clustering(world.scaled, labels, k, slack=1.25)
        np.testing.assert_allclose(
            assignments_pdf["silhouette"],
            brute_force.silhouette_scores(world.scaled, labels).mean(),
        )
        inertia = brute_force.inertia(world.scaled, labels)
        expected += [
            (k, j, sum(labels == j), *world.scaled[labels == j].mean(axis=0), inertia)
            for j in range(k)
        ]
    assert_rows_equal(elbow_df, expected)


def test_envelope_is_overwritten_and_ratio_indicators_are_registered_once(
    spark, world, warehouse_dir
):
    expected = world.envelope(world.labels == world.most_promising(world.labels))
    for _ in range(2):
        assert_rows_equal(
            jobs.segment_envelope(spark, world.source, warehouse_dir), expected
        )
    derived_df = (
        Warehouse(spark, world.source, warehouse_dir)
        .read("dim_indicator")
        .where("indicator_id > 9")
    )
    assert_rows_equal(
        derived_df,
        [(10, "ML.OPS.CLUSTER", "senior_ratio"), (11, "ML.OPS.CLUSTER", "urban_ratio")],
    )


def test_segmentation_run_labels_and_publishes_selected_segment(
    spark, world, warehouse_dir
):
    result_df = jobs.segmentation_run(spark, world.source, warehouse_dir)
    countries = sorted(result_df.collect())
    clustered = [country for country in countries if country.cluster_no is not None]
    labels = np.array([country.cluster_no for country in clustered])
    selected_segment = world.most_promising(labels)
    assert (
        len(countries) == 65
        and [country.country_id for country in clustered] == world.ids
    )
    brute_force.assert_good_clustering(world.scaled, labels, 5, slack=1.15)
    for country in countries:
        assert country.is_selected == (country.cluster_no == selected_segment)
        assert country.class_before == 1 + country.country_id % 3
        assert country.class_id == (3 if country.is_selected else country.class_before)

    warehouse = Warehouse(spark, world.source, warehouse_dir)
    expected_selection = [
        (row.country_id, f"Name {row.country_id % 50}")
        for row in countries
        if row.is_selected
    ]
    assert_rows_equal(
        warehouse.file("selected").read(schema(country_id=BIGINT, country_name=STRING)),
        expected_selection,
    )
    assert_rows_equal(
        warehouse.read("segment_envelope"), world.envelope(labels == selected_segment)
    )
    assert_tables_equal(
        *(
            df.select("country_id", "class_id")
            for df in (warehouse.read("dim_country"), result_df)
        )
    )
    steps = [(1, "export_extract"), (2, "cluster_countries"), (3, "label_countries")]
    assert_rows_equal(
        warehouse.read("audit_log").select("audit_id", "step_name"), steps
    )

    for requested_segment, expected_segment in (
        (None, selected_segment),
        ((selected_segment + 1) % 5, (selected_segment + 1) % 5),
    ):
        expected = list(zip(world.ids, labels, labels == expected_segment))
        assert_rows_equal(
            jobs.segment_countries(spark, world.source, segment=requested_segment),
            expected,
        )


def test_selecting_nonexistent_segment_raises(spark, source):
    with pytest.raises(InputError, match="no segment 1"):
        jobs.segmentation_run(spark, source(), segment=1)


def test_single_country_yields_one_segment_and_empty_curves(spark, source):
    assert_rows_equal(jobs.segment_countries(spark, source()), [(7, 0, True)])
    assert_rows_equal(jobs.silhouette_estimate(spark, source()), [(0, 1, 0.0)])
    assert jobs.elbow_curve(spark, source()).isEmpty()
    assert jobs.silhouette_curve(spark, source()).isEmpty()


@pytest.mark.parametrize(
    "job", [jobs.cluster_profiles, jobs.segment_countries, jobs.silhouette_estimate]
)
def test_empty_input_yields_no_segments(spark, source, job):
    assert job(spark, source(indicator_facts=[])).isEmpty()


@pytest.mark.parametrize("lacking", ["indicator_facts", "dim_class"])
def test_run_without_facts_or_profitable_class_writes_nothing(
    spark, source, tmp_path, lacking
):
    with pytest.raises(MissingInputError):
        jobs.segmentation_run(
            spark, source(**{lacking: []}), str(tmp_path / "warehouse")
        )
    assert not (tmp_path / "warehouse").exists()


def test_features_average_yearly_ratios_and_zero_fill_missing_values_by_default(
    spark, source
):
    facts = [
        (1, 2020, 2.0),
        (2, 2020, 1.0),
        (3, 2020, 10.0),
        (1, 2021, 4.0),
        (2, 2021, 1.0),
    ]
    source_dir = source(
        dim_indicator=[(1, "POP.TOTAL", ""), (2, "POP.SENIOR", ""), (3, "GDP.PC", "")],
        indicator_facts=[(fact_id, 7, *fact) for fact_id, fact in enumerate(facts)],
    )
    assert_rows_equal(
        jobs.country_features(spark, source_dir).select("senior_ratio", "gdp_pc"),
        [(0.375, 5.0)],
    )
    assert_rows_equal(
        jobs.country_features(spark, source_dir, gaps_as_zero=False).select("gdp_pc"),
        [(10.0,)],
    )


def test_labels_can_be_reset_and_reapplied(spark, source, warehouse_dir):
    source_dir = source(run_parameters=[(1, "selected", "Aland", None)])
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    original_df = warehouse.read("dim_country")
    assert_rows_equal(
        jobs.reset_profitable_labels(spark, source_dir, warehouse_dir),
        [(7, "AAAAA", 1, True)],
    )
    assert_rows_equal(
        jobs.reset_profitable_labels(spark, source_dir, warehouse_dir),
        [(7, "AAAAA", 1, False)],
    )
    assert_rows_equal(
        jobs.label_profitable_countries(spark, source_dir, warehouse_dir),
        [(7, "Aland", 1, 3, True)],
    )
    assert_rows_equal(
        jobs.label_profitable_countries(spark, source_dir, warehouse_dir),
        [(7, "Aland", 3, 3, True)],
    )
    assert_tables_equal(warehouse.read("dim_country"), original_df)
    assert_rows_equal(
        warehouse.read("audit_log").where("audit_id > 5").select("rows_updated"),
        [(1,), (1,)],
    )


def test_screening_reports_features_outside_published_ranges(spark, world):
    is_member = world.labels == world.most_promising(world.labels)
    below_min = world.raw < world.raw[is_member].min(axis=0)
    above_max = world.raw > world.raw[is_member].max(axis=0)
    n_within = len(FEATURES) - (below_min | above_max).sum(axis=1)
    too_low, too_high = (
        [",".join(sorted(np.array(FEATURES)[row])) for row in mask]
        for mask in (below_min, above_max)
    )
    expected = zip(
        world.ids,
        n_within,
        too_low,
        too_high,
        is_member,
        ~is_member & (n_within == len(FEATURES)),
    )
    assert_rows_equal(jobs.envelope_screening(spark, world.source), list(expected))


def test_labels_reflect_edited_selection_file(spark, source, warehouse_dir):
    extra_countries = [
        (8, 1, "Twin"),
        (9, 2, "Twin"),
        (10, 3, "twin"),
        (11, 2, "Aland"),
    ]
    country_rows = [
        (n, 3, class_id, f"C{n}", name, "", "", 0.0, 0.0)
        for n, class_id, name in extra_countries
    ]
    source_dir = source(
        dim_country=[*make_sample_tables()["dim_country"], *country_rows],
        run_parameters=make_parameter_rows(selected=["Twin", "Twin", "Nowhere", None]),
    )
    with pytest.raises(MissingInputError, match="selected.csv"):
        jobs.label_from_selection(spark, source_dir, warehouse_dir)
    assert_rows_equal(
        jobs.reviewed_relabel_run(spark, source_dir, warehouse_dir),
        [
            (7, 3, 0, True, False, 3),
            (8, 1, None, False, True, 3),
            (9, 2, None, False, True, 3),
            (10, 3, None, False, False, 1),
            (11, 2, None, False, False, 2),
        ],
    )
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    label_audit_df = warehouse.read("audit_log").where("step_name = 'label_countries'")
    assert_rows_equal(label_audit_df.select("rows_read", "rows_updated"), [(4, 3)])

    selection_file = warehouse.file("selected")
    selection_file.write(
        selection_file.read(schema(country_id=BIGINT, country_name=STRING)).where(
            "country_id IS NULL"
        )
    )
    for reset, expected_changes in ((False, []), (True, [(7, 1)]), (True, [])):
        labelled_df = jobs.label_from_selection(
            spark, source_dir, warehouse_dir, reset=reset
        )
        assert_rows_equal(
            labelled_df.where("class_id <> class_before").select(
                "country_id", "class_id"
            ),
            expected_changes,
        )


def test_segmentation_run_can_reset_previous_labels(spark, source):
    source_dir = source(
        dim_country=[
            *make_sample_tables()["dim_country"],
            (8, 3, 3, "OLD", "Once chosen", "", "", 0.0, 0.0),
        ]
    )
    assert_rows_equal(
        jobs.segmentation_run(spark, source_dir, reset=True).select(
            "country_id", "class_id"
        ),
        [(7, 3), (8, 1)],
    )
