"""Jobs that publish the selected segment's countries and its envelope (the min and max of each feature)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.concurrency import run_concurrently
from panelhouse.errors import InputError
from panelhouse.functions.numbers import FLOAT_TOLERANCE
from panelhouse.operators.joins import find_ids
from panelhouse.operators.merge import insert_missing
from panelhouse.plans.segments.features import (
    FEATURES,
    MODEL_INPUTS,
    POPULATION_SHARES,
    REPORTED_FEATURES,
)
from panelhouse.plans.segments.model import (
    N_SEGMENTS,
    SEED,
    Segmentation,
    most_promising,
)
from panelhouse.plans.steps import StepResult, append_inserts, step
from panelhouse.scratch import checkpoint_and_count
from panelhouse.sources.audit import RowCounts
from panelhouse.sources.literals import create_literal_df
from panelhouse.sources.warehouse import Warehouse

# All model-derived indicators share this code, so they are keyed by description.
DERIVED_CODE = "ML.OPS.CLUSTER"

SELECTED_FILE = "selected"


def register_derived_indicators(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert any missing population ratio indicators into `dim_indicator`, and return it with `change_type`."""
    return _register_share_indicators(Warehouse(spark, source_dir, warehouse_dir))


def segment_countries(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
    seed: int = SEED,
    segment: int | None = None,
) -> DataFrame:
    """Cluster the countries using the best of ten initializations and select the highest-scoring segment.

    Writes the selected countries to a file and their feature ranges to `segment_envelope`. Returns each
    clustered country's segment and whether it is selected. The fit is reproducible, so an analyst can review
    it and rerun with `segment` to select a different cluster number.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    segments = cluster_countries.using(k=k, seed=seed, segment=segment).run(warehouse)
    return segments.filter(F.col("cluster_no").isNotNull()).drop("class_before")


def segment_envelope(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Publish each feature's min and max in the highest-scoring segment, using deterministic initialization."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    publish_fixed_envelope.using(k=k).run(warehouse)
    return warehouse.read("segment_envelope")


def envelope_screening(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Publish the envelope and check every country against its bounds, to find candidates outside the segment.

    `too_low` and `too_high` list the features that are out of range by more than the floating-point tolerance.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    countries = publish_fixed_envelope.using(k=k).run(warehouse)
    too_low: list[Column] = []
    too_high: list[Column] = []
    for feature, _, lower_bound, upper_bound in sorted(
        warehouse.read("segment_envelope").collect()
    ):
        tolerance = FLOAT_TOLERANCE * max(abs(lower_bound or 0), abs(upper_bound or 0))
        too_low.append(F.when(F.col(feature) < F.lit(lower_bound) - tolerance, feature))
        too_high.append(
            F.when(F.col(feature) > F.lit(upper_bound) + tolerance, feature)
        )
    n_out_of_range = F.size(F.array_compact(F.array(*too_low, *too_high)))
    return countries.select(
        "country_id",
        (len(FEATURES) - n_out_of_range).cast("bigint").alias("n_within"),
        F.concat_ws(",", *too_low).alias("too_low"),
        F.concat_ws(",", *too_high).alias("too_high"),
        F.col("is_selected").alias("is_member"),
        (~F.col("is_selected") & (n_out_of_range == 0)).alias("is_candidate"),
    )


@step("cluster_countries", "segment_envelope", reads=MODEL_INPUTS)
def cluster_countries(
    warehouse: Warehouse,
    k: int = N_SEGMENTS,
    seed: int = SEED,
    segment: int | None = None,
) -> StepResult:
    members, n_countries = _flag_selected_segment(
        Segmentation.from_best_start(warehouse, k, seed), segment
    )
    countries = (
        warehouse.read("dim_country")
        .select("country_id", "country_name", F.col("class_id").alias("class_before"))
        .join(members, "country_id", "left")
        .fillna({"is_selected": False})
    )
    selected = countries.filter("is_selected").select("country_id", "country_name")
    segments_table = warehouse.table("country_segments")
    write_tasks = [
        lambda: segments_table.replace(countries),
        lambda: warehouse.file(SELECTED_FILE).write(selected),
        lambda: _write_segment_bounds(warehouse, members),
    ]
    run_concurrently(warehouse.spark, lambda write: write(), write_tasks)
    return StepResult(
        segments_table.read(), RowCounts(n_countries, inserted=len(FEATURES))
    )


@step("cluster_countries", "segment_envelope", reads=MODEL_INPUTS)
def publish_fixed_envelope(warehouse: Warehouse, k: int = N_SEGMENTS) -> StepResult:
    members, n_countries = _flag_selected_segment(
        Segmentation.from_fixed_start(warehouse, k)
    )
    _write_segment_bounds(warehouse, members)
    return StepResult(members, RowCounts(n_countries, inserted=len(FEATURES)))


def _flag_selected_segment(
    segmentation: Segmentation, segment: int | None = None
) -> tuple[DataFrame, int]:
    if segment is None:
        segment = most_promising(segmentation.profiles())
    elif segment not in range(len(segmentation.centroids)):
        raise InputError(
            f"There is no segment {segment}; the fit has {len(segmentation.centroids)}."
        )
    return checkpoint_and_count(
        segmentation.members().withColumn(
            "is_selected", F.col("cluster_no").eqNullSafe(segment)
        )
    )


def _register_share_indicators(warehouse: Warehouse) -> DataFrame:
    warehouse.require("dim_indicator")
    table = warehouse.table("dim_indicator")
    indicator_rows = [
        (position, DERIVED_CODE, name)
        for position, name in enumerate(POPULATION_SHARES)
    ]
    merge = insert_missing(
        table.read(),
        create_literal_df(warehouse.spark, indicator_rows, table.schema),
        key=["description"],
        id_column="indicator_id",
        order=["indicator_id"],
    )
    append_inserts(table, merge, len(indicator_rows)).write()
    return merge.rows


def _write_segment_bounds(warehouse: Warehouse, members: DataFrame) -> None:
    indicators = _register_share_indicators(warehouse)
    ids_by_code = find_ids(
        indicators, "indicator_code", "indicator_id", list(REPORTED_FEATURES.values())
    )
    ids_by_feature = {
        feature: ids_by_code.get(code) for feature, code in REPORTED_FEATURES.items()
    }
    ids_by_feature |= find_ids(
        indicators, "description", "indicator_id", list(POPULATION_SHARES)
    )

    ranges = (
        members.filter("is_selected")
        .agg(*(F.array(F.min(name), F.max(name)) for name in FEATURES))
        .first()
    )
    envelope = [
        (feature, ids_by_feature[feature], *bounds)
        for feature, bounds in zip(FEATURES, ranges)
    ]
    table = warehouse.table("segment_envelope")
    table.replace(create_literal_df(warehouse.spark, envelope, table.schema))
