"""Merge operators that compute a table's next state from its stored and incoming rows.

Every output row has a `change_type`, which is used for the audit counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.functions.numbers import FLOAT_TOLERANCE, finite_or_null
from panelhouse.operators.joins import (
    repartition_by_key,
    sparse_left_join,
    estimate_size_bytes,
)
from panelhouse.operators.numbering import add_row_numbers
from panelhouse.scratch import checkpoint, checkpoint_and_count, run_with_metrics
from panelhouse.session import PARTIAL_KEY_JOIN_SETTINGS, default_settings

CHANGE_TYPE = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
KEEP = "keep"

Comparison = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MergeResult:
    """The stored rows with updates applied, and the inserted rows with their assigned ids."""

    stored: DataFrame
    inserted: DataFrame
    n_inserted: int

    @property
    def rows(self) -> DataFrame:
        return self.stored.unionByName(self.inserted)


def has_change_type(*change_types: str) -> Column:
    """Return true for rows with any of the given change types."""
    return F.col(CHANGE_TYPE).isin(*change_types)


def differs_exactly(stored: Column, incoming: Column) -> Column:
    """Return true if the values differ, using a null-safe comparison."""
    return ~stored.eqNullSafe(incoming)


def differs_beyond_tolerance(stored: Column, incoming: Column) -> Column:
    """Return true if the stored number is missing or differs by more than the relative floating-point tolerance."""
    return F.coalesce(
        F.abs(finite_or_null(stored) - incoming) > FLOAT_TOLERANCE * F.abs(incoming),
        F.lit(True),
    )


def get_max_id(stored: DataFrame, id_column: str) -> int:
    """Return the highest id in use, or 0 for an empty table."""
    return stored.agg(F.max(id_column)).first()[0] or 0


def insert_missing(
    stored: DataFrame,
    incoming: DataFrame,
    *,
    key: Sequence[str],
    id_column: str,
    order: Sequence[str],
) -> MergeResult:
    """Insert incoming rows whose key is not in `stored`, leaving stored rows unchanged.

    New rows get consecutive ids after the highest stored id, sorted by `order`. Incoming keys must be
    unique; stored keys may have any number of duplicates.
    """
    new_rows, n_new = checkpoint_and_count(
        incoming.join(stored.select(*key).distinct(), list(key), "left_anti")
    )
    inserted = _with_new_ids(stored, new_rows, n_new, id_column, order)
    return MergeResult(stored.withColumn(CHANGE_TYPE, F.lit(KEEP)), inserted, n_new)


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    *,
    key: Sequence[str],
    id_column: str,
    order: Sequence[str],
    update: Sequence[str],
    differs: Comparison = differs_exactly,
    last_id: int | None = None,
    gather_by: Sequence[str] = (),
) -> MergeResult:
    """Insert new keys like `insert_missing`, and overwrite the `update` columns of matched rows if any differs.

    Updates preserve ids and all other columns. Only one join processes both tables in full, with the stored
    side deduplicated by key. It yields the candidate inserts, which are assigned ids, and the candidate
    updates, which are joined back to the stored rows (by broadcast if small enough). If `stored` is only
    a subset of its table, `last_id` must be the highest id in the whole table.

    `gather_by` optionally names a high-cardinality subset of the key. Both tables are then partitioned by those
    columns, which co-locates related rows and improves compression.
    """

    def any_differs(stored_values: Column, incoming_values: Column) -> Column:
        return reduce(
            or_,
            (differs(stored_values[name], incoming_values[name]) for name in update),
        )

    if stored.isEmpty():
        new_rows, n_new = checkpoint_and_count(incoming)
        inserted = _with_new_ids(
            stored, new_rows, n_new, id_column, order, last_id or 0
        )
        return MergeResult(stored.withColumn(CHANGE_TYPE, F.lit(KEEP)), inserted, n_new)

    values = F.struct(*update)
    is_new = F.col("_copies").isNull()
    target = (
        repartition_by_key(stored.select(*key, *update), *gather_by)
        if gather_by
        else stored
    )
    deduplicated = target.groupBy(*key).agg(
        F.count("*").alias("_copies"),
        F.struct(*(F.first(name).alias(name) for name in update)).alias("_first"),
    )
    with default_settings(
        incoming.sparkSession, PARTIAL_KEY_JOIN_SETTINGS if gather_by else {}
    ):
        delta, metrics = run_with_metrics(
            checkpoint,
            incoming.join(deduplicated.hint("merge"), list(key), "left")
            .filter(
                is_new | (F.col("_copies") > 1) | any_differs(F.col("_first"), values)
            )
            .drop("_first"),
            n_new=F.count_if(is_new),
            offer_bytes=estimate_size_bytes(
                incoming.select(*key, *update), where=~is_new
            ),
        )

    new_values = F.col("_offer")
    candidate_updates = delta.filter(~is_new).select(*key, values.alias("_offer"))
    updated = (
        sparse_left_join(stored, candidate_updates, key, metrics["offer_bytes"])
        .withColumn(
            CHANGE_TYPE,
            F.when(
                new_values.isNotNull() & any_differs(values, new_values), UPDATE
            ).otherwise(KEEP),
        )
        .withColumns(
            {
                name: F.when(has_change_type(UPDATE), new_values[name]).otherwise(
                    F.col(name)
                )
                for name in update
            }
        )
        .select(*stored.columns, CHANGE_TYPE)
    )
    inserted = _with_new_ids(
        stored, delta.filter(is_new), metrics["n_new"], id_column, order, last_id
    )
    return MergeResult(updated, inserted, metrics["n_new"])


def sync_links(stored: DataFrame, desired: DataFrame, scope: DataFrame) -> DataFrame:
    """Diff a link table against the `desired` links, returning each distinct link with its change type.

    `scope` holds the parent keys covered by this load. Their links are deleted if absent from `desired`;
    links of other parents are kept.
    """
    links = (
        stored.withColumns({"_stored": F.lit(True), "_wanted": F.lit(False)})
        .unionByName(
            desired.withColumns({"_stored": F.lit(False), "_wanted": F.lit(True)})
        )
        .groupBy(*stored.columns)
        .agg(
            F.bool_or("_stored").alias("_stored"), F.bool_or("_wanted").alias("_wanted")
        )
        .join(
            scope.distinct().withColumn("_in_scope", F.lit(True)), scope.columns, "left"
        )
    )
    change_type = (
        F.when(~F.col("_stored"), INSERT)
        .when(F.col("_in_scope") & ~F.col("_wanted"), DELETE)
        .otherwise(KEEP)
    )
    return links.select(*stored.columns, change_type.alias(CHANGE_TYPE))


def _with_new_ids(
    stored: DataFrame,
    new_rows: DataFrame,
    n_new: int,
    id_column: str,
    order: Sequence[str],
    last_id: int | None = None,
) -> DataFrame:
    if not n_new:
        return stored.limit(0).withColumn(CHANGE_TYPE, F.lit(INSERT))
    if last_id is None:
        last_id = get_max_id(stored, id_column)
    numbered, _ = add_row_numbers(new_rows, order, id_column)
    numbered = numbered.withColumn(id_column, F.col(id_column) + (last_id + 1))
    return numbered.select(*stored.columns, F.lit(INSERT).alias(CHANGE_TYPE))
