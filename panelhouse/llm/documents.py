"""Shared conventions and helpers for document tables, which have at least the columns `doc_id` and `text`.

* A null text is treated as an empty string.
* Documents are ordered by ascending `doc_id`. Rows with a null id come last, ordered
  by a hash of their text.
* Rows that share an id have the same rank. Each gets its own result, and duplicate rows get identical results.
* Empty input gives an empty result.
* Very long texts are never truncated. A task needs up to about 60 times a text's size in memory, or it fails.
* Other columns are passed through, whatever their names. One with the same name as a result column is overwritten.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.operators.joins import get_broadcast_limit, estimate_size_bytes
from panelhouse.scratch import checkpoint, run_with_metrics

# Surrogate ranks for rows with a null id start at this value.
FIRST_SURROGATE_RANK = 2**62


def sanitized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def doc_rank() -> Column:
    """Return `doc_id`, or a surrogate derived from a hash of the text if the id is null."""
    surrogate_rank = (
        F.shiftrightunsigned(F.xxhash64(sanitized_text()), 2) + FIRST_SURROGATE_RANK
    )
    return F.coalesce(F.col("doc_id").cast("bigint"), surrogate_rank)


def text_hash() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return F.hash(sanitized_text())


def select_ranked_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the non-null task inputs `doc_rank`, `text_tag` and `text`, followed by any extra columns."""
    return docs.select(
        doc_rank().alias("doc_rank"),
        text_hash().alias("text_tag"),
        sanitized_text().alias("text"),
        *extra_columns,
    )


def count_corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with an input column."""
    return f"_{uuid.uuid4().hex}"


def alias_input_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns, and rename the input columns to `_0`, `_1` and so on to avoid name collisions."""
    return df.select("*", *temp_columns.values()).toDF(
        *(f"_{i}" for i in range(len(df.columns))), *temp_columns
    )


def restore_input_columns(
    aliased: DataFrame, original: DataFrame, *result_columns: str
) -> DataFrame:
    """Restore the column names of `original`, and drop all temporary columns except `result_columns`."""
    temp_names = {name: temp_column_name() for name in result_columns}
    selected = aliased.select(
        *(f"_{i}" for i in range(len(original.columns))), *result_columns
    )
    renamed = selected.toDF(*original.columns, *temp_names.values())
    return renamed.withColumns(
        {name: F.col(temp_name) for name, temp_name in temp_names.items()}
    ).drop(*temp_names.values())


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join the columns of `annotations` onto the documents. Unmatched documents get nulls.

    `annotations` must have at most one row per `doc_rank`, or per `doc_rank` and `text_tag` if it has that column.
    """
    temp_name = temp_column_name()
    annotation = F.col(temp_name)
    condition = doc_rank() == annotation["doc_rank"]
    if "text_tag" in annotations.columns:
        # XOR keeps the hash out of the equi-join keys, so all annotation joins on a table can reuse one shuffle by rank.
        condition &= text_hash().bitwiseXOR(annotation["text_tag"]) == 0
    new_columns = {
        column: annotation[column]
        for column in annotations.columns
        if column not in ("doc_rank", "text_tag")
    }
    return (
        docs.join(annotations.select(F.struct("*").alias(temp_name)), condition, "left")
        .withColumns(new_columns)
        .drop(temp_name)
    )


def join_sparse_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Like `join_annotations` for scalar annotations, but broadcast them if small enough to avoid shuffling text."""
    annotations, metrics = run_with_metrics(
        checkpoint, annotations, n_bytes=estimate_size_bytes(annotations)
    )
    can_broadcast = metrics["n_bytes"] <= get_broadcast_limit(docs.sparkSession)
    return join_annotations(
        docs, annotations.hint("broadcast" if can_broadcast else "merge")
    )
