"""A globally sorted index of web archive captures, built with an external merge sort.

Each task sorts its captures into a run. The runs are range-partitioned by key, and each partition merges its slice
of every run with a loser tree. A URL may span partitions, so a frequently captured URL does not cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from math import ceil
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelhouse.llm.arrays import enumerate_items, run_offsets
from panelhouse.llm.url_filter import parse_host_and_path
from panelhouse.operators.joins import join_lookup, get_partition_count
from panelhouse.scratch import checkpoint, checkpoint_and_count

CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ["url_key", "moment", "tie_breaker"]
_MERGE_COLUMNS = {"position": "long", "capture_no": "long", "is_edge": "boolean"}

Item = TypeVar("Item")


def index_captures(records_df: DataFrame) -> DataFrame:
    """Index the response and revisit records from `warc.read_archives` by `url_key` and `captured_at`.

    `position` is the zero-based global row number, and `capture_no` is the one-based row number within a URL key.
    Ties are broken by record id, and null timestamps sort first. `payload_bytes` and `payload_digest` (SHA-1)
    replace the payload. A revisit inherits both from its original response and stores that response's page id in
    `refers_to`; all three are null if the response is missing from the input.
    """
    entries_df = records_df.filter(
        F.col("record_type").isin("response", "revisit")
    ).select(
        *(
            "file",
            "offset",
            "length",
            "record_id",
            "record_type",
            "url",
            "captured_at",
            "page_id",
            "original_id",
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        url_key(F.col("url")).alias("url_key"),
    )
    entries_df, n_entries = checkpoint_and_count(entries_df)
    sort_keys = {
        "moment": F.coalesce(F.unix_micros("captured_at"), F.lit(-(2**63))),
        "tie_breaker": F.coalesce("record_id", F.lit("")),
    }
    runs_df = (
        _resolve_revisits(entries_df)
        .withColumns(sort_keys)
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    runs_df = checkpoint(
        runs_df.withColumns(
            {"run_no": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )

    n_ranges = max(
        get_partition_count(records_df.sparkSession),
        ceil(n_entries / CAPTURES_PER_RANGE),
    )
    schema = StructType(list(runs_df.schema))
    for name, dtype in _MERGE_COLUMNS.items():
        schema.add(name, dtype)
    merged_df = runs_df.repartitionByRange(n_ranges, *_SORT_COLUMNS).mapInArrow(
        _merge_range, schema
    )
    merged_df = merged_df.withColumn("range_no", F.spark_partition_id()).drop(
        "run_no", "place", *sort_keys
    )
    return _assign_global_positions(checkpoint(merged_df))


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts a site's pages together.

    For example, `https://www.a.org/x?q=2&b=1#top` becomes `org,a)/x?b=1&q=2`.
    """
    host, path = parse_host_and_path(url)
    labels = F.split(
        F.regexp_replace(host, r"^(.*@)?(www\d*\.)?|:(80|443)$", ""), r"\."
    )
    query = F.array_join(
        F.array_sort(F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")), "&"
    )
    key = F.concat(
        F.array_join(F.reverse(labels), ","),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
    )
    return F.when(host == "", F.coalesce(url, F.lit(""))).otherwise(
        F.concat_ws("?", key, F.when(query != "", query))
    )


def merge_sorted_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per item per tree level.

    Each internal node stores the run that lost its comparison. When the winning run advances, only its path to the
    root is replayed.
    """
    if not runs:
        return
    runs, n_runs = [iter(run) for run in runs], len(runs)
    heads = [next(run, None) for run in runs]

    def get_winner_and_loser(left: int, right: int) -> tuple[int, int]:
        left_loses = heads[left] is None or (
            heads[right] is not None and heads[right] < heads[left]
        )
        return (right, left) if left_loses else (left, right)

    winners = [0] * n_runs + list(range(n_runs))
    losers = [0] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = get_winner_and_loser(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + n_runs) // 2
        while node:
            winner, losers[node] = get_winner_and_loser(winner, losers[node])
            node //= 2


def _resolve_revisits(entries_df: DataFrame) -> DataFrame:
    responses_df = entries_df.filter(F.col("record_type") == "response")
    revisits_df = entries_df.filter(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    referenced_ids_df = revisits_df.select(
        F.col("original_id").alias("record_id")
    ).distinct()
    referenced_df = join_lookup(
        responses_df, referenced_ids_df, ["record_id"], "left_semi"
    )
    metadata = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals_df = referenced_df.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max(metadata).alias("facts")
    )
    revisits_df = join_lookup(
        revisits_df,
        originals_df.select("original_id", "facts.*"),
        ["original_id"],
        "left",
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    # The shuffle does not preserve row order, so restore the order within each run first.
    entries = pa.Table.from_batches(batches).sort_by("place")
    keys = list(
        zip(
            *(entries[name].to_pylist() for name in _SORT_COLUMNS),
            range(entries.num_rows),
        )
    )
    offsets = run_offsets(entries["run_no"].to_numpy())
    merged = entries.take(
        [
            key[-1]
            for key in merge_sorted_runs(
                [keys[start:end] for start, end in zip(offsets, offsets[1:])]
            )
        ]
    )
    positions = np.arange(merged.num_rows)
    _, capture_indices = enumerate_items(
        np.diff(run_offsets(merged["url_key"].to_numpy()))
    )
    for name, values in zip(
        _MERGE_COLUMNS,
        (positions, capture_indices + 1, np.isin(positions, (0, positions[-1]))),
    ):
        merged = merged.append_column(name, pa.array(values))
    yield from merged.to_batches()


def _assign_global_positions(merged_df: DataFrame) -> DataFrame:
    """Convert per-range positions and capture numbers to global ones, collecting only each range's boundary rows."""
    boundary_rows = sorted(
        merged_df.filter("is_edge")
        .select("range_no", "position", "url_key", "capture_no")
        .collect()
    )
    n_ranges = boundary_rows[-1]["range_no"] + 1 if boundary_rows else 0
    row_offsets = [0] * n_ranges
    capture_offsets = [0] * n_ranges
    n_rows, last_key, n_captures = 0, None, 0
    for range_no, position, key, capture_no in boundary_rows:
        if position == 0:
            row_offsets[range_no], capture_offsets[range_no] = n_rows, (
                n_captures if key == last_key else 0
            )
        n_rows = row_offsets[range_no] + position + 1
        last_key = key
        n_captures = capture_no + (
            capture_offsets[range_no] if capture_no == position + 1 else 0
        )

    def get_range_offset(offsets: list[int]) -> Column:
        return F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("range_no")]

    capture_offset = F.when(
        F.col("capture_no") == F.col("position") + 1, get_range_offset(capture_offsets)
    ).otherwise(0)
    global_cols = {
        "position": F.col("position") + get_range_offset(row_offsets),
        "capture_no": F.col("capture_no") + capture_offset,
    }
    return merged_df.withColumns(global_cols).drop("range_no", "is_edge")
