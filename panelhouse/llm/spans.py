"""Text spans to remove, represented as half-open ranges of zero-based offsets into the original text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.arrays import run_offsets, is_run_start
from panelhouse.llm.documents import join_annotations
from panelhouse.llm.shards import ShardLayout, columns_to_numpy, apply_per_shard

SPAN_COLUMNS = ["doc_rank", "text_tag", "start", "length"]
SPAN_LIST_TYPE = "array<struct<start: int, end: int>>"


def pack_spans(spans: pa.Table, shards: ShardLayout) -> pa.Table:
    """Pack the `SPAN_COLUMNS` of each record for the shuffle, sharded by document."""
    return shards.pack(spans.select(SPAN_COLUMNS), spans["doc_rank"].to_numpy())


def with_removed_spans(
    docs: DataFrame, packed_spans: DataFrame, shards: ShardLayout
) -> DataFrame:
    """Add `removed_spans`: each document's spans in sorted order, with overlapping or adjacent spans merged."""
    merged = apply_per_shard(
        packed_spans,
        shards,
        _merge_spans,
        f"doc_rank bigint, text_tag int, removed_spans {SPAN_LIST_TYPE}",
    )
    return join_annotations(docs, merged).withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(SPAN_LIST_TYPE))
    )


def total_length(spans: Column) -> Column:
    """Return the total length of an array of merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + (span["end"] - span["start"]),
    )


def remove_spans(value: Column, spans: Column, value_type: str) -> Column:
    """Remove merged spans from a `string` (character offsets) or `binary` (byte offsets) column."""

    def remove_from_batch(values: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans_from_value, values, span_lists.to_pylist()),
            values.type,
            size=len(values),
        )

    # Values without spans stay in the JVM. The UDF is nondeterministic so Spark won't duplicate it in downstream filters.
    remove_udf = F.arrow_udf(remove_from_batch, value_type).asNondeterministic()
    return F.coalesce(remove_udf(F.when(F.size(spans) > 0, value), spans), value)


def _remove_spans_from_value(
    scalar: pa.Scalar, spans: list[dict]
) -> str | bytes | None:
    if (value := scalar.as_py()) is None:
        return None
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(value)]
    return value[:0].join(value[start:end] for start, end in zip(starts, ends))


def _merge_spans(spans: pa.Table) -> pa.Table:
    spans = spans.sort_by([(name, "ascending") for name in SPAN_COLUMNS[:3]])
    doc_ranks, text_hashes, starts, lengths = columns_to_numpy(spans, *SPAN_COLUMNS)
    # Shift each document into its own offset range so that a single running maximum works across all documents.
    doc_bases = np.cumsum(is_run_start(doc_ranks, text_hashes)) << 32
    max_ends = np.maximum.accumulate(doc_bases + starts + lengths)
    group_starts = np.flatnonzero(doc_bases + starts > np.append(-1, max_ends[:-1]))
    ends = (
        np.maximum.reduceat(max_ends, group_starts) - doc_bases[group_starts]
    ).astype(np.int32)
    merged = pa.StructArray.from_arrays([starts[group_starts], ends], ["start", "end"])
    offsets = run_offsets(doc_bases[group_starts])
    first_rows = group_starts[offsets[:-1]]
    return pa.table(
        {
            "doc_rank": doc_ranks[first_rows],
            "text_tag": text_hashes[first_rows],
            "removed_spans": pa.ListArray.from_arrays(offsets, merged),
        }
    )
