"""Shuffle and group records that are too small and numerous to be Spark rows, such as one record per few words.

Each task sorts its records by shard and packs them into one compressed batch per shard. Spark shuffles the packed
batches, and a function then receives all records of a shard as a single Arrow table.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.arrays import mix_hash, run_offsets
from panelhouse.operators.joins import get_partition_count

PACKED_SCHEMA = "address int, records binary"

TEXT_BYTES_PER_SHARD = 8 * 2**20
# A task flushes its buffered records once they reach this size.
BUFFER_BYTES = 24 * 2**20


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning into `count` shards. Above `fan_out` shards, a multi-stage shuffle keeps batches large."""

    count: int
    fan_out: int = 4096

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each integer key."""
        return (mix_hash(keys) % self.count).astype(np.int32)

    def strides(self) -> list[int]:
        """Return the number of shards per `address` (the shuffle key) at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def pack(self, records: pa.Table, keys: np.ndarray) -> pa.Table:
        """Assign records to shards by key and pack them into `PACKED_SCHEMA` rows."""
        return _pack_records(
            records.append_column("shard", pa.array(self.of(keys))), self.strides()[0]
        )


def shards_for(spark: SparkSession, text_bytes: int) -> ShardLayout:
    """Return a layout that bounds the shard size, with a shard count that is a multiple of the partition count."""
    n_partitions = get_partition_count(spark)
    return ShardLayout(
        n_partitions * max(ceil(text_bytes / TEXT_BYTES_PER_SHARD / n_partitions), 1)
    )


def apply_per_shard(
    packed: DataFrame,
    layout: ShardLayout,
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle packed records to their shards and apply `function` to each non-empty shard."""
    n_partitions = get_partition_count(packed.sparkSession)
    strides = layout.strides()
    for stride, next_stride in zip(strides, strides[1:]):
        salted = packed.withColumn("salt", F.pmod(F.xxhash64("records"), F.lit(stride)))
        groups = salted.repartition(n_partitions, "address", "salt").groupBy(
            "address", "salt"
        )
        packed = groups.applyInArrow(_make_forwarder(next_stride), PACKED_SCHEMA)
    groups = packed.repartitionById(n_partitions, "address").groupBy("address")
    return groups.applyInArrow(
        lambda group: function(_records(group).drop_columns("shard")), schema
    )


def buffer_tables(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Concatenate small tables into tables of about `BUFFER_BYTES`."""
    buffered, n_bytes = [], 0
    for table in tables:
        buffered.append(table)
        n_bytes += table.nbytes
        if n_bytes >= BUFFER_BYTES:
            combined = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            n_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [np.asarray(table[name]) for name in names]


def factorize(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode a column, returning each row's 0-based code and the distinct values."""
    encoded = column.combine_chunks().dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _make_forwarder(stride: int) -> Callable[[pa.Table], pa.Table]:
    return lambda group: _pack_records(_records(group), stride)


def _pack_records(records: pa.Table, stride: int) -> pa.Table:
    addresses = records["shard"].to_numpy() // stride
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order]
    records = records.take(order)
    boundaries = run_offsets(addresses)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, end in zip(boundaries, boundaries[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
            writer.write_table(records.slice(start, end - start))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "address": addresses[boundaries[:-1]],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _records(packed: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(payload, options=options).read_all()
        for payload in packed["records"].to_pylist()
    ]
    return pa.concat_tables(tables).combine_chunks()
