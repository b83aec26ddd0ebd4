"""Exact value counts for multiple columns in one scan, with task size independent of table size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

# Input rows per shard, which roughly bounds the values a shard receives for each column.
ROWS_PER_SHARD = 250_000
# Bytes of input a scan task buffers before aggregating and releasing them.
CHUNK_BYTES = 32 * 1024 * 1024


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the ``records`` for each distinct value of each column, including null.

    Values of the column at ``position`` i are in ``value_i``; the other value columns are null.
    Scan tasks pre-aggregate one chunk at a time and hash-partition its values into shards, packed
    as arrays. This is the only shuffle, and a repeated value is shuffled once per chunk. An
    initial row count determines the number of shards.
    """
    num_shards = df.count() // ROWS_PER_SHARD + 1
    chunk_bytes = CHUNK_BYTES
    value_cols = [f"value_{position}" for position in range(len(columns))]
    renamed_df = df.select(*columns).toDF(*value_cols)
    # Spark hashes all NaNs to the same value, and likewise 0.0 and -0.0.
    sharded_df = renamed_df.withColumns(
        {f"{c}_shard": F.pmod(F.hash(c), F.lit(num_shards)) for c in value_cols}
    )
    packed_schema = (
        StructType().add("position", IntegerType()).add("shard", IntegerType())
    )
    packed_schema.add("records", ArrayType(IntegerType()))
    for field in renamed_df.schema:
        packed_schema.add(field.name, ArrayType(field.dataType))

    def pack_counts(chunk: pa.Table, position: int) -> pa.RecordBatch:
        value_col = value_cols[position]
        shard_values = pa.table(
            {"shard": chunk[f"{value_col}_shard"], "value": chunk[value_col]}
        )
        if pa.types.is_nested(chunk[value_col].type):
            # Arrow cannot group by nested types, so leave the aggregation to Spark.
            counts = shard_values.append_column(
                "count_all", pa.repeat(1, len(shard_values))
            )
        else:
            groups = shard_values.group_by(["shard", "value"], use_threads=False)
            counts = groups.aggregate([([], "count_all")])
        counts = counts.sort_by("shard")
        shard_ids, start_indices = np.unique(counts["shard"], return_index=True)
        offsets = pa.array(np.append(start_indices, len(counts)), pa.int32())
        record_counts = counts["count_all"].combine_chunks().cast(pa.int32())
        return pa.record_batch(
            {
                "position": np.full(len(shard_ids), position, np.int32),
                "shard": shard_ids,
                "records": pa.ListArray.from_arrays(offsets, record_counts),
                **{
                    c: pa.array([[]] * len(shard_ids), pa.list_(chunk[c].type))
                    for c in value_cols
                },
                value_col: pa.ListArray.from_arrays(
                    offsets, counts["value"].combine_chunks()
                ),
            }
        )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield from (
                pack_counts(chunk, position) for position in range(len(value_cols))
            )

    return (
        sharded_df.mapInArrow(aggregate_chunks, packed_schema)
        .repartitionById(num_shards, "shard")
        .select("shard", "position", F.inline(F.arrays_zip("records", *value_cols)))
        .groupBy("shard", "position", *value_cols)
        .agg(F.sum("records").alias("records"))
        .drop("shard")
    )
