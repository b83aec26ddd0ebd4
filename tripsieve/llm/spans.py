"""Utilities to collect, merge, measure and remove ``[start, end)`` byte spans of a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import to_list_array, counts_to_run_ids, to_struct_array
from tripsieve.llm.documents import evaluate_once


def collect_spans(start_col: str, end_col: str) -> Column:
    """Collect a document's spans, each packed into a single long, for ``merge_spans``."""
    return F.collect_list(
        F.shiftleft(F.col(start_col).cast("long"), 32) + F.col(end_col)
    )


def merge_spans(packed_col: str) -> Column:
    """Unpack and sort collected spans, merging those that overlap or are adjacent."""
    return F.arrow_udf(_merge_spans_batch, "array<struct<start: int, end: int>>")(
        packed_col
    )


def merge_overlaps(df: DataFrame, spans_col: str) -> DataFrame:
    """Merge overlaps in a column of sorted spans by extending the first span of each group."""
    return df.withColumn(
        spans_col,
        F.arrow_udf(_merge_overlaps_batch, df.schema[spans_col].dataType)(spans_col),
    )


def total_span_bytes(spans: Column | str) -> Column:
    """Return the sum of the span lengths in bytes."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from a text. Null text stays null."""

    def concat_gaps(content: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(content)))
        gaps = F.zip_with(
            starts, ends, lambda a, b: content.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(gaps, "")

    return F.when(
        F.size(spans) > 0, evaluate_once(text.cast("binary"), concat_gaps)
    ).otherwise(text)


def _merge_spans_batch(span_lists: pa.Array) -> pa.Array:
    row_prefix = counts_to_run_ids(pc.list_value_length(span_lists).to_numpy()) << 32
    starts, ends = (
        np.sort(row_prefix | offsets)
        for offsets in divmod(span_lists.flatten().to_numpy(), 2**32)
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    spans = to_struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return to_list_array(spans, starts >> 32, len(span_lists))


def _merge_overlaps_batch(span_lists: pa.Array) -> pa.Array:
    spans = span_lists.flatten()
    row_ids = counts_to_run_ids(pc.list_value_length(span_lists).to_numpy())
    starts, ends = (
        row_ids << 32 | spans.field(name).to_numpy() for name in ("start", "end")
    )
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1]
    first_spans = spans.filter(is_boundary[:-1])
    fields = {field.name: first_spans.field(field.name) for field in first_spans.type}
    merged = to_struct_array(
        **fields | {"end": max_ends[is_boundary[1:]].astype(np.int32)}
    )
    return to_list_array(merged, row_ids[is_boundary[:-1]], len(span_lists))
