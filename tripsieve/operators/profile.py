"""Exact and approximate column profiles. Each scans its columns once."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.clock import month_label, month_start
from tripsieve.functions.names import quoted
from tripsieve.functions.numbers import is_finite, is_finite_sql
from tripsieve.operators.frequencies import value_counts
from tripsieve.sources.inputs import create_typed_df

ALL_MONTHS = "all"

# Sketches are merged in two stages, first in groups of this many scan tasks, so that no single
# task has to merge all the sketches for a month.
_TASKS_PER_MERGE = 256

# Captures the year and month at the end of a monthly file name.
FILE_MONTH_PATTERN = r"_([0-9]{4})-(0[1-9]|1[0-2])\.parquet\z"


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, exact distinct count, non-finite count, min and max.

    All statistics are derived from value counts, of which each task holds at most one shard.
    """
    dtypes = {
        f"value_{i}": dtype for i, (_, dtype) in enumerate(df.select(*columns).dtypes)
    }

    def coalesce_by_type(dtype: str) -> Column:
        return F.coalesce(
            *(c for c in dtypes if dtypes[c] == dtype), F.lit(None).cast(dtype)
        )

    counts_df = value_counts(df, columns).select(
        F.get(F.lit(list(columns)), "position").alias("column_name"),
        "records",
        reduce(or_, map(F.isnotnull, dtypes)).alias("present"),
        coalesce_by_type("double").alias("number"),
        coalesce_by_type("timestamp_ntz").alias("moment"),
    )
    zero_counts_df = create_typed_df(
        df.sparkSession,
        [(name, 0) for name in columns],
        "column_name string, records bigint",
    )
    finite_sql = is_finite_sql("number")
    return (
        counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(records) AS total_records"),
            F.expr("sum(if(present, 0, records)) AS null_values"),
            F.expr("count_if(present) AS distinct_values"),
            F.expr(f"sum(if(NOT {finite_sql}, records, 0)) AS nonfinite_values"),
            F.expr(f"min(number) FILTER (WHERE {finite_sql}) AS min_number"),
            F.expr(f"max(number) FILTER (WHERE {finite_sql}) AS max_number"),
            F.expr("min(moment) AS min_time"),
            F.expr("max(moment) AS max_time"),
        )
    )


def nonfinite_audit(
    df: DataFrame, time_col: str, columns: Sequence[str], count_alias: str
) -> DataFrame:
    """Count NaN and infinite values per month and column, and average with and without them."""

    def build_stats(name: str) -> Column:
        quoted_name = quoted(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count_if(isnan({quoted_name})) AS nan_values"),
            F.expr(
                f"count_if(abs({quoted_name}) = double('infinity')) AS infinite_values"
            ),
            F.expr(f"avg({quoted_name}) AS plain_average"),
            F.expr(
                f"avg({quoted_name}) FILTER (WHERE {is_finite_sql(name)}) AS finite_average"
            ),
        )

    return (
        df.groupBy(month_start(time_col).alias("month"))
        .agg(
            F.count("*").alias(count_alias),
            F.array(*map(build_stats, columns)).alias("figures"),
        )
        .select(
            month_label("month").alias("reference_month"),
            count_alias,
            F.inline("figures"),
        )
        .select(
            "reference_month",
            "column_name",
            count_alias,
            "nan_values",
            "infinite_values",
            "plain_average",
            "finite_average",
        )
    )


def file_month_mismatch(
    df: DataFrame, file_col: str, partition_by: Sequence[str]
) -> DataFrame:
    """Count rows per file and partition; ``months_late`` is file month minus partition month."""
    year_col, month_col = partition_by
    file_year, file_month = (
        F.regexp_extract(file_col, FILE_MONTH_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return (
        df.groupBy(file_col, year_col, month_col)
        .agg(F.count("*").alias("total_records"))
        .withColumn(
            "months_late",
            (file_year - F.col(year_col)) * 12 + file_month - F.col(month_col),
        )
    )


def distinct_estimates(
    df: DataFrame,
    time_col: str,
    columns: Sequence[str],
    together_as: str,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct counts for each column and for their combination, per month and overall.

    A HyperLogLog sketch with ``2 ** precision`` registers has a relative error of about
    ``2 ** (-precision / 2)``. The overall estimate comes from the union of the monthly sketches,
    so each row is hashed once.
    """
    # xxhash64 skips nulls, so the combined hash also includes a null flag for each column.
    hashes = {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    hashes[together_as] = F.xxhash64(*columns, *map(F.isnull, columns))
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.hll_sketch_agg(name, precision).alias("sketch"),
        )
        for name in hashes
    )
    return (
        _monthly_sketches(df, time_col, hashes, sketches)
        .groupBy("reference_month", "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def percentile_estimates(
    df: DataFrame,
    time_col: str,
    measures: Mapping[str, Column],
    percentiles: Sequence[int],
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles of each measure's finite values, per month and overall.

    A KLL sketch is exact for up to ``sketch_size`` values. Beyond that, the normalized rank error
    is below ``3 / sketch_size`` with 99% confidence.
    """

    def build_sketch(name: str) -> Column:
        finite_value = F.when(is_finite(name), F.col(name))
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(finite_value).alias("value_count"),
            F.kll_sketch_agg_double(finite_value, sketch_size).alias("sketch"),
        )

    estimates = (
        F.struct(
            F.lit(percentile).alias("percentile"),
            F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
                "estimate"
            ),
        )
        for percentile in percentiles
    )
    return (
        _monthly_sketches(df, time_col, measures, map(build_sketch, measures))
        .filter("value_count > 0")
        .groupBy("reference_month", "measure")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .select(
            "reference_month", "measure", "value_count", F.inline(F.array(*estimates))
        )
        .select("reference_month", "measure", "percentile", "value_count", "estimate")
    )


def frequent_values(df: DataFrame, column: str, denominator: int = 100) -> DataFrame:
    """Return counts for values that make up at least ``1 / denominator`` of all finite values."""
    counts_df = (
        df.filter(is_finite(column)).groupBy(column).agg(F.count("*").alias("records"))
    )
    total = counts_df.agg(F.sum("records")).scalar()
    return counts_df.withColumn("value_count", total).filter(
        f"records * {denominator} >= value_count"
    )


def _monthly_sketches(
    df: DataFrame,
    time_col: str,
    values: Mapping[str, Column],
    sketches: Iterable[Column],
) -> DataFrame:
    """Build partial sketches of ``values``, emitting each for its month and for ``ALL_MONTHS``."""
    labels = F.array(month_label("_month"), F.lit(ALL_MONTHS))
    return (
        df.select(
            month_start(time_col).alias("_month"),
            F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("_part"),
            *(value.alias(name) for name, value in values.items()),
        )
        .groupBy("_month", "_part")
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.explode(labels).alias("reference_month"), F.inline("sketches"))
    )
