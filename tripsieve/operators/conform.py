"""Conform DataFrames to a contract's schema and add lineage metadata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripsieve.functions.casts import cast_to_contract_type, parse_text
from tripsieve.functions.clock import timestamp_literal
from tripsieve.functions.names import quoted
from tripsieve.spec import Contract, Field, Run


def conform_schema(
    df: DataFrame, contract: Contract, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the contract's columns in order, matching names case-insensitively.

    The ``keep`` columns are appended unchanged; all others are dropped. No rows are dropped.
    """
    columns = []
    for field in contract.fields:
        source_field = _resolve_field(df, field)
        raw = F.col(quoted(source_field.name))
        value = cast_to_contract_type(raw, source_field.dataType, field.type)
        if contract.strict and isinstance(source_field.dataType, StringType):
            value = fail_on_invalid_cast(raw, value, field)
        columns.append(value.alias(field.name))
    return df.select(*columns, *keep)


def fail_on_invalid_cast(raw: Column, value: Column, field: Field) -> Column:
    """Return ``value``, failing the job if a non-blank string was cast to null."""
    message = F.concat(F.lit(f"{field.name}: not a {field.type}: "), raw)
    return F.when(
        value.isNull() & (F.trim(raw) != ""), F.raise_error(message)
    ).otherwise(value)


def project_contract(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast a DDL schema's columns; a null in a ``NOT NULL`` column fails the job.

    Parquet tables do not preserve that constraint, so it is enforced on write.
    """
    columns = []
    for field in StructType.fromDDL(schema):
        expr = f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{field.name} must not be null'))"
        columns.append(f"{expr} AS {quoted(field.name)}")
    return df.selectExpr(*columns)


def union_batches(
    batches: Iterable[DataFrame], *, fill_missing: bool = False
) -> DataFrame:
    """Union batches by name, keeping duplicates. ``fill_missing`` null-fills missing columns."""
    return reduce(lambda acc, batch: acc.unionByName(batch, fill_missing), batches)


def add_run_metadata(df: DataFrame, run: Run, prefix: str) -> DataFrame:
    """Add ``<prefix>_run_id`` and ``<prefix>_timestamp``, constant across rows and retries."""
    return df.withColumns(
        {
            f"{prefix}_run_id": F.lit(run.id),
            f"{prefix}_timestamp": timestamp_literal(run.started_at),
        }
    )


def derive_partitions(df: DataFrame, time_col: str, prefix: str) -> DataFrame:
    """Derive ``<prefix>_year`` and ``<prefix>_month`` from ``time_col``, unless both exist."""
    partition_cols = {
        f"{prefix}_year": F.year(time_col),
        f"{prefix}_month": F.month(time_col),
    }
    return (
        df if set(partition_cols) <= set(df.columns) else df.withColumns(partition_cols)
    )


def cast_failures(raw_df: DataFrame, contract: Contract, group_col: str) -> DataFrame:
    """Count missing strings and failed casts per group and column.

    Rows are first counted by their failing values only. That hash aggregate leaves few rows per
    group, so the sort needed to find the minimum string never runs on the full input.
    """
    failure_cols = []
    for field in contract.fields:
        raw = F.col(quoted(_resolve_field(raw_df, field).name))
        parses_to_null = F.isnull(parse_text(raw, field.type))
        failure_cols.append(
            F.when(parses_to_null, F.coalesce(raw, F.lit(""))).alias(field.name)
        )
    return (
        raw_df.groupBy(group_col, *failure_cols)
        .agg(F.count("*").alias("records"))
        .unpivot([group_col, "records"], contract.names, "column_name", "fault")
        .groupBy(group_col, "column_name")
        .agg(
            F.expr("sum(records) AS total_records"),
            F.expr("sum(if(trim(fault) = '', records, 0)) AS missing_values"),
            F.expr("sum(if(trim(fault) != '', records, 0)) AS failed_values"),
            F.expr("min(fault) FILTER (WHERE trim(fault) != '') AS first_failed"),
        )
    )


def _resolve_field(df: DataFrame, field: Field) -> StructField:
    matches = [
        column
        for column in df.schema
        if column.name.lower() == field.stored_name.lower()
    ]
    if not matches:
        raise ValueError(f"the input has no column {field.stored_name}")
    return matches[0]
