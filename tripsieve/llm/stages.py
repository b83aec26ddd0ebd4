"""Run corpus stages sequentially, persisting each output so an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripsieve.sources.inputs import input_path, create_typed_df

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_LEDGER_SCHEMA = (
    "step int, stage string, rows_in long, rows_out long, input string, output string"
)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Apply named stages to the ``documents`` table in ``data_dir`` and return the final output.

    Each stage writes to a new path under ``output_dir`` and is recorded in that directory's ledger
    once the write completes. Stages already recorded for the same input are skipped, so a rerun
    resumes where the previous run stopped. Inputs are identified by path only: use a new
    ``output_dir`` after changing the tables or a stage's settings. Nothing is ever overwritten or
    deleted.
    """
    _append_to_ledger(spark, output_dir)
    completed = {
        (row.stage, row.input): row.output
        for row in read_ledger(spark, output_dir).collect()
    }
    source_path = input_path(data_dir, "documents")
    for step, (name, stage) in enumerate(stages, 1):
        if not (output_path := completed.get((name, source_path))):
            docs = spark.read.parquet(source_path)
            output_path = f"{output_dir}/{name}-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(output_path)
            counts = docs.count(), spark.read.parquet(output_path).count()
            _append_to_ledger(
                spark, output_dir, (step, name, *counts, source_path, output_path)
            )
        source_path = output_path
    return spark.read.parquet(source_path)


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the completed stages with their input and output row counts and paths."""
    return (
        spark.read.schema(_LEDGER_SCHEMA)
        .parquet(f"{output_dir}/ledger")
        .orderBy("step")
    )


def _append_to_ledger(spark: SparkSession, output_dir: str, *entries: tuple) -> None:
    """Append entries to the ledger, creating it if it does not exist."""
    create_typed_df(spark, entries, _LEDGER_SCHEMA).write.parquet(
        f"{output_dir}/ledger", mode="append"
    )
