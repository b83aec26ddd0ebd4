"""Input tables, stored as ``<name>.parquet`` files or directories under one data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_TRIP_RECORDS_SCHEMA = (
    "vendor_id bigint, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "passenger_count double, total_amount double, source_file string, source_url string, "
    "ingestion_run_id string, ingestion_timestamp timestamp_ntz"
)
_FILES_SCHEMA = "file_name string, landed_at timestamp_ntz, content binary"

# Session config key for the maximum input size of a streaming micro-batch, in bytes.
BATCH_BYTES_KEY = "spark.tripsieve.batchBytes"
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024

# Streaming reads require an explicit schema; batch reads use it to skip schema inference.
DECLARED_SCHEMAS = {
    "trip_records": _TRIP_RECORDS_SCHEMA,
    "republished_trips": _TRIP_RECORDS_SCHEMA,
    "ingestion_log": (
        "ingestion_run_id string, ingestion_timestamp timestamp_ntz, reference_month int, "
        "file_name string, source_url string, status string, file_size_bytes bigint, "
        "sha256_checksum string, error_message string"
    ),
    "text_trips": (
        "source_file string, payment_type string, total_amount string, pickup_ts string, "
        "dropoff_ts string, vendor_id string, passenger_count string, meter_note string"
    ),
    "landing_feeds": "feed string, base_url string",
    "landed_files": _FILES_SCHEMA,
    "replacement_files": _FILES_SCHEMA,
    "quality_rules": (
        "rule_id bigint, target_table string, rule_name string, quality_dimension string, "
        "violation_sql string, is_enabled boolean"
    ),
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(
    spark: SparkSession, paths: Sequence[str], schema: str | None = None
) -> DataFrame:
    """Read Parquet files with the given schema, or infer it from their footers."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*paths)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return scan_parquet(spark, [input_path(data_dir, name)], DECLARED_SCHEMAS.get(name))


def stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader with bounded micro-batches, so a backlog commits incrementally."""
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    default_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.option(
        "maxBytesPerTrigger", spark.conf.get(BATCH_BYTES_KEY, str(default_bytes))
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = stream_reader(spark, files_per_batch).schema(DECLARED_SCHEMAS[name])
    # A plain streaming path must be a directory; a glob pattern also matches a single file.
    return reader.parquet(input_path(data_dir, "{" + name + "}"))


def create_typed_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples, enforcing types and ``NOT NULL`` constraints."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    for field in spark_schema:
        if not field.nullable and table[field.name].null_count:
            raise ValueError(f"{field.name} must not be null")
    return spark.createDataFrame(table, spark_schema)
