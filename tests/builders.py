"""Builders for small test inputs. All names, addresses and corrupt files are synthetic."""

from __future__ import annotations

import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripsieve.sources.inputs import DECLARED_SCHEMAS, create_typed_df

NAN, INF = float("nan"), float("inf")

TABLE_SCHEMAS = DECLARED_SCHEMAS | {
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": "l_orderkey bigint, l_quantity double",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(text) if isinstance(text, str) else text


class Trip(NamedTuple):
    vendor_id: int | None
    pickup_ts: datetime | None
    dropoff_ts: datetime | None
    passenger_count: float | None
    total_amount: float | None
    source_file: str
    source_url: str
    ingestion_run_id: str
    ingestion_timestamp: datetime


def trip(
    pickup: str | datetime | None = "2023-05-10 08:00",
    seconds: float | None = 600,
    *,
    vendor: int | None = 1,
    passengers: float | None = 1.0,
    amount: float | None = 10.0,
    file: str = "cabs_2023-05.parquet",
    run: str = "run-1",
    loaded: str = "2023-07-01",
) -> Trip:
    """Build a Bronze trip record that is valid by default."""
    pickup_ts = at(pickup)
    dropoff_ts = (
        None
        if seconds is None
        else (pickup_ts or at("2023-05-10")) + timedelta(seconds=seconds)
    )
    url = f"https://files.example/{file}"
    return Trip(
        vendor, pickup_ts, dropoff_ts, passengers, amount, file, url, run, at(loaded)
    )


def is_approved(row: Sequence) -> bool:
    """Check a row against a pure Python reference implementation of the nine validation rules."""
    vendor, pickup, dropoff, passengers, amount = row[:5]
    if (
        None in (vendor, pickup, dropoff, passengers, amount)
        or passengers < 0
        or amount < 0
    ):
        return False
    return pickup < dropoff and at("2023-01-01") <= pickup < at("2023-06-01")


def ingestion_attempt(
    file: str,
    run: str,
    attempted_at: str | datetime,
    status: str = "SUCCESS",
    checksum: str | None = "aa",
) -> tuple:
    """Build a file inventory row for one ingestion attempt."""
    error = None if status == "SUCCESS" else f"failure in {run}"
    size = None if checksum is None else len(checksum)
    return (
        run,
        at(attempted_at),
        1,
        file,
        f"https://files.example/{file}",
        status,
        size,
        checksum,
        error,
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], table_name: str = "trip_records"
) -> DataFrame:
    return create_typed_df(spark, rows, TABLE_SCHEMAS[table_name])


def make_arrow_table(
    rows: Iterable[Sequence], table_name: str = "trip_records"
) -> pa.Table:
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(output_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        table = make_arrow_table(tables.get(name, ()), name)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return str(output_dir)


def to_parquet_bytes(table: pa.Table, **options: object) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink, **options)
    return sink.getvalue()


def make_source_table(trips: Iterable[Trip], **type_overrides: pa.DataType) -> pa.Table:
    """Build a source table with the five trip columns, optionally overriding their types."""
    table = make_arrow_table(trips).select(range(5))
    types = {
        field.name: type_overrides.get(field.name, field.type) for field in table.schema
    }
    return table.cast(pa.schema(types), safe=False)


def corrupt_data_pages(content: bytes) -> bytes:
    """Overwrite the data pages of a Parquet file, leaving its footer intact."""
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    return (
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
