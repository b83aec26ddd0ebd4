"""File-by-file Python reference implementation of landing zone ingestion, to verify Spark output."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import read_rows
from tripsieve.trips import TRIP_COLUMNS


@dataclass
class LandedFile:
    landed_at: datetime
    content: bytes
    verdict: str = "OK"
    schema: pa.Schema | None = None
    stored_rows: int | None = None
    rows: list[tuple] = field(default_factory=list)

    @property
    def checksum(self) -> str:
        return hashlib.sha256(self.content).hexdigest()


@dataclass
class ExpectedFile:
    feed: str
    month: int
    name: str
    url: str
    landed: LandedFile | None

    def status(self, cutoff: datetime = datetime.max) -> str:
        has_landed = self.landed and self.landed.landed_at < cutoff
        return (
            "SUCCESS"
            if has_landed and self.landed.verdict in ("OK", "BAD_DATA")
            else "ERROR"
        )


def landed(data_dir: str, redelivered: bool = False) -> dict[str, LandedFile]:
    rows = read_rows(data_dir, "landed_files")
    rows += read_rows(data_dir, "replacement_files") if redelivered else []
    return {name: _parse_landed_file(LandedFile(*values)) for name, *values in rows}


def expected(data_dir: str, redelivered: bool = False) -> list[ExpectedFile]:
    files = landed(data_dir, redelivered)
    return [
        ExpectedFile(feed, month, name, base_url + name, files.get(name))
        for feed, base_url in read_rows(data_dir, "landing_feeds")
        for month in range(1, 6)
        for name in [f"{feed}_2023-{month:02}.parquet"]
    ]


def loaded(data_dir: str, redelivered: bool = False) -> list[ExpectedFile]:
    """Return the files from feeds that pass the completeness check."""
    files = expected(data_dir, redelivered)
    incomplete_feeds = {file.feed for file in files if file.status() == "ERROR"}
    return [file for file in files if file.feed not in incomplete_feeds]


def _parse_landed_file(file: LandedFile) -> LandedFile:
    try:
        file.verdict = "NO_FOOTER" if file.content else "NO_BYTES"
        parquet = pq.ParquetFile(pa.BufferReader(file.content))
        file.verdict, file.schema = "MISSING_COLUMN", parquet.schema_arrow
        file.stored_rows = parquet.metadata.num_rows
        column_lookup = {name.lower(): name for name in file.schema.names}
        columns = [column_lookup[name] for name in TRIP_COLUMNS]
        file.verdict = "BAD_DATA"
        records = parquet.read(columns).to_pylist()
    except (pa.ArrowException, OSError, KeyError):
        return file
    converters = (int, _to_naive_datetime, _to_naive_datetime, float, float)
    file.rows = [
        tuple(map(_convert_or_none, converters, map(record.get, columns)))
        for record in records
    ]
    file.verdict = "OK"
    return file


def _to_naive_datetime(value: object) -> datetime:
    return datetime.fromisoformat(str(value)).replace(tzinfo=None)


def _convert_or_none(converter, value):
    try:
        return converter(value)
    except (TypeError, ValueError, OverflowError):
        return None
