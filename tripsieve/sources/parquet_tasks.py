"""Executor-side helpers that read landed Parquet files one at a time with PyArrow.

A file's ``content`` is either its bytes or a URI to stream them from. A ``part`` is a row group
index, or null for the whole file; in-memory content for a part is that row group plus the footer.
Rows are decoded in batches, so a task never holds all of a file's rows in memory. The module
imports nothing from the package and is pickled by value, so executors need only PyArrow.
"""

import hashlib
import sys
from collections.abc import Iterator, Sequence
from contextlib import suppress

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A column to read, as (source column name, contract type).
ColumnSpec = tuple[str, str]

# Possible outcomes of a full file read, in the order they are checked.
READ_STATUSES = ("NO_BYTES", "NO_FOOTER", "MISSING_COLUMN", "BAD_DATA", "OK")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "string": pa.string(),
}
_FOOTER_TYPE = pa.struct(
    {
        "stored_columns": pa.list_(
            pa.struct({"name": pa.string(), "type": pa.string()})
        ),
        "stored_rows": pa.int64(),
        "footer_error": pa.string(),
    }
)
_FINGERPRINT_TYPE = pa.struct(
    {"file_size_bytes": pa.int64(), "sha256_checksum": pa.string()}
)
_FILE_STATUS_TYPE = pa.struct({"landed_at": pa.timestamp("us"), "size": pa.int64()})
_MICROS_PER_UNIT = {"day": 86_400_000_000, "s": 1_000_000, "ms": 1000, "us": 1}
_READ_ERRORS = (pa.ArrowException, OSError, ValueError)
_BATCH_ROWS = 32_768
_MAX_IN_MEMORY_FILE_BYTES = 2**31


class CorruptFileError(Exception):
    """Raised when the requested columns cannot be read from a file."""

    def __init__(self, status: str, detail: object) -> None:
        super().__init__(f"{status}: {detail}")
        self.verdict = status


def _resolve_filesystem(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, separator, rest = address.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        {"s3a": "s3"}.get(scheme, scheme) + separator + rest
    )


def _open(content: pa.Scalar) -> pa.NativeFile:
    if not _is_string_type(content.type):
        return pa.BufferReader(content.as_buffer())
    filesystem, path = _resolve_filesystem(content.as_py())
    try:
        return filesystem.open_input_file(path)
    except (FileNotFoundError, PermissionError) as error:
        # These errors are file-specific. Others may be transient, so let the task fail and retry.
        raise CorruptFileError("NO_BYTES", error) from error


def _is_string_type(dtype: pa.DataType) -> bool:
    return dtype in (pa.string(), pa.large_string(), pa.string_view())


def _strip_encoding(dtype: pa.DataType) -> pa.DataType:
    """Normalize dictionary and string encodings recorded in the footer to their plain types."""
    dtype = dtype.value_type if pa.types.is_dictionary(dtype) else dtype
    return pa.string() if _is_string_type(dtype) else dtype


def _open_parquet(source: pa.NativeFile) -> pq.ParquetFile:
    if source.size() == 0:
        raise CorruptFileError("NO_BYTES", "the file is empty")
    try:
        return pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
    except MemoryError:
        raise
    except _READ_ERRORS as error:
        raise CorruptFileError("NO_FOOTER", error) from error


def _byte_range(row_group: pq.RowGroupMetaData) -> slice:
    chunks = [row_group.column(index) for index in range(row_group.num_columns)]
    starts = [
        chunk.dictionary_page_offset or chunk.data_page_offset for chunk in chunks
    ]
    ends = [start + chunk.total_compressed_size for start, chunk in zip(starts, chunks)]
    return slice(min(starts, default=0), max(ends, default=0))


def _open_row_group(split: pa.Buffer, row_group: pq.RowGroupMetaData) -> pq.ParquetFile:
    """Open a row group at the offset recorded in its footer. The leading padding is never read."""
    start = min(max(_byte_range(row_group).start, 0), _MAX_IN_MEMORY_FILE_BYTES)
    padded = pa.allocate_buffer(start + split.size)
    memoryview(padded)[start:] = memoryview(split)
    return _open_parquet(pa.BufferReader(padded))


def _read_raw_batches(
    content: pa.Scalar, part: pa.Scalar, wanted: Sequence[ColumnSpec]
) -> Iterator[list[pa.Array]]:
    """Read the requested columns uncast. Names are case-insensitive, preferring exact matches."""
    with _open(content) as source:
        parquet = _open_parquet(source)
        if part.is_valid and not _is_string_type(content.type):
            parquet = _open_row_group(
                content.as_buffer(), parquet.metadata.row_group(part.as_py())
            )
        file_columns = parquet.schema_arrow.names
        by_lowercase = {name.lower(): name for name in reversed(file_columns)}
        missing = [name for name, _ in wanted if name.lower() not in by_lowercase]
        if missing:
            raise CorruptFileError("MISSING_COLUMN", ", ".join(missing))
        names = [
            name if name in file_columns else by_lowercase[name.lower()]
            for name, _ in wanted
        ]
        groups = [part.as_py()] if part.is_valid else None
        expected = (
            parquet.metadata.row_group(*groups) if groups else parquet.metadata
        ).num_rows
        decoded = 0
        try:
            for batch in parquet.iter_batches(
                _BATCH_ROWS, groups, names, use_threads=False
            ):
                decoded += batch.num_rows
                yield [batch.column(batch.schema.names.index(name)) for name in names]
        except MemoryError:
            raise
        except _READ_ERRORS as error:
            raise CorruptFileError("BAD_DATA", error) from error
        if decoded != expected:
            raise CorruptFileError("BAD_DATA", f"{decoded} of {expected} rows decode")


def _to_microseconds(values: pa.Array) -> pa.Array:
    """Convert timestamps or dates to microseconds, rounding down; null on int64 overflow."""
    dtype = values.type
    unit = (
        dtype.unit
        if pa.types.is_timestamp(dtype)
        else "day" if dtype == pa.date32() else "ms"
    )
    if unit == "ns":
        nanos = values.view(pa.int64())
        micros = pc.divide(nanos, 1000)
        rounded_up = pc.greater(pc.multiply(micros, 1000), nanos).cast(pa.int64())
        return pc.subtract(micros, rounded_up).cast("timestamp[us]")
    ticks = values.view(pa.int32() if unit == "day" else pa.int64()).cast(pa.int64())
    limit = (2**63 - 1) // _MICROS_PER_UNIT[unit]
    in_range = pc.and_(pc.greater_equal(ticks, -limit), pc.less_equal(ticks, limit))
    return pc.multiply(pc.if_else(in_range, ticks, None), _MICROS_PER_UNIT[unit]).cast(
        "timestamp[us]"
    )


def _try_cast(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast non-string values with Spark ``try_cast`` semantics."""
    dtype = values.type
    if dtype == target or target == pa.string():
        return values.cast(target)
    if pa.types.is_timestamp(target):
        if pa.types.is_timestamp(dtype) or pa.types.is_date(dtype):
            return _to_microseconds(values)
    elif pa.types.is_decimal(dtype) and target == pa.float64():
        # Cast via string, since a direct cast does not always produce the nearest double.
        return values.cast(pa.string()).cast(target)
    elif pa.types.is_signed_integer(dtype):
        return values.cast(target, safe=False)
    elif (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_decimal(dtype)
    ):
        doubles = values.cast(pa.float64(), safe=False)
        if target == pa.float64():
            return doubles
        in_range = pc.less(pc.abs(doubles), 2.0**63)
        return pc.if_else(in_range, values.cast(target, safe=False), None)
    return pa.nulls(len(values), target)


def _split_typed_and_text(values: pa.Array, contract_type: str) -> list[pa.Array]:
    """Split a column into typed and string arrays, one all null. Spark parses the strings."""
    target = _ARROW_TYPES[contract_type]
    plain_type = _strip_encoding(values.type)
    values = values if values.type == plain_type else values.cast(plain_type)
    if plain_type == pa.string():
        return [pa.nulls(len(values), target), values]
    return [_try_cast(values, target), pa.nulls(len(values), pa.string())]


def read_footers(contents: pa.Array) -> pa.Array:
    """Return each file's schema and row count, or an error message if its footer is unreadable."""
    footers = []
    for content in contents:
        try:
            with _open(content) as source:
                parquet = _open_parquet(source)
                columns = [
                    (field.name, str(_strip_encoding(field.type)))
                    for field in parquet.schema_arrow
                ]
                footers.append((columns, parquet.metadata.num_rows, None))
        except CorruptFileError as error:
            footers.append((None, None, str(error)))
    return pa.array(footers, _FOOTER_TYPE)


def stream_fingerprints(uris: pa.Array) -> pa.Array:
    """Return each file's size and SHA-256 checksum without loading it into memory."""
    fingerprints = []
    for uri in uris:
        try:
            with _open(uri) as source:
                digest = hashlib.file_digest(source, "sha256")
                fingerprints.append((source.size(), digest.hexdigest()))
        except CorruptFileError:
            fingerprints.append((None, None))
    return pa.array(fingerprints, _FINGERPRINT_TYPE)


def stat_files(uris: pa.Array) -> pa.Array:
    """Return each file's UTC modification time and size, or null if it does not exist."""
    resolved = map(_resolve_filesystem, uris.to_pylist())
    infos = (filesystem.get_file_info(path) for filesystem, path in resolved)
    statuses = [
        (info.mtime_ns // 1000, info.size) if info.is_file else None for info in infos
    ]
    return pa.array(statuses, _FILE_STATUS_TYPE)


def list_folders(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the entry names under each directory URI."""
    for batch in folders:
        for filesystem, path in map(_resolve_filesystem, batch.column(0).to_pylist()):
            entries = filesystem.get_file_info(pyarrow.fs.FileSelector(path))
            yield _to_record_batch(
                [pa.array([entry.base_name for entry in entries], pa.string())]
            )


def list_parts(uris: pa.Array) -> pa.Array:
    """Return each file's row group indices, or null if its footer is unreadable."""
    parts = []
    for uri in uris:
        parts.append(None)
        with suppress(CorruptFileError), _open(uri) as source:
            parts[-1] = list(range(_open_parquet(source).num_row_groups))
    return pa.array(parts, pa.list_(pa.int32()))


def find_damage(
    contents: pa.Array, parts: pa.Array, wanted: Sequence[ColumnSpec]
) -> pa.Array:
    """Decode each part with non-null content and return its read error, or null if it has none."""
    errors = []
    for content, part in zip(contents, parts, strict=True):
        try:
            for _ in (
                _read_raw_batches(content, part, wanted) if content.is_valid else ()
            ):
                pass
            errors.append(None)
        except CorruptFileError as error:
            errors.append(str(error))
    return pa.array(errors, pa.string())


def decode_rows(
    files: Iterator[pa.RecordBatch], wanted: Sequence[ColumnSpec]
) -> Iterator[pa.RecordBatch]:
    """Decode ``(name, url, content, part)`` files into rows. A corrupt file fails the task."""
    for name, url, raw_columns in _read_valid_batches(files, wanted):
        arrays = [
            pa.repeat(name, len(raw_columns[0])),
            pa.repeat(url, len(raw_columns[0])),
        ]
        for values, (_, contract_type) in zip(raw_columns, wanted, strict=True):
            arrays += _split_typed_and_text(values, contract_type)
        yield _to_record_batch(arrays)


def cut_files(
    files: Iterator[pa.RecordBatch], rewritten: Sequence[ColumnSpec]
) -> Iterator[pa.RecordBatch]:
    """Split ``(name, url, bytes, part)`` files by row group, numbering the splits sequentially.

    Splitting by row group decodes no rows. A file with a single row group is passed through,
    unless ``rewritten`` lists columns, in which case those columns are rewritten as small files.
    """
    records = (batch[row : row + 1] for batch in files for row in range(len(batch)))
    splits = ((file, *split) for file in records for split in _pieces(file, rewritten))
    for index, (file, content, part) in enumerate(splits):
        split_columns = [
            pa.array([content]),
            pa.array([part], pa.int32()),
            pa.array([index]),
        ]
        yield _to_record_batch(file.columns[:2] + split_columns)


def _pieces(
    file: pa.RecordBatch, rewritten: Sequence[ColumnSpec]
) -> Iterator[tuple[bytes, int | None]]:
    content = file.column(2)[0].as_buffer()
    row_groups = []
    with suppress(CorruptFileError):
        metadata = _open_parquet(pa.BufferReader(content)).metadata
        row_groups = [
            metadata.row_group(index) for index in range(metadata.num_row_groups)
        ]
    if len(row_groups) > 1:
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        for part, row_group in enumerate(row_groups):
            yield b"".join([content[_byte_range(row_group)], footer]), part
    elif rewritten:
        for _, _, raw_columns in _read_valid_batches([file], rewritten):
            sink = pa.BufferOutputStream()
            table = pa.table(raw_columns, names=[column for column, _ in rewritten])
            pq.write_table(table, sink, use_dictionary=False, write_statistics=False)
            yield sink.getvalue().to_pybytes(), None
    else:
        yield content.to_pybytes(), None


def _read_valid_batches(
    files: Iterator[pa.RecordBatch], wanted: Sequence[ColumnSpec]
) -> Iterator[tuple[pa.Scalar, pa.Scalar, list[pa.Array]]]:
    for batch in files:
        for name, url, content, part in zip(*batch.columns, strict=True):
            try:
                for raw_columns in _read_raw_batches(content, part, wanted):
                    yield name, url, raw_columns
            except CorruptFileError as error:
                raise ValueError(f"cannot load {name}: {error}") from error


def audit_rows(
    files: Iterator[pa.RecordBatch], wanted: Sequence[ColumnSpec], time_position: int
) -> Iterator[pa.RecordBatch]:
    """Fully scan each ``(name, content, part)`` and yield ``(name, verdict, rows, time, text)``.

    Each batch yields candidates for the file's minimum and maximum event time. A final summary row
    holds the part's row count and the index of its status in ``READ_STATUSES``. The index is null
    for a part without content.
    """
    for batch in files:
        for name, content, part in zip(*batch.columns, strict=True):
            status = READ_STATUSES.index("OK") if content.is_valid else None
            row_count = 0
            try:
                for raw_columns in (
                    _read_raw_batches(content, part, wanted) if content.is_valid else ()
                ):
                    row_count += len(raw_columns[0])
                    times = _split_typed_and_text(
                        _time_bounds(raw_columns[time_position]), "timestamp_ntz"
                    )
                    nulls = pa.nulls(len(times[0]), pa.int64())
                    yield _to_record_batch(
                        [pa.repeat(name, len(nulls)), nulls, nulls, *times]
                    )
            except CorruptFileError as error:
                status = READ_STATUSES.index(error.verdict)
            summary = [
                pa.repeat(name, 1),
                pa.array([status], pa.int64()),
                pa.array([row_count]),
            ]
            yield _to_record_batch(
                summary + _split_typed_and_text(pa.nulls(1), "timestamp_ntz")
            )


def _time_bounds(times: pa.Array) -> pa.Array:
    if not pa.types.is_timestamp(times.type):
        return times
    bounds = pc.min_max(_try_cast(times, pa.timestamp("us")))
    return pa.concat_arrays([pa.repeat(bound, 1) for bound in bounds.values()])


def _to_record_batch(arrays: list[pa.Array]) -> pa.RecordBatch:
    return pa.record_batch(arrays, names=[f"c{index}" for index in range(len(arrays))])
