"""Landing zones: raw source files, each read with its own stored schema.

Files land either in a directory or as rows of a table. Both backends share one interface, run on
executors, and report corrupt files instead of raising when inspecting them. All files use the same
decoder: file size only determines how many tasks read a file.
"""

import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.functions.casts import parse_text
from tripsieve.functions.clock import timestamp_literal
from tripsieve.operators.conform import fail_on_invalid_cast
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.runtime import checkpoint
from tripsieve.sources import parquet_tasks
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.manifest import filter_listed_files
from tripsieve.spec import Contract

_FOOTER_SCHEMA = (
    "stored_columns array<struct<name: string, type: string>>, stored_rows bigint, "
    "footer_error string"
)
_PART_COLUMNS = ("file_name", "source_url", "content", "part")
_ALL_PARTS = "int(NULL)"

# Each task targets an equal share of the landed bytes, clamped to these bounds.
MIN_TASK_BYTES = 4 * 1024 * 1024
MOST_TASK_BYTES = 128 * 1024 * 1024

# When the total size is unknown, files larger than this are split across tasks.
UNSIZED_TASK_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class _TaskSizing:
    """Task count and target bytes per task for reading a set of files."""

    tasks: int
    task_bytes: int
    may_have_outsized: bool

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        cores = files.sparkSession.sparkContext.defaultParallelism
        if "file_size_bytes" not in files.columns:
            return cls(cores, UNSIZED_TASK_BYTES, may_have_outsized=True)
        size_aggs = (
            F.zeroifnull(agg_func("file_size_bytes")) for agg_func in (F.sum, F.max)
        )
        total_bytes, max_bytes = files.select(*size_aggs).first()
        task_bytes = min(max(total_bytes // cores, MIN_TASK_BYTES), MOST_TASK_BYTES)
        return cls(
            max(cores, total_bytes // max(task_bytes, MIN_TASK_BYTES)),
            task_bytes,
            max_bytes > task_bytes,
        )


@dataclass(frozen=True)
class Landing(ABC):
    """A set of landed files. ``files`` has ``file_name``, ``landed_at`` and ``content``."""

    files: DataFrame

    @abstractmethod
    def _fingerprint(self) -> Column:
        """Return a struct of ``file_size_bytes`` and ``sha256_checksum``."""

    @abstractmethod
    def _footer_source(self) -> Column:
        """Return the minimal input a task needs to read a file's footer."""

    @abstractmethod
    def _size(self) -> Column:
        """Return the file size in bytes."""

    @abstractmethod
    def _parts(
        self, files: DataFrame, num_tasks: int, contract: Contract | None = None
    ) -> DataFrame:
        """Split large files into parts across tasks. Pass ``contract`` when loading the files."""

    def landed_before(self, cutoff: datetime) -> Self:
        """Return a copy with only the files that landed before the UTC ``cutoff``."""
        return replace(
            self,
            files=self.files.filter(F.col("landed_at") < timestamp_literal(cutoff)),
        )

    def fingerprints(self) -> DataFrame:
        """Return each file's landing time, size in bytes and lowercase hex SHA-256 checksum."""
        return self._fingerprinted()

    def inspect(self) -> DataFrame:
        """Return fingerprints with ``stored_columns`` and ``stored_rows``, or ``footer_error``."""
        footer_udf = F.arrow_udf(parquet_tasks.read_footers, _FOOTER_SCHEMA)
        files = self._fingerprinted(footer=self._footer_source())
        return (
            files.withColumn("footer", footer_udf("footer"))
            .select("*", "footer.*")
            .drop("footer")
        )

    def verify(self, contract: Contract) -> DataFrame:
        """Fully read each file; return fingerprints with any corruption in ``damage``, or null."""
        corruption = _detect_corruption(
            contract, self._unless_outsized(), F.expr(_ALL_PARTS)
        )
        verified = checkpoint(self._fingerprinted(damage=corruption))
        if verified.filter(F.col("file_size_bytes") > UNSIZED_TASK_BYTES).isEmpty():
            return verified
        parts = self._outsized_parts().withColumn(
            "found", _detect_corruption(contract, "content", "part")
        )
        file_errors = parts.groupBy("file_name").agg(F.min("found").alias("found"))
        merged = verified.join(file_errors, "file_name", "left")
        return merged.withColumn("damage", F.coalesce("damage", "found")).drop("found")

    def audit(self, contract: Contract, event_time_col: str) -> DataFrame:
        """Fully read each file; return its status and, if valid, its row count and time range."""
        small_files = _as_single_part(
            self.files.withColumn("content", self._unless_outsized())
        )
        audited = checkpoint(_audit_parts(small_files, contract, event_time_col))
        if audited.filter("verdict IS NULL").isEmpty():
            return audited
        large_file_audit = _audit_parts(
            self._outsized_parts(), contract, event_time_col
        )
        return audited.filter("verdict IS NOT NULL").unionByName(large_file_audit)

    def read(self, accepted_files: DataFrame, contract: Contract) -> DataFrame:
        """Read the rows of ``accepted_files``, conformed to the contract, with lineage columns.

        ``accepted_files`` has ``file_name`` and ``source_url`` and should be cheap to compute
        twice. Large files are split across tasks; providing ``file_size_bytes`` skips the scan for
        them when there are none. Decode errors fail the job, so rows are never dropped silently.
        """
        files = filter_listed_files(self.files, accepted_files)
        sizing = _TaskSizing.of(accepted_files)
        whole_files = self._spread(files, sizing.tasks)
        if not sizing.may_have_outsized:
            return _decode(_as_single_part(whole_files), contract)
        is_large = self._size() > sizing.task_bytes
        parts = self._parts(files.filter(is_large), sizing.tasks, contract).select(
            *_PART_COLUMNS
        )
        return _decode(
            _as_single_part(whole_files.filter(~is_large))
            .select(*_PART_COLUMNS)
            .union(parts),
            contract,
        )

    def _spread(self, files: DataFrame, _num_tasks: int) -> DataFrame:
        """Repartition whole files across tasks, if they are cheap to shuffle."""
        return files

    def _unless_outsized(self) -> Column:
        return F.when(self._size() <= UNSIZED_TASK_BYTES, F.col("content"))

    def _outsized_parts(self) -> DataFrame:
        large_files = self.files.filter(self._size() > UNSIZED_TASK_BYTES)
        num_tasks = large_files.sparkSession.sparkContext.defaultParallelism
        return self._parts(large_files.withColumn("source_url", F.lit("")), num_tasks)

    def _fingerprinted(self, **extra_cols: Column) -> DataFrame:
        aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
        files = self.files.select(
            "file_name", "landed_at", self._fingerprint().alias("f"), *aliased_cols
        )
        landed_at_sql = "if(f.file_size_bytes IS NULL, NULL, landed_at) AS landed_at"
        return files.selectExpr("file_name", landed_at_sql, "f.*", *extra_cols)


class TableLanding(Landing):
    """Files stored as rows of a table, with their bytes in ``content``."""

    def overwritten(self, new_files: DataFrame) -> Self:
        """Return a copy with ``new_files`` upserted by ``file_name``."""
        file_names = broadcast_if_small(new_files.select("file_name"))
        return replace(
            self,
            files=self.files.join(file_names, "file_name", "anti").unionByName(
                new_files
            ),
        )

    def _size(self) -> Column:
        return F.length("content")

    def _parts(
        self, files: DataFrame, num_tasks: int, contract: Contract | None = None
    ) -> DataFrame:
        # Conforming and writing rows costs more than decoding them, so when loading, even a file
        # with a single row group is worth splitting.
        splits = (
            _as_single_part(files)
            .select(*_PART_COLUMNS)
            .mapInArrow(
                partial(
                    parquet_tasks.cut_files,
                    rewritten=_get_column_specs(contract) if contract else [],
                ),
                "file_name string, source_url string, content binary, part int, piece bigint",
            )
        )
        return splits.repartition(num_tasks, "file_name", "piece")

    def _fingerprint(self) -> Column:
        return F.expr(
            "struct(bigint(length(content)) AS file_size_bytes,"
            " sha2(content, 256) AS sha256_checksum)"
        )

    def _footer_source(self) -> Column:
        # A Parquet file ends with its footer, the footer's little-endian length and 'PAR1'.
        # Extracting those here avoids sending the data pages to Python workers.
        hex_bytes = ", ".join(
            f"hex(substring(content, {offset}, 1))" for offset in (-5, -6, -7, -8)
        )
        footer_length = f"if(substring(content, -4) = binary('PAR1'), conv(concat({hex_bytes}), 16, 10), '0')"
        tail_length = f"least(coalesce(try_cast({footer_length} AS BIGINT), 0) + 8, length(content))"
        return F.expr(f"substring(content, -int({tail_length}))")


class FolderLanding(Landing):
    """Files in a directory, with their URIs in ``content`` and ``size`` from file metadata."""

    @classmethod
    def expecting(cls, file_names: DataFrame, directory: str) -> Self:
        """Look up each ``file_name`` in a directory without listing the directory."""
        spark = file_names.sparkSession
        encoded_name = F.replace(F.url_encode("file_name"), F.lit("+"), F.lit("%20"))
        uri = F.concat(
            F.lit(f"{_resolve_folder_uri(spark, directory)}/"), encoded_name
        ).alias("content")
        stat_udf = F.arrow_udf(
            parquet_tasks.stat_files, "landed_at timestamp_ntz, size bigint"
        )
        repartitioned = file_names.repartition(
            2 * spark.sparkContext.defaultParallelism, "file_name"
        )
        file_stats = checkpoint(
            repartitioned.select("file_name", uri, stat_udf(uri).alias("found"))
        )
        return cls(
            file_stats.filter("found IS NOT NULL").select(
                "file_name", "found.*", "content"
            )
        )

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> Self:
        """Discover all files in a directory, expected or not. The listing runs on an executor."""
        directory_df = create_typed_df(
            spark, [(_resolve_folder_uri(spark, directory),)], "folder string"
        )
        file_names = directory_df.mapInArrow(
            parquet_tasks.list_folders, "file_name string"
        )
        return cls.expecting(file_names, directory)

    def _fingerprint(self) -> Column:
        schema = "file_size_bytes bigint, sha256_checksum string"
        return F.arrow_udf(parquet_tasks.stream_fingerprints, schema)("content")

    def _footer_source(self) -> Column:
        return F.col("content")

    def _size(self) -> Column:
        return F.col("size")

    def _parts(
        self, files: DataFrame, num_tasks: int, contract: Contract | None = None
    ) -> DataFrame:
        row_groups = F.arrow_udf(parquet_tasks.list_parts, "array<int>")("content")
        parts = files.withColumn("part", F.explode_outer(row_groups))
        return parts.repartition(num_tasks, "file_name", "part")

    def _spread(self, files: DataFrame, num_tasks: int) -> DataFrame:
        return files.repartition(num_tasks, "file_name")


def file_name_from_uri(uri: Column) -> Column:
    """Extract and URL-decode the ``file_name`` from a URI, preserving literal plus signs."""
    encoded_name = F.substring_index(uri, "/", -1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _resolve_folder_uri(spark: SparkSession, directory: str) -> str:
    """Return a directory's URI, using the session's default file system if it has no scheme."""
    if ":" not in directory.partition("/")[0]:
        default_fs = spark.sql("SET fs.defaultFS").first().value
        directory = default_fs.removesuffix("/") + os.path.abspath(directory)
    return quote(directory.rstrip("/"), safe=":/@")


def _get_column_specs(contract: Contract) -> list[parquet_tasks.ColumnSpec]:
    return [(field.stored_name, field.type) for field in contract.fields]


def _as_single_part(files: DataFrame) -> DataFrame:
    return files.withColumn("part", F.expr(_ALL_PARTS))


def _audit_parts(
    parts: DataFrame, contract: Contract, event_time_col: str
) -> DataFrame:
    audit = partial(
        parquet_tasks.audit_rows,
        wanted=_get_column_specs(contract),
        time_position=contract.names.index(event_time_col),
    )
    part_results = parts.select("file_name", "content", "part").mapInArrow(
        audit,
        "file_name string, verdict bigint, rows bigint, time timestamp_ntz, text string",
    )
    summary = (
        part_results.withColumn(
            "time", F.coalesce("time", parse_text("text", "timestamp_ntz"))
        )
        .groupBy("file_name")
        .agg(
            F.get(F.lit(list(parquet_tasks.READ_STATUSES)), F.min("verdict")).alias(
                "verdict"
            ),
            F.sum("rows").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    is_valid = F.expr("verdict = 'OK'")
    metric_cols = ("row_count", "first_time", "last_time")
    return summary.withColumns(
        {name: F.when(is_valid, F.col(name)) for name in metric_cols}
    )


def _detect_corruption(
    contract: Contract, content: Column | str, part: Column | str
) -> Column:
    find_corruption = parquet_tasks.find_damage
    column_specs = _get_column_specs(contract)

    def check_batch(contents: pa.Array, parts: pa.Array) -> pa.Array:
        return find_corruption(contents, parts, column_specs)

    return F.arrow_udf(check_batch, "string")(content, part)


def _decode(files: DataFrame, contract: Contract) -> DataFrame:
    """Decode files with Arrow on executors, then use Spark to parse values stored as strings."""
    schema = ["source_file string", "source_url string"]
    columns = []
    for position, field in enumerate(contract.fields):
        typed_col = f"typed_{position}"
        text_col = f"text_{position}"
        schema += [f"{typed_col} {field.type}", f"{text_col} string"]
        value = F.coalesce(typed_col, parse_text(text_col, field.type))
        value = (
            fail_on_invalid_cast(F.col(text_col), value, field)
            if contract.strict
            else value
        )
        columns.append(value.alias(field.name))
    decode = partial(parquet_tasks.decode_rows, wanted=_get_column_specs(contract))
    decoded = files.select(*_PART_COLUMNS).mapInArrow(decode, ", ".join(schema))
    return decoded.select(*columns, "source_file", "source_url")
