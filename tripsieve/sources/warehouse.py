"""Catalog tables that can be queried from SQL and replaced without losing the last good version.

Spark's built-in overwrite of a Parquet table deletes the old data before writing the new. Here each
replacement goes to a new directory, and the catalog is updated only after the write succeeds.
Previous versions are never modified or deleted, so in-flight reads are unaffected and a job can
read the table it is replacing. Each table is assumed to have one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripsieve.functions.names import quoted
from tripsieve.runtime import checkpoint, session_defaults, get_shared_dir
from tripsieve.spec import Run

# Matches a version directory name: the UTC write time plus a random suffix.
VERSION_PATTERN = "[0-9]{8}T[0-9]{6}-[0-9a-f]{8}"

_STAGED, _RETIRED = "__staged", "__retired"
_RUN_ID = "tripsieve.run.id"
_RUN_START = "tripsieve.run.started_at"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition column for tables that are upserted by key hash bucket.
_KEY_BUCKET = "key_bucket"

# Use concurrent writers so that tasks writing only a few partitions can skip the sort.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

_WRITE_TUNING = {
    **UNSORTED_WRITES,
    # Rewriting a file costs far more than opening it. Spark's default overweights the small files
    # from outlier months, causing skew by packing all the large files into a few tasks.
    "spark.sql.files.openCostInBytes": "512k",
}


@dataclass(frozen=True)
class Warehouse:
    """A namespace in the session's current catalog and the storage location of its tables."""

    spark: SparkSession
    catalog: str
    namespace: str
    location: str
    file_format: str = "parquet"

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        file_format: str = "parquet",
    ) -> Warehouse:
        """Open a namespace, creating it if needed. An existing one keeps its location and data."""
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)}"
        if location:
            spark.sql(f"{create_sql} LOCATION :location", args={"location": location})
        else:
            spark.sql(create_sql)
        return cls.existing(spark, namespace, file_format)

    @classmethod
    def existing(
        cls, spark: SparkSession, namespace: str, file_format: str = "parquet"
    ) -> Warehouse:
        """Open a namespace that must already exist."""
        database = spark.catalog.getDatabase(quoted(namespace))
        return cls(
            spark,
            database.catalog,
            namespace,
            unquote(database.locationUri),
            file_format,
        )

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "trips") -> Warehouse:
        """Create a uniquely named namespace in the cluster's shared directory."""
        namespace = f"{prefix}_{uuid.uuid4().hex[:12]}"
        return cls.open(spark, namespace, f"{get_shared_dir(spark)}/{namespace}")

    def qualified(self, table: str) -> str:
        """Return the fully qualified ``catalog.namespace.table`` name for use in SQL."""
        parts = (self.catalog, self.namespace, table)
        return ".".join(part if part.isidentifier() else quoted(part) for part in parts)

    def list_tables(self) -> DataFrame:
        """List the published tables, excluding the session's temporary views."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.catalog)}.{quoted(self.namespace)}"
        )
        return tables.filter(
            f"NOT isTemporary AND tableName NOT RLIKE '({_STAGED}|{_RETIRED})$'"
        ).selectExpr("tableName AS table_name")

    def exists(self, table: str) -> bool:
        """Return whether a table has been published."""
        return self._current(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read a table by name. A dotted name refers to a table in another namespace."""
        if "." in table:
            return self.spark.table(table)
        df = self.spark.table(self.qualified(self._current(table) or table))
        return df.drop(_KEY_BUCKET) if _KEY_BUCKET in df.columns else df

    def published_by(self, table: str) -> Run | None:
        """Return the run that last wrote a table, if recorded. Works for empty tables."""
        current = self._current(table)
        if current is None:
            return None
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(current)}").collect()
        )
        if _RUN_ID not in properties:
            return None
        return Run(properties[_RUN_ID], datetime.fromisoformat(properties[_RUN_START]))

    def attach(self, table: str, path: str, schema: str | None = None) -> None:
        """Register unpartitioned Parquet data as an external table without copying it."""
        columns = f"({schema})" if schema else ""
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} {columns} USING parquet LOCATION :path",
            args={"path": path if ":" in path else os.path.abspath(path)},
        )

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist, so it can be read before the first write."""
        if not self.exists(table):
            self.spark.catalog.createTable(
                self.qualified(table), self._new_folder(table), self.file_format, schema
            )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        run: Run | None = None,
    ) -> None:
        """Append rows, matching columns by name and creating the table on first use.

        A failed job appends nothing, but an application crash mid-commit can leave a partial write.
        """
        if not self._settle(table):
            self.replace(table, df, partition_by, run=run)
            return
        writer = df.write.format(self.file_format).partitionBy(*partition_by)
        with session_defaults(df.sparkSession, _WRITE_TUNING):
            writer.saveAsTable(self.qualified(table), mode="append")
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.qualified(table))
        self._stamp(table, run)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        run: Run | None = None,
        rebalance: bool = False,
    ) -> None:
        """Create or replace a table, including its data, partitioning and schema.

        By default rows are written without a shuffle. ``rebalance`` adds one to produce evenly
        sized files, which helps when every task holds rows for every partition.
        """
        table_exists = self._settle(table)
        if rebalance:
            df = df.hint("rebalance", *partition_by)
        self._stage(table, df, partition_by, run)
        if table_exists:
            self._forget(table + _RETIRED)
            self._rename(table, table + _RETIRED)
        self._rename(table + _STAGED, table)
        if table_exists:
            self._forget(table + _RETIRED)

    def replace_and_count(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        run: Run | None = None,
    ) -> int:
        """Replace a table and return the row count observed during the write."""
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        self.replace(table, observed_df, partition_by, run=run)
        return observation.get["rows"]

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[Sequence[int | str | None]],
        *,
        added: DataFrame | None = None,
        run: Run | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate the other listed ``partitions``.

        ``added`` rows, which belong to neither set, are appended in the same step. All data is
        written before the first partition is swapped. If the application stops mid-swap, each
        partition is either entirely old or entirely new.
        """
        if not self._settle(table):
            combined_df = df if added is None else df.unionByName(added)
            self.replace(table, combined_df, partition_by, run=run)
            return
        target = self.spark.table(self.qualified(table))
        if sorted(df.dtypes) != sorted(target.dtypes):
            raise ValueError(
                f"{table} has the columns {target.dtypes}, not {df.dtypes}"
            )
        version_dir = self._stage(table, df.select(*target.columns), partition_by, None)
        # Point truncated partitions at empty directories. If one were dropped instead, a later
        # append would recreate it on top of its old files.
        self._alter(
            table + _STAGED, "ADD IF NOT EXISTS {}", partition_by, list(partitions)
        )
        if added is not None:
            self.append(table, added, partition_by)
        staged_partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table + _STAGED)}"
        )
        for (path,) in staged_partitions.collect():
            values = [unquote(part.partition("=")[2]) for part in path.split("/")]
            for action in ("ADD IF NOT EXISTS {} LOCATION :at", "{} SET LOCATION :at"):
                self._alter(
                    table, action, partition_by, [values], at=f"{version_dir}/{path}"
                )
        self._forget(table + _STAGED)
        self._stamp(table, run)

    def upsert(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        keep: Column | str = "true",
        *,
        buckets: int | None = None,
        run: Run | None = None,
    ) -> None:
        """Upsert one row per key, deleting keys whose changed row fails the ``keep`` predicate.

        Small tables are rewritten in full. Tables that grow with the data need ``buckets``, which
        must stay constant across calls: they are partitioned by a hash of the first key, and only
        the affected buckets are rewritten. The operation is idempotent.
        """
        target = (
            self.spark.table(self.qualified(table)) if self._settle(table) else None
        )
        if not buckets:
            self.replace(
                table, _upsert_rows(changes, target, keys).filter(keep), run=run
            )
            return
        bucket = F.pmod(F.xxhash64(keys[0]), F.lit(buckets)).cast("int")
        changes = changes.withColumn(_KEY_BUCKET, bucket)
        if target is None or _KEY_BUCKET not in target.columns:
            merged = _upsert_rows(
                changes, target and target.withColumn(_KEY_BUCKET, bucket), keys
            )
            self.replace(
                table, merged.filter(keep), [_KEY_BUCKET], run=run, rebalance=True
            )
            return
        changes = checkpoint(changes)
        if changed_buckets := changes.select(_KEY_BUCKET).distinct().collect():
            target = target.filter(
                F.col(_KEY_BUCKET).isin([index for (index,) in changed_buckets])
            )
            merged = (
                _upsert_rows(changes, target, keys)
                .filter(keep)
                .hint("rebalance", _KEY_BUCKET)
            )
            self.replace_partitions(
                table, merged, [_KEY_BUCKET], changed_buckets, run=run
            )

    def _stamp(self, table: str, run: Run | None) -> None:
        if run:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)}"
                f" SET TBLPROPERTIES ('{_RUN_ID}' = :id, '{_RUN_START}' = :started_at)",
                args={"id": run.id, "started_at": run.started_at.isoformat()},
            )

    def _stage(
        self, table: str, df: DataFrame, partition_by: Sequence[str], run: Run | None
    ) -> str:
        """Write ``df`` to a staging table in a new version directory and return that directory."""
        version_dir = self._new_folder(table)
        self._forget(table + _STAGED)
        writer = df.writeTo(self.qualified(table + _STAGED)).using(self.file_format)
        if partition_by:
            writer = writer.partitionedBy(*partition_by)
        if run:
            writer = writer.tableProperty(_RUN_ID, run.id)
            writer = writer.tableProperty(_RUN_START, run.started_at.isoformat())
        with session_defaults(df.sparkSession, _WRITE_TUNING):
            writer.option("path", version_dir).create()
        return version_dir

    def _new_folder(self, table: str) -> str:
        return f"{self.location}/{table}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def _current(self, table: str) -> str | None:
        """Return the last good version's name: the retired table if a swap was interrupted."""
        return next(filter(self._registered, (table, table + _RETIRED)), None)

    def _settle(self, table: str) -> bool:
        """Prepare a table for writing, rolling back an interrupted swap; return whether it exists."""
        current = self._current(table)
        if current is None:
            return False
        if self.spark.catalog.getTable(self.qualified(current)).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table: replacing it would delete data"
            )
        if current != table:
            self._rename(current, table)
        return True

    def _registered(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _rename(self, table: str, new_name: str) -> None:
        target = f"{quoted(self.namespace)}.{quoted(new_name)}"
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} RENAME TO {target}")

    def _forget(self, table: str) -> None:
        """Drop an external table from the catalog if it exists, leaving its files in place."""
        if self._registered(table):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")

    def _alter(
        self,
        table: str,
        action: str,
        columns: Sequence[str],
        partitions: list,
        **args: str,
    ) -> None:
        """Run ``ALTER TABLE`` with the partition specs formatted into ``action``; no-op if none."""
        clauses = []
        for values in partitions:
            assignments = []
            for column, value in zip(columns, values, strict=True):
                assignments.append(f"{quoted(column)} = :value{len(args)}")
                args[f"value{len(args)}"] = (
                    _NULL_PARTITION if value is None else str(value)
                )
            clauses.append(f"PARTITION ({', '.join(assignments)})")
        if clauses:
            action_sql = action.format(" ".join(clauses))
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} {action_sql}", args=args
            )


def _upsert_rows(
    changes: DataFrame, target: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` into ``target`` by key, with changed rows taking precedence."""
    if target is None:
        return changes
    versions = target.withColumn("_changed", F.lit(False)).unionByName(
        changes.withColumn("_changed", F.lit(True))
    )
    value_columns = (name for name in changes.columns if name not in keys)
    latest_values = (F.max_by(name, "_changed").alias(name) for name in value_columns)
    return versions.groupBy(*keys).agg(*latest_values).select(*changes.columns)
