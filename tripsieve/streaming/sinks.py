"""Streaming sinks that write to catalog tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripsieve.runtime import session_defaults, session_settings
from tripsieve.sources.inputs import stream_reader
from tripsieve.sources.warehouse import UNSORTED_WRITES, Warehouse
from tripsieve.spec import Run


@dataclass
class StreamManager:
    """Manages the streaming queries that write to one namespace.

    With a trigger ``interval`` such as ``"5 minutes"``, queries run until stopped; without one,
    they process the available input and terminate. Checkpoints are stored alongside the tables, so
    a restart on the same namespace resumes from them. Exiting a ``with`` block waits for the
    queries and always stops them, even on error.
    """

    warehouse: Warehouse
    interval: str | None = None
    queries: dict[str, StreamingQuery] = field(default_factory=dict)
    _tuning: ExitStack = field(
        default_factory=ExitStack, init=False, repr=False, compare=False
    )

    def __enter__(self) -> StreamManager:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *_exc_info: object
    ) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Start appending to a table. Spark's file sink exposes only committed micro-batches."""
        table_dir = f"{self.warehouse.location}/{table}"
        if partition_by:
            # The sink reads this from the caller's session every batch; keep it set until stop().
            self._tuning.enter_context(
                session_defaults(df.sparkSession, UNSORTED_WRITES)
            )
        self.queries[table] = (
            self._writer(df, f"{table_dir}/progress")
            .format(self.warehouse.file_format)
            .partitionBy(*partition_by)
            .option("path", f"{table_dir}/stream")
            .toTable(self.warehouse.qualified(table))
        )

    def feed(
        self, table: str, df: DataFrame, load_fn: Callable[[DataFrame], None]
    ) -> None:
        """Start loading each micro-batch into a table via ``load_fn``, which must be idempotent."""
        writer = self._writer(df, f"{self.warehouse.location}/{table}/progress")
        self.queries[table] = writer.foreachBatch(
            lambda batch, _batch_id: load_fn(batch)
        ).start()

    def upsert(
        self,
        table: str,
        agg_df: DataFrame,
        keys: Sequence[str],
        keep: Column | str = "true",
        *,
        state_partitions: int | None = None,
        buckets: int | None = None,
    ) -> None:
        """Start upserting a streaming aggregate into a table, retaining rows that match ``keep``.

        Each micro-batch emits the full new values of its changed keys, so replays are idempotent.
        Use ``state_partitions`` when key cardinality is bounded, and ``buckets`` when it grows
        with the data: each micro-batch then rewrites only the affected buckets.
        """
        warehouse = self.warehouse
        # The checkpoint is tied to the run that populates the table. If the table is missing or
        # another job replaced it, reprocess from the start instead of writing only later changes.
        run = warehouse.published_by(table) or Run.start()
        checkpoint_dir = (
            f"{warehouse.location}/{table}/progress-{run.started_at:%Y%m%dT%H%M%S%f}"
        )
        warehouse.declare(table, agg_df.schema)

        def upsert_batch(changes: DataFrame, _batch_id: int) -> None:
            warehouse.upsert(table, changes, keys, keep, buckets=buckets, run=run)

        settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
        with session_settings(warehouse.spark, settings if state_partitions else {}):
            writer = (
                self._writer(agg_df, checkpoint_dir)
                .outputMode("update")
                .foreachBatch(upsert_batch)
            )
            self.queries[table] = writer.start()

    def follow(self, table: str) -> DataFrame:
        """Read an append-only table as a stream for a downstream stage.

        Without a trigger interval, first wait for the queries already started to finish.
        """
        if not self.interval:
            self.wait()
        return stream_reader(self.warehouse.spark).table(
            self.warehouse.qualified(table)
        )

    def wait(self) -> None:
        """Block until all queries terminate, or raise the first query failure."""
        running = list(self.queries.values())
        while running:
            running = [query for query in running if not query.awaitTermination(1)]

    def stop(self) -> None:
        """Stop all queries and refresh their tables so this session sees the committed data."""
        with self._tuning:
            for table, query in self.queries.items():
                query.stop()
                self.warehouse.spark.catalog.refreshTable(
                    self.warehouse.qualified(table)
                )

    def _writer(self, df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
            **trigger
        )
