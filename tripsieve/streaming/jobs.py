"""Streaming jobs. Each starts its queries on the given ``StreamManager`` and returns immediately.

Trips arrive weeks late and some are dated decades in the future, so no job uses a watermark: it
would drop the late data, and future timestamps would advance it past all valid events. State is
instead keyed by month, hour, run or file attempt, never by trip.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.alerts import (
    sliding_rejection_rates,
    exceeds_rejection_threshold,
)
from tripsieve.operators.analytics import clock_hour_passengers
from tripsieve.operators.lineage import file_states
from tripsieve.operators.metrics import rule_metrics
from tripsieve.operators.validation import approved_rows
from tripsieve.plans.bronze import append_valid_files, declare_bronze
from tripsieve.plans.dataset import BRONZE, INVENTORY, REJECTED, SILVER, Dataset
from tripsieve.plans.gold import hourly_gold, monthly_gold
from tripsieve.plans.silver import quarantine_rows, silver_rows
from tripsieve.sources.manifest import pending_files
from tripsieve.spec import Run
from tripsieve.streaming.arrivals import Arrivals
from tripsieve.streaming.sinks import StreamManager

LIVE_METRICS = "dq_metrics_live"
CLOCK_HOUR_PASSENGERS = "gold_clock_hour_passengers"
REJECTION_ALERTS = "rejection_alerts"
FILE_STATE = "file_state"

# Calendar keys have bounded cardinality, and only partial aggregates are shuffled.
_CALENDAR_STATE_PARTITIONS = 4
# Default bucket count for tables keyed by file or run. Callers can raise it if needed.
_BUCKETS = 32

# Returns the currently expected files. Called for every micro-batch.
Manifest = Callable[[], DataFrame]


def refresh_continuously(
    streams: StreamManager,
    dataset: Dataset,
    arrivals: Arrivals,
    manifest: Manifest,
    run: Run,
) -> None:
    """Update every layer as files land. Quality jobs stream from Bronze, and Gold from Silver."""
    ingest_files(streams, dataset, arrivals, manifest, run)
    bronze = streams.follow(BRONZE)
    route_by_quality(streams, dataset, bronze, run)
    track_rule_metrics(streams, dataset, bronze)
    silver = streams.follow(SILVER)
    dataset_without_rules = replace(dataset, rules=())
    track_monthly_gold(streams, dataset_without_rules, silver)
    if dataset.hourly:
        track_hourly_gold(streams, dataset_without_rules, silver)


def ingest_files(
    streams: StreamManager,
    dataset: Dataset,
    arrivals: Arrivals,
    manifest: Manifest,
    run: Run,
) -> None:
    """Record each expected file as it lands, and append its rows to Bronze if it fully decodes.

    A corrupt file gets an ``ERROR`` inventory entry and adds no rows. Ingestion does not wait for
    a feed to be complete, and a feed added mid-stream is loaded starting with its next file.
    """
    warehouse = streams.warehouse
    declare_bronze(warehouse, dataset, run)

    def ingest_batch(batch: DataFrame) -> None:
        expected = manifest()
        landing = arrivals.open(
            batch, pending_files(expected, warehouse.read(INVENTORY))
        )
        append_valid_files(warehouse, dataset, landing, expected, run)

    streams.feed(BRONZE, arrivals.stream, ingest_batch)


def route_by_quality(
    streams: StreamManager, dataset: Dataset, bronze: DataFrame, run: Run
) -> None:
    """Append valid rows to Silver and quarantine invalid rows with their rejection reasons."""
    streams.append(SILVER, silver_rows(bronze, dataset, run), dataset.partition_by)
    streams.append(REJECTED, quarantine_rows(bronze, dataset, run))


def track_rule_metrics(
    streams: StreamManager,
    dataset: Dataset,
    bronze: DataFrame,
    *,
    buckets: int = _BUCKETS,
) -> None:
    """Maintain violation counts per ingestion run and quality rule."""
    metrics = rule_metrics(bronze, dataset.rules, ["ingestion_run_id"])
    streams.upsert(
        LIVE_METRICS, metrics, ["ingestion_run_id", "quality_rule"], buckets=buckets
    )


def track_monthly_gold(
    streams: StreamManager, dataset: Dataset, bronze: DataFrame
) -> None:
    """Maintain the monthly Gold table. State holds exact sums; only the output is rounded."""
    streams.upsert(
        dataset.monthly.table,
        monthly_gold(approved_rows(bronze, dataset.rules), dataset),
        ["reference_month"],
        state_partitions=_CALENDAR_STATE_PARTITIONS,
    )


def track_hourly_gold(
    streams: StreamManager, dataset: Dataset, bronze: DataFrame
) -> None:
    """Maintain the hourly Gold table."""
    streams.upsert(
        dataset.hourly.table,
        hourly_gold(approved_rows(bronze, dataset.rules), dataset),
        [dataset.hourly.hour_as],
        state_partitions=_CALENDAR_STATE_PARTITIONS,
    )


def track_clock_hours(
    streams: StreamManager, dataset: Dataset, trips: DataFrame
) -> None:
    """Maintain the valid trip count and average passenger count per date and hour."""
    streams.upsert(
        CLOCK_HOUR_PASSENGERS,
        clock_hour_passengers(approved_rows(trips, dataset.rules)),
        ["hour_start"],
        state_partitions=_CALENDAR_STATE_PARTITIONS,
    )


def track_rejection_alerts(
    streams: StreamManager,
    dataset: Dataset,
    bronze: DataFrame,
    *,
    length: str = "24 hours",
    slide: str = "6 hours",
    min_rows: int = 20,
) -> None:
    """Maintain alerts for sliding windows over the rejection threshold; new rows can clear one."""
    streams.upsert(
        REJECTION_ALERTS,
        sliding_rejection_rates(
            bronze, dataset.rules, dataset.event_time, length, slide
        ),
        ["period_start"],
        keep=exceeds_rejection_threshold() & (F.col("total_records") >= min_rows),
        state_partitions=_CALENDAR_STATE_PARTITIONS,
    )


def track_file_state(
    streams: StreamManager, inventory: DataFrame, *, buckets: int = _BUCKETS
) -> None:
    """Maintain each file's latest attempt and counts, even when entries arrive out of order."""

    # Streaming deduplication runs only after the shuffle, which sends every copy to the same task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    entries = inventory.drop("source_url", "error_message")
    states = file_states(entries.mapInArrow(deduplicate_batches, entries.schema))
    streams.upsert(FILE_STATE, states, ["file_name"], buckets=buckets)
