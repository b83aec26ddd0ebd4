"""Test that streaming matches batch results regardless of arrival order, batch size or restarts."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import plain_landing
from tests.builders import (
    make_arrow_table,
    at,
    make_source_table,
    make_df,
    to_parquet_bytes,
    trip,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_rows,
)
from tripsieve import Run
from tripsieve.plans.audit import reconcile_layers, union_silver_and_rejected
from tripsieve.plans.dataset import BRONZE, INVENTORY, SILVER
from tripsieve.queries import answers, live
from tripsieve.queries.common import expected_files
from tripsieve.runtime import session_settings
from tripsieve.sources.inputs import BATCH_BYTES_KEY, stream_input
from tripsieve.sources.manifest import source_manifest
from tripsieve.sources.warehouse import Warehouse
from tripsieve.streaming import jobs
from tripsieve.streaming.arrivals import Arrivals
from tripsieve.streaming.sinks import StreamManager
from tripsieve.trips import EXPECTED_PERIOD, TRIP_COLUMNS, TRIPS


class FileStreamSource:
    """A streaming input table that processes each added file as a separate micro-batch."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.table = table
        self.folder = folder / f"{table}.parquet"
        self.folder.mkdir()
        self.stream = stream_input(spark, str(folder), table, files_per_batch=1)

    def deliver(self, rows: list[tuple]) -> None:
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / ".arriving"
        pq.write_table(make_arrow_table(rows, self.table), temp_path)
        temp_path.rename(self.folder / f"{file_index}.parquet")

    def restarts(self, data_dir: str):
        """Write rows in random order, yielding for a stream run after 1, 2 and 0 new files."""
        rows = read_rows(data_dir, self.table)
        random.Random(3).shuffle(rows)
        for batches in ([rows[0::3]], [rows[1::3], rows[2::3]], []):
            for batch in batches:
                self.deliver(batch)
            yield


def manifest_of(spark, feeds: list[str]):
    rows = [(feed, "https://files.example/") for feed in feeds]
    return source_manifest(make_df(spark, rows, "landing_feeds"), EXPECTED_PERIOD)


def test_trip_streams_match_batch_results(spark, warehouse, odd_data, tmp_path):
    source = FileStreamSource(spark, tmp_path, "trip_records")
    for _ in source.restarts(odd_data):
        with StreamManager(warehouse) as streams:
            jobs.route_by_quality(streams, TRIPS, source.stream, Run.start())
            jobs.track_rule_metrics(streams, TRIPS, source.stream)
            jobs.track_monthly_gold(streams, TRIPS, source.stream)
            jobs.track_clock_hours(streams, TRIPS, source.stream)
            jobs.track_rejection_alerts(streams, TRIPS, source.stream)
        routed_df = union_silver_and_rejected(warehouse)
        assert routed_df.count() == len(read_rows(tmp_path, "trip_records"))

    conn = connect_duckdb(odd_data)
    assert_same_rows(
        (row[:9] for row in collect_rows(routed_df)),
        read_rows(odd_data, "trip_records"),
    )
    result_df = routed_df.select(
        *TRIP_COLUMNS, "source_file", "stored_in", "dq_reject_reason"
    )
    assert_matches_sql(result_df, conn, live.ROUTED_TRIPS_SQL)
    sql_by_table = {
        jobs.LIVE_METRICS: live.RUN_RULE_METRICS_SQL,
        TRIPS.monthly.table: answers.MONTHLY_AVERAGE_SQL,
        jobs.CLOCK_HOUR_PASSENGERS: live.CLOCK_HOUR_PASSENGERS_SQL,
        jobs.REJECTION_ALERTS: live.SLIDING_ALERTS_SQL,
    }
    for table, sql in sql_by_table.items():
        assert_matches_sql(warehouse.read(table), conn, sql)


def test_routing_writes_trips_without_buffering(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "trip_records")
    trips = [trip(f"2023-0{month}-05") for month in (5, 1, 4, 2, 3) * 20] + [
        trip(amount=99.0)
    ]
    source.deliver(trips)
    fail_on_last_row = F.expr(
        "if(total_amount = 99, raise_error('cut off'), source_url)"
    )
    failing_stream = source.stream.withColumn("source_url", fail_on_last_row)
    with pytest.raises(StreamingQueryException, match="cut off"), StreamManager(
        warehouse
    ) as streams:
        jobs.route_by_quality(streams, TRIPS, failing_stream, Run.start())
    # A task that buffered rows for a sort would have failed before creating any month partition.
    silver_path = Path(urlsplit(warehouse.location).path, SILVER)
    assert len(list(silver_path.rglob("pickup_month=*"))) == 5
    assert warehouse.read(SILVER).count() == 0

    with StreamManager(warehouse) as streams:
        jobs.route_by_quality(streams, TRIPS, source.stream, Run.start())
    assert_same_rows(
        (row[:9] for row in collect_rows(union_silver_and_rejected(warehouse))), trips
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_file_state_counts_duplicate_and_late_entries_once(
    spark, warehouse, odd_data, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "ingestion_log")
    for _ in source.restarts(odd_data):
        with StreamManager(warehouse) as streams:
            jobs.track_file_state(streams, source.stream)
    assert_matches_sql(
        warehouse.read(jobs.FILE_STATE), connect_duckdb(odd_data), live.FILE_STATE_SQL
    )


@pytest.mark.parametrize("cut_up", [False, True])
def test_each_landed_file_is_ingested_once(
    spark, warehouse, odd_data, tmp_path, monkeypatch, cut_up
):
    if cut_up:
        monkeypatch.setattr("tripsieve.sources.landing.UNSIZED_TASK_BYTES", 3000)
    source = FileStreamSource(spark, tmp_path, "landed_files")
    arrivals = Arrivals.in_table(source.stream)
    get_manifest = partial(expected_files, spark, odd_data)
    for _ in source.restarts(odd_data):
        with StreamManager(warehouse) as streams:
            jobs.ingest_files(streams, TRIPS, arrivals, get_manifest, Run.start())
    files = [file for file in plain_landing.expected(odd_data) if file.landed]
    assert_same_rows(
        warehouse.read(INVENTORY).selectExpr("file_name", "error_message IS NULL"),
        [(file.name, file.landed.verdict == "OK") for file in files],
    )
    assert_same_rows(
        warehouse.read(BRONZE).select(*TRIP_COLUMNS, "source_url", "pickup_month"),
        [
            (*row, file.url, row[1] and row[1].month)
            for file in files
            for row in file.landed.rows
        ],
    )


def test_stream_ingest_files(spark, any_data):
    expected = [
        (
            file.name,
            "SUCCESS" if file.landed.verdict == "OK" else "ERROR",
            file.landed.checksum,
            len(file.landed.rows),
            sum(row[1] is None for row in file.landed.rows),
        )
        for file in plain_landing.expected(any_data)
        if file.landed
    ]
    assert_same_rows(live.stream_ingest_files(spark, any_data), expected)


def test_running_stream_raises_then_clears_alert(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "trip_records")
    with StreamManager(warehouse, interval="100 milliseconds") as streams:
        jobs.track_rejection_alerts(streams, TRIPS, source.stream)

        def ingest_and_get_alerts(rows):
            source.deliver(rows)
            streams.queries[jobs.REJECTION_ALERTS].processAllAvailable()
            return sorted(collect_rows(warehouse.read(jobs.REJECTION_ALERTS)))

        assert ingest_and_get_alerts([trip(vendor=None)] * 3 + [trip()] * 16) == []
        window_starts = [
            "2023-05-09 12:00",
            "2023-05-09 18:00",
            "2023-05-10 00:00",
            "2023-05-10 06:00",
        ]
        assert ingest_and_get_alerts([trip()]) == [
            (at(start), 20, 3, 0.15) for start in window_starts
        ]
        assert ingest_and_get_alerts([trip()] * 10) == []
        streams.stop()


def test_continuous_refresh_propagates_landed_files_to_gold(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "landed_files")
    get_manifest = partial(manifest_of, spark, ["cabs"])
    with StreamManager(warehouse, interval="100 milliseconds") as streams:
        arrivals = Arrivals.in_table(source.stream)
        jobs.refresh_continuously(streams, TRIPS, arrivals, get_manifest, Run.start())

        def ingest_and_get_gold(month, trips):
            content = to_parquet_bytes(make_source_table(trips))
            source.deliver([(f"cabs_2023-{month}.parquet", at("2023-06-01"), content)])
            for query in streams.queries.values():
                query.processAllAvailable()
            return collect_rows(warehouse.read(TRIPS.monthly.table))

        assert ingest_and_get_gold("04", [trip("2023-04-05"), trip(None)]) == [
            ("2023-04", 1, 10.0)
        ]
        assert ingest_and_get_gold("05", [trip("2023-04-30", amount=20.0)]) == [
            ("2023-04", 2, 15.0)
        ]
        streams.stop()
    assert (
        collect_rows(reconcile_layers(warehouse, TRIPS).select("balanced"))
        == [(True,)] * 2
    )


def test_replaying_published_but_uncommitted_batch_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "trip_records")
    source.deliver([trip(amount=1.0), trip(amount=2.0)])
    original_upsert = Warehouse.upsert

    def upsert_and_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "upsert", upsert_and_fail)
        with StreamManager(warehouse) as streams:
            jobs.track_monthly_gold(streams, TRIPS, source.stream)
    with StreamManager(warehouse) as streams:
        jobs.track_monthly_gold(streams, TRIPS, source.stream)
    assert collect_rows(warehouse.read(TRIPS.monthly.table)) == [("2023-05", 2, 1.5)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert not spark.streams.active


def test_folder_stream_records_empty_file_and_detects_new_feed(
    spark, warehouse, tmp_path
):
    folder, feeds = tmp_path / "landing", ["cabs"]
    folder.mkdir()
    arrivals = Arrivals.in_folder(spark, str(folder))
    assert arrivals.stream.columns == ["file_name"]
    with StreamManager(warehouse, interval="100 milliseconds") as streams:
        jobs.ingest_files(
            streams, TRIPS, arrivals, partial(manifest_of, spark, feeds), Run.start()
        )

        def ingest_and_get_inventory(name, content):
            (tmp_path / name).write_bytes(content)
            (tmp_path / name).rename(folder / name)
            streams.queries[BRONZE].processAllAvailable()
            return sorted(
                collect_rows(
                    warehouse.read(INVENTORY).select("status", "file_size_bytes")
                )
            )

        assert ingest_and_get_inventory("cabs_2023-01.parquet", b"") == [("ERROR", 0)]
        feeds.append("vans")
        valid_content = to_parquet_bytes(make_source_table([trip()]))
        assert ingest_and_get_inventory("vans_2023-05.parquet", valid_content)[1:] == [
            ("SUCCESS", len(valid_content))
        ]
        streams.stop()
    assert warehouse.read(BRONZE).count() == 1


@pytest.mark.parametrize("stopped_table", [INVENTORY, BRONZE])
def test_backlog_uses_bounded_batches_and_recovers_from_partial_write(
    spark, warehouse, tmp_path, monkeypatch, stopped_table
):
    for month in (1, 2):
        content = to_parquet_bytes(make_source_table([trip(amount=float(month))] * 3))
        (tmp_path / f"cabs_2023-0{month}.parquet").write_bytes(content)
    original_append = Warehouse.append
    get_manifest = partial(manifest_of, spark, ["cabs"])

    def append_one_row_and_fail(self, table, df, *args):
        original_append(self, table, df.limit(1), *args)
        if table == stopped_table:
            raise ConnectionError

    def process_backlog():
        with session_settings(spark, {BATCH_BYTES_KEY: "1"}), StreamManager(
            warehouse
        ) as streams:
            arrivals = Arrivals.in_folder(spark, str(tmp_path))
            jobs.ingest_files(streams, TRIPS, arrivals, get_manifest, Run.start())

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "append", append_one_row_and_fail)
        process_backlog()
    assert warehouse.read(INVENTORY).count() == 1
    process_backlog()
    assert warehouse.read(INVENTORY).count() == 2
    assert_same_rows(
        warehouse.read(BRONZE).select("total_amount"), [(1.0,), (2.0,)] * 3
    )


def test_dropped_table_is_fully_rebuilt(spark, warehouse, tmp_path):
    source = FileStreamSource(spark, tmp_path, "trip_records")
    table = TRIPS.monthly.table
    for pickup in ("2023-01-05", "2023-02-05"):
        spark.sql(f"DROP TABLE IF EXISTS {warehouse.qualified(table)}")
        source.deliver([trip(pickup)])
        with StreamManager(warehouse) as streams:
            jobs.track_monthly_gold(streams, TRIPS, source.stream)
    assert_same_rows(
        warehouse.read(table), [("2023-01", 1, 10.0), ("2023-02", 1, 10.0)]
    )
