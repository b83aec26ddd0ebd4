"""Tests for the ingestion stage, using both folder-backed and table-backed landing zones."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from dataclasses import replace
from datetime import UTC
from decimal import Decimal

import pyarrow as pa
import pytest

from tests import plain_landing
from tests.builders import (
    INF,
    NAN,
    at,
    make_source_table,
    make_df,
    to_parquet_bytes,
    trip,
    corrupt_data_pages,
)
from tests.support import assert_same_rows, get_final_plan, collect_rows
from tripsieve import Period, Run
from tripsieve.operators.joins import BROADCAST_LIMIT, fits_broadcast
from tripsieve.plans.bronze import IncompleteIngestion, build_bronze
from tripsieve.plans.dataset import BRONZE, INVENTORY
from tripsieve.queries.common import expected_files, landed_files
from tripsieve.runtime import session_settings
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.landing import FolderLanding, TableLanding
from tripsieve.sources.manifest import source_manifest
from tripsieve.trips import TRIP_COLUMNS, TRIPS

LANDED_AT = at("2023-06-01")


def make_delivery(feed: str, amount: float) -> dict[str, bytes]:
    """Build two monthly Parquet files for a feed, each containing one trip."""
    return {
        f"{feed}_2023-{month}.parquet": to_parquet_bytes(
            make_source_table([trip(f"2023-{month}-05", amount=amount)])
        )
        for month in ("01", "02")
    }


@pytest.fixture(params=["folder", "folder of outsized files", "table"])
def land(request, spark, tmp_path_factory, monkeypatch):
    if "outsized" in request.param:
        monkeypatch.setattr("tripsieve.sources.landing.MOST_TASK_BYTES", 1)

    def make_landing(files: dict[str, bytes]):
        if request.param == "table":
            rows = [(name, LANDED_AT, content) for name, content in files.items()]
            return TableLanding(make_df(spark, rows, "landed_files"))
        folder = tmp_path_factory.mktemp("landing")
        for name, content in files.items():
            (folder / name).write_bytes(content)
        return FolderLanding.at(spark, str(folder))

    return make_landing


@pytest.fixture
def ingest(spark, warehouse, land):
    def run_ingestion(files, run_id, feeds=("a", "b"), dataset=TRIPS, **options):
        feed_table = make_df(
            spark, [(feed, "https://x.example/") for feed in feeds], "landing_feeds"
        )
        manifest = source_manifest(feed_table, Period.of("2023-01-01", "2023-03-01"))
        return build_bronze(
            warehouse, dataset, land(files), manifest, Run.start(run_id), **options
        )

    return run_ingestion


def loads(warehouse) -> list[tuple]:
    return sorted(
        collect_rows(warehouse.read(BRONZE).select("total_amount", "ingestion_run_id"))
    )


def test_failed_feed_keeps_existing_rows_while_complete_feed_is_replaced(
    warehouse, ingest
):
    ingest(make_delivery("a", 1.0) | make_delivery("b", 2.0), "first")
    report = ingest(
        make_delivery("a", 3.0) | make_delivery("b", 4.0) | {"b_2023-02.parquet": b""},
        "second",
    )

    assert loads(warehouse) == [(2.0, "first")] * 2 + [(3.0, "second")] * 2
    assert (report.loaded_files, report.expected_files, report.failed_feeds) == (
        3,
        4,
        1,
    )
    assert collect_rows(report.gate.filter("NOT passed")) == [("b", 2, 1, "02", False)]
    (failure,) = warehouse.read(INVENTORY).filter("status = 'ERROR'").collect()
    assert (failure.file_size_bytes, failure.sha256_checksum) == (
        0,
        hashlib.sha256().hexdigest(),
    )
    assert warehouse.read(INVENTORY).count() == 8


def test_require_all_raises_after_inventory_write_and_before_bronze_write(
    warehouse, ingest
):
    ingest(make_delivery("a", 1.0) | make_delivery("b", 1.0), "first")
    with pytest.raises(IncompleteIngestion, match="2 of 4 expected files"):
        ingest(make_delivery("a", 2.0), "second", require_all=True)
    assert loads(warehouse) == [(1.0, "first")] * 4
    assert warehouse.read(INVENTORY).filter("ingestion_run_id = 'second'").count() == 4


def test_corrupt_data_with_valid_footer_fails_load_and_preserves_bronze(
    warehouse, ingest
):
    files = make_delivery("a", 1.0)
    ingest(files, "first", ["a"])
    with pytest.raises(Exception, match="a_2023-02.parquet"):
        ingest(
            files
            | {"a_2023-02.parquet": corrupt_data_pages(files["a_2023-02.parquet"])},
            "second",
            ["a"],
        )
    assert loads(warehouse) == [(1.0, "first")] * 2
    assert (
        collect_rows(warehouse.read(INVENTORY).select("status")) == [("SUCCESS",)] * 4
    )


def test_empty_landing_zone_creates_empty_bronze_table(warehouse, ingest):
    assert ingest({}, "first").failed_feeds == 2
    assert warehouse.read(BRONZE).isEmpty()
    assert warehouse.read(BRONZE).columns[-2:] == ["pickup_year", "pickup_month"]


def test_maps_source_columns_to_contract_names(warehouse, ingest):
    column_mapping = {"vendor_id": "MeterID", "pickup_ts": "ride start"}
    content = to_parquet_bytes(
        make_source_table([trip()]).rename_columns(column_mapping)
    )
    dataset = replace(TRIPS, contract=TRIPS.contract.sourced_from(column_mapping))
    ingest(dict.fromkeys(make_delivery("a", 0.0), content), "first", ["a"], dataset)
    assert (
        collect_rows(warehouse.read(BRONZE).select(*TRIP_COLUMNS)) == [trip()[:5]] * 2
    )


def test_mismatched_source_types_are_cast_or_become_null(warehouse, ingest):
    dst_gap_ts = at("2023-03-12 02:30")
    common_types_table = pa.table(
        {
            "vendor_id": [1.9, NAN, INF, 1e30],
            "pickup_ts": pa.array([dst_gap_ts] * 4, pa.timestamp("ms", "UTC")),
            "dropoff_ts": [dst_gap_ts.date()] * 4,
            "passenger_count": pa.array([2] * 4, pa.int8()),
            "total_amount": pa.array(["1.5", "?", None, " 2 "]).dictionary_encode(),
        }
    )
    rare_types_table = pa.table(
        {
            "vendor_id": pa.array([2**64 - 1, 5], pa.uint64()),
            "pickup_ts": [dst_gap_ts, at("9999-12-31")],
            "dropoff_ts": [17, 18],
            "passenger_count": pa.nulls(2),
            "total_amount": [[1.0], None],
        }
    )
    files = {
        "a_2023-01.parquet": to_parquet_bytes(common_types_table),
        "a_2023-02.parquet": to_parquet_bytes(
            rare_types_table, use_deprecated_int96_timestamps=True
        ),
    }
    ingest(files, "first", ["a"])
    midnight = at("2023-03-12")
    assert_same_rows(
        warehouse.read(BRONZE).select(*TRIP_COLUMNS),
        [
            (1, dst_gap_ts, midnight, 2.0, 1.5),
            *[(None, dst_gap_ts, midnight, 2.0, None)] * 2,
            (None, dst_gap_ts, midnight, 2.0, 2.0),
            (None, dst_gap_ts, None, None, None),
            (5, at("9999-12-31"), None, None, None),
        ],
    )


def test_folder_and_table_landings_return_same_results(spark, odd_data, tmp_path):
    for name, file in plain_landing.landed(odd_data).items():
        (tmp_path / name).write_bytes(file.content)
        os.utime(tmp_path / name, (0, file.landed_at.replace(tzinfo=UTC).timestamp()))
    folder_landing = FolderLanding.at(spark, str(tmp_path))
    table_landing = landed_files(spark, odd_data)
    files_to_load = expected_files(spark, odd_data).filter("feed != 'broken'")
    operations = (
        lambda landing: landing.inspect().drop("footer_error"),
        lambda landing: landing.landed_before(at("2023-04-01")).fingerprints(),
        lambda landing: landing.audit(TRIPS.contract, "pickup_ts"),
        lambda landing: landing.read(files_to_load, TRIPS.contract),
    )
    for operation in operations:
        assert_same_rows(
            operation(folder_landing), collect_rows(operation(table_landing))
        )


def test_file_deleted_after_listing_fails_without_affecting_others(spark, tmp_path):
    for name, content in make_delivery("a", 1.0).items():
        (tmp_path / name).write_bytes(content)
    landing = FolderLanding.at(spark, str(tmp_path))
    (tmp_path / "a_2023-02.parquet").unlink()

    valid_file, deleted_file = sorted(landing.inspect().collect())
    assert (valid_file.stored_rows, valid_file.footer_error) == (1, None)
    assert (deleted_file.landed_at, deleted_file.sha256_checksum) == (None, None)
    assert deleted_file.footer_error.startswith("NO_BYTES")


def test_large_files_are_split_across_tasks_by_row_group(spark, land, monkeypatch):
    monkeypatch.setattr("tripsieve.sources.landing.UNSIZED_TASK_BYTES", 100)
    trips = [trip(f"2023-05-{day:02}") for day in range(1, 25)]
    content = to_parquet_bytes(make_source_table(trips), row_group_size=2)
    # Deliberately corrupt two files: overwrite a row group in one, truncate the other's footer.
    corrupted = content[:1000] + corrupt_data_pages(content)[1000:1500] + content[1500:]
    landing = land(
        {"large": content, "torn": corrupted, "cut": content[:-9], "empty": b""}
    )

    files_to_load = create_typed_df(
        spark, [("large", "")], "file_name string, source_url string"
    )
    trips_df = landing.read(files_to_load, TRIPS.contract)
    assert_same_rows(trips_df.select(*TRIP_COLUMNS), [row[:5] for row in trips])
    assert trips_df.selectExpr("spark_partition_id()").distinct().count() > 1

    error_codes = {"torn": "BAD_DATA", "cut": "NO_FOOTER", "empty": "NO_BYTES"}
    ok_row = "large", "OK", 24, at("2023-05-01"), at("2023-05-24")
    audit_df = landing.audit(TRIPS.contract, "pickup_ts")
    assert_same_rows(
        audit_df,
        [ok_row, *((*error, None, None, None) for error in error_codes.items())],
    )
    errors_df = landing.verify(TRIPS.contract).selectExpr(
        "file_name", "split(damage, ':')[0]"
    )
    assert dict(collect_rows(errors_df)) == error_codes | {"large": None}


def test_folder_landing_looks_up_only_expected_file_names(spark, tmp_path):
    for name in ("50% + more", "stray"):
        (tmp_path / name).write_bytes(b"")
    names_df = create_typed_df(
        spark, [("50% + more",), ("absent",)], "file_name string"
    )
    files_df = FolderLanding.expecting(names_df, str(tmp_path)).files
    assert collect_rows(files_df.select("file_name", "size")) == [("50% + more", 0)]


def test_out_of_range_timestamps_become_null_on_every_read_path(
    warehouse, ingest, land
):
    epoch_seconds = int(at("2023-05-10").replace(tzinfo=UTC).timestamp())
    columns = {
        "vendor_id": ["7", "9" * 20, None, "7"],
        "pickup_ts": pa.array(
            [2**62, 2**63 - 1, -(2**63), epoch_seconds * 1000], pa.timestamp("ms")
        ),
        "dropoff_ts": pa.array(
            [-1, 1999, None, epoch_seconds * 10**9], pa.timestamp("ns")
        ),
        "passenger_count": [Decimal("0.1")] * 4,
        "total_amount": [1.0] * 4,
    }
    date_columns = {"dropoff_ts": pa.array([2**31 - 1, -(2**31), None, 1], pa.date32())}
    contents = (
        to_parquet_bytes(pa.table(data)) for data in (columns, columns | date_columns)
    )
    files = dict(zip(make_delivery("a", 0.0), contents))
    ingest(files, "first", ["a"])

    dropoffs = [
        "1969-12-31 23:59:59.999999",
        "1970-01-01 00:00:00.000001",
        None,
        "2023-05-10",
    ]
    dropoffs += [None, None, None, "1970-01-02"]
    pickups = [None, None, None, at("2023-05-10")] * 2
    expected = zip(
        [7, None, None, 7] * 2, pickups, map(at, dropoffs), [0.1] * 8, [1.0] * 8
    )
    assert_same_rows(warehouse.read(BRONZE).select(*TRIP_COLUMNS), expected)
    audit_df = land(files).audit(TRIPS.contract, "pickup_ts").drop("file_name")
    assert collect_rows(audit_df) == [("OK", 4, at("2023-05-10"), at("2023-05-10"))] * 2


def test_file_contents_are_not_shuffled_when_manifest_is_too_large_to_broadcast(spark):
    feeds = [(f"feed_{i}", f"https://files.example/{i % 2}/") for i in range(40)]
    year = Period.of("2023-01-01", "2024-01-01")
    manifest = source_manifest(make_df(spark, feeds, "landing_feeds"), year)
    files_to_load = manifest.filter("file_name != 'feed_1_2023-02.parquet'")
    files = (
        make_delivery("feed_1", 1.0)
        | make_delivery("feed_2", 2.0)
        | make_delivery("stray", 3.0)
    )
    landed_rows = [(name, LANDED_AT, content) for name, content in files.items()]
    with session_settings(spark, {BROADCAST_LIMIT: "10000"}):
        assert not fits_broadcast(files_to_load.select("file_name"))
        trips_df = TableLanding(make_df(spark, landed_rows, "landed_files")).read(
            files_to_load.selectExpr("*", "1000 AS file_size_bytes"), TRIPS.contract
        )
    assert "Exchange" not in get_final_plan(trips_df).replace("BroadcastExchange", "")
    urls = [
        "0/feed_2_2023-01.parquet",
        "0/feed_2_2023-02.parquet",
        "1/feed_1_2023-01.parquet",
    ]
    assert_same_rows(
        trips_df.select("source_url"),
        [(f"https://files.example/{url}",) for url in urls],
    )


def test_incremental_load_does_not_rewrite_unaffected_partitions(warehouse, ingest):
    def list_february_files():
        return {
            file
            for file in warehouse.read(BRONZE).inputFiles()
            if "pickup_month=2/" in file
        }

    files = make_delivery("a", 1.0)
    ingest(files, "first", ["a"])
    files_before = list_february_files()
    files["a_2023-01.parquet"] = make_delivery("a", 3.0)["a_2023-01.parquet"]
    ingest(files, "second", ["a"], changed_only=True)
    assert files_before and list_february_files() == files_before
    assert loads(warehouse) == [(1.0, "first"), (3.0, "second")]


def test_incremental_load_appends_late_files_and_skips_unchanged_files(
    warehouse, ingest
):
    def list_bronze_files():
        return set(collect_rows(warehouse.read(BRONZE).select("_metadata.file_path")))

    ingest(make_delivery("a", 1.0), "first", changed_only=True)
    files_before = list_bronze_files()
    for run_id in ("second", "third"):
        ingest(
            make_delivery("a", 1.0) | make_delivery("b", 2.0), run_id, changed_only=True
        )
        assert loads(warehouse) == [(1.0, "first")] * 2 + [(2.0, "second")] * 2
        assert warehouse.published_by(BRONZE).id == "second"
    assert files_before < list_bronze_files()


def test_incremental_load_replaces_rows_of_changed_or_emptied_files(warehouse, ingest):
    files = make_delivery("a", 1.0) | make_delivery("b", 2.0)
    ingest(files, "first")
    files["a_2023-01.parquet"] = make_delivery("a", 3.0)["a_2023-01.parquet"]
    files["b_2023-01.parquet"] = to_parquet_bytes(make_source_table([]))
    ingest(files, "second", changed_only=True)
    assert loads(warehouse) == [(1.0, "first"), (2.0, "first"), (3.0, "second")]


def test_incremental_load_reloads_partially_loaded_file(warehouse, ingest):
    content = to_parquet_bytes(make_source_table([trip(amount=1.0), trip(amount=2.0)]))
    files = make_delivery("a", 5.0) | {"a_2023-01.parquet": content}
    ingest(files, "first", ["a"])
    warehouse.replace(
        BRONZE, warehouse.read(BRONZE).filter("total_amount > 1"), TRIPS.partition_by
    )
    ingest(files, "second", ["a"], changed_only=True)
    assert loads(warehouse) == [(1.0, "second"), (2.0, "second"), (5.0, "first")]


def test_oversized_file_is_decoded_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr("tripsieve.sources.landing.MOST_TASK_BYTES", 10_000)
    trips = [trip(amount=float(i)) for i in range(200_000)]
    files = {
        "large": make_source_table(trips, vendor_id=pa.string()),
        "small": make_source_table([trip()]),
    }
    landed_rows = [
        (name, LANDED_AT, to_parquet_bytes(table)) for name, table in files.items()
    ]
    landing = TableLanding(make_df(spark, landed_rows, "landed_files"))
    trips_df = landing.read(
        landing.fingerprints().selectExpr("*", "'' AS source_url"), TRIPS.contract
    )

    expected = Counter(row[:5] for row in [*trips, trip()])
    assert Counter(collect_rows(trips_df.select(*TRIP_COLUMNS))) == expected
    partition_ids = (
        trips_df.filter("source_file = 'large'")
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids.count() > 1


def test_splitting_files_preserves_values(spark, odd_data, monkeypatch):
    landing = landed_files(spark, odd_data)
    files_to_load = expected_files(spark, odd_data).filter("feed != 'broken'")
    unsplit_rows = collect_rows(landing.read(files_to_load, TRIPS.contract))
    monkeypatch.setattr("tripsieve.sources.landing.MOST_TASK_BYTES", 2000)
    files_with_sizes = files_to_load.join(landing.fingerprints(), "file_name")
    assert_same_rows(landing.read(files_with_sizes, TRIPS.contract), unsplit_rows)
