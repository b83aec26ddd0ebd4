"""Tests for file redelivery, checked against a pure-Python reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from tests import plain_landing
from tests.builders import (
    at,
    ingestion_attempt,
    make_source_table,
    make_df,
    is_approved,
    to_parquet_bytes,
    trip,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_rows,
    count_rows_read,
)
from tripsieve import Run
from tripsieve.plans import inspection
from tripsieve.plans.audit import published_tables, reconcile_layers
from tripsieve.plans.dataset import BRONZE, INVENTORY, METRICS, REJECTED, SILVER
from tripsieve.plans.gold import gold_results
from tripsieve.plans.promotion import PROMOTIONS, promote_feeds
from tripsieve.plans.refresh import refresh_from_bronze, refresh_from_files
from tripsieve.queries import deliveries, refreshes
from tripsieve.queries.common import expected_files, landed_files
from tripsieve.runtime import session_settings
from tripsieve.sources.inputs import read_input
from tripsieve.sources.warehouse import Warehouse
from tripsieve.trips import TRIPS

FEEDS = ("same", "mended", "halved", "shrunk", "spoilt", "broken", "late_feed")


def make_monthly_file(
    feed: str, month: int, good: int = 6, bad: int = 0, amount: float = 10.0
) -> tuple:
    pickup = f"2023-{month:02}-05"
    rows = [trip(pickup, amount=amount)] * good + [trip(pickup, vendor=None)] * bad
    return (
        f"{feed}_2023-{month:02}.parquet",
        at("2023-06-01"),
        to_parquet_bytes(make_source_table(rows)),
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    replacement_files = [
        make_monthly_file("same", 1),
        make_monthly_file("mended", 5, good=3, bad=3, amount=20.0),
        make_monthly_file("halved", 1, good=3),
        make_monthly_file("shrunk", 1, good=0),
        make_monthly_file("spoilt", 1, good=2, bad=4),
        make_monthly_file("broken", 1, amount=30.0),
        ("broken_2023-02.parquet", at("2023-01-01"), b""),
        make_monthly_file("late_feed", 5),
    ]
    tables = {
        "landing_feeds": [(feed, "https://files.example/") for feed in FEEDS],
        "landed_files": [
            make_monthly_file(feed, month) for feed in FEEDS for month in range(1, 6)
        ][:-1],
        "replacement_files": replacement_files,
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


@pytest.fixture(params=["given_data", "planted", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def read_both_loads(data_dir: str) -> list[dict]:
    loads = (
        plain_landing.loaded(data_dir, redelivered) for redelivered in (False, True)
    )
    return [{file.name: file for file in files} for files in loads]


def test_only_changed_files_are_reloaded(spark, data):
    first_load, second_load = read_both_loads(data)
    expected = []
    for name, file in (first_load | second_load).items():
        unchanged = (
            name in first_load
            and first_load[name].landed.checksum == file.landed.checksum
        )
        expected += [
            (*row, name, "first" if unchanged else "second") for row in file.landed.rows
        ]
    assert_same_rows(deliveries.ingest_changed_files(spark, data), expected)


def test_gold_provenance_traces_each_month_to_source_files(spark, data):
    first_load, second_load = read_both_loads(data)
    current_files = {
        file.name: file
        for file in plain_landing.expected(data, True)
        if file.status() == "SUCCESS"
    }
    loaded_files = first_load | second_load
    monthly_totals = Counter()
    trip_counts = Counter(
        (f"{row[1]:%Y-%m}", name)
        for name, file in loaded_files.items()
        for row in filter(is_approved, file.landed.rows)
    )
    for (month, _), count in trip_counts.items():
        monthly_totals[month] += count
    expected = []
    for (month, name), count in trip_counts.items():
        checksums = (
            loaded_files[name].landed.checksum,
            current_files.get(name, loaded_files[name]).landed.checksum,
        )
        lineage = (
            name,
            loaded_files[name].url,
            "second" if name in second_load else "first",
        )
        expected.append(
            (
                month,
                *lineage,
                count,
                monthly_totals[month],
                *checksums,
                len(set(checksums)) > 1,
            )
        )
    assert_same_rows(deliveries.gold_provenance(spark, data), expected)


@pytest.mark.parametrize("data", ["given_data", "empty_data"], indirect=True)
def test_promotion_uses_first_matching_decision_per_feed(spark, data):
    first_load, second_load = (
        defaultdict(list, {name: file.landed.rows for name, file in load.items()})
        for load in read_both_loads(data)
    )
    complete_feed_files = set(second_load)
    files_by_feed = defaultdict(list)
    expected = []
    for file in plain_landing.expected(data):
        files_by_feed[file.feed].append(file.name)
    for feed, files in files_by_feed.items():
        previous_rows = [row for name in files for row in first_load[name]]
        staged_rows = [row for name in files for row in second_load[name]]
        rejected_count = len(staged_rows) - sum(map(is_approved, staged_rows))
        reasons = {
            "INCOMPLETE": files[0] not in complete_feed_files,
            "VOLUME_DROP": any(
                2 * len(second_load[name]) < len(first_load[name]) for name in files
            ),
            "HIGH_REJECTION": 10 * rejected_count > len(staged_rows),
        }
        decision = next(
            (reason for reason, applies in reasons.items() if applies), "PROMOTED"
        )
        published_count = sum(
            map(is_approved, staged_rows if decision == "PROMOTED" else previous_rows)
        )
        expected.append(
            (
                feed,
                len(previous_rows),
                len(staged_rows),
                rejected_count,
                decision,
                published_count,
            )
        )
    assert_same_rows(deliveries.promote_staged_feeds(spark, data), expected)


def test_published_trips_are_aggregated_before_deriving_feed_name(spark, planted):
    result_df = deliveries.promote_staged_feeds(spark, planted)
    *_, silver_scan = get_final_plan(result_df).split("Exchange")
    assert (
        "HashAggregate(keys=[source_file" in silver_scan
        and "regexp_replace" not in silver_scan
    )
    published_counts = dict(collect_rows(result_df.select("feed", "published_trips")))
    assert published_counts == dict.fromkeys(FEEDS, 30) | {"mended": 27, "halved": 27}


def test_promotion_syncs_all_tables_and_can_be_rerun(spark, warehouse, planted):
    staging = Warehouse.fresh(spark)
    manifest = expected_files(spark, planted)
    first_delivery = landed_files(spark, planted)
    second_delivery = first_delivery.overwritten(
        read_input(spark, planted, "replacement_files")
    )
    refresh_from_files(warehouse, TRIPS, first_delivery, manifest, Run.start("first"))
    refresh_from_files(staging, TRIPS, second_delivery, manifest, Run.start("second"))

    blocked_feeds = {
        "shrunk": "VOLUME_DROP",
        "spoilt": "HIGH_REJECTION",
        "broken": "INCOMPLETE",
    }
    for run in (Run.start(), Run.start()):
        decisions_df = promote_feeds(staging, warehouse, TRIPS, run).select(
            "feed", "decision"
        )
        assert (
            dict(collect_rows(decisions_df))
            == dict.fromkeys(FEEDS, "PROMOTED") | blocked_feeds
        )
    counts_by_run = dict(
        collect_rows(warehouse.read(BRONZE).groupBy("ingestion_run_id").count())
    )
    assert counts_by_run == {"first": 90, "second": 117}
    assert (warehouse.read(INVENTORY).count(), warehouse.read(PROMOTIONS).count()) == (
        35 + 20,
        14,
    )
    assert reconcile_layers(warehouse, TRIPS).filter("NOT balanced").isEmpty()
    for table, expected_df in gold_results(warehouse.read("silver"), TRIPS).items():
        assert_same_rows(warehouse.read(table), collect_rows(expected_df))
    violations_df = warehouse.read(METRICS).filter("invalid_records > 0")
    assert [row[3:6] for row in collect_rows(violations_df)] == [
        ("vendor_id_null", 3, 207)
    ]
    assert staging.read(BRONZE).filter("source_file LIKE 'spoilt%'").count() == 30


def build_refreshed_warehouse(spark, rows: list, run_id: str) -> Warehouse:
    """Build and refresh a warehouse from trips, logging a successful ingestion per source file."""
    warehouse = Warehouse.fresh(spark)
    attempts = {
        ingestion_attempt(row.source_file, run_id, "2023-07-01")
        for row in rows
        if row.source_file
    }
    warehouse.replace(INVENTORY, make_df(spark, attempts, "ingestion_log"))
    warehouse.replace(
        BRONZE, TRIPS.with_partitions(make_df(spark, rows)), TRIPS.partition_by
    )
    refresh_from_bronze(warehouse, TRIPS, Run.start(run_id))
    return warehouse


def test_promotion_does_not_scan_staged_trips_to_find_partitions(spark):
    production = build_refreshed_warehouse(spark, [trip()], "old")
    staging = build_refreshed_warehouse(spark, [trip()] * 500, "new")
    rows_read = count_rows_read(
        spark, lambda: promote_feeds(staging, production, TRIPS, Run.start())
    )
    # Expect six scans: the audit, the Bronze and Silver copies, the metrics total and two Gold tables.
    assert rows_read // 500 == 6


def test_retried_promotion_handles_emptied_new_and_null_partitions(spark, monkeypatch):
    # Synthetic edge cases: a null pickup time, duplicate trips and a null source file.
    unrelated_rows = [
        trip("2023-01-05", file="vans_2023-01.parquet"),
        trip("2023-03-05", file=None),
    ]
    old_rows = [trip(None), trip("2023-02-05"), trip("2023-03-05", vendor=None), trip()]
    new_rows = [
        trip("2023-01-06"),
        trip("2023-03-06"),
        trip("2023-04-05"),
        trip("2009-01-01"),
    ]
    new_rows += [trip(amount=20.0)] * 10
    production = build_refreshed_warehouse(spark, unrelated_rows + old_rows, "old")
    staging = build_refreshed_warehouse(spark, new_rows, "new")
    january_files = {
        file
        for file in production.read(BRONZE).inputFiles()
        if "pickup_month=1/" in file
    }

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr("tripsieve.plans.exchange.update_gold", raise_connection_error)
        promote_feeds(staging, production, TRIPS, Run.start())
    promote_feeds(staging, production, TRIPS, Run.start())

    rows = unrelated_rows + new_rows
    expected = {
        BRONZE: rows,
        SILVER: filter(is_approved, rows),
        REJECTED: [trip("2009-01-01")],
    }
    for table, trips in expected.items():
        assert_same_rows(
            (row[:9] for row in collect_rows(production.read(table))), trips
        )
    for table, expected_df in gold_results(production.read(SILVER), TRIPS).items():
        assert_same_rows(production.read(table), collect_rows(expected_df))
    assert january_files and january_files < set(production.read(BRONZE).inputFiles())


@pytest.mark.parametrize("bad", [0, 2])
def test_promotion_metrics_count_all_rows_with_auto_broadcast_disabled(spark, bad):
    production = build_refreshed_warehouse(spark, [trip(), trip(vendor=None)], "old")
    staging = build_refreshed_warehouse(
        spark, [trip()] * 20 + [trip(vendor=None)] * bad, "new"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        promote_feeds(staging, production, TRIPS, Run.start())
    assert set(collect_rows(production.read(METRICS).select("total_records"))) == {
        (20 + bad,)
    }


def test_inspect_namespace_reports_failures_row_counts_and_previews(spark, data):
    rows = [
        (*row, file.name)
        for file in plain_landing.loaded(data)
        for row in file.landed.rows
    ]
    approved, rejected = (
        [row for row in rows if is_approved(row) == is_valid]
        for is_valid in (True, False)
    )
    layers = {"bronze": rows, "silver": approved, "rejected": rejected}
    report = collect_rows(refreshes.inspect_namespace(spark, data))

    failed_files = sorted(
        file.name for file in plain_landing.expected(data) if file.status() == "ERROR"
    )
    assert (
        sorted(row[1] for row in report if row[0] == "failure" and row[3])
        == failed_files
    )
    for layer, layer_rows in layers.items():
        assert [row[2] for row in report if row[:2] == ("size", layer)] == [
            len(layer_rows)
        ]
        preview = Counter(
            repr(row[4:]) for row in report if row[:2] == ("preview", layer)
        )
        assert preview <= Counter(map(repr, layer_rows)) and preview.total() == min(
            len(layer_rows), 10
        )


def test_inspect_namespace_is_read_only(spark, warehouse):
    assert inspection.inspect_namespace(spark, warehouse.namespace).tables == []
    assert published_tables(warehouse) == []
    with pytest.raises(AnalysisException):
        inspection.inspect_namespace(spark, "never_published")
