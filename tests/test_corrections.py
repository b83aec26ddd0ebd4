"""Tests that corrections modify only affected data, and are idempotent and restartable."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, make_df, trip
from tests.support import assert_same_rows, collect_rows
from tripsieve import Run
from tripsieve.plans import corrections
from tripsieve.plans.audit import reconcile_layers, union_silver_and_rejected
from tripsieve.plans.dataset import BRONZE, METRICS, REJECTED, SILVER
from tripsieve.plans.refresh import refresh_from_bronze
from tripsieve.plans.silver import publish_silver, silver_rows, split_bronze
from tripsieve.sources.warehouse import Warehouse
from tripsieve.trips import TRIPS

NEWER_RUN = {"run": "run-2", "loaded": "2023-08-01"}
STORED_TRIPS = [
    trip("2023-01-05", file="jan"),
    trip("2023-02-05", file="mar", amount=NAN),
    trip("2023-03-05", file="mar"),
    trip(None, file="mar"),
    trip("2023-05-05", file="may", passengers=None),
]
REPUBLISHED_TRIPS = [
    trip("2023-02-05", file="mar", amount=7.0, **NEWER_RUN),
    trip("2023-04-05", file="new", amount=8.0),
    trip("2023-01-06", file="jan", loaded="2023-06-01"),
]
MERGED_TRIPS = [STORED_TRIPS[0], STORED_TRIPS[4], *REPUBLISHED_TRIPS[:2]]


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.replace(
        BRONZE, TRIPS.with_partitions(make_df(spark, STORED_TRIPS)), TRIPS.partition_by
    )
    return warehouse


def inject_replace_failure(monkeypatch, failing_table: str) -> None:
    original_replace = Warehouse.replace

    def failing_replace(self, table, *args, **kwargs):
        if table == failing_table:
            raise ConnectionError
        original_replace(self, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "replace", failing_replace)


def test_merge_rewrites_only_changed_partitions(spark, loaded):
    def list_january_files():
        return collect_rows(
            loaded.read(BRONZE).filter("pickup_month = 1").select(F.input_file_name())
        )

    files_before = list_january_files()
    affected_partitions = corrections.merge_republished(
        loaded, TRIPS, make_df(spark, REPUBLISHED_TRIPS)
    )
    assert set(affected_partitions) == {(2023, 2), (2023, 3), (2023, 4), (None, None)}
    assert list_january_files() == files_before
    assert_same_rows(loaded.read(BRONZE).drop(*TRIPS.partition_by), MERGED_TRIPS)

    merged_files = set(loaded.read(BRONZE).inputFiles())
    assert (
        corrections.merge_republished(loaded, TRIPS, make_df(spark, REPUBLISHED_TRIPS))
        == []
    )
    assert set(loaded.read(BRONZE).inputFiles()) == merged_files
    assert_same_rows(loaded.read(BRONZE).drop(*TRIPS.partition_by), MERGED_TRIPS)


def test_merge_appends_to_insert_only_partitions_and_applies_changes_on_timestamp_tie(
    spark, loaded
):
    january_files = {
        file for file in loaded.read(BRONZE).inputFiles() if "pickup_month=1/" in file
    }
    tied_rows = [
        trip("2023-05-05", file="may", amount=None),
        trip("2023-01-31", file="may"),
    ]
    corrections.merge_republished(loaded, TRIPS, make_df(spark, tied_rows))
    assert january_files and january_files < set(loaded.read(BRONZE).inputFiles())
    assert_same_rows(
        loaded.read(BRONZE).drop(*TRIPS.partition_by), STORED_TRIPS[:4] + tied_rows
    )


def test_failed_merge_leaves_bronze_unchanged(spark, loaded):
    failing_expr = F.expr("if(total_amount = 8, raise_error('bad page'), total_amount)")
    republished_df = (
        make_df(spark, REPUBLISHED_TRIPS)
        .repartition(2)
        .withColumn("total_amount", failing_expr)
    )
    with pytest.raises(Exception, match="bad page"):
        corrections.merge_republished(loaded, TRIPS, republished_df)
    assert_same_rows(loaded.read(BRONZE).drop(*TRIPS.partition_by), STORED_TRIPS)


@pytest.mark.parametrize("stopped_table", [REJECTED, TRIPS.monthly.table])
def test_interrupted_correction_completes_on_retry(
    spark, loaded, monkeypatch, stopped_table
):
    refresh_from_bronze(loaded, TRIPS, Run.start("first"))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_replace_failure(patch, stopped_table)
        corrections.apply_republished(
            loaded, TRIPS, make_df(spark, REPUBLISHED_TRIPS), Run.start()
        )
    corrections.apply_republished(
        loaded, TRIPS, make_df(spark, REPUBLISHED_TRIPS), Run.start("second")
    )

    assert_same_rows(
        (row[:9] for row in collect_rows(union_silver_and_rejected(loaded))),
        MERGED_TRIPS,
    )
    assert_same_rows(
        union_silver_and_rejected(loaded).select("pickup_month", "quality_run_id"),
        [(1, "first"), (2, "second"), (4, "second"), (5, "first")],
    )
    assert reconcile_layers(loaded, TRIPS).filter("NOT balanced").isEmpty()
    violations_df = loaded.read(METRICS).filter("invalid_records > 0")
    assert [row[3:] for row in collect_rows(violations_df)] == [
        ("passenger_count_null", 1, 4, 0.25)
    ]


def test_backfill_can_empty_target_month_and_preserves_others(spark, loaded):
    publish_silver(loaded, TRIPS, Run.start())
    for _ in range(2):
        corrections.backfill_month(
            loaded, TRIPS, make_df(spark, REPUBLISHED_TRIPS), 2023, 3, Run.start()
        )
        silver_df = loaded.read(SILVER).select("pickup_month", "total_amount")
        assert_same_rows(silver_df, [(1, 10.0), (2, NAN)])


def test_gold_months_are_upserted_and_deleted_without_reading_bronze(
    spark, loaded, monkeypatch
):
    corrections.initialise_monthly_gold(loaded, TRIPS)
    loaded.replace(BRONZE, make_df(spark, []))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_replace_failure(patch, corrections.MONTHLY_PARTS)
        corrections.update_monthly_gold(
            loaded, TRIPS, make_df(spark, REPUBLISHED_TRIPS)
        )
    for _ in range(2):
        corrections.update_monthly_gold(
            loaded, TRIPS, make_df(spark, REPUBLISHED_TRIPS)
        )
        assert_same_rows(
            loaded.read(TRIPS.monthly.table),
            [("2023-01", 1, 10.0), ("2023-02", 1, 7.0), ("2023-04", 1, 8.0)],
        )


def test_fully_rejected_version_supersedes_older_version(spark, loaded):
    corrections.initialise_monthly_gold(loaded, TRIPS)
    rejected_trip = trip("2023-03-05", file="mar", vendor=None, loaded="2023-09-01")
    for batch in ([rejected_trip], REPUBLISHED_TRIPS[:1]):
        corrections.update_monthly_gold(loaded, TRIPS, make_df(spark, batch))
        assert collect_rows(loaded.read(TRIPS.monthly.table)) == [("2023-01", 1, 10.0)]


def test_retried_quarantine_replay_moves_each_row_exactly_once(loaded, monkeypatch):
    first_run, replay_run = Run.start(), Run.start()
    split_bronze(loaded, TRIPS, first_run)
    relaxed_dataset = replace(TRIPS, rules=TRIPS.rules[:3])
    with pytest.raises(ValueError, match="an id of its own"):
        corrections.replay_quarantine(loaded, relaxed_dataset, first_run)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_replace_failure(patch, REJECTED)
        corrections.replay_quarantine(loaded, relaxed_dataset, replay_run)
    for run in (replay_run, Run.start()):
        corrections.replay_quarantine(loaded, relaxed_dataset, run)
        assert_same_rows(
            (row[:9] for row in collect_rows(union_silver_and_rejected(loaded))),
            STORED_TRIPS,
        )
        reasons = collect_rows(loaded.read(REJECTED).select("dq_reject_reason"))
        assert reasons == [("pickup_datetime_null",)]


def test_quarantine_replay_completes_partial_append(spark, warehouse):
    rows = [trip(passengers=None, amount=NAN)] * 3 + [trip()]
    warehouse.replace(BRONZE, make_df(spark, rows))
    split_bronze(warehouse, TRIPS, Run.start())
    relaxed_dataset = replace(TRIPS, rules=())
    replay_run = Run.start()
    partial_df = silver_rows(make_df(spark, rows[:1]), relaxed_dataset, replay_run)
    warehouse.append(SILVER, partial_df, TRIPS.partition_by)

    corrections.replay_quarantine(warehouse, relaxed_dataset, replay_run)
    assert_same_rows((row[:9] for row in collect_rows(warehouse.read(SILVER))), rows)
