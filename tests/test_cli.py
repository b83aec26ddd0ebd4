"""Tests for the CLI, covering individual stages and end-to-end runs."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    NAN,
    make_arrow_table,
    make_source_table,
    to_parquet_bytes,
    trip,
)
from tests.support import collect_rows
from tripsieve.cli import main
from tripsieve.commands import (
    EXIT_HELD_BACK,
    EXIT_INCOMPLETE,
    EXIT_NEW_ALERTS,
    EXIT_UNBALANCED,
    EXIT_UNMET,
)
from tripsieve.plans.audit import published_tables
from tripsieve.sources.warehouse import Warehouse

PERIOD_ARGS = [
    "--start",
    "2024-11-01",
    "--end",
    "2025-01-01",
    "--hourly-month",
    "2024-12",
]


@pytest.fixture
def landing(tmp_path):
    for month in ("2024-11", "2024-12"):
        rows = [
            trip(f"{month}-03 17:00", passengers=2.0),
            trip(f"{month}-04", amount=NAN),
        ]
        table = make_source_table(rows).rename_columns({"vendor_id": "MeterID"})
        (tmp_path / f"cabs_{month}.parquet").write_bytes(to_parquet_bytes(table))
    feed = "cabs=https://files.example/"
    return ["--landing", str(tmp_path), "--feed", feed, "--column", "vendor_id=MeterID"]


def test_refresh_publishes_seven_tables_and_prints_results(
    spark, warehouse, landing, capsys
):
    args = [
        "refresh",
        "--namespace",
        warehouse.namespace,
        *landing,
        *PERIOD_ARGS,
        "--finite",
    ]
    assert main(args, spark) == 0
    assert len(published_tables(warehouse)) == 7
    assert collect_rows(warehouse.read("gold_hourly_passengers")) == [(17, 1, 2.0)]
    assert "2024-12" in capsys.readouterr().out


def test_stages_run_individually(spark, warehouse, landing):
    common_args = ["--namespace", warehouse.namespace, *PERIOD_ARGS]
    for command in (
        ["show"],
        ["ingest", *landing],
        ["silver", "--history"],
        ["gold"],
        ["resume"],
    ):
        assert main([*command, *common_args], spark) == 0
    assert warehouse.read("silver").count() == 4
    assert warehouse.read("gold_monthly_amount").count() == 2


def test_silver_reads_bronze_from_another_namespace(spark, warehouse, landing):
    assert (
        main(
            ["ingest", "--namespace", warehouse.namespace, *landing, *PERIOD_ARGS],
            spark,
        )
        == 0
    )
    target = Warehouse.fresh(spark)
    bronze_args = ["--bronze", warehouse.qualified("bronze")]
    assert (
        main(
            ["silver", "--namespace", target.namespace, *bronze_args, *PERIOD_ARGS],
            spark,
        )
        == 0
    )
    assert target.read("silver").count() == 4


def test_layer_reconciliation_after_corrections(spark, warehouse, landing, tmp_path):
    def run(*command):
        return main([*command, "--namespace", warehouse.namespace, *PERIOD_ARGS], spark)

    assert run("refresh", *landing, "--finite") == run("replay") == run("check") == 0
    assert warehouse.read("rejected").isEmpty()

    correction = trip(
        "2024-12-09", amount=7.0, file="cabs_2024-12.parquet", loaded="2100-01-01"
    )
    pq.write_table(make_arrow_table([correction]), tmp_path / "newer")
    republished_args = ["--republished", str(tmp_path / "newer")]
    assert run("backfill", "--month", "2024-12", *republished_args) == 0
    assert run("check") == EXIT_UNBALANCED
    assert run("republish", *republished_args) == run("check") == 0
    assert ("2024-12", 1, 7.0) in collect_rows(warehouse.read("gold_monthly_amount"))


def test_stored_rules_route_rows_and_serve_as_expectations(
    spark, warehouse, landing, tmp_path, capsys
):
    rules = [
        (1, "bronze", "no_number", None, "isnan(total_amount)", True),
        (2, "silver", "still_no_number", None, "isnan(total_amount)", True),
    ]
    pq.write_table(make_arrow_table(rules, "quality_rules"), tmp_path / "rules")
    common_args = ["--namespace", warehouse.namespace, *PERIOD_ARGS]
    main(["ingest", *landing, *common_args], spark)
    common_args += ["--rule-table", str(tmp_path / "rules")]
    assert main(["silver", *common_args], spark) == 0
    assert main(["expect", *common_args], spark) == EXIT_UNMET
    (failure_line,) = capsys.readouterr().out.splitlines()
    assert "rule_name=no_number outcome=FAILED invalid_records=2" in failure_line


def test_alert_fails_only_the_run_that_raises_it(spark, warehouse, landing, capsys):
    common_args = ["--namespace", warehouse.namespace, *PERIOD_ARGS]
    main(["ingest", *landing, *common_args], spark)
    assert (
        main(["alerts", "--run-id", "monday", *common_args], spark) == EXIT_NEW_ALERTS
    )
    assert "subject=2024-11-05" in capsys.readouterr().out
    assert main(["alerts", *common_args], spark) == 0
    alerts_df = warehouse.read("alerts").select("kind", "raised_by")
    assert collect_rows(alerts_df) == [("volume_drop", "monday")] * 2


def test_stream_ingests_new_files_incrementally(spark, warehouse, landing, tmp_path):
    late_feed = "late + 100% cabs"
    args = ["stream", "--namespace", warehouse.namespace, *landing, *PERIOD_ARGS]
    args += ["--feed", f"{late_feed}=https://files.example/", "--finite"]
    assert main(args, spark) == 0
    december_bytes = (tmp_path / "cabs_2024-12.parquet").read_bytes()
    (tmp_path / f"{late_feed}_2024-12.parquet").write_bytes(december_bytes)
    assert main(args, spark) == 0
    assert collect_rows(warehouse.read("gold_hourly_passengers")) == [(17, 2, 2.0)]
    assert main(["check", "--namespace", warehouse.namespace, *PERIOD_ARGS], spark) == 0


def test_incomplete_feed_sets_exit_code(spark, warehouse, odd_data, capsys):
    args = ["refresh", "--namespace", warehouse.namespace, "--require-all"]
    args += ["--landing-table", f"{odd_data}/landed_files.parquet"]
    args += ["--feed-table", f"{odd_data}/landing_feeds.parquet"]
    assert main(args, spark) == EXIT_INCOMPLETE
    assert published_tables(warehouse) == ["file_inventory"]
    assert "01|02|03|04|05" in capsys.readouterr().out


def test_show_prints_failed_files_and_sample_rows_per_layer(
    spark, warehouse, landing, capsys
):
    common_args = ["--namespace", warehouse.namespace, *PERIOD_ARGS]
    missing_feed_args = [f"--feed=absent{i}=https://files.example/" for i in range(101)]
    assert (
        main(["refresh", *landing, *missing_feed_args, "--finite", *common_args], spark)
        == EXIT_INCOMPLETE
    )
    assert "these are 100 of 101 findings" in capsys.readouterr().out
    assert main(["show", *common_args], spark) == 0
    output = capsys.readouterr().out
    assert re.search(
        r"absent0_2024-11\.parquet.*ERROR.*ABSENT: the file has not landed", output
    )
    for layer, count in {"bronze": 4, "silver": 2, "rejected": 2}.items():
        assert f"some rows of {layer} ({count} rows)" in output
    assert "total_amount_not_finite| REJECTED" in output


def test_promotes_staged_data_and_records_lineage(
    spark, warehouse, landing, tmp_path, capsys
):
    def run(*command, namespace=warehouse.namespace):
        capsys.readouterr()
        return (
            main([*command, "--namespace", namespace, *PERIOD_ARGS], spark),
            capsys.readouterr().out,
        )

    staging = Warehouse.fresh(spark).namespace
    run("refresh", *landing)
    smaller_table = make_source_table([trip("2024-12-09")]).rename_columns(
        {"vendor_id": "MeterID"}
    )
    content = to_parquet_bytes(smaller_table)
    (tmp_path / "cabs_2024-12.parquet").write_bytes(content)
    run("refresh", *landing, namespace=staging)

    exit_code, output = run("promote", "--staging", staging, "--least-volume", "0.9")
    assert exit_code == EXIT_HELD_BACK and "decision=VOLUME_DROP" in output
    assert run("promote", "--staging", staging) == (0, "")
    for report_type in ("months", "rows", "loads", "changes"):
        assert hashlib.sha256(content).hexdigest() in run("lineage", report_type)[1]


def test_queries_are_listed_and_run_by_name(spark, odd_data, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "status_counts: Give the headline figures" in capsys.readouterr().out
    assert (
        main(
            ["query", "status_counts", odd_data, "--output", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
