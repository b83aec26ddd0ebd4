"""Test table-driven quality rules against DuckDB's evaluation of the same conditions."""

from __future__ import annotations

import duckdb
import pytest

from tests.builders import (
    NAN,
    make_arrow_table,
    make_df,
    to_parquet_bytes,
    trip,
    corrupt_data_pages,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_rows,
    collect_rows,
)
from tripsieve import Run
from tripsieve.operators.stored_rules import run_expectations, usable_rules
from tripsieve.plans import expectations
from tripsieve.plans.dataset import METRICS, REJECTED
from tripsieve.queries import rulebook
from tripsieve.queries.common import APPROVED_SQL, TRIP_SQL, warehouse_over_trips
from tripsieve.sources.inputs import read_input
from tripsieve.trips import TRIPS


def read_enabled_rules(data_dir: str) -> list[tuple[int, str, str, str | None]]:
    """Return each enabled rule's ID, target, name and condition (None if the rule is invalid)."""
    conn, rules = connect_duckdb(data_dir), []
    for rule_id, target, name, _, sql, enabled in sorted(
        read_rows(data_dir, "quality_rules")
    ):
        condition = f"({sql}\n)"
        try:
            relation = conn.sql(f"SELECT {condition} FROM {target} WHERE {condition}")
            is_valid = relation.types == ["BOOLEAN"]
        except duckdb.Error:
            is_valid = False
        if enabled:
            is_valid = is_valid and target in rulebook.SUITE_TARGETS
            rules.append((rule_id, target, name, condition if is_valid else None))
    return rules


def stored_reason_sql(data_dir: str) -> str:
    reason_exprs = [
        f"CASE WHEN {condition} THEN $${name}$$ END"
        for _, target, name, condition in read_enabled_rules(data_dir)
        if condition and target == "trip_records"
    ]
    return f"concat_ws('|', {', '.join(['NULL', *reason_exprs])})"


def rule_table(spark, *conditions: str):
    rows = [
        (n, "trips", f"rule_{n}", None, sql, True) for n, sql in enumerate(conditions)
    ]
    return make_df(spark, rows, "quality_rules")


def test_rules_from_table(spark, any_data):
    sql = f"""SELECT {TRIP_SQL}, source_file, {stored_reason_sql(any_data)} AS dq_reject_reason
              FROM trip_records WHERE dq_reject_reason <> ''"""
    assert_matches_sql(
        rulebook.rules_from_table(spark, any_data), connect_duckdb(any_data), sql
    )


def test_rule_change_impact(spark, any_data):
    conn = connect_duckdb(any_data)
    new_approved_sql = f"({stored_reason_sql(any_data)} = '')"
    statuses = {"APPROVED": True, "REJECTED": False}
    count_sql = "SELECT count(*), count(DISTINCT source_file) FROM trip_records WHERE {} = {} AND {} = {}"
    expected = [
        (
            old,
            new,
            *conn.sql(
                count_sql.format(
                    APPROVED_SQL, old_approved, new_approved_sql, new_approved
                )
            ).fetchall()[0],
        )
        for old, old_approved in statuses.items()
        for new, new_approved in statuses.items()
    ]
    assert_same_rows(rulebook.rule_change_impact(spark, any_data), expected)


def test_expectation_suite(spark, any_data):
    conn, expected = connect_duckdb(any_data), []
    for rule_id, target, name, condition in read_enabled_rules(any_data):
        metrics = ("ERROR", None, None, None)
        if condition:
            counts = conn.sql(
                f"SELECT count(*) FILTER {condition}, count(*) FROM {target}"
            )
            invalid, total = counts.fetchall()[0]
            metrics = (
                "FAILED" if invalid else "PASSED",
                invalid,
                total,
                invalid / max(total, 1),
            )
        expected.append((rule_id, target, name, *metrics))
    assert_same_rows(rulebook.expectation_suite(spark, any_data), expected)


@pytest.mark.parametrize(
    "condition",
    [
        "",
        "NULL",
        "*",
        "source_file",
        "true) OR (false",
        "total_amount > 0 oops",
        "true; SELECT 1",
        "rand() < 0.5",
        "max(total_amount) > 0",
        "row_number() OVER (ORDER BY pickup_ts) > 1",
        "explode(array(true))",
        "no_such_function(total_amount)",
    ],
)
def test_invalid_row_predicate_is_skipped_and_logged(spark, caplog, condition):
    rules = usable_rules(
        rule_table(spark, condition, "true"), "trips", make_df(spark, [])
    )
    assert [rule.name for rule in rules] == ["rule_1"]
    assert "rule 0 (rule_0) is skipped" in caplog.text


def test_runtime_error_in_one_rule_does_not_affect_others(spark):
    trips_df = make_df(spark, [trip(passengers=0.0), trip()]).repartition(2)
    rules_df = rule_table(
        spark, "passenger_count = 0", "total_amount / passenger_count > 9", "false"
    )
    outcomes = sorted(collect_rows(run_expectations(rules_df, {"trips": trips_df})))
    assert [row[3:5] for row in outcomes] == [
        ("FAILED", 1),
        ("ERROR", None),
        ("PASSED", 0),
    ]
    assert "DIVIDE_BY_ZERO" in outcomes[1][-1]


def test_rules_with_runtime_errors_are_skipped_and_reported(spark, tmp_path, caplog):
    conditions = [
        "date_format(pickup_ts, 'YYYY-ww') = '2023-01'",
        "passenger_count = 0",
        "assert_true(total_amount > 50) IS NOT NULL",
        "total_amount / passenger_count > 100",
    ]
    rules = [
        (n, "trip_records", f"rule_{n}", None, sql, True)
        for n, sql in enumerate(conditions)
    ]
    tables = {"trip_records": [trip(passengers=0.0), trip()], "quality_rules": rules}
    data_dir = write_tables(tmp_path, tables)

    outcomes = sorted(collect_rows(rulebook.expectation_suite(spark, data_dir)))
    error = "ERROR", None
    assert [row[3:5] for row in outcomes] == [error, ("FAILED", 1), error, error]
    warehouse = warehouse_over_trips(spark, data_dir)
    rules_df = make_df(spark, rules, "quality_rules")
    expectations.build_silver_from_rule_table(
        warehouse, TRIPS, rules_df, "trip_records", Run.start()
    )
    assert collect_rows(warehouse.read(REJECTED).select("dq_reject_reason")) == [
        ("rule_1",)
    ]
    assert_same_rows(
        warehouse.read(expectations.SKIPPED_RULES).select("rule_id"), zip([0, 2, 3])
    )
    caplog.clear()
    assert ("APPROVED", "REJECTED", 1, 1) in collect_rows(
        rulebook.rule_change_impact(spark, data_dir)
    )
    assert caplog.text.count("is skipped") == 3


def test_table_read_error_is_raised_instead_of_reported_as_rule_error(spark, tmp_path):
    (tmp_path / "trip_records.parquet").write_bytes(
        corrupt_data_pages(to_parquet_bytes(make_arrow_table([trip()])))
    )
    corrupt_df = read_input(spark, str(tmp_path), "trip_records")
    failing_df = spark.range(2).selectExpr(
        "double(raise_error('bad page')) AS total_amount"
    )
    for trips_df in (corrupt_df, failing_df):
        with pytest.raises(Exception, match="FAILED_READ_FILE|bad page"):
            run_expectations(rule_table(spark, "total_amount > 0"), {"trips": trips_df})


def test_nan_exceeds_threshold_regardless_of_parquet_statistics(spark, tmp_path):
    rules = [(1, "trip_records", "too_dear", None, "total_amount > 900", True)]
    tables = {"trip_records": [trip(amount=NAN), trip()], "quality_rules": rules}
    assert rulebook.rules_from_table(spark, write_tables(tmp_path, tables)).count() == 1


def test_routing_stores_skipped_rules_and_metrics_for_applied_rules(spark, odd_data):
    warehouse = warehouse_over_trips(spark, odd_data)
    run = Run.start()
    rules_df = read_input(spark, odd_data, "quality_rules")
    report = expectations.build_silver_from_rule_table(
        warehouse, TRIPS, rules_df, "trip_records", run
    )
    skipped_df = warehouse.read(expectations.SKIPPED_RULES).filter("problem != ''")
    assert sorted(row.rule_id for row in skipped_df.collect()) == [60, 70, 80, 90]
    applied_rules = sorted(
        row.quality_rule for row in warehouse.read(METRICS).collect()
    )
    assert applied_rules == ["it's short", "no_vendor", "too_dear", "too_dear"]
    assert report.rejected == warehouse.read(REJECTED).count()
    assert report.approved + report.rejected == len(read_rows(odd_data, "trip_records"))


def test_outcomes_are_stored_once_per_run(spark, warehouse):
    first_run = Run.start("first")
    second_run = Run.start("second")
    for run in (first_run, second_run, second_run):
        targets = {"trips": make_df(spark, [])}
        expectations.check_expectations(
            warehouse, rule_table(spark, "true"), targets, run
        )
    outcomes_df = warehouse.read(expectations.EXPECTATION_OUTCOMES)
    assert_same_rows(
        outcomes_df.select(
            "quality_run_id", "quality_timestamp", "outcome", "invalid_percentage"
        ),
        [(run.id, run.started_at, "PASSED", 0.0) for run in (first_run, second_run)],
    )
