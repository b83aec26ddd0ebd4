"""Tests for optimizations targeting large and skewed data, using small inputs and query plans."""

from __future__ import annotations

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, ingestion_attempt, make_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_final_plan,
    collect_rows,
)
from tripsieve.operators.joins import BROADCAST_LIMIT, fits_broadcast, lookup_join
from tripsieve.operators.ordered import OrderedGroups
from tripsieve.operators.profile import column_profile
from tripsieve.queries import (
    answers,
    corrections,
    files,
    ingestion,
    lineage,
    monitoring,
    profiling,
    quality,
)
from tripsieve.runtime import checkpoint, session_defaults, session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

ORDERED_QUERIES = {
    lineage.checksum_changes: lineage.CHECKSUM_CHANGES_SQL,
    lineage.file_outages: lineage.FILE_OUTAGES_SQL,
    monitoring.amount_distribution_drift: monitoring.AMOUNT_DRIFT_SQL,
}
LOOKUP_QUERIES = {
    files.duplicate_files: files.DUPLICATE_FILES_SQL,
    corrections.merge_republished_files: corrections.LATEST_VERSIONS_SQL,
    corrections.republished_diff: corrections.REPUBLISHED_DIFF_SQL,
    lineage.trace_lineage: lineage.TRACED_TRIPS_SQL,
    profiling.duplicate_trips: profiling.DUPLICATE_TRIPS_SQL,
    profiling.redelivered_trips: profiling.REDELIVERED_TRIPS_SQL,
    profiling.refund_matching: profiling.REFUND_MATCHES_SQL,
}


@pytest.mark.parametrize("hot_key_rows", [0, 25, 60])
@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_splitting_hot_keys_preserves_results(
    spark, odd_data, monkeypatch, query, hot_key_rows
):
    monkeypatch.setattr("tripsieve.operators.ordered.HOT_KEY_ROWS", hot_key_rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_matches_sql(
            query(spark, odd_data), connect_duckdb(odd_data), ORDERED_QUERIES[query]
        )


def test_hot_key_is_split_evenly_when_all_timestamps_are_equal(spark, monkeypatch):
    monkeypatch.setattr("tripsieve.operators.ordered.HOT_KEY_ROWS", 100)
    attempts = [ingestion_attempt("hot", f"run-{i}", "2023-07-01") for i in range(4000)]
    log_df = make_df(
        spark,
        [*attempts, ingestion_attempt("calm", "run-1", "2023-07-01")],
        "ingestion_log",
    )
    order_cols = ["ingestion_timestamp", "ingestion_run_id"]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        groups = OrderedGroups.of(
            log_df, ["file_name"], order_cols, lambda df: df.distinct()
        )
    assert groups.whole.count() == 1
    assert (
        max(size for _, size in collect_rows(groups.blocks.groupBy("_block").count()))
        < 1000
    )


@pytest.mark.parametrize("query", LOOKUP_QUERIES)
def test_lookup_join_without_broadcast_preserves_results(spark, odd_data, query):
    with session_settings(spark, NO_BROADCAST):
        result = query(spark, odd_data)
        assert_matches_sql(result, connect_duckdb(odd_data), LOOKUP_QUERIES[query])
        assert "Broadcast" not in get_final_plan(result)


def test_broadcast_check_uses_byte_size_not_row_count(spark):
    with session_settings(spark, {BROADCAST_LIMIT: "100000"}):
        assert fits_broadcast(spark.range(1000))
        assert not fits_broadcast(spark.range(2).selectExpr("repeat('x', 60000)"))
        assert not fits_broadcast(spark.range(2).selectExpr("sequence(1, 7000)"))
        assert not fits_broadcast(
            spark.range(2).selectExpr("array(struct(repeat('x', 60000)))")
        )


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "rand(1) AS x"
    )
    lookup_df = skewed_df.groupBy("key").count()
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with session_settings(spark, NO_BROADCAST | skew_settings):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left").agg(
            F.sum(F.col("x") * F.col("count"))
        )
        assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [quality.validate_trips, quality.rule_violations, ingestion.conform_text_trips],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, odd_data, query):
    plan = get_final_plan(query(spark, odd_data))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "query",
    [
        quality.rule_metrics,
        quality.dimension_metrics,
        quality.vendor_scorecard,
        answers.monthly_average,
        monitoring.rule_rate_spikes,
        profiling.column_profile,
        profiling.approx_trip_percentiles,
    ],
)
def test_report_scans_once_and_prunes_lineage_columns(spark, odd_data, query):
    plan = get_final_plan(query(spark, odd_data))
    assert plan.count("FileScan parquet") == 1
    assert "source_url" not in plan


@pytest.mark.parametrize(("size", "tasks"), [(300_000, 2), (900_000, 4)])
def test_column_profile_partition_count_scales_with_input_size(spark, size, tasks):
    result = column_profile(spark.range(0, size, 1, 1), ["id"])
    *_, shuffle_and_scan = get_final_plan(result).split("Exchange")
    assert "Aggregate" not in shuffle_and_scan and "Sort" not in shuffle_and_scan
    assert re.search(r"(\d+)\), REPARTITION_BY_NUM", shuffle_and_scan)[1] == str(tasks)
    assert collect_rows(result) == [("id", size, 0, size, 0, None, None, None, None)]


def test_small_chunks_and_shards_preserve_column_profile(spark, odd_data, monkeypatch):
    monkeypatch.setattr("tripsieve.operators.frequencies.ROWS_PER_SHARD", 100)
    monkeypatch.setattr("tripsieve.operators.frequencies.CHUNK_BYTES", 5000)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result = profiling.column_profile(spark, odd_data)
        assert_matches_sql(
            result, connect_duckdb(odd_data), profiling.COLUMN_PROFILE_SQL
        )


def test_equal_values_of_any_type_map_to_same_shard(spark, monkeypatch):
    monkeypatch.setattr("tripsieve.operators.frequencies.ROWS_PER_SHARD", 1)
    df = spark.createDataFrame(
        [
            (0.0, "a", [1]),
            (-0.0, "a", [1]),
            (NAN, "", []),
            (-NAN, None, None),
            (None, "b", [1]),
        ],
        "number double, text string, list array<int>",
    )
    assert_same_rows(
        (row[:5] for row in collect_rows(column_profile(df, df.columns))),
        [("number", 5, 1, 2, 2), ("text", 5, 1, 3, 0), ("list", 5, 1, 2, 0)],
    )


def test_period_extract_prunes_partitions_to_requested_month(spark, odd_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(answers.silver_period_extract(spark, odd_data))
    assert (
        "202305" in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "GreaterThanOrEqual(pickup_ts" in plan


def test_approved_trips_period_filter_is_pushed_down(spark, odd_data):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(answers.monthly_average(spark, odd_data))
    assert "GreaterThanOrEqual(pickup_ts" in plan.partition("PushedFilters")[2]


def test_session_default_stays_set_until_last_context_exits(spark):
    first, second = (
        session_defaults(spark, {"spark.tripsieve.trial": "on"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("spark.tripsieve.trial") == "on"
    assert spark.conf.get("spark.tripsieve.trial", None) is None


def test_checkpoint_prefers_session_config_over_spark_context_directory(
    spark, tmp_path
):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert checkpoint(spark.range(1)).count() == 1
    assert not list(tmp_path.rglob("part-*"))


def test_checkpoint_uses_directory_from_session_config(spark):
    assert collect_rows(checkpoint(spark.range(1))) == [(0,)]
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
