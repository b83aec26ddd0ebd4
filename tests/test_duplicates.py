"""Tests that duplicate detection is exact, shuffles unique trips once and pre-aggregates hot keys."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.builders import NAN, make_df, trip
from tests.support import assert_same_rows, collect_rows
from tripsieve.operators.duplicates import find_duplicate_rows
from tripsieve.runtime import session_settings
from tripsieve.trips import TRIP_COLUMNS


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and sum its shuffle row counts, each rounded to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue())
    return round(sum(map(float, counts)))


def make_range_df(spark, num_rows: int, value_expr: str):
    return spark.range(0, num_rows, 1, 4).selectExpr(
        f"{value_expr} AS value", "string(id % 3) AS file"
    )


def test_unique_values_are_shuffled_once(spark):
    result_df = find_duplicate_rows(
        make_range_df(spark, 10_000, "id % 9998"), ["value"], "file"
    )
    assert 10_000 <= count_shuffled_rows(result_df) < 11_000
    assert_same_rows(result_df, [(0, 2, 2, "0"), (1, 2, 2, "0")])


def test_hot_keys_are_aggregated_before_shuffle(spark):
    skewed_df = make_range_df(spark, 50_000, "if(id < 1000, id % 999, -1)")
    result_df = find_duplicate_rows(skewed_df, ["value"], "file")
    assert 1000 <= count_shuffled_rows(result_df) < 1500
    assert_same_rows(result_df, [(-1, 49_000, 3, "0"), (0, 2, 1, "0")])


@pytest.mark.parametrize(("singles", "partitions"), [(0, 1), (0, 8), (30, 8), (500, 1)])
def test_finds_null_nan_and_signed_zero_duplicates_regardless_of_unique_row_count(
    spark, singles, partitions
):
    # Synthetic edge cases: null keys and source files, and zeros and NaNs of either sign.
    rows = [
        *[trip(None, vendor=None, file=file) for file in (None, "b", "b", "a")],
        *[trip(passengers=None, file=None)] * 2,
        *[trip(amount=amount, file="") for amount in (-0.0, 0.0)],
        trip(amount=NAN, file="a"),
        trip(amount=-NAN, file="Z"),
        trip(amount=None),
        *[trip(vendor=vendor_id) for vendor_id in range(singles)],
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        actual = collect_rows(
            find_duplicate_rows(make_df(spark, rows), TRIP_COLUMNS, "source_file")
        )
    expected = [
        (*trip(None, vendor=None)[:5], 4, 2, "a"),
        (*trip(passengers=None)[:5], 2, 0, None),
        (*trip(amount=0.0)[:5], 2, 1, ""),
        (*trip(amount=NAN)[:5], 2, 2, "Z"),
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_empty_input_has_no_duplicates(spark):
    assert find_duplicate_rows(
        make_df(spark, []), TRIP_COLUMNS, "source_file"
    ).isEmpty()
