"""Tests for schema contracts, type casts and configuration objects."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from tests.builders import INF, at
from tests.support import collect_rows
from tripsieve import Contract, Field, Period
from tripsieve.functions.casts import parse_text
from tripsieve.operators.conform import conform_schema, project_contract, union_batches
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.manifest import source_manifest

VALID_INPUTS = {
    "bigint": {" +007 ": 7, "-3": -3, "9223372036854775807": 2**63 - 1},
    "double": {".5": 0.5, "5.": 5.0, "902e-2": 9.02, "1e999": INF, "-1E999": -INF},
    "timestamp_ntz": {
        "2023-03-12 02:30:00": at("2023-03-12 02:30"),
        " 2024-02-29T23:59:59.5 ": at("2024-02-29 23:59:59.5"),
    },
}
INVALID_INPUTS = {
    "bigint": ["1.0", "1e3", "9223372036854775808", "４２", "7\n", "\t7", ""],
    "double": ["NaN", "Infinity", "1d", "0x1p3", "1,5", "$4", ".", "1" * 50_000 + "x"],
    "timestamp_ntz": [
        "2023-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2023-01-01 10:00:00+01",
        "2023",
    ],
}


@pytest.mark.parametrize("target", VALID_INPUTS)
def test_parse_text_accepts_only_strict_formats(spark, target):
    expected = VALID_INPUTS[target] | dict.fromkeys(INVALID_INPUTS[target])
    text_df = create_typed_df(spark, zip(expected), "text string")
    assert (
        dict(collect_rows(text_df.select("text", parse_text("text", target))))
        == expected
    )


@pytest.mark.parametrize(
    ("stored", "target", "wanted"),
    [
        ("1.9D", "bigint", 1),
        ("double('nan')", "bigint", None),
        ("1e30D", "bigint", None),
        ("12.34BD", "double", 12.34),
        ("array(1)", "double", None),
        ("17", "timestamp_ntz", None),
        ("DATE '2023-03-12'", "timestamp_ntz", at("2023-03-12")),
        ("TIMESTAMP '2023-03-12 02:30:00Z'", "timestamp_ntz", at("2023-03-12 02:30")),
        ("17", "string", "17"),
    ],
)
def test_typed_values_are_cast_or_become_null(spark, stored, target, wanted):
    conformed_df = conform_schema(
        spark.sql(f"SELECT {stored} AS v"), Contract((Field("v", target),))
    )
    assert conformed_df.dtypes == [("v", target)]
    assert collect_rows(conformed_df) == [(wanted,)]


def test_source_columns_are_resolved_case_insensitively(spark):
    contract = Contract((Field("vendor", "bigint"), Field("fare", "double")))
    raw_df = spark.sql(
        "SELECT '2.5' AS FARE, 'x' AS note, 'f' AS file, 7 AS `Meter.Id`"
    )
    conformed_df = conform_schema(
        raw_df, contract.sourced_from({"vendor": "meter.id"}), keep=["file"]
    )
    assert conformed_df.first().asDict() == {"vendor": 7, "fare": 2.5, "file": "f"}
    with pytest.raises(ValueError, match="no column vendor"):
        conform_schema(raw_df, contract)
    with pytest.raises(ValueError, match="not in the contract: tip"):
        contract.sourced_from({"tip": "gratuity"})


def test_strict_contract_rejects_invalid_text_but_allows_blanks(spark):
    strict_contract = replace(Contract((Field("v", "bigint"),)), strict=True)
    assert collect_rows(
        conform_schema(spark.sql("SELECT ' ' AS v"), strict_contract)
    ) == [(None,)]
    with pytest.raises(Exception, match="v: not a bigint: n/a"):
        conform_schema(spark.sql("SELECT 'n/a' AS v"), strict_contract).collect()


def test_not_null_constraints_are_enforced(spark):
    schema = "id bigint NOT NULL, note string"
    null_note_df = spark.sql("SELECT NULL AS note, 1 AS id")
    assert collect_rows(project_contract(null_note_df, schema)) == [(1, None)]
    with pytest.raises(Exception, match="id must not be null"):
        project_contract(spark.sql("SELECT 'a' AS note, NULL AS id"), schema).collect()
    with pytest.raises(ValueError, match="id must not be null"):
        create_typed_df(spark, [(None, "a")], schema)


def test_union_batches_matches_columns_by_name_and_keeps_duplicates(spark):
    batches = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 2 AS b, 1 AS a")]
    assert collect_rows(union_batches(batches)) == [(1, 2), (1, 2)]


def test_source_manifest_lists_months_across_year_boundary(spark):
    feeds_df = create_typed_df(
        spark, [("100%s", "https://files.example/")], "feed string, base_url string"
    )
    assert collect_rows(
        source_manifest(feeds_df, Period.of("2022-12-15", "2023-02-01"))
    ) == [
        (
            "100%s",
            12,
            "100%s_2022-12.parquet",
            "https://files.example/100%s_2022-12.parquet",
        ),
        (
            "100%s",
            1,
            "100%s_2023-01.parquet",
            "https://files.example/100%s_2023-01.parquet",
        ),
    ]
    assert source_manifest(feeds_df, Period.of("2023-01-05", "2023-01-05")).isEmpty()


def test_periods_are_half_open_and_timezone_naive():
    assert Period.month(2023, 12) == Period.of("2023-12-01", "2024-01-01")
    assert Period.of("2023-01-31", "2023-02-01 00:00:00.000001").months() == [
        (2023, 1),
        (2023, 2),
    ]
    with pytest.raises(ValueError, match="before its start"):
        Period.of("2023-02-01", "2023-01-01")
    with pytest.raises(ValueError, match="no time zone"):
        Period(datetime.now(UTC), datetime.now(UTC))
