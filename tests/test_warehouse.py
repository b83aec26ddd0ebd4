"""Test the table state visible to readers after successful, failed and interrupted writes."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, collect_rows
from tripsieve import Run
from tripsieve.plans.audit import published_tables, find_unreferenced_files
from tripsieve.sources.inputs import create_typed_df
from tripsieve.sources.warehouse import Warehouse


@pytest.fixture
def rows(spark):
    return lambda *values: create_typed_df(spark, values, "value bigint, part string")


@pytest.fixture
def failing(spark):
    return spark.range(0, 100, 1, 2).selectExpr(
        "if(id = 99, raise_error('disk on fire'), id) AS value", "'a' AS part"
    )


def partitions(warehouse: Warehouse) -> list[str]:
    partitions_df = warehouse.spark.sql(f"SHOW PARTITIONS {warehouse.qualified('t')}")
    return sorted(name for (name,) in partitions_df.collect())


def test_reopening_preserves_existing_namespace(spark, warehouse, rows, tmp_path):
    warehouse.replace("t", rows((1, "a")))
    reopened = Warehouse.open(spark, warehouse.namespace, str(tmp_path))
    assert reopened == warehouse
    assert collect_rows(spark.sql(f"SELECT * FROM {reopened.qualified('t')}")) == [
        (1, "a")
    ]


def test_only_published_tables_are_listed(spark, warehouse, rows):
    rows().createOrReplaceTempView("a_temporary_view")
    warehouse.replace("t", rows())
    warehouse.replace("t", rows())
    assert published_tables(warehouse) == ["t"]
    assert [
        table.name
        for table in spark.catalog.listTables(warehouse.namespace)
        if table.database
    ] == ["t"]


def test_replace_drops_stale_partitions_and_keeps_old_files_readable(warehouse, rows):
    warehouse.replace("t", rows((1, "a"), (2, None)), ["part"])
    old_files = warehouse.read("t").inputFiles()
    warehouse.replace("t", rows((3, "b")), ["part"], rebalance=True)
    assert collect_rows(warehouse.read("t")) == [(3, "b")]
    assert partitions(warehouse) == ["part=b"]
    assert_same_rows(warehouse.spark.read.parquet(*old_files), [(1,), (2,)])


def test_failed_write_preserves_previous_version_and_run_metadata(
    warehouse, rows, failing
):
    successful_run = Run.start("it's good")
    warehouse.replace("t", rows((1, "a")), ["part"], run=successful_run)
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace("t", failing, ["part"], run=Run.start("bad"))
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.replace_partitions("t", failing, ["part"], [("a",)])
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.append("t", failing, ["part"])
    assert collect_rows(warehouse.read("t")) == [(1, "a")]
    assert warehouse.published_by("t") == successful_run


def test_interrupt_between_renames_does_not_lose_data(warehouse, rows, monkeypatch):
    warehouse.replace("t", rows((1, "a")))
    original_rename = Warehouse._rename

    def interrupt_final_rename(self, table, to):
        if to == "t":
            raise KeyboardInterrupt
        original_rename(self, table, to)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_rename", interrupt_final_rename)
        warehouse.replace("t", rows((2, "b")))
    assert collect_rows(warehouse.read("t")) == [(1, "a")]
    warehouse.append("t", rows((3, "c")))
    assert_same_rows(
        warehouse.spark.table(warehouse.qualified("t")), [(1, "a"), (3, "c")]
    )


def test_table_can_be_replaced_from_itself_with_new_schema(warehouse, rows):
    warehouse.replace("t", rows((1, "a")), ["part"])
    warehouse.replace(
        "t", warehouse.read("t").selectExpr("string(value) AS value", "0.5D AS more")
    )
    assert warehouse.read("t").dtypes == [("value", "string"), ("more", "double")]
    assert collect_rows(warehouse.read("t")) == [("1", 0.5)]


def test_empty_partitioned_table_preserves_schema_and_run_metadata(warehouse, rows):
    run = Run.start()
    warehouse.replace("t", rows(), ["part"], run=run)
    assert warehouse.read("t").dtypes == rows().dtypes
    assert warehouse.read("t").isEmpty()
    assert (warehouse.published_by("t"), warehouse.published_by("other")) == (run, None)


def test_replace_partitions_overwrites_adds_and_empties_only_affected_partitions(
    warehouse, rows
):
    special_chars = "it's 50% a/b=c"
    warehouse.replace(
        "t", rows((1, "a"), (2, "b"), (3, "c"), (4, None), (5, special_chars)), ["part"]
    )
    changes_df = rows((6, "a"), (7, "d"), (8, None), (9, special_chars))
    for _ in range(2):
        warehouse.replace_partitions("t", changes_df, ["part"], [("a",), ("b",)])
        assert_same_rows(warehouse.read("t"), [(3, "c"), *collect_rows(changes_df)])
    warehouse.replace_partitions("t", rows(), ["part"], [(None,), (special_chars,)])
    warehouse.append("t", rows((10, "a"), (11, "b")), ["part"])
    assert_same_rows(
        warehouse.read("t"), [(3, "c"), (6, "a"), (7, "d"), (10, "a"), (11, "b")]
    )
    empty_partitions = [
        "part=__HIVE_DEFAULT_PARTITION__",
        "part=it%27s 50%25 a%2Fb%3Dc",
    ]
    assert partitions(warehouse) == sorted(
        ["part=a", "part=b", "part=c", "part=d", *empty_partitions]
    )


def test_replace_partitions_rejects_schema_mismatch(warehouse, rows):
    warehouse.replace("t", rows((1, "a")), ["part"])
    with pytest.raises(ValueError, match="has the columns"):
        warehouse.replace_partitions(
            "t", rows().selectExpr("'1' AS value", "part"), ["part"], []
        )


def test_append_creates_table_and_matches_columns_by_name(warehouse, rows):
    warehouse.append("t", rows((1, "a")))
    warehouse.append("t", rows((1, "a")).select("part", "value"))
    assert collect_rows(warehouse.read("t")) == [(1, "a"), (1, "a")]


def test_upsert_inserts_updates_and_deletes_idempotently(warehouse, rows):
    warehouse.upsert("t", rows((1, "a"), (2, "b"), (3, "c"), (4, None)), ["part"])
    changes_df = rows((None, "a"), (0, "b"), (5, "d"), (6, None))
    for _ in range(2):
        warehouse.upsert("t", changes_df, ["part"], keep="NOT value <=> 0")
        assert_same_rows(
            warehouse.read("t"), [(None, "a"), (3, "c"), (5, "d"), (6, None)]
        )


def test_single_key_upsert_rewrites_one_bucket(spark, warehouse, rows):
    def get_data_files():
        return set(spark.table(warehouse.qualified("t")).inputFiles())

    initial_rows = [(i, str(i)) for i in range(40)]
    warehouse.upsert("t", rows(*initial_rows), ["part"], buckets=4)
    old_files = get_data_files()
    warehouse.upsert("t", rows((-1, "0")), ["part"], buckets=4)
    assert (len(old_files), len(old_files - get_data_files())) == (4, 1)
    assert_same_rows(warehouse.read("t"), [(-1, "0"), *initial_rows[1:]])


def test_managed_table_is_never_dropped(warehouse, rows):
    rows((1, "a")).write.saveAsTable(warehouse.qualified("t"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace("t", rows())
    assert collect_rows(warehouse.read("t")) == [(1, "a")]


def test_supports_orc_and_special_characters_in_path(spark, rows, tmp_path):
    folder = tmp_path / "my 100% lake"
    warehouse = Warehouse.open(spark, "orc_tables", str(folder), file_format="orc")
    warehouse.replace("t", rows((1, "a")), ["part"])
    warehouse.replace_partitions("t", rows((2, "b")), ["part"], [])
    assert_same_rows(warehouse.read("t"), [(1, "a"), (2, "b")])
    assert len(list(folder.rglob("*.orc"))) == 2


def test_find_unreferenced_files_excludes_active_files(spark, rows, tmp_path):
    warehouse = Warehouse.open(
        spark, "versioned_tables", str(tmp_path / "my 100% lake")
    )
    assert find_unreferenced_files(warehouse).isEmpty()
    warehouse.replace("t", rows((1, "a")), ["part"])
    warehouse.replace("t", rows((2, "a"), (3, "it's 50% a/b"), (4, None)), ["part"])
    warehouse.replace_partitions("t", rows((5, "a")), ["part"], [])
    warehouse.append("other", rows((6, "a")))

    paths = [path for path, _ in collect_rows(find_unreferenced_files(warehouse))]
    assert_same_rows(spark.read.parquet(*paths), [(1,), (2,)])
