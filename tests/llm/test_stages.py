"""Tests for resuming a pipeline run after a stage fails."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tests.llm.support import corpus, kept_its_columns
from tripsieve.llm.stages import read_ledger, run_stages


def test_rerun_skips_completed_stages(spark, tmp_path):
    input_dir, other_input_dir, output_dir = (
        str(tmp_path / name) for name in ("data", "other", "out")
    )
    corpus(spark, [(n, "text") for n in range(12)]).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    corpus(spark, []).write.parquet(f"{other_input_dir}/documents.parquet")
    started_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    even = make_filter_stage("even", "doc_id % 2 = 0")
    small = make_filter_stage("small", "doc_id < 5")
    with pytest.raises(PySparkException):
        run_stages(
            spark,
            [even, make_filter_stage("small", "assert_true(doc_id < 5) IS NULL")],
            input_dir,
            output_dir,
        )
    for _ in range(2):
        rows = run_stages(spark, [even, small], input_dir, output_dir).collect()
        assert sorted(row.doc_id for row in rows) == [0, 2, 4] and all(
            map(kept_its_columns, rows)
        )
    assert started_stages == ["even", "small", "small"]
    stage_counts = [row[:4] for row in read_ledger(spark, output_dir).collect()]
    assert stage_counts == [(1, "even", 12, 6), (2, "small", 6, 3)]
    assert run_stages(spark, [even, small], other_input_dir, output_dir).collect() == []
