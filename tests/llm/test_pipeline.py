"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, kept_its_columns, prose
from tripsieve.runtime import checkpoint
from tripsieve.sources.inputs import read_input

EXTRA = (*CONFLICTING_COLUMNS, "score", "removed_lines", "contaminated")
INPUT_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "n_chars": "int64",
    }
    | dict.fromkeys(EXTRA, "string"),
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_inputs(data_dir, **tables):
    for name, columns in INPUT_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns.items()))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    leaked_text = " ".join(f"q{n}" for n in range(10))
    texts = {
        n: prose(n, 200) if n % 3 else prose(n, 200).replace(" ", "$$ ")
        for n in range(90)
    }
    texts[100] = texts[1][:-1]
    texts[101] = f"{texts[2]}\n{prose(101, 200)}"
    texts[102] = texts[4].replace(" ", "  ")
    texts[103] = f"{prose(103, 200)} {leaked_text}"
    rows = [
        *texts.items(),
        (5, texts[5]),
        (None, prose(104, 200)),
        (-1, None),
        (-2, ""),
    ]
    documents = [
        (
            doc_id,
            text,
            ["a", "b", None][n % 7 % 3],
            len(text or ""),
            *["own"] * len(EXTRA),
        )
        for n, (doc_id, text) in enumerate(rows)
    ]
    labels = [(n, int(n > 0 and n % 3 > 0)) for n in range(-2, 90)]
    data_dir = write_inputs(
        tmp_path, documents=documents, labels=labels, benchmark=[(1, leaked_text)]
    )

    docs_df, removed_ids = read_input(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, checkpoint(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        removed_ids[name] = {row.doc_id for row in input_df.collect()}
        removed_ids[name] -= {row.doc_id for row in docs_df.collect()}
    assert {name: ids - {-1, -2} for name, ids in removed_ids.items()} == {
        "quality": set(range(0, 90, 3)),
        "line_dedup": {100},
        "simhash_dedup": {102},
        "decontamination": {103},
    }
    shortened = docs_df.filter("doc_id = 101").first()
    assert shortened.text == prose(101, 200) and shortened.n_chars == len(
        shortened.text
    )

    mixed = corpus_pipeline.run(spark, data_dir).collect()
    assert all(map(kept_its_columns, mixed)) and {row[:-1] for row in mixed} <= set(
        docs_df.collect()
    )
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["a"] > 2 * source_counts["b"] > 2 * source_counts[None] > 0


def test_cli_prints_row_counts_per_stage(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    data_dir = write_inputs(
        tmp_path, documents=[(1, "a leak"), (2, "b")], benchmark=[(1, "leak")]
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "out")])
    assert "|1|decontamination|2|1|" in capsys.readouterr().out.replace(" ", "")


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(tmp_path)).collect() == []
