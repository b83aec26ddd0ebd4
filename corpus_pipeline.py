"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All stages accept empty tables, nulls in any column and duplicate rows, and
pass extra columns through. Rows with the same id and text are treated identically.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.llm.decontamination import drop_contaminated
from tripsieve.llm.documents import unique_column_name
from tripsieve.llm.line_dedup import dedup_lines
from tripsieve.llm.mixing import mix_sources
from tripsieve.llm.quality import fit_quality
from tripsieve.llm.queries import (
    QUALITY_THRESHOLD,
    assign_source_weights,
    load_training_labels,
)
from tripsieve.llm.simhash import drop_near_duplicates
from tripsieve.llm.stages import read_ledger, run_stages
from tripsieve.runtime import get_shared_dir, start_session
from tripsieve.sources.inputs import read_input


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all of them if none is labelled."""
    return fit_quality(docs, load_training_labels(spark, sf_dir)).keep(
        docs, QUALITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and drop documents left blank.

    Documents that were already null or blank are kept. ``n_chars`` is updated if the text changes.
    """
    report_col = unique_column_name(docs, "removed_lines")
    deduped_df = dedup_lines(docs, report=report_col)
    is_modified = F.size(report_col) > 0
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(is_modified, n_chars).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    return deduped_df.filter(~is_modified | F.col("text").rlike(r"(?U)\S")).drop(
        report_col
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled ``copy`` of a document. Texts with no words are excluded."""
    return mix_sources(docs, assign_source_weights(docs))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing their outputs to a new shared storage directory."""
    return run_stages(
        spark, STAGES, sf_dir, f"{get_shared_dir(spark)}/corpus-{uuid4().hex}"
    )


def main(argv: list[str] | None = None) -> None:
    """Build the mix in a folder, or finish it there, and print what each stage kept."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "folder", help="where the results go; name it again to resume a run"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session("corpus-pipeline")
    run_stages(spark, STAGES, args.data_dir, args.folder)
    read_ledger(spark, args.folder).drop("input").show(truncate=False)


if __name__ == "__main__":
    main()
