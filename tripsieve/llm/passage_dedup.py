"""Deduplicate lines or paragraphs by grouping on the digest of their normalised text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.llm.documents import attach, document_key
from tripsieve.llm.spans import merge_overlaps, remove_spans
from tripsieve.llm.texts import map_texts
from tripsieve.llm.units import UNITS, UnitSplitter
from tripsieve.operators.joins import lookup_join
from tripsieve.runtime import checkpoint

# A digest is a hot key once it occurs this many times in one shard of text.
_HOT_KEY_THRESHOLD = 3


def dedup_passages(
    documents: DataFrame,
    *,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = 50,
    priority: Column | None = None,
) -> DataFrame:
    """Remove duplicate lines or paragraphs from ``text``, keeping the first occurrence.

    Units are compared after NFKC normalisation and case folding, treating ASCII punctuation and
    whitespace only as word separators. Every unit containing a word is compared, unless
    ``min_words`` is raised to exempt shorter ones. Occurrences are ordered by ascending
    ``priority`` (nulls last), then by document, then by position. A unit is removed together with
    its trailing break.

    A duplicate passage in the middle of a line is also detected if it has at least
    ``passage_words`` words. It is removed except for at most a third of that many words at either
    end. Shorter passages may be removed, but never those under two thirds of that length. If
    ``passage_words`` is None, only whole units are compared.

    ``removed_spans`` holds the ``start`` and ``end`` of each removal, as UTF-8 byte offsets into
    the original text, and the ``kept_doc_id`` and ``kept_start`` of its first occurrence.
    Overlapping units are merged into one span, which points to the first unit's kept occurrence.

    Null and empty texts are unchanged, and a unit may have any length. Every row is returned with
    its other columns. Rows with the same id and text get the same result; different texts sharing
    an id are ordered by a hash, and null ids sort last.
    """
    splitter = UnitSplitter(unit, min_words, passage_words)
    priority = F.lit(0) if priority is None else priority
    hashed_df = documents.select(
        F.struct(priority.isNull().alias("last"), priority.alias("value")).alias(
            "priority"
        ),
        *document_key(),
        "doc_id",
        map_texts(splitter.digest, UNITS).alias("units"),
    )
    # With a plain inline, Spark would hash every text a second time to filter out those with no units.
    units = (
        hashed_df.select("*", F.inline_outer("units"))
        .drop("units")
        .filter("high IS NOT NULL")
    )
    duplicates = _find_duplicate_units(units)

    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", "end", "kept_doc_id", "kept_start"))
    )
    spans_df = duplicates.groupBy("rank", "tie").agg(
        sorted_spans.alias("removed_spans")
    )
    annotated_df = attach(documents, merge_overlaps(spans_df, "removed_spans"))
    spans = F.coalesce("removed_spans", F.array())
    return annotated_df.withColumns(
        {"text": remove_spans(F.col("text"), spans), "removed_spans": spans}
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all but the first unit for each digest, with the location of that first occurrence.

    A single shuffle on the digest resolves everything except hot keys. For those, each shard leaves
    only enough rows unsalted to flag the key as hot; the rest are salted by document to avoid skew.
    The first occurrence of each hot key is then found by partial aggregation.
    """
    position = F.struct("rank", "tie", "start")
    first = F.min(F.struct("priority", position.alias("place"), "doc_id"))
    is_duplicate = position != F.col("first.place")

    salt = F.when(
        F.col("sighting") > _HOT_KEY_THRESHOLD,
        F.xxhash64("rank", "tie", F.spark_partition_id()),
    )
    window = Window.partitionBy("high", "low", "salt")
    salted_df = units.withColumn("salt", salt).withColumns(
        {
            "first": first.over(window),
            "common": F.max("sighting").over(window) >= _HOT_KEY_THRESHOLD,
        }
    )
    candidates = checkpoint(
        salted_df.filter(F.col("common") | is_duplicate).drop("salt"),
        release_shuffles=True,
    )

    hot_units = candidates.filter("common").drop("first")
    first_occurrences = hot_units.groupBy("high", "low").agg(first.alias("first"))
    hot_duplicates = lookup_join(
        hot_units, first_occurrences, ["high", "low"], "inner"
    ).filter(is_duplicate)
    duplicates = candidates.filter("NOT common").unionByName(hot_duplicates)
    return duplicates.selectExpr(
        "*", "first.doc_id AS kept_doc_id", "first.place.start AS kept_start"
    )
