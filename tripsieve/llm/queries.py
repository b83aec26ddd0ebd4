"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` holds the tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.llm.decontamination import find_contamination
from tripsieve.llm.embedding_dedup import cluster_embeddings
from tripsieve.llm.extraction import extract_articles
from tripsieve.llm.line_dedup import dedup_lines
from tripsieve.llm.mixing import plan_mix
from tripsieve.llm.passage_dedup import dedup_passages
from tripsieve.llm.quality import fit_quality
from tripsieve.llm.simhash import cluster_by_simhash
from tripsieve.llm.spans import total_span_bytes
from tripsieve.llm.suffix_dedup import dedup_substrings
from tripsieve.llm.toxicity import fit_toxicity
from tripsieve.operators.ordered import OrderedGroups
from tripsieve.runtime import checkpoint
from tripsieve.sources.inputs import read_input

# Dropping a good document costs more than keeping a poor one, so the quality threshold is low.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
# Weights assigned round-robin to sources, sorted by name.
WEIGHT_CYCLE = (5, 2, 1)


def held_out() -> Column:
    """Flag the 20% of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_input(spark, data_dir, "labels").filter(~held_out())


def assign_source_weights(documents: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_CYCLE`` round-robin to distinct sources in code point order, nulls last."""
    distinct_sources = documents.select("source").distinct()
    sources = checkpoint(
        distinct_sources.selectExpr("*", "0 corpus", "isnull(source) last", "1 turn")
    )
    ordered = OrderedGroups.of(sources, ["corpus"], ["last", "source"], lambda df: df)
    weight_index = ((F.col("turn_so_far") - 1) % len(WEIGHT_CYCLE)).cast("int")
    weight = F.lit(list(WEIGHT_CYCLE))[weight_index].alias("weight")
    return ordered.running_totals(["turn"]).select("source", weight)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches (cosine similarity of at least 0.9) and its cluster."""
    return cluster_embeddings(read_input(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and benchmark items in each document's matches of ten or more words."""
    documents = read_input(spark, data_dir, "documents")
    return find_contamination(
        documents, read_input(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


# Equivalent DuckDB query, using a join on all n-grams.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, width, words[i:i + width - 1] AS phrase
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS i
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), phrases AS (
    SELECT doc_id, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: {'i': i, 'phrase': words[i:i + width - 1]}
    )) AS found
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(found.i, found.i + windows.width)) AS word
          FROM phrases JOIN windows ON found.phrase = windows.phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its number of significant passages."""
    documents = read_input(spark, data_dir, "documents")
    scored = fit_toxicity(documents, load_training_labels(spark, data_dir)).score(
        documents
    )
    n_passages = F.size("passages").cast("long").alias("n_passages")
    return scored.select(*_prediction_columns(TOXICITY_THRESHOLD), n_passages)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    documents = read_input(spark, data_dir, "documents")
    scored = fit_quality(documents, load_training_labels(spark, data_dir)).score(
        documents
    )
    return scored.select(*_prediction_columns(QUALITY_THRESHOLD))


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return [F.col("doc_id"), held_out().alias("held_out"), F.col("score"), predicted]


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each text."""
    cleaned = dedup_lines(read_input(spark, data_dir, "documents"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "text", n_removed, "removed_lines")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate lines and 50-word passages from each text and count the bytes removed."""
    cleaned = dedup_passages(read_input(spark, data_dir, "documents"))
    n_removed = total_span_bytes("removed_spans").alias("n_removed")
    return cleaned.select("doc_id", "text", n_removed, "removed_spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    documents = read_input(spark, data_dir, "documents")
    plan = plan_mix(documents, assign_source_weights(documents))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and cluster (Hamming distance threshold of 4)."""
    clusters = cluster_by_simhash(read_input(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return per-document statistics."""
    cleaned = dedup_substrings(read_input(spark, data_dir, "documents"))
    return cleaned.withColumn("n_removed", total_span_bytes("removed_spans")).select(
        "doc_id",
        (F.length("kept_bytes") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


# Equivalent DuckDB query, using one row per byte.
REPEATED_BYTES_SQL = """
WITH strings AS (
    SELECT doc_id, i, content[i:i + 49] AS string
    FROM (SELECT doc_id, content, unnest(range(1, octet_length(content) + 1)) AS i
          FROM (SELECT doc_id, encode(text) AS content FROM documents))
), starts AS (
    SELECT doc_id, i, hex(string[1:1]) AS byte,
           octet_length(string) = 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS repeats
    FROM strings
), bytes AS (
    SELECT *, bool_or(repeats) OVER (own ROWS 49 PRECEDING) AS removed,
           bool_or(repeats) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_removed
    FROM starts WINDOW own AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(i) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND after_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id) GROUP BY doc_id
"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(read_input(spark, data_dir, "pages"))
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
