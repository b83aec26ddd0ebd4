"""Near-duplicate line removal using a deletion-neighbourhood join in pure Spark SQL.

Two lines are within edit distance k if and only if they share a variant: the same characters with
k marked gaps, each standing for zero or one deleted character. All lines that share a variant are
within k edits of one another, so each is joined only to the earliest of them.

A line has about twice as many one-gap variants as characters, and nearly all are unique to it, so
variants are generated incrementally. When a variant is split into k + 1 segments, at least one has
no gap. That segment is hashed into the ``context``, leaving a shorter ``core``. A context that no
other line shares is pruned along with all its variants, without losing any matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.documents import attach, document_key, hash128, evaluate_once
from tripsieve.operators.joins import lookup_join
from tripsieve.runtime import checkpoint

# Cores up to this length have all their variants enumerated without further splitting.
_MAX_CORE_LENGTH = 24
# Placeholder for a segment removed from a core. This character never occurs within a line.
_SEPARATOR = "\n"


def dedup_lines(
    documents: DataFrame, *, max_edits: int = 1, report: str = "removed_lines"
) -> DataFrame:
    """Remove every line of ``text`` that is within ``max_edits`` of an earlier line in the input.

    Lines are split on line feeds and ordered by document and position. An edit inserts, deletes or
    replaces one character; each increase in ``max_edits`` multiplies the cost for long, similar
    lines. The column named by ``report`` lists the zero-based positions of the removed lines.

    Blank lines are always kept, and null and empty texts are unchanged. Lines are compared in full
    regardless of length. All rows and other columns are preserved. Rows with the same id and text
    get the same result; different texts with the same id are ordered by hash; null ids sort last.
    """
    if not 1 <= max_edits <= 3:
        raise ValueError("max_edits must be 1, 2 or 3")
    lines = _explode_lines(documents)
    splits = enumerate(_initial_splits(max_edits))
    contexts = [
        split["context"].alias(f"context_{split_id}") for split_id, split in splits
    ]
    hashed = lines.select("place", *hash128("line"), *contexts)
    distinct_lines = checkpoint(
        hashed.groupBy(*hashed.columns[1:]).agg(
            F.min("place").alias("earliest"), F.count("*").alias("copies")
        )
    )
    cores = _shorten_cores(
        _find_shared_initial_splits(documents, distinct_lines, max_edits), max_edits
    )
    duplicates = _find_exact_duplicates(lines, distinct_lines).union(
        _find_near_duplicates(cores, max_edits)
    )
    positions = F.sort_array(F.collect_set("position")).alias(report)
    annotated = attach(
        documents, duplicates.select("place.*").groupBy("rank", "tie").agg(positions)
    )
    removed_positions = F.col(report)
    text = F.when(removed_positions.isNull(), F.col("text")).otherwise(
        _remove_lines(removed_positions)
    )
    return annotated.withColumns(
        {"text": text, report: F.coalesce(removed_positions, F.array())}
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    keyed = documents.select(*document_key(), F.split("text", "\n").alias("lines"))
    lines = keyed.select("rank", "tie", F.posexplode("lines").alias("position", "line"))
    line_key = F.struct("rank", "tie", "position").alias("place")
    non_blank_lines = lines.filter(F.col("line").rlike(r"(?U)\S"))
    return non_blank_lines.select(line_key, "line", F.length("line").alias("length"))


def _remove_lines(positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return evaluate_once(F.split("text", "\n"), join_remaining_lines)


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    duplicate_hashes = distinct_lines.filter("copies > 1").select(
        "high", "low", "earliest"
    )
    hashed = lines.select("place", *hash128("line"))
    occurrences = lookup_join(hashed, duplicate_hashes, ["high", "low"], "inner")
    return occurrences.filter("place > earliest").select("place")


def _enumerate_splits(max_edits: int) -> list[tuple[int, int, int]]:
    """List (deletions, segment index, deletions before it) for each candidate gap-free segment.

    At least one gap-free segment is preceded by as many gaps as segments, which bounds the number
    of deletions on either side of it.
    """
    return [
        (deletions_before + deletions_after, segment, deletions_before)
        for segment in range(max_edits + 1)
        for deletions_before in range(segment + 1)
        for deletions_after in range(max_edits - segment + 1)
    ]


def _split_core(
    state: dict[str, Column], segment: Column, deletions_before: Column, max_edits: int
) -> dict[str, Column]:
    """Move one segment of a ``width``-character variant from the core into the context hash."""
    core, width = state["core"], state["width"]
    start, end = (
        (width * n / (max_edits + 1)).cast("int") + deletions_before
        for n in (segment, segment + 1)
    )
    return state | {
        "context": F.xxhash64(
            state["context"], segment, F.substr(core, start + 1, end - start)
        ),
        "core": F.concat(
            F.substr(core, F.lit(1), start), F.lit(_SEPARATOR), F.substr(core, end + 1)
        ),
        "width": width - (end - start) + 1,
    }


def _initial_splits(max_edits: int) -> list[dict[str, Column]]:
    """Build the column expressions for every candidate split of the full ``line``."""
    splits = []
    for deletions, segment, deletions_before in _enumerate_splits(max_edits):
        width = F.greatest(F.col("length") - deletions, F.lit(0)).cast("long")
        initial_state = {"context": width, "core": F.col("line"), "width": width}
        split = _split_core(
            initial_state, F.lit(segment), F.lit(deletions_before), max_edits
        )
        splits.append(split | {"deletions": F.lit(deletions)})
    return splits


def _refine_splits(states: DataFrame, max_edits: int) -> DataFrame:
    split_specs = F.array(
        *(F.struct(*map(F.lit, spec)) for spec in _enumerate_splits(max_edits))
    )
    candidates = states.select(
        "*", F.inline(split_specs).alias("needed", "piece", "before")
    )
    state = {name: F.col(name) for name in states.columns}
    split = _split_core(state, F.col("piece"), F.col("before"), max_edits)
    return candidates.filter("needed = deletions").select(*_named(split))


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _filter_shared_contexts(states: DataFrame) -> DataFrame:
    shared_contexts = (
        states.groupBy("context").count().filter("count > 1").select("context")
    )
    return lookup_join(states, shared_contexts, ["context"], "left_semi")


def _find_shared_initial_splits(
    documents: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Return the cores of the initial splits whose context is shared with another distinct line."""
    contexts = F.array(
        *(name for name in distinct_lines.columns if name.startswith("context_"))
    )
    shared_splits = _filter_shared_contexts(
        distinct_lines.select(
            "earliest.*", F.posexplode(contexts).alias("way", "context")
        )
    )
    split_refs = F.collect_list(F.struct("position", "way")).alias("wanted")
    candidate_docs = attach(
        documents.select("doc_id", "text"),
        shared_splits.groupBy("rank", "tie").agg(split_refs),
        "inner",
    )

    def look_up_lines(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda ref: ref.withField("line", lines[ref.position])
        )

    selected = candidate_docs.select(
        *document_key(),
        evaluate_once(F.split("text", "\n"), look_up_lines).alias("picks"),
    )
    lines = selected.select("rank", "tie", F.inline("picks")).withColumn(
        "length", F.length("line")
    )
    splits = [F.struct(*_named(split)) for split in _initial_splits(max_edits)]
    split = F.coalesce(
        *(
            F.when(F.col("way") == split_id, split)
            for split_id, split in enumerate(splits)
        )
    )
    line_key = F.struct("rank", "tie", "position").alias("place")
    return lines.select(line_key, split.alias("cut")).select("place", "cut.*")


def _shorten_cores(states: DataFrame, max_edits: int) -> DataFrame:
    """Split cores until they fit ``_MAX_CORE_LENGTH``, pruning unshared contexts each round."""
    # With one edit, a split halves the core and doubles the rows, so several can share a shuffle.
    splits_per_shuffle = 3 if max_edits == 1 else 1
    short_core_dfs = []
    while True:
        states = checkpoint(states)
        short_core_dfs.append(states.filter(F.col("width") <= _MAX_CORE_LENGTH))
        states = states.filter(F.col("width") > _MAX_CORE_LENGTH)
        if states.isEmpty():
            return reduce(DataFrame.unionByName, short_core_dfs)
        for _ in range(splits_per_shuffle):
            states = _refine_splits(states, max_edits)
        states = _filter_shared_contexts(states)


def _generate_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Enumerate the variants of each core as hashed join keys, placing gaps from left to right."""
    variants = cores.selectExpr(
        "place", "core", "deletions", "context AS key", "core AS rest"
    )
    for remaining_gaps in reversed(range(max_edits)):
        deletion_choices = variants.select(
            "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("lost")
        )
        deletion_choices = deletion_choices.filter(
            (F.col("deletions") - F.col("lost")).between(0, remaining_gaps)
        )
        gaps = deletion_choices.selectExpr(
            "*", "explode(sequence(0, length(rest))) AS gap"
        )
        is_deletable = ~F.expr("substr(rest, gap + 1, 1)").isin("", _SEPARATOR)
        variants = gaps.filter((F.col("lost") == 0) | is_deletable).selectExpr(
            "place",
            "core",
            "deletions - lost AS deletions",
            "xxhash64(key, substr(rest, 1, gap)) AS key",
            "substr(rest, gap + lost + 1) AS rest",
        )
    return variants.selectExpr("place", "core", "xxhash64(key, rest) AS key")


def _find_near_duplicates(cores: DataFrame, max_edits: int) -> DataFrame:
    variants = _generate_variants(cores, max_edits)
    first_occurrence = F.min(F.struct("place", "core")).alias("first")
    shared_variants = (
        variants.groupBy("key")
        .agg(first_occurrence, F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    joined = lookup_join(
        variants, shared_variants.select("key", "first"), ["key"], "inner"
    )
    within_max_edits = F.levenshtein("core", "first.core") <= max_edits
    return joined.filter(
        (F.col("place") > F.col("first.place")) & within_max_edits
    ).select("place")
