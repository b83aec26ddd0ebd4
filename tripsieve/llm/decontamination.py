"""Benchmark decontamination using suffix arrays built over the training text.

Each task indexes its documents one shard at a time and looks up every benchmark suffix in that
shard, so the corpus is never shuffled. Large benchmarks are processed in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    to_struct_array,
)
from tripsieve.llm.documents import unique_column_name
from tripsieve.llm.shipping import broadcast_value
from tripsieve.llm.texts import ALPHANUMERIC, TextBatch, WordBatch, map_texts
from tripsieve.llm.word_suffixes import WordSuffixArray

_CONTAMINATION_SCHEMA = """struct<n_words: long, item_ids: array<string>,
    matches: array<struct<start: long, length: long, item_id: string, item_start: long>>>"""

BLOCK_BYTES = 8 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its exact word-level matches against ``benchmark`` items.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A match is
    ``window`` or more consecutive words of an item, or an entire shorter item. Adds these columns:

    * ``n_words`` and ``n_hit``: the total word count and the number of words covered by matches;
    * ``item_ids``: the ids of the matched items, as sorted distinct strings;
    * ``matches``: the maximal matches, each with its ``start`` and ``length`` in words, and the
      ``item_id`` and ``item_start`` of one occurrence in the benchmark;
    * ``contaminated``: whether the document has any match.

    Null and empty texts never match, on either side. Items that share an ``item_id`` are listed
    once; an item with a null id can match but is not listed. Results depend only on each row's
    text, so document ids may be null or duplicated. The corpus is searched once per
    ``block_bytes`` of benchmark text.
    """
    findings_col = unique_column_name(documents, "_findings")
    findings = F.col(findings_col)
    findings_df = documents.withColumn(
        findings_col, _findings(benchmark, window, block_bytes)
    )
    matches = F.sort_array(F.flatten(findings["matches"]))
    item_ids = F.array_distinct(F.array_compact(F.flatten(findings["item_ids"])))
    output_columns = {
        "n_words": findings[0]["n_words"],
        "n_hit": _count_covered_words(matches),
        "item_ids": F.sort_array(item_ids),
        "matches": matches,
        "contaminated": F.size(matches) > 0,
    }
    return findings_df.withColumns(output_columns).drop(findings_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    matches = F.flatten(_findings(benchmark, window, block_bytes)["matches"])
    return documents.filter(F.size(matches) == 0)


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items encoded as word ids, with a 0 separator after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    item_starts: np.ndarray
    item_at: np.ndarray
    shortest_match: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkBlock:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = TextBatch.of(items["text"].combine_chunks()).lower().words(ALPHANUMERIC)
        vocabulary = words.spellings.unique()
        return cls(
            item_ids=items["item_id"].combine_chunks(),
            vocabulary=vocabulary,
            words=_encode_words(words, vocabulary),
            item_starts=counts_to_offsets(words.counts + 1),
            item_at=counts_to_run_ids(words.counts + 1),
            shortest_match=np.minimum(words.counts, window),
        )


def _findings(benchmark: DataFrame, window: int, block_bytes: int) -> Column:
    """Return an array column with the result of searching ``text`` for each benchmark block."""
    if window < 1:
        raise ValueError("window must be at least one word")
    blocks = (
        _BenchmarkBlock.of(items, window)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    search_fns = [
        partial(_search_shard, broadcast_value(benchmark.sparkSession, block))
        for block in blocks
    ]
    return F.array(
        *(map_texts(search_fn, _CONTAMINATION_SCHEMA) for search_fn in search_fns)
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    (total_bytes,) = items.select(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()


def _encode_words(words: WordBatch, vocabulary: pa.Array) -> np.ndarray:
    """Encode words as 1-based ids, with 0 for out-of-vocabulary words and after each text."""
    word_ids = pc.index_in(words.spellings, vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(word_ids, np.cumsum(words.counts), 0)


def _search_shard(block_bc: Broadcast[_BenchmarkBlock], texts: TextBatch) -> pa.Array:
    block = block_bc.value
    words = texts.lower().words(ALPHANUMERIC)
    suffix_array = WordSuffixArray(_encode_words(words, block.vocabulary))
    word_to_text = counts_to_run_ids(words.counts + 1)
    n_items = max(len(block.item_ids), 1)

    # For each word in the shard, track the longest match starting there and its benchmark offset.
    match_lengths, source_offsets = np.zeros((2, len(suffix_array.words)), np.int64)
    text_item_keys = [np.empty(0, np.int64)]
    for length, queries, low, high in suffix_array.search(block.words):
        items = block.item_at[queries]
        hits = np.flatnonzero(block.shortest_match[items] <= length)
        hits = hits[np.unique(low[hits] * n_items + items[hits], return_index=True)[1]]
        hit_counts = high[hits] - low[hits]
        positions = suffix_array.order[concat_ranges(low[hits], hit_counts)]
        match_lengths[positions], source_offsets[positions] = length, len(block.words)
        np.minimum.at(source_offsets, positions, np.repeat(queries[hits], hit_counts))
        text_item_keys.append(
            np.unique(
                word_to_text[positions] * n_items + np.repeat(items[hits], hit_counts)
            )
        )
    matched_texts, matched_items = np.divmod(
        np.unique(np.concatenate(text_item_keys)), n_items
    )

    # Keep maximal matches only: a match shorter than the one at the previous word is its suffix.
    match_starts = np.flatnonzero(
        (match_lengths > 0) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    source_items = block.item_at[source_offsets[match_starts]]
    matches = to_struct_array(
        start=match_starts
        - counts_to_offsets(words.counts + 1)[word_to_text[match_starts]],
        length=match_lengths[match_starts],
        item_id=block.item_ids.take(source_items),
        item_start=source_offsets[match_starts] - block.item_starts[source_items],
    )
    return to_struct_array(
        n_words=words.counts,
        item_ids=to_list_array(
            block.item_ids.take(matched_items), matched_texts, len(texts)
        ),
        matches=to_list_array(matches, word_to_text[match_starts], len(texts)),
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by ``matches``, which must be sorted by start and may overlap."""

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.start + match.length)
        newly_covered = max_end - F.greatest(acc.reach, match.start)
        return F.struct(
            (acc.words + newly_covered).alias("words"), max_end.alias("reach")
        )

    initial_value = F.expr("named_struct('words', 0L, 'reach', 0L)")
    return F.aggregate(matches, initial_value, merge_match, lambda acc: acc.words)
