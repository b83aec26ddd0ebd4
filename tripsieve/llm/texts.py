"""Batches of UTF-8 text with vectorized tokenization that avoids a per-word Python loop."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripsieve.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_run_ids,
    slices_by_weight,
)

# Bytes of text that a task processes at a time. A single longer text is processed whole.
SHARD_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    The default batch is 10,000 documents, and an executor holds several copies of it off-heap.
    The setting must remain in place because Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to its first matching pattern (1-based), or 0 if none."""
    indexed_patterns = list(enumerate(patterns, 1))
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in indexed_patterns
                if re.match(pattern, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class WordBatch:
    """The words of a text batch in order, with their byte spans and the word count per text."""

    spellings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """The index of the text containing each word."""
        return counts_to_run_ids(self.counts)

    def map(self, func: Callable[[bytes], int]) -> np.ndarray:
        """Map ``func`` over all words, calling it once per distinct word."""
        encoded = self.spellings.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        values = np.fromiter(map(func, vocabulary), np.int64, len(vocabulary))
        return values[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build a batch from a string column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters only."""
        return TextBatch(self.data.lower(), self.offsets)

    def words(self, byte_classes: bytes) -> WordBatch:
        """Tokenize the texts into runs of bytes of the same class, dropping runs of class 0."""
        class_ids = np.frombuffer(self.data.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.offsets] = True
        in_word = class_ids > 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        word_bytes = np.frombuffer(self.data, np.uint8)[in_word]
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return WordBatch(
            to_binary_array(word_bytes, counts_to_offsets(ends - starts)),
            starts,
            ends,
            counts,
        )


def text_shards(
    column: pa.Array, shard_bytes: int = SHARD_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Split a string column into shards of about ``shard_bytes`` bytes, each with its row slice."""
    for rows in slices_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy(), shard_bytes
    ):
        yield rows, TextBatch.of(column[rows])


def map_texts(
    func: Callable[[TextBatch], pa.Array],
    result_type: str,
    shard_bytes: int = SHARD_BYTES,
) -> Column:
    """Apply ``func`` to each shard of the ``text`` column. It must return one value per text."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts) for _, texts in text_shards(column, shard_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, result_type)(F.col("text").cast("string"))
