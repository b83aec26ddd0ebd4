"""Split texts into units that are compared by digest: lines or paragraphs, and word shingles.

A passage pasted into other text shares no whole line with its source, so shingles are also selected
by winnowing (Schleimer, Wilkerson and Aiken, 2003). Each window of ``passage_words`` words selects
the shingle, two thirds of the window long, with the smallest prefix hash. Identical passages select
identical shingles regardless of position, and adjacent windows usually select the same shingle.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tripsieve.llm.arrays import (
    to_list_array,
    concat_ranges,
    run_bounds,
    splitmix64,
    sliding_minimum,
    to_struct_array,
)
from tripsieve.llm.texts import TextBatch, build_byte_classes

# Each unit has its byte range in the text, the two halves of its digest, and the occurrence number
# of that digest within its shard of texts.
UNITS = "array<struct<start: int, end: int, high: long, low: long, sighting: int>>"

# Delimiter pattern for each unit type.
_BREAKS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n(?:[ \t\r]*\n)+")}
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_WORD_BYTES = build_byte_classes(rb"[^\s%s]" % re.escape(punctuation).encode())
# Number of leading words hashed to decide whether a shingle is selected.
_OPENING_WORDS = 4
_SHORTEST_PASSAGE = 6


@dataclass(frozen=True)
class UnitSplitter:
    """Splits texts into deduplication units. See ``dedup_passages`` for the settings."""

    unit: str
    min_words: int
    passage_words: int | None

    def __post_init__(self) -> None:
        if self.unit not in _BREAKS:
            raise ValueError(f"unit must be one of {sorted(_BREAKS)}")
        if self.passage_words is not None and self.passage_words < _SHORTEST_PASSAGE:
            raise ValueError(
                f"passage_words must be None or at least {_SHORTEST_PASSAGE}"
            )

    def digest(self, texts: TextBatch) -> pa.Array:
        """Return the hashed units of each text, with the ``UNITS`` schema."""
        units = _extract_delimited_units(
            texts, _BREAKS[self.unit], max(self.min_words, 1)
        )
        if self.passage_words:
            units = np.vstack(
                [units, _extract_passage_shingles(texts, self.passage_words)]
            )
        text_idx, start, end, high, low = units[
            np.argsort(units[:, 0], stable=True)
        ].T.copy()
        start = start.astype(np.int32)
        end = end.astype(np.int32)
        structs = to_struct_array(
            start=start,
            end=end,
            high=high,
            low=low,
            sighting=_occurrence_numbers(high, low),
        )
        return to_list_array(structs, text_idx, len(texts))


def _occurrence_numbers(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Number the occurrences of each digest, starting at 1."""
    order = np.lexsort((low, high))
    counts = np.diff(run_bounds(high[order], low[order]))
    occurrences = np.empty(len(order), np.int32)
    occurrences[order] = concat_ranges(np.ones_like(counts), counts)
    return occurrences


def _normalise_text(text: bytes) -> bytes:
    return (
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold().encode()
    )


def _build_unit_matrix(
    spans: np.ndarray | list[tuple], digests: list[bytes]
) -> np.ndarray:
    """Build a matrix with one row per unit: text index, start, end and both digest halves."""
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return np.hstack([np.array(spans, np.int64).reshape(-1, 3), digest_halves])


def _extract_delimited_units(
    texts: TextBatch, delimiter: re.Pattern[bytes], min_words: int
) -> np.ndarray:
    spans, digests = [], []
    for text_idx, (text_start, text_end) in enumerate(pairwise(texts.offsets.tolist())):
        text = texts.data[text_start:text_end]
        bounds = [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
        for start, end in pairwise(bounds):
            words = (
                _normalise_text(text[start:end])
                .translate(_PUNCTUATION_TO_SPACE)
                .split()
            )
            if len(words) >= min_words:
                spans.append((text_idx, start, end))
                digests.append(xxh3_128_digest(b" ".join(words)))
    return _build_unit_matrix(spans, digests)


def _extract_passage_shingles(texts: TextBatch, passage_words: int) -> np.ndarray:
    words = texts.words(_WORD_BYTES)
    shingle_size = passage_words - passage_words // 3
    text_idx = words.owner
    hashes = words.map(lambda word: xxh3_64_intdigest(_normalise_text(word)) >> 1)
    positions = _winnow(hashes, text_idx, passage_words, shingle_size)
    digests = [
        xxh3_128_digest(hashes[pos : pos + shingle_size]) for pos in positions.tolist()
    ]

    text_idx = text_idx[positions]
    starts = words.starts[positions]
    ends = words.ends[positions + shingle_size - 1]
    # Include the trailing space, so that removing a shingle does not leave a double space.
    has_trailing_space = np.frombuffer(texts.data + b"\0", np.uint8)[ends] == ord(" ")
    ends = np.minimum(ends + has_trailing_space, texts.offsets[text_idx + 1])
    text_start = texts.offsets[text_idx]
    return _build_unit_matrix(
        np.column_stack([text_idx, starts - text_start, ends - text_start]), digests
    )


def _winnow(
    hashes: np.ndarray, text_idx: np.ndarray, passage_words: int, shingle_size: int
) -> np.ndarray:
    """Return the first word index of each selected shingle. Windows never cross text boundaries."""
    window_starts = np.flatnonzero(
        text_idx[: 1 - passage_words] == text_idx[passage_words - 1 :]
    )
    if not len(window_starts):
        return window_starts
    prefix_hashes = splitmix64(hashes)
    for offset in range(1, _OPENING_WORDS):
        prefix_hashes = splitmix64(prefix_hashes[:-1] + hashes[offset:].view(np.uint64))
    packed_keys = (prefix_hashes >> 32 << 32) | np.arange(
        len(prefix_hashes), dtype=np.uint64
    )
    min_keys = sliding_minimum(packed_keys, passage_words - shingle_size + 1)[
        window_starts
    ]
    return (min_keys[run_bounds(min_keys)[:-1]] & 0xFFFFFFFF).astype(np.int64)
