"""Tests for candidate pair generation, with tiles processed as either lists or matrices."""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripsieve.llm.tiles import iter_candidate_pairs, filter_candidate_pairs

SIZES = st.integers(0, 60)
SIDES = SIZES.map(lambda n: [0] * n) | st.builds(
    lambda a, b: [-1] * a + [1] * b, SIZES, SIZES
)


@settings(deadline=None)
@given(st.lists(SIDES.filter(len), min_size=1, max_size=4))
def test_generates_each_candidate_pair_exactly_once(tiles):
    rows = [(tile, side) for tile, sides in enumerate(tiles) for side in sides]
    table = pa.Table.from_pylist(
        [{"bucket": 0, "tile": tile, "side": side} for tile, side in rows]
    )
    actual = [
        pair
        for batch in iter_candidate_pairs(table)
        for pair in zip(*filter_candidate_pairs(True, *batch))
    ]
    expected = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if rows[a][0] == rows[b][0] and rows[a][1] == -rows[b][1]
    ]
    assert sorted(actual) == expected
