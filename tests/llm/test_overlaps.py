"""Tests that overlap index counts match brute-force set intersection sizes."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from planremit.llm.arrays import sizes_to_bounds
from planremit.llm.overlaps import OverlapIndex

SETS = st.sets(st.integers(0, 12))


@given(st.lists(SETS, max_size=9), SETS)
def test_overlaps_match_brute_force(sets, probe):
    elements = np.array([element for members in sets for element in members], np.uint64)
    index = OverlapIndex(
        elements,
        sizes_to_bounds(np.array([len(members) for members in sets], np.int64)),
    )
    actual = index.overlaps(np.array(list(probe), np.uint64))
    assert actual.tolist() == [len(probe & members) for members in sets]
