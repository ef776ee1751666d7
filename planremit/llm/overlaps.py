"""Compute intersection sizes between one set of hashes and many, optimized for similar sets."""

from __future__ import annotations

import numpy as np

from planremit.llm.arrays import (
    sizes_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
    run_bounds,
)


class OverlapIndex:
    """An inverted index of the sets `elements[bounds[i]:bounds[i + 1]]`.

    For an element present in most sets, the posting list stores the sets that lack it. Probing a
    group of near-duplicates therefore scans their differences instead of all shared elements.
    """

    def __init__(self, elements: np.ndarray, bounds: np.ndarray) -> None:
        self.sizes = np.diff(bounds)
        order = np.argsort(elements)
        elements = elements[order]
        set_ids = bounds_to_segment_ids(bounds)[order]
        runs = run_bounds(elements)
        counts = np.diff(runs)
        is_common = 2 * counts > len(self.sizes)
        is_common_posting = np.repeat(is_common, counts)
        self._usual = elements[runs[:-1][is_common]]
        membership = np.zeros((len(self._usual), len(self.sizes)), bool)
        membership[
            bounds_to_segment_ids(sizes_to_bounds(counts[is_common])),
            set_ids[is_common_posting],
        ] = True
        self._usual_held = membership.sum(axis=0)

        missing_indices, missing_set_ids = np.nonzero(~membership)
        differences = np.concatenate(
            [elements[~is_common_posting], self._usual[missing_indices]]
        )
        order = np.argsort(differences, kind="stable")
        self._differences = differences[order]
        self._sets = np.concatenate([set_ids[~is_common_posting], missing_set_ids])[
            order
        ]

    def overlaps(self, probe: np.ndarray) -> np.ndarray:
        """Return each set's intersection size with `probe`, whose elements must be distinct."""
        missing = np.setdiff1d(self._usual, probe, assume_unique=True)
        differences = np.concatenate(
            [missing, np.setdiff1d(probe, self._usual, assume_unique=True)]
        )
        starts, ends = (
            np.searchsorted(self._differences, differences, side)
            for side in ("left", "right")
        )
        shared_diff_counts = np.bincount(
            self._sets[concat_ranges(starts, ends - starts)], minlength=len(self.sizes)
        )
        return self._usual_held - len(missing) + shared_diff_counts
