"""PartEnum signatures: sets with high Jaccard similarity are guaranteed to share at least one.

The scheme is from Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Within
a size band, similar sets have a small Hamming distance. The domain is partitioned into enough
groups that some group has at most TOLERANCE differences, and each group is split into PARTS parts.
A set gets a signature for every combination of PARTS - TOLERANCE parts, so at least one
combination contains no differences.

Signatures over empty or boilerplate-only parts would collide across a fraction of all sets. The
domain therefore has spare groups, and a set falls back to such signatures only if its more
selective ones cannot guarantee a match at the maximum Hamming distance to a similar set.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from planremit.llm.arrays import sizes_to_bounds, mix64, bounds_to_segment_ids

PARTS = 3
TOLERANCE = 1
SPARE_SHARE = 0.25
SPARE_GROUPS = 8


def band_upper_bounds(min_percent: int, max_size: int) -> np.ndarray:
    """Return each band's maximum set size, so similar sets fall in the same or adjacent bands."""
    upper_bounds = [1]
    while len(upper_bounds) < 2 or upper_bounds[-2] < max_size:
        upper_bounds.append((upper_bounds[-1] + 1) * 100 // min_percent)
    return np.array(upper_bounds)


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, is_rare: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures of non-empty sets of 64-bit hashes, and each signature's set index.

    Two sets with a similarity of at least `min_percent` share a signature. `is_rare` marks the
    elements to prefer in signatures; any rule is valid if it is consistent across all sets.
    """
    sizes = np.diff(bounds)
    set_ids = bounds_to_segment_ids(bounds)
    upper_bounds = band_upper_bounds(min_percent, sizes.max(initial=1))
    base_band = np.searchsorted(upper_bounds, sizes)
    part_subsets = list(combinations(range(PARTS), PARTS - TOLERANCE))
    signatures, signature_set_ids = [], []
    for band in (base_band, base_band + 1):
        band_distance = (
            2 * upper_bounds[band] * (100 - min_percent) // (100 + min_percent)
        )
        max_distance = np.minimum(
            (sizes + upper_bounds[band]) * (100 - min_percent) // (100 + min_percent),
            sizes * (100 - min_percent) // min_percent,
        )
        group_counts = (band_distance // (TOLERANCE + 1) + 1) * (
            1 + SPARE_SHARE
        ) + SPARE_GROUPS
        group_bounds = sizes_to_bounds(group_counts.astype(np.int64))
        group_set_ids = bounds_to_segment_ids(group_bounds)
        total_groups = group_bounds[-1]
        part_counts = np.diff(group_bounds) * PARTS
        part_ids = (elements >> 33).view(np.int64) * part_counts[set_ids] >> 31
        part_ids += group_bounds[set_ids] * PARTS

        is_selected = np.zeros((total_groups, len(part_subsets)), bool)
        needs_signatures = np.ones(len(sizes), bool)
        for eligible_parts in (part_ids[is_rare], part_ids, slice(None)):
            is_eligible = np.zeros((total_groups, PARTS), bool)
            is_eligible.reshape(-1)[eligible_parts] = True
            # Prefix sum of the differences needed to change all of a group's eligible signatures.
            cumulative_diffs = sizes_to_bounds(
                np.minimum(is_eligible.sum(axis=1), TOLERANCE + 1)
            )
            preceding_diffs = (
                cumulative_diffs[:-1] - cumulative_diffs[group_bounds[group_set_ids]]
            )
            is_group_needed = needs_signatures[group_set_ids] & (
                preceding_diffs <= max_distance[group_set_ids]
            )
            is_selected |= is_group_needed[:, None] & is_eligible[:, part_subsets].any(
                axis=2
            )
            needs_signatures &= np.diff(cumulative_diffs[group_bounds]) <= max_distance
            if not needs_signatures.any():
                break

        part_hashes = np.zeros((total_groups, PARTS), np.uint64)
        np.add.at(part_hashes.reshape(-1), part_ids, elements)
        group_ids, subset_ids = np.nonzero(is_selected)
        signature_set_ids.append(group_set_ids[group_ids])
        signature_indices = (group_ids - group_bounds[signature_set_ids[-1]]) * len(
            part_subsets
        ) + subset_ids
        position_keys = (band[signature_set_ids[-1]] << 32 | signature_indices).view(
            np.uint64
        )
        signatures.append(
            part_hashes[:, part_subsets].sum(axis=2)[is_selected] + mix64(position_keys)
        )
    return np.concatenate(signatures).view(np.int64), np.concatenate(signature_set_ids)
