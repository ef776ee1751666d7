"""Tests for k-d tree traversal order and nearest-neighbour recall against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from planremit.llm import neighbours
from planremit.llm.kdtree import PointIndex
from planremit.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from tests.llm.corpus import make_df


def make_vectors_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 16) == pytest.approx(26.296, rel=0.01)
    assert chi_square_quantile(0.99, 6) == pytest.approx(16.812, rel=0.01)


@pytest.mark.parametrize("size", [1, 7, 3000])
def test_index_yields_each_point_once_in_distance_order(size):
    points = np.random.default_rng(size).normal(size=(size, 3))
    points[: size // 3] = points[0]
    distances = np.square(points - 0.3).sum(axis=1)
    visited = []
    lower_bound = 0.0
    for indices, next_bound in PointIndex(points, leaf_size=8).nearest_first(
        np.full(3, 0.3)
    ):
        assert (distances[indices] >= lower_bound - 1e-12).all()
        visited = [*visited, *indices]
        lower_bound = next_bound
    assert sorted(visited) == list(range(size))
    assert distances[visited] == pytest.approx(np.sort(distances))


@pytest.mark.parametrize("spread", [0.05, 10], ids=["clustered", "scattered"])
def test_recall_across_many_cells_with_one_third_duplicate_vectors(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 32 * 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20, 32))[np.arange(3000) % 20] + rng.normal(
        0, spread, (3000, 32)
    )
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    actual = sorted(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 50 = 0"), vectors_df
        ).collect()
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for i, query_id in enumerate(range(0, 3000, 50)):
        cosines, query_results = (unit_vectors * unit_vectors[query_id]).sum(
            axis=1
        ), actual[5 * i : 5 * i + 5]
        cosines[query_id] = -2
        expected_ids = np.argsort(-cosines, kind="stable")[:5].tolist()
        assert [row[:2] for row in query_results] == [
            (query_id, rank) for rank in range(1, 6)
        ]
        assert [row.score for row in query_results] == pytest.approx(
            cosines[[row.vec_id for row in query_results]]
        )
        assert query_id % 3 or [row.vec_id for row in query_results] == expected_ids
        hits += (
            sum(row.vec_id in expected_ids for row in query_results)
            if query_id % 3
            else 0
        )
    assert hits >= 0.9 * 200


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [0, 1e-200]),
        (2, [-1e200, 0]),
        (3, [0, 5]),
        (3, [9, 9]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0, 0],
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    )
    actual = sorted(
        find_nearest_neighbours(
            vectors_df.filter("vec_id NOT IN (1, 2, 3)"), vectors_df
        ).collect()
    )
    assert list(map(tuple, actual)) == [(0, 1, 1, 0.0), (0, 2, 3, 0.0), (0, 3, 2, -1.0)]


def test_empty_table(spark):
    assert (
        find_nearest_neighbours(
            make_vectors_df(spark, []), make_vectors_df(spark, [])
        ).collect()
        == []
    )
