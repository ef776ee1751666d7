"""Approximate cosine nearest neighbour search using Gaussian projections and early termination.

The method is from Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High
Dimensional Euclidean Space with a Tiny Index" (2014). For unit vectors, the ratio of projected to
true squared distance is chi-square distributed. Candidates are therefore verified in order of
projected distance, stopping once any vector closer than the current k-th best would have been
found with the requested confidence.

The top levels of the kd-tree are fitted on a sample and partition all vectors into cells; each task
builds the subtree for its cell. A query searches its own cell first, then any other cells that the
early termination test cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from planremit.llm.frames import materialize_and_clean_shuffle
from planremit.llm.kdtree import KdTree, PointIndex
from planremit.llm.tiles import apply_in_tiles

PROJECTIONS = 16
CONFIDENCE = 0.95
SAMPLE_ROWS = 65_536
# Number of vector components on each side of a task's search (8 MB of doubles).
BLOCK_NUMBERS = 1 << 20

_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation, within 1% beyond a few degrees of freedom."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, non-zero `embedding` per non-null `vec_id`."""
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    return (
        df.filter(is_valid).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow."""
    vectors = pc.list_flatten(embeddings).to_numpy().reshape(-1, dimensions)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class _SearchContext:
    """State that tasks use to project vectors, route queries and search cells."""

    def __init__(
        self, dimensions: int, k: int, projections: int, confidence: float
    ) -> None:
        self._directions = np.random.default_rng(0).standard_normal(
            (dimensions, projections)
        )
        self._threshold = chi_square_quantile(confidence, projections)
        self._k = k

    def project(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors, norms = _to_scaled_matrix(embeddings, len(self._directions))
        return vectors @ self._directions / norms[:, None]

    def radius(self, cosine: float) -> float:
        """Return the squared projected distance at which to stop searching for a higher cosine."""
        return self._threshold * (2 - 2 * cosine + 1e-12)

    def in_cell(self, queries: pa.Table, cell: pa.Table) -> pa.Table:
        """Return each query's top k in `cell` scoring at least `floor`, its current k-th best."""
        cell = cell.sort_by("vec_id")
        index = PointIndex(self.project(cell["embedding"]))
        ids = cell["vec_id"].to_numpy()
        vectors, norms = _to_scaled_matrix(cell["embedding"], len(self._directions))
        results = []
        for query_id, min_score, point, query, query_norm in zip(
            queries["vec_id"].to_numpy(),
            queries["floor"].to_numpy(),
            self.project(queries["embedding"]),
            *_to_scaled_matrix(queries["embedding"], len(self._directions)),
        ):
            top_ids = np.zeros(0, np.int64)
            scores = np.zeros(0)
            for rows, searched_radius in index.nearest_first(point):
                dot_products = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
                cosines = dot_products / (norms[rows] * query_norm)
                is_candidate = (cosines >= min_score) & (ids[rows] != query_id)
                if is_candidate.any():
                    top_ids = np.append(top_ids, ids[rows[is_candidate]])
                    scores = np.append(scores, cosines[is_candidate])
                    order = np.lexsort((top_ids, -scores))[: self._k]
                    top_ids, scores = top_ids[order], scores[order]
                    min_score = scores[-1] if len(scores) == self._k else min_score
                if searched_radius > self.radius(min_score):
                    break
            results.append((np.full(len(top_ids), query_id), top_ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


def _select_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    projections: int = PROJECTIONS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Find the approximate top `k` candidates for each query by cosine similarity.

    Each true neighbour is found with probability `confidence`. Both DataFrames need `vec_id` and
    `embedding`, and a candidate with the query's ID is skipped. Returns `query_id`, `rank`
    (1-based), `vec_id` and `score` (double-precision cosine similarity). Ties go to the smaller ID.
    If there are fewer than `k` candidates, all are returned.

    A row is ignored if its ID or vector is null, or if the vector is zero, contains a null or
    non-finite value, or differs from the most common candidate dimension. For duplicate IDs, the
    lexicographically smallest vector is used. Cells are fitted on about SAMPLE_ROWS vectors, but
    every vector is indexed.
    """
    # Only the first k + 1 duplicates of a vector can appear in any query's top k.
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    vectors_df = (
        _select_valid_vectors(candidates)
        .withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
    )
    vectors_df = materialize_and_clean_shuffle(vectors_df.drop("copy"), "vectors")
    dimension_counts_df = vectors_df.groupBy(size("embedding").alias("length")).count()
    dimensions, num_vectors = dimension_counts_df.orderBy(
        desc("count"), "length"
    ).first() or (1, 1)
    vectors_df = vectors_df.filter(size("embedding") == dimensions)
    queries = materialize_and_clean_shuffle(
        _select_valid_vectors(queries).filter(size("embedding") == dimensions),
        "query-vectors",
    )
    context = _SearchContext(dimensions, k, projections, confidence)

    @arrow_udf("array<double>")
    def project_embeddings(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(context.project(embeddings)), pa.list_(pa.float64()))

    sample_df = vectors_df.filter(
        pmod(xxhash64("vec_id"), lit(num_vectors)) < SAMPLE_ROWS
    )
    points = pc.list_flatten(
        sample_df.select(project_embeddings("embedding")).toArrow()[0]
    ).to_numpy()
    num_cells = min(num_vectors * dimensions / BLOCK_NUMBERS, SAMPLE_ROWS / 16)
    tree = KdTree(points.reshape(-1, projections), num_cells)

    @arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(context.project(embeddings)))

    def route_to_other_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(
                math.ceil(4096 / max(num_cells, 1))
            ):
                points = context.project(chunk["embedding"])
                distances = np.array([tree.leaf_distances(point) for point in points])
                should_search = (
                    distances <= context.radius(chunk["floor"].to_numpy())[:, None]
                )
                should_search[np.arange(len(points)), tree.leaf_of(points)] = False
                rows, cell_ids = np.nonzero(should_search)
                yield chunk.take(rows).append_column("cell", pa.array(cell_ids))

    indexed_df = materialize_and_clean_shuffle(
        vectors_df.withColumn("cell", assign_cell("embedding")), "vector-cells"
    )

    def search_cells(routed_df: DataFrame) -> DataFrame:
        load = lit(dimensions / BLOCK_NUMBERS)
        return apply_in_tiles(
            routed_df,
            indexed_df,
            "cell",
            load,
            load,
            context.in_cell,
            _NEIGHBOURS_SCHEMA,
        )

    initial_queries_df = queries.withColumns(
        {"floor": lit(-math.inf), "cell": assign_cell("embedding")}
    )
    first_pass_df = materialize_and_clean_shuffle(
        _select_top_k(search_cells(initial_queries_df), k), "nearby"
    )
    min_scores_df = (
        first_pass_df.filter(col("rank") == k)
        .select("query_id", "score")
        .toDF("vec_id", "floor")
    )
    bounded_queries_df = queries.join(min_scores_df, "vec_id", "left").fillna(
        -math.inf, "floor"
    )
    routed_schema = "vec_id long, embedding array<double>, floor double, cell long"
    second_pass_df = search_cells(
        bounded_queries_df.mapInArrow(route_to_other_cells, routed_schema)
    )
    return _select_top_k(first_pass_df.drop("rank").unionByName(second_pass_df), k)
