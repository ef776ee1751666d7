"""Exact Jaccard self-join on word shingles using PartEnum signatures, returned as components.

1. Deduplicate identical texts and prune those that share too few shingles to have a match.
2. Compute signatures for the rest. The smallest node with each signature is its pivot. Each pivot
   defines a candidate group, and every similar pair appears in at least one group.
3. Compare members with their pivot, which connects most near-duplicates in linear time.
4. Run an exact search, in bounded-size tiles, on groups that still span multiple components.

Counting matches per document is more expensive: every group is searched, and each pair is counted
in the first group that contains it. Tiles emit only counts, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftleft,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from planremit.llm.arrays import sizes_to_bounds, chunks, from_binary, to_binary
from planremit.llm.frames import (
    most_common,
    row_key,
    materialize_and_clean_shuffle,
    select_texts,
    unique_column_name,
    use_small_arrow_batches,
    drop_rows_by_key,
)
from planremit.llm.overlaps import OverlapIndex
from planremit.llm.partenum import compute_signatures
from planremit.llm.shingles import count_shared_shingles, shingle_sets
from planremit.llm.tiles import apply_in_tiles
from planremit.operators.components import connected_components
from planremit.operators.skew import lookup_join, salted_join, get_salt_count

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# The most frequent shingles are treated as boilerplate. This affects performance, not results.
MAX_BOILERPLATE = 500_000
BOILERPLATE_DOC_FREQUENCY = 64
# Limits for each side of a tile: shingle count bounds memory and text count bounds comparisons.
TILE_SHINGLES = 1_000_000
TILE_TEXTS = 4096
EDGES_PER_TASK = 1_000_000

_COMPONENT_COLUMNS = (
    "row_key.doc_id",
    "n_shingles",
    "keeper.doc_id AS component_id",
    "component_size",
)


class _Candidates(NamedTuple):
    """All rows with their text `digest`, candidate shingle sets, and their groups (`circles`)."""

    rows: DataFrame
    sets: DataFrame
    circles: DataFrame
    percent: int


def _meets_similarity_threshold(overlap, size, other_size, min_percent: int):
    """Check whether Jaccard similarity reaches `min_percent`. Accepts Columns or NumPy arrays."""
    return (100 + min_percent) * overlap >= min_percent * (size + other_size)


def _count_row_shingles(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    @arrow_udf("long")
    def count_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(pa.record_batch({"text": batch}) for batch in batches):
            yield pa.array(np.diff(shingle_sets(chunk["text"], shingle_words)[1]))

    return texts_df.select(
        row_key(), "digest", "holder", count_shingles("text").alias("n_shingles")
    )


def _build_candidate_sets(
    texts_df: DataFrame, rows_df: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return a `node` and its `shingles` for each distinct text that shares enough to have a match.

    Texts with the lowest fraction of unshared shingles get the smallest node IDs and become pivots.
    """
    total_shingles = rows_df.agg(F.sum("n_shingles")).first()[0] or 0
    eligible_df = (
        count_shared_shingles(
            texts_df.select("digest", "holder", "text"), shingle_words, total_shingles
        )
        .join(
            rows_df.groupBy("holder").agg(F.min("n_shingles").alias("size")), "holder"
        )
        .filter(100 * col("shared") >= min_percent * col("size"))
        .select("holder", "shared")
    )

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            hashes, bounds = shingle_sets(chunk["text"], shingle_words)
            chunk = chunk.drop_columns("text").append_column(
                "size", pa.array(np.diff(bounds))
            )
            yield chunk.append_column("shingles", to_binary(hashes, bounds))

    uniqueness_bucket = ceil(127 * (1 - least("shared", "size") / col("size")))
    return (
        lookup_join(
            texts_df, materialize_and_clean_shuffle(eligible_df, "linkable"), ["holder"]
        )
        .select("digest", "shared", "text")
        .distinct()
        .mapInArrow(
            add_shingle_sets, "digest binary, shared long, size long, shingles binary"
        )
        .withColumn(
            "node", shiftleft(uniqueness_bucket, 56) + monotonically_increasing_id()
        )
    )


def _build_candidate_groups(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Pair each signature's `pivot` (its smallest node) with every other `node` that has it."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "shingles"):
            shingle_counts = np.unique(
                from_binary(chunk["shingles"], np.int64)[0], return_counts=True
            )
            yield pa.record_batch(list(shingle_counts), ["shingle", "holders"])

    frequent_df = (
        sets_df.select("shingles")
        .mapInArrow(count_doc_frequencies, "shingle long, holders long")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .filter(col("holders") > BOILERPLATE_DOC_FREQUENCY)
    )
    boilerplate_df = most_common(
        materialize_and_clean_shuffle(frequent_df, "frequent-shingles"),
        "holders",
        MAX_BOILERPLATE,
    )
    boilerplate_bc = sets_df.sparkSession.sparkContext.broadcast(
        boilerplate_df.toArrow()["shingle"].to_numpy()
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "shingles"):
            hashes, bounds = from_binary(chunk["shingles"], np.int64)
            is_rare = ~np.asarray(pc.is_in(hashes, pa.array(boilerplate_bc.value)))
            signatures, set_ids = compute_signatures(
                hashes.view(np.uint64), bounds, is_rare, min_percent
            )
            yield pa.record_batch(
                {"signature": signatures, "node": chunk["node"].take(set_ids)}
            )

    signatures_df = sets_df.select("node", "shingles").mapInArrow(
        generate_signatures, "signature long, node long"
    )
    signatures_df = materialize_and_clean_shuffle(signatures_df, "signatures")
    pivots_df = signatures_df.groupBy("signature").agg(
        F.min("node").alias("pivot"), count("*").alias("n")
    )
    pairs_df = salted_join(
        signatures_df, pivots_df.filter("n > 1").drop("n"), ["signature"]
    )
    return (
        pairs_df.filter(col("node") != col("pivot")).select("pivot", "node").distinct()
    )


def _find_pivot_edges(
    groups_df: DataFrame, sets_df: DataFrame, min_percent: int
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = np.zeros(len(batch), bool)
            for row, pair in enumerate(zip(batch["shingles"], batch["pivot_shingles"])):
                node_hashes, pivot_hashes = (
                    np.frombuffer(side.as_buffer(), np.uint64) for side in pair
                )
                overlap = len(
                    np.intersect1d(node_hashes, pivot_hashes, assume_unique=True)
                )
                is_match[row] = _meets_similarity_threshold(
                    overlap, len(node_hashes), len(pivot_hashes), min_percent
                )
            yield batch.select(["pivot", "node"]).filter(is_match)

    sets_df = sets_df.select("node", "shingles")
    pairs_df = salted_join(
        groups_df.join(sets_df, "node"),
        sets_df.toDF("pivot", "pivot_shingles"),
        ["pivot"],
        spread_by=["node"],
        slices=get_salt_count(groups_df, ["pivot"]),
    )
    return pairs_df.mapInArrow(verify_pairs, "pivot long, node long")


def _tile_load() -> Column:
    return greatest(col("size") / TILE_SHINGLES, lit(1 / TILE_TEXTS))


def _find_tile_edges(probes: pa.Table, members: pa.Table, min_percent: int) -> pa.Table:
    """Return only the edges needed to merge the components of matching probes and members."""
    index = OverlapIndex(*from_binary(members["shingles"], np.uint64))
    sizes = index.sizes
    member_shared = members["shared"].to_numpy()
    roots, probe_roots = (side["root"].to_numpy().copy() for side in (members, probes))
    edges = []
    for row, (probe, probe_shared) in enumerate(
        zip(probes["shingles"], probes["shared"].to_numpy())
    ):
        probe_hashes = np.frombuffer(probe.as_buffer(), np.uint64)
        root = probe_roots[row]
        is_candidate = (roots != root) & _meets_similarity_threshold(
            np.minimum(member_shared, probe_shared),
            len(probe_hashes),
            sizes,
            min_percent,
        )
        if not is_candidate.any():
            continue
        overlap = index.overlaps(probe_hashes)
        for other_root in np.unique(
            roots[
                is_candidate
                & _meets_similarity_threshold(
                    overlap, len(probe_hashes), sizes, min_percent
                )
            ]
        ):
            edges.append((root, other_root))
            roots[roots == other_root] = probe_roots[probe_roots == other_root] = root
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


def _find_remaining_edges(
    groups_df: DataFrame, sets_df: DataFrame, roots_df: DataFrame, min_percent: int
) -> DataFrame:
    """Find the edges between components that the pivot comparisons missed."""
    nodes_df = sets_df.select("node", "size", "shared").join(roots_df, "node", "left")
    members_df = groups_df.join(
        nodes_df.withColumn("root", coalesce("root", "node")), "node"
    )
    unresolved_groups_df = (
        members_df.groupBy("pivot")
        .agg(
            F.min("size").alias("least"),
            F.min("root").alias("main"),
            F.max("root").alias("last"),
        )
        .filter(col("main") != col("last"))
    )
    members_df = salted_join(
        members_df,
        unresolved_groups_df,
        ["pivot"],
        slices=get_salt_count(groups_df, ["pivot"]),
    )
    is_candidate = _meets_similarity_threshold(
        col("shared"), col("size"), col("least"), min_percent
    )
    members_df = members_df.filter(is_candidate).join(
        sets_df.select("node", "shingles"), "node"
    )
    members_df = materialize_and_clean_shuffle(
        members_df.drop("least", "last"), "open-circles"
    )

    def find_edges(probes: pa.Table, members: pa.Table) -> pa.Table:
        return _find_tile_edges(probes, members, min_percent)

    probes_df = members_df.filter(col("root") != col("main"))
    load = _tile_load()
    return apply_in_tiles(
        probes_df, members_df, "pivot", load, load, find_edges, "node long, root long"
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges so each node points to the smallest node in its component."""
    edges = [
        np.zeros((2, 0), np.int64),
        *(np.stack(batch.columns) for batch in batches),
    ]
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def _find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Run `connected_components`, first contracting edges per partition to avoid most shuffles."""
    edges_df = materialize_and_clean_shuffle(edges_df, "links")
    edges_df = edges_df.coalesce(edges_df.count() // EDGES_PER_TASK + 1)
    return connected_components(
        edges_df.mapInArrow(_contract_edges, "node long, root long")
    )


def _count_tile_matches(
    probes: pa.Table, members: pa.Table, min_percent: int
) -> pa.Table:
    """Count the input rows matching each probe, skipping pairs that share an earlier group."""
    index = OverlapIndex(*from_binary(members["shingles"], np.uint64))
    earlier_pivots = members["earlier"].combine_chunks()
    pivot_index = OverlapIndex(
        earlier_pivots.flatten().to_numpy(),
        sizes_to_bounds(earlier_pivots.value_lengths().to_numpy()),
    )
    nodes = members["node"].to_numpy()
    row_counts = members["copies"].to_numpy()
    match_counts = []
    for node, probe, pivots in zip(
        probes["node"], probes["shingles"], probes["earlier"]
    ):
        probe_hashes = np.frombuffer(probe.as_buffer(), np.uint64)
        should_count = (nodes != node.as_py()) & (
            pivot_index.overlaps(pivots.values.to_numpy()) == 0
        )
        if should_count.any():
            should_count &= _meets_similarity_threshold(
                index.overlaps(probe_hashes),
                len(probe_hashes),
                index.sizes,
                min_percent,
            )
        match_counts.append(row_counts[should_count].sum())
    return pa.table({"node": probes["node"], "linked": match_counts})


def _count_near_duplicates(candidates: _Candidates) -> DataFrame:
    """Return `n_links` per `digest`: the number of other rows with identical or similar text."""
    rows_df, sets_df, groups_df, min_percent = candidates
    digest_counts_df = rows_df.groupBy("digest").agg(count("*").alias("copies"))
    memberships_df = groups_df.unionByName(groups_df.withColumn("node", col("pivot")))
    # A text has at most one pivot for each of its signatures, so these lists are bounded.
    pivots_df = memberships_df.groupBy("node").agg(
        sort_array(collect_set("pivot")).alias("pivots")
    )
    members_df = (
        materialize_and_clean_shuffle(
            sets_df.join(digest_counts_df, "digest").join(pivots_df, "node"),
            "circle-members",
        )
        .select("*", posexplode("pivots").alias("place", "pivot"))
        .withColumn("earlier", F.slice("pivots", 1, col("place")))
        .select("pivot", "node", "copies", "size", "shingles", "earlier")
    )

    def count_matches(probes: pa.Table, members: pa.Table) -> pa.Table:
        return _count_tile_matches(probes, members, min_percent)

    load = _tile_load()
    match_counts_df = (
        apply_in_tiles(
            members_df,
            members_df,
            "pivot",
            load,
            load,
            count_matches,
            "node long, linked long",
        )
        .groupBy("node")
        .agg(F.sum("linked").alias("linked"))
        .join(sets_df.select("node", "digest"), "node")
    )
    n_links = col("copies") - 1 + zeroifnull("linked")
    return digest_counts_df.join(match_counts_df, "digest", "left").select(
        "digest", n_links.alias("n_links")
    )


def _generate_candidates(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> _Candidates:
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "need at least one word a shingle and a percentage from 1 to 100"
        )
    use_small_arrow_batches(documents.sparkSession)
    texts_df = select_texts(documents).withColumn("digest", unhex(sha2("text", 256)))
    texts_df = texts_df.withColumn("holder", xxhash64("digest"))
    rows_df = materialize_and_clean_shuffle(
        _count_row_shingles(texts_df, shingle_words), "shingle-counts"
    )
    sets_df = materialize_and_clean_shuffle(
        _build_candidate_sets(texts_df, rows_df, shingle_words, min_percent),
        "shingle-sets",
    )
    return _Candidates(
        rows_df,
        sets_df,
        materialize_and_clean_shuffle(
            _build_candidate_groups(sets_df, min_percent), "circles"
        ),
        min_percent,
    )


def _assign_components(candidates: _Candidates) -> DataFrame:
    """Return each row with its `component_size` and `keeper`, its component's canonical row key."""
    rows_df, sets_df, groups_df, min_percent = candidates
    roots_df = _find_component_roots(_find_pivot_edges(groups_df, sets_df, min_percent))
    roots_df = _find_component_roots(
        roots_df.unionByName(
            _find_remaining_edges(groups_df, sets_df, roots_df, min_percent)
        )
    )

    is_empty = col("n_shingles") == 0
    sort_key = struct(isnull("row_key.doc_id").alias("last"), "row_key")
    digests_df = (
        rows_df.groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .join(sets_df.select("digest", "node"), "digest", "left")
    )
    pruned_df = digests_df.filter(isnull("node")).select("digest", "first", "copies")
    nodes_df = digests_df.filter(isnotnull("node")).join(roots_df, "node", "left")
    nodes_df = nodes_df.withColumn("root", coalesce("root", "node"))
    components_df = nodes_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    salt_count = get_salt_count(roots_df, ["root"])
    joined_df = salted_join(
        nodes_df.select("digest", "root"), components_df, ["root"], slices=salt_count
    )
    return salted_join(
        rows_df, pruned_df.unionByName(joined_df.drop("root")), ["digest"]
    ).select(
        "row_key",
        "digest",
        "n_shingles",
        when(is_empty, col("row_key")).otherwise(col("first.row_key")).alias("keeper"),
        when(is_empty, 1).otherwise(col("copies")).alias("component_size"),
    )


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of `min_percent` or more.

    Words are split on ASCII whitespace and are case-insensitive for A-Z. Shingles are compared as
    64-bit hashes. Returns `doc_id`, `n_shingles`, `component_id` (the smallest ID in the connected
    component) and `component_size` for every row. Null texts and texts with no words never match.
    Matching uses only the text, so repeated rows count as duplicates. A null ID is used as the
    `component_id` only if the component has no other ID.
    """
    return _assign_components(
        _generate_candidates(documents, shingle_words, min_percent)
    ).selectExpr(*_COMPONENT_COLUMNS)


def jaccard_join(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Return `near_duplicate_components` plus `n_links`, the number of other rows matched directly.

    The count is exact and includes identical texts and repeated rows; it is zero for texts with no
    words. Exact duplicates add no comparisons, but the cost is quadratic in the number of distinct
    texts in a near-duplicate group. Computing only the components avoids that cost.
    """
    candidates = _generate_candidates(documents, shingle_words, min_percent)
    salt_count = get_salt_count(candidates.rows, ["digest"])
    joined_df = salted_join(
        _assign_components(candidates),
        _count_near_duplicates(candidates),
        ["digest"],
        slices=salt_count,
    )
    return joined_df.selectExpr(
        *_COMPONENT_COLUMNS, "if(n_shingles = 0, 0, n_links) AS n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest ID, with all its columns, in each near-duplicate component."""
    components_df = _assign_components(
        _generate_candidates(documents, shingle_words, min_percent)
    )
    duplicates_df = (
        components_df.filter("component_size > 1").groupBy("row_key", "keeper").count()
    )
    duplicates_df = materialize_and_clean_shuffle(duplicates_df, "near-duplicates")
    is_canonical = col("row_key") == col("keeper")
    is_repeated = col("count") > 1
    retained_df = drop_rows_by_key(
        documents, duplicates_df.filter(~is_canonical | is_repeated)
    )
    key_col = unique_column_name(documents, "row_key")
    repeated_keys_df = duplicates_df.filter(is_canonical & is_repeated).select(
        col("row_key").alias(key_col)
    )
    if repeated_keys_df.isEmpty():
        return retained_df
    deduplicated_df = (
        documents.withColumn(key_col, row_key())
        .join(repeated_keys_df, key_col, "left_semi")
        .dropDuplicates([key_col])
    )
    return retained_df.unionByName(deduplicated_df.drop(key_col))
