"""Link near-duplicate embeddings using spherical-cap filters.

Identical vectors are deduplicated into one node. Each node is assigned to a bucket for every filter
it passes, and only a short sketch is shuffled at this stage. A node's full vector is sent only to
buckets that contain a similar sketch. These are split into tiles of bounded size, where matrix
products verify cosine similarity. A tile returns link counts and a spanning forest, never all pairs.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.arrays import to_list_array, segment_ids
from riskloom.llm.cap_filters import SKETCH_BITS, CapFilters
from riskloom.llm.columns import join_on_key, column, with_fields
from riskloom.llm.groups import (
    TILE_KEYS,
    node_block_id,
    connected_components,
    replicate_to_tiles,
    map_groups,
    multi_node_buckets,
)
from riskloom.operators.frames import collect_small, broadcast_if_small
from riskloom.session import cut_lineage

MAX_DISTINCT_LENGTHS = 256
DECODE_BATCH_ROWS = 512
MAX_SKETCHES_TOGETHER = 2048


def label_similar_vectors(
    vectors: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.9999,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose cosine similarity, in double precision, is at least `cosine`.

    Adds `n_links` (the number of other rows linked directly), `component_id` (the smallest id in
    the row's connected component) and `kept` (whether the row has that id). There are no false
    positives. A pair exactly at the threshold is found with probability `recall`, and closer pairs
    with higher probability. `block` bounds the vectors per task and does not affect the result.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different lengths. Duplicate rows are linked like any identical vectors. A
    null id never identifies a component and is never kept. Empty input gives an empty result.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("The cosine must lie in (0, 1] and the recall in (0, 1).")
    row_id = column(id_col)
    vector = column(vector_col)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    digest = struct(*(xxhash64(lit(salt), vector).alias(salt) for salt in ("a", "b")))

    valid_df = vectors.filter(is_valid).select(
        digest.alias("key"), row_id.alias("id"), vector.alias("v")
    )
    length_counts = collect_small(
        valid_df.groupBy(F.size("v")).count(), "lengths", MAX_DISTINCT_LENGTHS
    )
    filters = {
        size: CapFilters.design(size, n_rows, cosine, recall, seed)
        for size, n_rows in length_counts
    }
    nodes = cut_lineage(
        valid_df.groupBy("key")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("v").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id())
        .transform(with_fields, _make_filter_decoder(filters)("vector"))
    )

    near_bits = max(
        (cap_filters.near_bits for cap_filters in filters.values()), default=0
    )
    members = cut_lineage(_prefilter_by_sketch(nodes, near_bits))
    n_blocks = ceil(col("size") / block)
    candidates = members.join(multi_node_buckets(members, lit(1)), "bucket")
    tiles = replicate_to_tiles(
        candidates.withColumn("block", node_block_id(n_blocks)), n_blocks
    )
    tiles = tiles.drop("size").join(
        nodes.select("node", "copies", "vector", "filters"), "node"
    )
    verify = partial(_verify_tile, cosine)
    tile_links = map_groups(
        tiles, TILE_KEYS, verify, "node long, links long, joins long"
    )

    labelled_df = join_on_key(
        vectors,
        when(is_valid, digest),
        _summarise_links(nodes, cut_lineage(tile_links)),
    )
    component_id = coalesce("component_id", row_id)
    return labelled_df.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": coalesce(component_id == row_id, lit(False)),
        }
    )


def _prefilter_by_sketch(nodes: DataFrame, near_bits: int) -> DataFrame:
    """Return `(bucket, node)` rows where the bucket contains another node with a similar sketch.

    Buckets too large for one task skip the check and keep all their nodes.
    """
    members = nodes.select(explode("filters").alias("bucket"), "node", "sketch")
    bucket_sizes = members.groupBy("bucket").count()
    large_buckets = broadcast_if_small(
        bucket_sizes.filter(col("count") > MAX_SKETCHES_TOGETHER)
    )
    small_buckets = members.join(large_buckets, "bucket", "left_anti")
    candidates = map_groups(
        small_buckets,
        ["bucket"],
        partial(_find_sketch_candidates, near_bits),
        "bucket long, node long",
    )
    return candidates.union(
        members.join(large_buckets, "bucket", "left_semi").drop("sketch")
    )


def _find_sketch_candidates(near_bits: int, members: pa.RecordBatch) -> dict:
    sketches = np.frombuffer(
        b"".join(members["sketch"].to_numpy(zero_copy_only=False)), np.uint64
    )
    chunks = sketches.reshape(members.num_rows, -1).T
    hamming_distances = sum(
        np.bitwise_count(chunk[:, None] ^ chunk) for chunk in chunks
    )
    is_candidate = np.count_nonzero(hamming_distances <= near_bits, axis=1) > 1
    return {name: members[name].to_numpy()[is_candidate] for name in ("bucket", "node")}


def _summarise_links(nodes: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Aggregate the per-tile results into `(key, n_links, component_id)` for each node."""
    link_counts = tile_links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(tile_links.select("node", "joins"))
    node_stats = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    root = coalesce("root", "node")
    node_stats = node_stats.select(
        "key", "id", root.alias("root"), n_links.alias("n_links")
    )
    component_ids = cut_lineage(
        node_stats.groupBy("root").agg(F.min("id").alias("component_id"))
    )
    return node_stats.join(component_ids, "root").select(
        "key", "n_links", "component_id"
    )


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a float64 matrix, along with its row norms.

    Each row is scaled by a power of two to avoid overflow and underflow.
    """
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt(np.sum(matrix * matrix, axis=1))


def _make_filter_decoder(filters: Mapping[int, CapFilters]):
    """Build a UDF that returns the ids of the filters each vector passes, and its sketch."""

    @arrow_udf("filters array<long>, sketch binary")
    def decode_filters(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        sketches = np.empty((len(vectors), SKETCH_BITS // 8), np.uint8)
        for length in np.unique(lengths):
            group_rows = np.flatnonzero(lengths == length)
            for rows in np.split(
                group_rows, range(DECODE_BATCH_ROWS, len(group_rows), DECODE_BATCH_ROWS)
            ):
                matrix, norms = _rescale_vectors(vectors.take(rows))
                matched_idx, filter_ids = filters[length].passed(
                    matrix / norms[:, None]
                )
                matches.append((rows[matched_idx], filter_ids))
                sketches[rows] = filters[length].sketches(matrix)
        rows, filter_ids = map(np.concatenate, zip(*matches))
        counts = np.bincount(rows, minlength=len(vectors))
        filter_lists = to_list_array(
            filter_ids[np.argsort(rows, kind="stable")], counts
        )
        fields = [filter_lists, pa.array(map(bytes, sketches), pa.binary())]
        return pa.StructArray.from_arrays(fields, ["filters", "sketch"])

    return decode_filters


def _verify_tile(cosine: float, tile: pa.RecordBatch) -> dict:
    """Return the linked row count and smallest reachable node for each linked node in a tile.

    A pair can share many filters, so it is counted only in the first.
    """
    bucket, low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    matrix, norms = _rescale_vectors(tile["vector"])
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= cosine
    adjacency = np.triu(adjacency & ((blocks[:, None] != blocks) | (low == high)), 1)
    if adjacency.any():
        adjacency &= ~_shares_earlier_filter(tile["filters"], bucket)
        adjacency |= adjacency.T

    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    linked_rows = linked_rows[np.argsort(nodes[linked_rows])]
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)]
    roots = nodes[linked_rows][_component_roots(adjacency)]
    return {
        "node": nodes[linked_rows],
        "links": adjacency @ copies[linked_rows],
        "joins": roots,
    }


def _shares_earlier_filter(filters: pa.Array, bucket: int) -> np.ndarray:
    """Return a mask of the row pairs that share a filter with an id below `bucket`."""
    filter_ids = filters.flatten().to_numpy()
    rows = segment_ids(filters.value_lengths().to_numpy())
    is_earlier = filter_ids < bucket
    _, inverse, counts = np.unique(
        filter_ids[is_earlier], return_inverse=True, return_counts=True
    )
    is_shared = counts[inverse] > 1
    membership = np.zeros((len(filters), np.count_nonzero(counts > 1)), np.float32)
    membership[
        rows[is_earlier][is_shared], np.cumsum(counts > 1)[inverse[is_shared]] - 1
    ] = 1
    return membership @ membership.T > 0


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for row in range(len(adjacency)):
        frontier = [row] if roots[row] < 0 else []
        while len(frontier):
            roots[frontier] = row
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
