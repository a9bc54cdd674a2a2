"""Utilities for potentially large row groups: grouped maps, tiling and connected components."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import find_runs
from riskloom.session import cut_lineage, resolve_output_folder
from riskloom.sources.tables import save_parquet

OUTPUT_BATCH_ROWS = 10_000

TILE_KEYS = ("bucket", "low", "high")


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    schema_ddl: str,
) -> DataFrame:
    """Group rows by integer keys and apply `func`, which returns columns as arrays, to each group.

    The caller must bound the group size. Unlike `applyInArrow`, this packs many small groups into
    one Arrow batch, for both input and output.
    """
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def to_record_batch(results: list[Mapping[str, np.ndarray]]) -> pa.RecordBatch:
        columns = {
            name: np.concatenate([result[name] for result in results])
            for name in schema.names
        }
        return pa.RecordBatch.from_pydict(columns, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffer_size = [], 0
        for group in _iter_groups(batches, keys):
            results.append(func(group))
            buffer_size += 1 + len(results[-1][schema.names[0]])
            if buffer_size >= OUTPUT_BATCH_ROWS:
                yield to_record_batch(results)
                results, buffer_size = [], 0
        if results:
            yield to_record_batch(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema_ddl)
    )


def multi_node_buckets(members: DataFrame, size: Column) -> DataFrame:
    """Return the buckets in `(bucket, node)` rows that have multiple nodes, with their total `size`.

    Near neighbours share many buckets. Buckets with identical node sets are deduplicated to the
    one with the smallest id, so every pair keeps its first shared bucket.
    """
    node_set_hash = bit_xor(xxhash64("node")).alias("content")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("nodes"), F.sum(size).alias("size"), node_set_hash
    )
    by_node_set = buckets.where("nodes > 1").groupBy("content", "size")
    return cut_lineage(
        by_node_set.agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    )


def node_block_id(n_blocks: Column) -> Column:
    """Return the block id of a row's `node` when its bucket is hash-partitioned into `n_blocks`."""
    return pmod(xxhash64("node", "bucket"), n_blocks)


def replicate_to_tiles(members: DataFrame, n_partners: Column) -> DataFrame:
    """Replicate each row to pair its `block` with every block id below `n_partners`.

    A tile, identified by the `TILE_KEYS` columns, covers one or two blocks of a bucket.
    """
    replicated_df = members.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    )
    tile_cols = {"low": least("block", "partner"), "high": greatest("block", "partner")}
    return replicated_df.withColumns(tile_cols).drop("partner")


def connected_components(links: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node in the two-column edge list `links`.

    `root` is the smallest node in the component. Each iteration points every node at its smallest
    neighbour and rewrites every edge to follow those pointers, halving the depth of every tree.
    High-degree nodes are only aggregated, or looked up in joins that can be split to handle skew.
    """
    while True:
        src_col, dst_col = links.columns
        edges = links.where(col(src_col) != col(dst_col)).select(
            greatest(src_col, dst_col).alias("node"),
            least(src_col, dst_col).alias("parent"),
        )
        # A checkpoint would keep the plan's size estimate, whose digit count triples per iteration.
        edges = save_parquet(edges, resolve_output_folder(links.sparkSession))
        endpoints = edges.unionByName(
            edges.selectExpr("parent AS node", "NULL AS parent")
        )
        has_children = F.count("parent") < F.count("*")
        needs_update = (F.min("parent") < F.max("parent")) | has_children
        pointers = endpoints.groupBy("node").agg(
            F.min("parent").alias("root"), needs_update.alias("open")
        )
        pointers = cut_lineage(pointers.where(col("root").isNotNull()))
        roots = pointers.select("node", "root")
        if not pointers.where("open").count():
            return roots

        joined_df = edges.join(roots, "node").join(
            roots.toDF("parent", "above"), "parent", "left"
        )
        new_src = when(col("parent") == col("root"), col("node")).otherwise(col("root"))
        new_dst = coalesce("above", "parent")
        links = joined_df.select(new_src.alias("near"), new_dst.alias("far")).distinct()


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per key from a stream of batches sorted by `keys`."""
    current_key, chunks = None, []
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in keys]
        for start, count in zip(*find_runs(*key_columns)):
            key = [values[start] for values in key_columns]
            if chunks and key != current_key:
                yield pa.concat_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch.slice(start, count))
    if chunks:
        yield pa.concat_batches(chunks)
