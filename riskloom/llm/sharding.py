"""Pack documents into shards with best-fit-decreasing, keeping each group in a single shard.

Bin packing is sequential, so it runs in two stages. Groups are hashed into partitions of bounded
size (`lane`), and each lane packs its groups into chunks (`parcel`). The chunks, whose count scales
with the number of shards rather than documents, are then packed into shards in the same way.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import offsets, find_runs
from riskloom.llm.bin_packing import best_fit_decreasing, min_bin_capacity
from riskloom.llm.columns import (
    join_on_key,
    column,
    row_hash,
    temp_column_name,
    text_digest,
    text_or_empty,
)
from riskloom.llm.groups import map_groups
from riskloom.operators.frames import collect_small, create_local_df, broadcast_if_small
from riskloom.operators.ordering import running_totals
from riskloom.session import cut_lineage

RECORD_HEADER_BYTES = 8
CHUNKS_PER_SHARD = 256
MAX_CHUNKS = 2_000_000
# Each group is salted into this many cells, whose rows are counted and numbered separately.
CELLS_PER_GROUP = 1024


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    capacity: int | None = None,
    group_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lane_groups: int = 20_000,
    cell_rows: int = 50_000,
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus 8), `shard` and `slot` (zero-based position within the shard).

    Pass either `capacity`, to heuristically minimize the shard count under that byte limit, or
    `shards`, to get that many shards of nearly equal size. Rows with the same `group_col` (the text
    by default) get consecutive slots in one shard. An oversized group gets its own shard.

    A null text or group is treated as empty. Ids only order rows within a group, so they may be
    null or duplicated, and each duplicate row gets its own slot. The result is deterministic. With
    fewer groups than shards, the last shards stay empty. Empty input gives an empty result.
    `cell_rows` limits how many rows of a group are numbered together without affecting the result.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity."
        )
    size = (octet_length(text_or_empty(text_col)) + RECORD_HEADER_BYTES).cast("long")
    # Texts vary within an explicit group, so salting on them splits it even if its ids are null or
    # all equal.
    salt_cols = [column(id_col), *([text_or_empty(text_col)] if group_col else [])]
    salt = pmod(xxhash64(*salt_cols), lit(CELLS_PER_GROUP))
    cell_key = struct(
        text_digest(group_col or text_col).alias("group"), salt.alias("salt")
    )
    cells = docs.select(cell_key.alias("key"), size.alias("bytes")).groupBy("key")
    cells = cut_lineage(
        cells.agg(F.sum("bytes").alias("bytes"), count("*").alias("rows"))
    )

    stats = cells.agg(count("*"), F.sum("bytes"), F.max("rows")).first()
    num_cells, total_bytes, largest_cell_rows = (value or 0 for value in stats)
    chunk_bytes = (
        capacity or total_bytes // min(shards * CHUNKS_PER_SHARD, MAX_CHUNKS // 4) + 1
    )
    num_lanes = min(num_cells // lane_groups + 1, MAX_CHUNKS // 4)
    lane_cells = cells.select("key.*", "bytes", "rows")
    lane_cells = lane_cells.withColumn("lane", pmod(xxhash64("group"), lit(num_lanes)))
    schema = "group binary, salt long, bytes long, rows long, lane long, parcel long, offset long"
    packed = cut_lineage(
        map_groups(lane_cells, ["lane"], partial(_pack_lane, chunk_bytes), schema)
    )

    key_col = temp_column_name(docs, "cell")
    assignments = packed.join(
        broadcast(_pack_chunks(packed, shards, capacity)), ["lane", "parcel"]
    )
    first_slot = (col("first_slot") + col("offset")).alias("slot")
    assignment_cols = struct("group", "salt").alias("key"), "shard", first_slot
    keyed_docs = docs.withColumns({key_col: cell_key, "size": size})
    tiebreaker = row_hash(docs, group_col or text_col, "size", "shard", "slot")
    sort_key = struct(column(id_col).alias("id"), tiebreaker.alias("tie"))
    if largest_cell_rows <= cell_rows:
        return _assign_slots(
            join_on_key(keyed_docs, key_col, assignments.select(*assignment_cols)),
            key_col,
            sort_key,
        )

    skewed_cells = broadcast_if_small(
        assignments.filter(col("rows") > cell_rows).select(*assignment_cols)
    )
    unskewed_docs = keyed_docs.join(
        skewed_cells.select(col("key").alias(key_col)), key_col, "left_anti"
    )
    numbered_docs = _assign_slots(
        join_on_key(unskewed_docs, key_col, assignments.select(*assignment_cols)),
        key_col,
        sort_key,
    )
    skewed_docs = join_on_key(keyed_docs, key_col, skewed_cells, "inner")
    return numbered_docs.union(
        _assign_slots_in_skewed_cells(skewed_docs, key_col, sort_key, cell_rows)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, one Parquet file per shard in slot order."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _assign_slots(df: DataFrame, key_col: str, sort_key: Column) -> DataFrame:
    """Add each row's offset within its cell to `slot`, then drop `key_col`."""
    row_offset = row_number().over(Window.partitionBy(key_col).orderBy(sort_key)) - 1
    return df.withColumn("slot", col("slot") + row_offset).drop(key_col)


def _assign_slots_in_skewed_cells(
    df: DataFrame, key_col: str, sort_key: Column, rows_per_split: int
) -> DataFrame:
    """Assign slots like `_assign_slots`, for cells that are too large for a single task.

    Salting cannot separate identical rows, so they are counted on the map side, assigned a range
    of slots, and exploded back into rows in splits of at most `rows_per_split`.
    """
    row = struct(*map(column, df.drop(key_col).columns)).alias("row")
    nested = df.select(col(key_col).alias("cell"), sort_key.alias("order"), row)
    slot_ranges = running_totals(
        nested.groupBy(nested.columns).count(), ["order"], ["count"], ["cell"]
    )
    starts_expr = f"explode(sequence(cum_count - count, cum_count - 1, {rows_per_split}L)) AS start"
    # An explicit partition count stops AQE from coalescing these few small rows again.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = slot_ranges.selectExpr("*", starts_expr).repartition(
        num_partitions, "cell", "start"
    )
    offsets_expr = f"explode(sequence(start, least(start + {rows_per_split}, cum_count) - 1)) AS before"
    row_with_slot = col("row").withField("slot", col("row.slot") + col("before"))
    return (
        splits.selectExpr("row", offsets_expr)
        .withColumn("row", row_with_slot)
        .select("row.*")
    )


def _pack_lane(parcel_bytes: int, lane: pa.RecordBatch) -> dict:
    """Pack a lane's groups, giving each cell a chunk id (`parcel`) and row offset in that chunk."""
    lane = lane.sort_by([("group", "ascending"), ("salt", "ascending")])
    cells = {
        name: lane[name].to_numpy(zero_copy_only=False) for name in lane.schema.names
    }
    starts, counts = find_runs(cells["group"])
    group_sizes = np.add.reduceat(cells["bytes"], starts)
    chunk_ids = np.repeat(best_fit_decreasing(group_sizes, parcel_bytes), counts)
    return {
        **cells,
        "parcel": chunk_ids,
        "offset": _row_offsets_in_bin(chunk_ids, cells["rows"]),
    }


def _pack_chunks(
    packed: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Pack chunks into shards on the driver and return `(lane, parcel, shard, first_slot)`."""
    totals = packed.groupBy("lane", "parcel").agg(F.sum("bytes"), F.sum("rows"))
    chunks = sorted(collect_small(totals, "parcels", MAX_CHUNKS))
    lane_ids, chunk_ids, sizes, row_counts = np.array(chunks, np.int64).reshape(-1, 4).T
    shard_ids = best_fit_decreasing(
        sizes, capacity or min_bin_capacity(sizes, shards), shards
    )
    assignments = np.column_stack(
        [lane_ids, chunk_ids, shard_ids, _row_offsets_in_bin(shard_ids, row_counts)]
    ).tolist()
    schema = "lane long, parcel long, shard int, first_slot long"
    return create_local_df(packed.sparkSession, assignments, schema)


def _row_offsets_in_bin(bins: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of `row_counts` within each bin."""
    order = np.argsort(bins, kind="stable")
    starts, counts = find_runs(bins[order])
    prefix_sums = offsets(row_counts[order])[:-1]
    row_offsets = np.empty_like(prefix_sums)
    row_offsets[order] = prefix_sums - np.repeat(prefix_sums[starts], counts)
    return row_offsets
