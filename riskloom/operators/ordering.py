"""Distributed running totals and row numbers.

A window over a whole table, or over one large group, runs in a single task. To avoid this, rows
are range-partitioned and split into ordered blocks, which also splits skewed groups. Each block is
processed independently using offsets from the preceding blocks. The ordered rows are checkpointed
because range boundaries are sampled and can differ between evaluations of the same plan.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    max_by,
    monotonically_increasing_id,
    shiftright,
)

from riskloom.operators.frames import create_local_df
from riskloom.session import cut_lineage

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
ROW_BITS = 33

# A window spans at most `2**BLOCK_BITS` rows.
BLOCK_BITS = 16


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    measures: Sequence[str],
    by: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative and total sums of `measures` within each `by` group, sorted by `order_by`.

    The `order_by` columns must be unique within a group, as after a `groupBy`. For each measure
    `m`, adds `cum_m` (including the current row) and `total_m`. For each column `c` in `previous`,
    adds `previous_c`, its value in the preceding row.
    """
    ordered = _with_ordered_id(df, order_by, by).withColumn(
        "_block", shiftright("_id", BLOCK_BITS)
    )
    ordered = ordered.withColumns({f"_last_{name}": col(name) for name in previous})
    offsets = _compute_block_offsets(ordered, measures, by, previous)

    block_window = Window.partitionBy("_block", *by).orderBy("_id")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {
        **{f"cum_{name}": F.sum(name).over(running_window) for name in measures},
        **{
            f"total_{name}": F.max(f"_all_{name}").over(running_window)
            for name in measures
        },
        **{
            f"previous_{name}": lag(f"_last_{name}").over(block_window)
            for name in previous
        },
    }
    return (
        ordered.unionByName(offsets, allowMissingColumns=True)
        .withColumns(new_cols)
        .filter("_id IS NOT NULL")
        .select(*df.columns, *new_cols)
    )


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[str] = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start`, sorted by `order_by` if given.

    Without `order_by`, rows are not shuffled. In both cases the numbers are stable across actions.
    """
    ordered = _with_ordered_id(df, order_by).withColumn(
        "_part", shiftright("_id", ROW_BITS)
    )

    # Safe to collect: one row per partition is less than the metadata Spark keeps for each task.
    partition_sizes = dict(sorted(ordered.groupBy("_part").count().collect()))
    offset_rows = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=start)
    )
    offsets = create_local_df(
        df.sparkSession, offset_rows, "_part bigint, _first bigint"
    )
    row_number = col("_first") + col("_id") % 2**ROW_BITS
    numbered = ordered.join(broadcast(offsets), "_part").withColumn(name, row_number)
    return numbered.drop("_part", "_id", "_first")


def _with_ordered_id(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a stable, non-consecutive `_id` that increases with `order_by` within each group."""
    if order_by:
        # Omitting the group keys makes the sort much faster. Groups may interleave in a partition.
        df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(*order_by)
    return cut_lineage(df.withColumn("_id", monotonically_increasing_id()))


def _compute_block_offsets(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str], previous: Sequence[str]
) -> DataFrame:
    """Build one offset row per group and block with the preceding blocks' sums and last values.

    Offset rows have no `_id`, so they sort first and can be added with a union instead of a join.
    """
    last_value_cols = [f"_last_{name}" for name in previous]
    block_totals = rows.groupBy(*by, "_block").agg(
        *(F.sum(name).alias(name) for name in measures),
        *(max_by(name, "_id").alias(name) for name in last_value_cols),
    )
    group_window = Window.partitionBy(*by).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_totals.select(
        *by,
        "_block",
        *(F.sum(name).over(preceding_window).alias(name) for name in measures),
        *(F.sum(name).over(full_window).alias(f"_all_{name}") for name in measures),
        *(lag(name).over(group_window).alias(name) for name in last_value_cols),
    )
