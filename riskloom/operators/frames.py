"""DataFrame helpers for reshaping, building local tables, and size-checked collect or broadcast."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, rank, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from riskloom.errors import MissingInputError, TooManyRowsError
from riskloom.functions.sqltext import as_number, quoted
from riskloom.session import cut_lineage

MAX_COLLECTED_ROWS = 100_000
MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64


def numeric_columns(df: DataFrame, without: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding those in `without`."""
    excluded_cols = set(without)
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name not in excluded_cols]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `MissingInputError` listing any required columns that are missing from `df`."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise MissingInputError(
            f"The input lacks the required columns: {', '.join(missing_cols)}"
        )


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing_cols else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in column_types.items()
        )
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `(position, value)` rows so that one aggregation covers them all.

    Values are doubles, with NaN converted to null. `position` indexes `columns` and is faster to
    group by than a name; `name_at` maps it back to the name.
    """
    return _melt(df, [as_number(name) for name in columns], "double", keep)


def melt_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like `melt_numbers`, but cast the values to strings."""
    return _melt(df, [f"string({quoted(name)})" for name in columns], "string", keep)


def name_at(names: Sequence[str], position_col: str = "position") -> Column:
    """Map an unpivoted position back to its column name."""
    return lit(list(names)).cast("array<string>")[col(position_col)]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect all rows to the driver. Above `limit` rows, raise an error rather than truncate."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"Expected at most {limit:,} rows of {description}.")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a join side that grows with the data only if its measured size is small enough.

    Otherwise, hint a sort-merge join. Both sides are then reshuffled, which lets AQE split skewed
    keys. It could not do so if this side came directly from an aggregation.
    """
    df = cut_lineage(df)
    (size_bytes,) = df.selectExpr(
        f"sum({ROW_OVERHEAD_BYTES} + octet_length(string(struct(*))))"
    ).first()
    return (
        broadcast(df) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else df.hint("merge")
    )


def fill_missing_counts(
    slots: DataFrame, agg_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join aggregates onto the local table `slots`, filling missing counts with 0.

    `agg_df` must be grouped by `join_keys` that only take values found in `slots`. This bounds its
    size regardless of data volume, so it is safe to broadcast.
    """
    count_cols = [
        name
        for name, dtype in agg_df.dtypes
        if dtype == "bigint" and name not in join_keys
    ]
    return slots.join(broadcast(agg_df), list(join_keys), "left").fillna(0, count_cols)


def window_total(measure: Column | str, *partition_cols: str) -> Column:
    """Sum `measure` over each window partition, which must be small enough for one task."""
    return F.sum(measure).over(Window.partitionBy(*partition_cols))


def window_rank(measure: str, *partition_cols: str) -> Column:
    """Rank by descending `measure` in each window partition, which must fit in one task."""
    return rank().over(Window.partitionBy(*partition_cols).orderBy(desc(measure)))


def rank_categories(
    df: DataFrame,
    measure: str,
    partition_cols: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Add `sort_rank`, as `window_rank` would, to one row per category at any cardinality.

    If `total` is given, also add a column of that name with the sum of the measure. The window runs
    only over the measure's distinct values, which stay few: `n` rows yield fewer than `sqrt(2n)`
    distinct counts, even if nearly every row is its own category.
    """
    df = cut_lineage(df)
    join_key = struct(*partition_cols, measure).alias("_level")
    ties_df = df.groupBy(*partition_cols, measure).agg(count("*").alias("_ties"))
    descending_window = Window.partitionBy(*partition_cols).orderBy(desc(measure))
    n_higher = F.sum("_ties").over(descending_window) - col("_ties")
    new_cols = [(n_higher + 1).cast("int").alias("sort_rank")]
    if total:
        new_cols.append(
            window_total(col(measure) * col("_ties"), *partition_cols).alias(total)
        )
    return (
        df.select("*", join_key)
        .join(ties_df.select(join_key, *new_cols), "_level")
        .drop("_level")
    )


def _melt(
    df: DataFrame, value_exprs: Sequence[str], kind: str, keep: Sequence[str]
) -> DataFrame:
    array_sql = f"CAST(array({', '.join(value_exprs)}) AS array<{kind}>)"
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({array_sql}) AS (position, value)"
    )
