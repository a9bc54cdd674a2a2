"""Helpers for hashing rows and adding result columns without affecting other columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, sha2, substring, unhex, when, xxhash64

from riskloom.functions.sqltext import quoted

SPANS_TYPE = "array<struct<start: int, end: int>>"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def text_digest(name: str) -> Column:
    """Compute a 128-bit digest so that duplicates can be found without shuffling the full text."""
    return unhex(substring(sha2(text_or_empty(name), 256), 1, 32))


def row_hash(df: DataFrame, *excluded_cols: str) -> Column:
    """Hash all columns except `excluded_cols`, for use as a deterministic tiebreaker."""
    included_cols = [column(name) for name in df.columns if name not in excluded_cols]
    return xxhash64(lit(0), *hash_inputs(included_cols))


def hash_inputs(cols: Sequence[Column]) -> list[Column]:
    """Cast columns to strings and append null positions, since Spark's hashes skip nulls."""
    null_positions = (when(col.isNull(), index) for index, col in enumerate(cols))
    return [*(col.cast("string") for col in cols), *null_positions]


def temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, prepending underscores until it is unique in `df`."""
    name = f"_{name}"
    return temp_column_name(df, name) if name in map(str.lower, df.columns) else name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` to `df` as a top-level column."""
    struct_col = temp_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def join_on_key(
    df: DataFrame, join_key: Column | str, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df` on its `key` column, adding the remaining lookup columns.

    A computed join key is projected to a column first to avoid shuffling its inputs unnecessarily.
    """
    if isinstance(join_key, Column):
        left_key = temp_column_name(df, "own_key")
        return join_on_key(
            df.withColumn(left_key, join_key), left_key, lookup_df, how
        ).drop(left_key)
    right_key = temp_column_name(df, "key")
    struct_col = temp_column_name(df, "facts")
    value_cols = [name for name in lookup_df.columns if name != "key"]
    packed_df = lookup_df.select(
        F.col("key").alias(right_key), F.struct(*value_cols).alias(struct_col)
    )
    joined_df = df.join(packed_df, column(join_key) == F.col(right_key), how)
    return with_fields(joined_df, F.col(struct_col)).drop(right_key, struct_col)
