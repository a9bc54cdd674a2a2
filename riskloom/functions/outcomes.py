"""Aggregate expressions shared by reports. Counts return 0 rather than null for empty input.

If a `weight` column is given, it holds the number of loans each row represents.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when, zeroifnull

from riskloom import policy
from riskloom.functions.sqltext import quoted


def count_loans(condition: Column, weight: str | None = None) -> Column:
    """Count the loans that match the condition."""
    if weight is None:
        return count_if(condition)
    return zeroifnull(F.sum(when(condition, col(weight))))


def class_counts(label: str = policy.LABEL, weight: str | None = None) -> list[Column]:
    """Return the `goods` and `bads` count aggregates."""
    goods, bads = (count_loans(_label_equals(label, value), weight) for value in (0, 1))
    return [goods.alias("goods"), bads.alias("bads")]


def loans_and_defaults(label: str = policy.LABEL) -> list[Column]:
    """Return the `loans` and `defaults` count aggregates."""
    return [
        count("*").alias("loans"),
        count_loans(_label_equals(label, 1)).alias("defaults"),
    ]


def approved_count(cutoff: int = policy.APPROVAL_CUTOFF) -> Column:
    """Count the loans scoring at or above the cutoff, aliased as `approved`."""
    return count_loans(col("credit_score") >= cutoff).alias("approved")


def _label_equals(label: str, value: int) -> Column:
    return expr(f"{quoted(label)} = {value}")
