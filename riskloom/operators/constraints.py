"""Database-style constraint checks and audits for the loan and score tables.

Parquet does not enforce constraints, so loads reject invalid rows themselves, and the audit counts
violations before loading. Both use the checks defined here.
"""

import re
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    stack,
    when,
    zeroifnull,
)

from riskloom import policy
from riskloom.functions.numbers import nan_to_null
from riskloom.functions.sqltext import as_number, double_literal
from riskloom.operators.frames import numeric_columns
from riskloom.schemas import LOAN_TABLE, LOAN_TEXT_WIDTHS

# Maps (column, rule) to a condition that is true for rows violating the rule.
Checks = Mapping[tuple[str, str], Column]


def size_checks(loans: DataFrame) -> Checks:
    """Build loan table checks for maximum string length and decimal overflow after rounding."""
    checks = {
        (name, "width"): expr(f"length({name}) > {width}")
        for name, width in LOAN_TEXT_WIDTHS.items()
        if name in loans.columns
    }
    for name in numeric_columns(loans):
        if decimal_match := re.fullmatch(
            r"decimal\((\d+),(\d+)\)", LOAN_TABLE.get(name, "")
        ):
            precision, scale = map(int, decimal_match.groups())
            limit = float((10**precision - Decimal("0.5")).scaleb(-scale))
            checks[name, "range"] = expr(
                f"abs({as_number(name)}) >= {double_literal(limit)}"
            )
    return checks


def key_check() -> Checks:
    """Build the NOT NULL check for the loan key."""
    return {(policy.KEY, "not_null"): col(policy.KEY).isNull()}


def prediction_checks() -> Checks:
    """Build checks for a null loan key and a probability that is missing or outside [0, 1]."""
    probability = nan_to_null("predicted_proba")
    return {
        **key_check(),
        ("predicted_proba", "not_null"): probability.isNull(),
        ("predicted_proba", "range"): ~probability.between(0, 1),
    }


def first_violation(checks: Checks) -> Column:
    """Return each row's first failed check, such as 'grade: width', or null if all checks pass."""
    return coalesce(
        *(when(violated, ": ".join(rule)) for rule, violated in checks.items())
    )


def constraint_audit(
    raw_df: DataFrame, predictions: DataFrame, loans: DataFrame
) -> DataFrame:
    """Count the incoming loan and prediction rows that violate each constraint."""
    audits = [
        audit_rows(raw_df, "raw_loans", {**key_check(), **size_checks(raw_df)}),
        audit_unique(raw_df, "raw_loans", policy.KEY),
        audit_rows(predictions, "model_predictions", prediction_checks()),
        audit_foreign_key(predictions, "model_predictions", policy.KEY, loans),
    ]
    return reduce(DataFrame.unionByName, audits)


def audit_rows(df: DataFrame, table: str, checks: Checks) -> DataFrame:
    """Count the rows that fail each check, in a single scan."""
    return _audit(
        df, table, {rule: count_if(violated) for rule, violated in checks.items()}
    )


def audit_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Count the rows whose non-null value in `column` occurs more than once."""
    duplicates_df = _rows_per_value(df, column).filter(col("count") > 1)
    return _audit(
        duplicates_df, table, {(column, "unique"): zeroifnull(F.sum("count"))}
    )


def audit_foreign_key(
    df: DataFrame, table: str, column: str, parent_df: DataFrame
) -> DataFrame:
    """Count the rows whose key is not in `parent_df`. Aggregating first avoids a skewed join."""
    orphans_df = _rows_per_value(df, column).join(parent_df, column, "left_anti")
    return _audit(
        orphans_df, table, {(column, "foreign_key"): zeroifnull(F.sum("count"))}
    )


def _rows_per_value(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNotNull()).groupBy(column).count()


def _audit(
    df: DataFrame, table: str, counts: Mapping[tuple[str, str], Column]
) -> DataFrame:
    stack_args = [
        arg for rule, count in counts.items() for arg in (*map(lit, rule), count)
    ]
    stacked = stack(lit(len(counts)), *stack_args).alias(
        "column_name", "rule", "violations"
    )
    return df.select(stacked).select(lit(table).alias("table_name"), "*")
