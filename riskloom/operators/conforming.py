"""Conform raw loans and predictions to the table schemas: cast, validate and upsert."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from riskloom import policy
from riskloom.functions.numbers import nan_to_null
from riskloom.functions.parsing import (
    decimal_text,
    first_digits,
    issue_month,
    percent_text,
)
from riskloom.operators.constraints import (
    Checks,
    first_violation,
    key_check,
    prediction_checks,
    size_checks,
)
from riskloom.operators.frames import broadcast_if_small
from riskloom.schemas import LOAN_TABLE, LOAN_TEXT_WIDTHS
from riskloom.session import cut_lineage, resolve_output_folder
from riskloom.sources.tables import save_parquet

# Parsers for string columns that are not plain numbers.
TEXT_PARSERS = {"term": first_digits, "int_rate": percent_text, "issue_d": issue_month}

# Columns that a later export may update on an existing loan.
RESTATED_COLUMNS = ("loan_status", "bad_loan", "total_pymnt", "last_pymnt_amnt")


class ValidationResult(NamedTuple):
    """Incoming rows split into accepted rows to load and rejected rows with a `reason`."""

    accepted: DataFrame
    rejected: DataFrame


def cast_loans(closed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast closed loans to the loan table schema and append `extra_cols`.

    Numbers round half away from zero. Missing, unparseable or overflowing values become null.
    """
    source_exprs = dict.fromkeys(LOAN_TABLE, lit(None)) | _source_expressions(closed_df)
    typed_cols = (
        source_exprs[name].try_cast(dtype).alias(name)
        for name, dtype in LOAN_TABLE.items()
    )
    return closed_df.select(*typed_cols, *extra_cols)


def validate_loans(closed_df: DataFrame) -> ValidationResult:
    """Cast and deduplicate loans, rejecting raw rows that fail a check or conflict on the same key.

    Rows that are identical after casting count as one. Each loan is aggregated map-side to its min
    and max row, so a single shuffle is enough and skewed keys add no extra cost.
    """
    key = policy.KEY
    checks = {**key_check(), **size_checks(closed_df), **_conversion_checks(closed_df)}
    violation = first_violation(checks)
    min_row, max_row = (agg_func(struct(*LOAN_TABLE)) for agg_func in (F.min, F.max))
    loans_by_key = cast_loans(closed_df.filter(violation.isNull())).groupBy(key)
    deduped_df = loans_by_key.agg(
        min_row.alias("row"), (min_row != max_row).alias("_disputed")
    )
    deduped_df = deduped_df.select("row.*", "_disputed")
    deduped_df = save_parquet(deduped_df, resolve_output_folder(closed_df.sparkSession))

    conflicts_df = broadcast_if_small(
        deduped_df.filter("_disputed").select(key, "_disputed")
    )
    reason = coalesce(violation, when(col("_disputed"), f"{key}: unique"))
    checked_df = closed_df.join(conflicts_df, key, "left").withColumn("reason", reason)
    return ValidationResult(
        accepted=deduped_df.filter("NOT _disputed").drop("_disputed"),
        rejected=checked_df.filter(col("reason").isNotNull()).drop("_disputed"),
    )


def validate_predictions(predictions: DataFrame, loans: DataFrame) -> ValidationResult:
    """Deduplicate predictions and reject those with an invalid probability or no matching loan."""
    loan_keys_df = loans.select(policy.KEY, lit(True).alias("_booked"))
    checks = {
        **prediction_checks(),
        (policy.KEY, "foreign_key"): col("_booked").isNull(),
    }
    checked_df = cut_lineage(
        predictions.distinct()
        .join(loan_keys_df, policy.KEY, "left")
        .withColumn("reason", first_violation(checks))
        .drop("_booked")
    )
    is_valid = col("reason").isNull()
    return ValidationResult(
        checked_df.filter(is_valid).drop("reason"), checked_df.filter(~is_valid)
    )


def merge_loans(loans: DataFrame, closed_df: DataFrame) -> DataFrame:
    """Upsert the latest version of each exported loan into `loans` and add a `merge_action` column.

    Ties on `exported_at` are broken by higher payments, then in favour of a default. Existing loans
    update only `RESTATED_COLUMNS`. New loans are inserted, with null for values that do not fit the
    schema.
    """
    key = policy.KEY
    order_cols = ("exported_at", "total_pymnt", "last_pymnt_amnt", "bad_loan")
    other_cols = [name for name in LOAN_TABLE if name not in (key, *order_cols)]
    length_checked_cols = {
        name: expr(f"IF(length({name}) <= {width}, {name}, NULL)")
        for name, width in LOAN_TEXT_WIDTHS.items()
    }
    updates_df = (
        cast_loans(closed_df, "exported_at")
        .withColumns(length_checked_cols)
        .groupBy(key)
        .agg(F.max(struct(*order_cols, *other_cols)).alias("new"))
    )

    def build_merge_expr(name: str) -> str:
        if name in RESTATED_COLUMNS:
            return f"IF(new IS NULL, {name}, new.{name}) AS {name}"
        if name in LOAN_TABLE and name != key:
            return f"IF(_booked, {name}, new.{name}) AS {name}"
        if name == "created_at":
            return "IF(_booked, created_at, localtimestamp()) AS created_at"
        return name

    is_unchanged = " AND ".join(f"{name} <=> new.{name}" for name in RESTATED_COLUMNS)
    action = f"""CASE WHEN _booked IS NULL THEN 'inserted'
        WHEN new IS NULL OR ({is_unchanged}) THEN 'unchanged' ELSE 'updated' END AS merge_action"""
    joined_df = loans.withColumn("_booked", lit(True)).join(updates_df, key, "full")
    return joined_df.selectExpr(
        *(build_merge_expr(name) for name in loans.drop("merge_action").columns), action
    )


def _source_expressions(closed_df: DataFrame) -> dict[str, Column]:
    """Return the expression to cast for each loan table column present in the input."""
    source_exprs = {}
    for name, dtype in closed_df.dtypes:
        target_dtype = LOAN_TABLE.get(name)
        if target_dtype is None:
            continue
        value = col(name)
        if dtype == "string" and target_dtype != "string":
            value = TEXT_PARSERS.get(name, decimal_text)(value)
        elif dtype in ("float", "double"):
            value = nan_to_null(F.round(value) if target_dtype == "int" else value)
        source_exprs[name] = value
    return source_exprs


def _conversion_checks(closed_df: DataFrame) -> Checks:
    """Build overflow checks for parsed strings and integers, which `size_checks` does not cover."""
    cast_cols = [
        name
        for name, dtype in closed_df.dtypes
        if LOAN_TABLE.get(name, dtype) != dtype
        and (dtype == "string" or LOAN_TABLE[name] == "int")
    ]
    return {
        (name, "range"): value.try_cast(LOAN_TABLE[name]).isNull() & value.isNotNull()
        for name, value in _source_expressions(
            closed_df.select(*cast_cols).drop("issue_d")
        ).items()
    }
