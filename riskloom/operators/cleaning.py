"""Filter and label closed loans, drop sparse columns and impute missing values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, ifnull, lit

from riskloom import policy
from riskloom.functions.loans import default_flag, is_closed
from riskloom.functions.sqltext import as_number, quoted
from riskloom.operators.features import coerce_numbers
from riskloom.operators.frames import (
    create_local_df,
    melt_text,
    numeric_columns,
    require_columns,
)
from riskloom.operators.quantiles import Distributions
from riskloom.session import run_concurrently


def closed_loans(raw_df: DataFrame) -> DataFrame:
    """Return loans with a known outcome, labelled 1 if defaulted and 0 if repaid."""
    require_columns(raw_df, ["loan_status"])
    status = col("loan_status")
    return raw_df.filter(is_closed(status)).withColumn(
        policy.LABEL, default_flag(status)
    )


def open_loans(raw_df: DataFrame) -> DataFrame:
    """Return loans that are still being repaid on time."""
    require_columns(raw_df, ["loan_status"])
    return raw_df.filter(col("loan_status") == policy.OPEN_STATUS)


def modelling_columns(
    loans: DataFrame, columns: Sequence[str] = policy.LOAN_COLUMNS
) -> DataFrame:
    """Select the key, `columns`, the label and the pass-through report columns, where present."""
    selected_cols = (policy.KEY, *columns, policy.LABEL, *policy.CARRIED_COLUMNS)
    return loans.selectExpr(
        *(quoted(name) for name in selected_cols if name in loans.columns)
    )


def missing_value_conditions(df: DataFrame) -> dict[str, str]:
    """Return a SQL predicate per column that matches null or NaN, but not empty strings."""
    return {
        name: f"{as_number(name) if dtype in ('float', 'double') else quoted(name)} IS NULL"
        for name, dtype in df.dtypes
    }


@dataclass(frozen=True)
class ColumnRule:
    """Cleaning rule for one column. `fill` is the median if numeric, else the mode as a string."""

    column: str
    missing: int
    rows: int
    dropped: bool
    fill: float | str | None


@dataclass(frozen=True)
class CleaningRules:
    """Fitted cleaning rules that can be applied to the training data or to new loans."""

    rules: tuple[ColumnRule, ...]

    @property
    def dropped(self) -> list[str]:
        """The columns dropped for having too many missing values."""
        return [rule.column for rule in self.rules if rule.dropped]

    def apply(self, loans: DataFrame) -> DataFrame:
        """Drop sparse columns and impute missing values.

        Numeric columns are cast to double so that a median such as 2.5 is not truncated. A column
        that was numeric at fit time may arrive as a string, or vice versa.
        """
        fills = {
            rule.column: rule.fill
            for rule in self.rules
            if rule.column in loans.columns
        }
        medians = {
            name: fill for name, fill in fills.items() if isinstance(fill, float)
        }
        modes = {name: fill for name, fill in fills.items() if isinstance(fill, str)}
        dtypes = dict(loans.dtypes) | dict.fromkeys(numeric_columns(loans), "string")
        imputed_cols = {}
        for name, median in medians.items():
            imputed_cols[name] = ifnull(expr(as_number(name)), lit(median))
        for name, mode in modes.items():
            text = col(quoted(name)).cast("string")
            imputed_cols[name] = ifnull(text, lit(mode)).cast(dtypes[name])
        return coerce_numbers(loans.drop(*self.dropped), medians).withColumns(
            imputed_cols
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame, which is empty if they were fitted on empty input."""
        rows = [
            (
                rule.column,
                rule.missing,
                rule.missing / rule.rows,
                rule.dropped,
                rule.fill if isinstance(rule.fill, float) else None,
                rule.fill if isinstance(rule.fill, str) else None,
            )
            for rule in self.rules
            if rule.rows
        ]
        schema = """column_name string, missing bigint, missing_share double, dropped boolean,
            fill_number double, fill_text string"""
        return create_local_df(spark, rows, schema)


def fit_cleaning(
    loans: DataFrame,
    columns: Sequence[str] = policy.LOAN_COLUMNS,
    max_missing_share: float = policy.MAX_MISSING_SHARE,
) -> CleaningRules:
    """Determine which of `columns` to drop and compute imputation values for the rest.

    A column is dropped if strictly more than `max_missing_share` of its values are missing. Numeric
    columns are imputed with the exact median and all others with the mode. Columns absent from
    `loans` are skipped. The number of scans does not depend on the number of columns.
    """
    return fit_cleaning_and_caps(loans, {}, columns, max_missing_share)[0]


def fit_cleaning_and_caps(
    loans: DataFrame,
    cap_quantiles: Mapping[str, float],
    columns: Sequence[str] = policy.LOAN_COLUMNS,
    max_missing_share: float = policy.MAX_MISSING_SHARE,
) -> tuple[CleaningRules, dict[str, float]]:
    """Fit cleaning rules as in `fit_cleaning` and compute outlier caps in the same scans.

    Each cap is the exact quantile specified in `cap_quantiles`, including imputed values. Dropped,
    empty and non-numeric columns get no cap.
    """
    present_cols = [name for name in columns if name in loans.columns]
    all_numeric_cols = set(numeric_columns(loans))
    numeric_cols = [name for name in present_cols if name in all_numeric_cols]
    non_numeric_cols = [name for name in present_cols if name not in all_numeric_cols]
    (median_rules, caps), mode_rules = run_concurrently(
        loans.sparkSession,
        lambda: _median_rules(loans, numeric_cols, max_missing_share, cap_quantiles),
        lambda: _mode_rules(loans, non_numeric_cols, max_missing_share),
    )
    rules = sorted(
        median_rules + mode_rules, key=lambda rule: present_cols.index(rule.column)
    )
    return CleaningRules(tuple(rules)), caps


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode as a string. Ties resolve to the lowest value in code-point order.

    Unlike Spark's `mode`, this never holds all of a column's distinct values in one task.
    """
    counts_df = (
        melt_text(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
    )
    modes_df = counts_df.groupBy("position").agg(
        expr("min(struct(-count, value)).value")
    )
    return {columns[position]: value for position, value in modes_df.collect()}


def _median_rules(
    df: DataFrame,
    columns: Sequence[str],
    max_missing_share: float,
    cap_quantiles: Mapping[str, float],
) -> tuple[list[ColumnRule], dict[str, float]]:
    if not columns:
        return [], {}
    stats = Distributions(df, columns)
    n_rows = stats[columns[0]].count + stats[columns[0]].missing
    retained_cols = [
        name
        for name in columns
        if not _is_too_sparse(stats[name].missing, n_rows, max_missing_share)
    ]
    missing_counts = {name: stats[name].missing for name in columns}
    medians = stats.fill_with_medians(retained_cols, cap_quantiles)
    rules = [
        ColumnRule(
            name,
            missing_counts[name],
            n_rows,
            name not in retained_cols,
            medians.get(name),
        )
        for name in columns
    ]
    capped_cols = [name for name in cap_quantiles if medians.get(name) is not None]
    return rules, {
        name: stats.quantiles([name], [cap_quantiles[name]])[name][0]
        for name in capped_cols
    }


def _mode_rules(
    df: DataFrame, columns: Sequence[str], max_missing_share: float
) -> list[ColumnRule]:
    if not columns:
        return []
    # Count missing values first to avoid shuffling sparse free-text columns.
    is_missing = missing_value_conditions(df)
    n_rows, *missing_counts = df.selectExpr(
        "count(*)", *(f"count_if({is_missing[c]})" for c in columns)
    ).first()
    retained_cols = [
        name
        for name, n_missing in zip(columns, missing_counts)
        if not _is_too_sparse(n_missing, n_rows, max_missing_share)
    ]
    modes = column_modes(df, retained_cols)
    return [
        ColumnRule(name, n_missing, n_rows, name not in retained_cols, modes.get(name))
        for name, n_missing in zip(columns, missing_counts)
    ]


def _is_too_sparse(n_missing: int, n_rows: int, max_missing_share: float) -> bool:
    return n_rows > 0 and n_missing / n_rows > max_missing_share
