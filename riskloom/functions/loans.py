"""Loan status flags, and the income and month grouping keys used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, isnan, lit, to_date, trunc, when

from riskloom import policy

# (label, exclusive upper bound) for each income band; the top band is open-ended.
INCOME_BANDS = (
    ("< 25k", 25_000),
    ("25k - 50k", 50_000),
    ("50k - 75k", 75_000),
    ("75k - 100k", 100_000),
)
TOP_INCOME_BAND = "100k+"


def is_closed(status: Column) -> Column:
    """Return whether the loan has a final outcome."""
    return status.isin(policy.GOOD_STATUS, policy.BAD_STATUS)


def default_flag(status: Column) -> Column:
    """Return 1 for a charged-off loan and 0 otherwise."""
    return status.eqNullSafe(policy.BAD_STATUS).cast("int")


def income_band(income: Column) -> Column:
    """Bucket annual income into contiguous bands. Null or NaN income returns null."""
    band = when(income.isNull() | isnan(income), lit(None))
    for label, upper_bound in INCOME_BANDS:
        band = band.when(income < upper_bound, label)
    return band.otherwise(TOP_INCOME_BAND)


def ledger_income_band(income: Column) -> Column:
    """Bucket annual income using the ledger report's legacy band definitions.

    The middle bands have inclusive integer upper bounds such as 49,999. Unmatched values,
    including 49,999.50 and missing incomes, fall through to the top band.
    """
    label, lower_bound = INCOME_BANDS[0]
    band = when(income < lower_bound, label)
    for label, upper_bound in INCOME_BANDS[1:]:
        band = band.when(income.between(lower_bound, upper_bound - 1), label)
        lower_bound = upper_bound
    return band.otherwise(TOP_INCOME_BAND)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to its month, a cheaper grouping key than a string."""
    return trunc(to_date(date_col), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a year-month string, e.g. '2018-12'."""
    return date_format(date_col, "yyyy-MM")
