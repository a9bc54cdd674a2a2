"""Parse numbers and dates from loan export strings. Invalid input returns null instead of raising.

Strings are validated by regex before casting, as a failed `try_cast` costs an exception per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_substr,
    replace,
    try_to_date,
    when,
)

# ASCII digits with an optional sign, fractional part and surrounding spaces.
DECIMAL_NUMBER = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
ISSUE_MONTH = r"(?i)\A(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}\z"

# Missing-value markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "n/a",
    "N/A",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def unless_missing(text: Column) -> Column:
    """Replace any value in `NULL_TOKENS` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def decimal_text(text: Column) -> Column:
    """Return the string if it is a plain decimal number, otherwise null."""
    return when(text.rlike(DECIMAL_NUMBER), text)


def percent_text(text: Column) -> Column:
    """Strip the percent sign from a value like '13.56%' and return the decimal as a string."""
    return decimal_text(replace(text, lit("%")))


def first_digits(text: Column) -> Column:
    """Extract the first sequence of ASCII digits, or null if there is none."""
    return regexp_substr(text, lit("[0-9]+"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double: ' 12.5' gives 12.5; '12,5' and '12.5%' give null."""
    return decimal_text(text).try_cast("double")


def percent_number(text: Column) -> Column:
    """Parse a percentage without dividing by 100: '13.56%' gives 13.56."""
    return percent_text(text).try_cast("double")


def term_months(text: Column) -> Column:
    """Parse a loan term in months: ' 36 months' gives 36.0."""
    return first_digits(text).try_cast("double")


def employment_years(text: Column) -> Column:
    """Parse employment length in years: '< 1 year' is 0, '10+ years' is 10, and unknown is 0."""
    return (
        when(text.rlike(r"(?U)\A\s*10"), 10)
        .when(text.rlike(r"(?U)\A\s*< ?1"), 0)
        .otherwise(coalesce(first_digits(text).try_cast("int"), lit(0)))
    )


def issue_month(text: Column) -> Column:
    """Parse a value like 'Dec-2018' (case-insensitive) as the first day of that month."""
    return when(text.rlike(ISSUE_MONTH), try_to_date(text, "MMM-yyyy"))
