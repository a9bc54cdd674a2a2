"""Data profiling: table shape, missing values, value counts and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    stddev_samp,
)

from riskloom import policy
from riskloom.functions.outcomes import loans_and_defaults
from riskloom.functions.parsing import decimal_number, percent_number
from riskloom.functions.sqltext import quoted
from riskloom.operators.cleaning import missing_value_conditions
from riskloom.operators.frames import (
    create_local_df,
    melt_numbers,
    melt_text,
    name_at,
    rank_categories,
    window_rank,
    fill_missing_counts,
)
from riskloom.operators.quantiles import exact_quantiles, grouped_quantiles

# String-to-number parsers, keyed by format name.
NUMERIC_PARSERS = {"plain": decimal_number, "percent": percent_number}


def table_overview(
    df: DataFrame, order_by: Sequence[str], num_rows: int = 5
) -> DataFrame:
    """Return the first rows of the sorted `order_by` columns, with table shape and column names."""
    head = df.select(*order_by).orderBy(*order_by).limit(num_rows)
    return head.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_no"),
        *order_by,
        df.agg(count("*")).scalar().alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(",".join(df.columns)).alias("column_names"),
    )


def missing_profile(
    df: DataFrame, max_share: float = policy.MAX_MISSING_SHARE
) -> DataFrame:
    """List columns with missing values, most missing first, and flag those above `max_share`."""
    count_sql = ", ".join(
        f"count_if({cond})" for cond in missing_value_conditions(df).values()
    )
    share = col("missing") / col("all_rows")
    return (
        df.selectExpr("count(*) AS all_rows", f"array({count_sql}) AS gaps")
        .selectExpr("all_rows", "posexplode(gaps) AS (position, missing)")
        .filter("missing > 0")
        .select(
            name_at(df.columns).alias("column_name"),
            "missing",
            share.alias("missing_share"),
            (share > max_share).alias("too_sparse"),
            window_rank("missing").alias("sort_rank"),
        )
        .orderBy("sort_rank", "column_name")
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, share and rank of each non-null value of `column` per `by` group."""
    non_null_df = df.filter(col(column).isNotNull())
    counts = non_null_df.groupBy(*by, column).agg(count("*").alias("loans"))
    share = (col("loans") / col("_all")).alias("share")
    return rank_categories(counts, "loans", by, "_all").select(
        *counts.columns, share, "sort_rank"
    )


def default_rate_by_category(
    loans: DataFrame, features: Sequence[str], label: str = policy.LABEL
) -> DataFrame:
    """Return the default rate per feature and non-null category, ranked highest first."""
    rates = (
        melt_text(loans, features, [label])
        .filter("value IS NOT NULL")
        .groupBy("position", col("value").alias("category"))
        .agg(*loans_and_defaults(label), avg(label).alias("default_rate"))
    )
    ranked = rank_categories(rates, "default_rate", ["position"])
    return ranked.select(name_at(features).alias("feature"), "*").drop("position")


def conversion_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return parsing statistics for each string column under each of the `NUMERIC_PARSERS`.

    Values are aggregated first so that each distinct string is parsed only once.
    """
    parsed_values = array(*(parse(col("value")) for parse in NUMERIC_PARSERS.values()))
    agg_exprs = (
        "sum(IF(value IS NULL, count, 0)) AS missing",
        "sum(IF(number IS NOT NULL, count, 0)) AS converted",
        "sum(IF(value IS NOT NULL AND number IS NULL, count, 0)) AS lost",
        "min(number) AS min_value",
        "max(number) AS max_value",
        "try_divide(sum(number * count), sum(IF(number IS NOT NULL, count, 0))) AS mean_value",
    )
    stats_df = (
        melt_text(df, columns)
        .groupBy("position", "value")
        .count()
        .select("*", posexplode(parsed_values).alias("way", "number"))
        .groupBy(
            name_at(columns).alias("column_name"),
            name_at(NUMERIC_PARSERS, "way").alias("reading"),
        )
        .agg(*map(expr, agg_exprs))
    )
    rows = [(name, parser_name) for name in columns for parser_name in NUMERIC_PARSERS]
    keys_df = create_local_df(
        df.sparkSession, rows, "column_name string, reading string"
    )
    return fill_missing_counts(keys_df, stats_df, keys_df.columns)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return summary statistics per column. Unlike in `summary()`, quartiles are exact."""
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = [(position, name, *quartiles[name]) for position, name in enumerate(columns)]
    ddl = "position int, measure string, p25 double, p50 double, p75 double"
    stats_df = (
        melt_numbers(df, columns)
        .groupBy("position")
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_sample"),
            stddev_pop("value").alias("std_population"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    summary = fill_missing_counts(
        create_local_df(df.sparkSession, rows, ddl), stats_df, ["position"]
    )
    return summary.select(
        "measure", *stats_df.columns[1:-1], "p25", "p50", "p75", "max_value"
    )


def risk_profile(loans: DataFrame, by: str, label: str = policy.LABEL) -> DataFrame:
    """Return the default rate, median loan amount and income, and p99 debt-to-income per group."""
    quantile_specs = {
        "median_loan_amnt": ("loan_amnt", 0.5),
        "median_annual_inc": ("annual_inc", 0.5),
        "p99_dti": ("dti", 0.99),
    }
    rates = loans.groupBy(by).agg(
        *loans_and_defaults(label), avg(label).alias("default_rate")
    )
    quantiles = grouped_quantiles(loans, [by], quantile_specs).withColumnRenamed(
        by, "_group"
    )
    return rates.join(quantiles, expr(f"{quoted(by)} <=> _group"), "left").drop(
        "_group"
    )
