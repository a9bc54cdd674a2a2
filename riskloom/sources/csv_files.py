"""Lossless CSV export and ingestion of external CSV files, both with header rows."""

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, transform, when
from pyspark.sql.types import StructType

from riskloom.errors import MalformedInputError
from riskloom.functions.csv_lines import (
    field_text,
    malformed_line_reason,
    split_fields,
    strip_quoted_fields,
)
from riskloom.functions.parsing import DECIMAL_NUMBER, unless_missing
from riskloom.functions.sqltext import quoted
from riskloom.operators.conforming import ValidationResult
from riskloom.operators.frames import melt_text
from riskloom.session import resolve_output_folder
from riskloom.sources import storage
from riskloom.sources.tables import save_parquet

# RFC 4180, where a quote is escaped by doubling it and a backslash is an ordinary character.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A fixed line separator keeps the parser from normalising line breaks inside values.
LOSSLESS_DIALECT = {
    **DIALECT,
    "multiLine": True,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit their size.
MAX_RECORDS_PER_FILE = 500_000

HEADER = "header"
FILE_NAME = "_metadata.file_path AS file_name"


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV dataset at `path` and return a DataFrame that reads it back.

    NaN and empty strings become null. All other values round-trip unchanged.
    """

    def build_export_expr(name: str, dtype: str) -> str:
        if dtype == "string":
            return f"nullif({name}, '') AS {name}"
        if dtype in ("float", "double"):
            return f"IF(isnan({name}), NULL, {name}) AS {name}"
        return name

    export_df = df.selectExpr(
        *(build_export_expr(quoted(name), dtype) for name, dtype in df.dtypes)
    )
    writer = export_df.write.options(
        **LOSSLESS_DIALECT, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.mode("overwrite").format("csv").save(
        storage.validate_overwrite_path(path, by=df)
    )
    return read_saved_csv(df.sparkSession, path, df.schema)


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a dataset written by `save_csv`. Only empty fields are null, so 'NA' is preserved."""
    reader = spark.read.schema(schema).options(**LOSSLESS_DIALECT, mode="FAILFAST")
    return reader.csv(storage.require(spark, path))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    multiline: bool = False,
) -> ValidationResult:
    """Read CSV files that share a header, and return the valid records and rejected lines.

    With `schema`, only columns in both the schema and the header are read, and values that fail
    to cast become null. Otherwise, all columns are read and their types are inferred from all
    values. All missing-value markers become null.

    Each non-empty, non-header line is parsed as one record or rejected with its file name and a
    reason, so errors are isolated to one line and large files are splittable. With `multiline`,
    quoted values may contain line breaks; each task then reads whole files, and an unclosed quote
    raises an error. The input is parsed once and materialised in the shared folder.
    """
    header_row = (
        spark.read.text(storage.require(spark, path)).filter("value != ''").first()
    )
    if header_row is None:
        raise MalformedInputError(f"There is no header line in {path}.")
    names = next(csv.reader([header_row.value]))
    aliases = {
        name: f"c{i}"
        for i, name in enumerate(names)
        if schema is None or name in schema
    }

    if multiline:
        records_df, parse_field = (
            _read_multiline_records(spark, path, names),
            unless_missing,
        )
    else:
        records_df, parse_field = (
            _read_line_records(spark, path, header_row.value, len(names)),
            field_text,
        )
    indices = lit([names.index(name) for name in aliases]).cast("array<int>")
    text_df = records_df.withColumn(
        "texts", transform(indices, lambda i: parse_field(get("fields", i)))
    )
    cast_exprs = (
        f"try_cast(texts[{i}] AS {schema[name] if schema else 'string'}) AS {alias}"
        for i, (name, alias) in enumerate(aliases.items())
    )
    rejected_line_expr = "IF(reason IS NULL, NULL, line_text) AS line_text"
    parsed_df = text_df.selectExpr(
        "file_name", rejected_line_expr, "reason", *cast_exprs
    )
    parsed_df = save_parquet(parsed_df, resolve_output_folder(spark))
    if not multiline:
        _raise_if_malformed(
            parsed_df, count_if(col("reason") == HEADER) == 0, "has another header"
        )

    valid_df = (
        parsed_df.filter("reason IS NULL").select(*aliases.values()).toDF(*aliases)
    )
    rejected_df = parsed_df.filter(col("reason") != HEADER).select(
        "file_name", "line_text", "reason"
    )
    return ValidationResult(
        _cast_to_inferred_types(valid_df) if schema is None else valid_df, rejected_df
    )


def count_numbers(fields_df: DataFrame, column: str) -> DataFrame:
    """Count the non-null, numeric and integer strings in `value`, grouped by `column`."""
    is_number = col("is_number")
    return (
        fields_df.withColumn("is_number", col("value").rlike(DECIMAL_NUMBER))
        .groupBy(column)
        .agg(
            count("value").alias("non_null"),
            count_if(is_number).alias("numbers"),
            count_if(is_number & ~col("value").contains(".")).alias("whole_numbers"),
        )
    )


def infer_narrowest_type() -> Column:
    """Infer the narrowest SQL type that fits all values counted in a `count_numbers` row."""
    return (
        when(col("non_null") == 0, "double")
        .when(col("whole_numbers") == col("non_null"), "bigint")
        .when(col("numbers") == col("non_null"), "double")
        .otherwise("string")
    )


def _read_line_records(
    spark: SparkSession, path: str, header: str, num_fields: int
) -> DataFrame:
    """Return each non-empty line with its parsed `fields` or the `reason` it is not a record."""
    line = col("line_text")
    reason = when(line == header, HEADER).otherwise(
        malformed_line_reason(col("bare"), lit(num_fields))
    )
    return (
        spark.read.text(path)
        .selectExpr(FILE_NAME, "value AS line_text")
        .filter(line != "")
        .withColumn("bare", strip_quoted_fields(line))
        .withColumn("reason", reason)
        .withColumn("fields", when(col("reason").isNull(), split_fields(line)))
    )


def _read_multiline_records(
    spark: SparkSession, path: str, names: list[str]
) -> DataFrame:
    """Like `_read_line_records`, but for multiline records, which must contain every field."""
    quote_count_expr = (
        "octet_length(value) - octet_length(replace(value, '\"')) AS quotes"
    )
    quote_counts_df = spark.read.text(path).selectExpr(FILE_NAME, quote_count_expr)
    _raise_if_malformed(
        quote_counts_df, F.sum("quotes") % 2 == 1, "has a quote that is never closed"
    )

    columns = list(map(quoted, names))
    strict_options = {"enforceSchema": False, "unescapedQuoteHandling": "RAISE_ERROR"}
    return (
        spark.read.schema(
            ", ".join(f"{name} string" for name in (*columns, "_corrupt_record"))
        )
        .options(
            **DIALECT,
            **strict_options,
            multiLine=True,
            columnNameOfCorruptRecord="_corrupt_record",
        )
        .csv(path)
        .selectExpr(
            FILE_NAME,
            "_corrupt_record AS line_text",
            "IF(_corrupt_record IS NULL, NULL, 'wrong number of fields') AS reason",
            f"array({', '.join(columns)}) AS fields",
        )
    )


def _raise_if_malformed(
    lines_df: DataFrame, is_malformed: Column, message: str
) -> None:
    malformed_file = (
        lines_df.groupBy("file_name")
        .agg(is_malformed.alias("faulty"))
        .filter("faulty")
        .first()
    )
    if malformed_file:
        raise MalformedInputError(f"{malformed_file.file_name} {message}.")


def _cast_to_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values."""
    counts_df = count_numbers(melt_text(df, df.columns), "position")
    inferred_types = dict(
        counts_df.select("position", infer_narrowest_type()).collect()
    )
    columns = enumerate(map(quoted, df.columns))
    cast_exprs = (
        f"try_cast({name} AS {inferred_types.get(i, 'double')}) AS {name}"
        for i, name in columns
    )
    return df.selectExpr(*cast_exprs)
