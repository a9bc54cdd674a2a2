"""Validate and split individual CSV lines according to RFC 4180."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

from riskloom.functions.parsing import unless_missing

# Possessive quantifiers keep matching linear in the length of the line.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
QUOTED_FIELD = rf'(?<![^,])"{QUOTED_TEXT}"(?![^,])'
FIELD_CONTENT = rf'"?+((?<="){QUOTED_TEXT}|[^,]*+)"?,'

BROKEN_QUOTING = "broken quoting"
TOO_MANY_FIELDS = "too many fields"


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into fields, removing their enclosing quotes."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_CONTENT))
    return when(line.contains('"'), fields).otherwise(split(line, ","))


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return replace(field, lit('""'), lit('"'))


def field_text(field: Column) -> Column:
    """Return the unescaped value of a field from `split_fields`, or null for a null token."""
    return unescape_field(unless_missing(field))


def strip_quoted_fields(line: Column) -> Column:
    """Remove quoted fields so `malformed_line_reason` can check delimiters and stray quotes.

    Exploding a single-element array acts as an optimizer barrier: it stops predicate pushdown
    from re-evaluating the regex. As a generator, it must be selected as a top-level column.
    """
    stripped_line = when(
        line.contains('"'), regexp_replace(line, QUOTED_FIELD, "")
    ).otherwise(line)
    return explode(array(stripped_line))


def malformed_line_reason(stripped_line: Column, max_fields: Column) -> Column:
    """Return why a line is not a valid record of at most `max_fields` fields, or null if valid."""
    comma_count = octet_length(stripped_line) - octet_length(
        replace(stripped_line, lit(","))
    )
    return when(stripped_line.contains('"'), BROKEN_QUOTING).when(
        comma_count >= max_fields, TOO_MANY_FIELDS
    )
