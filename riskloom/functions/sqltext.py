"""Format identifiers and numeric literals as SQL strings.

Every `Column` operation is a call into the JVM. Expressions that span many columns or embed
model parameters are therefore built as SQL strings and parsed in a single call.
"""

import math


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format `value` as a SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def as_number(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"
