"""Registry of the predefined queries by name, with equivalent portable SQL for most of them."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from riskloom.queries import (
    binning,
    evaluation,
    ingest,
    modelling,
    profiling,
    reports,
    streams,
    training,
)

QUERY_MODULES = (
    ingest,
    profiling,
    training,
    binning,
    modelling,
    evaluation,
    reports,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SQL_FOLDER = files("riskloom.queries") / "sql"


def portable_sql(name: str) -> str | None:
    """Return the query's equivalent DuckDB SQL over the same tables, or None if there is none.

    In files under `sql`, a `$other` placeholder expands to `other.sql` as a subquery.
    """
    sql_file = SQL_FOLDER / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = Template(sql_file.read_text(encoding="utf-8"))
    return template.substitute(
        {n: f"(\n{portable_sql(n)})" for n in template.get_identifiers()}
    )
