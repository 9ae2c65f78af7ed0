"""Look up queries and their reference DuckDB SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pipmill.queries import (
    archive,
    backtests,
    entries,
    learned,
    live,
    parameters,
    stored,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("pipmill.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by function name."""
    return {
        name: function
        for module in (archive, backtests, parameters, entries, stored, live, learned)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether ``sql/<name>.sql`` exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained DuckDB statement over the archive's tables from ``sql/<name>.sql``.

    A statement may select from other statements by name; these become common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source not in ctes and has_sql(source):
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
