"""Registry of the named queries and their independent reference implementations in DuckDB SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from candlemill.plans import (
    audits,
    indicators,
    market,
    models,
    runs,
    sessions,
    signals,
    stages,
    streams,
)

_QUERY_MODULES = (
    runs,
    streams,
    stages,
    audits,
    indicators,
    signals,
    market,
    sessions,
    models,
)
_SQL_FOLDER = resources.files("candlemill.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Approximate and model queries do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def duckdb_sql(name: str, series_table: str | None = None) -> str:
    """Build one SQL statement over the input tables, with ``-- uses:`` dependencies as CTEs.

    The name ``a_of_b`` resolves to file ``a`` with the output of file ``b`` as its ``series``.
    """
    ctes = {"series": f"SELECT * FROM {series_table}\n"} if series_table else {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        stem, _, source = cte_name.partition("_of_")
        sql = (
            duckdb_sql(stem, source)
            if source
            else (_SQL_FOLDER / f"{stem}.sql").read_text("utf-8")
        )
        for dependency in (
            [source]
            if source
            else re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql)))
        ):
            add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}\n"
