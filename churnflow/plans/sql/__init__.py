"""SQL statements (DuckDB dialect) stating the result of a query over the stored
tables, registered as views under their table names. Tests compare each query
with its statement."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The statement of a query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
