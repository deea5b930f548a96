"""Table-level operators: DataFrames in, DataFrame out, built-in expressions only.

``sql/`` holds, per report, a DuckDB statement in the direct form (sliding
range frames, plain self-joins, no copy collapsing) that states what the
report returns; the tests run each one against the Spark operator.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql_names() -> list[str]:
    """Reports that have an oracle statement."""
    folder = resources.files("pitchtrace.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    """The DuckDB oracle statement for one report, over the input tables as views named after them."""
    return resources.files("pitchtrace.operators").joinpath("sql", f"{name}.sql").read_text()
