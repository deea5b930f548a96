"""Compare a Spark result with a DuckDB oracle statement as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("trackable_object", "timeframe", "tracking_lines", "match_documents", "match_manifest", "clock_readings", "match_archive",
          "match_corrections")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


_MISSING = (0, "")


def _norm(value):
    kind = type(value)
    if value is None:
        return _MISSING
    if kind is float:
        return _MISSING if value != value else (1, value)
    if kind is int or kind is str or kind is bool:
        return (1, value)
    if value is pd.NA or value is pd.NaT:
        return _MISSING
    if isinstance(value, dict):
        return (1, tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    if isinstance(value, (list, tuple)):
        return (1, tuple(_norm(v) for v in value))
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, float):
        return _MISSING if math.isnan(value) else (1, float(value))
    return (1, value)


def _coarse(value):
    if isinstance(value, tuple):
        return tuple(_coarse(v) for v in value)
    if isinstance(value, float):
        return round(value, 4)
    return value


def _rows(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_coarse)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    problems = []
    if list(spark_df.columns) != list(expected.columns):
        problems.append(f"columns differ: {spark_df.columns} vs {list(expected.columns)}")
        return problems
    got = _rows(spark_df.toPandas().itertuples(index=False, name=None))
    want = _rows(expected.itertuples(index=False, name=None))
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    # Rows are sorted on coarsened floats, so equal results line up; match leftovers greedily.
    unmatched, extra = [], []
    for row, cand in zip(got, want):
        if not _close(row, cand, rel, abs_tol):
            extra.append(row)
            unmatched.append(cand)
    extra += got[len(want):]
    unmatched += want[len(got):]
    still_extra = []
    for row in extra:
        for i, cand in enumerate(unmatched):
            if _close(row, cand, rel, abs_tol):
                unmatched.pop(i)
                break
        else:
            still_extra.append(row)
    if still_extra:
        problems.append(f"rows only in Spark (first): {still_extra[:3]}")
    if unmatched:
        problems.append(f"rows only in DuckDB (first): {unmatched[:3]}")
    return problems
