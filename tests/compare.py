"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from cohort_economics.sources.tables import SCHEMAS

def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    # Numbers sort as numbers whether pandas gave them as int or float (a NULL turns ints into floats).
    def one(v):
        if v is None:
            return (0, 0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, 0, round(float(v), 6), "")
        return (1, 1, 0.0, str(v))
    return tuple(one(v) for v in row)


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(float(v) if isinstance(v, float) else v for v in map(_norm, rec)))
    return sorted(out, key=_key)


def same_value(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, cols: list[str] | None = None) -> str | None:
    """None when both frames hold the same multiset of rows (floats compared with tolerance)."""
    cols = cols or list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return f"columns missing in SQL result: {missing}"
    a, b = rows_of(spark_pdf, cols), rows_of(duck_pdf, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        if not all(same_value(x, y) for x, y in zip(ra, rb)):
            return f"row {i} differs:\n spark {ra}\n sql   {rb}"
    return None
