"""Row-set comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "marketing_customers",
    "scoring_uploads",
    "score_requests",
    "engineered_records",
    "segment_catalog",
    "model_scaler",
    "model_centroids",
]


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(f"{float(v):.6g}"), ""))
        elif v is None:
            out.append((0, 0.0, ""))
        else:
            out.append((2, 0.0, repr(v)))
    return out


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=_key)


def mismatch(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when both hold the same rows (any order), else a short description."""
    if list(spark_pdf.columns) != list(ref_pdf.columns):
        missing = [c for c in ref_pdf.columns if c not in spark_pdf.columns]
        if missing:
            return f"columns differ: spark {list(spark_pdf.columns)} reference {list(ref_pdf.columns)}"
    cols = list(ref_pdf.columns)
    a, b = rows_of(spark_pdf, cols), rows_of(ref_pdf, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_tol)]
    if bad:
        return f"{len(bad)} rows differ, first: spark {bad[0][0]} reference {bad[0][1]}"
    return None
