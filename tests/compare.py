"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "engine_readings", "rul_truth", "sensor_lines", "rul_predictions",
    "scoring_requests", "model_registry", "model_weights",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ma.MaskedArray):
        v = v.tolist()
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    return v


def _key(v, digits=4):
    if isinstance(v, float):
        return ("f", round(v, digits))
    if isinstance(v, list):
        return ("l", tuple(_key(x, digits) for x in v))
    if v is None:
        return ("n",)
    return ("v", str(v))


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[list]:
    return [[_norm(v) for v in rec] for rec in pdf[columns].itertuples(index=False, name=None)]


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel=1e-6, abs_=1e-6, sort_digits=4):
    """Return None when equal, else a message describing the first difference."""
    if sorted(spark_pdf.columns) != sorted(duck_pdf.columns):
        return f"columns differ: {sorted(spark_pdf.columns)} vs {sorted(duck_pdf.columns)}"
    cols = list(spark_pdf.columns)
    if len(spark_pdf) != len(duck_pdf):
        return f"row count {len(spark_pdf)} vs {len(duck_pdf)}"
    a = sorted(rows(spark_pdf, cols), key=lambda r: [_key(v, sort_digits) for v in r])
    b = sorted(rows(duck_pdf, cols), key=lambda r: [_key(v, sort_digits) for v in r])
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            if not _close(u, v, rel, abs_):
                return f"row {i} column {c}: {str(u)[:200]} vs {str(v)[:200]}"
    return None
