"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["modern_meta", "modern_counts", "fossil_entities", "fossil_samples", "fossil_counts",
          "core_dates", "biome_legend", "biome_tiles", "land_rings"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(lambda v: isinstance(v, bool)).any():
            out[c] = s.astype("object").where(s.notna(), None)
    return out


def frames_equal(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, rel: float = 1e-6,
                 abs_tol: float = 1e-9) -> str | None:
    """None when equal as multisets of rows (floats within tolerance), else a message."""
    a, b = _normalise(spark_pdf), _normalise(sql_pdf)
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(b[c])]
    others = [c for c in a.columns if c not in floats]

    def key(df):
        k = df.copy()
        for c in floats:
            k[c] = pd.to_numeric(k[c], errors="coerce").round(4)
        for c in others:
            k[c] = k[c].astype(str)
        return k

    ka, kb = key(a), key(b)
    order_a = ka.sort_values(list(a.columns), na_position="last").index
    order_b = kb.sort_values(list(b.columns), na_position="last").index
    a, b = a.loc[order_a].reset_index(drop=True), b.loc[order_b].reset_index(drop=True)
    for c in others:
        x, y = a[c].astype(str), b[c].astype(str)
        bad = (x != y)
        if bad.any():
            i = int(np.argmax(bad.to_numpy()))
            return f"column {c} differs at row {i}: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    for c in floats:
        x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype=float)
        y = pd.to_numeric(b[c], errors="coerce").to_numpy(dtype=float)
        both_nan = np.isnan(x) & np.isnan(y)
        close = np.isclose(x, y, rtol=rel, atol=abs_tol) | both_nan
        if not close.all():
            i = int(np.argmin(close))
            return f"column {c} differs at row {i}: {x[i]} vs {y[i]} ({a.iloc[i].to_dict()})"
    return None
