"""Helpers shared by the tests: DuckDB views over the raw tables and frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["daily_sales", "item_master", "store_export", "web_invoices", "forecast_submissions"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_sql(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-6)
    if hasattr(a, "date") and not hasattr(b, "date"):
        a = a.date()
    if hasattr(b, "date") and not hasattr(a, "date"):
        b = b.date()
    if type(a).__name__ == "datetime" and type(b).__name__ == "date":
        a = a.date()
    if type(b).__name__ == "datetime" and type(a).__name__ == "date":
        b = b.date()
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str] | None = None,
                        ordered: bool = False, rel: float = 1e-9) -> None:
    """Same columns, same number of rows, equal values (floats within ``rel``)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    cols = list(want.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    if not ordered:
        idx = [cols.index(k) for k in (keys or cols)]

        def key(r):
            return tuple((x is None, str(x)) for x in (r[i] for i in idx))

        g, w = sorted(g, key=key), sorted(w, key=key)
    for i, (a, b) in enumerate(zip(g, w)):
        for c, x, y in zip(cols, a, b):
            assert _same(x, y, rel), f"row {i} column {c}: {x!r} != {y!r}\n got {a}\nwant {b}"
