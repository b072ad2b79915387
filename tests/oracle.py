"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "plants",
    "units",
    "feed_points",
    "history_5s",
    "run_requests",
    "published_actions",
    "model_runs",
    "landing_objects",
)


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    """Comparable form of a cell: NULL, NaN and NaT all become None."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist") and not isinstance(v, (pd.Timestamp,)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.date):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    return v


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) and math.isfinite(x) else x for x in row))


def rows_of(df: pd.DataFrame, cols) -> list:
    return sorted((tuple(_norm(x) for x in rec) for rec in df[list(cols)].itertuples(index=False)), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(sdf) -> tuple[list, list]:
    cols = sdf.columns
    return cols, rows_of(sdf.toPandas(), cols)


def assert_same(sdf, base_dir: str, sql: str, max_show: int = 5) -> None:
    cols, got = spark_rows(sdf)
    want = rows_of(duck(base_dir, sql), cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_show]}"
