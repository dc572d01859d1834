"""Compare a Spark result with a DuckDB statement of the same query.

Both sides are brought to plain Python rows: timestamps as naive UTC,
dates as dates, NaN as NaN. Rows are compared as bags (order-insensitive),
doubles with a small relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "aqspark" / "plans" / "sql"

TABLES = [
    "iot_readings",
    "openaq_raw",
    "station_pages",
    "latest_docs",
    "aqi_clean",
    "city_centroids",
    "aqi_bands",
    "advisories",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def oracle_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, "nan" if math.isnan(v) else f"{v:.6e}" if abs(v) >= 1e-300 else "0"))
        else:
            out.append((0, str(v)))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, dt.datetime) and v.tzinfo is None:
                # collect() renders instants as naive wall time in the Python process zone
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(_norm(v))
        rows.append(tuple(vals))
    return list(df.columns), rows


def _same(a, b, tol: float, step: float = 0.0) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb)) + step
    return a == b


def diff(spark_result, duck_result, tol: float = 1e-9, limit: int = 5, rounding_step: float = 0.0) -> list[str]:
    """Differences between two ``(columns, rows)`` results; empty when they agree.

    ``rounding_step`` lets doubles differ by one rounding step, for values
    rounded after a mean that may sit exactly on a tie.
    """
    scols, srows = spark_result
    dcols, drows = duck_result
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: {scols} vs {dcols}")
        return problems
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}")
    s_sorted = sorted(srows, key=_key)
    d_sorted = sorted(drows, key=_key)
    bad = 0
    for a, b in zip(s_sorted, d_sorted):
        if not all(_same(x, y, tol, rounding_step) for x, y in zip(a, b)):
            bad += 1
            if bad <= limit:
                problems.append(f"spark {a}\n       duck  {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
