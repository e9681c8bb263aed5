"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb

TABLES = [
    "data_paths", "cameras", "dive_slates", "images", "dives", "canonical_dives", "laser_labels",
    "headtail_labels", "jobs", "status_events", "annotation_tasks", "raw_files", "lens_cal", "depth_cal",
]


def duck(location: Path | str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(location) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))  # a struct, which Spark returns as a tuple
    if isinstance(v, bytes | bytearray | memoryview):
        return ("b", bytes(v))
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("i", v)
    return ("s", str(v))


def spark_rows(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(
            f"spark {len(got)} rows vs oracle {len(want)}; spark only {extra}; oracle only {missing}"
        )
