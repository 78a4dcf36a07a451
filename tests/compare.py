"""Compare a Spark result with DuckDB reference SQL as multisets of rounded rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = (
    "district_lines",
    "crop_records",
    "yield_history",
    "rainfall_history",
    "temperature_history",
    "pesticide_use",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        scale = 10 ** (digits - 1 - int(math.floor(math.log10(abs(v)))))
        return round(v * scale) / scale
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc)  # Spark gives local times without a zone
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str, digits: int = 9) -> None:
    names, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(expected, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
