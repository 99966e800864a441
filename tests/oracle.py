"""Compare a DataFrame job with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]
# Small data sets: the smallest scale and the one with nulls, repeats and repeated keys.
DATA_SETS = {name: os.path.join(TEST_DATA_DIR, name) for name in ("sf0.001", "odd")}

TABLES = ("web_records", "mobile_lines", "station_geo", "song_artist", "user_artists", "subscriptions")


def duckdb_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(df, base_dir: str, sql: str, ordered: bool = False) -> None:
    got = norm_rows(tuple(r) for r in df.collect())
    want = norm_rows(duckdb_rows(base_dir, sql))
    if ordered:
        assert got == want
    else:
        diff_got = Counter(got) - Counter(want)
        diff_want = Counter(want) - Counter(got)
        assert not diff_got and not diff_want, (
            f"only in job: {list(diff_got.items())[:5]} only in SQL: {list(diff_want.items())[:5]}"
        )
