"""Compare a Spark job's rows with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math

from datetime import datetime, timezone

import duckdb

TABLES = ["txn_messages", "card_member", "member_score", "geo_postcodes", "card_lookup", "txn_history"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, key: list[str]) -> int:
    """Rows of `spark_df` equal the reference query's, matched by `key`; returns the row count."""
    columns = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_columns, want_raw = duck_rows(folder, sql)
    assert sorted(columns) == sorted(want_columns), (columns, want_columns)
    order = [want_columns.index(c) for c in columns]
    want = [tuple(_norm(r[i]) for i in order) for r in want_raw]
    got_rows = {tuple(r[columns.index(k)] for k in key): r for r in got}
    want_rows = {tuple(r[columns.index(k)] for k in key): r for r in want}
    assert len(got_rows) == len(got), "duplicate keys in the job's rows"
    assert len(want_rows) == len(want), "duplicate keys in the reference rows"
    missing = set(want_rows) - set(got_rows)
    extra = set(got_rows) - set(want_rows)
    assert not missing and not extra, (sorted(missing)[:5], sorted(extra)[:5])
    bad = []
    for k, w in want_rows.items():
        g = got_rows[k]
        if not all(_close(a, b) for a, b in zip(g, w)):
            bad.append((k, g, w))
    assert not bad, bad[:3]
    return len(want_rows)
