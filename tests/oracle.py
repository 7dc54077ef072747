"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLE_NAMES = (
    "viewing_fact title_dim member_dim location_dim store_lines tpch_lines text_lines"
).split()


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, f"{v:.4g}" if isinstance(v, float) else str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(df, sql: str, root: str) -> None:
    names, expected = duckdb_rows(sql, root)
    assert df.columns == names, (df.columns, names)
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [
        (g, w)
        for g, w in zip(got, want)
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w))
    ]
    assert not mismatches, mismatches[:5]
