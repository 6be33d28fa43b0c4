"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

FEED_TABLES = ("settlement_feed", "merchant_keys", "acquirer_keys", "category_keys")


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con


def _norm(v, places=9):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01"))) if v == v.to_integral() or True else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def spark_rows(df, places: int = 9) -> list[tuple]:
    return [tuple(_norm(x, places) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 9) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x, places) for x in r) for r in cur.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def diff(spark_result, duck_result, ordered: bool = False, limit: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    a, b = spark_result, duck_result
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return "same rows, different order"
    return f"{len(a)} vs {len(b)} rows; only in spark: {only_a}; only in sql: {only_b}"
