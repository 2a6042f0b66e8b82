"""Compare a DataFrame with the result of reference SQL run in DuckDB.

Used by the test suite: rows are compared as multisets after normalising
types (decimals to strings at a fixed scale, instants to UTC microseconds).
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame

from trustgate.sources.tables import SCHEMAS, table_path


def _norm(v, ratio_cols: set[str], name: str):
    if v is None:
        return None
    if isinstance(v, Decimal):
        if name in ratio_cols:
            return round(float(v), 8)
        return format(v.quantize(Decimal("0.000001")), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, float):
        return round(v, 8)
    return v


def duckdb_rows(sql: str, tables_dir: str, columns: list[str]) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    rel = con.sql(sql)
    out = rel.fetchall()
    names = [d[0] for d in rel.description]
    assert names == columns, f"column mismatch: {names} != {columns}"
    return out


def multiset(rows, columns: list[str], ratio_cols=("delta_pct",)) -> Counter:
    rc = set(ratio_cols)
    return Counter(tuple(_norm(v, rc, c) for v, c in zip(r, columns)) for r in rows)


def diff(df: DataFrame, sql: str, tables_dir: str) -> tuple[Counter, Counter]:
    """(rows only in the DataFrame, rows only in the SQL result)."""
    cols = df.columns
    got = multiset([tuple(r) for r in df.collect()], cols)
    want = multiset(duckdb_rows(sql, tables_dir, cols), cols)
    return got - want, want - got
