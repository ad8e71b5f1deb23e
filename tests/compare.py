"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "craft_market_wide", "craft_market_masters_products", "craft_market_orders_customers",
    "craft_market_orders", "craft_market_craftsmans", "craft_market_customers",
    "craft_products_orders", "ext_customers", "d_craftsman", "d_product", "d_customer", "f_order",
)


def norm(v):
    """A comparable form of one value: numbers by exact decimal value, NULL/NaN as None."""
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        v = Decimal(repr(v))
    if isinstance(v, (int, Decimal)):
        d = Decimal(v).normalize()
        return format(d, "f")
    if isinstance(v, datetime):
        return v.isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def rows_of(records, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [dict(zip(cols, r)) for r in cur.fetchall()]


def diff(spark_df, data_dir: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a report."""
    cols, expected = duckdb_rows(data_dir, sql)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing or len(cols) != len(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    want = rows_of(expected, cols)
    if got == want:
        return None
    extra = list((got - want).items())[:limit]
    lost = list((want - got).items())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {lost}")


def same_rows(left, right) -> bool:
    """True when two DataFrames (or row lists) hold the same rows, in any order."""
    def rows(x):
        records = x.collect() if hasattr(x, "collect") else x
        return Counter(tuple(norm(v) for v in r) for r in records)

    return rows(left) == rows(right)
