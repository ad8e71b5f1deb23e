"""Feed conformance edge cases with hand-built extract rows."""

from __future__ import annotations

from martforge.sources import feeds
from martforge.sources.tables import SchemaMismatch, read_extract, scan_table, write_table
from martforge.schemas import TABLE_SCHEMAS
from tests.builders import d, frame, money, write_tables
from tests.compare import same_rows

import pytest

ORDER = (d("2024-01-05"), None, "created")
CRAFT = ("Anna", "Main 1", d("1980-01-01"), "anna@example.com")
PROD = ("mug", "clay mug", "decor", money("25.00"))
CUST = ("Cara", "Oak 1", d("1990-01-01"), "cara@example.com")


def extract(spark, folder):
    write_tables(spark, folder, {
        "craft_market_wide": [
            (1, *ORDER, 10, *CRAFT, 20, *PROD, 30, *CUST),
            (1, *ORDER, 10, *CRAFT, 20, *PROD, 30, *CUST),            # repeated within the feed
            (None, *ORDER, 10, *CRAFT, 20, *PROD, 30, *CUST[:3], None),  # NULL email: a rejected key
        ],
        "craft_market_masters_products": [
            (10, *CRAFT, 20, *PROD),
            (11, "Boris", "Main 2", d("1981-01-01"), "boris@example.com", 21, *PROD),
            (11, "Boris", "Main 3", d("1981-01-01"), "boris@example.com", 21, *PROD),  # pair listed twice
        ],
        "craft_market_orders_customers": [
            (1, *ORDER, 10, 20, 30, *CUST),     # same 19 values as source 1
            (2, *ORDER, 11, 21, 31, *CUST),     # two partner rows: two conformed rows
            (3, *ORDER, 99, 20, 32, *CUST),     # no partner: dropped
            (4, *ORDER, None, 20, 33, *CUST),   # NULL id never matches
        ],
        "craft_market_orders": [(5, *ORDER, 20, *PROD, 10, 77)],   # customer 77 missing
        "craft_market_craftsmans": [(10, *CRAFT)],
        "craft_market_customers": [(30, *CUST)],
        "craft_products_orders": [(6, *ORDER, 10, *CRAFT, 20, *PROD, 40)],
        "ext_customers": [(40, *CUST), (40, "Cara", "Oak 2", d("1990-01-01"), "cara@example.com")],
    })
    return read_extract(spark, folder)


def test_conformed_orders(spark, scratch):
    ex = extract(spark, scratch)
    per_feed = {k: v.count() for k, v in feeds.feeds(ex).items()}
    assert per_feed == {1: 3, 2: 3, 3: 0, 4: 2}
    conformed = feeds.conformed_orders(ex)
    assert conformed.count() == 6   # 8 feed rows, the repeat and the cross-feed copy removed


def test_rejects_and_reconciliation(spark, scratch):
    ex = extract(spark, scratch)
    rejects = sorted((r["source"], r["reason"], r["order_id"]) for r in feeds.load_rejects(ex).collect())
    assert rejects == [(1, "null_key", None), (2, "missing_parent", 3), (2, "missing_parent", 4),
                       (3, "missing_parent", 5)]
    rec = {r["source"]: (r["rows_read"], r["rows_missing_parent"], r["rows_conformed"])
           for r in feeds.feed_reconciliation(ex).collect()}
    assert rec == {1: (3, 0, 3), 2: (4, 2, 3), 3: (1, 1, 0), 4: (1, 0, 2), 0: (8, 0, 6)}


def test_scan_rejects_missing_or_mistyped_columns(spark, scratch):
    good = frame(spark, "ext_customers", [(1, *CUST)])
    write_table(good.drop("customer_email"), scratch, "missing")
    write_table(good.withColumn("customer_birthday", good["customer_birthday"].cast("string")), scratch, "typed")
    with pytest.raises(SchemaMismatch, match="missing column customer_email"):
        scan_table(spark, f"{scratch}/missing.parquet", TABLE_SCHEMAS["ext_customers"])
    with pytest.raises(SchemaMismatch, match="customer_birthday is string"):
        scan_table(spark, f"{scratch}/typed.parquet", TABLE_SCHEMAS["ext_customers"])


def test_rejects_from_staged_rows(spark, scratch):
    ex = extract(spark, scratch)
    write_table(feeds.feed_rows(ex), f"{scratch}/staged", "rows")
    rows = spark.read.parquet(f"{scratch}/staged/rows.parquet")
    assert rows.count() == 8
    assert same_rows(feeds.load_rejects({**ex, "craft_market_wide": None}, rows), feeds.load_rejects(ex))
