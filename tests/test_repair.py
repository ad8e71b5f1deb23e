"""Merging duplicate dimension rows: a small warehouse worked by hand, and the given one."""

from __future__ import annotations

from collections import Counter

from martforge.plans import incremental, repair, warehouse
from martforge.plans.report import customer_monthly_report
from martforge.schemas import DIMENSIONS, REPORT_COLUMNS, WAREHOUSE_TABLES
from martforge.sources.tables import read_table, read_warehouse
from tests.builders import d, money, ts, write_tables
from tests.compare import same_rows

T0, T1 = ts("2025-01-02 02:00:00"), ts("2025-06-01 02:00:00")
DAY = d("2025-05-05")

TABLES = {
    # Made-up people: 10 and 11 are one craftsman, 1 and 3 one customer; no email means no match.
    "d_craftsman": [(10, "Anna", "Old st 1", None, "anna@example.com", T0), (11, "Anna", "New st 2", d("1980-01-01"), "anna@example.com", T1),
                    (12, "Boris", "Main st", None, None, T0), (13, "Boris", "Main st", None, None, T1)],
    "d_product": [(5, "mug", "clay", "decor", money("25.00"), T0), (6, "mug", "clay", "decor", money("26.00"), T0)],
    "d_customer": [(1, "Cara", "Oak 1", None, "cara@example.com", T1), (2, "Dan", "Oak 2", None, "dan@example.com", T0),
                   (3, "Cara", None, d("1990-01-01"), "cara@example.com", T0)],
    "f_order": [
        # Two orders of one day, each loaded once per craftsman row: two stay.
        (100, 5, 10, 2, DAY, None, "created", T1), (101, 5, 10, 2, DAY, None, "created", T1),
        (102, 5, 11, 2, DAY, None, "created", T1), (103, 5, 11, 2, DAY, None, "created", T1),
        # One order under both rows of a craftsman and of a customer: one stays.
        (200, 6, 10, 1, DAY, DAY, "done", T1), (201, 6, 11, 1, DAY, DAY, "done", T1), (202, 6, 10, 3, DAY, DAY, "done", T1), (203, 6, 11, 3, DAY, DAY, "done", T1),
        # Another status is another order; orders without a date are compared too.
        (300, 6, 11, 3, DAY, None, "created", T1), (301, 5, 11, 2, None, None, None, T1), (302, 5, 10, 2, None, None, None, T1),
        # Craftsmen without an email stay apart, and so do their orders.
        (400, 5, 12, 2, DAY, None, "created", T1), (401, 5, 13, 2, DAY, None, "created", T1),
    ],
}


def test_repair_by_hand(spark, scratch):
    write_tables(spark, f"{scratch}/before", TABLES)
    after = repair.merge_duplicates(spark, f"{scratch}/before", f"{scratch}/after")
    assert sorted((r.order_id, r.craftsman_id, r.customer_id) for r in after["f_order"].collect()) == [
        (100, 10, 2), (101, 10, 2), (200, 10, 1), (300, 10, 1), (301, 10, 2), (400, 12, 2), (401, 13, 2)]
    assert [tuple(r) for r in after["d_craftsman"].where("craftsman_name = 'Anna'").collect()] == [(10, "Anna", "New st 2", d("1980-01-01"), "anna@example.com", T1)]
    assert [tuple(r) for r in after["d_customer"].where("customer_name = 'Cara'").collect()] == [TABLES["d_customer"][0]]
    retired = spark.read.parquet(f"{scratch}/after/retired_ids.parquet").collect()
    assert sorted(map(tuple, retired)) == [("craftsman", 11, 10), ("customer", 3, 1)]
    dropped = spark.read.parquet(f"{scratch}/after/dropped_facts.parquet").collect()
    assert {r.order_id: r.kept_order_id for r in dropped} == {102: 100, 103: 100, 201: 200, 202: 200, 203: 200, 302: 301}

    again = repair.merge_duplicates(spark, f"{scratch}/after", f"{scratch}/again")
    for name in WAREHOUSE_TABLES:
        assert same_rows(again[name], after[name])


def test_loaded_warehouse_then_refresh(spark, data_root, scratch):
    data = f"{data_root}/odd"
    loaded = warehouse.warehouse_load(spark, data, data, f"{scratch}/loaded", ts("2025-07-01 03:00:00"))
    incremental.refresh_tables(spark, loaded.tables(), None, f"{scratch}/loaded")
    before = loaded.f_order.count()
    w = repair.merge_duplicates(spark, f"{scratch}/loaded", f"{scratch}/repaired")
    assert 0 < w["f_order"].count() < before
    for dim in DIMENSIONS:
        keys = Counter(tuple(r) for r in w[dim.table].select(*dim.keys).collect() if None not in tuple(r))
        assert max(keys.values()) == 1

    # The refresh finds no newer stamp, only the repair's list, and drops what retired customers had.
    mart = incremental.refresh_tables(spark, w, f"{scratch}/repaired", f"{scratch}/refreshed")
    rows = mart.unionByName(incremental.read_set_aside(spark, f"{scratch}/refreshed"))
    full = customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    assert same_rows(rows.select(*REPORT_COLUMNS), full)
    assert rows.select("id").distinct().count() == rows.count()

    # A replay of the extract finds every order again, those without a date included.
    again = warehouse.warehouse_load(spark, data, f"{scratch}/repaired", f"{scratch}/replayed", ts("2025-07-02 03:00:00"))
    assert same_rows(again.f_order.select("order_id"), read_table(spark, f"{scratch}/repaired", "f_order").select("order_id"))
