"""The staged warehouse load equals the same steps composed lazily with shuffled merges."""

from __future__ import annotations

import pytest

from martforge.operators.upsert import ACTION
from martforge.plans import warehouse
from martforge.sources import feeds
from martforge.sources.feeds import conformed_orders, loadable_orders
from martforge.sources.tables import read_extract, read_warehouse, write_table
from tests.compare import same_rows
from tests.builders import d, frame, ts, write_tables
from tests.test_feeds import CRAFT, CUST, extract

TS = ts("2025-07-01 03:00:00")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_equals_lazy_composition(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    loaded = warehouse.warehouse_load(spark, data, data, f"{scratch}/out", TS)

    before = read_warehouse(spark, data)
    loadable = loadable_orders(conformed_orders(read_extract(spark, data)))
    dims = {}
    for dim in warehouse.DIMENSIONS:
        dims[dim.table] = warehouse.upsert_dimension(before[dim.table], loadable, dim, TS).drop(ACTION)
        assert same_rows(getattr(loaded, dim.table), dims[dim.table])
    keyed = warehouse.surrogate_lookup(loadable, dims["d_craftsman"], dims["d_product"], dims["d_customer"])
    facts = warehouse.upsert_fact(before["f_order"], keyed, TS).drop(ACTION)
    assert same_rows(loaded.f_order, facts)


def test_orders_without_a_date_make_one_fact_each(spark, scratch):
    facts = frame(spark, "f_order", [(1, 5, 6, 7, None, None, "created", ts("2025-01-02 02:00:00"))])
    keyed_schema = "product_id long, craftsman_id long, customer_id long, order_created_date date, order_completion_date date, order_status string, source_order_id long"
    keyed = spark.createDataFrame([(5, 6, 7, None, None, "done", 90), (5, 6, 7, None, None, "done", 90), (5, 6, 7, None, None, None, None),
                                   (5, 6, 7, d("2025-06-01"), None, "done", 91)], keyed_schema)
    write_table(facts, f"{scratch}/before", "f_order")
    first = warehouse.load_facts(f"{scratch}/before", keyed, f"{scratch}/first", TS)
    assert sorted((str(r.order_created_date), str(r.order_status)) for r in first.collect()) == [
        ("2025-06-01", "done"), ("None", "None"), ("None", "created"), ("None", "done")]
    assert first.select("order_id").distinct().count() == 4

    later = ts("2025-07-02 03:00:00")
    again = warehouse.load_facts(f"{scratch}/first", keyed, f"{scratch}/second", later)
    assert same_rows(again.drop("load_dttm"), first.drop("load_dttm"))
    assert {r.order_id for r in again.where("load_dttm < '2025-07-02'").collect()} == {1}


def test_replayed_load_adds_no_facts(spark, data_root, scratch):
    data = f"{data_root}/odd"
    first = warehouse.warehouse_load(spark, data, data, f"{scratch}/first", TS)
    again = warehouse.warehouse_load(spark, data, f"{scratch}/first", f"{scratch}/second", ts("2025-07-02 03:00:00"))
    for name, table in first.tables().items():
        assert same_rows(again.tables()[name].drop("load_dttm"), table.drop("load_dttm"))


@pytest.fixture()
def folder(spark, scratch) -> str:
    extract(spark, f"{scratch}/data")
    write_tables(spark, f"{scratch}/data", {
        "d_craftsman": [(1, *CRAFT, TS)], "d_product": [], "d_customer": [(3, *CUST, TS)],
        "f_order": [(9, 2, 1, 3, d("2024-01-05"), None, "created", TS)]})
    return f"{scratch}/data"


def test_repeated_orders_change_no_table(spark, scratch, folder):
    twice = f"{scratch}/twice"
    for name, rows in {**read_extract(spark, folder), **read_warehouse(spark, folder)}.items():
        write_table(rows.unionByName(rows) if name == "craft_market_wide" else rows, twice, name)
    once = warehouse.warehouse_load(spark, folder, folder, f"{scratch}/once", TS)
    again = warehouse.warehouse_load(spark, twice, twice, f"{scratch}/again", TS)
    assert again.rejects == once.rejects
    for name, table in once.tables().items():
        assert same_rows(again.tables()[name], table)
    for name in ("merge_key_conflicts", "fact_key_source_conflicts", "undated_facts"):
        assert same_rows(*[spark.read.parquet(f"{scratch}/{run}/{name}.parquet") for run in ("again", "once")])


def test_load_meets_parent_tables_once(spark, scratch, folder, monkeypatch):
    made = []
    feeds_of = feeds.feeds
    monkeypatch.setattr(feeds, "feeds", lambda tables: made.append(1) or feeds_of(tables))
    warehouse.warehouse_load(spark, folder, folder, f"{scratch}/out", TS)
    assert len(made) == 1
