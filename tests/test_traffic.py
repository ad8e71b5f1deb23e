"""What joins send over the network: long texts and wide report rows stay where they are."""

from __future__ import annotations

import pytest

from martforge.operators import spread
from martforge.operators.upsert import ACTION, upsert_rows
from martforge.plans import warehouse
from martforge.plans.report import customer_monthly_report
from martforge.schemas import CRAFTSMAN, CUSTOMER, PRODUCT
from martforge.sources import feeds
from martforge.sources.tables import read_warehouse
from tests.builders import d, money, ts, write_tables
from tests.compare import same_rows
from tests.test_feeds import extract

T = ts("2025-01-02 02:00:00")


@pytest.fixture()
def no_small_tables(spark):
    """Every table counts as too large for a broadcast that the library does not ask for."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.fixture()
def tables(spark, scratch):
    write_tables(spark, scratch, {
        "d_craftsman": [(1, "Anna", None, None, "anna@example.com", T)],
        "d_product": [(2, "mug", "clay mug", "decor", money("25.00"), T)],
        "d_customer": [(3, "Cara", "Oak 1", None, "cara@example.com", T), (4, "Dee", "Oak 2", None, "dee@example.com", T)],
        "f_order": [(1, 2, 1, 3, d("2024-01-05"), None, "created", T), (2, 2, 1, 3, None, None, "done", T),
                    (3, 2, 1, 4, d("2024-01-05"), None, "created", T), (4, 9, 9, 9, d("2024-01-05"), None, "created", T)]})
    return read_warehouse(spark, scratch)


def shuffles(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_few_craftsmen_are_sent_to_all_tasks(tables, no_small_tables, monkeypatch):
    dims = [tables[f"d_{name}"] for name in ("craftsman", "product", "customer")]
    few = warehouse.facts_with_natural_keys(tables["f_order"], *dims)
    assert len(shuffles(few)) == 4 and not any("craftsman_name" in line or "craftsman_id" in line.split("(")[1] for line in shuffles(few))
    rows = few.collect()
    monkeypatch.setattr(spread, "FEW_ROWS", 0)
    many = warehouse.facts_with_natural_keys(tables["f_order"], *dims)
    assert len(shuffles(many)) == 6 and same_rows(many.collect(), rows)


def test_lookup_gives_the_same_ids_with_few_craftsmen(spark, tables, no_small_tables):
    orders = spark.createDataFrame(
        [(7, d("2024-01-05"), None, "done", "Anna", "anna@example.com", "mug", "clay mug", money("25.00"), "Cara", "cara@example.com"),
         (8, None, None, "done", "Boris", "boris@example.com", "mug", "clay mug", money("25.00"), "Cara", "cara@example.com")],
        "order_id long, order_created_date date, order_completion_date date, order_status string, craftsman_name string, craftsman_email string, "
        "product_name string, product_description string, product_price decimal(15,2), customer_name string, customer_email string")
    dims = [tables[d.table] for d in (CRAFTSMAN, PRODUCT, CUSTOMER)]
    few, many = (warehouse.surrogate_lookup(orders, *dims, few_craftsmen=few) for few in (True, False))
    assert len(shuffles(few)) == len(shuffles(many)) - 2
    assert [tuple(r) for r in few.collect()] == [tuple(r) for r in many.collect()] == [(2, 1, 3, d("2024-01-05"), None, "done", 7)]


def test_whole_orders_do_not_move_to_find_rejects(spark, scratch):
    orphans = feeds._missing_parent_rows(extract(spark, scratch))
    assert {source: sorted(r.order_id for r in rows.collect()) for source, rows in orphans.items()} == {2: [3, 4], 3: [5], 4: []}
    assert not any(shuffles(rows) for rows in orphans.values())


def test_report_rows_know_the_rows_they_replace(spark, tables, no_small_tables):
    star = [tables[name] for name in ("f_order", "d_customer", "d_product", "d_craftsman")]
    plain = customer_monthly_report(*star)
    stored = plain.where("customer_id = 3").selectExpr("IF(report_period IS NULL, 11L, 12L) AS id", "*")
    rows = customer_monthly_report(*star, stored=stored)
    assert same_rows(rows.drop("id"), plain)
    assert {(r.customer_id, r.report_period): r.id for r in rows.collect()} == {(3, None): 11, (3, "2024-01"): 12, (4, "2024-01"): None}


def test_rows_replace_by_id(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, None, 20), (5, "c", 30)], "id long, key string, value int")
    rows = spark.createDataFrame([("a", 11, 1), (None, 21, 2), ("z", 2, None), ("d", 1, None)], "key string, value int, id long")
    merged = upsert_rows(target, rows, ["key"], "id")
    assert sorted((r.id, r.key, r.value, r[ACTION]) for r in merged.collect()) == [
        (1, "a", 11, "update"), (2, None, 21, "update"), (5, "c", 30, "keep"), (6, "d", 1, "insert"), (7, "z", 2, "insert")]


def test_report_deals_orders_out_by_customer_alone(spark, tables, no_small_tables):
    star = [tables[name] for name in ("f_order", "d_customer", "d_product", "d_craftsman")]
    stored = customer_monthly_report(*star).selectExpr("IF(report_period IS NULL, 11L, 12L) AS id", "*")
    moved = shuffles(customer_monthly_report(*star, stored=stored.localCheckpoint()))
    keys = [line.split("hashpartitioning(")[1].split(")")[0].split(", ")[:-1] for line in moved]
    assert len(keys) == 5 and all(len(key) == 1 and "customer_id#" in key[0] for key in keys)


def test_rows_of_a_month_meet_by_customer(spark, tables):
    star = [tables[name] for name in ("f_order", "d_customer", "d_product", "d_craftsman")]
    again = customer_monthly_report(*star, customers=spark.createDataFrame([(3,), (3,), (8,)], "customer_id long"))
    assert sorted((r.customer_id, r.report_period or "", r.count_order, r.count_order_done) for r in again.collect()) == [
        (3, "", 1, 1), (3, "2024-01", 1, 0)]


def test_a_mart_stays_where_it_lies_when_rows_replace_others(spark, no_small_tables):
    target = spark.createDataFrame([(1, "a", 10), (2, None, 20)], "id long, key string, value int")
    rows = spark.createDataFrame([("a", 11, 1), ("d", 1, None)], "key string, value int, id long")
    assert not any("hashpartitioning(id" in line for line in shuffles(upsert_rows(target, rows, ["key"], "id")))
