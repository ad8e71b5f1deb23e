"""What a load did to orders, months and values: a small extract worked by hand, and checks on the given one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.plans import audit, warehouse
from martforge.plans.report import customer_monthly_report
from martforge.schemas import DIMENSIONS, EXTRACT_TABLES, FACT_KEY
from martforge.sources.feeds import conformed_orders, loadable_orders
from martforge.sources.tables import read_extract, read_table, read_warehouse
from tests.builders import d, money, ts, write_tables

T0, NOW = ts("2025-01-02 02:00:00"), ts("2025-07-01 03:00:00")
ANNA = (1, "Anna", "Main st", d("1980-01-01"), "anna@example.com")
MUG, VASE = (2, "mug", "clay", "decor", money("25.00")), (3, "vase", "glass", None, money("40.00"))
CARA, DAN = (4, "Cara", None, d("1990-01-01"), "cara@example.com"), (5, "Dan", "Oak 2", None, None)
MAY, JUNE = d("2025-05-05"), d("2025-06-06")

#: Made-up orders of the wide feed: (id, created, completed, status), then craftsman, product and customer.
ORDERS = [
    (10, MAY, MAY, "done", *ANNA, *MUG, *CARA),       # changes fact 100
    (9, MAY, None, "created", *ANNA, *MUG, *CARA),    # gives way to order 10
    (11, JUNE, None, "created", *ANNA, *VASE, *CARA), # new
    (11, JUNE, None, "created", *ANNA, *VASE, *CARA),
    (12, None, None, "created", *ANNA, *MUG, *CARA),  # new, without a date
    (12, None, None, "done", *ANNA, *MUG, *CARA),     # and another one of that id
    (13, JUNE, None, "created", *ANNA, *MUG, *DAN),   # a customer without an email
    (None, JUNE, None, "created", *ANNA, *VASE, *CARA),  # gives way to order 11
]


@pytest.fixture()
def loaded(spark, scratch):
    write_tables(spark, scratch, {name: [] for name in EXTRACT_TABLES} | {
        "craft_market_wide": ORDERS, "craft_market_orders": [(10, MAY, MAY, "done", *VASE, 1, 4), (14, MAY, None, None, *VASE, 8, 4)],
        "craft_market_craftsmans": [ANNA], "craft_market_customers": [CARA],
        "d_craftsman": [(*ANNA, T0)], "d_product": [(2, "mug", "clay", "decor", money("25.00"), T0), (3, "vase", "glass", "decor", money("40.00"), T0)],
        "d_customer": [(4, "Cara", "Oak 1", d("1990-01-01"), "cara@example.com", T0)],
        "f_order": [(100, 2, 1, 4, MAY, None, "created", T0), (101, 2, 1, 4, MAY, None, "created", T0)],
    })
    return warehouse.warehouse_load(spark, scratch, scratch, f"{scratch}/out", NOW)


def test_outcomes(spark, scratch, loaded):
    found = audit.order_outcomes(read_extract(spark, scratch), read_table(spark, scratch, "f_order"), loaded.tables())
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 10, "updated", 2), (1, 9, "superseded", 0), (1, 11, "inserted", 1), (1, 12, "inserted", 2), (1, 13, "rejected", 0),
        (1, None, "superseded", 0), (3, 10, "inserted", 1), (3, 14, "rejected", 0)], key=str)


def test_rejects_are_counted_while_written(spark, scratch, loaded):
    assert loaded.rejects == {"missing_parent": 1, "null_key": 1}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/out/run_report.parquet").collect()} == {("rejects: missing_parent", 1), ("rejects: null_key", 1)}


def test_facts_without_a_date_are_listed_once(spark, scratch, loaded):
    listed = warehouse.read_undated_facts(spark, f"{scratch}/out")
    assert sorted((r.source_order_id, r.order_status, r.customer_name, r.product_name) for r in listed.collect()) == [
        (12, "created", "Cara", "mug"), (12, "done", "Cara", "mug")]
    assert listed.join(loaded.f_order.where("order_created_date IS NULL"), "order_id").count() == 2
    warehouse.warehouse_load(spark, scratch, f"{scratch}/out", f"{scratch}/again", ts("2025-07-02 03:00:00"))
    assert warehouse.read_undated_facts(spark, f"{scratch}/again").count() == 0


def test_erased_values(spark, scratch):
    write_tables(spark, scratch, {
        "d_customer": [(1, "Cara", "Oak 1", d("1990-01-01"), "c@example.com", T0), (2, "Cara", None, None, "c@example.com", T0), (3, "Dan", " ", None, None, T0)],
        "d_craftsman": [(*ANNA, T0)], "d_product": [(2, "mug", "clay", "decor", money("25.00"), T0)], "f_order": [],
    })
    cara, other = (4, "Cara", None, None, "c@example.com"), (4, "Cara", None, d("1991-01-01"), "c@example.com")
    no_type = (2, "mug", "clay", None, money("25.00"))
    write_tables(spark, scratch, {"craft_market_wide": [(1, MAY, None, None, *ANNA, *no_type, *cara), (2, MAY, None, None, *ANNA, *no_type, *other)]})
    orders = read_table(spark, scratch, "craft_market_wide")
    assert sorted(map(tuple, audit.erased_values(read_warehouse(spark, scratch), orders).collect())) == [
        ("customer", 1, "address", "Oak 1", True), ("customer", 1, "birthday", "1990-01-01", False), ("product", 2, "type", "decor", True)]


def test_restatement_has_months_of_either_version(spark):
    columns = "customer_id long, report_period string, count_order long, customer_money decimal(15,2), platform_money long"
    before = spark.createDataFrame([(1, "2025-05", 1, money("10.00"), 1), (2, "2025-05", 1, None, None), (3, "2025-04", 2, money("4.00"), 0)], columns)
    after = spark.createDataFrame([(1, "2025-05", 2, money("30.00"), 3), (2, "2025-05", 1, None, None), (1, None, 1, money("7.00"), 1), (4, "2025-06", 1, None, None)], columns)
    assert {r[0]: tuple(r)[1:] for r in audit.report_restatement(before, after).collect()} == {
        "2025-04": (2, 0, money("4.00"), money("0.00"), 0, 0, 1), "2025-05": (2, 3, money("10.00"), money("30.00"), 1, 3, 1),
        None: (0, 1, money("0.00"), money("7.00"), 0, 1, 1), "2025-06": (0, 1, money("0.00"), money("0.00"), 0, 0, 1)}


def test_reports_agree_on_the_given_extract(spark, data_root, scratch):
    data = f"{data_root}/odd"
    result, given = warehouse.warehouse_load(spark, data, data, f"{scratch}/out", NOW), read_warehouse(spark, data)
    inserted = result.f_order.join(given["f_order"], "order_id", "left_anti")
    outcomes = audit.order_outcomes(read_extract(spark, data), given["f_order"], result.tables())
    assert outcomes.select("source", "order_id").distinct().count() == outcomes.count()
    # Every fact that the load wrote is credited to some order, to several if sources sent it under one id.
    assert outcomes.agg(F.sum("n_facts")).first()[0] >= result.f_order.where(F.col("load_dttm") == F.lit(NOW)).count() > inserted.count() > 0

    def full(w):
        return customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])

    months = audit.report_restatement(full(given), full(result.tables()))
    assert months.agg(F.sum(F.col("orders_after") - F.col("orders_before"))).first()[0] == inserted.count()

    # A value is gone after the load wherever that was certain, and nowhere that no order left it NULL.
    erased = {(r.dimension, r.row_id, r.attribute): r.certain for r in audit.erased_values(given, loadable_orders(conformed_orders(read_extract(spark, data)))).collect()}
    for dim in DIMENSIONS:
        after = {r[dim.id_col]: r for r in result.tables()[dim.table].collect()}
        for row in given[dim.table].collect():
            for column in dim.updates:
                certain = erased.get((dim.name, row[dim.id_col], column.removeprefix(f"{dim.name}_")))
                if row[column] is not None:
                    assert (after[row[dim.id_col]][column] is None) <= (certain is not None)
                    assert not certain or after[row[dim.id_col]][column] is None
    assert erased


def test_fact_key_conflicts_tell_orders_with_other_ids_apart(spark):
    keyed = spark.createDataFrame([(1, 2, 3, MAY, None, "done", 7), (1, 2, 3, MAY, None, "done", 8), (1, 2, 4, MAY, None, "done", 7), (1, 2, 4, MAY, None, "done", 7)],
                                  "product_id long, craftsman_id long, customer_id long, order_created_date date, order_completion_date date, order_status string, source_order_id long")
    assert [tuple(r[k] for k in [*FACT_KEY, "n_rows"]) for r in warehouse.fact_source_conflicts(keyed).collect()] == [(1, 2, 3, MAY, 2)]
