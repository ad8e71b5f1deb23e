"""Report properties: layout independence and totals that add up to the facts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge.plans.report import customer_monthly_report
from martforge.plans.star import join_star
from martforge.sources.tables import read_warehouse
from tests.compare import same_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_warehouse(spark, f"{data_root}/sf0.001")


def report(t):
    return customer_monthly_report(t["f_order"], t["d_customer"], t["d_product"], t["d_craftsman"])


def test_report_does_not_depend_on_layout(spark, tables):
    expected = report(tables)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        # scattered input: facts spread over many partitions in a random order
        shuffled = dict(tables)
        shuffled["f_order"] = tables["f_order"].repartition(13).orderBy(F.rand(7))
        assert same_rows(report(shuffled), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_totals_add_up_to_the_star(tables):
    t = tables
    star = join_star(t["f_order"], t["d_customer"], t["d_product"], t["d_craftsman"])
    facts, prices = star.agg(F.count("order_id"), F.sum("product_price")).first()
    counted, spent = report(t).agg(F.sum("count_order"), F.sum("customer_money")).first()
    assert counted == facts
    assert spent == prices
