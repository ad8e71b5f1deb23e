"""Deltas by customer worked by hand, a whole run repeated after a stop, and summaries against exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martforge import jobs
from martforge.plans import incremental, run, warehouse
from martforge.plans.star import join_star
from martforge.schemas import WAREHOUSE_TABLES
from martforge.sources.tables import read_warehouse, write_table
from tests.builders import d, frame, money, ts
from tests.compare import same_rows

OLD, NEW, MARK = ts("2025-01-02 02:00:00"), ts("2025-06-20 02:00:00"), ts("2025-06-01 00:00:00")
MAY = d("2025-05-05")
#: Made-up people: 1 is in the mart and has a new order, 2 is new to it, 3 has not changed.
ROWS = {
    "d_craftsman": [(10, "Anna", None, None, "anna@example.com", OLD)],
    "d_product": [(5, "mug", "clay", "decor", money("25.00"), OLD)],
    "d_customer": [(i, name, "Oak", MAY, f"{name}@example.com", OLD) for i, name in ((1, "cara"), (2, "dan"), (3, "eve"))],
    "f_order": [(i, 5, 10, customer, MAY, None, "created", stamp) for i, customer, stamp in
                ((100, 1, OLD), (101, 1, NEW), (102, 1, NEW), (200, 2, NEW), (201, 2, NEW), (300, 3, OLD), (400, 9, NEW))],
}


def test_new_and_known_customers_of_a_delta(spark, scratch):
    w = {name: frame(spark, name, rows) for name, rows in ROWS.items()}
    early = w | {"f_order": w["f_order"].where(F.col("load_dttm") <= F.lit(MARK))}
    mart = incremental.refresh_tables(spark, early, None, scratch)
    assert sorted(r.customer_id for r in mart.collect()) == [1, 3]

    tables = (w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    delta = incremental.delta_extract(*tables, mart, MARK)
    assert {r.order_id: r.exist_customer_id for r in delta.collect()} == {101: 1, 102: 1, 200: None, 201: None}
    assert sorted(r.order_id for r in incremental.new_customer_delta(delta, mart).collect()) == [200, 201]
    # All orders of a known customer with a change, the old one included, and each once.
    customers = incremental.find_changes(w, mart, incremental.read_log(spark, scratch), f"{scratch}/changes", mark=MARK).customers
    assert sorted(r.order_id for r in incremental.known_customer_history(join_star(*tables), customers).collect()) == [100, 101, 102]


@pytest.mark.parametrize("stops_at", ["f_order", incremental.LOG_TABLE])
def test_whole_run_repeated_after_a_stop(spark, data_root, scratch, monkeypatch, stops_at):
    data, previous = f"{data_root}/sf0.001", f"{scratch}/previous"
    tables = read_warehouse(spark, data)
    for name in WAREHOUSE_TABLES:
        write_table(tables[name], previous, name)
    incremental.refresh_tables(spark, tables, None, previous)
    now = ts("2025-07-01 03:00:00")
    whole = run.load_and_refresh(spark, data, previous, f"{scratch}/whole", now)

    def stops(df, folder, name, *args, **options):
        if name == stops_at:
            raise KeyboardInterrupt
        return write_table(df, folder, name, *args, **options)

    with monkeypatch.context() as patched:
        for module in (warehouse, incremental):
            patched.setattr(module, "write_table", stops)
        with pytest.raises(KeyboardInterrupt):
            run.load_and_refresh(spark, data, previous, f"{scratch}/stopped", now)
    assert same_rows(run.load_and_refresh(spark, data, previous, f"{scratch}/stopped", now), whole)
    assert same_rows(incremental.read_log(spark, f"{scratch}/stopped"), incremental.read_log(spark, f"{scratch}/whole"))


def test_load_changes_equal_the_load(spark, data_root):
    data = f"{data_root}/sf0.001"
    told = {r.table_name: r for r in jobs.warehouse_load_changes(spark, data).collect()}
    before, loaded = read_warehouse(spark, data), jobs._load(spark, data, data, jobs.LOAD_STAMP, "load").tables()
    assert set(told) == set(WAREHOUSE_TABLES)
    for name, r in told.items():
        stamped = loaded[name].where(F.col("load_dttm") == F.lit(jobs.LOAD_STAMP)).count()
        assert r.rows_insert == loaded[name].count() - before[name].count()
        assert (r.rows_insert + r.rows_update, r.rows_keep) == (stamped, loaded[name].count() - stamped)


def test_approximate_reports_are_close(spark, data_root):
    data = f"{data_root}/sf0.01"
    counts = {r.report_period: r for r in jobs.approx_customers_per_period(spark, data).collect()}
    exact = jobs.monthly_order_count(spark, data).groupBy("report_period").count().collect()
    assert len(exact) == len(counts)
    assert all(abs(counts[r.report_period].approx_customers - r["count"]) <= max(1, 0.05 * r["count"]) for r in exact)
    # A median of few values is one of the two in the middle.
    medians = jobs.approx_monthly_median_days(spark, data).join(jobs.monthly_median_days(spark, data).dropna(), ["customer_id", "report_period"])
    days = jobs.join_star(spark, data).select("customer_id", F.date_format("order_created_date", "yyyy-MM").alias("report_period"),
                                              F.datediff("order_completion_date", "order_created_date").alias("days")).dropna()
    sides = days.join(medians, ["customer_id", "report_period"]).groupBy("customer_id", "report_period").agg(
        F.count_if(F.col("days") <= F.col("approx_median")).alias("below"), F.count_if(F.col("days") >= F.col("approx_median")).alias("above"),
        F.count(F.lit(1)).alias("n"))
    assert sides.count() > 0 and sides.where("2 * below < n OR 2 * above < n").isEmpty()
