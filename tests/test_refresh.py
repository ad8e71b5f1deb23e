"""An incremental refresh equals a full rebuild, and ids of untouched rows never change."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from martforge.plans import incremental, run, stored_mart
from martforge.plans.report import customer_monthly_report
from martforge.plans.stored_mart import StoredMart
from martforge.schemas import REPORT_COLUMNS
from martforge.sources.tables import read_warehouse
from tests.compare import same_rows


def test_refresh_after_partial_build_equals_rebuild(spark, data_root, scratch):
    w = read_warehouse(spark, f"{data_root}/sf0.001")
    cut = datetime(2025, 3, 1)
    early = {n: df.where(F.col("load_dttm") <= F.lit(cut)) for n, df in w.items()}
    first = incremental.refresh_tables(spark, early, None, f"{scratch}/a").collect()
    second = incremental.refresh_tables(spark, w, f"{scratch}/a", f"{scratch}/b")
    full = customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    assert same_rows(second.select(*REPORT_COLUMNS).collect(), full.collect())
    before = {(r["customer_id"], r["report_period"]): r["id"] for r in first}
    after = {(r["customer_id"], r["report_period"]): r["id"] for r in second.collect()}
    assert all(after[k] == v for k, v in before.items())


def test_catch_up_logs_each_run_and_ends_at_the_full_report(spark, data_root, scratch, monkeypatch):
    w = read_warehouse(spark, f"{data_root}/sf0.001")
    w["d_customer"] = w["d_customer"].withColumn("customer_address", F.when(F.col("customer_id") % 7 > 0, F.col("customer_address")))
    mark = datetime(2025, 6, 25)
    mart = StoredMart(spark, f"{scratch}/mart")
    mart.refresh({n: df.where(F.col("load_dttm") <= F.lit(mark)) for n, df in w.items()})
    start_mark = incremental.read_mark(mart.log())
    ids = {(r.customer_id, r.report_period): r.id for r in mart.rows().collect()}
    runs = run.later_runs(w, start_mark)
    assert len(runs) > 2

    # The second cycle stops when its months are written but not logged, the next attempt before it is prepared.
    append, calls = stored_mart.append_rows, []

    def stops_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return append(*args)

    monkeypatch.setattr(stored_mart, "append_rows", stops_once)
    with pytest.raises(KeyboardInterrupt):
        run.catch_up(spark, w, f"{scratch}/mart")
    assert run.later_runs(w, incremental.read_mark(mart.log())) == runs[1:]
    run.catch_up(spark, w, f"{scratch}/mart")

    assert sorted(r.load_dttm for r in mart.log().collect()) == [start_mark, *runs]
    full = customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    rows = mart.rows()
    assert same_rows(rows.select(*REPORT_COLUMNS), full)
    after = {(r.customer_id, r.report_period): r.id for r in rows.collect()}
    assert all(after[k] == v for k, v in ids.items()) and len(set(after.values())) == len(after)
    # Another catch-up finds nothing to do.
    assert run.catch_up(spark, w, f"{scratch}/mart").count() == 0


def test_catch_up_writes_months_once_for_all_runs(spark, data_root, scratch, monkeypatch):
    w = read_warehouse(spark, f"{data_root}/sf0.001")
    mart = StoredMart(spark, f"{scratch}/mart")
    mart.refresh({n: df.where(F.col("load_dttm") <= F.lit(datetime(2025, 6, 26))) for n, df in w.items()})
    replace, append, calls, seen = StoredMart._replace_months, stored_mart.append_rows, [], []
    monkeypatch.setattr(StoredMart, "_replace_months", lambda self, path: (calls.append(path), replace(self, path)))

    def logs(*args):
        append(*args)
        seen.append((incremental.read_mark(mart.log()), mart.rows().count(), mart.rows().select("id").distinct().count()))

    monkeypatch.setattr(stored_mart, "append_rows", logs)
    assert run.catch_up(spark, w, f"{scratch}/mart").count() == len(seen) > 2 and len(calls) == 1
    # After each run the mart has the rows of the report over what that run could see.
    for mark, rows, ids in seen[:2]:
        report = customer_monthly_report(*[w[n].where(F.col("load_dttm") <= F.lit(mark)) for n in ("f_order", "d_customer", "d_product", "d_craftsman")])
        assert rows == ids == report.count()


def test_only_changed_months_are_rewritten(spark, data_root, scratch):
    w = read_warehouse(spark, f"{data_root}/sf0.001")
    mart = StoredMart(spark, f"{scratch}/mart")
    mart.refresh(w)
    files = {r[0] for r in mart.rows().select(F.input_file_name()).distinct().collect()}
    order = w["f_order"].where("order_created_date IS NOT NULL AND order_status = 'created'").orderBy("order_id").first()
    done = F.col("order_id") == order.order_id
    w["f_order"] = w["f_order"].withColumns({
        "order_status": F.when(done, "done").otherwise(F.col("order_status")),
        "load_dttm": F.when(done, F.lit(datetime(2025, 8, 1)).cast("timestamp_ntz")).otherwise(F.col("load_dttm"))})
    mart.refresh(w)
    kept = {r[0] for r in mart.rows().select(F.input_file_name()).distinct().collect()} & files
    assert files - kept and all(f"report_period={order.order_created_date:%Y-%m}/" in f for f in files - kept)
    full = customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    assert same_rows(mart.rows().select(*REPORT_COLUMNS), full)


def test_incomplete_rows_of_untouched_customers_stay_set_aside(spark, data_root, scratch):
    w = read_warehouse(spark, f"{data_root}/sf0.001")
    incomplete, touched = [r[0] for r in w["f_order"].select("customer_id").distinct().orderBy("customer_id").limit(2).collect()]
    is_incomplete = F.col("customer_id") == incomplete
    w["d_customer"] = w["d_customer"].withColumn("customer_address", F.when(~is_incomplete, F.col("customer_address")))
    incremental.refresh_tables(spark, w, None, f"{scratch}/a")
    later = F.when(F.col("customer_id") == touched, F.lit(datetime(2025, 8, 1)).cast("timestamp_ntz")).otherwise(F.col("load_dttm"))
    w["d_customer"] = w["d_customer"].withColumn("load_dttm", later)
    mart = incremental.refresh_tables(spark, w, f"{scratch}/a", f"{scratch}/b")
    before, after = (incremental.read_set_aside(spark, f"{scratch}/{x}") for x in "ab")
    assert before.where(is_incomplete).count() > 0 and same_rows(after.collect(), before.collect())
    full = customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    assert same_rows(mart.unionByName(after).select(*REPORT_COLUMNS).collect(), full.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_change_detection_matches_the_star_filter(spark, data_root, folder):
    from martforge.functions.columns import any_newer, greatest_stamp
    from martforge.plans.star import STAMP_COLUMNS, join_star

    w = read_warehouse(spark, f"{data_root}/{folder}")
    mark = datetime(2025, 6, 1)
    touched = incremental.touched_facts(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"], mark)
    star = join_star(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    brute = star.where(any_newer(STAMP_COLUMNS, mark)).withColumn("last_touched", greatest_stamp(*STAMP_COLUMNS))
    per_fact = ["order_id", "customer_id", "product_id", "craftsman_id"]
    got = touched.groupBy(*per_fact).agg(F.max("last_touched").alias("t"))
    want = brute.groupBy(*per_fact).agg(F.max("last_touched").alias("t"))
    assert same_rows(got, want)
    assert want.count() > 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_touched_customers_own_the_touched_facts(spark, data_root, folder):
    w = read_warehouse(spark, f"{data_root}/{folder}")
    star = [w[name] for name in ("f_order", "d_customer", "d_product", "d_craftsman")]
    mark = datetime(2025, 6, 1)
    want = incremental.touched_facts(*star, mark).groupBy("customer_id").agg(F.max("last_touched").alias("last_touched"))
    assert want.count() > 0 and same_rows(incremental.touched_customers(*star, mark), want)
