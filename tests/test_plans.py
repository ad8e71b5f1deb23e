"""Plan shape: built-in expressions only, no cartesian products, pruned and pushed scans."""

from __future__ import annotations

from datetime import datetime

import pytest

from martforge.plans import incremental
from martforge.plans.report import customer_monthly_report
from martforge.plans.star import report_detail
from martforge.sources.tables import read_warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_or_cartesian_work(spark, data_root):
    w = read_warehouse(spark, f"{data_root}/sf0.001")
    report = plan_text(customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"]))
    text = plan_text(report_detail(w["f_order"], w["d_product"], w["d_craftsman"]))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in report + text
    # every aggregate reads the stored detail; the fact itself was joined once, before
    assert "f_order.parquet" not in report and text.count("f_order.parquet") == 1
    # the fact scan reads only the columns the report needs: no load stamp
    fact_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "f_order.parquet" in line]
    assert fact_scans
    for line in fact_scans:
        assert "load_dttm" not in line.split("ReadSchema:")[1]


def test_mark_filter_reaches_the_scan(spark, data_root):
    w = read_warehouse(spark, f"{data_root}/sf0.001")
    log = spark.createDataFrame([(1, datetime(2025, 6, 1))], "id long, load_dttm timestamp_ntz")
    text = plan_text(incremental.facts_after_mark(w["f_order"], log))
    assert "PushedFilters: [IsNotNull(load_dttm), GreaterThan(load_dttm" in text


def test_merge_labels_every_row(spark, data_root):
    from martforge import jobs

    folder = f"{data_root}/sf0.01"
    merged = jobs.merge_upsert(spark, folder)
    before = read_warehouse(spark, folder)["d_product"]
    counts = {r["action"]: r["count"] for r in merged.groupBy("action").count().collect()}
    assert counts.get("update", 0) + counts.get("keep", 0) == before.count()
    top = before.agg({"product_id": "max"}).first()[0]
    inserted = merged.where("action = 'insert'")
    assert inserted.where(f"product_id <= {top}").count() == 0
    assert merged.select("product_id").distinct().count() == merged.count()


def test_replaced_table_keeps_types_and_descriptions(spark, data_root):
    from martforge import jobs
    from martforge.schemas import REPORT_SCHEMA

    stored = jobs.table_replace(spark, f"{data_root}/sf0.001")
    assert [(f.name, f.dataType) for f in stored.schema.fields] == \
        [(f.name, f.dataType) for f in REPORT_SCHEMA.fields]
    assert all(f.metadata.get("comment") for f in stored.schema.fields)


def test_refresh_refuses_a_log_without_its_mart(spark, data_root, scratch):
    tables = read_warehouse(spark, f"{data_root}/sf0.001")
    log = spark.createDataFrame([(1, datetime(2025, 6, 1))], incremental.LOG_SCHEMA)
    log.write.parquet(f"{scratch}/{incremental.LOG_TABLE}.parquet")
    with pytest.raises(FileNotFoundError, match="no customer_report_datamart"):
        incremental.refresh_tables(spark, tables, scratch, f"{scratch}/out")
