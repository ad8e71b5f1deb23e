"""Streams split into several batches give the batch results, and a restart repeats nothing."""

from __future__ import annotations

from tests.compare import same_rows

from pyspark.sql import functions as F

from martforge.plans.report import customer_monthly_report
from martforge.plans.stored_mart import StoredMart
from martforge.schemas import EXTRACT_TABLES, REPORT_COLUMNS, WAREHOUSE_TABLES
from martforge.sources import feeds
from martforge.sources.tables import read_extract, read_table, read_warehouse, write_table
from martforge.streaming import pipelines
from martforge.functions.columns import report_period


def split_copy(spark, source_dir, target_dir, names, streamed, parts=3):
    """Copy tables; the streamed ones as several files so a stream sees several batches."""
    for name in names:
        df = read_table(spark, source_dir, name)
        if name in streamed:
            df = df.repartition(parts)
        else:
            df = df.coalesce(1)
        write_table(df, target_dir, name)


def test_status_counts_and_mart_refresh_over_batches(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    data = f"{scratch}/data"
    split_copy(spark, src, data, WAREHOUSE_TABLES, {"f_order"})
    w = read_warehouse(spark, data)

    counts = pipelines.stream_monthly_status_counts(spark, data, f"{scratch}/s1", max_files=1)
    expected = w["f_order"].groupBy(report_period().alias("report_period"), "order_status").count()
    assert same_rows(counts.collect(), expected.collect())

    mart = pipelines.stream_mart_refresh(spark, data, f"{scratch}/s2", max_files=1)
    report = customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])
    assert same_rows(mart.select(*REPORT_COLUMNS).collect(), report.collect())
    ids = [r["id"] for r in mart.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(r.id for r in StoredMart(spark, f"{scratch}/s2/mart").log().collect()) == [0, 1, 2]

    # a restart finds nothing new and applies nothing twice
    again = pipelines.stream_mart_refresh(spark, data, f"{scratch}/s2", max_files=1)
    assert same_rows(again.collect(), mart.collect())


def test_conformed_orders_stream_emits_each_row_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    data = f"{scratch}/data"
    split_copy(spark, src, data, EXTRACT_TABLES, set(feeds.ORDER_TABLE.values()))
    out = pipelines.stream_conformed_orders(spark, data, f"{scratch}/s", max_files=1)
    expected = feeds.conformed_orders(read_extract(spark, data))
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_fact_stream_in_one_batch_equals_one_upsert(spark, data_root, scratch):
    from martforge import jobs

    data = f"{data_root}/sf0.001"
    streamed = pipelines.stream_fact_upsert(spark, data, f"{scratch}/s", jobs.LOAD_STAMP)
    batch = jobs.fact_order_upsert(spark, data)
    assert same_rows(streamed.collect(), batch.collect())


def test_fact_stream_in_several_batches_gives_the_same_facts(spark, data_root, scratch):
    from martforge import jobs

    data = f"{scratch}/data"
    split_copy(spark, f"{data_root}/odd", data, EXTRACT_TABLES + WAREHOUSE_TABLES, set(feeds.ORDER_TABLE.values()))
    streamed = pipelines.stream_fact_upsert(spark, data, f"{scratch}/s", jobs.LOAD_STAMP, max_files=1)
    batch = jobs.fact_order_upsert(spark, data)
    keys = ["product_id", "craftsman_id", "customer_id", "order_created_date"]
    assert same_rows(streamed.select(keys).collect(), batch.select(keys).collect())
    assert streamed.select("order_id").distinct().count() == streamed.count()
