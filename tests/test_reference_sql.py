"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from martforge import jobs
from martforge.plans import incremental
from martforge.sources.tables import read_warehouse
from martforge.sql import reference_sql
from tests.compare import diff, same_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    assert diff(getattr(jobs, name)(spark, folder), folder, SQL[name]) is None


# the odd tables hold NULL customer fields, so a stored mart would break its NOT NULL rules
_TESTED_BELOW = {"mart_full_build"}


@pytest.mark.parametrize("name", sorted(set(SQL) - _TESTED_BELOW))
def test_matches_reference_odd(spark, data_root, name):
    folder = f"{data_root}/odd"
    assert diff(getattr(jobs, name)(spark, folder), folder, SQL[name]) is None


def test_full_build_sets_incomplete_rows_aside(spark, data_root, scratch):
    tables = read_warehouse(spark, f"{data_root}/odd")
    mart = incremental.refresh_tables(spark, tables, None, scratch)
    aside = spark.read.parquet(f"{scratch}/{incremental.SET_ASIDE_TABLE}.parquet")
    required = [c for c in mart.columns if c != "median_time_order_completed"]
    assert mart.dropna(subset=required).count() == mart.count()
    assert aside.where("size(null_columns) = 0").count() == 0
    keys = mart.select("customer_id", "report_period").unionByName(aside.select("customer_id", "report_period"))
    report = jobs.customer_monthly_report(spark, f"{data_root}/odd").select("customer_id", "report_period")
    assert aside.count() > 0 and same_rows(keys.collect(), report.collect())
