"""Tables that a later call replaces: named staged copies and described catalog tables."""

from __future__ import annotations

import pytest

from martforge import jobs
from martforge.schemas import REPORT_COMMENT, REPORT_SCHEMA
from martforge.sources.tables import replace_catalog_table, stage_named


def test_a_staged_copy_replaces_the_earlier_one(spark):
    first = stage_named(spark.range(3), "numbers")
    second = stage_named(spark.range(5, 7), "numbers")
    assert sorted(r.id for r in second.collect()) == [5, 6]
    assert {f.rsplit("/", 1)[0] for f in first.inputFiles()} == {f.rsplit("/", 1)[0] for f in second.inputFiles()}


def test_a_described_table_replaces_the_earlier_one(spark, data_root):
    folder = f"{data_root}/sf0.001"
    jobs.table_replace(spark, folder)
    rows = jobs.table_replace(spark, folder).count()
    assert spark.table("customer_report").count() == rows > 0
    assert spark.catalog.getTable("customer_report").description == REPORT_COMMENT
    comments = {c.name: c.description for c in spark.catalog.listColumns("customer_report")}
    assert comments == {f.name: f.metadata["comment"] for f in REPORT_SCHEMA.fields}


def test_tables_that_own_their_files_are_not_replaced(spark, scratch):
    spark.createDataFrame([(1,)], "id long").write.saveAsTable("own_files")
    try:
        with pytest.raises(ValueError, match="own_files"):
            replace_catalog_table(spark.range(2), spark.range(2).schema, scratch, "own_files", "numbers")
    finally:
        spark.sql("DROP TABLE own_files")
