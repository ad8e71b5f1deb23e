"""Groupings with almost as many groups as rows are dealt out to tasks of bounded size."""

from __future__ import annotations

import pytest

from martforge import jobs
from martforge.operators import spread
from martforge.sources.tables import read_table
from tests.builders import d, money, ts, write_tables

T = ts("2025-01-02 02:00:00")
N = 400


@pytest.fixture()
def folder(spark, scratch, monkeypatch) -> str:
    """One order for each of 400 customers, at most 10 rows for a task."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    write_tables(spark, scratch, {
        "d_craftsman": [(1, "Anna", None, None, "anna@example.com", T)],
        "d_product": [(1, "mug", "clay mug", "decor", money("25.00"), T)],
        "d_customer": [(i, f"c{i}", None, None, f"c{i}@example.com", T) for i in range(N)],
        "f_order": [(i, 1, 1, i, d("2024-01-05"), None, "created", T) for i in range(N)]})
    return scratch


def test_tasks_grow_with_the_table(spark, folder):
    facts = read_table(spark, folder, "f_order")
    assert spread.tasks_for(facts) == max(N // 10, spark.sparkContext.defaultParallelism)
    assert spread.tasks_for(facts.limit(0)) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("job", [jobs.category_counts, jobs.window_row_number, jobs.top_category])
def test_no_task_groups_more_than_its_share(spark, folder, job):
    sizes = job(spark, folder).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == spread.tasks_for(read_table(spark, folder, "f_order"))
    assert sum(sizes) == N and max(sizes) < N / 8


def test_retention_deals_out_both_steps(spark, folder):
    plan = jobs.customer_cohort_retention(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(f", {spread.tasks_for(read_table(spark, folder, 'f_order'))}), REPARTITION_BY_NUM") == 2


@pytest.mark.parametrize("few", [0, 100])
def test_rows_are_selected_by_id_where_they_lie(spark, monkeypatch, few):
    monkeypatch.setattr(spread, "FEW_PAIRS", few)
    table = spark.createDataFrame([(i, str(i)) for i in (-65, -1, 0, 1, 63, 63, 64, 127, 5_000_000_000, None)], "id long, text string")
    ids = spark.createDataFrame([(i,) for i in (-1, 0, 63, 63, 127, 128, 5_000_000_000, None)], "id long")
    found = spread.select_ids(table, ids, "id", "left_semi")
    assert sorted(r.id for r in found.collect()) == [-1, 0, 63, 63, 127, 5_000_000_000]
    others = spread.select_ids(table, ids, "id", "left_anti")
    assert sorted((r.id is not None, r.id) for r in others.where("id IS NOT NULL").collect()) == [(True, i) for i in (-65, 1, 64)]
    assert others.where("id IS NULL").count() == 1
