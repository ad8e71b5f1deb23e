"""Surrogate ids and positions equal a brute-force numbering, whatever the partitioning."""

from __future__ import annotations

from tests.compare import same_rows

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martforge.operators.keys import assign_ids, global_positions


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.text(max_size=3)),
                unique=True, max_size=60))
def test_positions_match_sorted_order(spark, rows):
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = {(r["a"], r["b"]): r["pos"] for r in global_positions(df, ["a", "b"], "pos", 100).collect()}
    # brute force: NULLs first, then ascending; strings in code-point order
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0,
                                          r[1].encode("utf-8")))
    assert got == {r: 101 + i for i, r in enumerate(ordered)}


def test_ids_do_not_depend_on_layout(spark):
    base = spark.range(500).select(F.format_string("k%03d", (F.col("id") * 37) % 500).alias("key"))
    existing = spark.createDataFrame([(41,)], "key_id long")
    one = assign_ids(base.coalesce(1), ["key"], "key_id", existing)
    many = assign_ids(base.repartition(13), ["key"], "key_id", existing)
    assert same_rows(one.collect(), many.collect())
    ids = [r["key_id"] for r in one.collect()]
    assert sorted(ids) == list(range(42, 542))
