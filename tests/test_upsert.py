"""Merge semantics: NULL keys, NULL overwrites, shared keys, restamping and replay."""

from __future__ import annotations

from tests.compare import same_rows

from pyspark.sql import functions as F

from martforge.operators.upsert import ACTION, merge_upsert, pick_one_per_key, update_from
from martforge.schemas import CUSTOMER
from tests.builders import d, frame, ts

T0 = ts("2025-01-02 02:00:00")
TS = ts("2025-07-01 03:00:00")

TARGET = [
    (1, "Ann", "Elm 1", d("1990-01-01"), "ann@example.com", T0),
    (2, "Bob", "Elm 2", d("1991-01-01"), "bob@example.com", T0),
    (3, "Bob", "Elm 9", d("1991-01-01"), "bob@example.com", T0),   # shares Bob's key
    (4, "Cid", "Elm 4", d("1992-01-01"), None, T0),                 # NULL email never matches
    (9, "Dee", "Elm 5", d("1993-01-01"), "dee@example.com", T0),
]


def source(spark, rows):
    return spark.createDataFrame(rows, "customer_name string, customer_address string, "
                                       "customer_birthday date, customer_email string")


def merged(spark, rows, touch="always"):
    target = frame(spark, "d_customer", TARGET)
    out = merge_upsert(target, source(spark, rows), CUSTOMER.keys, CUSTOMER.updates,
                       "customer_id", ts=TS, touch=touch)
    return {r["customer_id"]: r for r in out.collect()}


def test_type1_merge(spark):
    rows = merged(spark, [
        ("Ann", None, d("1990-01-01"), "ann@example.com"),    # NULL overwrites
        ("Bob", "Elm 3", d("1991-01-01"), "bob@example.com"),  # both Bob rows updated
        ("Cid", "Elm 4", d("1992-01-01"), None),               # NULL key: inserted
        ("Eve", "Elm 6", d("1994-01-01"), "eve@example.com"),  # new key
    ])
    assert rows[1]["customer_address"] is None and rows[1]["load_dttm"] == TS
    assert rows[2]["customer_address"] == rows[3]["customer_address"] == "Elm 3"
    assert rows[4]["load_dttm"] == T0 and rows[9]["load_dttm"] == T0
    new = {k: r for k, r in rows.items() if r[ACTION] == "insert"}
    assert sorted(new) == [10, 11]
    assert {r["customer_name"] for r in new.values()} == {"Cid", "Eve"}
    assert all(r["load_dttm"] == TS for r in new.values())
    # ids follow the key order: ("Cid", NULL) sorts before ("Eve", ...)
    assert new[10]["customer_name"] == "Cid"


def test_touch_changed_keeps_stamp_of_unchanged_rows(spark):
    rows = merged(spark, [
        ("Ann", "Elm 1", d("1990-01-01"), "ann@example.com"),
        ("Dee", "Elm 7", d("1993-01-01"), "dee@example.com"),
    ], touch="changed")
    assert rows[1]["load_dttm"] == T0 and rows[1][ACTION] == "keep"
    assert rows[9]["load_dttm"] == TS and rows[9][ACTION] == "update"


def test_replay_adds_nothing(spark):
    target = frame(spark, "d_customer", TARGET)
    src = source(spark, [("Eve", "Elm 6", d("1994-01-01"), "eve@example.com")])
    once = merge_upsert(target, src, CUSTOMER.keys, CUSTOMER.updates, "customer_id", ts=TS).drop(ACTION)
    twice = merge_upsert(once, src, CUSTOMER.keys, CUSTOMER.updates, "customer_id", ts=TS).drop(ACTION)
    assert same_rows(once.collect(), twice.collect())


def test_pick_one_per_key_prefers_highest_then_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 5, "b"), (1, 5, "c"), (2, None, "x")], "k int, pref int, other string")
    got = {r["k"]: (r["pref"], r["other"]) for r in pick_one_per_key(df, ["k"], ["pref"]).collect()}
    assert got == {1: (5, "c"), 2: (None, "x")}


def test_update_from_inserts_nothing_and_keeps_ids(spark):
    target = spark.createDataFrame([(1, 7, None, 10), (2, 7, "2024-01", 20), (3, 8, "2024-01", 30)],
                                   "id long, customer_id long, report_period string, v int")
    updates = spark.createDataFrame([(7, None, 11), (7, "2024-01", None), (9, "2024-01", 99)],
                                    "customer_id long, report_period string, v int")
    out = {r["id"]: r["v"] for r in update_from(target, updates, ["customer_id", "report_period"], ["v"])
           .drop(ACTION).collect()}
    assert out == {1: 11, 2: None, 3: 30}


def test_broadcast_merge_equals_shuffled_merge(spark):
    rows = [
        ("Ann", None, d("1990-01-01"), "ann@example.com"),
        ("Bob", "Elm 3", d("1991-01-01"), "bob@example.com"),
        ("Cid", "Elm 4", d("1992-01-01"), None),
        ("Eve", "Elm 6", d("1994-01-01"), "eve@example.com"),
    ]
    target = frame(spark, "d_customer", TARGET)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    for null_safe in (False, True):
        small = merge_upsert(target, source(spark, rows), CUSTOMER.keys, CUSTOMER.updates,
                             "customer_id", ts=TS, null_safe=null_safe)
        broadcast = sorted(map(str, small.collect()))
        before = spark.conf.get(threshold)
        spark.conf.set(threshold, "-1")
        try:
            shuffled = merge_upsert(target, source(spark, rows), CUSTOMER.keys, CUSTOMER.updates,
                                    "customer_id", ts=TS, null_safe=null_safe)
            assert sorted(map(str, shuffled.collect())) == broadcast
        finally:
            spark.conf.set(threshold, before)
        if null_safe:
            # the NULL-email key matches Cid's row instead of being inserted
            assert small.where(F.col(ACTION) == "insert").count() == 1
        else:
            assert small.where(F.col(ACTION) == "insert").count() == 2
