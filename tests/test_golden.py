"""A two-batch example worked by hand: full build, then one refresh.

Products: coat (clothes, 100.00), mug (decor, 25.00), vase (decor, 40.00). The second batch
completes order 3 and adds orders 6 and 7 (customer 3 is new).
"""

from __future__ import annotations

from tests.compare import same_rows

from martforge.plans import incremental
from martforge.plans.report import customer_peak_month_report
from martforge.sources.tables import read_warehouse
from tests.builders import d, money, ts, write_tables

T0 = ts("2024-01-01 10:00:00")
T1 = ts("2024-01-02 10:00:00")

PRODUCTS = [
    (1, "coat", "wool coat", "clothes", money("100.00"), T0),
    (2, "mug", "clay mug", "decor", money("25.00"), T0),
    (3, "vase", "glass vase", "decor", money("40.00"), T0),
]
CRAFTSMEN = [
    (10, "Anna", "Main st 1", d("1980-01-01"), "anna@example.com", T0),
    (20, "Boris", "Main st 2", d("1981-01-01"), "boris@example.com", T0),
]
CUSTOMERS = [
    (1, "Cara", "Oak st 1", d("1990-01-01"), "cara@example.com", T0),
    (2, "Dan", "Oak st 2", d("1991-01-01"), "dan@example.com", T0),
]
BATCH1 = [
    (1, 1, 10, 1, d("2022-01-05"), d("2022-01-08"), "done", T0),
    (2, 2, 20, 1, d("2022-01-10"), d("2022-01-14"), "done", T0),
    (3, 3, 20, 1, d("2022-01-20"), None, "delivery", T0),
    (4, 1, 10, 1, d("2022-02-01"), None, "created", T0),
    (5, 2, 20, 2, d("2022-01-15"), None, "in progress", T0),
]
BATCH2 = [r for r in BATCH1 if r[0] != 3] + [
    (3, 3, 20, 1, d("2022-01-20"), d("2022-01-30"), "done", T1),
    (6, 2, 20, 1, d("2022-03-03"), None, "created", T1),
    (7, 1, 10, 3, d("2022-03-04"), d("2022-03-04"), "done", T1),
]

# customer, period, money, fee, orders, mean, median, category, craftsman, status counts
EXPECTED_1 = {
    (1, "2022-01"): ("165.00", 17, 3, "55.00", "3.5", "decor", 10, (0, 0, 1, 2, 1)),
    (1, "2022-02"): ("100.00", 10, 1, "100.00", None, "clothes", 10, (1, 0, 0, 0, 1)),
    (2, "2022-01"): ("25.00", 3, 1, "25.00", None, "decor", 20, (0, 1, 0, 0, 1)),
}
EXPECTED_2 = {
    (1, "2022-01"): ("165.00", 17, 3, "55.00", "4.0", "decor", 20, (0, 0, 0, 3, 0)),
    (1, "2022-02"): ("100.00", 10, 1, "100.00", None, "clothes", 20, (1, 0, 0, 0, 1)),
    (1, "2022-03"): ("25.00", 3, 1, "25.00", None, "decor", 20, (1, 0, 0, 0, 1)),
    (2, "2022-01"): ("25.00", 3, 1, "25.00", None, "decor", 20, (0, 1, 0, 0, 1)),
    (3, "2022-03"): ("100.00", 10, 1, "100.00", "0.0", "clothes", 10, (0, 0, 0, 1, 0)),
}


def _as_expected(rows):
    out = {}
    for r in rows:
        median = r["median_time_order_completed"]
        out[(r["customer_id"], r["report_period"])] = (
            str(r["customer_money"]), r["platform_money"], r["count_order"], str(r["avg_price_order"]),
            None if median is None else str(median), r["top_product_category"], r["top_craftsman_id"],
            (r["count_order_created"], r["count_order_in_progress"], r["count_order_delivery"],
             r["count_order_done"], r["count_order_not_done"]),
        )
    return out


def _warehouse(spark, folder, facts, customers):
    write_tables(spark, folder, {
        "d_product": PRODUCTS, "d_craftsman": CRAFTSMEN, "d_customer": customers, "f_order": facts,
    })
    return read_warehouse(spark, folder)


def test_two_batches(spark, scratch):
    w1 = _warehouse(spark, f"{scratch}/w1", BATCH1, CUSTOMERS)
    mart1 = incremental.refresh_tables(spark, w1, None, f"{scratch}/run1").collect()
    assert _as_expected(mart1) == EXPECTED_1
    log1 = incremental.read_log(spark, f"{scratch}/run1").collect()
    assert [r["load_dttm"] for r in log1] == [T0]

    peak = customer_peak_month_report(w1["f_order"], w1["d_customer"], w1["d_product"], w1["d_craftsman"])
    assert sorted((r["customer_id"], r["report_period"]) for r in peak.collect()) == [(1, "2022-01"), (2, "2022-01")]

    customers2 = CUSTOMERS + [(3, "Eve", "Oak st 3", d("1992-01-01"), "eve@example.com", T1)]
    w2 = _warehouse(spark, f"{scratch}/w2", BATCH2, customers2)
    mart2 = incremental.refresh_tables(spark, w2, f"{scratch}/run1", f"{scratch}/run2").collect()
    assert _as_expected(mart2) == EXPECTED_2

    ids1 = {(r["customer_id"], r["report_period"]): r["id"] for r in mart1}
    ids2 = {(r["customer_id"], r["report_period"]): r["id"] for r in mart2}
    assert all(ids2[k] == v for k, v in ids1.items())
    new_ids = [ids2[k] for k in ids2 if k not in ids1]
    assert len(set(ids2.values())) == len(ids2) and min(new_ids) > max(ids1.values())
    log2 = incremental.read_log(spark, f"{scratch}/run2").collect()
    assert sorted(r["load_dttm"] for r in log2) == [T0, T1]


def test_refresh_with_empty_delta_changes_nothing(spark, scratch):
    w1 = _warehouse(spark, f"{scratch}/w1", BATCH1, CUSTOMERS)
    first = incremental.refresh_tables(spark, w1, None, f"{scratch}/run1").collect()
    again = incremental.refresh_tables(spark, w1, f"{scratch}/run1", f"{scratch}/run2").collect()
    assert same_rows(first, again)
    assert len(incremental.read_log(spark, f"{scratch}/run2").collect()) == 1
