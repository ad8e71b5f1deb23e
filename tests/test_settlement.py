"""Settling with craftsmen and finding orders counted twice, worked by hand and on a replayed load."""

from __future__ import annotations

from collections import Counter, defaultdict

from martforge.plans import settlement, warehouse
from martforge.schemas import WAREHOUSE_TABLES
from martforge.sources.tables import read_warehouse
from tests.builders import d, frame, money, ts
from tests.compare import same_rows

T = ts("2025-01-02 02:00:00")
MAY = d("2025-05-05")
#: Made-up people; craftsmen 10 and 11 are one, and customers 1 and 2 differ only in spelling.
DIMENSIONS = {
    "d_craftsman": [(10, "Anna", None, None, "anna@example.com", T), (11, "Anna", "New st 2", None, "anna@example.com", T), (12, "Boris", None, None, None, T)],
    "d_product": [(5, "mug", "clay", None, money("25.00"), T), (6, "Mug ", "clay", None, money("27.50"), T), (7, "vase", "glass", None, None, T)],
    "d_customer": [(1, "Cara", None, None, "cara@example.com", T), (2, "CARA", None, None, "cara@example.com ", T), (3, "Dan", None, None, None, T)],
}


def tables(spark, facts):
    """Facts given as product, craftsman, customer, date and status."""
    rows = [(i, p, c, u, created, None, status, T) for i, (p, c, u, created, status) in enumerate(facts)]
    return {name: frame(spark, name, r) for name, r in (DIMENSIONS | {"f_order": rows}).items()}


def test_settlement_by_hand(spark):
    before = tables(spark, [(5, 10, 1, MAY, "created"), (6, 10, 1, MAY, "done"), (5, 12, 3, None, "done"), (5, 12, 3, None, "done"), (7, 12, 3, MAY, "Done")])
    after = tables(spark, [
        (5, 10, 1, MAY, "done"), (5, 11, 1, MAY, "done"),                        # one order under both rows of a craftsman
        (6, 10, 1, MAY, None), (5, 10, 2, MAY, "done"), (5, 11, 2, MAY, "done"), (5, 11, 2, MAY, "done"),  # one lost, two more
        (5, 12, 3, None, "done"), (7, 12, 3, MAY, "done"),                       # one lost, one without a price
        (5, 10, 99, MAY, "done")])                                               # no such customer
    assert same_rows(settlement.craftsman_settlement(before, after), [
        ("Anna", "anna@example.com", 3, 1, money("47.50"), 5, money("42.50")),
        ("Boris", None, 1, 1, money("-25.00"), -3, money("-22.00"))])
    assert settlement.craftsman_settlement(after, after).isEmpty()


def test_double_counts_by_hand(spark):
    found = settlement.double_counted_orders(tables(spark, [
        (5, 10, 1, MAY, "done"), (5, 10, 1, MAY, "done"), (6, 10, 2, MAY, "done"), (5, 11, 1, MAY, None),
        (5, 10, 1, d("2025-05-06"), None), (5, 10, 1, d("2025-05-06"), None),   # repeat orders only
        (5, 12, 1, MAY, None), (6, 12, 1, MAY, None), (5, 10, 1, None, None), (6, 10, 1, None, None)]))  # a NULL agrees with nothing
    assert same_rows(found.select("customer_name", "customer_email", "craftsman_name", "craftsman_email", "product_name", "product_description",
                                  "order_created_date", "n_facts", "n_orders", "customer_forms", "craftsman_forms", "prices", "money"),
                     [("cara", "cara@example.com", "anna", "anna@example.com", "mug", "clay", MAY, 4, 2, 2, 1, 2, money("102.50"))])


def test_double_counts_group_facts_by_numbers(spark):
    """Facts are many and texts long, so no text is a grouping key of the facts' own shuffles."""
    found = settlement.double_counted_orders(tables(spark, [(5, 10, 1, MAY, "done"), (6, 10, 2, MAY, "done")]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    by_date = [line for line in plan.splitlines() if "Aggregate [" in line and "order_created_date" in line]
    assert by_date and not any(text in line for line in by_date for text in ("_name", "_email", "description"))


def test_loaded_warehouse(spark, data_root, scratch):
    data = f"{data_root}/odd"
    loaded = warehouse.warehouse_load(spark, data, data, f"{scratch}/loaded", ts("2025-07-01 03:00:00")).tables()
    owed = settlement.craftsman_settlement(read_warehouse(spark, data), loaded).collect()
    assert owed and all(r.orders_done + r.orders_undone > 0 and r.gross_money == r.platform_money + r.payout for r in owed)
    again = warehouse.warehouse_load(spark, data, f"{scratch}/loaded", f"{scratch}/again", ts("2025-07-02 03:00:00")).tables()
    assert settlement.craftsman_settlement(loaded, again).isEmpty()

    # The same groups, counted in plain Python.
    rows = {name: {r[0]: r for r in loaded[name].collect()} for name in WAREHOUSE_TABLES}
    groups = defaultdict(Counter)
    for f in rows["f_order"].values():
        u, k, p = (rows[t].get(i) for t, i in (("d_customer", f.customer_id), ("d_craftsman", f.craftsman_id), ("d_product", f.product_id)))
        if u and k and p:
            texts = (u.customer_name, u.customer_email, k.craftsman_name, k.craftsman_email, p.product_name, p.product_description)
            if None not in texts and f.order_created_date:
                groups[(*[t.lower().strip() for t in texts], f.order_created_date)][(f.customer_id, f.craftsman_id, f.product_id)] += 1
    expected = [(*key, sum(c.values()), max(c.values())) for key, c in groups.items() if len(c) > 1]
    found = settlement.double_counted_orders(loaded).select(
        "customer_name", "customer_email", "craftsman_name", "craftsman_email", "product_name", "product_description", "order_created_date", "n_facts", "n_orders")
    assert expected and same_rows(found, expected)
