"""People behind customer records, and erasing their data: worked by hand and against plain Python."""

from __future__ import annotations

from pathlib import Path

from martforge import jobs
from martforge.operators.components import connected_components
from martforge.plans import customers, incremental
from martforge.plans.report import customer_monthly_report
from martforge.schemas import CUSTOMER, REPORT_COLUMNS
from martforge.sources.feeds import conformed_orders
from martforge.sources.tables import read_extract, read_table, read_warehouse
from tests.builders import d, money, ts, write_tables
from tests.compare import same_rows

NOW = ts("2025-07-01 03:00:00")


def plain_groups(records):
    """Each record with the first record of its person and the number of its records."""
    def text(value):
        return (value or "").lower().strip() or None

    def place(record):
        name, email, birthday = record
        return [(v is None, v or "") for v in (email, name)] + [(birthday is None, str(birthday))]

    records = sorted(set(records), key=place)
    group = list(range(len(records)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    seen = {}
    for i, (name, email, birthday) in enumerate(records):
        keys = [("email", text(email))] * bool(text(email)) + [("name", text(name), birthday)] * bool(text(name) and birthday)
        for key in keys:
            a, b = root(seen.setdefault(key, i)), root(i)
            group[max(a, b)] = min(a, b)
    people = [root(i) for i in range(len(records))]
    return [(*r, *records[p], people.count(p)) for r, p in zip(records, people)]


def test_identity_by_hand(spark):
    # Made-up people. Anna's records hang together through her second name and email.
    born = d("1980-01-01")
    rows = [("Anna", "anna@example.com", None), ("ANNA B", " Anna@Example.com ", born), ("anna b ", "b@example.com", born), ("Anna", None, None),
            (None, "b@example.com", None), ("Ann a", None, born), (" ", " ", born), ("", "", born), (None, None, None), ("Zoë", None, born), ("Zoe", None, born)]
    found = customers.identity_groups(spark.createDataFrame(rows * 2, "customer_name string, customer_email string, customer_birthday date"))
    assert found.columns == ["customer_name", "customer_email", "customer_birthday", "person_name", "person_email", "person_birthday", "n_records"]
    assert same_rows(found, plain_groups(rows))
    assert {r.customer_name for r in found.where("n_records = 4").collect()} == {"Anna", "ANNA B", "anna b ", None}
    assert found.where("n_records = 1").count() == 7


def test_identity_on_given_tables(spark, data_root):
    folder = f"{data_root}/odd"
    offered = conformed_orders(read_extract(spark, folder)).select(*customers.IDENTITY)
    records = [tuple(r) for r in read_table(spark, folder, "d_customer").select(*customers.IDENTITY).unionByName(offered).distinct().collect()]
    assert same_rows(jobs.customer_identity_groups(spark, folder), plain_groups(records))


def test_components_of_a_long_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(300)], [(1000, i) for i in range(1001, 1300)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 301)} | {i: 1000 for i in range(1001, 1300)}


OLD, RECENT = d("2021-05-05"), d("2024-05-05")
STAMP = ts("2025-01-02 02:00:00")
#: Made-up people: Cara has a second row with a recent order; Finn's data are gone already.
WAREHOUSE = {
    "d_craftsman": [(10, "Anna", "Old st 1", OLD, "anna@example.com", STAMP)],
    "d_product": [(5, "mug", "clay", "decor", money("25.00"), STAMP)],
    "d_customer": [
        (1, "Cara", "Oak 1", OLD, "cara@example.com", STAMP), (2, "Cara", None, None, "cara@example.com", STAMP),
        (3, "Dan", "Oak 3", OLD, "dan@example.com", STAMP), (4, "Eve", "Oak 4", OLD, None, STAMP), (5, "Eve", "Oak 5", OLD, None, STAMP),
        (6, None, None, None, None, STAMP), (7, "Gus", "Oak 7", OLD, "gus@example.com", STAMP), (8, "Hal", "Oak 8", OLD, "hal@example.com", STAMP)],
    "f_order": [(100 + i, 5, 10, customer, created, None, "created", STAMP)
                for i, (customer, created) in enumerate([(1, OLD), (2, RECENT), (3, OLD), (3, d("2023-06-30")), (4, OLD), (5, RECENT), (6, OLD), (7, None)])],
}


def test_erasure_by_hand(spark, scratch):
    before, after = f"{scratch}/before", f"{scratch}/after"
    write_tables(spark, before, WAREHOUSE)
    incremental.refresh_tables(spark, read_warehouse(spark, before), None, before)
    erased = customers.erase_customers(spark, before, after, d("2023-07-01"), NOW)
    gone = {3, 4, 8}
    assert same_rows(erased, [(r[0], None, None, None, None, NOW) if r[0] in gone else r for r in WAREHOUSE["d_customer"]])
    tables = read_warehouse(spark, after)
    assert same_rows(tables["f_order"], WAREHOUSE["f_order"])

    mart, aside = incremental.read_mart(spark, after), incremental.read_set_aside(spark, after)
    assert not gone & {r.customer_id for r in mart.collect()}
    assert {r.customer_id for r in aside.where("customer_name IS NULL").collect()} == {3, 4, 6}
    report = customer_monthly_report(tables["f_order"], tables["d_customer"], tables["d_product"], tables["d_craftsman"])
    assert same_rows(mart.unionByName(aside).select(*REPORT_COLUMNS), report)
    # No file of the new folder, staged copies included, still names an erased customer.
    for folder in {path.parent for path in Path(after).rglob("*.parquet") if path.is_file()}:
        rows = spark.read.parquet(str(folder))
        for column in set(rows.columns) & set(CUSTOMER.attributes):
            assert not {"Dan", "dan@example.com", "Oak 3", "Oak 4", "Hal"} & {str(r[0]) for r in rows.select(column).collect()}

    again = customers.erase_customers(spark, after, f"{scratch}/again", d("2023-07-01"), ts("2025-07-02 03:00:00"))
    assert same_rows(again, erased)
    assert same_rows(incremental.read_mart(spark, f"{scratch}/again"), mart)
