"""Customers as people: who is one person, who comes back, and whose personal data must go."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.columns import comparable_text
from martforge.operators.components import connected_components
from martforge.operators.keys import assign_ids
from martforge.plans.incremental import refresh_tables
from martforge.schemas import CUSTOMER, WAREHOUSE_TABLES
from martforge.sources.tables import copy_table, read_table, read_warehouse, stage, write_table

#: What tells one record of a customer from another.
IDENTITY = ["customer_name", "customer_email", "customer_birthday"]


# --- one person under several names -----------------------------------------------------------

def _links(records: DataFrame, keys: list[str]) -> DataFrame:
    """A link from every record to the first one with the same ``keys``; a NULL among them links nothing."""
    keyed = records.select("id", *keys).dropna(subset=keys)
    first = keyed.groupBy(*keys).agg(F.min("id").alias("a"))
    return keyed.join(first, keys).select("a", F.col("id").alias("b"))


def identity_groups(customers: DataFrame) -> DataFrame:
    """Every distinct record of a customer with the first record of the same person and their number.

    Two records belong together if they share an email, or a name and a birthday, and so do all that
    are linked through others. Case and outer white space do not matter; a missing or blank value
    links nothing. Records are numbered by email, name and birthday, missing ones last, so the smallest
    number of a group is the person's first record.
    """
    order = [F.asc_nulls_last(c) for c in ("customer_email", "customer_name", "customer_birthday")]
    numbered = assign_ids(customers.select(*IDENTITY).distinct(), order, "id")
    texts = {name: F.when(comparable_text(column) != "", comparable_text(column)) for name, column in
             (("email", "customer_email"), ("name", "customer_name"))}
    compared = numbered.select("id", F.col("customer_birthday").alias("birthday"), *[text.alias(name) for name, text in texts.items()])
    roots = connected_components(_links(compared, ["email"]).unionByName(_links(compared, ["name", "birthday"])))

    members = numbered.join(roots, F.col("id") == F.col("node"), "left").withColumn("person", F.coalesce("root", "id"))
    sizes = members.groupBy("person").agg(F.count(F.lit(1)).alias("n_records"))
    people = numbered.select(F.col("id").alias("person"), *[F.col(c).alias(c.replace("customer", "person")) for c in IDENTITY])
    return members.select("person", *IDENTITY).join(people.join(sizes, "person"), "person").drop("person")


# --- who comes back ---------------------------------------------------------------------------

def cohort_retention(detail: DataFrame, tasks: int) -> DataFrame:
    """Customers, orders and spend by month of a customer's first order and months since then.

    ``detail`` is the report detail; orders without a creation date have no month and take no part.
    Orders are first reduced to one row per customer and month, so a customer's later steps hold at
    most one row for each month. Both steps are dealt out to ``tasks`` tasks.
    """
    dated = detail.where(F.col("order_created_date").isNotNull()).select(
        "customer_id", F.trunc("order_created_date", "month").alias("month"), "product_price")
    active = dated.repartition(tasks, "customer_id", "month").groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("product_price").alias("money")).repartition(tasks, "customer_id")
    first = F.min("month").over(Window.partitionBy("customer_id"))
    placed = active.withColumn("cohort", first).withColumn("months_since", F.months_between("month", "cohort").cast("int"))
    cells = placed.groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_period"), "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("count_order"),
        F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(18,2)").alias("customer_money"))
    # Every customer is active in month 0; a cohort has one row for each month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_period"))
    return cells.select("cohort_period", "months_since", size.alias("cohort_customers"), "active_customers", "count_order", "customer_money")


# --- erasing personal data ----------------------------------------------------------------------

def customers_to_erase(f_order: DataFrame, d_customer: DataFrame, cutoff: date) -> DataFrame:
    """``customer_id`` of the rows that still name a customer without an order since ``cutoff``.

    An order without a creation date counts as recent. A row stays if it, or another row of the same
    name and email, has a recent order.
    """
    recent_orders = f_order.where(F.col("order_created_date").isNull() | (F.col("order_created_date") >= F.lit(cutoff)))
    recent = d_customer.join(recent_orders.select("customer_id").distinct(), "customer_id", "left_semi")
    named = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in CUSTOMER.attributes])
    return (
        d_customer.where(named)
        .join(recent.select("customer_id"), "customer_id", "left_anti")
        .join(recent.select(*CUSTOMER.keys), CUSTOMER.keys, "left_anti")
        .select("customer_id")
    )


def erase_customers(spark: SparkSession, warehouse_dir: str, output_dir: str, cutoff: date, ts: datetime) -> DataFrame:
    """Erase customers without an order since ``cutoff`` from warehouse and mart; the new customer dimension.

    Erased rows keep their id and lose name, address, birthday and email, so every order and its money
    stay, and no later load matches them. The new folder is a whole warehouse with its mart and log:
    report rows of erased customers move to the rows set aside, without personal data. The old folder
    is only read, and deleting it is up to its owner. A second run changes nothing.
    """
    tables = read_warehouse(spark, warehouse_dir)
    erased = stage(customers_to_erase(tables["f_order"], tables["d_customer"], cutoff), f"{output_dir}/_stage", "erased_customers")
    marked = tables["d_customer"].join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left")
    emptied = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in CUSTOMER.attributes}
    emptied["load_dttm"] = F.when(F.col("_erased"), F.lit(ts).cast("timestamp_ntz")).otherwise(F.col("load_dttm"))
    write_table(marked.withColumns(emptied).select(*CUSTOMER.columns), output_dir, CUSTOMER.table)
    for name in [*WAREHOUSE_TABLES, "undated_orders"]:
        if name != CUSTOMER.table:
            copy_table(spark, warehouse_dir, output_dir, name)
    refresh_tables(spark, read_warehouse(spark, output_dir), warehouse_dir, output_dir, recompute=erased)
    return read_table(spark, output_dir, CUSTOMER.table)
