"""The order-detail star: each order fact with its customer, product and craftsman rows.

Facts lacking any of the three dimension rows drop (inner joins on the warehouse ids).
No dimension is forced into a broadcast: every dimension grows with the data, so Spark's
own size threshold and adaptive execution choose between a broadcast hash join and a
sort-merge join at run time, and adaptive skew handling splits a hot craftsman or product
partition instead of leaving it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import greatest_stamp, order_duration, report_period

STAR_COLUMNS = [
    "order_id", "customer_id", "customer_name", "customer_address", "customer_birthday",
    "customer_email", "product_id", "product_price", "product_type", "craftsman_id",
    "order_created_date", "order_completion_date", "order_status",
    "order_load_dttm", "customer_load_dttm", "product_load_dttm", "craftsman_load_dttm",
]

STAMP_COLUMNS = ["order_load_dttm", "customer_load_dttm", "product_load_dttm", "craftsman_load_dttm"]


def join_star(f_order: DataFrame, d_customer: DataFrame, d_product: DataFrame,
              d_craftsman: DataFrame) -> DataFrame:
    """One row per fact with all three dimension rows; columns as :data:`STAR_COLUMNS`."""
    facts = f_order.select(
        "order_id", "customer_id", "product_id", "craftsman_id", "order_created_date",
        "order_completion_date", "order_status", F.col("load_dttm").alias("order_load_dttm"),
    )
    customers = d_customer.select(
        "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
        F.col("load_dttm").alias("customer_load_dttm"),
    )
    products = d_product.select(
        "product_id", "product_price", "product_type", F.col("load_dttm").alias("product_load_dttm")
    )
    craftsmen = d_craftsman.select("craftsman_id", F.col("load_dttm").alias("craftsman_load_dttm"))
    joined = (
        facts.join(craftsmen, "craftsman_id", "inner")
        .join(products, "product_id", "inner")
        .join(customers, "customer_id", "inner")
    )
    return joined.select(*STAR_COLUMNS)


def report_detail(f_order: DataFrame, d_product: DataFrame, d_craftsman: DataFrame,
                  d_customer: DataFrame | None = None) -> DataFrame:
    """Fact-side rows the report aggregates: each fact with its product's price and type,
    its reporting month and its completion time in days.

    Only the dimension columns the measures need are joined. Facts without a craftsman row
    drop by a semi join on the id. Customer attributes are attached after aggregation (a
    group holds one customer), so the wide customer row is joined once per customer-month
    instead of once per order; pass ``d_customer`` to drop facts without a customer row
    here instead, for results that never join the customer back.
    """
    facts = f_order.select(
        "order_id", "customer_id", "product_id", "craftsman_id", "order_created_date",
        "order_completion_date", "order_status",
    ).join(d_craftsman.select("craftsman_id"), "craftsman_id", "left_semi")
    if d_customer is not None:
        facts = facts.join(d_customer.select("customer_id"), "customer_id", "left_semi")
    return (
        facts.join(d_product.select("product_id", "product_price", "product_type"), "product_id", "inner")
        .withColumn("report_period", report_period())
        .withColumn("diff_order_date", order_duration())
    )
