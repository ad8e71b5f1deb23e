"""The customer-by-month report: one row per customer and reporting month.

Measures (spend, platform fee, order and status counts, mean price, median completion
days) come from one aggregation by customer and month; the favourite product type per
month and the favourite craftsman over all months come from two count aggregations and a
top-1 aggregate each.

Most customers order once or twice a month, so there are nearly as many groups as orders and
combining them before a shuffle would save nothing. The short order rows are dealt out by customer
instead, and all aggregates and joins of a customer follow where its rows lie. Customer attributes
are attached last, once per customer-month, and meet no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.columns import exact_mean_2dp, platform_fee, status_flag_columns
from martforge.operators.ranking import first_row_per_group, top_one
from martforge.operators.spread import select_ids, tasks_for
from martforge.plans.star import report_detail
from martforge.schemas import REPORT_SCHEMA
from martforge.session import new_work_dir
from martforge.sources.tables import conform_to, stage

PERIOD_KEY = ["customer_id", "report_period"]
#: Internal grouping key: the reporting month with NULL as an empty string, which no real
#: month takes.
_MONTH = "_month_key"
_GROUP = ["customer_id", _MONTH]


def _month_key(detail: DataFrame) -> DataFrame:
    return detail.withColumn(_MONTH, F.coalesce(F.col("report_period"), F.lit("")))

_STATUS_TARGETS = {
    "is_created": "count_order_created",
    "is_in_progress": "count_order_in_progress",
    "is_delivery": "count_order_delivery",
    "is_done": "count_order_done",
    "is_not_done": "count_order_not_done",
}


def monthly_aggregates(detail: DataFrame, group: list[str] = PERIOD_KEY) -> DataFrame:
    """Raw per customer-month aggregates: price total and count, order count, median, flags."""
    flags = status_flag_columns()
    return detail.groupBy(*group).agg(
        F.sum("product_price").alias("_money"),
        F.count("product_price").alias("_priced"),
        F.count("order_id").alias("count_order"),
        F.median("diff_order_date").alias("_median"),
        *[F.sum(expr).cast("bigint").alias(_STATUS_TARGETS[name]) for name, expr in flags.items()],
    )


def finish_measures(agg: DataFrame, group: list[str] = PERIOD_KEY) -> DataFrame:
    """Turn raw aggregates into the stored measures (exact rounding, stored types)."""
    return agg.select(
        *group,
        F.col("_money").alias("customer_money"),
        platform_fee(F.col("_money")).alias("platform_money"),
        "count_order",
        F.when(F.col("_priced") > 0, exact_mean_2dp(F.col("_money"), F.col("_priced")))
        .alias("avg_price_order"),
        F.round(F.col("_median"), 1).cast("decimal(10,1)").alias("median_time_order_completed"),
        *_STATUS_TARGETS.values(),
    )


def monthly_measures(detail: DataFrame, group: list[str] = PERIOD_KEY) -> DataFrame:
    return finish_measures(monthly_aggregates(detail, group), group)


def category_counts(detail: DataFrame, group: list[str] = PERIOD_KEY) -> DataFrame:
    """Orders per customer, month and product type (NULL type and month are groups)."""
    return detail.groupBy(*group, "product_type").agg(F.count(F.lit(1)).alias("n_orders"))


def top_category(categories: DataFrame, group: list[str] = PERIOD_KEY) -> DataFrame:
    """Most ordered type per customer-month; ties to the lowest type, a NULL type loses ties."""
    return top_one(categories, group, "n_orders", "product_type", "top_product_category",
                   nulls_lose=True)


def craftsman_counts(detail: DataFrame) -> DataFrame:
    """Distinct orders per customer and craftsman over all months.

    ``order_id`` is the fact's primary key and the star joins dimensions on their unique
    ids, so each order appears once and a plain count equals the distinct count, without
    the extra shuffle a distinct aggregate needs.
    """
    return detail.groupBy("customer_id", "craftsman_id").agg(F.count("order_id").alias("n_orders"))


def top_craftsman(counts: DataFrame) -> DataFrame:
    """Craftsman with most orders per customer over all months; ties to the lowest id."""
    return top_one(counts, ["customer_id"], "n_orders", "craftsman_id", "top_craftsman_id",
                   nulls_lose=False)


def _join_month(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on customer and month, rows that lie by customer.

    The month is compared as a range: with equality on both columns Spark would deal all rows out again
    by both. A customer has few months, so few pairs are compared.
    """
    other = right.withColumnsRenamed({c: f"_right_{c}" for c in _GROUP})
    same = (F.col("customer_id") == F.col("_right_customer_id")) & F.col(_MONTH).between(F.col(f"_right_{_MONTH}"), F.col(f"_right_{_MONTH}"))
    return left.join(other, same, how).drop(*[f"_right_{c}" for c in _GROUP])


def _measures_and_favourites(detail: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Measures, favourite type (with its count ``_top_n``) and favourite craftsman per
    customer and internal month key, each cut to one row per key before the joins.

    ``detail`` is a stored table. ``ids`` (``id``, customer and month) join while the rows are short."""
    by_customer = _month_key(detail).repartition(tasks_for(detail), "customer_id")
    measures = monthly_measures(by_customer, _GROUP)
    top_cat = top_category(category_counts(by_customer, _GROUP), _GROUP).withColumnRenamed("n_orders", "_top_n")
    top_craft = top_craftsman(craftsman_counts(by_customer)).select("customer_id", "top_craftsman_id")
    joined = _join_month(measures, top_cat, "inner")
    if ids is not None:
        joined = _join_month(joined, _month_key(ids).select("id", *_GROUP), "left")
    return joined.join(top_craft, "customer_id", "inner")


def measures_and_favourites(detail: DataFrame) -> DataFrame:
    """Per customer and month: the measures, the month's favourite type and the customer's
    all-time favourite craftsman, without customer attributes."""
    joined = _measures_and_favourites(detail)
    return joined.withColumn("report_period", F.when(F.col(_MONTH) != "", F.col(_MONTH))).drop(_MONTH, "_top_n")


def report_with_top_count(detail: DataFrame, d_customer: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Report rows plus ``_top_n``, the order count of the month's favourite type."""
    customers = d_customer.select(
        "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email"
    )
    joined = (
        _measures_and_favourites(detail, ids)
        .join(customers, "customer_id", "inner")
        .withColumn("report_period", F.when(F.col(_MONTH) != "", F.col(_MONTH)))
    )
    return conform_to(joined, REPORT_SCHEMA, keep=("_top_n",) if ids is None else ("_top_n", "id"))


def report_from_detail(detail: DataFrame, d_customer: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Report rows from report detail (see :func:`report_detail`) and customer attributes."""
    return report_with_top_count(detail, d_customer, ids).drop("_top_n")


def _stored_detail(facts: DataFrame, d_product: DataFrame, d_craftsman: DataFrame) -> DataFrame:
    detail = report_detail(facts, d_product, d_craftsman)
    return stage(detail, new_work_dir(facts.sparkSession, "report"), "detail")


def customer_monthly_report(f_order: DataFrame, d_customer: DataFrame, d_product: DataFrame,
                            d_craftsman: DataFrame, customers: DataFrame | None = None,
                            stored: DataFrame | None = None) -> DataFrame:
    """One report row per customer and month over the order star.

    ``customers`` (a frame with ``customer_id``, best staged) restricts the report to those
    customers; their rows are computed from all of their facts. The narrow detail is stored once
    in the shared work folder, so the fact meets its dimensions once, not once per aggregate.

    With ``stored``, an earlier report whose rows have an ``id``, each row also has the ``id`` of the one
    it replaces, or NULL.
    """
    facts = f_order
    if customers is not None:
        facts = select_ids(facts, customers, "customer_id", "left_semi")
    ids = None if stored is None else stored.select("id", *PERIOD_KEY)
    return report_from_detail(_stored_detail(facts, d_product, d_craftsman), d_customer, ids)


def customer_peak_month_report(f_order: DataFrame, d_customer: DataFrame, d_product: DataFrame,
                               d_craftsman: DataFrame) -> DataFrame:
    """One report row per customer: the month whose favourite type has the most orders.

    Ties go to the earliest month, a NULL month last. Picked with one aggregation per
    customer (the minimum of a struct led by the sort keys), not a window.
    """
    with_n = report_with_top_count(_stored_detail(f_order, d_product, d_craftsman), d_customer)
    best = first_row_per_group(
        with_n, ["customer_id"],
        [F.negative(F.col("_top_n")), F.col("report_period").isNull(), F.col("report_period")],
    )
    return best.select(*REPORT_SCHEMA.fieldNames())
