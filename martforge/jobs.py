"""Runnable jobs over one data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the eight extract tables and the four warehouse tables as
``<name>.parquet``. Jobs that write (loads, full builds, streams) write under a fresh folder
below the session's ``spark.checkpoint.dir`` and never into ``data_dir``. Stamps default to
the run documented on each job and can be passed explicitly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions import columns as cols
from martforge.operators import checks
from martforge.operators.ranking import row_number_within, sorted_positions
from martforge.operators.spread import tasks_for
from martforge.operators.upsert import ACTION
from martforge.plans import audit, customers, incremental, repair, report, settlement, warehouse
from martforge.plans import star
from martforge.schemas import (CUSTOMER, EMPTY_LOG_MARK, MART_NOT_NULL, ORDERS19, ORDERS19_COLUMNS,
                               REPORT_COMMENT, REPORT_SCHEMA)
from martforge.session import new_work_dir, stamp
from martforge.sources import feeds
from martforge.sources import tables
from martforge.sources.tables import read_extract, read_table, read_warehouse, stage_named

#: Stamp of the load run the load jobs apply, and of its replay a day later.
LOAD_STAMP = stamp("2025-07-01 03:00:00")
REPLAY_STAMP = stamp("2025-07-02 03:00:00")
#: Mark the delta jobs compare load stamps against.
DELTA_MARK = stamp("2025-06-01 00:00:00")


def _warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_warehouse(spark, data_dir)


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _warehouse(spark, data_dir)
    return star.join_star(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detail with star semantics: facts lacking any dimension row drop."""
    w = _warehouse(spark, data_dir)
    return star.report_detail(w["f_order"], w["d_product"], w["d_craftsman"], w["d_customer"])


def _stored_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report detail written once, for jobs that read it in several branches."""
    return tables.stage(_detail(spark, data_dir), new_work_dir(spark, "detail"), "detail")


def _stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed orders written once, for merges that look at them several times."""
    return tables.stage(feeds.conformed_orders(read_extract(spark, data_dir)), new_work_dir(spark, "orders"), "conformed_orders")


# --- sources -----------------------------------------------------------------------------

def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact read with its declared schema (a mismatching file is rejected)."""
    return read_table(spark, data_dir, "f_order")


def source_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 1 conformed to the 19-column order record."""
    return feeds.source_wide(read_table(spark, data_dir, "craft_market_wide"))


def source_two_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 2: order-customer rows joined to craftsman-product rows."""
    return feeds.source_two_table(read_table(spark, data_dir, "craft_market_masters_products"),
                                  read_table(spark, data_dir, "craft_market_orders_customers"))


def source_three_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source 3: order-product rows joined to craftsman and customer rows."""
    return feeds.source_three_table(read_table(spark, data_dir, "craft_market_orders"),
                                    read_table(spark, data_dir, "craft_market_craftsmans"),
                                    read_table(spark, data_dir, "craft_market_customers"))


def source_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """External source: order rows joined to the external customer table."""
    return feeds.source_external(read_table(spark, data_dir, "craft_products_orders"),
                                 read_table(spark, data_dir, "ext_customers"))


def conformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four feeds conformed, united and de-duplicated, staged once for later readers in place of an earlier copy."""
    return stage_named(feeds.conformed_orders(read_extract(spark, data_dir)), "conformed_orders")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer attribute rows offered to the customer dimension."""
    conformed = feeds.conformed_orders(read_extract(spark, data_dir))
    return feeds.distinct_rows(conformed, CUSTOMER.attributes)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows the load sets aside, with the reason."""
    return feeds.load_rejects(read_extract(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped and conformed per feed, plus the union total."""
    return feeds.feed_reconciliation(read_extract(spark, data_dir))


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys offered with several distinct attribute rows by the extract."""
    return checks.merge_key_conflicts(feeds.conformed_orders(read_extract(spark, data_dir)))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four conformed feeds united with repeated rows removed (not staged)."""
    return feeds.conformed_orders(read_extract(spark, data_dir))


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's conformed rows appended, one append per feed, to one landing table.

    Appends go by column name and keep repeats, so the landed table is the four feeds
    concatenated; it is read back with the order record's columns.
    """
    folder = new_work_dir(spark, "landing")
    for frame in feeds.feeds(read_extract(spark, data_dir)).values():
        tables.append_rows(frame.select(*ORDERS19_COLUMNS), folder, "landed_orders")
    return tables.scan_table(spark, tables.table_path(folder, "landed_orders"), ORDERS19, "landed_orders")


def load_stamp(spark: SparkSession, data_dir: str, ts: datetime = LOAD_STAMP) -> DataFrame:
    """The conformed extract stamped with the run's fixed load stamp."""
    return feeds.conformed_orders(read_extract(spark, data_dir)).withColumn("load_dttm", cols.load_stamp(ts))


# --- warehouse load ------------------------------------------------------------------------

def _dimension_upsert(spark: SparkSession, data_dir: str, table: str, touch: str = "always",
                      ts: datetime = LOAD_STAMP) -> DataFrame:
    dim = {d.table: d for d in warehouse.DIMENSIONS}[table]
    conformed = _stored_orders(spark, data_dir)
    target = read_table(spark, data_dir, table)
    return warehouse.upsert_dimension(target, conformed, dim, ts, touch).drop(ACTION)


def dim_craftsman_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 upsert of the craftsman dimension from the extract."""
    return _dimension_upsert(spark, data_dir, "d_craftsman")


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 upsert of the product dimension from the extract."""
    return _dimension_upsert(spark, data_dir, "d_product")


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 upsert of the customer dimension from the extract."""
    return _dimension_upsert(spark, data_dir, "d_customer")


def dim_customer_upsert_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer upsert that restamps only rows whose address or birthday changes."""
    return _dimension_upsert(spark, data_dir, "d_customer", touch="changed")


def merge_upsert(spark: SparkSession, data_dir: str, ts: datetime = LOAD_STAMP) -> DataFrame:
    """Every row of the merged product dimension with what the merge did to it
    (``insert``, ``update`` or ``keep``)."""
    dim = {d.table: d for d in warehouse.DIMENSIONS}["d_product"]
    conformed = _stored_orders(spark, data_dir)
    merged = warehouse.upsert_dimension(read_table(spark, data_dir, "d_product"), conformed, dim, ts)
    return merged.withColumnRenamed(ACTION, "action")


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for customers new to the dimension, above every existing id."""
    conformed = feeds.conformed_orders(read_extract(spark, data_dir))
    return warehouse.assign_new_customer_ids(conformed, read_table(spark, data_dir, "d_customer"))


def surrogate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed orders keyed by the given dimensions' ids."""
    w = _warehouse(spark, data_dir)
    conformed = feeds.loadable_orders(feeds.conformed_orders(read_extract(spark, data_dir)))
    return warehouse.surrogate_lookup(conformed, w["d_craftsman"], w["d_product"], w["d_customer"])


def fact_order_upsert(spark: SparkSession, data_dir: str, ts: datetime = LOAD_STAMP) -> DataFrame:
    """Upsert of the order fact from extract orders keyed by the given dimensions."""
    return warehouse.load_facts(data_dir, surrogate_lookup(spark, data_dir), new_work_dir(spark, "facts"), ts)


def _load(spark: SparkSession, data_dir: str, warehouse_dir: str, ts: datetime,
          label: str) -> warehouse.LoadResult:
    return warehouse.warehouse_load(spark, data_dir, warehouse_dir, new_work_dir(spark, label), ts)


def warehouse_load(spark: SparkSession, data_dir: str, ts: datetime = LOAD_STAMP) -> DataFrame:
    """Load the extract into the warehouse; the new facts with natural keys in place of ids."""
    loaded = _load(spark, data_dir, data_dir, ts, "load")
    return warehouse.facts_with_natural_keys(loaded.f_order, loaded.d_craftsman, loaded.d_product,
                                             loaded.d_customer)


def warehouse_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, then load it again on the result a day later."""
    first = _load(spark, data_dir, data_dir, LOAD_STAMP, "load")
    second = _load(spark, data_dir, first.folder, REPLAY_STAMP, "replay")
    return warehouse.facts_with_natural_keys(second.f_order, second.d_craftsman, second.d_product,
                                             second.d_customer)


def warehouse_merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extract, then merge dimension rows of equal natural key and drop the orders they doubled."""
    loaded = _load(spark, data_dir, data_dir, LOAD_STAMP, "load")
    w = repair.merge_duplicates(spark, loaded.folder, new_work_dir(spark, "repair"))
    return warehouse.facts_with_natural_keys(w["f_order"], w["d_craftsman"], w["d_product"], w["d_customer"])


def extract_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the load makes of every order of the extract: updated, inserted, superseded or rejected."""
    loaded = _load(spark, data_dir, data_dir, LOAD_STAMP, "load")
    return audit.order_outcomes(read_extract(spark, data_dir), read_table(spark, data_dir, "f_order"), loaded.tables())


def load_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend and fee of each month before and after the load, late orders included."""
    loaded = _load(spark, data_dir, data_dir, LOAD_STAMP, "load").tables()
    after = report.customer_monthly_report(loaded["f_order"], loaded["d_customer"], loaded["d_product"], loaded["d_craftsman"])
    return audit.report_restatement(customer_monthly_report(spark, data_dir), after)


def craftsman_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each craftsman is owed after the load, for orders that became done or no longer are."""
    loaded = _load(spark, data_dir, data_dir, LOAD_STAMP, "load").tables()
    return settlement.craftsman_settlement(_warehouse(spark, data_dir), loaded)


def warehouse_double_counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that the loaded warehouse counts more than once since a price or a spelling changed."""
    return settlement.double_counted_orders(_load(spark, data_dir, data_dir, LOAD_STAMP, "load").tables())


def load_erased_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, birthdays and product types that the load overwrites with NULL."""
    loadable = feeds.loadable_orders(_stored_orders(spark, data_dir))
    return audit.erased_values(_warehouse(spark, data_dir), loadable)


def warehouse_load_rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts that the load made from orders without a creation date, as it lists them beside its tables."""
    return warehouse.read_undated_facts(spark, _load(spark, data_dir, data_dir, LOAD_STAMP, "load").folder)


def warehouse_load_changes(spark: SparkSession, data_dir: str, ts: datetime = LOAD_STAMP) -> DataFrame:
    """Rows the load inserts, updates and keeps in each warehouse table."""
    loadable = feeds.loadable_orders(_stored_orders(spark, data_dir))
    return warehouse.load_changes(_warehouse(spark, data_dir), loadable, ts)


# --- warehouse checks ------------------------------------------------------------------------

def dim_natural_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows sharing a natural key with another row."""
    return checks.natural_key_duplicates(_warehouse(spark, data_dir))


def fact_orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts referencing a missing dimension row."""
    w = _warehouse(spark, data_dir)
    return checks.fact_orphans(w["f_order"], w)


def fact_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact natural keys held by several orders."""
    return checks.fact_key_conflicts(read_table(spark, data_dir, "f_order"))


# --- customers --------------------------------------------------------------------------------

def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer record of warehouse and extract with the person it belongs to."""
    offered = feeds.conformed_orders(read_extract(spark, data_dir)).select(*customers.IDENTITY)
    return customers.identity_groups(read_table(spark, data_dir, "d_customer").select(*customers.IDENTITY).unionByName(offered))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months, and what they spend."""
    return customers.cohort_retention(_detail(spark, data_dir), tasks_for(read_table(spark, data_dir, "f_order")))


# --- star and per-fact columns -----------------------------------------------------------------

def stage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order star materialised once in the run's shared folder, in place of an earlier copy, so
    its several readers share one computation and survive a lost executor."""
    return stage_named(_star(spark, data_dir), "order_star")


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact column plus its completion days and reporting month."""
    return read_table(spark, data_dir, "f_order").select(
        "*", cols.order_duration().alias("diff_order_date"), cols.report_period().alias("report_period")
    )


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that match both favourites: placed with the customer's favourite craftsman and of
    the month's favourite product type (an AND of two equality tests).

    Each fact is joined to its own customer-month report row, one row per key, so the join
    never multiplies facts.
    """
    detail = _stored_detail(spark, data_dir)
    favourites = report.measures_and_favourites(detail).select(
        *report.PERIOD_KEY, "top_product_category", "top_craftsman_id")
    return detail.join(favourites, report.PERIOD_KEY, "inner").where(
        (F.col("craftsman_id") == F.col("top_craftsman_id"))
        & (F.col("product_type") == F.col("top_product_category"))
    ).select("order_id", "customer_id", "report_period", "craftsman_id", "product_type")


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact, the done and not-done indicators: ``=`` and ``!=`` tests, NULL to the else."""
    return read_table(spark, data_dir, "f_order").select(
        "order_id", cols.status_flag("done").alias("is_done"), cols.not_done_flag().alias("is_not_done")
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with its customer's name and email (facts without a customer row drop)."""
    f = read_table(spark, data_dir, "f_order").select("order_id", "customer_id")
    c = read_table(spark, data_dir, "d_customer").select("customer_id", "customer_name", "customer_email")
    return f.join(c, "customer_id", "inner").select("order_id", "customer_id", "customer_name", "customer_email")


def decimal_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star fact, the platform's exact decimal share of the product price."""
    detail = _detail(spark, data_dir)
    return detail.select("order_id", "product_price",
                         cols.decimal_multiply("product_price", cols.PLATFORM_RATE).alias("platform_share"))


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer row, the latest stamp of their facts, or the empty-log mark without facts.

    Facts are reduced to one row per customer before the join, so the join is one row per
    customer on both sides.
    """
    latest = read_table(spark, data_dir, "f_order").groupBy("customer_id").agg(
        F.max("load_dttm").alias("last_order_load"))
    customers = read_table(spark, data_dir, "d_customer").select("customer_id")
    return customers.join(latest, "customer_id", "left").select(
        "customer_id",
        cols.coalesce_default("last_order_load", stamp(EMPTY_LOG_MARK)).cast("timestamp_ntz").alias("last_order_load"),
    )


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact with its customer, product and craftsman rows."""
    return _star(spark, data_dir)


def greatest_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest of the four load stamps touching each star fact."""
    return _star(spark, data_dir).select(
        "order_id", cols.greatest_stamp(*star.STAMP_COLUMNS).alias("last_touched")
    )


def filter_any_newer(spark: SparkSession, data_dir: str, mark: datetime = DELTA_MARK) -> DataFrame:
    """Star facts touched after the mark through any of the four tables."""
    w = _warehouse(spark, data_dir)
    return incremental.touched_facts(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"], mark).select("order_id")


def date_diff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to completion of every fact."""
    return read_table(spark, data_dir, "f_order").select("order_id", cols.order_duration().alias("diff_order_date"))


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting month of every fact."""
    return read_table(spark, data_dir, "f_order").select("order_id", cols.report_period().alias("report_period"))


def order_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five 0/1 status indicators of every fact."""
    flags = cols.status_flag_columns()
    return read_table(spark, data_dir, "f_order").select(
        "order_id", *[expr.alias(name) for name, expr in flags.items()]
    )


def filter_null_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact marked by whether it has a completion date."""
    return read_table(spark, data_dir, "f_order").select(
        "order_id", F.col("order_completion_date").isNotNull().alias("completed")
    )


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest load stamp per warehouse table and overall; one row even for empty tables."""
    w = _warehouse(spark, data_dir)
    names = ("f_order", "d_customer", "d_product", "d_craftsman")
    # one single-row aggregate per table, stacked and folded into one row
    stacked = None
    for t in names:
        part = w[t].agg(F.max("load_dttm").alias("m")).select(F.lit(t).alias("t"), "m")
        stacked = part if stacked is None else stacked.unionByName(part)
    one = stacked.agg(*[F.max(F.when(F.col("t") == t, F.col("m"))).alias(f"{t}_max") for t in names])
    return one.withColumn("overall_max", cols.greatest_stamp(*[f"{t}_max" for t in names]))


# --- report pieces ---------------------------------------------------------------------------

def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.monthly_measures(_detail(spark, data_dir))


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of product prices per customer and month."""
    return _measures(spark, data_dir).select(*report.PERIOD_KEY, F.col("customer_money").cast("decimal(15,2)"))


def monthly_platform_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten percent of the monthly spend, rounded once."""
    return _measures(spark, data_dir).select(*report.PERIOD_KEY, "platform_money")


def monthly_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer and month."""
    return _measures(spark, data_dir).select(*report.PERIOD_KEY, "count_order")


def monthly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order price per customer and month, rounded half up to cents."""
    return _measures(spark, data_dir).select(*report.PERIOD_KEY, F.col("avg_price_order").cast("decimal(10,2)"))


def monthly_median_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median completion days per customer and month."""
    return _measures(spark, data_dir).select(*report.PERIOD_KEY, "median_time_order_completed")


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer and month in each of the four known statuses."""
    return _measures(spark, data_dir).select(
        *report.PERIOD_KEY, "count_order_created", "count_order_in_progress",
        "count_order_delivery", "count_order_done",
    )


def monthly_not_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfinished orders per customer and month (any non-NULL status but done)."""
    return _measures(spark, data_dir).select(*report.PERIOD_KEY, "count_order_not_done")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer, month and product type.

    A customer rarely orders a type twice in a month, so the orders are dealt out by customer and month
    first; what follows for each customer and month needs no further shuffle.
    """
    tasks = tasks_for(read_table(spark, data_dir, "f_order"))
    return report.category_counts(_detail(spark, data_dir).repartition(tasks, *report.PERIOD_KEY))


def craftsman_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per customer and craftsman over all months."""
    return report.craftsman_counts(_detail(spark, data_dir))


def join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product type's orders beside the month's total orders, joined on customer and month.

    Plain equality on both keys: rows with a NULL reporting month match nothing and drop.
    """
    detail = _stored_detail(spark, data_dir)
    totals = report.monthly_measures(detail).select(*report.PERIOD_KEY, "count_order")
    return report.category_counts(detail).join(totals, report.PERIOD_KEY, "inner")


def shared_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly order counts and the all-time favourite craftsman, two branches over one
    shared report detail."""
    detail = _stored_detail(spark, data_dir)
    monthly = detail.groupBy(*report.PERIOD_KEY).agg(F.count("order_id").alias("count_order"))
    favourite = report.top_craftsman(report.craftsman_counts(detail)).select("customer_id", "top_craftsman_id")
    return monthly.join(favourite, "customer_id", "inner")


def join_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, favourite type and favourite craftsman joined per customer and month."""
    return report.measures_and_favourites(_stored_detail(spark, data_dir)).select(
        *report.PERIOD_KEY, "count_order", "customer_money", "top_product_category", "top_craftsman_id")


def store_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly measures cast to their stored types (decimal scales, whole-number fee)."""
    stored = {f.name: f.dataType for f in REPORT_SCHEMA.fields}
    measures = ["customer_money", "platform_money", "avg_price_order", "median_time_order_completed"]
    return _measures(spark, data_dir).select(
        *report.PERIOD_KEY, *[F.col(c).cast(stored[c]).alias(c) for c in measures])


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer-month's product types numbered by order count, ties by type."""
    return row_number_within(
        category_counts(spark, data_dir), report.PERIOD_KEY,
        [F.desc("n_orders"), F.asc_nulls_last("product_type")], "position",
    )


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most ordered product type per customer and month."""
    return report.top_category(category_counts(spark, data_dir))


def top_craftsman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used craftsman per customer over all months."""
    return report.top_craftsman(craftsman_counts(spark, data_dir))


def customer_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per customer and month (the mart's business columns)."""
    w = _warehouse(spark, data_dir)
    return report.customer_monthly_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])


def customer_peak_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report row per customer, for the month whose favourite type has most orders."""
    w = _warehouse(spark, data_dir)
    return report.customer_peak_month_report(w["f_order"], w["d_customer"], w["d_product"], w["d_craftsman"])


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report numbered in reporting-month order, oldest first, NULL month last."""
    rows = customer_monthly_report(spark, data_dir).select(*report.PERIOD_KEY)
    return sorted_positions(rows, [F.asc_nulls_last("report_period"), F.asc("customer_id")])


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts numbered from most to fewest orders."""
    return sorted_positions(
        category_counts(spark, data_dir),
        [F.desc("n_orders"), F.asc("customer_id"), F.asc_nulls_first("report_period"),
         F.asc_nulls_first("product_type")],
    )


def approx_monthly_median_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median completion days per customer and month (bounded memory)."""
    return _detail(spark, data_dir).groupBy(*report.PERIOD_KEY).agg(
        F.percentile_approx("diff_order_date", 0.5, 10000).cast("int").alias("approx_median")
    )


def approx_customers_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per reporting month."""
    return _detail(spark, data_dir).groupBy("report_period").agg(
        F.approx_count_distinct("customer_id", 0.01).alias("approx_customers")
    )


# --- stored mart -------------------------------------------------------------------------------

def mart_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run: the whole mart from an empty mart and log, with ids, written and logged."""
    out = new_work_dir(spark, "full-build")
    return incremental.refresh_tables(spark, _warehouse(spark, data_dir), None, out)


def mart_period_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored mart partition, to size the write layout."""
    return mart_full_build(spark, data_dir).groupBy("report_period").agg(F.count("*").alias("n_rows"))


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report as the catalog's table ``customer_report``, with descriptions of table and columns."""
    rows = customer_monthly_report(spark, data_dir)
    return tables.replace_catalog_table(rows, REPORT_SCHEMA, new_work_dir(spark, "report-table"), "customer_report", REPORT_COMMENT)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and primary-key violations in the rows a full build would store."""
    out = new_work_dir(spark, "check")
    refresh = incremental.plan_refresh(_warehouse(spark, data_dir), incremental.empty_mart(spark),
                                       incremental.empty_log(spark), out)
    return checks.constraint_check(refresh.new_mart(), MART_NOT_NULL, "id")


# --- streams ------------------------------------------------------------------------------------

def stream_conformed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four feeds' order tables as streams, conformed and de-duplicated across batches."""
    from martforge.streaming import pipelines

    return pipelines.stream_conformed_orders(spark, data_dir, new_work_dir(spark, "stream-conformed"))


def stream_fact_upsert(spark: SparkSession, data_dir: str, ts: datetime = LOAD_STAMP) -> DataFrame:
    """Keyed extract orders as a stream, upserted into the order fact batch by batch."""
    from martforge.streaming import pipelines

    return pipelines.stream_fact_upsert(spark, data_dir, new_work_dir(spark, "stream-facts"), ts)


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order facts as a stream, keeping the mart current batch by batch."""
    from martforge.streaming import pipelines

    return pipelines.stream_mart_refresh(spark, data_dir, new_work_dir(spark, "stream-mart"))


def stream_monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of facts per reporting month and status, from the fact table as a stream."""
    from martforge.streaming import pipelines

    return pipelines.stream_monthly_status_counts(spark, data_dir, new_work_dir(spark, "stream-status"))
