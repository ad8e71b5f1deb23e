"""Incremental refresh of the customer-by-month mart.

A refresh reads the high-water mark (the latest logged load stamp), finds every order fact
touched after it through the fact itself or its customer, product or craftsman row, and
recomputes *all* months of the affected customers from their full history: the favourite
craftsman spans all months and medians are not additive, so the customer is the unit of
recomputation. The recomputed rows are upserted into the mart on (customer, month); rows
of other customers are untouched and keep their ids. The newest stamp seen in the delta is
appended to the log only after the mart is written.

Detection joins only ids and stamps; the affected customers and their newest stamp are
staged once, so the mark, the recomputation and the log row all read the same small table.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.columns import greatest_stamp, order_duration, report_period
from martforge.operators.checks import constraint_check, enforce
from martforge.operators.keys import assign_ids
from martforge.operators.upsert import ACTION, upsert_rows
from martforge.plans.report import customer_monthly_report
from martforge.plans.star import join_star
from martforge.schemas import (
    EMPTY_LOG_MARK,
    LOG_SCHEMA,
    MART_KEY,
    MART_NOT_NULL,
    MART_SCHEMA,
    REPORT_COLUMNS,
)
from martforge.sources.tables import conform_to, exists, stage, table_path, write_table

MART_TABLE = "customer_report_datamart"
SET_ASIDE_TABLE = "customer_report_datamart_set_aside"
LOG_TABLE = "load_dates_customer_report_datamart"
#: Customers whose report rows a repair made wrong, for the next refresh.
TO_RECOMPUTE = "customers_to_recompute"


def empty_mart(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MART_SCHEMA)


def empty_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LOG_SCHEMA)


def high_water_read(log: DataFrame) -> DataFrame:
    """One row: the latest logged stamp, or 1900-01-01 00:00:00 for an empty log."""
    return log.agg(
        F.coalesce(F.max("load_dttm"), F.lit(EMPTY_LOG_MARK).cast("timestamp_ntz")).alias("mark")
    )


def read_mark(log: DataFrame) -> datetime:
    """The high-water mark as one scalar, read once per refresh and used as a literal."""
    return high_water_read(log).first()["mark"]


def facts_after_mark(f_order: DataFrame, log: DataFrame) -> DataFrame:
    """Facts whose own stamp is strictly after the log's mark, compared as one literal so the
    filter reaches the Parquet scan."""
    return f_order.where(F.col("load_dttm") > mark_literal(read_mark(log)))


def mark_literal(mark: datetime):
    return F.lit(mark).cast("timestamp_ntz")


def _fresh_ids(dim: DataFrame, id_col: str, mark: datetime, stamp_name: str) -> DataFrame:
    """Ids of dimension rows stamped after ``mark``, with their newest stamp (one row per id).

    The stamp filter reaches the Parquet scan; the aggregate folds repeated ids map-side.
    """
    return (
        dim.where(F.col("load_dttm") > mark_literal(mark))
        .groupBy(id_col)
        .agg(F.max("load_dttm").alias(stamp_name))
    )


def touched_facts(f_order: DataFrame, d_customer: DataFrame, d_product: DataFrame,
                  d_craftsman: DataFrame, mark: datetime) -> DataFrame:
    """Star facts whose own or any dimension row's stamp is strictly after ``mark``.

    Columns: order and dimension ids plus ``last_touched``, the greatest of the four stamps;
    one row per fact.

    The full star is never joined. Each dimension is filtered on its own stamp, so only the
    rows changed since the mark are read past the scan, and those small id sets are attached
    to the fact's id columns by left joins. Facts with no change are dropped before the dimension ids are checked, so only the
    candidates meet the star's rule that all three dimension rows exist. A candidate's newest
    stamp is the greatest of its own and its fresh rows' stamps: every other row of its star is
    at or before the mark, below at least one of those.
    """
    ids = {"customer_id": d_customer, "product_id": d_product, "craftsman_id": d_craftsman}
    facts = f_order.select(
        "order_id", "customer_id", "product_id", "craftsman_id",
        F.col("load_dttm").alias("order_load_dttm"),
    )
    fresh_cols = []
    for id_col, dim in ids.items():
        name = f"_fresh_{id_col}"
        facts = facts.join(_fresh_ids(dim, id_col, mark, name), id_col, "left")
        fresh_cols.append(name)
    changed = reduce(
        lambda a, b: a | b,
        [F.col(c).isNotNull() for c in fresh_cols],
        F.col("order_load_dttm") > mark_literal(mark),
    )
    candidates = facts.where(changed)
    for id_col, dim in ids.items():
        candidates = candidates.join(dim.select(id_col), id_col, "left_semi")
    return candidates.select(
        "order_id", "customer_id", "product_id", "craftsman_id",
        greatest_stamp("order_load_dttm", *fresh_cols).alias("last_touched"),
    )


def delta_extract(f_order: DataFrame, d_customer: DataFrame, d_product: DataFrame,
                  d_craftsman: DataFrame, mart: DataFrame, mark: datetime) -> DataFrame:
    """Changed order detail since ``mark``: one row per delta fact with duration, month,
    the four stamps and ``exist_customer_id`` (set when the customer is already in the mart)."""
    # Changed facts are found by the stamps of each table first; only they meet the whole star.
    touched = touched_facts(f_order, d_customer, d_product, d_craftsman, mark).select("order_id")
    delta = join_star(f_order.join(touched, "order_id", "left_semi"), d_customer, d_product, d_craftsman)
    known = mart.select(F.col("customer_id").alias("exist_customer_id")).distinct()
    joined = delta.join(known, delta["customer_id"] == known["exist_customer_id"], "left")
    return joined.select(
        "customer_id", "customer_name", "customer_address", "customer_birthday", "customer_email",
        "order_id", "product_id", "product_price", "product_type", "craftsman_id",
        order_duration().alias("diff_order_date"), "order_status",
        report_period().alias("report_period"), "exist_customer_id",
        "order_load_dttm", F.col("craftsman_load_dttm"),
        F.col("customer_load_dttm").alias("customers_load_dttm"),
        F.col("product_load_dttm").alias("products_load_dttm"),
    )


def new_customer_delta(delta: DataFrame, mart: DataFrame) -> DataFrame:
    """Delta rows of customers with no mart row yet (an anti join on the customer)."""
    return delta.join(mart.select("customer_id"), "customer_id", "left_anti")


def known_customer_history(star: DataFrame, customers: DataFrame) -> DataFrame:
    """Every star fact of the given already-reported customers, each fact once (a semi join)."""
    known = customers.where(~F.col("is_new")).select("customer_id")
    return star.join(known, "customer_id", "left_semi")


def touched_customers(f_order: DataFrame, d_customer: DataFrame, d_product: DataFrame,
                      d_craftsman: DataFrame, mark: datetime) -> DataFrame:
    """Customers owning a fact of :func:`touched_facts`, with the newest stamp among these facts.

    Each dimension row's newest stamp meets the facts once, that of the customer only after the facts are
    down to one row per customer.
    """
    def newest(dim: DataFrame, id_col: str) -> DataFrame:
        return dim.groupBy(id_col).agg(F.max("load_dttm").alias(f"_{id_col}"))

    facts = f_order.select("customer_id", "product_id", "craftsman_id", "load_dttm")
    facts = facts.join(newest(d_craftsman, "craftsman_id"), "craftsman_id").withColumn("load_dttm", greatest_stamp("load_dttm", "_craftsman_id"))
    facts = facts.select("customer_id", "product_id", "load_dttm").join(newest(d_product, "product_id"), "product_id")
    owners = facts.groupBy("customer_id").agg(F.max(greatest_stamp("load_dttm", "_product_id")).alias("_facts"))
    return owners.join(newest(d_customer, "customer_id"), "customer_id").select(
        "customer_id", greatest_stamp("_facts", "_customer_id").alias("last_touched")).where(F.col("last_touched") > mark_literal(mark))


def affected_customers(per_customer: DataFrame, mart: DataFrame) -> DataFrame:
    """``per_customer`` (staged, one row per customer) with ``is_new``: no mart row yet.

    The mart's customer column is semi-joined to the affected set, so only the matching ids
    are de-duplicated.
    """
    known = (
        mart.select("customer_id").join(per_customer.select("customer_id"), "customer_id", "left_semi")
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    return per_customer.join(known, "customer_id", "left").select(
        "customer_id", F.col("_known").isNull().alias("is_new"), "last_touched"
    )


@dataclass
class Changes:
    """What changed in the warehouse since a mark, as seen by the report."""

    mark: datetime
    customers: DataFrame      # customer_id, is_new, last_touched
    rows: DataFrame           # recomputed report rows of the affected customers, with the id of the mart row they replace


@dataclass
class Refresh(Changes):
    """One refresh cycle's results, all lazy except the mark."""

    mart: DataFrame           # the whole new mart, with _action
    log_rows: DataFrame       # zero or one new log row

    def changed(self) -> DataFrame:
        return self.mart.where(F.col(ACTION).isin("insert", "update")).withColumnRenamed(ACTION, "action")

    def new_mart(self) -> DataFrame:
        return self.mart.drop(ACTION)

    def rows_for(self, is_new: bool) -> DataFrame:
        """Recomputed rows of customers new to the mart (True) or already in it (False)."""
        which = self.customers.where(F.col("is_new") == is_new).select("customer_id")
        return self.rows.join(which, "customer_id", "left_semi").select(*REPORT_COLUMNS)


def find_changes(tables: dict[str, DataFrame], mart: DataFrame, log: DataFrame, work_dir: str,
                 mark: datetime | None = None, recompute: DataFrame | None = None) -> Changes:
    """The customers affected since the mark, and all of their report rows, staged under ``work_dir``.

    The mark is read from ``log`` unless given. Customers listed in ``recompute`` (``customer_id``) count
    as affected too.
    """
    f_order, d_customer = tables["f_order"], tables["d_customer"]
    d_product, d_craftsman = tables["d_product"], tables["d_craftsman"]
    mark = read_mark(log) if mark is None else mark
    found = touched_customers(f_order, d_customer, d_product, d_craftsman, mark)
    if recompute is not None:
        found = found.unionByName(recompute.select("customer_id"), allowMissingColumns=True).groupBy("customer_id").agg(
            F.max("last_touched").alias("last_touched"))
    per_customer = stage(found, work_dir, "touched_customers")
    customers = stage(affected_customers(per_customer, mart), work_dir, "affected_customers")
    rows = customer_monthly_report(f_order, d_customer, d_product, d_craftsman, customers=customers, stored=mart)
    return Changes(mark, customers, stage(rows, work_dir, "recomputed_rows"))


def report_versions(tables: dict[str, DataFrame], mark: datetime, work_dir: str) -> DataFrame:
    """What a refresh after each load run later than ``mark`` would recompute, for all runs at once.

    Report rows with the ``run`` they belong to. In a run's rows, a customer touched by it has all months,
    computed from what was stamped up to the run. A fact shows once all rows of its star do, and that
    run, the latest of their stamps, is the one that touches it.
    """
    facts = tables["f_order"].withColumnRenamed("load_dttm", "_own")
    dims = {"customer_id": tables["d_customer"], "product_id": tables["d_product"], "craftsman_id": tables["d_craftsman"]}
    for id_col, dim in dims.items():
        facts = facts.join(dim.groupBy(id_col).agg(F.max("load_dttm").alias(f"_{id_col}")), id_col)
    stamps = ["_own", *[f"_{c}" for c in dims]]
    facts = stage(facts.withColumn("load_dttm", greatest_stamp(*stamps)).drop(*stamps), work_dir, "facts_by_run")
    touched = facts.where(F.col("load_dttm") > mark_literal(mark)).select(F.col("load_dttm").alias("run"), "customer_id").distinct()
    # A customer as seen by one run counts as a customer of the report, with a number of its own.
    views = stage(assign_ids(touched, ["run", "customer_id"], "view"), work_dir, "touched_by_run")
    seen = F.col("load_dttm") <= F.col("run")
    as_seen = [df.join(views, "customer_id").where(seen).drop("customer_id", "run").withColumnRenamed("view", "customer_id")
               for df in (facts, tables["d_customer"])]
    rows = customer_monthly_report(*as_seen, tables["d_product"], tables["d_craftsman"]).withColumnRenamed("customer_id", "view")
    return stage(rows.join(views, "view").select("run", *REPORT_COLUMNS), work_dir, "rows_by_run")


def plan_refresh(tables: dict[str, DataFrame], mart: DataFrame, log: DataFrame, work_dir: str,
                 mark: datetime | None = None, recompute: DataFrame | None = None) -> Refresh:
    """Plan one refresh of ``mart`` against the warehouse ``tables`` (see :func:`find_changes`).

    Customers in ``recompute`` lose the rows that their facts no longer yield.
    """
    found = find_changes(tables, mart, log, work_dir, mark, recompute)
    if found.customers.isEmpty():
        # nothing touched since the mark: the mart stays as it is and no mark is logged
        return Refresh(found.mark, found.customers, found.rows, mart.withColumn(ACTION, F.lit("keep")), log.limit(0))
    # What is left of these customers' rows comes back with the recomputed ones, under its ids.
    current = mart if recompute is None else mart.join(recompute, "customer_id", "left_anti")
    merged = upsert_rows(current, found.rows, MART_KEY, "id", used_ids=mart)
    next_id = (log.agg(F.max("id")).first()[0] or 0) + 1
    newest = found.customers.agg(F.max("last_touched").alias("load_dttm")).where(F.col("load_dttm").isNotNull())
    log_rows = conform_to(newest.select(F.lit(next_id).cast("bigint").alias("id"), "load_dttm"), LOG_SCHEMA)
    return Refresh(found.mark, found.customers, found.rows, merged, log_rows)


def read_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mart of ``folder``, or an empty one when none was written there."""
    path = table_path(folder, MART_TABLE)
    if not exists(spark, path):
        return empty_mart(spark)
    return spark.read.schema(MART_SCHEMA).parquet(path)


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """The incomplete mart rows of ``folder``, without the names of their NULL columns, or none."""
    path = table_path(folder, SET_ASIDE_TABLE)
    if not exists(spark, path):
        return empty_mart(spark)
    return spark.read.schema(MART_SCHEMA).parquet(path)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """The stored load log of ``folder``, or an empty one."""
    path = table_path(folder, LOG_TABLE)
    if not exists(spark, path):
        return empty_log(spark)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def store_refresh(spark: SparkSession, refresh: Refresh, log: DataFrame, output_dir: str) -> DataFrame:
    """Check and write the refreshed mart, then the log: the run counts once the log exists.

    The new mart is staged once. A NULL or repeated id stops the run before anything is written.
    Rows with a NULL in another required column are set aside in their own table, with those
    columns' names; the others are the mart, written partitioned by reporting month.
    """
    # Each task writes its own rows to their months: a month has a file for every 128 MB of the staged mart,
    # and no shuffle carries the whole mart only to have fewer.
    staged = stage(refresh.new_mart(), f"{output_dir}/_stage", MART_TABLE)
    enforce(constraint_check(staged, ["id"], "id"), MART_TABLE)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in MART_NOT_NULL])
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in MART_NOT_NULL]))
    write_table(staged.where(~complete).withColumn("null_columns", missing), output_dir, SET_ASIDE_TABLE)
    write_table(staged.where(complete), output_dir, MART_TABLE, partition_by=["report_period"])
    write_table(log.unionByName(refresh.log_rows), output_dir, LOG_TABLE)
    return read_mart(spark, output_dir)


def customers_to_recompute(spark: SparkSession, folder: str) -> DataFrame | None:
    """The customers that a repair of the warehouse in ``folder`` left for the next refresh, if any."""
    path = table_path(folder, TO_RECOMPUTE)
    return spark.read.schema("customer_id bigint").parquet(path) if exists(spark, path) else None


def refresh_tables(spark: SparkSession, tables: dict[str, DataFrame], state_dir: str | None,
                   output_dir: str, recompute: DataFrame | None = None) -> DataFrame:
    """One stored refresh cycle: read mart and log from ``state_dir`` (empty when None or
    absent), refresh against ``tables``, write the new mart and log under ``output_dir``.

    Rows that an earlier cycle set aside are refreshed with the mart, so they keep their ids and
    every row of the report is in one of the two new tables. Customers in ``recompute``
    (``customer_id``) and those that a repair listed in ``state_dir`` are recomputed too.

    A log without its mart raises: refreshing from an empty mart would keep only the customers
    changed since the log's mark.
    """
    if state_dir and exists(spark, table_path(state_dir, LOG_TABLE)) and not exists(spark, table_path(state_dir, MART_TABLE)):
        raise FileNotFoundError(f"{state_dir} has a load log but no {MART_TABLE}")
    mart = read_mart(spark, state_dir).unionByName(read_set_aside(spark, state_dir)) if state_dir else empty_mart(spark)
    log = read_log(spark, state_dir) if state_dir else empty_log(spark)
    pending = customers_to_recompute(spark, state_dir) if state_dir else None
    if pending is not None:
        recompute = pending if recompute is None else recompute.unionByName(pending).distinct()
    refresh = plan_refresh(tables, mart, log, f"{output_dir}/_stage", recompute=recompute)
    return store_refresh(spark, refresh, log, output_dir)
