"""Repairing a loaded warehouse whose dimensions hold several rows of one natural key.

A load keys each order to every dimension row of its natural key, so duplicate rows multiply
orders. The repair keeps one row per key, re-points the facts of the others and then drops the
copies that only differed in a duplicate's id. Facts that no merged row touches pass through.

Like a load, a repair reads one folder and writes another. It leaves a list of the customers whose
figures it changed; the next refresh recomputes them and drops report rows that no longer exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.plans.incremental import LOG_TABLE, MART_TABLE, SET_ASIDE_TABLE, TO_RECOMPUTE, customers_to_recompute
from martforge.plans.warehouse import read_record
from martforge.schemas import CUSTOMER, DIMENSIONS, PRODUCT, UNDATED_ORDERS, WAREHOUSE_SCHEMAS, Dimension
from martforge.sources.tables import copy_table, read_table, stage, write_table

#: What copies of a fact have in common once their ids are the surviving ones.
_SAME_FACT = ["product_id", "craftsman_id", "customer_id", "order_created_date", "order_completion_date", "order_status", "load_dttm"]


def shared_key_rows(rows: DataFrame, dim: Dimension) -> DataFrame:
    """``former_id, surviving_id, latest`` for every row of ``dim`` that shares its natural key with another.

    The lowest id survives, also listed as its own former id; ``latest`` holds the attributes of the
    row with the latest load stamp. Keys with a NULL are never shared.
    """
    keyed = rows.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in dim.keys]))
    shared = keyed.groupBy(*dim.keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(dim.id_col).alias("surviving_id"),
        F.max(F.struct("load_dttm", dim.id_col, *dim.updates)).alias("latest"),
    ).where(F.col("_rows") > 1)
    return keyed.join(shared, dim.keys).select(F.col(dim.id_col).alias("former_id"), "surviving_id", "latest")


def merged_dimension(rows: DataFrame, shared: DataFrame, dim: Dimension) -> DataFrame:
    """``rows`` without the retired ones; survivors take the latest attributes and their stamp."""
    joined = rows.join(shared, rows[dim.id_col] == shared["former_id"], "left")
    taken = [*dim.updates, "load_dttm"]
    return joined.where(F.col("surviving_id").isNull() | (F.col("surviving_id") == F.col(dim.id_col))).select(*[
        F.when(F.col("latest").isNotNull(), F.col("latest")[c]).otherwise(F.col(c)).alias(c) if c in taken else F.col(c)
        for c in dim.columns])


def repointed_facts(f_order: DataFrame, shared: dict[str, DataFrame]) -> DataFrame:
    """Every fact with surviving ids, its former ids (``former_...``) and whether each dimension row was merged
    (``merged_...``)."""
    facts = f_order
    for dim in DIMENSIONS:
        ids = shared[dim.table].select(F.col("former_id").alias(dim.id_col), F.col("surviving_id").alias(f"_{dim.id_col}"))
        facts = facts.join(ids, dim.id_col, "left")
    return facts.select(
        *[F.coalesce(f"_{c}", c).alias(c) if f"_{c}" in facts.columns else F.col(c) for c in f_order.columns],
        *[F.col(d.id_col).alias(f"former_{d.id_col}") for d in DIMENSIONS],
        *[F.col(f"_{d.id_col}").isNotNull().alias(f"merged_{d.name}") for d in DIMENSIONS])


def _any(prefix: str, names: list[str]) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(f"{prefix}{n}") for n in names])


def marked_copies(touched: DataFrame) -> DataFrame:
    """Facts with ``kept_order_id``: their own id if they stay, else that of the fact they copy.

    Of facts equal in all but their id, as many stay as the most that shared one combination of
    former ids: those are repeat orders of one day, the others copies made by duplicate rows.
    """
    same = Window.partitionBy(*_SAME_FACT)
    former = Window.partitionBy(*_SAME_FACT, *[f"former_{d.id_col}" for d in DIMENSIONS])
    counted = touched.withColumn("_together", F.count(F.lit(1)).over(former))
    placed = counted.withColumns({"_orders": F.max("_together").over(same), "_place": F.row_number().over(same.orderBy("order_id")),
                                  "_first": F.min("order_id").over(same)})
    return placed.withColumn("kept_order_id", F.when(F.col("_place") <= F.col("_orders"), F.col("order_id")).otherwise(F.col("_first"))).drop(
        "_together", "_orders", "_place", "_first")


def _repaired_record(record: DataFrame, shared: dict[str, DataFrame], dropped: DataFrame) -> DataFrame:
    """The record of orders without a creation date, under surviving ids, so that a replay still finds their facts."""
    for dim in DIMENSIONS:
        ids = shared[dim.table].select(F.col("former_id").alias(dim.id_col), F.col("surviving_id").alias("_id"))
        record = record.join(ids, dim.id_col, "left").withColumn(dim.id_col, F.coalesce("_id", dim.id_col)).drop("_id")
    record = record.join(dropped.select("order_id", "kept_order_id"), "order_id", "left")
    return record.withColumn("order_id", F.coalesce("kept_order_id", "order_id")).select(*UNDATED_ORDERS.fieldNames()).distinct()


def merge_duplicates(spark: SparkSession, warehouse_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Repair the warehouse of ``warehouse_dir`` into ``output_dir`` and return its four tables.

    Beside them are written ``retired_ids`` (with the surviving ids), ``dropped_facts`` (with the
    fact each one copies) and the customers for the next refresh. A mart and its log move along, so
    the new folder can be loaded and refreshed like any other. A second repair changes nothing.
    """
    rows = {name: read_table(spark, warehouse_dir, name) for name in WAREHOUSE_SCHEMAS}
    shared, retired = {}, []
    for dim in DIMENSIONS:
        shared[dim.table] = stage(shared_key_rows(rows[dim.table], dim), f"{output_dir}/_stage", f"shared_{dim.name}")
        write_table(merged_dimension(rows[dim.table], shared[dim.table], dim), output_dir, dim.table)
        retired.append(shared[dim.table].where("former_id <> surviving_id").select(
            F.lit(dim.name).alias("dimension"), F.col("former_id").alias("retired_id"), "surviving_id"))
    write_table(reduce(DataFrame.unionByName, retired), output_dir, "retired_ids")

    facts = repointed_facts(rows["f_order"], shared)
    merged = _any("merged_", [d.name for d in DIMENSIONS])
    touched = stage(marked_copies(facts.where(merged)), f"{output_dir}/_stage", "touched_facts")
    dropped = touched.where("kept_order_id <> order_id")
    columns = WAREHOUSE_SCHEMAS["f_order"].fieldNames()
    write_table(dropped.select(*columns, *[f"former_{d.id_col}" for d in DIMENSIONS], "kept_order_id"), output_dir, "dropped_facts")
    write_table(facts.where(~merged).select(*columns).unionByName(touched.where("kept_order_id = order_id").select(*columns)), output_dir, "f_order")
    record = read_record(spark, warehouse_dir)
    if record is not None:
        write_table(_repaired_record(record, shared, dropped), output_dir, "undated_orders")

    # A merged product or customer changes what a report row says; a merged craftsman only where an id changed.
    moved = reduce(lambda a, b: a | b, [F.col(d.id_col) != F.col(f"former_{d.id_col}") for d in DIMENSIONS])
    changed = touched.where(moved | _any("merged_", [PRODUCT.name, CUSTOMER.name])).select(
        F.explode(F.array("customer_id", "former_customer_id")).alias("customer_id"))
    pending = customers_to_recompute(spark, warehouse_dir)
    if pending is not None:
        changed = changed.unionByName(pending)
    write_table(changed.distinct(), output_dir, TO_RECOMPUTE)
    # The log goes last: with it, the new folder counts as complete.
    for name, partitions in ((MART_TABLE, ["report_period"]), (SET_ASIDE_TABLE, None), (LOG_TABLE, None)):
        copy_table(spark, warehouse_dir, output_dir, name, partitions)
    return {name: read_table(spark, output_dir, name) for name in WAREHOUSE_SCHEMAS}
