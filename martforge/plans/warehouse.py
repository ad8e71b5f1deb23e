"""Loading one extract into the warehouse: type-1 dimension upserts, then the order fact.

Order of work, each step written before the next reads it:

1. conform the four feeds and stage their rows once, set aside rejected rows, and stage the
   distinct rows offered to each dimension;
2. upsert the craftsman, product and customer dimensions (match on the natural key,
   overwrite the attributes, restamp, insert new keys with new ids) and write them;
3. swap the orders' natural keys for ids by joining the *written* dimensions;
4. upsert the order fact on its natural key (three ids and the creation date), write it.

An order record repeated within or across feeds changes no table: every step drops repeats of the few
columns it reads. So the load never shuffles whole order records only to compare them.

The warehouse tables are immutable Parquet, so every step reads the previous folder and
writes a new one; the previous folder is never written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martforge.operators.checks import offered_key_conflicts
from martforge.operators.keys import assign_ids
from martforge.operators.spread import few_rows
from martforge.operators.upsert import ACTION, merge_upsert, pick_one_per_key
from martforge.schemas import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT_KEY,
    FACT_UPDATES,
    PRODUCT,
    UNDATED_ORDERS,
    WAREHOUSE_SCHEMAS,
    Dimension,
)
from martforge.sources.feeds import REJECT_REASONS, distinct_rows, feed_rows, load_rejects, loadable_orders
from martforge.sources.tables import exists, read_extract, read_table, scan_table, stage, table_path, write_table


def dimension_source(conformed: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct attribute rows for ``dim`` with no NULL key value, one row per key.

    A key offered with several distinct attribute rows keeps one of them, the greatest by
    its attribute values, so a repeated load picks the same row (the conflicting keys are
    listed by :func:`martforge.operators.checks.merge_key_conflicts`). Picking the greatest
    row also collapses repeats, so one aggregation does both.
    """
    rows = conformed.select(*dim.attributes)
    for k in dim.keys:
        rows = rows.where(F.col(k).isNotNull())
    return pick_one_per_key(rows, dim.keys, dim.updates)


def upsert_dimension(target: DataFrame, conformed: DataFrame, dim: Dimension, ts: datetime,
                     touch: str = "always") -> DataFrame:
    """Type-1 upsert of one dimension from conformed orders; output carries ``_action``."""
    source = dimension_source(conformed, dim)
    merged = merge_upsert(target, source, dim.keys, dim.updates, dim.id_col, ts=ts, touch=touch)
    return merged.select(*dim.columns, ACTION)


def surrogate_lookup(conformed: DataFrame, d_craftsman: DataFrame, d_product: DataFrame,
                     d_customer: DataFrame, few_craftsmen: bool = False) -> DataFrame:
    """Conformed orders keyed by warehouse ids, looked up on exact natural keys.

    A key matching no dimension row (or holding NULL) drops; a key matching two rows yields
    both. The source order id is kept only to break ties between rows sharing a fact key.

    With ``few_craftsmen`` (see :func:`few_rows`) every executor gets them, and the orders lose the
    craftsmen's texts before their first shuffle.
    """
    def ids(dim: Dimension, df: DataFrame) -> DataFrame:
        return df.select(dim.id_col, *dim.keys)

    orders = conformed.select(
        F.col("order_id").alias("source_order_id"), "order_created_date", "order_completion_date",
        "order_status", *CRAFTSMAN.keys, *PRODUCT.keys, *CUSTOMER.keys,
    )
    craftsmen, products = ids(CRAFTSMAN, d_craftsman), ids(PRODUCT, d_product)
    if few_craftsmen:
        keyed = orders.join(F.broadcast(craftsmen), CRAFTSMAN.keys, "inner").join(products, PRODUCT.keys, "inner")
    else:
        keyed = orders.join(products, PRODUCT.keys, "inner").join(craftsmen, CRAFTSMAN.keys, "inner")
    keyed = keyed.join(ids(CUSTOMER, d_customer), CUSTOMER.keys, "inner")
    return keyed.select(
        "product_id", "craftsman_id", "customer_id", "order_created_date",
        "order_completion_date", "order_status", "source_order_id",
    )


def fact_source(keyed: DataFrame) -> DataFrame:
    """One source row per fact key: the highest source order id wins (NULL lowest), then an order that
    is done, then the greatest completion date and status; identical rows collapse in the same aggregation."""
    done = keyed.withColumn("_done", F.coalesce(F.col("order_status") == "done", F.lit(False)))
    return pick_one_per_key(done, FACT_KEY, ["source_order_id", "_done"]).drop("_done")


def fact_source_conflicts(keyed: DataFrame) -> DataFrame:
    """Fact keys offered by several distinct source rows, orders with other ids included.

    Rows are brought together by fact key first, so removing repeats and counting share one shuffle.
    """
    return (
        keyed.where(F.col("order_created_date").isNotNull()).select(*FACT_KEY, *FACT_UPDATES, "source_order_id")
        .repartition(*FACT_KEY).distinct()
        .groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def _in_batch(undated: DataFrame, keyed: DataFrame, how: str) -> DataFrame:
    """Rows of ``undated`` that stand in ``keyed`` (``left_semi``) or do not (``left_anti``), NULLs equal."""
    columns = [c for c in UNDATED_ORDERS.fieldNames() if c != "order_id"]
    batch = keyed.where(F.col("order_created_date").isNull()).select(*[F.col(c).alias(f"_batch_{c}") for c in columns])
    ids = ("product_id", "craftsman_id", "customer_id")  # never NULL, so the join can hash them
    same = [F.col(c) == F.col(f"_batch_{c}") if c in ids else F.col(c).eqNullSafe(F.col(f"_batch_{c}")) for c in columns]
    return undated.join(batch, same, how)


def undated_orders(f_order: DataFrame, keyed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every source order without a creation date, with the id of the fact made from it.

    ``known`` is what earlier loads or batches recorded. Orders not in it get new ids.
    """
    columns = [c for c in UNDATED_ORDERS.fieldNames() if c != "order_id"]
    rows = keyed.where(F.col("order_created_date").isNull()).select(*columns).distinct()
    if known is None:
        return assign_ids(rows, columns, "order_id", existing=f_order)
    new = _in_batch(rows, known.withColumn("order_created_date", F.lit(None).cast("date")), "left_anti")
    return known.unionByName(assign_ids(new, columns, "order_id", existing=f_order))


def upsert_fact(f_order: DataFrame, keyed: DataFrame, ts: datetime, undated: DataFrame | None = None) -> DataFrame:
    """Upsert the order fact from keyed orders; output carries ``_action``.

    Facts with the key of a source row take its completion date and status, NULL included, and
    ``ts``; unmatched rows are inserted with new order ids and ``ts``; other facts stay.

    A source row without a creation date has no key to match. Each distinct one makes a fact of
    its own, named in ``undated`` (see :func:`undated_orders`); where that fact exists already,
    it is only restamped.
    """
    undated = undated_orders(f_order, keyed) if undated is None else undated
    has_date = F.col("order_created_date").isNotNull()
    merged = merge_upsert(
        f_order.where(has_date), fact_source(keyed.where(has_date)).drop("source_order_id"), FACT_KEY, FACT_UPDATES,
        "order_id", ts=ts, used_ids=f_order.select("order_id").unionByName(undated.select("order_id")))

    stamp = F.lit(ts).cast("timestamp_ntz")
    batch = _in_batch(undated, keyed, "left_semi")
    without_date = f_order.where(~has_date)
    kept = without_date.join(batch.select("order_id", F.lit(True).alias("_again")), "order_id", "left").withColumns({
        "load_dttm": F.when(F.col("_again"), stamp).otherwise(F.col("load_dttm")),
        ACTION: F.when(F.col("_again"), "update").otherwise("keep"),
    })
    made = batch.join(without_date.select("order_id"), "order_id", "left_anti").withColumns({
        "order_created_date": F.lit(None).cast("date"), "load_dttm": stamp, ACTION: F.lit("insert")})
    columns = [*WAREHOUSE_SCHEMAS["f_order"].fieldNames(), ACTION]
    return merged.select(*columns).unionByName(kept.select(*columns)).unionByName(made.select(*columns))


def read_record(spark: SparkSession, folder: str) -> DataFrame | None:
    """The orders without a creation date that loads up to that of ``folder`` recorded, if any did."""
    path = table_path(folder, "undated_orders")
    return scan_table(spark, path, UNDATED_ORDERS) if exists(spark, path) else None


def load_facts(warehouse_dir: str, keyed: DataFrame, output_dir: str, ts: datetime) -> DataFrame:
    """Upsert the fact of ``warehouse_dir`` from keyed orders and write it under ``output_dir``.

    Beside it stand the fact keys that had several source rows, and the orders without a creation
    date, which the next load reads so that it does not add them again.
    """
    spark = keyed.sparkSession
    # Staged: the conflict report, the undated orders and the upsert all read it.
    keyed = stage(keyed, f"{output_dir}/_stage", "keyed_orders")
    write_table(fact_source_conflicts(keyed), output_dir, "fact_key_source_conflicts")
    f_order = read_table(spark, warehouse_dir, "f_order")
    undated = stage(undated_orders(f_order, keyed, read_record(spark, warehouse_dir)), output_dir, "undated_orders")
    write_table(upsert_fact(f_order, keyed, ts, undated).drop(ACTION), output_dir, "f_order")
    return read_table(spark, output_dir, "f_order")


def load_changes(previous: dict[str, DataFrame], conformed: DataFrame, ts: datetime) -> DataFrame:
    """Per warehouse table, how many rows one load inserts, updates and keeps.

    The dimensions are upserted from ``conformed`` and the facts keyed against the upserted
    dimensions, as :func:`warehouse_load` does, but nothing is written: the counts come from
    the upserts' action labels, the after-image summary of one load.
    """
    upserted = {
        dim.table: upsert_dimension(previous[dim.table], conformed, dim, ts) for dim in DIMENSIONS
    }
    plain = {name: df.drop(ACTION) for name, df in upserted.items()}
    keyed = surrogate_lookup(conformed, plain["d_craftsman"], plain["d_product"], plain["d_customer"])
    upserted["f_order"] = upsert_fact(previous["f_order"], keyed, ts)
    parts = [
        df.groupBy(ACTION).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), ACTION, "n")
        for name, df in upserted.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("table_name").agg(
        *[F.coalesce(F.sum(F.when(F.col(ACTION) == a, F.col("n"))), F.lit(0)).cast("bigint").alias(f"rows_{a}")
          for a in ("insert", "update", "keep")]
    )


def facts_with_natural_keys(f_order: DataFrame, d_craftsman: DataFrame, d_product: DataFrame,
                            d_customer: DataFrame) -> DataFrame:
    """Each fact with its dimension rows' natural keys in place of the ids; the dimensions are stored tables.

    No shuffle carries the products' long texts, nor those of craftsmen if they are few.
    """
    craftsmen = d_craftsman.select("craftsman_id", *CRAFTSMAN.keys)
    products = d_product.select("product_id", *PRODUCT.keys)
    named = f_order.join(d_customer.select("customer_id", *CUSTOMER.keys), "customer_id", "left")
    if few_rows(craftsmen):
        named = named.join(products, "product_id", "left").join(F.broadcast(craftsmen), "craftsman_id", "left")
    else:
        named = named.join(craftsmen, "craftsman_id", "left").join(products, "product_id", "left")
    return named.select(
        "order_id", "customer_name", "customer_email", "craftsman_name", "craftsman_email",
        "product_name", "product_description", "product_price", "order_created_date",
        "order_completion_date", "order_status", "load_dttm",
    )


def undated_facts(record: DataFrame, earlier: DataFrame | None, dims: dict[str, DataFrame]) -> DataFrame:
    """The facts that a load made from orders without a creation date, with their natural keys.

    ``record`` names every such fact so far and ``earlier`` those before the load, so a replay of an
    extract lists none.
    """
    new = record if earlier is None else record.join(earlier.select("order_id"), "order_id", "left_anti")
    stamped = new.withColumn("order_created_date", F.lit(None).cast("date")).withColumn("load_dttm", F.lit(None).cast("timestamp_ntz"))
    named = facts_with_natural_keys(stamped, dims["d_craftsman"], dims["d_product"], dims["d_customer"]).drop("order_created_date", "load_dttm")
    return new.select("order_id", "source_order_id").join(named, "order_id")


@dataclass
class LoadResult:
    """Where one load wrote its tables, the tables as read back, and its rejects by reason."""

    folder: str
    d_craftsman: DataFrame
    d_product: DataFrame
    d_customer: DataFrame
    f_order: DataFrame
    rejects: dict[str, int]

    def tables(self) -> dict[str, DataFrame]:
        return {"d_craftsman": self.d_craftsman, "d_product": self.d_product,
                "d_customer": self.d_customer, "f_order": self.f_order}


def warehouse_load(spark: SparkSession, extract_dir: str, warehouse_dir: str, output_dir: str,
                   ts: datetime, touch: str = "always") -> LoadResult:
    """Load one extract into the warehouse, writing every new table under ``output_dir``.

    Reads the eight extract tables and the four warehouse tables with declared schemas;
    writes the staged conformed rows, the rejects, their number by reason (``run_report``) and the
    natural-key conflicts beside the load, the three dimensions, the fact, and a list of the facts
    made from orders without a creation date. ``warehouse_dir`` is only read. Re-running with the
    same inputs and ``ts`` rewrites the same tables.
    """
    extract = read_extract(spark, extract_dir)
    rows = stage(feed_rows(extract), f"{output_dir}/_stage", "conformed_orders")
    # Counted while they are written, not in a pass of their own.
    counted = Observation("rejects")
    write_table(load_rejects(extract, rows).observe(counted, *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]),
                output_dir, "load_rejects")
    rejects = counted.get
    write_table(spark.createDataFrame([(f"rejects: {r}", n) for r, n in rejects.items()], "measure string, n bigint"), output_dir, "run_report")
    loadable = loadable_orders(rows.drop("source"))
    offered = {dim.table: stage(distinct_rows(loadable, dim.attributes), f"{output_dir}/_stage", f"offered_{dim.name}") for dim in DIMENSIONS}
    write_table(offered_key_conflicts(offered), output_dir, "merge_key_conflicts")

    written = {}
    for dim in DIMENSIONS:
        target = read_table(spark, warehouse_dir, dim.table)
        new_dim = upsert_dimension(target, offered[dim.table], dim, ts, touch).drop(ACTION)
        write_table(new_dim, output_dir, dim.table)
        written[dim.table] = read_table(spark, output_dir, dim.table)

    keyed = surrogate_lookup(loadable, written["d_craftsman"], written["d_product"], written["d_customer"], few_rows(written["d_craftsman"]))
    f_order = load_facts(warehouse_dir, keyed, output_dir, ts)
    earlier = read_record(spark, warehouse_dir)
    write_table(undated_facts(read_record(spark, output_dir), earlier, written), output_dir, "undated_facts")
    return LoadResult(output_dir, written["d_craftsman"], written["d_product"], written["d_customer"], f_order, rejects)


def read_undated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The list that the load of ``folder`` wrote of facts without a creation date."""
    return spark.read.parquet(table_path(folder, "undated_facts"))


def assign_new_customer_ids(conformed: DataFrame, d_customer: DataFrame) -> DataFrame:
    """Ids for customers new to the dimension: above every existing id, in key order."""
    keys = conformed.select(*CUSTOMER.keys).distinct()
    for k in CUSTOMER.keys:
        keys = keys.where(F.col(k).isNotNull())
    new_keys = keys.join(d_customer.select(*CUSTOMER.keys), CUSTOMER.keys, "left_anti")
    out = assign_ids(new_keys, CUSTOMER.keys, "customer_id", existing=d_customer)
    return out.select(*CUSTOMER.keys, "customer_id")
