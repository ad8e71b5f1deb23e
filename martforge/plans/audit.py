"""What one load did: to every order of the extract, to months already reported, and to known values.

Each report compares the warehouse before a load with the extract and the warehouse after it; none
of them changes a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.operators.spread import few_rows
from martforge.plans.warehouse import surrogate_lookup
from martforge.schemas import DIMENSIONS, FACT_KEY, Dimension
from martforge.sources.feeds import ORDER_TABLE, feeds


def keyed_by_source(extract: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Every feed's orders under the warehouse's ids, with the ``source`` they came from."""
    few = few_rows(dims["d_craftsman"])
    parts = [surrogate_lookup(orders, dims["d_craftsman"], dims["d_product"], dims["d_customer"], few).withColumn("source", F.lit(source))
             for source, orders in feeds(extract).items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def order_outcomes(extract: dict[str, DataFrame], given_facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per source and order id: what the load made of the order, and how many facts show it.

    ``updated``: it changed a fact that was there; ``inserted``: it made one; ``superseded``: another
    order of the same key, with a higher id, was taken in its place; ``rejected``: it reached no key.
    ``dims`` are the dimensions after the load, ``given_facts`` the facts before it. Orders without an
    id are one row for each source.
    """
    keyed = keyed_by_source(extract, dims)
    dated = F.col("order_created_date").isNotNull()
    # The highest order id of a key, over all sources; aggregated first, so no key's orders meet in one task.
    winners = keyed.where(dated).groupBy(*FACT_KEY).agg(F.max("source_order_id").alias("winner"), F.lit(True).alias("_dated"))
    facts = given_facts.where(dated).groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("given"))
    taken = keyed.join(winners.join(facts, FACT_KEY, "left"), FACT_KEY, "left").where(
        F.col("_dated").isNull() | F.col("source_order_id").eqNullSafe(F.col("winner")))
    # Orders without a date make a fact for each distinct row, others one for each key or all that had it.
    own = [F.when(~dated, F.col(c)).alias(c) for c in ("order_completion_date", "order_status")]
    made = taken.select("source", F.col("source_order_id").alias("order_id"), *FACT_KEY, *own, "given").distinct()

    none = F.lit(None).cast("long")
    sent = [extract[table].select(F.lit(source).alias("source"), "order_id", none.alias("given"), none.alias("facts"), F.lit(False).alias("reached"))
            for source, table in ORDER_TABLE.items()]
    reached = keyed.select("source", F.col("source_order_id").alias("order_id"), none.alias("given"), none.alias("facts"), F.lit(True).alias("reached"))
    counted = made.select("source", "order_id", "given", F.coalesce("given", F.lit(1)).cast("long").alias("facts"), F.lit(True).alias("reached"))
    return reduce(DataFrame.unionByName, [*sent, reached, counted]).groupBy("source", "order_id").agg(
        F.when(F.max("given").isNotNull(), "updated").when(F.max("facts").isNotNull(), "inserted")
        .when(F.max("reached"), "superseded").otherwise("rejected").alias("outcome"),
        F.coalesce(F.sum("facts"), F.lit(0)).alias("n_facts"))


def report_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders, spend and fee per month in two versions of the customer report, and whose rows changed.

    Months that only one version has, and the one without a date, have rows too.
    """
    figures = {"orders": "count_order", "money": "customer_money", "fee": "platform_money"}

    def side(report: DataFrame, name: str) -> DataFrame:
        month = F.coalesce("report_period", F.lit("")).alias("month")
        return report.select("customer_id", month, *[F.col(c).alias(f"{short}_{name}") for short, c in figures.items()], F.lit(True).alias(name))

    both = side(before, "before").join(side(after, "after"), ["customer_id", "month"], "full")
    same = F.col("before").eqNullSafe(F.col("after")) & reduce(
        lambda a, b: a & b, [F.col(f"{x}_before").eqNullSafe(F.col(f"{x}_after")) for x in ("orders", "money")])
    sums = [F.coalesce(F.sum(f"{short}_{name}"), F.lit(0)).cast("decimal(18,2)" if short == "money" else "long").alias(f"{short}_{name}")
            for short in figures for name in ("before", "after")]
    months = both.groupBy("month").agg(*sums, F.count_if(~same).alias("customers_changed"))
    return months.select(F.when(F.col("month") != "", F.col("month")).alias("report_period"), *[c for c in months.columns if c != "month"])


def _erased(rows: DataFrame, orders: DataFrame, dim: Dimension) -> DataFrame:
    offered = orders.groupBy(*dim.keys).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_{c}") for c in dim.updates])
    values = F.array(*[F.struct(F.lit(c.removeprefix(f"{dim.name}_")).alias("attribute"), F.col(c).cast("string").alias("old_value"),
                                F.col(f"_{c}").alias("set")) for c in dim.updates])
    return (
        rows.join(offered, dim.keys).select(F.col(dim.id_col).alias("row_id"), "_rows", F.explode(values).alias("value"))
        .where("value.old_value IS NOT NULL AND value.set < _rows")
        .select(F.lit(dim.name).alias("dimension"), "row_id", "value.attribute", "value.old_value", (F.col("value.set") == 0).alias("certain"))
    )


def erased_values(dims: dict[str, DataFrame], orders: DataFrame) -> DataFrame:
    """Dimension values that loading ``orders`` overwrites with NULL, one row for each.

    ``certain`` tells those that every matching order leaves NULL from those where orders disagree,
    so that it depends on the order taken. ``dims`` are the dimensions before the load.
    """
    return reduce(DataFrame.unionByName, [_erased(dims[d.table], orders, d) for d in DIMENSIONS])
