"""Money that depends on counting each order once: paying craftsmen, and finding orders counted twice.

A loaded warehouse can hold one order as several facts. Dimension rows of one natural key multiply
it at once; a new price, or another spelling of a name, makes a new dimension row and with it a new fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.columns import comparable_text, platform_fee
from martforge.plans.repair import repointed_facts, shared_key_rows
from martforge.schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS, FACT_KEY, PRODUCT, Dimension


def _done_facts(tables: dict[str, DataFrame], loaded: bool) -> DataFrame:
    facts = tables["f_order"].where(F.col("order_status") == "done")
    for dim in DIMENSIONS:
        facts = facts.join(tables[dim.table].select(dim.id_col), dim.id_col, "left_semi")
    return facts.withColumn("loaded", F.lit(loaded))


def changed_done_orders(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Order keys with another number of done orders ``after`` a load than ``before``, and the ``change``.

    Dimension rows of one natural key count as one, under their lowest id. Facts that differ only in
    such rows are copies, so an order key has as many orders as the most facts under one combination.
    """
    shared = {dim.table: shared_key_rows(after[dim.table], dim) for dim in DIMENSIONS}
    facts = repointed_facts(_done_facts(before, False).unionByName(_done_facts(after, True)), shared)
    together = facts.groupBy("loaded", *FACT_KEY, *[f"former_{d.id_col}" for d in DIMENSIONS]).agg(F.count(F.lit(1)).alias("n"))
    most = {side: F.coalesce(F.max(F.when(F.col("loaded") == side, F.col("n"))), F.lit(0)) for side in (True, False)}
    return together.groupBy(*FACT_KEY).agg((most[True] - most[False]).alias("change")).where("change <> 0")


def craftsman_settlement(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """What each craftsman is owed for a load: orders that became done, less those no longer done, less the fee.

    A craftsman without any change has no row. A product without a price adds nothing. Loading the same
    extract again pays nothing.
    """
    change = F.col("change")
    owed = changed_done_orders(before, after).join(after[PRODUCT.table].select("product_id", "product_price"), "product_id").groupBy("craftsman_id").agg(
        F.sum(F.greatest(change, F.lit(0))).alias("orders_done"), F.sum(F.greatest(-change, F.lit(0))).alias("orders_undone"),
        F.coalesce(F.sum(change * F.col("product_price")), F.lit(0)).cast("decimal(18,2)").alias("gross_money"))
    fee = platform_fee(F.col("gross_money"))
    return owed.join(after[CRAFTSMAN.table], "craftsman_id").select(
        *CRAFTSMAN.keys, "orders_done", "orders_undone", "gross_money", fee.alias("platform_money"),
        (F.col("gross_money") - fee).cast("decimal(18,2)").alias("payout"))


def _spellings(rows: DataFrame, dim: Dimension, texts: list[str]) -> tuple[DataFrame, DataFrame]:
    """Numbers that stand for the ``texts`` of ``dim``, so that facts need not carry them.

    First each id with the lowest id of its exact texts (``<dim>_form``) and that of its comparable ones
    (``<dim>_alike``), whether other rows look alike, and its other key columns; then the comparable
    texts of each ``<dim>_alike``.
    """
    form, alike = f"{dim.name}_form", f"{dim.name}_alike"
    forms = rows.dropna(subset=texts).groupBy(*texts).agg(F.min(dim.id_col).alias(form), F.count(F.lit(1)).alias("n"))
    compared = forms.select(form, "n", *[comparable_text(c).alias(c) for c in texts])
    groups = compared.groupBy(*texts).agg(F.min(form).alias(alike), (F.sum("n") > 1).alias(f"{dim.name}_varies"))
    numbers = compared.join(groups, texts).select(form, alike, f"{dim.name}_varies")
    ids = rows.select(dim.id_col, *dict.fromkeys([*texts, *dim.keys])).join(forms.select(form, *texts), texts).drop(*texts)
    return ids.join(numbers, form), groups.select(alike, *texts)


def double_counted_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders held as several facts because a price, or the spelling of a name or email, changed.

    Facts are alike if date, customer, craftsman and product agree but for case and outer white space;
    a NULL agrees with nothing. One row for each group of alike facts with more than one combination of
    ids. Only facts with a dimension row that resembles another are grouped, which loses no group. They
    are grouped by numbers; only the groups found get their texts.
    """
    texts = {CUSTOMER: CUSTOMER.keys, CRAFTSMAN: CRAFTSMAN.keys, PRODUCT: ["product_name", "product_description"]}
    facts = tables["f_order"].where(F.col("order_created_date").isNotNull()).select("order_created_date", *[d.id_col for d in texts])
    named = []
    for dim, columns in texts.items():
        ids, names = _spellings(tables[dim.table], dim, columns)
        facts = facts.join(ids, dim.id_col)
        named.append((f"{dim.name}_alike", names))
    same = [*[alike for alike, _ in named], "order_created_date"]
    varied = facts.where(reduce(lambda a, b: a | b, [F.col(f"{d.name}_varies") for d in texts]))
    combined = varied.groupBy(*same, *[d.id_col for d in texts]).agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("customer_form", "craftsman_form", "product_price")])
    # Most groups have one combination: they go before the distinct counts, which multiply rows.
    several = combined.withColumn("_combinations", F.count(F.lit(1)).over(Window.partitionBy(*same))).where("_combinations > 1")
    found = several.groupBy(*same).agg(
        F.sum("n").alias("n_facts"), F.max("n").alias("n_orders"),
        F.count_distinct("customer_form").alias("customer_forms"), F.count_distinct("craftsman_form").alias("craftsman_forms"),
        F.count_distinct("product_price").alias("prices"),
        F.coalesce(F.sum(F.col("n") * F.col("product_price")), F.lit(0)).cast("decimal(18,2)").alias("money"))
    for alike, names in named:
        found = found.join(names, alike)
    columns = [c for group in texts.values() for c in group]
    return found.select(*columns, "order_created_date", "n_facts", "n_orders", "customer_forms", "craftsman_forms", "prices", "money")
