"""Conforming the four order feeds into one 19-column order record.

Each source system sends its current extract in its own layout:

* source 1 – one denormalised table (``craft_market_wide``);
* source 2 – orders with customers, joined to craftsman-product rows on both ids;
* source 3 – orders with products, joined to craftsman and customer tables;
* external – orders with craftsman and product fields, joined to its customer table.

All joins are inner equi-joins, so an order whose parent row is missing drops and a NULL id
never matches; a parent id listed twice yields one row per parent row. The union removes
rows repeated within or across feeds (all 19 values equal, NULL equal to NULL), which is one
partially pre-aggregated shuffle. Values pass unchanged: no trimming, case folding or casts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.schemas import DIMENSIONS, ORDERS19_COLUMNS
from martforge.session import new_work_dir
from martforge.sources.tables import stage

#: Feed numbers used in rejects and reconciliation reports.
WIDE, TWO_TABLE, THREE_TABLE, EXTERNAL = 1, 2, 3, 4

#: The feed's order table, whose rows are the orders the feed sends.
ORDER_TABLE = {
    WIDE: "craft_market_wide",
    TWO_TABLE: "craft_market_orders_customers",
    THREE_TABLE: "craft_market_orders",
    EXTERNAL: "craft_products_orders",
}

_CRAFTSMAN = [c for c in ORDERS19_COLUMNS if c.startswith("craftsman_")]
_PRODUCT = [c for c in ORDERS19_COLUMNS if c.startswith("product_")]
_CUSTOMER = [c for c in ORDERS19_COLUMNS if c.startswith("customer_")]


def _orders19(df: DataFrame) -> DataFrame:
    return df.select(*ORDERS19_COLUMNS)


def source_wide(wide: DataFrame) -> DataFrame:
    """Source 1: the wide table already holds every field; one row per input row."""
    return _orders19(wide)


def source_two_table(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Source 2: order-customer rows joined to craftsman-product rows on (product_id, craftsman_id).

    Order and customer fields come from the order row, craftsman and product fields from
    the craftsman-product row (their ids are equal by the join condition).
    """
    parents = masters_products.select(*_CRAFTSMAN, *_PRODUCT)
    orders = orders_customers.select(
        "order_id", "order_created_date", "order_completion_date", "order_status",
        "product_id", "craftsman_id", *_CUSTOMER,
    )
    return _orders19(orders.join(parents, ["product_id", "craftsman_id"], "inner"))


def source_three_table(orders: DataFrame, craftsmen: DataFrame, customers: DataFrame) -> DataFrame:
    """Source 3: order-product rows joined to their craftsman and customer rows."""
    joined = (
        orders.select("order_id", "order_created_date", "order_completion_date", "order_status",
                      *_PRODUCT, "craftsman_id", "customer_id")
        .join(craftsmen.select(*_CRAFTSMAN), "craftsman_id", "inner")
        .join(customers.select(*_CUSTOMER), "customer_id", "inner")
    )
    return _orders19(joined)


def source_external(product_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """External source: order rows joined to the external customer table on customer_id."""
    joined = product_orders.drop(*[c for c in _CUSTOMER if c != "customer_id"]).join(
        customers.select(*_CUSTOMER), "customer_id", "inner"
    )
    return _orders19(joined)


def feeds(extract: dict[str, DataFrame]) -> dict[int, DataFrame]:
    """The four conformed feeds of one extract, by feed number, repeats kept."""
    return {
        WIDE: source_wide(extract["craft_market_wide"]),
        TWO_TABLE: source_two_table(extract["craft_market_masters_products"],
                                    extract["craft_market_orders_customers"]),
        THREE_TABLE: source_three_table(extract["craft_market_orders"],
                                        extract["craft_market_craftsmans"],
                                        extract["craft_market_customers"]),
        EXTERNAL: source_external(extract["craft_products_orders"], extract["ext_customers"]),
    }


def feed_rows(extract: dict[str, DataFrame]) -> DataFrame:
    """Every conformed row of the four feeds with its feed number as ``source``, repeats kept.

    Staged once, it serves a load's rejects and its orders, so the feeds meet their parent tables once.
    """
    return reduce(lambda a, b: a.unionByName(b),
                  [rows.withColumn("source", F.lit(source)) for source, rows in feeds(extract).items()])


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """SQL ``UNION``: concatenate by column name, then drop repeated rows (NULL equals NULL)."""
    return reduce(lambda a, b: a.unionByName(b), frames).distinct()


def conformed_orders(extract: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct conformed order record over the four feeds."""
    return union_distinct(list(feeds(extract).values()))


def null_key(prefix_cols: list[str] | None = None) -> Column:
    """True when any natural-key column a dimension matches on is NULL."""
    cols = prefix_cols or [k for dim in DIMENSIONS for k in dim.keys]
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def loadable_orders(conformed: DataFrame) -> DataFrame:
    """Conformed orders whose natural keys are all set: the rows a load applies."""
    return conformed.where(~null_key())


def _orphans(orders: DataFrame, parents: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``orders`` without a parent row; NULL ids have none.

    Only ids meet the parents. The few that are missing are stored, so that Spark knows how few they are
    and finds their orders without a shuffle of whole orders.
    """
    missing = stage(orders.select(*keys).distinct().join(parents, keys, "left_anti"), new_work_dir(orders.sparkSession, "rejects"), "missing")
    missing = missing.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return orders.join(missing, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi")


def _missing_parent_rows(extract: dict[str, DataFrame]) -> dict[int, DataFrame]:
    """Order-table rows of feeds 2-4 that join no parent row (NULL ids count as missing)."""
    mp = extract["craft_market_masters_products"].select("product_id", "craftsman_id")
    oc = extract["craft_market_orders_customers"]
    orders = extract["craft_market_orders"]
    craftsmen = extract["craft_market_craftsmans"].select("craftsman_id")
    customers3 = extract["craft_market_customers"].select("customer_id")
    cpo = extract["craft_products_orders"]
    customers4 = extract["ext_customers"].select("customer_id")
    return {
        TWO_TABLE: _orphans(oc, mp, ["product_id", "craftsman_id"]),
        THREE_TABLE: _orphans(orders, craftsmen, ["craftsman_id"]).unionByName(_orphans(orders, customers3, ["customer_id"])),
        EXTERNAL: _orphans(cpo, customers4, ["customer_id"]),
    }


REJECT_REASONS = ("missing_parent", "null_key")
REJECT_COLUMNS = ["source", "reason", "order_id", "order_created_date"]


def load_rejects(extract: dict[str, DataFrame], rows: DataFrame | None = None) -> DataFrame:
    """Extract rows a load sets aside, one per distinct rejected feed row and reason.

    ``rows`` are the extract's :func:`feed_rows`, if they are staged already.

    ``missing_parent``: an order-table row of feeds 2-4 without its parent row.
    ``null_key``: a conformed feed row with a NULL natural-key value for any dimension.
    """
    parts = []
    for source, orphans in _missing_parent_rows(extract).items():
        parts.append(
            orphans.distinct().select(
                F.lit(source).alias("source"), F.lit("missing_parent").alias("reason"),
                "order_id", "order_created_date",
            )
        )
    conformed = feed_rows(extract) if rows is None else rows
    parts.append(conformed.where(null_key()).distinct().select(
        "source", F.lit("null_key").alias("reason"), "order_id", "order_created_date"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def feed_reconciliation(extract: dict[str, DataFrame]) -> DataFrame:
    """Rows read, dropped for a missing parent and conformed per feed, plus the union (source 0).

    All counts are aggregates over the feeds; the window that copies the feed total onto
    the union row runs over the five result rows only.
    """
    conformed = feeds(extract)
    oc = extract["craft_market_orders_customers"]
    orders = extract["craft_market_orders"]
    cpo = extract["craft_products_orders"]
    matched = {
        WIDE: extract["craft_market_wide"],
        TWO_TABLE: oc.join(extract["craft_market_masters_products"].select("product_id", "craftsman_id"),
                           ["product_id", "craftsman_id"], "left_semi"),
        THREE_TABLE: orders
        .join(extract["craft_market_craftsmans"].select("craftsman_id"), "craftsman_id", "left_semi")
        .join(extract["craft_market_customers"].select("customer_id"), "customer_id", "left_semi"),
        EXTERNAL: cpo.join(extract["ext_customers"].select("customer_id"), "customer_id", "left_semi"),
    }

    def counted(df: DataFrame, source: int, metric: str) -> DataFrame:
        # one row holding the count in its own column and zeros in the other two
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(source).alias("source"),
            *[(F.col("n") if m == metric else F.lit(0).cast("bigint")).alias(m)
              for m in ("rows_read", "rows_matched", "rows_conformed")],
        )

    parts = []
    for source, table in ORDER_TABLE.items():
        parts += [
            counted(extract[table], source, "rows_read"),
            counted(matched[source], source, "rows_matched"),
            counted(conformed[source], source, "rows_conformed"),
        ]
    parts.append(counted(union_distinct(list(conformed.values())), 0, "rows_conformed"))
    sums = reduce(lambda a, b: a.unionByName(b), parts).groupBy("source").agg(
        *[F.sum(m).alias(m) for m in ("rows_read", "rows_matched", "rows_conformed")]
    )
    # the union row reads what the four feeds conformed
    feed_total = F.sum(F.when(F.col("source") > 0, F.col("rows_conformed"))).over(Window.partitionBy())
    return sums.select(
        F.col("source").cast("int"),
        F.when(F.col("source") == 0, feed_total).otherwise(F.col("rows_read"))
        .cast("bigint").alias("rows_read"),
        F.when(F.col("source") == 0, F.lit(0))
        .otherwise(F.col("rows_read") - F.col("rows_matched")).cast("bigint")
        .alias("rows_missing_parent"),
        F.col("rows_conformed").cast("bigint"),
    )


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct projection on ``cols``; NULL equals NULL, case and white space matter."""
    return df.select(*cols).distinct()
