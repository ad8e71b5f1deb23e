"""Data checks that stand in for database constraints.

Parquet tables accept NULL in a declared NOT NULL column and know no primary keys, so a
load counts violations before writing and stops if there are any. All checks are
aggregations; only their small result tables reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.schemas import DIMENSIONS, FACT_KEY, PRICE


class ConstraintViolation(RuntimeError):
    """Rows about to be stored break a NOT NULL or primary-key rule."""


def constraint_check(df: DataFrame, not_null: list[str], key: str) -> DataFrame:
    """One row per rule: ``not_null:<col>`` and ``primary_key:<key>``, with its violations.

    A key violation is a row whose key is NULL or shared with another row. ``ok`` is true
    when every rule has 0 violations. Two aggregations: one pass for the NULL counts and
    one grouped count of the key; the window for ``ok`` spans only the result rules.
    """
    null_counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in not_null]
    )
    stacked = null_counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).alias("violations"))
                      for c in not_null])
        ).alias("r")
    ).select("r.rule", "r.violations")
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    key_rule = per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)),
            F.lit(0),
        ).cast("bigint").alias("violations")
    ).select(F.lit(f"primary_key:{key}").alias("rule"), "violations")
    rules = stacked.unionByName(key_rule)
    return rules.select(
        "rule", F.col("violations").cast("bigint"),
        (F.max("violations").over(Window.partitionBy()) == 0)
        .alias("ok"),
    )


def enforce(check: DataFrame, what: str) -> None:
    """Raise :class:`ConstraintViolation` when any rule of ``check`` has violations."""
    bad = check.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"{what}: {detail}")


def merge_key_conflicts_for(source: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """Keys (without NULLs) offered with more than one distinct attribute row."""
    rows = source.select(*attributes).distinct().where(
        reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    )
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def _as_key_row(df: DataFrame, dim_name: str, keys: list[str]) -> DataFrame:
    price = F.col(keys[2]) if len(keys) > 2 else F.lit(None)
    return df.select(
        F.lit(dim_name).alias("dimension"),
        F.col(keys[0]).alias("key_name"),
        F.col(keys[1]).alias("key_second"),
        price.cast(PRICE).alias("key_price"),
        *[c for c in df.columns if c not in keys],
    )


def merge_key_conflicts(conformed: DataFrame) -> DataFrame:
    """Natural keys that one extract offers with several distinct attribute rows, per dimension."""
    return offered_key_conflicts({d.table: conformed for d in DIMENSIONS})


def offered_key_conflicts(offered: dict[str, DataFrame]) -> DataFrame:
    """:func:`merge_key_conflicts` over the rows offered to each dimension, by its table."""
    parts = [
        _as_key_row(merge_key_conflicts_for(offered[d.table], d.keys, d.attributes), d.name, d.keys)
        for d in DIMENSIONS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def natural_key_duplicates(dims: dict[str, DataFrame]) -> DataFrame:
    """Dimension rows sharing a natural key (NULL equal to NULL) with another row."""
    parts = []
    for d in DIMENSIONS:
        grouped = dims[d.table].groupBy(*d.keys).agg(
            F.count(F.lit(1)).alias("n_rows"), F.min(d.id_col).alias("min_id"), F.max(d.id_col).alias("max_id")
        ).where(F.col("n_rows") > 1)
        parts.append(_as_key_row(grouped, d.name, d.keys))
    return reduce(lambda a, b: a.unionByName(b), parts)


def fact_orphans(f_order: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per fact and dimension reference that matches no dimension row."""
    parts = []
    for d in DIMENSIONS:
        ids = dims[d.table].select(d.id_col)
        parts.append(
            f_order.select("order_id", d.id_col).join(ids, d.id_col, "left_anti")
            .select("order_id", F.lit(d.name).alias("missing"))
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def fact_key_conflicts(f_order: DataFrame) -> DataFrame:
    """Fact natural keys (NULL equal to NULL) held by two or more orders."""
    return (
        f_order.groupBy(*FACT_KEY)
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_distinct("order_status").alias("n_statuses"))
        .where(F.col("n_orders") > 1)
    )
