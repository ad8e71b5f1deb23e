"""Top-1 per group, numbered positions within a group, and globally sorted positions.

Top-1 is an aggregate (``min`` of a struct of the sort keys), not a window: it reduces map-
side before the shuffle, so a group holding a third of all rows costs no more than any
other. Numbering within a group uses a window partitioned by the group, for groups whose
size is bounded by the data model (product types in a customer-month). A global order
uses :func:`martforge.operators.keys.global_positions`, never an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.operators.keys import global_positions


def top_one(df: DataFrame, group: list[str], count_col: str, value_col: str,
            value_alias: str | None = None, nulls_lose: bool = True) -> DataFrame:
    """Per group, the ``value_col`` with the largest ``count_col``.

    Ties go to the smallest value in code-point order; with ``nulls_lose`` a NULL value is a
    candidate but loses every tie. Returns ``group``, the value and its count.
    """
    keys = [F.negative(F.col(count_col)).alias("neg")]
    if nulls_lose:
        keys.append(F.col(value_col).isNull().alias("isnull"))
    keys.append(F.col(value_col).alias("value"))
    best = F.min(F.struct(*keys)).alias("_best")
    return df.groupBy(*group).agg(best).select(
        *group,
        F.col("_best.value").alias(value_alias or value_col),
        F.negative(F.col("_best.neg")).alias(count_col),
    )


def first_row_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """The whole row that sorts first in each group, as one aggregation.

    ``order`` are Columns giving ascending sort keys; the struct minimum picks the row.
    """
    rest = [c for c in df.columns if c not in group]
    sort_keys = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_keys, *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[F.col("_best")[c].alias(c) for c in rest]).select(
        *df.columns
    )


def row_number_within(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """1, 2, 3, ... within each group in ``order``: unique and gap-free per group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def sorted_positions(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """1-based position of every row in a total ``order``, computed in parallel."""
    return global_positions(df, order, name, 0)
