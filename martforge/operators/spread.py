"""How rows reach the tasks that work on them: dealt out by key, or a small table whole to every executor.

Rows are dealt out before a grouping whose groups are almost as many as its rows.

Combining such rows before their shuffle saves nothing, yet holds a group for almost every row of an
input split in memory, and splits grow with the table. Dealt out by key first, each task holds
about :data:`ROWS_PER_TASK` rows at any size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task groups or sorts.
ROWS_PER_TASK = 500_000
#: A table of names and ids with at most so many rows takes some 60 MB of each executor.
FEW_ROWS = 500_000
#: Pairs of numbers that take some 200 MB of each executor.
FEW_PAIRS = 4_000_000


def tasks_for(table: DataFrame) -> int:
    """Number of tasks among which to deal rows made from the stored ``table``, whose rows are counted."""
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def few_rows(table: DataFrame) -> bool:
    """Whether the stored ``table``, whose rows are counted, may be sent whole to every executor for a join.

    Spark itself does so up to 10 MB only, and beyond that shuffles the far larger table that meets it.
    """
    return table.count() <= FEW_ROWS


def select_ids(table: DataFrame, ids: DataFrame, id_col: str, how: str) -> DataFrame:
    """Rows of ``table`` whose id is in the stored ``ids`` (``left_semi``) or is not (``left_anti``); a NULL id is in none.

    Ids are numbered without large gaps, so 64 of them fit in one number, and these numbers are sent to
    every executor: the rows of ``table`` stay where they are. Only where the numbers are too many do they move.
    """
    ids = ids.select(id_col)
    sets = ids.where(F.col(id_col).isNotNull()).groupBy(F.shiftright(id_col, 6).alias("_set")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast({id_col} & 63 as int)))").alias("_members"))
    if sets.count() > FEW_PAIRS:
        return table.join(ids, id_col, how)
    found = table.join(F.broadcast(sets), F.shiftright(id_col, 6) == F.col("_set"), "left")
    member = F.coalesce(F.getbit("_members", F.col(id_col).bitwiseAND(F.lit(63)).cast("int")), F.lit(0))
    return found.where(member == (1 if how == "left_semi" else 0)).select(*table.columns)
