"""Stable surrogate ids and global row positions, computed without a single-task window.

A row's id is ``start + its 1-based position in a total order of its natural key``. The
position is computed in parallel: the rows are range-partitioned and sorted on the key,
tagged with their partition and in-partition index, and materialised once with a reliable
checkpoint (range bounds are sampled, so the layout must not change between the count and
the numbering). Per-partition row counts, one small row per partition, give each partition
its offset. The result depends only on the rows and the order, never on the layout, so
the same inputs give the same ids on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint_root

_TAG = "_mf_row_tag"
_PART = "_mf_part"
_OFFSET = "_mf_offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _as_sort_col(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def global_positions(df: DataFrame, order: list[str | Column], name: str,
                     start: int | Column = 0) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based position of each row in ``order``.

    ``order`` must be a total order of the rows (unique sort keys) for the numbering to be
    deterministic. Strings sort ascending with NULLs first; pass Columns such as
    ``F.desc_nulls_last('n')`` for other directions.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sort_cols = [_as_sort_col(c) for c in order]
    tagged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_TAG, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_TAG), _LOCAL_BITS)
    local = F.col(_TAG).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # one row per partition; the running sum over them is bounded by the partition count
    offsets = (
        tagged.groupBy(part.alias(_PART))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            _PART,
            F.coalesce(
                F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias(_OFFSET),
        )
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART, "inner")
        .withColumn(name, (base + F.col(_OFFSET) + local + F.lit(1)).cast("bigint"))
        .drop(_TAG, _PART, _OFFSET)
    )


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in ``df``, 0 when it is empty: the base new ids count up from."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(new_rows: DataFrame, order: list[str | Column], id_col: str, existing: DataFrame | None = None,
               existing_id: str | None = None) -> DataFrame:
    """Give ``new_rows`` ids above every id in ``existing``, numbered in ``order``.

    Existing ids are never read back or changed; only their maximum is needed, one scalar.
    """
    start = max_id(existing, existing_id or id_col) if existing is not None else 0
    out = global_positions(new_rows, order, id_col, start)
    return out.select(id_col, *[c for c in new_rows.columns if c != id_col])
