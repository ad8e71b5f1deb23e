"""Keyed upserts over immutable tables: each returns the new table as a DataFrame.

Parquet files cannot be updated in place, so a ``MERGE`` becomes a function from the old
table and the source rows to the new table, written to a new location by the caller.
Every output row carries ``_action`` (``insert``, ``update`` or ``keep``) so that the
after-image of changed rows can be returned for inspection.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.operators.keys import assign_ids
from martforge.operators.spread import select_ids

ACTION = "_action"
_SRC = "_src_"
_IN_S = "_in_source"


def _key_condition(target: DataFrame, source: DataFrame, keys: list[str], null_safe: bool) -> Column:
    parts = []
    for k in keys:
        left, right = target[k], source[_SRC + k]
        parts.append(left.eqNullSafe(right) if null_safe else left == right)
    return reduce(lambda a, b: a & b, parts)


def pick_one_per_key(source: DataFrame, keys: list[str], prefer: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``prefer`` (NULL lowest), then by the other columns.

    Runs as one aggregation with map-side partial aggregation, so a key repeated by many
    rows is reduced before the shuffle. Keys are grouped NULL-equal.
    """
    rest = [c for c in source.columns if c not in keys and c not in prefer]
    best = F.max(F.struct(*[F.col(c) for c in prefer + rest])).alias("_best")
    return source.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[c].alias(c) for c in prefer + rest]
    ).select(*source.columns)


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str],
                 id_col: str, ts: datetime | None = None, stamp_col: str | None = "load_dttm",
                 touch: str = "always", null_safe: bool = False, used_ids: DataFrame | None = None) -> DataFrame:
    """Type-1 merge of ``source`` (one row per key) into ``target``.

    * matched target rows take every ``update_cols`` value from the source, NULL included,
      and the stamp ``ts`` (``touch='always'``), or keep their stamp when nothing differs
      (``touch='changed'``, NULL equal to NULL);
    * unmatched source rows are inserted with new ids above the largest id of ``used_ids`` (by
      default the target), numbered in key order, and stamp ``ts``;
    * unmatched target rows are kept; nothing is deleted and ids never change.

    Keys compare with ``=`` (a NULL key never matches) unless ``null_safe``. Several target
    rows sharing a key are all updated. New keys come from an anti join against the
    target's key columns alone; the rows themselves pass through one left join, so the wide
    target is shuffled once, or not at all where Spark finds the source small enough, in
    bytes, to broadcast.
    """
    if touch not in ("always", "changed"):
        raise ValueError("touch must be 'always' or 'changed'")
    columns = target.columns
    src = source.select(*[F.col(c).alias(_SRC + c) for c in keys + update_cols]).withColumn(_IN_S, F.lit(True))

    # new keys: an anti join against the target's key columns only
    target_keys = target.select(*keys)
    new_rows = src.join(target_keys, _key_condition(target_keys, src, keys, null_safe), "left_anti")
    ts_lit = F.lit(ts).cast("timestamp_ntz")
    inserted = new_rows.select(
        *[
            (F.col(_SRC + c) if c in keys or c in update_cols
             else ts_lit if c == stamp_col
             else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in columns if c != id_col
        ]
    )
    inserted = assign_ids(inserted, keys, id_col, existing=target if used_ids is None else used_ids).select(*columns)

    # matched and untouched target rows: a left join, which never multiplies target rows
    joined = target.join(src, _key_condition(target, src, keys, null_safe), "left")
    matched = F.col(_IN_S).isNotNull()
    changed = reduce(
        lambda a, b: a | b,
        [~F.col(c).eqNullSafe(F.col(_SRC + c)) for c in update_cols],
        F.lit(False),
    )
    touched = matched if touch == "always" else (matched & changed)
    out = []
    for c in columns:
        if c in update_cols:
            out.append(F.when(matched, F.col(_SRC + c)).otherwise(F.col(c)).alias(c))
        elif stamp_col is not None and c == stamp_col:
            out.append(F.when(touched, ts_lit).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    existing = joined.select(*out, F.when(touched, "update").otherwise("keep").alias(ACTION))
    return existing.unionByName(inserted.withColumn(ACTION, F.lit("insert")))


def update_from(target: DataFrame, updates: DataFrame, keys: list[str], cols: list[str],
                null_safe: bool = True) -> DataFrame:
    """Overwrite ``cols`` of target rows whose key appears in ``updates``; insert nothing.

    ``updates`` holds one row per key. Row count and every other column, including ids,
    are kept. Output carries ``_action`` (``update`` or ``keep``).
    """
    upd = updates.select(*[F.col(c).alias(_SRC + c) for c in keys + cols]).withColumn(_IN_S, F.lit(True))
    joined = target.join(upd, _key_condition(target, upd, keys, null_safe), "left")
    hit = F.col(_IN_S).isNotNull()
    out = [
        (F.when(hit, F.col(_SRC + c)).otherwise(F.col(c)) if c in cols else F.col(c)).alias(c)
        for c in target.columns
    ]
    return joined.select(*out, F.when(hit, "update").otherwise("keep").alias(ACTION))


def upsert_rows(target: DataFrame, rows: DataFrame, order: list[str], id_col: str,
                used_ids: DataFrame | None = None) -> DataFrame:
    """Insert-or-overwrite whole rows: ``rows`` with the id of a target row replace it, those with a NULL
    id get new ids, numbered in ``order``; other target rows stay.

    New ids are above those of ``used_ids``, by default the target. Output carries ``_action``. Only ids
    meet the target, which best were found while the rows were short, and the target is not shuffled.
    """
    columns = target.columns
    new, old = rows.where(F.col(id_col).isNull()).drop(id_col), rows.where(F.col(id_col).isNotNull())
    inserted = assign_ids(new, order, id_col, existing=target if used_ids is None else used_ids)
    return (
        select_ids(target, old, id_col, "left_anti").select(*columns, F.lit("keep").alias(ACTION))
        .unionByName(old.select(*columns, F.lit("update").alias(ACTION)))
        .unionByName(inserted.select(*columns, F.lit("insert").alias(ACTION)))
    )


def changed_rows(merged: DataFrame) -> DataFrame:
    """After-image of inserted and updated rows, labelled ``action`` (``RETURNING``)."""
    return merged.where(F.col(ACTION).isin("insert", "update")).withColumnRenamed(ACTION, "action")

