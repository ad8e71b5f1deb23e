"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder with one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back.

    Later steps then read files that outlive any executor, instead of computing ``df`` again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: the fold a document falls in."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted Arrow batches so that no run of equal ``keys`` is cut.

    Only the last, possibly unfinished run is held back between batches.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        last = np.ones(table.num_rows, bool)
        for key in keys:
            values = table[key].to_numpy()
            last &= values == values[-1]
        start = int(np.argmax(last))
        if start == 0 and held and all(table[k][0] == held[0][k][0] for k in keys):
            held.append(table)
            continue
        # Rows before the last run complete what was held back.
        done = pa.concat_tables([*held, table.slice(0, start)])
        if done.num_rows:
            yield done.combine_chunks()
        held = [table.slice(start)]
    if held:
        yield pa.concat_tables(held).combine_chunks()
