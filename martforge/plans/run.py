"""Whole runs: load and refresh from one entry point, and catching a stale mart up.

A run reads a previous folder (dimensions, fact, mart and log) and writes every table to a
new output folder: dimensions, fact, mart, then the log. Nothing is written into the
previous folder, and the run counts as done only once its log exists, so after a stop the
same call with the same folders and stamp is simply repeated: every write overwrites its
own table, and ids are a function of the inputs, so the repeat yields the same rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans import incremental
from martforge.plans.stored_mart import StoredMart
from martforge.plans.warehouse import warehouse_load
from martforge.schemas import WAREHOUSE_TABLES
from martforge.sources.tables import exists, table_path


def load_and_refresh(spark: SparkSession, extract_dir: str, previous_dir: str, output_dir: str,
                     ts: datetime) -> DataFrame:
    """Load the extract over ``previous_dir``'s warehouse, refresh its mart, write all to
    ``output_dir`` with the log last, and return the new mart."""
    if output_dir.rstrip("/") == previous_dir.rstrip("/"):
        raise ValueError("the output folder must differ from the previous folder")
    if exists(spark, table_path(output_dir, incremental.LOG_TABLE)):
        return incremental.read_mart(spark, output_dir)
    loaded = warehouse_load(spark, extract_dir, previous_dir, output_dir, ts)
    return incremental.refresh_tables(spark, loaded.tables(), previous_dir, output_dir)


def later_runs(tables: dict[str, DataFrame], mark: datetime) -> list[datetime]:
    """Distinct load stamps after ``mark`` in the four warehouse tables, oldest first.

    One value per load run, so the list is as long as the number of runs to catch up.
    """
    stamps = None
    for name in WAREHOUSE_TABLES:
        part = tables[name].select("load_dttm").where(F.col("load_dttm") > F.lit(mark).cast("timestamp_ntz"))
        stamps = part if stamps is None else stamps.unionByName(part)
    return [r["load_dttm"] for r in stamps.distinct().orderBy("load_dttm").collect()]


def catch_up(spark: SparkSession, tables: dict[str, DataFrame], mart_dir: str) -> DataFrame:
    """Refresh the stored mart of ``mart_dir`` once per later load run, oldest first, each time seeing
    only rows stamped up to that run.

    Every cycle writes the rows it changes and logs its mark, so a stopped catch-up goes on
    after the last logged one. Returns the marks logged since the start.
    """
    mart = StoredMart(spark, mart_dir)
    mart.finish(mart.next_step())
    start = incremental.read_mark(mart.log())
    mart.catch_up(tables, later_runs(tables, start))
    # one row per cycle, so sorting the log is cheap
    return mart.log().where(F.col("load_dttm") > F.lit(start).cast("timestamp_ntz")).select("load_dttm").orderBy("load_dttm")
