"""A mart kept in one folder, where a refresh rewrites only the months in which rows changed.

The folder holds the mart, partitioned by month, and the log. Rows with a NULL field are kept like any
other, so the mart always equals the report. A step, one refresh or one batch of a stream, is
first prepared: the new content of its months is written aside, then the step's log row. Only then are
the months replaced and the log row appended. A step that stopped half-way is finished from what it
prepared, so a month replaced in part is replaced again, and no step is applied twice.

A mart that catches up with many load runs would rewrite every month for each. There a step writes its
rows beside the months, where readers find them, and the months take them in once, after the last step.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from martforge.operators.checks import constraint_check, enforce
from martforge.operators.keys import assign_ids
from martforge.operators.ranking import first_row_per_group
from martforge.operators.spread import select_ids
from martforge.operators.upsert import ACTION, upsert_rows
from martforge.plans.incremental import LOG_TABLE, MART_TABLE, find_changes, read_log, read_mark, read_mart, report_versions
from martforge.schemas import LOG_SCHEMA, MART_KEY, MART_SCHEMA, REPORT_COLUMNS
from martforge.sources.tables import append_rows, exists, stage, table_path, write_table


def _of_months(months: list[str | None]) -> Column:
    """The months are literals, so only their partitions are read and written again."""
    return reduce(lambda a, b: a | b, [F.col("report_period").eqNullSafe(F.lit(m)) for m in months])


def _content() -> Column:
    """A number for all that a report row says: rows are compared by id and this, not by their texts.

    A changed row keeps its number once in 10^19 changes. JSON tells a NULL from the value beside it.
    """
    return F.xxhash64(F.to_json(F.struct(*REPORT_COLUMNS))).alias("_content")


class StoredMart:
    """The mart and log of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def rows(self) -> DataFrame:
        later = self._later_rows()
        return read_mart(self.spark, self.folder) if later is None else self._with_later(later)

    def log(self) -> DataFrame:
        return read_log(self.spark, self.folder)

    def logged(self, step: int) -> bool:
        return not self.log().where(F.col("id") == step).isEmpty()

    def next_step(self) -> int:
        last = self.log().agg(F.max("id")).first()[0]
        return 0 if last is None else last + 1

    def _prepared(self, step: int) -> str:
        return f"{self.folder}/_steps/{step:08d}"

    def _later_rows(self) -> DataFrame | None:
        """The latest version of each row that logged steps wrote beside the months, if any is not yet in them."""
        path, folded = f"{self.folder}/_later", table_path(self.folder, "_folded")
        if not exists(self.spark, path):
            return None
        done = self.spark.read.parquet(folded).first()[0] if exists(self.spark, folded) else -1
        last = self.next_step() - 1
        if last <= done:
            return None
        rows = self.spark.read.schema(StructType([*MART_SCHEMA.fields, StructField("step", LongType())])).parquet(path)
        rows = rows.where(F.col("step").between(done + 1, last))
        return first_row_per_group(rows, MART_KEY, [F.negative("step")]).drop("step")

    def _with_later(self, later: DataFrame) -> DataFrame:
        # Each version of a row has the id that it got first.
        return read_mart(self.spark, self.folder).join(later.select("id"), "id", "left_anti").unionByName(later)

    def _replace_months(self, path: str) -> None:
        self.spark.read.schema(MART_SCHEMA).parquet(path).write.mode("overwrite").option("compression", "zstd").option(
            "partitionOverwriteMode", "dynamic").partitionBy("report_period").parquet(table_path(self.folder, MART_TABLE))

    def fold(self) -> None:
        """Take rows written beside the months into them; a fold that stopped half-way is finished."""
        later = self._later_rows()
        if later is None:
            return
        last = self.next_step() - 1
        work = f"{self._prepared(last)}/_fold"
        if not exists(self.spark, table_path(work, "ready")):
            later = stage(later, work, "later")
            months = [r[0] for r in later.select("report_period").distinct().collect()]  # as many as there are months
            content = stage(self._with_later(later).where(_of_months(months)), work, "months")
            enforce(constraint_check(content, ["id"], "id"), MART_TABLE)
            write_table(self.spark.range(1), work, "ready")
        self._replace_months(table_path(work, "months"))
        self._set_folded(last)

    def _set_folded(self, step: int) -> None:
        write_table(self.spark.createDataFrame([(step,)], "step long"), self.folder, "_folded")

    def catch_up(self, tables: dict[str, DataFrame], runs: list[datetime]) -> None:
        """One step for each of the load ``runs`` that touched a customer, oldest first.

        All steps' rows are computed together; each step then writes its own and logs its run.
        """
        self.fold()
        step, mart = self.next_step(), self.rows()
        work = f"{self._prepared(step)}/_catch_up"
        rows = report_versions(tables, read_mark(self.log()), work)
        month = F.coalesce("report_period", F.lit("")).alias("_month")
        known = mart.select("id", "customer_id", month)
        first = rows.groupBy("customer_id", month).agg(F.min("run").alias("run"))
        new = assign_ids(first.join(known, ["customer_id", "_month"], "left_anti"), ["run", "customer_id", "_month"], "id", existing=mart)
        ids = known.unionByName(new.drop("run"))
        numbered = rows.withColumn("_month", month).join(ids, ["customer_id", "_month"]).select("run", *MART_SCHEMA.fieldNames())
        write_table(numbered.hint("rebalance", "run"), work, "numbered", partition_by=["run"])
        numbered = self.spark.read.schema(StructType([*MART_SCHEMA.fields, StructField("run", TimestampNTZType())])).parquet(table_path(work, "numbered"))
        touching = {r[0] for r in rows.select("run").distinct().collect()}
        for run in runs:
            if run in touching:
                numbered.where(F.col("run") == F.lit(run).cast("timestamp_ntz")).drop("run").write.mode("overwrite").parquet(
                    f"{self.folder}/_later/step={step}")
                append_rows(self.spark.createDataFrame([(step, run)], LOG_SCHEMA), self.folder, LOG_TABLE)
                step += 1
        self.fold()

    def prepare(self, step: int, rows: DataFrame, mark: datetime | None) -> None:
        """Write aside the months that recomputed ``rows`` change, and after them the step's log row.

        The rows are stored, and have the ``id`` of the mart row they replace, if any.
        """
        self.fold()
        folder = self._prepared(step)
        mart = self.rows()
        changed = rows
        if not mart.isEmpty():
            same = mart.select("id", _content()).join(rows.select("id", _content()), ["id", "_content"], "left_semi")
            changed = select_ids(rows, stage(same.select("id"), folder, "unchanged_ids"), "id", "left_anti")
        months = [r[0] for r in changed.select("report_period").distinct().collect()]  # as many as there are months
        if months:
            merged = upsert_rows(mart.where(_of_months(months)), changed, MART_KEY, "id", used_ids=mart).drop(ACTION)
            content = stage(merged, folder, "months")
            enforce(constraint_check(content, ["id"], "id"), MART_TABLE)
        write_table(self.spark.createDataFrame([(step, mark)] if mark else [], LOG_SCHEMA), folder, "log_row")

    def finish(self, step: int) -> bool:
        """Apply a prepared step unless it is in the log; whether it is done, which an unprepared one is not."""
        if self.logged(step):
            return True
        folder = self._prepared(step)
        if not exists(self.spark, table_path(folder, "log_row")):
            return False
        months = table_path(folder, "months")
        if exists(self.spark, months):
            self._replace_months(months)
        if exists(self.spark, f"{self.folder}/_later"):
            self._set_folded(step)  # a catch-up that stopped may have left rows under this number
        append_rows(self.spark.read.schema(LOG_SCHEMA).parquet(table_path(folder, "log_row")), self.folder, LOG_TABLE)
        return True

    def refresh(self, tables: dict[str, DataFrame]) -> None:
        """Recompute the customers of facts touched since the last logged mark; without any, nothing is logged."""
        step = self.next_step()
        if self.finish(step):
            return
        found = find_changes(tables, self.rows(), self.log(), f"{self._prepared(step)}/_stage")
        mark = found.customers.agg(F.max("last_touched")).first()[0]
        if mark is not None:
            self.prepare(step, found.rows, mark)
            self.finish(step)
