"""Structured Streaming versions of the load and the refresh.

Order tables arrive as file streams; parent and dimension tables are static. Progress is
kept in each query's checkpoint folder, so a restarted query neither loses nor repeats
input. Jobs that maintain a table do it in ``foreachBatch``: each micro-batch writes a new
version of the fact, or the changed months of the mart, and then appends the batch to a log.
A batch already in the log is skipped, so one replayed after a stop is applied once. All folders live under a caller-given work folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from martforge.functions.columns import report_period
from martforge.operators.upsert import ACTION
from martforge.plans.report import customer_monthly_report
from martforge.plans.stored_mart import StoredMart
from martforge.plans.warehouse import surrogate_lookup, undated_orders, upsert_fact
from martforge.schemas import TABLE_SCHEMAS, UNDATED_ORDERS, WAREHOUSE_SCHEMAS
from martforge.sources import feeds
from martforge.sources.tables import exists, read_table, stage, table_path

#: Batch log of a table-maintaining stream: one row per applied micro-batch.
BATCH_LOG_SCHEMA = StructType([
    StructField("batch_id", LongType(), False),
    StructField("load_dttm", TimestampNTZType(), True),
])

_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder`` with its declared schema.

    A table written by Spark is a folder of part files and is streamed as that folder; a
    table stored as one ``<name>.parquet`` file is streamed from ``folder`` filtered to it.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _extract_streams(spark: SparkSession, extract_dir: str, max_files: int | None) -> dict[int, DataFrame]:
    """The four feeds conformed from streamed order tables and static parent tables."""
    static = {name: read_table(spark, extract_dir, name) for name in (
        "craft_market_masters_products", "craft_market_craftsmans", "craft_market_customers", "ext_customers")}
    stream = {name: read_stream(spark, extract_dir, name, max_files) for name in feeds.ORDER_TABLE.values()}
    return {
        feeds.WIDE: feeds.source_wide(stream["craft_market_wide"]),
        feeds.TWO_TABLE: feeds.source_two_table(static["craft_market_masters_products"],
                                                stream["craft_market_orders_customers"]),
        feeds.THREE_TABLE: feeds.source_three_table(stream["craft_market_orders"],
                                                    static["craft_market_craftsmans"],
                                                    static["craft_market_customers"]),
        feeds.EXTERNAL: feeds.source_external(stream["craft_products_orders"], static["ext_customers"]),
    }


def stream_conformed_orders(spark: SparkSession, extract_dir: str, work_dir: str,
                            max_files: int | None = None) -> DataFrame:
    """Conform streamed feeds, emitting each distinct 19-column row once over the whole stream.

    Streaming de-duplication keeps every emitted row in the state store (RocksDB, on disk),
    so a copy arriving in a later batch or another feed is dropped. The Parquet sink commits
    each batch exactly once.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", _STATE_STORE)
    united = reduce(lambda a, b: a.unionByName(b), _extract_streams(spark, extract_dir, max_files).values())
    out = f"{work_dir}/conformed_orders"
    _run(united.dropDuplicates().writeStream.format("parquet").option("path", out).outputMode("append"),
         f"{work_dir}/_checkpoints/conformed_orders")
    return spark.read.schema(TABLE_SCHEMAS["craft_market_wide"]).parquet(out)


def stream_monthly_status_counts(spark: SparkSession, data_dir: str, work_dir: str,
                                 max_files: int | None = None) -> DataFrame:
    """Running fact count per reporting month and status, from the fact table as a stream.

    A streaming aggregation in complete mode; each batch overwrites the result table with
    the running totals, so the last batch leaves the counts over the whole stream.
    """
    facts = read_stream(spark, data_dir, "f_order", max_files)
    counts = facts.groupBy(report_period().alias("report_period"), "order_status").agg(
        F.count(F.lit(1)).alias("n_orders"))
    out = f"{work_dir}/status_counts"

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), f"{work_dir}/_checkpoints/status_counts")
    return spark.read.parquet(out)


class BatchLog:
    """Versions of one table kept by a stream: ``v<batch>`` folders plus a log of applied batches."""

    def __init__(self, spark: SparkSession, work_dir: str, name: str):
        self.spark = spark
        self.root = f"{work_dir}/{name}"
        self.log_path = f"{self.root}/_batches"

    def applied(self) -> list[int]:
        if not exists(self.spark, self.log_path):
            return []
        return sorted(r["batch_id"] for r in self.spark.read.schema(BATCH_LOG_SCHEMA).parquet(self.log_path)
                      .select("batch_id").collect())

    def version_path(self, batch_id: int) -> str:
        return f"{self.root}/v{batch_id:08d}"

    def current(self, initial: DataFrame, schema: StructType) -> DataFrame:
        done = self.applied()
        if not done:
            return initial
        return self.spark.read.schema(schema).parquet(self.version_path(done[-1]))

    def commit(self, batch_id: int, table: DataFrame, stamp: datetime | None) -> None:
        table.write.mode("overwrite").parquet(self.version_path(batch_id))
        self.spark.createDataFrame([(batch_id, stamp)], BATCH_LOG_SCHEMA).write.mode("append").parquet(self.log_path)


def stream_fact_upsert(spark: SparkSession, data_dir: str, work_dir: str, ts: datetime,
                       max_files: int | None = None) -> DataFrame:
    """Apply keyed extract orders arriving as streams to the order fact, one upsert per batch.

    Batch ``k`` is stamped ``ts + k seconds``. The dimensions are the given ones. Each version of
    the fact has the orders without a creation date seen so far beside it.
    """
    dims = {n: read_table(spark, data_dir, n) for n in ("d_craftsman", "d_product", "d_customer")}
    united = reduce(lambda a, b: a.unionByName(b), _extract_streams(spark, data_dir, max_files).values())
    keyed = surrogate_lookup(feeds.loadable_orders(united), dims["d_craftsman"], dims["d_product"], dims["d_customer"])
    versions = BatchLog(spark, work_dir, "f_order")
    initial = read_table(spark, data_dir, "f_order")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_id in versions.applied():
            return
        stamp = ts + timedelta(seconds=batch_id)
        current = versions.current(initial, WAREHOUSE_SCHEMAS["f_order"])
        done = versions.applied()
        known = spark.read.schema(UNDATED_ORDERS).parquet(f"{versions.version_path(done[-1])}-undated") if done else None
        recorded = f"{versions.version_path(batch_id)}-undated"
        undated_orders(current, batch, known).write.mode("overwrite").parquet(recorded)
        undated = spark.read.schema(UNDATED_ORDERS).parquet(recorded)
        versions.commit(batch_id, upsert_fact(current, batch, stamp, undated).drop(ACTION), stamp)

    _run(keyed.writeStream.foreachBatch(apply), f"{work_dir}/_checkpoints/f_order")
    return versions.current(initial, WAREHOUSE_SCHEMAS["f_order"])


def stream_mart_refresh(spark: SparkSession, data_dir: str, work_dir: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep the mart current while order facts arrive as a stream.

    Each batch's facts are added to the facts seen so far; every customer owning a fact in
    the batch has all months recomputed from those facts. Only months with changed rows are
    rewritten, and rows keep the id they first got. One log row per applied batch holds its newest stamp.
    """
    dims = {n: read_table(spark, data_dir, n) for n in ("d_craftsman", "d_product", "d_customer")}
    facts = read_stream(spark, data_dir, "f_order", max_files)
    seen_root = f"{work_dir}/seen_facts"
    mart = StoredMart(spark, f"{work_dir}/mart")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if mart.finish(batch_id):
            return
        batch.write.mode("overwrite").parquet(f"{seen_root}/batch={batch_id}")
        seen = (spark.read.schema(StructType(WAREHOUSE_SCHEMAS["f_order"].fields + [StructField("batch", LongType())]))
                .parquet(seen_root).where(F.col("batch") <= batch_id).drop("batch"))
        written = spark.read.schema(WAREHOUSE_SCHEMAS["f_order"]).parquet(f"{seen_root}/batch={batch_id}")
        rows = customer_monthly_report(seen, dims["d_customer"], dims["d_product"], dims["d_craftsman"],
                                       customers=written.select("customer_id").distinct(), stored=mart.rows())
        rows = stage(rows, f"{work_dir}/recomputed", f"batch-{batch_id}")
        mart.prepare(batch_id, rows, written.agg(F.max("load_dttm")).first()[0])
        mart.finish(batch_id)

    _run(facts.writeStream.foreachBatch(apply), f"{work_dir}/_checkpoints/mart")
    return mart.rows()
