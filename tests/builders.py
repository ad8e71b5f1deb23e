"""Small hand-built warehouse and extract tables for tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from martforge.schemas import TABLE_SCHEMAS
from martforge.sources.tables import write_table


def d(text: str | None) -> date | None:
    return None if text is None else date.fromisoformat(text)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> None:
    for name, rows in tables.items():
        write_table(frame(spark, name, rows), folder, name)
