"""Reading and writing the warehouse's Parquet tables.

A folder holds one table per ``<name>.parquet`` path (a file or a folder of part files).
Every read goes through :func:`scan_table`, which checks the stored schema against the
declared one before any row is read, so a renamed or retyped column fails loudly instead of
turning into a silent NULL column or cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from martforge.schemas import EXTRACT_TABLES, TABLE_SCHEMAS, WAREHOUSE_TABLES
from martforge.session import checkpoint_root


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def check_schema(stored: StructType, declared: StructType, what: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is stored with its type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name} {field.dataType.simpleString()}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def scan_table(spark: SparkSession, path: str, schema: StructType, what: str | None = None) -> DataFrame:
    """Read a Parquet table with a declared schema, rejecting a mismatching file.

    Only the file footer is inspected for the check; the scan itself uses the declared
    schema, so Catalyst prunes columns and pushes filters into the Parquet reader.
    """
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the twelve extract or warehouse tables from ``folder``."""
    return scan_table(spark, table_path(folder, name), TABLE_SCHEMAS[name], name)


def read_extract(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight extract tables of one load, by name."""
    return {name: read_table(spark, folder, name) for name in EXTRACT_TABLES}


def read_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three dimensions and the order fact, by name."""
    return {name: read_table(spark, folder, name) for name in WAREHOUSE_TABLES}


def write_table(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return the path.

    Column descriptions carried in the schema metadata are stored in the Parquet footer
    and come back on read. Zstandard takes less space than Spark's default compression.
    """
    path = table_path(folder, name)
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def conform_to(df: DataFrame, schema: StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select and cast ``df`` to ``schema``, attaching each field's description.

    Casts run under ANSI rules, so a value that does not fit its stored type (a mean
    price of 10^8 in ``decimal(10,2)``) raises instead of becoming NULL.
    """
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields]
        + [F.col(c) for c in keep]
    )


def append_rows(df: DataFrame, folder: str, name: str) -> str:
    """Append ``df`` to ``<folder>/<name>.parquet`` by column name."""
    return write_table(df, folder, name, mode="append")


def replace_table(df: DataFrame, schema: StructType, folder: str, name: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the typed table ``<folder>/<name>.parquet``, replacing any earlier copy.

    Columns are cast to ``schema`` and carry its descriptions, which the Parquet footer keeps;
    the stored table is read back with the declared schema. ``folder`` must not be a folder
    the plan of ``df`` reads from.
    """
    path = write_table(conform_to(df, schema), folder, name, partition_by=partition_by)
    return scan_table(df.sparkSession, path, schema, name)


def stage(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Materialise ``df`` once for several readers, replacing any earlier staged copy.

    The copy is written to the run's shared folder and read back, so later readers do not
    recompute the plan and a lost executor does not lose the staged rows.
    """
    path = write_table(df, folder, name)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def copy_table(spark: SparkSession, source_dir: str, target_dir: str, name: str, partition_by: list[str] | None = None) -> None:
    """Copy a table to another folder, if it is there."""
    path = table_path(source_dir, name)
    if exists(spark, path):
        write_table(spark.read.parquet(path), target_dir, name, partition_by=partition_by)


def stage_named(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as this run's one staged copy called ``name``, replacing an earlier one.

    A frame that still reads the earlier copy can no longer be used. The copy lies in a folder of the
    running application, so it never replaces that of another run.
    """
    spark = df.sparkSession
    return stage(df, f"{checkpoint_root(spark)}/martforge/staged-{spark.sparkContext.applicationId}", name)


def replace_catalog_table(df: DataFrame, schema: StructType, folder: str, name: str, comment: str) -> DataFrame:
    """Store ``df`` as the typed catalog table ``name`` with a description, in place of any earlier one.

    The rows go to ``folder``; the catalog then names the new files, and those of the earlier table stay
    where they are. A table whose files belong to the catalog is not replaced but raises, since dropping
    it would delete them.
    """
    spark = df.sparkSession
    replace_table(df, schema, folder, name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not a table of this library")
        spark.sql(f"DROP TABLE {name}")
    return spark.catalog.createTable(name, path=table_path(folder, name), source="parquet", schema=schema, description=comment)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; one that exists but holds no readable Parquet table raises."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
