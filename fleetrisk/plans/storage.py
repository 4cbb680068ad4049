"""Helpers for reading and writing warehouse tables stored as Parquet folders."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at path, or None when nothing has been written there yet."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def append_new_keys(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
                    partition_by: list[str] | None = None, sort_by: list[str] | None = None
                    ) -> None:
    """Append only rows whose key (null-safe) is not yet in the table at path.

    Duplicate keys inside the batch are reduced to one row first, so a rerun on
    the same input appends nothing.
    """
    batch = rows.dropDuplicates(keys)
    existing = read_or_none(spark, path)
    if existing is not None:
        cond = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(existing[k]) for k in keys])
        batch = batch.join(existing.select(*keys), cond, "left_anti")
    if sort_by:
        batch = batch.sortWithinPartitions(*sort_by)
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, partition_by: list[str],
                         sort_by: list[str] | None = None) -> None:
    """Replace exactly the partitions present in rows, leaving all others untouched."""
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def stored(spark: SparkSession, rows: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write a table partitioned by the given columns and return it as read back."""
    overwrite_partitions(rows, path, partition_by)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def _latest_version(spark: SparkSession, path: str) -> int:
    versions = read_or_none(spark, f"{path}/versions", "version long")
    return (versions.agg(F.max("version")).first()[0] if versions is not None else None) or 0


def current_path(spark: SparkSession, path: str) -> str:
    """Folder of the current version of a table written by `replace_table`."""
    return f"{path}/rows/{_latest_version(spark, path)}"


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a table written by `replace_table`, or None before the first."""
    return spark.read.parquet(current_path(spark, path)) if _latest_version(spark, path) else None


def replace_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Replace a whole table, which `rows` may be derived from, and return it as read back.

    The rows become a new version in a folder of its own. Readers see it once it is complete, as its number is
    noted last. A version that a lost job left half-written is never noted and gets overwritten.
    """
    latest = _latest_version(spark, path)
    rows.write.mode("overwrite").parquet(f"{path}/rows/{latest + 1}")
    spark.createDataFrame([(latest + 1,)], "version long").coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/rows/{latest + 1}")


def row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of each table path, read back from storage."""
    parts = []
    for name, path in paths.items():
        df = read_or_none(spark, path)
        count = df.agg(F.count(F.lit(1)).alias("n")) if df is not None else \
            spark.createDataFrame([(0,)], "n long")
        parts.append(count.select(F.lit(name).alias("table_name"),
                                  F.col("n").cast("long").alias("row_count")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def ensure_tables(spark: SparkSession, root: str, tables: dict[str, str],
                  partitions: dict[str, list[str]] | None = None) -> list[str]:
    """Create each table (name -> DDL schema) as an empty Parquet folder if it is absent.

    Returns the names of the tables that were created.
    """
    created = []
    for name, ddl in tables.items():
        path = f"{root}/{name}"
        if read_or_none(spark, path) is not None:
            continue
        writer = spark.createDataFrame([], ddl).write.mode("errorifexists")
        parts = (partitions or {}).get(name)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(path)
        created.append(name)
    return created
