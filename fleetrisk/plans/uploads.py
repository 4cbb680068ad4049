"""Load a whole directory of uploads, as JSON lines or CSV, into the staging tables.

For each record type the directory holds a file (`trips.jsonl`, `trips.json` or `trips.csv`) or a folder `trips` of
such files. Every load writes the files that it hasn't seen as one numbered part of the staging and quarantine tables
and notes them in a ledger last. A load that fails is not in the ledger, so the next one overwrites its part.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.operators.staging import all_required_present, null_columns
from fleetrisk.plans.exports import JSON_TIMESTAMP_FORMAT
from fleetrisk.plans.storage import read_or_none
from fleetrisk.sources.schemas import RECORD_TYPES, SOURCE_TABLES

LEDGER = "file string, record_type string, rows_loaded long, rows_rejected long, load long"
UNREADABLE = "_unreadable"
FORMATS = (("json", "jsonl"), ("csv",))


def write_csv(rows: DataFrame, path: str) -> None:
    """Write rows, gzipped, so that `read_uploads` gets them back unchanged: nulls are bare, empty texts a pair of quotes."""
    (rows.write.option("compression", "gzip").option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("timeZone", "UTC").csv(path))


def _read_files(spark: SparkSession, path: str, endings: tuple[str, ...], table: str) -> DataFrame | None:
    """Files of one format at a path, or None if there are none. CSV columns are found by their names."""
    glob = "*.{" + ",".join(e + packed for e in endings for packed in ("", ".gz")) + "}"
    kinds = dict(column.split()[:2] for column in SOURCE_TABLES[table].split(", "))
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": UNREADABLE, "timeZone": "UTC", "pathGlobFilter": glob,
               "recursiveFileLookup": True}
    try:
        if "csv" in endings:
            options |= {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0", "enforceSchema": False}
            header = spark.read.options(**options).csv(path).columns
            schema = ", ".join(f"`{c}` {kinds.get(c, 'string')}" for c in [*header, UNREADABLE])
            found = spark.read.schema(schema).options(**options).csv(path)
        else:
            found = spark.read.schema(f"{SOURCE_TABLES[table]}, {UNREADABLE} string").options(**options).json(path)
        if not found.inputFiles():
            return None
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return found.select(*(F.col(c) if c in found.columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()),
                        UNREADABLE, F.input_file_name().alias("_file"))


def read_uploads(spark: SparkSession, directory: str, table: str) -> DataFrame | None:
    """All upload files of one record type, with `_file` and, where a record can't be parsed, its text in `_unreadable`.

    Columns that a file lacks are null. Returns None if the directory has no such files.
    """
    kind, parts = os.path.join(directory, RECORD_TYPES[table]), []
    for endings in FORMATS:
        parts += [_read_files(spark, path, endings, table) for path in (kind, *(f"{kind}.{e}" for e in endings))]
    parts = [part for part in parts if part is not None]
    return reduce(DataFrame.unionByName, parts) if parts else None


def load_upload_directory(spark: SparkSession, directory: str, root: str) -> DataFrame:
    """Append the valid records of a directory's new files to the staging tables under `root`.

    Valid records keep all their values, repeated ones included. Records without a required value, and text that can't
    be parsed, go to the quarantine tables with the reason. Missing record types are skipped. Returns record_type,
    rows_loaded and rows_rejected of all files of the directory that were ever loaded, so a rerun, which adds nothing,
    returns the same.
    """
    ledger_path, counted = os.path.join(root, "upload_ledger"), []
    for table, kind in RECORD_TYPES.items():
        rows = read_uploads(spark, directory, table)
        if rows is None:
            continue
        ledger = read_or_none(spark, ledger_path, LEDGER)
        files = spark.createDataFrame([(f,) for f in rows.inputFiles()], "file string").distinct()
        load = 1
        if ledger is not None:
            ledger = ledger.filter(F.col("record_type") == kind)
            load = (ledger.agg(F.max("load")).first()[0] or 0) + 1
            new = files.join(ledger, "file", "left_anti")
        else:
            new = files
        if not new.isEmpty():
            rows = rows.join(new, rows["_file"] == new["file"], "left_semi") if load > 1 else rows
            readable = F.col(UNREADABLE).isNull()
            good = readable & all_required_present(table)
            places = [os.path.join(root, name, table, f"load={load}") for name in ("staging", "quarantine")]
            rows.filter(good).drop(UNREADABLE).write.mode("overwrite").parquet(places[0])
            rows.filter(~good).withColumn("null_columns", F.when(readable, null_columns(table))).write.mode(
                "overwrite").parquet(places[1])
            loaded, rejected = (spark.read.parquet(place).groupBy(F.col("_file").alias("file")).agg(F.count(F.lit(1)).alias(c))
                                for place, c in zip(places, ("rows_loaded", "rows_rejected")))
            new.join(loaded, "file", "left").join(rejected, "file", "left").select(
                "file", F.lit(kind).alias("record_type"), F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
                F.coalesce("rows_rejected", F.lit(0)).alias("rows_rejected"), F.lit(load).cast("long").alias("load"),
            ).write.mode("append").parquet(ledger_path)
        counted.append(files.join(spark.read.schema(LEDGER).parquet(ledger_path).filter(F.col("record_type") == kind), "file"))
    schema = "record_type string, rows_loaded long, rows_rejected long"
    if not counted:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, counted).groupBy("record_type").agg(
        *(F.sum(c).alias(c) for c in ("rows_loaded", "rows_rejected")))


def loaded_uploads(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """All records of a staging table that were loaded from upload directories."""
    rows = read_or_none(spark, os.path.join(root, "staging", table))
    return None if rows is None else rows.drop("_file", "load")
