"""Readers for landing folders of JSON-lines upload files.

A landing folder holds, per record type (`trips`, `events`, `transitions`), a sub-folder with `.jsonl` or
`.json` files, or such a file itself. Every record type is read with its
fixed staging schema; a record that is not valid JSON either stops the read
(`mode="FAILFAST"`) or is kept aside with its raw text (`mode="PERMISSIVE"`,
column `_corrupt_record`) for quarantine. When a record carries no
`source_file`, the path of the file it came from is used.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.plans.exports import JSON_TIMESTAMP_FORMAT
from fleetrisk.sources.schemas import RECORD_TYPES, SOURCE_TABLES


def read_jsonl(spark: SparkSession, path: str, table: str, mode: str = "FAILFAST") -> DataFrame:
    """Read JSON-lines files of one record type with the table's fixed schema."""
    ddl = SOURCE_TABLES[table]
    if mode == "PERMISSIVE":
        ddl = ddl + ", _corrupt_record STRING"
    df = (spark.read.schema(ddl).option("mode", mode)
          .option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("timeZone", "UTC")
          .option("columnNameOfCorruptRecord", "_corrupt_record")
          .option("pathGlobFilter", "*.{json,jsonl,json.gz,jsonl.gz}").option("recursiveFileLookup", "true")
          .json(path))
    return df.withColumn("source_file", F.coalesce(F.col("source_file"),
                                                   F.col("_metadata.file_path")))


def read_landing_folder(spark: SparkSession, folder: str, mode: str = "FAILFAST"
                        ) -> dict[str, DataFrame]:
    """Staging DataFrames of a landing folder, keyed by staging table name.

    Record types without files are skipped.
    """
    out = {}
    for table, kind in RECORD_TYPES.items():
        for path in (os.path.join(folder, kind + ending) for ending in ("", ".jsonl", ".json")):
            try:
                rows = read_jsonl(spark, path, table, mode)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
            else:
                out[table] = out[table].unionByName(rows) if table in out else rows
    return out
