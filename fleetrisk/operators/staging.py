"""Validation and deduplication of staging records.

A record is valid when every NOT NULL column of the warehouse schema is set.
Copies of one record (same first-column id) are reduced to the latest
ingestion; ties are broken by the larger source file name. Both steps are
expressed as one filter and one window over the id, so the only shuffle is the
hash partitioning on the id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.sources.schemas import (
    ID_COLUMNS,
    PAYLOAD_COLUMNS,
    REQUIRED_COLUMNS,
    SOURCE_TABLES,
    column_names,
)

# Columns whose presence breaks ties between copies; payload blobs are left out
# so that deduplication never forces them to be read.
TIEBREAK_COLUMNS = {
    t: [c for c in column_names(SOURCE_TABLES[t]) if c not in PAYLOAD_COLUMNS]
    for t in REQUIRED_COLUMNS
}


def all_required_present(table: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_COLUMNS[table]])


def null_columns(table: str) -> Column:
    """Array of the required columns that are null, in schema order."""
    return F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS[table]])
    )


def valid_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows that satisfy every NOT NULL rule (the filter reaches the Parquet scan)."""
    return df.filter(all_required_present(table))


def rejected_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows breaking a NOT NULL rule, with the offending columns."""
    id_col = ID_COLUMNS[table]
    return df.filter(~all_required_present(table)).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).alias("record_id"),
        F.col("source_file"),
        F.col("ingestion_timestamp"),
        null_columns(table).alias("null_columns"),
    )


def validate_staging_records(staging: dict[str, DataFrame]) -> DataFrame:
    """One row per rejected staging row across the three staging tables."""
    parts = [rejected_rows(df, table) for table, df in staging.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def completeness(table: str) -> Column:
    """Number of non-null (non-payload) columns of a staging row."""
    return reduce(lambda a, b: a + b,
                  [F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in TIEBREAK_COLUMNS[table]])


def _latest_first(table: str) -> Window:
    """Latest ingestion first, then the larger file name, then the more complete copy.

    Copies still tied after that are interchangeable for every fact and view.
    """
    return Window.partitionBy(ID_COLUMNS[table]).orderBy(
        F.col("ingestion_timestamp").desc(), F.col("source_file").desc_nulls_last(),
        completeness(table).desc(),
    )


def clean_rows(df: DataFrame, table: str) -> DataFrame:
    """Valid rows reduced to the latest ingestion of each record id, columns unchanged."""
    w = _latest_first(table)
    return (
        valid_rows(df, table)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def dedup_summary(df: DataFrame, table: str) -> DataFrame:
    """Per record id: the kept row's ingestion time and file, and the number of valid copies.

    The kept row comes from a top-1 window that Spark limits map-side, and the
    copy count from a partially aggregated count, so an id with a huge number of
    copies is reduced before any shuffle instead of landing whole in one task.
    """
    id_col = ID_COLUMNS[table]
    valid = valid_rows(df, table)
    kept = clean_rows(valid, table).select(id_col, "ingestion_timestamp", "source_file")
    copies = valid.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies"))
    return kept.join(copies, id_col).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).alias("record_id"),
        "ingestion_timestamp",
        "source_file",
        "copies",
    )


def deduplicate_staging(staging: dict[str, DataFrame]) -> DataFrame:
    """One row per table and record id describing which copy was kept."""
    parts = [dedup_summary(df, table) for table, df in staging.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_clean_staging(staging: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write the deduplicated staging tables, partitioned by record date."""
    from fleetrisk.functions.columns import utc_date
    from fleetrisk.sources.schemas import TIMESTAMP_OF

    paths = {}
    for table, df in staging.items():
        path = f"{out_dir}/{table}"
        (clean_rows(df, table)
         .withColumn("record_date", utc_date(TIMESTAMP_OF[table]))
         .write.mode("overwrite").partitionBy("record_date").parquet(path))
        paths[table] = path
    return paths
