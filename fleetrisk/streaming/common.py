"""Shared pieces of the streaming jobs: batch-keyed sinks and latest-version reads.

Every micro-batch writes its output to its own `batch_id=N` folder in
overwrite mode. If a batch is replayed after a failure (the checkpoint did not
yet record it as committed), the replay rewrites exactly that folder, so the
sink never holds a batch twice. Readers take, per key, the row of the highest
batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetrisk.plans.storage import read_or_none


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch_id={batch_id}"))


def earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before batch_id (partition-pruned on batch_id)."""
    df = read_or_none(spark, root)
    if df is None:
        return None
    return df.filter(F.col("batch_id") < batch_id)


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest batch id."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop(
        "_rank", "batch_id")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, surfacing any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
