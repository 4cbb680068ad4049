"""Mixing of sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm import text
from fleetrisk.sources.tables import scratch_root

# Documents whose queue positions are added up in one task.
RUN_LENGTH = 2_000
# Steps of finish time whose words are added up on the driver to find where the budget ends.
MOST_SLOTS = 10_000


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and size (words between spaces; null texts have none) of each document."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array(np.diff(text.words(data, bounds)[2]))],
                ["doc_id", "source", "size"])
    return documents.select("doc_id", "source", "text").mapInArrow(
        count, "doc_id long, source string, size long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float,
                   repeats: int) -> dict[str | None, float]:
    """Words wanted of each source: `share` of all words, split by weight.

    Sources in code point order, null last, take the weights in turn. No source gets more than
    `repeats` times its size; what it cannot use is split among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    while len(targets) < len(order):
        waiting = [s for s in order if s not in targets]
        unit = left / sum(weight[s] for s in waiting)
        full = [s for s in waiting if unit * weight[s] > repeats * sizes[s]]
        for s in full or waiting:
            targets[s] = float(repeats * sizes[s]) if full else unit * weight[s]
            left -= targets[s] if full else 0
    return targets


def mix_sources(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2, seed: int = 1) -> DataFrame:
    """Choose how often each document enters a mix, so that sources meet their target words.

    Each source queues its documents in a shuffled order, `repeats` times over. A document's
    virtual finish time is the words queued in its source up to its end, divided by the source's
    target. Documents enter the mix by finish time until the total budget is used, which fills all
    sources at the same pace.

    `sized` holds doc_id, source and size; other columns are ignored. Returns these with
    source_size, target (both of the source), copies and taken (copies * size). The result depends
    only on the rows and `seed`. A null source is a source of its own; documents without words
    are taken 0 times; an empty table gives an empty result. Only one number per source and
    per step of finish time reaches the driver.
    """
    scratch_root(sized.sparkSession)
    runs = max(1, sized.count() // RUN_LENGTH)
    shuffled = sized.select("doc_id", "source", "size", F.xxhash64(
        F.col("doc_id"), F.lit(seed)).alias("turn")).withColumn("run", F.shiftrightunsigned("turn", 33) % runs)
    sums = shuffled.groupBy("source", "run").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "run", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"), "words")

    sizes = {r["source"]: r["words"] for r in sums.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    if not sizes:
        return sized.select("doc_id", "source", "size", F.lit(0).cast("long").alias("source_size"),
                            F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("copies"),
                            F.lit(0).cast("long").alias("taken"))
    targets = source_targets(sizes, weights, share, repeats)
    known = sized.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    sums = sums.join(known, sums["source"].eqNullSafe(known["source"])).drop(known["source"]).drop("words")

    own = Window.partitionBy("source", "run").orderBy("turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = shuffled.withColumn("queued", F.sum("size").over(own))
    queued = (queued.join(sums, queued["source"].eqNullSafe(sums["source"]) & (queued["run"] == sums["run"]))
              .select("doc_id", queued["source"], "size", "source_size", "target", "turn",
                      (F.col("queued") + F.col("ahead")).alias("queued")).checkpoint())
    finish = lambda turn: (F.col("queued") + turn * F.col("source_size")) / F.col("target")
    place = lambda turn: F.struct(finish(turn).alias("finish"), F.coalesce("source", F.lit("")).alias("source"),
                                  F.col("turn"), F.col("doc_id"), F.col("size"))

    # the first entry, by finish time, that no longer fits the budget
    entries = queued.filter("size > 0").select("size", F.explode(F.array(*(
        place(F.lit(k)) for k in range(repeats)))).alias("place")).withColumn(
            "slot", F.floor(F.col("place.finish") * min(runs, MOST_SLOTS)))
    budget, total, last = sum(targets.values()), 0, None
    for slot, words in sorted(map(tuple, entries.groupBy("slot").agg(F.sum("size")).collect())):
        if total + words > budget:
            last = slot
            break
        total += words
    cut = None
    if last is not None:
        running = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
        cut = (entries.filter(F.col("slot") == last).withColumn("total", total + F.sum("size").over(running))
               .filter(F.col("total") > budget).agg(F.min("place")).first()[0])
    if cut is None:
        fits = lambda k: F.lit(1)
    else:
        end = F.struct(*(F.lit(cut[c]).alias(c) for c in ("finish", "source", "turn", "doc_id", "size")))
        fits = lambda k: F.when(place(F.lit(k)) < end, 1).otherwise(0)
    copies = sum((fits(k) for k in range(1, repeats)), fits(0))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("size") > 0, copies).otherwise(0).cast("long").alias("copies")
                         ).withColumn("taken", F.col("copies") * F.col("size"))
