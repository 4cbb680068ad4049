"""Training conversations from trees of replies.

Self-joins that double their reach find every message's ancestors. Each path from a root to a leaf
is a possible conversation; a tree's paths are ranked by score and the chosen ones formatted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.sources.tables import scratch_root

_CONTROLS = re.compile(r"\\|###|</turn>")
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)


def format_turns(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """Format (role, text) turns, and give the spans of the text to learn from.

    A turn reads `### role: text</turn>`. Strings in a text that mean something in this
    template get a backslash before them, and so does every backslash.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = "### " + re.sub(r"[\\:]", r"\\\g<0>", role) + ": "
        body = _CONTROLS.sub(r"\\\g<0>", text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + 8
    return "".join(parts), spans


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each turn replies to the one before.

    Turns that repeat a number are ordered by role and text. Null numbers come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"),
                        "role", "text", F.lit(0.0).alias("score")).withColumn(
        "parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1))


def best_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """Format the best paths from root to leaf of each tree of messages.

    `messages` holds tree_id, message_id (unique in its tree), parent_id, role, text and score;
    other columns are ignored. Paths are ranked by their mean score, ties by the leaf's message_id;
    null scores count as 0. `branches` limits the paths of a tree; without it all are formatted. Returns
    tree_id, leaf_id, branch (rank from 1), branch_score, formatted and learn (spans of characters
    that assistants wrote).

    A message whose parent is missing is a root. Messages in a cycle have no root and are left out,
    as are those without a tree_id or message_id. Null roles and texts are empty.
    """
    scratch_root(messages.sparkSession)
    keys = ["tree_id", "message_id"]
    known = messages.filter("tree_id is not null and message_id is not null")
    ids = known.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("exists"))
    reach = (known.select(*keys, "parent_id", F.coalesce("score", F.lit(0.0)).alias("total"))
             .join(ids, ["tree_id", "parent_id"], "left")
             .select(*keys, F.when(F.col("exists"), F.col("parent_id")).alias("above"),
                     F.lit(1).cast("long").alias("turns"), "total").checkpoint())
    jumps, left = [], None
    while True:
        waiting = reach.filter("above is not null").count()
        if waiting in (0, left):  # the rest runs in circles
            break
        left = waiting
        jumps.append(reach.filter("above is not null").select("tree_id", F.col("message_id").alias("node"), "above"))
        further = reach.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"),
                               F.col("turns").alias("more_turns"), F.col("total").alias("more_total"))
        reach = reach.join(further, ["tree_id", "above"], "left").select(
            *keys, F.col("next").alias("above"),
            (F.col("turns") + F.coalesce("more_turns", F.lit(0))).alias("turns"),
            (F.col("total") + F.coalesce("more_total", F.lit(0.0))).alias("total")).checkpoint()

    rooted = reach.filter("above is null").drop("above")
    parents = known.select("tree_id", F.col("parent_id").alias("message_id"))
    best = Window.partitionBy("tree_id").orderBy(F.desc("branch_score"), "message_id")
    leaves = (rooted.join(parents, keys, "left_anti").withColumn("branch_score", F.col("total") / F.col("turns"))
              .withColumn("branch", F.row_number().over(best)))
    if branches is not None:
        leaves = leaves.filter(F.col("branch") <= branches)
    paths = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "branch", "branch_score",
                          F.col("message_id").alias("node"))
    for jump in reversed(jumps):
        paths = paths.union(paths.join(jump, ["tree_id", "node"]).select(
            "tree_id", "leaf_id", "branch", "branch_score", F.col("above").alias("node"))).checkpoint()

    said = rooted.select(*keys, "turns").join(known.select(*keys, "role", "text"), keys)
    told = (paths.withColumnRenamed("node", "message_id").join(said, keys)
            .groupBy("tree_id", "leaf_id", "branch", "branch_score")
            .agg(F.array_sort(F.collect_list(F.struct(
                "turns", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
            ))).alias("said")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in said]) for said in batch["said"].to_pylist()]
            spans = pa.array([[{"first": a, "last": b} for a, b in spans] for _, spans in done],
                             pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
            yield (batch.drop_columns(["said"]).append_column("formatted", pa.array([f for f, _ in done], pa.string()))
                   .append_column("learn", spans))

    return told.mapInArrow(write, "tree_id long, leaf_id long, branch int, branch_score double, formatted string, "
                                  "learn array<struct<first: long, last: long>>")
