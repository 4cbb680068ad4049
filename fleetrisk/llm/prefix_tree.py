"""Prefix tree of conversations, by peeling off their last turns.

Conversations that start with the same turns share that part of a model's cache. The tree is built
from its deepest nodes upwards: equal conversations that end at a depth join the nodes that came up
from below, the last turn of all of them is stripped, and what has become equal is grouped again.
Each level adds up its subtrees on the way, so no node is visited twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm.text import joined_sha256
from fleetrisk.sources.tables import new_run_dir, scratch_root

# Depths at which a conversation is asked whether it still shares its turns with another one.
# Below the first such depth where it doesn't, its nodes are its own and need no grouping.
STEP = 8
_NODE = ("depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "keys array<binary>, chars array<long>")
_ROOT = b""


def _prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Key of every prefix of each conversation, and the characters from each turn to the end."""
    for batch in batches:
        keys, rest = [], []
        for steps, chars in zip(batch["steps"].to_pylist(), batch["chars"].to_pylist()):
            key, found = _ROOT, []
            for step in steps:
                key = hashlib.blake2b(key + step, digest_size=16).digest()
                found.append(key)
            keys.append(found)
            rest.append(np.cumsum(np.array(chars, np.int64)[::-1])[::-1])
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(keys, pa.list_(pa.binary())), batch["chars"].cast(pa.list_(pa.int64())),
             pa.array(rest, pa.list_(pa.int64()))], ["conv_id", "keys", "chars", "rest"])


def _at(keys: str, depth: Column | int) -> Column:
    """Key of the prefix of `depth` turns."""
    return F.coalesce(F.get(keys, F.lit(depth) - 1), F.lit(_ROOT))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the keys of its prefixes and the length of its texts."""
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    steps = said.select(
        "conv_id", F.row_number().over(order).alias("at"),
        F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"))).alias("step"),
        F.length("text").cast("long").alias("chars"))
    paths = steps.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "step", "chars"))).alias("said"))
    if conversations is not None:
        known = conversations.select("conv_id").filter("conv_id is not null").distinct()
        paths = known.join(paths, "conv_id", "left")
    return paths.select("conv_id", *(F.coalesce(F.col(f"said.{c}"), F.array()).alias(name) for c, name in
                                     (("step", "steps"), ("chars", "chars")))).mapInArrow(
        _prefix_keys, "conv_id long, keys array<binary>, chars array<long>, rest array<long>")


def _with_own_depth(classes: DataFrame) -> DataFrame:
    """Add `top`: the depth at which each distinct conversation joins the others; below it, it is alone."""
    at = classes.filter(F.col("depth") > STEP).select(
        "key", "keys", F.explode(F.sequence(F.lit(STEP), F.col("depth") - 1, F.lit(STEP))).alias("top"))
    alone = (at.groupBy(_at("keys", F.col("top")).alias("shared")).agg(
        F.count(F.lit(1)).alias("convs"), F.first("key").alias("key"), F.first("top").alias("top"))
        .filter("convs = 1").groupBy("key").agg(F.min("top").alias("top")))
    return classes.join(alone, "key", "left").withColumn("top", F.coalesce("top", "depth"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the tree of all conversations: one per distinct sequence of first turns.

    `turns` holds conv_id, turn, role and text; other columns are ignored. A conversation's turns are
    ordered by turn, null first; turns that repeat a number by role and text. Null roles and texts are
    empty, rows without a conv_id are left out. `conversations` (conv_id) may name further ones that
    have no turns; they end at the root. Without any conversation the tree has no nodes.

    Returns per node: conv_id (smallest conversation that starts with its turns), depth (number of
    turns), parent_conv_id (conv_id of the parent; null for the root), n_convs (conversations that start
    with its turns), n_children, n_leaves (nodes without children in its subtree), saved_tokens (characters
    that need no second reading if each node's last text is read once for all its conversations, summed
    over the subtree) and ends_sha256 (digest of the ascending, comma-joined conv_ids that end here).

    Every level is one grouping of the nodes that came up from below, so the number of Spark jobs grows
    with the longest sequence of turns that two different conversations share.
    """
    spark = turns.sparkSession
    scratch_root(spark)
    folder = new_run_dir(spark, "prefix-tree")
    paths = _paths(turns, conversations).withColumn("key", _at("keys", F.size("keys"))).checkpoint()
    chunk = F.shiftright("conv_id", 16)  # so many ids at most, however many conversations are equal
    ends = joined_sha256(paths.groupBy("key", chunk.alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")),
        "key", "chunk", "ids", ",").withColumnRenamed("sha256", "ends_sha256")

    classes = _with_own_depth(paths.groupBy("key").agg(
        F.size(F.first("keys")).alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.first(c).alias(c) for c in ("keys", "chars", "rest"))))
    repeats = F.col("n_convs") - 1
    below = F.when(F.col("depth") > F.col("top"), 1).otherwise(0).cast("long")
    classes.write.partitionBy("top").parquet(f"{folder}/conversations")
    classes = spark.read.schema("key binary, depth int, conv_id long, n_convs long, keys array<binary>, "
                                "chars array<long>, rest array<long>, top int").parquet(f"{folder}/conversations")
    joining = classes.select(
        "top", F.col("top").alias("depth"), "conv_id", "n_convs", below.alias("n_children"), below.alias("n_leaves"),
        (repeats * F.coalesce(F.get("rest", F.col("top")), F.lit(0))).alias("saved_tokens"),
        *(F.slice(c, F.lit(1), F.col("top")).alias(c) for c in ("keys", "chars")))
    own = classes.filter("depth > top").withColumn("at", F.explode(F.sequence(F.col("top") + 1, "depth"))).select(
        F.col("at").alias("depth"), "conv_id", "n_convs",
        F.when(F.col("at") < F.col("depth"), 1).otherwise(0).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), (repeats * F.get("rest", F.col("at") - 1)).alias("saved_tokens"),
        _at("keys", F.col("at")).alias("key"), _at("keys", F.col("at") - 1).alias("parent"))

    levels: list[str] = []
    deepest = classes.agg(F.max("top")).first()[0]
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        nodes = joining.filter(F.col("top") == depth).drop("top")
        if levels:
            nodes = nodes.unionByName(spark.read.schema(_NODE).parquet(levels[-1]).select(
                F.lit(depth).alias("depth"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves",
                "saved_tokens", *(F.slice(c, 1, depth).alias(c) for c in ("keys", "chars"))))
        levels.append(f"{folder}/depth-{depth}")
        nodes.groupBy(_at("keys", depth).alias("key")).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
            F.first("keys").alias("keys"), F.first("chars").alias("chars"),
        ).select(F.lit(depth).alias("depth"), "conv_id", "n_convs", "n_children", "n_leaves",
                 (F.col("saved_tokens") + repeats * F.coalesce(F.get("chars", F.lit(depth - 1)), F.lit(0))
                  ).alias("saved_tokens"), "keys", "chars").write.parquet(levels[-1])

    tree = own
    if levels:
        tree = own.unionByName(spark.read.schema(_NODE).parquet(*levels).select(
            "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            _at("keys", F.col("depth")).alias("key"),
            F.when(F.col("depth") > 0, _at("keys", F.col("depth") - 1)).alias("parent")))
    parents = tree.filter("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (tree.join(parents, "parent", "left").join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
