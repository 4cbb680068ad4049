"""Near-duplicate documents by MinHash with tensored bands.

A band key needs several minhashes to agree, and many bands are needed so that no similar pair
is missed. Instead of fresh minhashes for every band, two small collections of short hashes are
computed, and every pair of one hash from each collection is a band: `SIDE * SIDE` bands from
`2 * SIDE` short hashes. Every candidate is confirmed on the full sets of word runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm import text
from fleetrisk.llm.graph import connected_components
from fleetrisk.sources.tables import scratch_root

# Short hashes in each of the two collections, of two minhashes each. A pair at similarity 0.75
# shares no band with probability 0.0006, at 0.8 with 0.00007.
SIDE = 10
# An element that more texts around a centre share counts to the group's core.
COMMON = 20
_FACTORS = text.mix(np.arange(1, 4 * SIDE + 1, dtype=np.uint64) * np.uint64(text.BASE)) | np.uint64(1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in text.slices(batches):
        sets = text.shingle_sets(data, bounds)
        sizes = np.array([len(s) for s in sets], np.int64)
        minima = np.zeros((len(sets), len(_FACTORS)), np.int32)
        full = np.flatnonzero(sizes)
        if len(full):
            values = np.concatenate(sets)
            begins = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            for k, factor in enumerate(_FACTORS):
                low = np.minimum.reduceat(values * factor, begins)
                minima[full, k] = (low >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(sizes), pa.array([_set_hash(s) for s in sets], pa.int64()),
            pa.FixedSizeListArray.from_arrays(pa.array(minima.ravel()), len(_FACTORS)).cast(
                pa.list_(pa.int32())),
        ], ["doc_id", "n_shingles", "class_hash", "minima"])


def _set_hash(values: np.ndarray) -> int | None:
    if not len(values):
        return None
    total = np.array([np.sum(text.mix(values + np.uint64(len(values))))], np.uint64)
    return int(text.mix(total).view(np.int64)[0])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of both sets and of their intersection, and the elements that only b has."""
    for whole in batches:
        for batch, data, bounds in text.slices(iter([whole]), "text_a"):
            left = text.shingle_sets(data, bounds)
            right = text.shingle_sets(*text.text_bytes(batch["text_b"]))
            classes = zip(batch["a"].to_pylist(), batch["b"].to_pylist())
            found = []
            for x, y, (a, b) in zip(left, right, classes):
                if _set_hash(x) == a and _set_hash(y) == b:
                    only = y[~np.isin(y, x, assume_unique=True)]
                    found.append((a, b, len(x), len(y), len(y) - len(only), only.view(np.int64)))
            types = [pa.int64()] * 5 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 6, types)],
                ["a", "b", "size_a", "size_b", "shared", "only_b"])


def _compared(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the full sets of pairs (a, b) of classes."""
    ids = classes.select("class_hash", "doc_id")
    for side in ("a", "b"):
        pairs = (pairs.join(ids.withColumnRenamed("class_hash", side), side)
                 .join(texts, "doc_id").drop("doc_id").withColumnRenamed("text", f"text_{side}"))
    return pairs.mapInArrow(
        _compare, "a long, b long, size_a long, size_b long, shared long, only_b array<long>")


def _alike(shared: Column, size_a: Column, size_b: Column, threshold: int) -> Column:
    return 100 * shared >= threshold * (size_a + size_b - shared)


def _around_centres(compared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts compared with one centre: how much of the group's core each has, and its other elements.

    The core holds the centre's elements and those that more than `COMMON` other texts of the group share.
    """
    around = compared.select(F.col("a").alias("centre"), "b", F.col("size_b").alias("size"), "shared", "only_b")
    other = around.select("centre", "b", F.explode("only_b").alias("element"))
    common = other.groupBy("centre", "element").agg(F.count(F.lit(1)).alias("texts")).filter(F.col("texts") > COMMON)
    other = other.join(common, ["centre", "element"], "left").checkpoint()
    extra = other.filter("texts is not null").groupBy("centre", "b").agg(F.count(F.lit(1)).alias("extra"))
    around = around.join(extra, ["centre", "b"], "left").select(
        "centre", "b", "size", (F.col("shared") + F.coalesce("extra", F.lit(0))).alias("core"))
    return around.checkpoint(), other.filter("texts is null").drop("texts")


def _placed(around: DataFrame, components: DataFrame) -> DataFrame:
    return around.join(components.select(F.col("node").alias("b"), "component"), "b", "left").withColumn(
        "component", F.coalesce("component", "b"))


def _with_most_typical(around: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of each group's most typical text with the texts of other components."""
    placed = _placed(around, components)
    typical = placed.groupBy("centre").agg(F.max(F.struct("core", "b", "component")).alias("typical"))
    return (placed.join(typical, "centre").filter("component <> typical.component")
            .select(F.col("typical.b").alias("a"), "b").distinct())


def _remaining_pairs(around: DataFrame, other: DataFrame, components: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) in different components that may be similar, among texts around one centre.

    Two texts share at most as much of the core as each has of it, and outside it only elements that
    few texts have. So the copies of one original are not all paired.
    """
    columns = ["b", "size", "core", "component"]
    placed = _placed(around, components)

    def met(rows: DataFrame, *keys: str) -> DataFrame:
        x, y = (rows.select(*keys, *(F.col(c).alias(f"{c}_{side}") for c in columns)) for side in (1, 2))
        same = reduce(lambda p, q: p & q, (x[k] == y[k] for k in keys))
        apart = ((F.col("b_1") < F.col("b_2")) & (F.col("component_1") != F.col("component_2"))
                 & (100 * F.least("size_1", "size_2") >= threshold * F.greatest("size_1", "size_2")))
        core = F.least("core_1", "core_2")
        if len(keys) == 1:
            return x.join(y, same & apart & _alike(core, F.col("size_1"), F.col("size_2"), threshold))
        counted = x.join(y, same & apart).groupBy(x["centre"], "b_1", "b_2").agg(
            F.count(F.lit(1)).alias("outside"), F.first(core).alias("core"),
            F.first("size_1").alias("size_1"), F.first("size_2").alias("size_2"))
        return counted.filter(_alike(F.col("core") + F.col("outside"), F.col("size_1"), F.col("size_2"), threshold))

    outside = other.join(placed, ["centre", "b"])
    pairs = met(outside, "centre", "element").select("b_1", "b_2").union(met(placed, "centre").select("b_1", "b_2"))
    return pairs.toDF("a", "b").distinct()


def near_duplicates(documents: DataFrame, threshold: int = 75) -> DataFrame:
    """Group documents whose sets of five-word runs are similar.

    Documents with 100 * intersection >= threshold * union are linked, and linked documents form
    a component. Per row of `documents` (doc_id, text; other columns are ignored) returns doc_id,
    n_shingles (size of the set), component_id (smallest doc_id reachable, itself included) and
    kept (doc_id = component_id).

    Null and empty texts have no elements and are linked with nothing. Rows that repeat a doc_id
    are judged one by one. An empty table gives an empty result.

    Texts with equal sets are handled as one, so copies never meet each other. In each band the
    texts are first compared with the one that has most company in all its bands, the likely
    original, then with the most typical text of those around it. Texts that are still in different
    components are compared with each other, where what they share can suffice. So no link between
    components is lost, and a large group does not produce all its pairs.
    """
    scratch_root(documents.sparkSession)
    text.bound_batches(documents.sparkSession)
    with text.freeing_shuffles(documents.sparkSession):
        texts = documents.select("doc_id", "text")
        sketches = texts.mapInArrow(
            _sketch, "doc_id long, n_shingles long, class_hash long, minima array<int>").checkpoint()
        classes = (sketches.filter("n_shingles > 0").groupBy("class_hash")
                   .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                        F.first("minima").alias("minima")).checkpoint())

        half = 2 * SIDE
        bands = classes.select(
            "class_hash", "minima", F.explode(F.sequence(F.lit(0), F.lit(SIDE - 1))).alias("i")
        ).select("class_hash", "minima", "i", F.explode(F.sequence(F.lit(0), F.lit(SIDE - 1))).alias("j"))
        at = lambda k: F.get("minima", k)
        bands = bands.select("class_hash", F.xxhash64(
            "i", "j", at(2 * F.col("i")), at(2 * F.col("i") + 1),
            at(half + 2 * F.col("j")), at(half + 2 * F.col("j") + 1)).alias("band"))
        common = bands.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
        members = bands.join(common, "band").checkpoint()
        company = members.groupBy("class_hash").agg(F.sum("size").alias("company"))
        centres = (members.join(company, "class_hash").groupBy("band")
                   .agg(F.max(F.struct("company", "class_hash"))["class_hash"].alias("centre")))
        members = members.select("band", "class_hash").join(centres, "band").checkpoint()

        stars = members.filter("class_hash <> centre").select(
            F.col("centre").alias("a"), F.col("class_hash").alias("b")).distinct()
        compared = _compared(stars, classes, texts).checkpoint()
        alike = _alike(F.col("shared"), F.col("size_a"), F.col("size_b"), threshold)
        components = connected_components(compared.filter(alike))

        around, other = _around_centres(compared)
        for pairs in (_with_most_typical, partial(_remaining_pairs, other=other, threshold=threshold)):
            more = _compared(pairs(around, components=components), classes, texts).filter(alike).select("a", "b")
            components = connected_components(more.union(components.select("node", "component").toDF("a", "b")))
        components = components.withColumnRenamed("node", "class_hash")

        named = classes.select("class_hash", "doc_id").join(components, "class_hash", "left").select(
            "class_hash", "doc_id", F.coalesce("component", "class_hash").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select("class_hash", "component_id")
    return (sketches.join(labels, "class_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
