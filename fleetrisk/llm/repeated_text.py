"""Removal of repeated byte strings across documents by a suffix sort with hashed comparisons.

Every string of `LENGTH` bytes has one anchor: the run of `ANCHOR` bytes in it with the smallest
hash. Equal strings have equal anchors at equal places, so only suffixes around anchors that
occur more than once are gathered and sorted. Where all bytes around an anchor equal those of an
earlier place, a hash of them tells so, and only the earliest of such places is sorted. Comparing two
suffixes takes a few steps: a binary search over hashes of their prefixes finds how far they agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetrisk.llm import text
from fleetrisk.sources.tables import new_run_dir

LENGTH = 100
ANCHOR = 32
# Strings that can share one anchor; they start at consecutive bytes.
SPREAD = LENGTH - ANCHOR + 1
# Suffixes sorted at once. An anchor with more occurrences is matched by digests instead, which
# Spark aggregates before its shuffle.
GROUP_LIMIT = 20_000
# A text whose copies are more than one in so many rows is handled once, before any shuffle.
MOST_COPIED = 10_000


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per anchor of a text: its hash, a hash of the bytes of all strings that have it, the
    first of these strings, and how many there are."""
    for batch, data, bounds in text.slices(batches):
        count = len(data) - LENGTH + 1
        if count <= 0:
            continue
        begins = np.arange(len(data) - ANCHOR + 1)
        hashes = text.span_hashes(data, begins, begins + ANCHOR)
        low_bits = np.uint64((1 << len(data).bit_length()) - 1)
        lowest = hashes & ~low_bits | begins.astype(np.uint64)
        width = 1
        while 2 * width <= SPREAD:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:count], lowest[SPREAD - width:SPREAD - width + count])
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
        starts = np.flatnonzero(np.arange(count) + LENGTH <= bounds[row + 1])
        if not len(starts):
            continue
        anchor, row = (lowest[starts] & low_bits).astype(np.int64), row[starts]
        first = np.flatnonzero(np.concatenate(
            ([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
        many = np.diff(np.append(first, len(starts)))
        around = text.span_hashes(data, starts[first], starts[first] + many + (LENGTH - 1))
        yield pa.RecordBatch.from_arrays([
            pa.array(hashes[anchor[first]].view(np.int64)), pa.array(around.view(np.int64)),
            *(batch[c].take(pa.array(row[first])) for c in ("doc_id", "version")),
            pa.array(starts[first] - bounds[row[first]]), pa.array(many.astype(np.int32)),
        ], ["anchor", "around", "doc_id", "version", "start", "many"])


def _surroundings(batches: Iterator[pa.RecordBatch], frequent: bool = False) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings that have each repeated anchor, for frequent anchors or the others."""
    for batch, data, bounds in text.slices(batches):
        whole = data.tobytes()
        places = batch["places"]
        flat = places.flatten()
        row = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
        chosen = (flat.field("occurrences").to_numpy() > GROUP_LIMIT) == frequent
        flat, row = flat.filter(pa.array(chosen)), row[chosen]
        begins = bounds[row] + flat.field("start").to_numpy()
        ends = begins + flat.field("many").to_numpy() + (LENGTH - 1)
        for first in range(0, len(row), GROUP_LIMIT):
            part = slice(first, first + GROUP_LIMIT)
            yield pa.RecordBatch.from_arrays([
                flat.field("anchor")[part], *(batch[c].take(pa.array(row[part])) for c in ("doc_id", "version")),
                flat.field("start")[part],
                pa.array([whole[a:b] for a, b in zip(begins[part].tolist(), ends[part].tolist())], pa.binary()),
            ], ["anchor", "doc_id", "version", "start", "bytes"])


class Suffixes:
    """Suffixes of a byte array, compared by hashes of their prefixes up to `LENGTH` bytes."""

    def __init__(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray):
        self.data = np.append(data, np.uint8(0))
        self.begins, self.lengths = begins, np.minimum(ends - begins, LENGTH)
        self.prefix = text.prefix_hashes(data)
        self.shift = text.powers(text.BASE_INVERSE, len(data) + 1)

    def hashes(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.prefix[ends] - self.prefix[begins]) * self.shift[begins]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many leading bytes suffixes i and j share, by binary search."""
        a, b = self.begins[i], self.begins[j]
        low, high = np.zeros(len(i), np.int64), np.minimum(self.lengths[i], self.lengths[j])
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) >> 1
            equal = self.hashes(a, a + middle) == self.hashes(b, b + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low

    def before(self, i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix i sorts before suffix j (or equals it, where `or_equal`)."""
        shared = self.common(i, j)
        ended_i, ended_j = shared == self.lengths[i], shared == self.lengths[j]
        smaller = self.data[self.begins[i] + shared] < self.data[self.begins[j] + shared]
        return np.where(ended_i & ended_j, or_equal, np.where(ended_i | ended_j, ended_i, smaller))

    def sort(self, groups: np.ndarray) -> np.ndarray:
        """Merge sort within each group; `groups` holds the bounds of groups of suffixes."""
        sizes = np.diff(groups)
        start = np.repeat(groups[:-1], sizes)
        size = np.repeat(sizes, sizes)
        order = np.arange(len(start))
        run = 1
        while run < sizes.max(initial=0):
            local = np.arange(len(order)) - start
            own = local // run
            sibling = np.minimum((own ^ 1) * run, size)
            active = np.flatnonzero(sibling < size)
            left = own[active] % 2 == 0
            base = start[active] + sibling[active]
            low = np.zeros(len(active), np.int64)
            high = np.minimum(run, size[active] - sibling[active])
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) >> 1
                other = order[base[open_] + middle]
                # equal suffixes keep their order: those of the left run go first
                goes_first = self.before(other, order[active[open_]], ~left[open_])
                low[open_] = np.where(goes_first, middle + 1, low[open_])
                high[open_] = np.where(goes_first, high[open_], middle)
                open_ = open_[low[open_] < high[open_]]
            merged = np.arange(len(order))
            merged[active] = (start[active] + np.minimum(own[active], own[active] ^ 1) * run
                              + local[active] % run + low)
            placed = np.empty_like(order)
            placed[merged] = order
            order, run = placed, 2 * run
        return order


def _repeats(anchors: np.ndarray, contexts: pa.Array) -> np.ndarray:
    """Which strings around repeated anchors have an equal string earlier.

    Rows are sorted by anchor, then by place in the documents. Returns a table of rows by offset
    of a string's start, true where the string occurs in an earlier row of the same anchor.
    """
    data, bounds = text.text_bytes(contexts)
    many = np.diff(bounds) - (LENGTH - 1)
    # the anchor's place follows from its hash, the same for all rows of an anchor
    begins = np.repeat(bounds[:-1], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    place = np.zeros(len(anchors), np.int64)
    grams = np.arange(max(len(data) - ANCHOR + 1, 0))
    is_anchor = np.flatnonzero(text.span_hashes(data, grams, grams + ANCHOR).view(np.int64)
                               == np.repeat(anchors, np.diff(bounds))[:len(grams)])
    row = np.searchsorted(bounds, is_anchor, side="right") - 1
    # the leftmost one that all strings of the row contain
    fits = is_anchor >= bounds[row] + many[row] - 1
    place[row[fits][::-1]] = is_anchor[fits][::-1]

    suffixes = Suffixes(data, place, bounds[1:])
    groups = np.append(np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1]))), len(anchors))
    order = suffixes.sort(groups)
    agree = np.concatenate(([0], suffixes.common(order[:-1], order[1:])))
    agree[groups[:-1]] = 0
    found = np.zeros((len(anchors), SPREAD), bool)
    partner = np.full((len(anchors), SPREAD), -1)
    before = place - bounds[:-1]
    for offset in range(SPREAD):  # bytes of the string before the anchor
        rows = np.flatnonzero((offset <= before) & (offset > before - many))
        if not len(rows):
            continue
        run = np.empty(len(order), np.int64)
        run[order] = np.cumsum(agree < LENGTH - offset)
        keys = text.mix(suffixes.hashes(place[rows] - offset, place[rows])
                        + text.mix(run[rows].astype(np.uint64)))
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        earlier = rows[first[which]]
        at = before[rows] - offset
        found[rows, at] = earlier < rows
        partner[rows, at] = np.where(earlier < rows, earlier, -1)
    # compare the bytes themselves, once for each stretch with the same partner
    rows, at = np.nonzero(found & (partner != np.pad(partner, ((0, 0), (1, 0)), constant_values=-1)[:, :-1]))
    other = partner[rows, at]
    last = np.full(len(rows), SPREAD)
    for k in range(SPREAD - 1, 0, -1):
        last = np.where((k > at) & (partner[rows, k] != other), k, last)
    length = last - at + LENGTH - 1
    here, there = bounds[rows] + at, place[other] - (place[rows] - bounds[rows] - at)
    for k in range(SPREAD + LENGTH - 1):
        inside = k < length
        if not np.array_equal(data[here[inside] + k], data[there[inside] + k]):
            raise ArithmeticError("two different strings have the same hash")
    return found


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges covered by strings that occur earlier. Rows come sorted by anchor and place."""
    waiting: list[pa.RecordBatch] = []

    def work(table: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = table.combine_chunks()
        new = np.ones(len(rows), bool)  # rows of a repeated document stand at the same place
        new[1:] = np.any([np.diff(rows[c].to_numpy()) != 0 for c in ("anchor", "doc_id", "version", "start")], axis=0)
        rows = rows.filter(pa.array(new))
        found = _repeats(rows["anchor"].to_numpy(), rows["bytes"].combine_chunks())
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1]
        start = rows["start"].to_numpy()[row]
        yield from pa.table([
            *(rows[c].take(pa.array(row)) for c in ("doc_id", "version")),
            pa.array(start + first), pa.array(start + last + (LENGTH - 1)),
        ], ["doc_id", "version", "first", "last"]).to_batches()

    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < GROUP_LIMIT:
            continue
        table = pa.Table.from_batches(waiting)
        anchors = table["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))
        if whole:
            yield from work(table.slice(0, whole))
        waiting = table.slice(whole).to_batches()
    if waiting and (table := pa.Table.from_batches(waiting)).num_rows:
        yield from work(table)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each string that has a frequent anchor."""
    for batch in _surroundings(batches, frequent=True):
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            contexts = part["bytes"].to_pylist()
            many = np.array([len(c) - LENGTH + 1 for c in contexts])
            row = np.repeat(np.arange(len(many)), many)
            at = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            yield pa.RecordBatch.from_arrays([
                pa.array([hashlib.blake2b(c[k:k + LENGTH], digest_size=16).digest()
                          for c in contexts for k in range(len(c) - LENGTH + 1)], pa.binary()),
                *(part[c].take(pa.array(row)) for c in ("doc_id", "version")),
                pa.array(part["start"].to_numpy()[row] + at),
            ], ["digest", "doc_id", "version", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, value, copy, spans in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "copy", "spans"))):
            value = (value or "").encode()
            if copy and len(value) >= LENGTH:
                spans = [{"first": 0, "last": len(value)}]
            kept, end, runs, removed = hashlib.sha256(), 0, 0, 0
            parts = []
            for span in sorted(spans or (), key=lambda x: x["first"]):
                if span["first"] > end or not runs:
                    parts.append(value[end:span["first"]])
                    runs += 1
                    end = span["first"]
                removed += max(span["last"] - end, 0)
                end = max(end, span["last"])
            parts.append(value[end:])
            rest = b"".join(parts)
            kept.update(rest)
            out.append((doc, len(value), removed, runs, kept.hexdigest(), rest))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, types)], names)


def _join_by_document(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join on doc_id and version, without moving texts that are already dealt out by doc_id."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "version": "found_version"})
    # not written as an equality, which would make the version part of the shuffle's key
    same_text = (F.col("version") <= F.col("found_version")) & (F.col("version") >= F.col("found_version"))
    return texts.join(found, (F.col("doc_id") == F.col("found_id")) & same_text, how).drop("found_id", "found_version")


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or in the same one before. Strings are
    judged on the input, may overlap, and never cross documents. Per row of `documents`
    (doc_id, text; other columns are ignored) returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and kept (the remaining bytes, which may start or end inside a character).

    Rows without a doc_id are left out. Null texts are empty. Texts under 100 bytes stay whole. Rows that repeat both doc_id and text
    count as one document; other rows that repeat a doc_id are ordered by the digest of their text.
    """
    spark = documents.sparkSession
    text.bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("version"))
    # texts with many copies: the broadcast has at most MOST_COPIED rows, as each stands for a share of all rows
    copied = (texts.groupBy(F.md5("text").alias("md5")).agg(F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("original"))
              .filter((F.col("rows") > 1) & (F.col("rows") * MOST_COPIED >= F.lit(texts.count()))).drop("rows").checkpoint())
    is_copy = (F.md5("text") == F.col("md5")) & (F.col("doc_id") > F.col("original"))

    anchors = texts.join(F.broadcast(copied), is_copy, "left_anti").mapInArrow(
        _anchors, "anchor long, around long, doc_id long, version long, start long, many int").repartition(parts, "anchor")
    alike = Window.partitionBy("anchor", "around").orderBy("doc_id", "version", "start")
    earliest = F.col("turn") == 1
    folder = new_run_dir(spark, "repeated-text")
    (anchors.withColumn("turn", F.rank().over(alike))
     .withColumn("occurrences", F.count(F.when(earliest, 1)).over(Window.partitionBy("anchor")))
     .filter(~earliest | (F.col("occurrences") > 1))
     .repartition(parts, "doc_id").groupBy("doc_id", "version")
     .agg(F.collect_list(F.when(earliest, F.struct("anchor", "occurrences", "start", "many"))).alias("places"),
          F.collect_list(F.when(~earliest, F.struct(
              F.col("start").alias("first"), (F.col("start") + F.col("many") + (LENGTH - 1)).alias("last")
          ))).alias("repeats"))
     .write.parquet(folder))
    places = spark.read.parquet(folder)

    texts = texts.repartition(parts, "doc_id")  # the same columns are read of it below, so it is shuffled once
    placed = _join_by_document(texts, places.filter(F.size("places") > 0).drop("repeats"), "inner")
    around = (placed.mapInArrow(_surroundings, "anchor long, doc_id long, version long, start long, bytes binary")
              .repartition(parts, "anchor").sortWithinPartitions("anchor", "doc_id", "version", "start"))
    spans = around.mapInArrow(_removed, "doc_id long, version long, first long, last long")
    frequent = placed.filter(F.exists("places", lambda place: place["occurrences"] > GROUP_LIMIT))
    strings = frequent.mapInArrow(_digests, "digest binary, doc_id long, version long, start long")
    earliest = strings.groupBy("digest").agg(F.min(F.struct("doc_id", "version", "start")).alias("low"))
    later = strings.join(earliest, "digest").filter(
        F.struct("doc_id", "version", "start") > F.col("low"))
    spans = spans.union(later.select("doc_id", "version", F.col("start").alias("first"),
                                     (F.col("start") + LENGTH).alias("last")))
    spans = spans.groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))
    none = F.array().cast("array<struct<first:bigint,last:bigint>>")
    found = _join_by_document(_join_by_document(texts, places.drop("places"), "left"), spans, "left")
    return (found.join(F.broadcast(copied), is_copy, "left")
            .select("doc_id", "text", F.col("md5").isNotNull().alias("copy"),
                    F.concat(F.coalesce("repeats", none), F.coalesce("spans", none)).alias("spans"))
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                              "kept_sha256 string, kept binary"))
