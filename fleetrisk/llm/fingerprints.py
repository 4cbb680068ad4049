"""Near-duplicate texts by 64-bit fingerprints that differ in few bits.

Similar fingerprints are found around anchors, the words of a covering code. Of the two halves of a
fingerprint (31 bits each; two bits are left over) one differs in at most one bit if all 64 differ in at
most three. The Hamming code of 31 bits has a word within one bit of every half. So two similar
fingerprints meet at that word of one of them if each is sent to every code word within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm import text
from fleetrisk.llm.graph import connected_components
from fleetrisk.sources.tables import scratch_root

SEED = 42
WIDTH = 3
# Fingerprints of an anchor that one task compares; larger anchors are dealt out in pairs of blocks.
BLOCK = 20_000
_BITS = 31


def fingerprint(words: list[bytes]) -> int:
    """Bits that are set in over half the hashes of all runs of three words; zero without words."""
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    width = min(WIDTH, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:].tolist())), "<u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):  # a byte for each bit
        part = hashes[first:first + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 64):
            part = batch.slice(k, 64)
            prints = [fingerprint(t.lower().split() if t else []) for t in part["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])


def _syndromes(halves: np.ndarray) -> np.ndarray:
    """Position (1 to 31) of the bit in which each half differs from its code word; 0 if it is one."""
    found = np.zeros(len(halves), np.uint64)
    for k in range(_BITS):
        found ^= (halves >> np.uint64(k) & np.uint64(1)) * np.uint64(k + 1)
    return found.astype(np.int64)


# By syndrome: what turns a half into each code word within two bits of it.
_TO_ANCHORS = [np.array([sum(1 << (k - 1) for k in flips) for size in range(3)
                         for flips in combinations(range(1, _BITS + 1), size)
                         if np.bitwise_xor.reduce(np.array(flips, np.int64), initial=0) == syndrome], np.uint64)
               for syndrome in range(_BITS + 1)]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each fingerprint to the anchors near its halves."""
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        for side in range(2):
            halves = prints >> np.uint64(side * _BITS) & np.uint64((1 << _BITS) - 1)
            syndromes = _syndromes(halves)
            for syndrome in np.unique(syndromes).tolist():
                rows = np.flatnonzero(syndromes == syndrome)
                near = halves[rows][:, None] ^ _TO_ANCHORS[syndrome][None, :]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((near.ravel() | np.uint64(side << _BITS)).view(np.int64)),
                     pa.array(np.repeat(prints[rows], near.shape[1]).view(np.int64))], ["anchor", "print"])


def _groups(prints: np.ndarray, most: int) -> np.ndarray:
    """For each of some distinct fingerprints, the place of one that links of `most` bits lead to.

    What is reached is taken out, so that copies of one text aren't all compared with each other.
    """
    root = np.arange(len(prints))
    left = np.arange(len(prints))
    while len(left):
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            near = np.bitwise_count(prints[left] ^ prints[waiting.pop()]) <= most
            if near.any():
                root[left[near]] = first
                waiting += left[near].tolist()
                left = left[~near]
    return root


def _linked(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join what is similar in each group; the rows of a group follow one another."""
    rest = np.zeros((4, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1
        edges = np.concatenate(([0], edges, [rows.shape[1]]))
        sizes = np.diff(edges)
        prints = rows[3].view(np.uint64)
        a, b = [], []
        two = edges[:-1][sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most]
        a.append(prints[two]), b.append(prints[two + 1])
        for first, size in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            members = prints[first:first + size]
            root = _groups(members, most)
            joined = np.flatnonzero(root != np.arange(size))
            a.append(members[root[joined]]), b.append(members[joined])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    for batch in batches:
        rows = np.hstack([rest, np.vstack([batch[c].to_numpy() for c in ("anchor", "low", "high", "print")])])
        if not rows.shape[1]:
            continue
        last = int(np.argmax((rows[:3] == rows[:3, -1:]).all(axis=0)))  # the last group may go on
        rest = rows[:, last:]
        if last:
            yield links(rows[:, :last])
    if rest.shape[1]:
        yield links(rest)


def similar_fingerprints(documents: DataFrame, most: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most `most` bits (up to three).

    A text's words are runs of characters other than ASCII white space, letters A-Z in lower case. A bit
    of the fingerprint is 1 if it is set in over half the XXH64 hashes of the text's runs of three words,
    repeats included; shorter texts count as one run. Null texts and texts without words have the fingerprint
    zero, which is linked like any other.

    Returns per row of `documents` (doc_id, text; other columns are ignored): doc_id, fingerprint (16
    hexadecimal digits) and component_id (smallest doc_id that links lead to, itself included; null ids
    are passed over). Rows that repeat a doc_id are judged one by one. An empty table gives an empty result.

    Equal fingerprints are compared as one. Of an anchor with more than `BLOCK` fingerprints every two blocks
    are compared in a task of their own, so no link is lost and no task holds more than two blocks.
    """
    if not 0 <= most <= 3:
        raise ValueError("fingerprints that differ in more than three bits may share no anchor")
    scratch_root(documents.sparkSession)
    text.bound_batches(documents.sparkSession)
    printed = documents.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, print long").checkpoint()
    distinct = printed.groupBy("print").agg(F.min("doc_id").alias("doc_id")).checkpoint()

    placed = distinct.select("print").mapInArrow(_anchors, "anchor long, print long")
    company = placed.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("print"), blocks)
    met = (placed.join(company, "anchor")
           .select("anchor", "print", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
           .select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print"))
    keys = ["anchor", "low", "high"]
    links = met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _linked(batches, most), "a long, b long")

    components = connected_components(links).withColumnRenamed("node", "print")
    named = distinct.join(components, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(smallest, "component").select("print", "component_id")
    return printed.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
