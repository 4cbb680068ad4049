"""Prefix trees and fingerprints against plain versions on small rows that the tests build."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from fleetrisk.llm import fingerprints
from fleetrisk.llm.fingerprints import fingerprint, similar_fingerprints
from fleetrisk.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth int, keys string"


def plain_tree(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, sums = set(), {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(sums[c][0] for c in children[node]) or 1
        saved = sum(sums[c][1] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        sums[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_prefix_tree_equals_plain_one(spark):
    # made-up turns: copies, long private tails, two long conversations that part late, and odd rows
    make, said = random.Random(4), {}
    for conv in range(-5, 200_000, 2500):
        said[conv] = [(make.choice(["user", "assistant"]), make.choice(["a", "bb", "é"])) for _ in range(make.randint(1, 6))]
    said[1], said[70_001] = [[("user", "same")] * 9 + [("user", end)] * 15 for end in ("x", "y")]
    said[2] = [("user", "x" * 100_000)] + [("", "")] * 3
    rows = [(c, k, role or None, text or None, 0, "") for c, turns in said.items() for k, (role, text) in enumerate(turns)]
    rows += [(3, None, "user", "first", 0, ""), (3, 1, "user", "b", 0, ""), (3, 1, "user", "a", 0, ""),
             (None, 1, "user", "lost", 0, "")]
    said[3] = [("user", "first"), ("user", "a"), ("user", "b")]
    said[4] = []
    turns = spark.createDataFrame(rows, TURNS)
    got = prefix_tree(turns, spark.createDataFrame([(c,) for c in said], "conv_id long")).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_tree(said)
    del said[4]
    assert {tuple(r) for r in prefix_tree(turns).collect()} == plain_tree(said)
    assert prefix_tree(turns.limit(0)).count() == 0


def test_fingerprint_bits():
    words = ["one", "two", "three", "four", "five"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(3)]
    assert fingerprint([w.encode() for w in words]) == sum(
        1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert fingerprint([b"one", b"two"]) == xxhash.xxh64_intdigest("one two", 42)
    assert fingerprint([]) == 0


def test_every_half_has_an_anchor_within_one_bit():
    halves = np.random.default_rng(1).integers(0, 1 << 31, 500).astype(np.uint64)
    for half, syndrome in zip(halves, fingerprints._syndromes(halves)):
        near = half ^ fingerprints._TO_ANCHORS[syndrome]
        assert not fingerprints._syndromes(near).any()
        assert np.bitwise_count(near ^ half).min() <= 1 and np.bitwise_count(near ^ half).max() <= 2


@pytest.mark.parametrize("block", [20_000, 7])
def test_similar_fingerprints_equal_all_pairs(spark, monkeypatch, block):
    """The texts' hashes are replaced by planted fingerprints: chains, a dense ball and lone ones."""
    def read(batches):
        for batch in batches:
            prints = np.array([int(t) for t in batch["text"].to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "print"])

    make = random.Random(8)
    planted = [make.getrandbits(64) for _ in range(200)]
    for origin in planted[:60]:
        chain = origin
        for _ in range(4):
            for bit in make.sample(range(64), make.randint(0, 4)):
                chain ^= 1 << bit
            planted.append(chain)
    planted += [planted[0] ^ sum(1 << b for b in make.sample(range(12), make.randint(0, 5))) for _ in range(300)]
    rows = spark.createDataFrame([(i, str(p)) for i, p in enumerate(planted)], "doc_id long, text string")
    monkeypatch.setattr(fingerprints, "BLOCK", block)
    monkeypatch.setattr(fingerprints, "_fingerprints", read)
    prints, component = np.array(planted, np.uint64), list(range(len(planted)))
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 3) for p in prints]
    for _ in planted:
        lower = [min(component[j] for j in js) for js in near]
        if lower == component:
            break
        component = lower
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(rows).collect()}
    assert got == {i: (f"{p:016x}", component[i]) for i, p in enumerate(planted)}


def test_similar_fingerprints_of_odd_rows(spark):
    long = "many words stand here " * 20_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (None, "two words", "x"), (5, "TWO\twords", "x"), (6, long, "x"),
            (7, long, "x"), (7, long, "x"), (7, "something else entirely", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = [(r.doc_id, r.component_id) for r in similar_fingerprints(documents).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 1), (2, 1), (3, 1), (None, 5), (5, 5), (6, 6), (7, 6), (7, 6), (7, 7)], key=str)
    assert similar_fingerprints(documents.limit(0)).count() == 0
    with pytest.raises(ValueError):
        similar_fingerprints(documents, most=4)
