"""Chat formatting, nearest neighbours and web archives."""

import hashlib
import io
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetrisk.llm import nearest
from fleetrisk.llm.nearest import nearest_neighbours
from fleetrisk.llm.reply_trees import best_conversations, format_turns, read_turns, turns_as_replies, unescape
from fleetrisk.llm.web_archive import archive_pages, zip_members


@pytest.mark.parametrize("text", ["", "\\", "### user: hi</turn>\n", "a\\### b", "<\\/turn></turn>", "####", "é\n\n"])
def test_formatting_is_reversible(text):
    turns = [("user", text), ("odd: role\\", text), ("assistant", text)]
    formatted, learn = format_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in learn] == [text]


def test_best_paths_of_reply_trees(spark):
    # made-up tree: 1 -> (2 -> 4, 3), a missing parent, a cycle, and a message without a tree
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 5.0),
            (1, 4, 2, "user", None, 2.0), (2, 7, 99, None, "root", None), (3, 1, 2, "user", "x", 0.0),
            (3, 2, 1, "user", "y", 0.0), (None, 1, None, "user", "z", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    told = {(r.tree_id, r.leaf_id): (r.branch, read_turns(r.formatted)) for r in best_conversations(messages).collect()}
    assert told == {(1, 3): (1, [("user", "q"), ("assistant", "b")]),
                    (1, 4): (2, [("user", "q"), ("assistant", "a"), ("user", "")]), (2, 7): (1, [("", "root")])}
    assert {r.leaf_id for r in best_conversations(messages, branches=1).collect()} == {3, 7}
    assert best_conversations(messages.limit(0)).count() == 0


def test_plain_conversations_keep_all_turns(spark):
    turns = spark.createDataFrame([(5, k, "user", f"t{k}") for k in range(37)], "conv_id long, turn long, role string, text string")
    told = best_conversations(turns_as_replies(turns)).collect()
    assert [t for r in told for _, t in read_turns(r.formatted)] == [f"t{k}" for k in range(37)]


def test_nearest_neighbours_recall(spark):
    make = np.random.default_rng(3)
    vectors = np.vstack([make.standard_normal((1500, 24)), np.ones((300, 24))])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [
        (9000, None), (9100, [0.0] * 24), (9200, [float("nan")] * 24), (9300, [1.0, None]), (9400, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 1800, 100):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        distance[query] = np.inf
        order = np.lexsort((np.arange(1800), distance))[:10]
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert np.allclose([r[2] for r in mine], distance[[r[1] for r in mine]])
        hits += len({r[1] for r in mine} & set(order.tolist()))
        if query >= 1500:
            assert [r[1] for r in mine] == order.tolist()
    assert hits >= 0.95 * 180
    assert {r.query_id for r in got} == set(range(0, 1800, 100))
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_count_once(spark):
    rows = [(k, [1.0 * k, 1.0]) for k in range(12)] + [(0, [0.0, 1.0])] * 2 + [(3, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(k, k) for k in range(1, 11)]


def test_archived_pages_come_back(spark):
    long = "<p>é</p>" * 200
    html = {1: long, 2: "short", 3: "short", 4: None, 5: long, 6: "", 7: long, 8: "x" * 300_000}
    pages = spark.createDataFrame([(k, None if k == 2 else f"http://a.example/\n{k}", t) for k, t in html.items()],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in archive_pages(pages).collect()}
    for k, text in html.items():
        payload = (text or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = k in (1, 5)
        assert (got[k].record_type, got[k].refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert got[k].payload == (None if revisit else payload)
    assert archive_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [1 << 31, 10])
def test_zip_directory_in_both_forms(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1 if limit == 10 else 65_535)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"a comment"
        package.writestr("one", b"1" * 50)
        package.writestr("packed", b"0" * 50, zipfile.ZIP_DEFLATED)
        package.writestr("folder/two", b"2" * 70)
    data = out.getvalue()
    members = zip_members(lambda at, count: data[at:at + count], len(data))
    assert {name: data[at:at + count] for name, (at, count) in members.items()} == {"one": b"1" * 50, "folder/two": b"2" * 70}


def test_queries_visit_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 150)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 10)
    make = np.random.default_rng(5)
    centres = 40 * make.standard_normal((12, 16))
    vectors = np.vstack([centres[np.arange(2400) % 12] + make.standard_normal((2400, 16)), np.tile(centres[:1], (800, 1))])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    visits, visited = [], nearest._visited
    monkeypatch.setattr(nearest, "_visited", lambda asked, dealt, k: (visits.append(asked.count()), visited(asked, dealt, k))[1])
    got = nearest_neighbours(table, F.col("vec_id") % 40 == 0).collect()
    hits = 0
    for query in range(0, 3200, 40):
        distance = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        distance[query] = np.inf
        order = np.lexsort((np.arange(3200), distance))[:10].tolist()
        mine = [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)]
        hits += len(set(mine) & set(order))
        assert query < 2400 or mine == order
    assert hits >= 0.95 * 800
    assert len(visits) == 2 and sum(visits) < 80 * 8  # of 16 blocks or more
