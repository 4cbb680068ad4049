"""Conversation repair against a shortest-path search over all edits."""

import heapq
import random

from fleetrisk.llm.conversation_repair import cheapest_edits, edited_turns, repair_conversations

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def search(kinds):
    """Cost and edits of the cheapest repair, of equal ones the first as text."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(kinds) and state in (0, 3):
            return cost, audit
        for role in "ua":
            after = NEXT.get((state, role))
            if after is not None:
                heapq.heappush(heap, (cost + 2, audit + "I", at, after))
                if at < len(kinds) and kinds[at] < 8:
                    heapq.heappush(heap, (cost + 2 + kinds[at] % 2, audit + "R", at + 1, after))
        if at < len(kinds):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            after = NEXT.get((state, "sua "[kinds[at] // 2])) if kinds[at] < 8 else None
            if after is not None:
                heapq.heappush(heap, (cost + kinds[at] % 2, audit + "K", at + 1, after))


def test_cheapest_edits_equal_search():
    make = random.Random(2)
    for count in [*range(12), 60] * 60:
        kinds = bytes(make.choices(range(9), k=count))
        cost, edits = cheapest_edits(kinds)
        assert (cost, "".join(edits)) == search(kinds)
        assert len(edited_turns(kinds, edits)) == sum(len(e) - e.count("D") for e in edits)


def test_repaired_conversations(spark):
    # made-up conversations with planted faults
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),      # whole
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "assistant", "Because"),           # copy, gaps, cut off
        (3, None, "user", "First."), (3, 5, "user", None), (3, 6, "tool", "Out."),                # blank, other role
        (4, 1, None, None), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, at int, said string")
    report, repaired = repair_conversations(turns, spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 9)], "conv_id long"))
    assert {tuple(r) for r in report.collect()} == {
        (1, 0, 0, 0, 0, 0, 0, "KKK"), (2, 2, 0, 1, 1, 1, 4, "KDK"), (3, 0, 1, 0, 0, 2, 5, "KDR"),
        (4, 0, 1, 0, 0, 0, 3, "D"), (9, 0, 0, 0, 0, 0, 0, "")}
    assert sorted(tuple(r) for r in repaired.collect()) == [
        (1, 1, "system", "Be brief."), (1, 2, "user", "Hi."), (1, 3, "assistant", "Hello!"),
        (2, 1, "user", "Why?"), (2, 2, "assistant", "Because"), (3, 1, "user", "First."), (3, 2, "assistant", "Out.")]
    report, repaired = repair_conversations(turns.limit(0))
    assert report.count() == repaired.count() == 0


def test_very_long_conversation(spark):
    turns = spark.createDataFrame([(1, k, "user", "x" * 500 + f"{k}.") for k in range(3000)],
                                  "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(turns)
    # every second turn becomes the assistant's
    assert [(r.cost, r.audit) for r in report.collect()] == [(3000, "KR" * 1500)]
    assert repaired.filter("role = 'assistant'").count() == 1500
