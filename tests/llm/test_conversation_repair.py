"""Conversation repair against a shortest-path search over all edits, on transcripts made up here."""

import hashlib
import heapq
import random

from chainlens.llm.conversation_repair import Turn, cheapest_edits, repair_conversations, transcript_digests

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def shortest(turns):
    """Cheapest edits by plain uniform-cost search, ties to the first letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", i, wanted))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last))
            if not turns[i].must_go:
                extra = turns[i].fault == "truncated"
                heapq.heappush(heap, (cost + extra + 2, audit + "R", i + 1, wanted))
                if last + turns[i].initial in ("s", "u", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, turns[i].initial))


def drawn(rng, n):
    faults = (None, None, None, "blank", "duplicate", "truncated")
    return [Turn(rng.choice("uuuaaasx"), rng.choice(faults)) for _ in range(n)]


def test_search_finds_the_first_of_the_cheapest_edits():
    rng = random.Random(4)
    for n in range(40):
        for _ in range(15):
            turns = drawn(rng, n)
            assert cheapest_edits(turns) == shortest(turns)


def rows_of(conv_id, turns):
    return [(conv_id, i, role, text, None) for i, (role, text) in enumerate(turns)]


def test_faults_and_edits(spark):
    rows = [
        *rows_of(1, [("user", "Hi."), ("assistant", "Yes?")]),
        *rows_of(2, [("system", "Be kind."), ("user", "One."), ("user", "One."), ("assistant", " \t"), ("assistant", "no end")]),
        *rows_of(3, [(None, None)]),
        (4, None, "user", "a.", "x"), (4, 7, "user", "b.", "x"), (4, 9, "assistant", "c. " + "long " * 50_000, "x"),
        (None, 0, "assistant", "Nameless.", "x"),
    ]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: tuple(r)[1:] for r in repair.report.collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (0, 1, 1, 1, 2, 7, "KKDDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (1, 0, 0, 1, 1, 3, "KIKK"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    turns = [(r.conv_id, r.role, r.text[:5]) for r in repair.turns.orderBy("conv_id", "place").collect()]
    assert turns == [
        (None, "user", ""), (None, "assistant", "Namel"), (1, "user", "Hi."), (1, "assistant", "Yes?"),
        (2, "system", "Be ki"), (2, "user", "One."), (2, "assistant", "no en"),
        (4, "user", "a."), (4, "assistant", ""), (4, "user", "b."), (4, "assistant", "c. lo"),
    ]
    digests = dict(map(tuple, transcript_digests(repair.turns).collect()))
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Yes?").hexdigest() and 3 not in digests


def test_long_conversations_are_solved_in_blocks(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for conv_id in range(4):
        turns = [Turn(t.initial, t.fault if t.fault == "truncated" else None) for t in drawn(rng, 400)]
        expected[conv_id] = shortest(turns)
        names = {"u": "user", "a": "assistant", "s": "system", "x": "x"}
        rows += rows_of(conv_id, [(names[t.initial], f"{i}" + "." * (t.fault is None)) for i, t in enumerate(turns)])
    report = repair_conversations(spark.createDataFrame(rows, SCHEMA)).report
    assert {r.conv_id: (r.cost, r.audit) for r in report.collect()} == expected


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.report.collect() == [] and repair.turns.collect() == []
