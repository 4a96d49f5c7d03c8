"""Repair of broken chat transcripts: the cheapest edits after which the roles alternate again.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn is kept, given the other role, or deleted, and empty turns may be
inserted; :func:`cheapest_edits` finds the cheapest such edits by iterative-deepening A*.

Conversations are cut into blocks of consecutive turns, so one that holds a large share of all rows
is searched by many tasks. A block inside a longer conversation is solved once for every role that
may come before it and after it, and :func:`_chain_blocks` then picks the cheapest chain of
solutions, reading only their costs.
"""

from __future__ import annotations

import hashlib
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chainlens.llm.common import as_batches, batch_rows, shuffle_partitions, stored

#: Costs of the edits. An undeleted turn that breaks off adds the last one.
RENAME, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
#: Turns per block, as a power of two.
BLOCK_BITS = 7
#: What may stand first, and what may follow what, by the first letters of the roles.
LEGAL = {"s", "u", "su", "ua", "au"}
FULL_ROLE = {"u": "user", "a": "assistant"}
FOUND = -1

_OPTION = pa.struct([("entry", pa.string()), ("leaving", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
                     ("fates", pa.list_(pa.string()))])
_SOLVED = pa.schema([
    ("conv_id", pa.int64()), ("block", pa.int64()), ("places", pa.list_(pa.int64())), ("head", pa.string()),
    ("tail", pa.string()), ("illegal", pa.int64()), ("options", pa.list_(_OPTION))])
_PLACED = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("place", pa.int32())])
_DIGEST = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])


class Turn(NamedTuple):
    """What the search sees of a turn: its role's first letter, and its fault if it has one."""

    initial: str
    fault: str | None = None

    @property
    def must_go(self) -> bool:
        return self.fault in ("blank", "duplicate")


def _wanted(last: str) -> str:
    """The role that an inserted or renamed turn takes after ``last`` (empty at the start)."""
    return "a" if last == "u" else "u"


def cheapest_edits(turns: list[Turn], before: str = "", after: tuple[str, ...] = ("", "a"),
                   closing: bool = True) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: (D)elete, (I)nsert, (K)eep and (R)ename, in order.

    Of equally cheap ones the first in ASCII order wins. ``before`` is the role letter that comes
    before the turns, ``after`` holds those that the result may end on, and turns may be inserted
    behind the last one only if ``closing``.

    Depth-first search tries the edits in ASCII order under a cost bound, which then rises to the
    least cost that exceeded it. The first accepted path is therefore the answer. What a failed
    state still needs at least is remembered, so no state is searched twice under the same bound.
    """
    n, end = len(turns), "a" if "a" in after else "u"
    # Least cost of turns i.. by themselves: forced deletions, broken-off turns, and one for each illegal
    # neighbourhood of the others, since an edit of cost 2 mends at most two of them.
    least, head = [0] * (n + 1), [""] * (n + 1)
    for i in reversed(range(n)):
        turn, follower = turns[i], head[i + 1]
        if turn.must_go:
            least[i], head[i] = least[i + 1] + DELETE, follower
        else:
            fits = turn.initial + follower in LEGAL if follower else turn.initial == end
            least[i] = least[i + 1] + (BROKEN_OFF if turn.fault else 0) + (not fits)
            head[i] = turn.initial or "?"
    needed: dict[tuple[int, str], int] = {}
    path: list[str] = []

    def visit(i: int, last: str, bound: int, inserts: int | None = None) -> int:
        fits = last + head[i] in LEGAL if head[i] else last in after
        need = max(least[i] + (not fits), needed.get((i, last), 0))
        if need > bound:
            return need
        if i == n and last in after:
            return FOUND
        fresh = inserts is None
        if fresh:  # more inserts in a row only lead back to the same role
            inserts = 2 if last in ("", "s") else 1
        need = 4 * (n + 2) * DELETE
        steps = []
        if i < n:
            steps.append(("D", i + 1, last, DELETE, None))
        if inserts and (i < n or closing):
            steps.append(("I", i, _wanted(last), INSERT, inserts - 1))
        if i < n and not turns[i].must_go:
            extra = BROKEN_OFF if turns[i].fault else 0
            if last + turns[i].initial in LEGAL and turns[i].initial:
                steps.append(("K", i + 1, turns[i].initial, extra, None))
            steps.append(("R", i + 1, _wanted(last), RENAME + extra, None))
        for letter, at, role, cost, left in steps:
            path.append(letter)
            rest = visit(at, role, bound - cost, left)
            if rest == FOUND:
                return FOUND
            path.pop()
            need = min(need, rest + cost)
        if fresh:
            needed[i, last] = need
        return need

    bound = 0
    while (found := visit(0, before, bound)) != FOUND:
        bound = found
    return bound, "".join(path)


def fates(turns: list[Turn], before: str, audit: str) -> list[str]:
    """What becomes of each turn under ``audit``: ``k`` kept, ``U`` or ``A`` renamed, nothing deleted.

    Small letters ``u`` and ``a`` beside it are the turns inserted there.
    """
    out, now, last = [], "", before
    turns_left = iter(turns)
    for letter in audit:
        if letter == "I":
            last = _wanted(last)
            now += last
            continue
        turn = next(turns_left)
        if letter == "K":
            last, now = turn.initial, now + "k"
        elif letter == "R":
            last = _wanted(last)
            now += last.upper()
        out.append(now)
        now = ""
    out[-1] += now
    return out


def _through(turns: list[Turn], before: str, leaving: str) -> tuple[int, str] | None:
    """The cheapest edits of a block between ``before`` and ``leaving``, None where there are none."""
    n = len(turns)
    if leaving in ("u", "a"):
        return cheapest_edits(turns, before, (leaving,), closing=False)
    if before == leaving:
        return n * DELETE, "D" * n
    if before == "" and leaving == "s":  # keep one system turn, delete all others
        kept = [(bool(t.fault), -i) for i, t in enumerate(turns) if t.initial == "s" and not t.must_go]
        if kept:
            broken, i = min(kept)
            return (n - 1) * DELETE + broken * BROKEN_OFF, "D" * -i + "K" + "D" * (n - 1 + i)
    return None


def _solve(conv_id, block, rows, is_first, is_last):
    turns = [Turn(r["initial"], r["fault"]) for r in rows]
    options = []
    for before in ("",) if is_first else ("", "s", "u", "a"):
        for leaving in ("end",) if is_last else ("", "s", "u", "a"):
            edits = cheapest_edits(turns, before) if is_last else _through(turns, before, leaving)
            if edits:
                options.append({"entry": before, "leaving": leaving, "cost": edits[0], "audit": edits[1],
                                "fates": fates(turns, before, edits[1])})
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (conv_id, block, [r["at"] for r in rows], turns[0].initial, turns[-1].initial, illegal,
            sorted(options, key=lambda o: o["audit"]))


def _solve_blocks(batches):
    return as_batches((_solve(*row) for row in batch_rows(batches)), _SOLVED)


def _chain(conv_id, blocks):
    """Pick one solution of every block of a conversation, given as its place among the ``options``.

    Options lie in the order of their letters, so ranks stand for the letters chosen so far.
    """
    reached, numbers, choices = {"": (0, 0)}, [], []
    for _, block, options in blocks:
        best = {}
        for place, o in enumerate(options):
            if o["entry"] in reached:
                cost, rank = reached[o["entry"]]
                way = (cost + o["cost"], rank, place, o["entry"])
                best[o["leaving"]] = min(best.get(o["leaving"], way), way)
        ranked = sorted(best, key=lambda role: best[role][1:3])
        reached = {role: (best[role][0], rank) for rank, role in enumerate(ranked)}
        numbers.append(block)
        choices.append({role: way[2:] for role, way in best.items()})
    role, places = "end", []
    for choice in reversed(choices):
        place, role = choice[role]
        places.append(place)
    return zip([conv_id] * len(numbers), numbers, reversed(places))


def _chain_blocks(batches):
    """The blocks of a conversation arrive in order, with costs and roles but without their edits."""
    chains = (_chain(conv_id, rows) for conv_id, rows in groupby(batch_rows(batches), key=lambda row: row[0]))
    return as_batches((link for chain in chains for link in chain), _PLACED)


class Repair(NamedTuple):
    """``report``: one row per conversation. ``turns``: the repaired conversations, ordered by ``place``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of all conversations and mend them with the cheapest edits.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are taken by
    ``turn``, nulls first, then by role and text. A null role or text counts as one space. Rows
    without a ``conv_id`` form one conversation. An empty table gives two empty results.

    The report has, for each ``conv_id``: ``gaps`` (missing turn numbers between the first and last),
    the number of turns whose first fault is ``blank`` (no visible character), ``duplicate`` (role
    and text seen earlier in the conversation) or ``truncated`` (it ends on none of ``.!?``),
    ``illegal`` neighbours by role, the ``cost`` of the cheapest edits and their letters, ``audit``.

    The repaired turns have ``conv_id, place, role, text``, ``place`` being a struct to sort by.
    """
    spark = turns.sparkSession
    order = ["conv_id", "turn", "role", "text"]
    rows = stored(
        turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
        .repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()),
        "conversation-turns",
    )
    seen = rows.select("conv_id", "turn", "role", "at", F.sha2("text", 256).alias("digest"),
                       F.col("text").rlike(r"[^\x20\x09-\x0D]").alias("visible"),
                       F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("complete"))
    # a join on the row number, not on role and text: a turn repeated a million times is no hot key
    first = seen.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_new"))
    fault = (F.when(~F.col("visible"), "blank").when(F.col("is_new").isNull(), "duplicate").when(~F.col("complete"), "truncated"))
    marked = stored(
        seen.join(first, "at", "left").select(
            "conv_id", "turn", "at", F.shiftright("at", BLOCK_BITS).alias("block"), F.substring("role", 1, 1).alias("initial"),
            fault.alias("fault")),
        "conversation-faults",
    )
    numbers = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.min("block").alias("first_block"), F.max("block").alias("last_block"),
    )
    blocks = marked.groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("turns"))  # at most 2**BLOCK_BITS rows
    solved = stored(
        blocks.join(numbers, blocks["conv_id"].eqNullSafe(numbers["conv_id"])).select(
            blocks["conv_id"], "block", "turns", (F.col("block") == F.col("first_block")).alias("is_first"),
            (F.col("block") == F.col("last_block")).alias("is_last"))
        .mapInArrow(_solve_blocks, from_arrow_schema(_SOLVED)),
        "conversation-edits",
    )
    chosen = _chosen(solved, numbers)
    fate = (
        chosen.select(F.explode(F.arrays_zip("places", "edits.fates")).alias("f"))
        .select(F.col("f.places").alias("at"), F.posexplode(F.split("f.fates", "")).alias("step", "letter"))
    )
    letter = F.col("letter")
    repaired = rows.join(fate.where("letter != ''"), "at").select(
        "conv_id", F.struct("at", "step").alias("place"),
        F.when(letter == "k", F.col("role")).when(F.lower(letter) == "u", "user").otherwise("assistant").alias("role"),
        F.when(letter.isin("k", "U", "A"), F.col("text")).otherwise("").alias("text"),
    )
    return Repair(_report(chosen, numbers), repaired)


def _report(chosen: DataFrame, numbers: DataFrame) -> DataFrame:
    parts = chosen.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("block", "head", "tail", "edits.audit"))).alias("parts"),
        F.sum("illegal").alias("inside"), F.sum("edits.cost").alias("cost"))
    seams = F.zip_with(F.slice("parts", 2, F.size("parts")), "parts", lambda b, a: F.concat(a["tail"], b["head"]))
    broken = F.filter(seams, lambda pair: ~pair.isin("su", "ua", "au"))  # the last part has no follower: null
    return numbers.join(parts, numbers["conv_id"].eqNullSafe(parts["conv_id"])).select(
        numbers["conv_id"], "gaps", "blank", "duplicate", "truncated", (F.col("inside") + F.size(broken)).alias("illegal"),
        "cost", F.array_join("parts.audit", "").alias("audit"))


def _chosen(solved: DataFrame, numbers: DataFrame) -> DataFrame:
    """The option taken in each block: the only one, or its link in the cheapest chain of blocks."""
    spark = solved.sparkSession
    long = numbers.where("first_block < last_block").select("conv_id")
    costs = solved.select("conv_id", "block", F.transform("options", lambda o: F.struct(o["entry"], o["leaving"], o["cost"])).alias("options"))
    places = (
        costs.join(long, costs["conv_id"].eqNullSafe(long["conv_id"]), "left_semi")
        .repartition(shuffle_partitions(spark), "conv_id").sortWithinPartitions("conv_id", "block")
        .mapInArrow(_chain_blocks, from_arrow_schema(_PLACED))
    )
    link = solved["conv_id"].eqNullSafe(places["conv_id"]) & (solved["block"] == places["block"])
    return solved.join(places, link, "left").select(
        solved["conv_id"], solved["block"], "places", "head", "tail", "illegal",
        F.get("options", F.coalesce("place", F.lit(0))).alias("edits"))


def _digest(conv_id, rows):
    digest = hashlib.sha256()
    for n, (_, role, text) in enumerate(rows):
        digest.update(("\n" * (n > 0) + f"{role}:{text}").encode())
    return conv_id, digest.hexdigest()


def _digest_turns(batches):
    conversations = groupby(batch_rows(batches), key=lambda row: row[0])
    return as_batches((_digest(*conversation) for conversation in conversations), _DIGEST)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as lines of ``role:text``: ``conv_id, sha256``.

    A digest can't be split over tasks, so each conversation streams through one, a batch at a time.
    """
    return (
        turns.repartition(shuffle_partitions(turns.sparkSession), "conv_id").sortWithinPartitions("conv_id", "place")
        .select("conv_id", "role", "text").mapInArrow(_digest_turns, from_arrow_schema(_DIGEST))
    )
