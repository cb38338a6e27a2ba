"""Finds what is wrong with chat conversations and the cheapest way to mend them.

A conversation is fit for training if it is empty, or turns of user and assistant
in pairs, after one system turn or none. Turns can be kept (K), given another
role (R) or deleted (D), and empty ones inserted (I); the letters in order are the
audit of a repair. The cheapest audit is found turn by turn, as the best one for
each role that the repaired turns can end with. Audits share their beginnings as
linked nodes; each node knows its ancestors 1, 2, 4, ... turns back and a rolling
hash of its letters, so of two equally cheap audits the one that comes first in
the alphabet is found by looking for the turn where they part.

Long conversations are cut into pieces: for each role before a piece and each
role after it the best audit is found on its own, and the pieces are chained the
same way.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import Steps

SPACE = " \t\n\v\f\r"
#: What the repaired turns end with: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
RENAME, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
#: Conversations with more turns are cut into pieces of PIECE turns.
LONG, PIECE = 10_000, 1_000

#: A way over one or more turns: state before, state after, cost, letters.
Way = tuple[int, int, int, str]


def other(state: int) -> int:
    """The state after a turn whose role is free: user and assistant alternate."""
    return ASSISTANT if state == USER else USER


def best_ways(ways: Iterable[Way]) -> list[Way]:
    """The cheapest way between each two states, of equal ones the first by letters."""
    best: dict[tuple[int, int], Way] = {}
    for way in sorted(ways, key=lambda w: w[2:]):
        best.setdefault(way[:2], way)
    return list(best.values())


def inserts(state: int) -> list[tuple[int, int, str]]:
    """States reached by up to two inserted turns, with cost and letters."""
    return [(state, 0, ""), (other(state), INSERT, "I"), (other(other(state)), 2 * INSERT, "II")]


@functools.cache
def turn_ways(initial: str, must_go: bool, cut_short: bool) -> list[Way]:
    """All ways over one turn, after inserted ones if need be."""
    ways = []
    for before in FOLLOWS:
        for state, cost, letters in inserts(before):
            ways.append((before, state, cost + DELETE, letters + "D"))
            if not must_go:
                cost += CUT_SHORT * cut_short
                ways.append((before, other(state), cost + RENAME, letters + "R"))
                if initial in FOLLOWS[state]:
                    ways.append((before, FOLLOWS[state][initial], cost, letters + "K"))
    return best_ways(ways)


#: Turns that are still missing at the end.
CLOSING = best_ways((s, START, cost, letters) for s in FOLLOWS for end, cost, letters in inserts(s) if end in (START, ASSISTANT))


class Audit:
    """A beginning of an audit: its last letters, linked to what came before."""

    __slots__ = ("letters", "cost", "hash", "up")
    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self, before: Audit | None = None, cost: int = 0, letters: str = ""):
        self.letters, self.cost, self.hash = letters, cost, before.hash if before else 0
        for c in letters:
            self.hash = (self.hash * self.BASE + ord(c)) % self.MODULUS
        self.up = [before] if before else []
        while self.up and len(self.up) <= len(self.up[-1].up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def parts(self) -> list[str]:
        """Letters of every step, first to last."""
        out, at = [], self
        while at.up:
            out.append(at.letters)
            at = at.up[0]
        return out[::-1]

    def sooner(self, than: Audit) -> bool:
        """Whether these letters come first in the alphabet. Both audits cover the
        same turns, so neither is the beginning of the other."""
        a, b = self, than
        for k in reversed(range(len(a.up))):
            if k < len(a.up) and a.up[k].hash != b.up[k].hash:
                a, b = a.up[k], b.up[k]
        if a.up and a.up[0] is b.up[0] and a.letters != b.letters:
            return a.letters < b.letters
        return self.parts() < than.parts()  # equal hashes of different letters


def advance(best: dict[int, Audit], ways: Iterable[Way]) -> dict[int, Audit]:
    """The best audit for each state after more turns."""
    found: dict[int, tuple[int, Audit, str]] = {}
    for before, after, cost, letters in ways:
        if before in best:
            total, known = best[before].cost + cost, found.get(after)
            if not known or total < known[0] or total == known[0] and best[before].sooner(known[1]):
                found[after] = total, best[before], letters
    return {state: Audit(audit, cost, letters) for state, (cost, audit, letters) in found.items()}


def apply(letters: str, turns: Iterable[tuple[str, str]], state: int = START) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired turns; ``state`` is what came before them."""
    turns = iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = FOLLOWS[state][role[:1]] if letter == "K" else other(state)
        yield (role if letter == "K" else ROLES[state]), text


def fault(text: str, seen: bool) -> str | None:
    """The first thing that is wrong with a turn."""
    end = text.rstrip(SPACE)[-1:]
    return "blank" if not end else "duplicate" if seen else None if end in ".!?" else "truncated"


class Piece:
    """Faults and ways of some turns in order: (turn, role, text, seen before)."""

    def __init__(self, rows: list[tuple[int | None, str, str, bool]]):
        self.faults = [fault(text, seen) for _, _, text, seen in rows]
        self.ways = [turn_ways(role[:1], f in ("blank", "duplicate"), f == "truncated") for (_, role, _, _), f in zip(rows, self.faults)]
        self.roles = [role[:1] for _, role, _, _ in rows]
        self.turns = sorted({turn for turn, *_ in rows if turn is not None})

    def counts(self) -> dict[str, int]:
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(self.roles))
        return {"illegal": illegal, **{f: self.faults.count(f) for f in ("blank", "duplicate", "truncated")}}

    def through(self, state: int) -> dict[int, Audit]:
        return functools.reduce(advance, self.ways, {state: Audit()})


def digest(lines: Iterable[tuple[str, str]]) -> str:
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in lines).encode()).hexdigest()


FOUND = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
LINES = "ARRAY<STRUCT<role: STRING, text: STRING>>"


def whole(rows: list[tuple[int | None, str, str]], with_lines: bool) -> dict:
    """Everything about a conversation that fits in a task."""
    seen, marked = set(), []
    for turn, role, text in rows:
        marked.append((turn, role, text, (role, text) in seen))
        seen.add((role, text))
    piece = Piece(marked)
    audit = advance(piece.through(START), CLOSING)[START]
    letters, t = "".join(audit.parts()), piece.turns
    lines = list(apply(letters, ((role, text) for _, role, text in rows)))
    return {
        **piece.counts(), "gaps": t[-1] - t[0] + 1 - len(t) if t else 0, "cost": audit.cost, "audit": letters, "repaired_sha256": digest(lines),
        "lines": [{"role": r, "text": x} for r, x in lines] if with_lines else None,
    }


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple]]]:
    """Conversations, one after the other, from rows that are sorted by them."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return ((key, [row[1:] for row in own]) for key, own in groupby(rows, key=lambda r: r[0]))


def in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    part: list[dict] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_pylist(part, schema)
            part = []
    yield pa.RecordBatch.from_pylist(part, schema)


def tidy(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", F.col("turn").cast("bigint"), *text)


def short_conversations(turns: DataFrame, schema: str, with_lines: bool) -> DataFrame:
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(({"conv_id": key, **whole(rows, with_lines)} for key, rows in conversations(batches)), arrow)

    result = turns.sparkSession.createDataFrame([], schema).schema
    arrow = pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in result])
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(solve, result)


ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(),
    "array<struct<role:string,text:string>>": pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])),
    "array<struct<before:int,after:int,cost:bigint,letters:string>>": pa.list_(
        pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())])
    ),
}
WAYS = "ARRAY<STRUCT<before: INT, after: INT, cost: BIGINT, letters: STRING>>"


def join_same(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """An inner join in which NULL keys are equal."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    return left.join(right, functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])).drop(*(f"_{k}" for k in keys))


def cut_long(turns: DataFrame, key: str) -> DataFrame:
    """Long conversations in pieces of neighbouring turns, in the order of ``place``."""
    same = ["conv_id", "role", "text"]
    rows = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    # NULL turns come first
    first = rows.groupBy(*same).agg(F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
    rows = join_same(rows, first, same).withColumn("seen", ~F.col("first.turn").eqNullSafe(F.col("turn"))).drop("first")
    schema = f"conv_id {key}, place BIGINT, illegal BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, n_turns BIGINT, low BIGINT, high BIGINT, opens STRING, closes STRING, ways {WAYS}, lines {LINES}"
    result = turns.sparkSession.createDataFrame([], schema).schema
    arrow = pa.schema([(f.name, ARROW[f.dataType.simpleString()]) for f in result])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        place = TaskContext.get().partitionId() << 32
        flat = ((r[0], (*r[1:4], r[5] or copy > 0)) for b in batches for r in zip(*(c.to_pylist() for c in b.columns)) for copy in range(r[4]))
        for conv_id, own in groupby(flat, key=lambda r: r[0]):
            part: list[tuple] = []
            for row in own:
                part.append(row[1])
                if len(part) == PIECE:
                    yield piece(conv_id, place, part)
                    place, part = place + 1, []
            if part:
                yield piece(conv_id, place, part)
                place += 1

    def piece(conv_id: object, place: int, rows: list[tuple]) -> dict:
        p = Piece(rows)
        ways = [
            {"before": s, "after": end, "cost": audit.cost, "letters": "".join(audit.parts())} for s in FOLLOWS for end, audit in p.through(s).items()
        ]
        return {
            "conv_id": conv_id, "place": place, **p.counts(), "n_turns": len(p.turns), "low": p.turns[0] if p.turns else None, "high": p.turns[-1] if p.turns else None,
            "opens": p.roles[0], "closes": p.roles[-1], "ways": ways, "lines": [{"role": role, "text": text} for _, role, text, _ in rows],
        }

    columns = ["conv_id", "turn", "role", "text", "copies", "seen"]
    ordered = rows.select(columns).repartitionByRange("conv_id", "turn", "role", "text").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: in_batches(pieces(batches), arrow, 1), result)


def chain(pieces: pd.DataFrame) -> pd.DataFrame:
    """The best audit of one conversation from the ways over its pieces, and the
    state before each piece with the letters that mend it."""
    pieces = pieces.sort_values("place")
    best = {START: Audit()}
    for ways in pieces["ways"]:
        best = advance(best, [(w["before"], w["after"], w["cost"], w["letters"]) for w in ways])
    audit = advance(best, CLOSING)[START]
    *letters, closing = audit.parts()
    letters[-1] += closing
    states, state = [], START
    for own, ways in zip(letters, pieces["ways"]):
        states.append(state)
        state = next((w["after"] for w in ways if (w["before"], w["letters"]) == (state, own)), state)
    known = pieces.dropna(subset=["low"])
    shared = (known["low"].iloc[1:].to_numpy() == known["high"].iloc[:-1].to_numpy()).sum()
    gaps = int(known["high"].max() - known["low"].min() + 1 - known["n_turns"].sum() + shared) if len(known) else 0
    joints = sum(a + b not in ("su", "ua", "au") for a, b in zip(pieces["closes"], pieces["opens"].iloc[1:]))
    sums = {c: int(pieces[c].sum()) for c in ("blank", "duplicate", "truncated", "illegal")}
    sums["illegal"] += joints
    steps = [{"place": int(p), "state": s, "letters": x} for p, s, x in zip(pieces["place"], states, letters)]
    return pd.DataFrame([{"conv_id": pieces["conv_id"].iloc[0], "gaps": gaps, **sums, "cost": audit.cost, "audit": "".join(audit.parts()), "steps": steps}])


def long_conversations(turns: DataFrame, key: str, steps: Steps) -> tuple[DataFrame, DataFrame]:
    """Audits of long conversations, and their repaired turns in pieces."""
    pieces = steps.cut(cut_long(turns, key))
    totals = ", ".join(f"{c} BIGINT" for c in FOUND)
    audits = steps.cut(pieces.drop("lines").groupBy("conv_id").applyInPandas(
        chain, f"conv_id {key}, {totals}, audit STRING, steps ARRAY<STRUCT<place: BIGINT, state: INT, letters: STRING>>"
    ))

    @F.arrow_udf(LINES)
    def mend(lines: pa.Array, letters: pa.Array, states: pa.Array) -> pa.Array:
        out = [
            [{"role": r, "text": t} for r, t in apply(x, ((turn["role"], turn["text"]) for turn in own), s)]
            for own, x, s in zip(lines.to_pylist(), letters.to_pylist(), states.to_pylist())
        ]
        return pa.array(out, ARROW["array<struct<role:string,text:string>>"])

    chosen = audits.select("conv_id", F.inline("steps"))
    mended = join_same(pieces.select("conv_id", "place", "lines"), chosen, ["conv_id", "place"])
    mended = mended.select("conv_id", "place", mend("lines", "letters", "state").alias("lines"))
    arrow = pa.schema([("conv_id", ARROW[key]), ("repaired_sha256", pa.string())])

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = ((key, lines) for b in batches for key, lines in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for conv_id, own in groupby(rows, key=lambda r: r[0]):
            sha, between = hashlib.sha256(), ""
            for line in (line for _, lines in own for line in lines):
                sha.update(f"{between}{line['role']}:{line['text']}".encode())
                between = "\n"
            yield {"conv_id": conv_id, "repaired_sha256": sha.hexdigest()}

    in_order = mended.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "lines")
    digests = in_order.mapInArrow(lambda batches: in_batches(hashes(batches), arrow), f"conv_id {key}, repaired_sha256 STRING")
    return join_same(audits.drop("steps"), digests, ["conv_id"]), mended


def repair(turns: DataFrame, longest: int = LONG) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation, and its turns after the cheapest repair.

    Reads conv_id, turn, role and text; turns are taken in order of turn, NULL
    first, then role and text. A NULL role or text counts as one space. Faults
    are counted by the first that applies to a turn: blank, duplicate (role and
    text came before), truncated (doesn't end in . ! or ?).

    Returns two tables. Audits: conv_id, gaps (turn numbers missing between the
    first and the last), blank, duplicate, truncated, illegal (neighbours whose roles
    don't follow each other), cost, audit and repaired_sha256 (of the repaired turns
    as ``role:text`` lines). Repaired turns: conv_id, place, position, role, text, to be
    sorted by place, then position. A conversation that is empty once repaired
    has no row there.

    Conversations of up to ``longest`` turns are mended in one task each; longer ones
    in pieces by many tasks, of which one holds no more than its audit. NULL
    ids form one conversation."""
    turns = tidy(turns)
    steps = Steps(turns.sparkSession, "conversation_repair")
    key = turns.schema["conv_id"].dataType.simpleString()
    large = steps.cut(turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > longest).select(F.col("conv_id").alias("large")))
    schema = f"conv_id {key}, " + ", ".join(f"{c} BIGINT" for c in FOUND) + f", audit STRING, repaired_sha256 STRING, lines {LINES}"
    same = F.col("conv_id").eqNullSafe(F.col("large"))
    some = large.first() is not None
    short = turns.join(large, same, "left_anti") if some else turns
    audits = short_conversations(short, schema, False).drop("lines")
    mended = short_conversations(short, schema, True).select("conv_id", F.lit(0).cast("bigint").alias("place"), "lines")
    if some:
        more, pieces = long_conversations(turns.join(large, same, "left_semi"), key, steps)
        audits, mended = audits.unionByName(more), mended.unionByName(pieces)
    return audits, mended.select("conv_id", "place", F.posexplode("lines").alias("position", "line")).select("conv_id", "place", "position", "line.*")
