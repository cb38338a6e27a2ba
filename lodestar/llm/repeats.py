"""Long passages that occur more than once in a corpus, removed exactly.

A passage is ``window`` units long: bytes or words. Every window is filed under
its anchor, the run of units with the smallest hash in it, so equal windows
share an anchor, and neighbouring windows mostly do. Only one narrow row for
each anchor is shuffled:

* an anchor seen once has no repeated window;
* where all surroundings of an anchor are equal, all its windows are repeated;
* where they differ, one text piece for each kind of surroundings is compared
  with the others of its anchor, by an index of the caller's choice;
* where an anchor has too many pieces for one task, their windows are filed
  again under longer anchors, at last under the whole window, which leaves no
  surroundings to compare.

Copies of a text therefore cost one piece, however many there are, and a passage
that stands in any number of different texts never meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import Steps

#: Windows hashed at once; also the bits that hold a place among them.
SEGMENT, PLACE = 1 << 18, np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15
#: About the most symbols of pieces that are compared together.
BATCH = 1 << 21

Symbols = np.ndarray
Match = Callable[[list[Symbols], int], list[np.ndarray]]


@cache
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2^64."""
    up, down = (np.cumprod(np.r_[1, np.full(n, b, np.uint64)].astype(np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
    return up, down


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that their upper bits can be compared."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    n = len(x) - width + 1
    rows = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    rows[: len(x)] = x
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(values: np.ndarray, window: int, k: int) -> tuple[np.ndarray, ...]:
    """For every anchor of ``k`` units in a text: its hash, the hash of its
    surroundings, and the first and last window that it stands for. ``values``
    are 64-bit hashes of the units."""
    up, down = powers(SEGMENT + window)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for at in range(0, len(values) - window + 1, SEGMENT):
        part = values[at : at + SEGMENT + window - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        grams = mixed((sums[k:] - sums[:-k]) * down[: len(sums) - k])
        places = np.arange(len(grams), dtype=np.uint64)
        place = (sliding_min((grams & ~PLACE) | places, window - k + 1) & PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        at_, shape = place[first], ((place[first] - first) << 32 | last - first).astype(np.uint64)
        around = mixed(mixed((sums[last + window] - sums[first]) * down[first]) + shape)
        found.append((grams[at_], around, first + at, last + at))
    return tuple(map(np.concatenate, zip(*found)))


def ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    """Runs of true values as (first, last)."""
    edge = np.flatnonzero(np.diff(np.r_[0, flags.astype(np.int8), 0]))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def covered(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of half-open spans; those that touch become one."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]


def row_key() -> Column:
    """Names a row by its doc_id and text; rows equal in both have equal repeats."""
    return F.xxhash64("doc_id", "text")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id, text as bytes, and row (see ``row_key``)."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), row_key().alias("row"))


def repeated_spans(
    docs: DataFrame, window: int, symbols: Callable[[bytes], Symbols], values: Callable[[Symbols], np.ndarray], match: Match, steps: Steps
) -> DataFrame:
    """For every text that holds a repeated window: row (see ``row_key``) and
    spans, the units covered by repeated windows as (from, to), unmerged.

    ``docs`` has doc_id and text. ``symbols`` splits a text into units, ``values``
    hashes them to 64 bits. ``match`` gets the pieces of whole anchors and tells
    for each window of each piece whether it occurs elsewhere among them."""
    texts = keyed_texts(docs)
    most = BATCH // (2 * window)  # pieces of one anchor; each is shorter than two windows

    def filed(parts: DataFrame, k: int) -> DataFrame:
        """Anchors of ``k`` units for the windows in ``parts`` of each text."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["row", "anchor", "around", "first", "last"]
            for b in batches:
                rows, found = [], []
                for row, text, places in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                    units = values(symbols(text.as_py()))
                    for p in places.as_py():
                        anchor, around, first, last = anchors(units[p["first"] : p["last"] + window], window, k)
                        found.append((anchor.view(np.int64), around.view(np.int64), (first + p["first"]).astype(np.int32), (last + p["first"]).astype(np.int32)))
                        rows.append(np.full(len(anchor), row, np.int64))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (rows, *zip(*found))], names)

        return parts.select("row", "text", "parts").mapInArrow(find, "row bigint, anchor bigint, around bigint, first int, last int")

    whole = F.array(F.struct(F.lit(0).alias("first"), F.lit((1 << 31) - 1 - window).alias("last")))
    parts, levels = texts.where("text IS NOT NULL").withColumn("parts", whole), []
    for k in (max(1, window // 4), window * 15 // 16, window):
        found = steps.cut(filed(parts, k))
        twice = found.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") != F.max("around")).alias("differ")).where("n > 1")
        # two plain shuffles, so that a hot anchor can be split over tasks; the plan is the same at every size
        found = steps.cut(found.join(steps.cut(twice).hint("merge"), "anchor").withColumn("many", F.col("differ") & (F.col("n") > most)).drop("n"))
        levels.append(found)
        crowded = found.where("many")
        if crowded.isEmpty():
            break
        ones = crowded.groupBy("anchor", "around").agg(F.min(F.struct("row", "first", "last")).alias("one"))
        # written first: Spark then knows its size, and needn't shuffle all texts for a few
        parts = texts.join(steps.cut(ones.groupBy("one.row").agg(F.collect_list(F.struct("one.first", "one.last")).alias("parts"))), "row")

    found = reduce(DataFrame.union, levels)
    kinds = found.where("differ").groupBy("anchor", "around", "many").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
    copied = kinds.where("many AND n > 1").select("anchor", "around", F.array(F.struct(F.lit(0).alias("first"), (F.col("one.last") - F.col("one.first")).alias("last"))).alias("hit"))
    wanted = kinds.where("NOT many").groupBy("one.row").agg(F.collect_list(F.struct("anchor", "around", "n", F.col("one.first").alias("first"), F.col("one.last").alias("last"))).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for text, pieces in zip(b.column(1), b.column(2)):
                units = symbols(text.as_py())
                out += [(p["anchor"], p["around"], p["n"], units[p["first"] : p["last"] + window].tobytes()) for p in pieces.as_py()]
                if len(out) > 5_000:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["anchor", "around", "n", "piece"])
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out))), ["anchor", "around", "n", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = symbols(b"").dtype
        held: list[tuple[int, int, int, bytes]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            flags = match([np.frombuffer(h[3], kind) for h in held], window)
            hit = [[{"first": 0, "last": len(f) - 1}] if h[2] > 1 else [{"first": a, "last": b} for a, b in ranges(f)] for h, f in zip(held, flags)]
            return pa.RecordBatch.from_arrays(
                [pa.array([h[0] for h in held], pa.int64()), pa.array([h[1] for h in held], pa.int64()), pa.array(hit, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))],
                ["anchor", "around", "hit"],
            )

        for b in batches:
            for row in zip(*(c.to_pylist() for c in b.columns)):
                if size > BATCH and row[0] != held[-1][0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) // kind.itemsize
        if held:
            yield flush()

    # doc_id is passed along so that this join and the one that removes the spans can share one shuffle of the texts
    pieces = texts.join(wanted.hint("merge"), "row").select("doc_id", "text", "pieces").mapInArrow(cut, "anchor bigint, around bigint, n bigint, piece binary")
    hits = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare, "anchor bigint, around bigint, hit array<struct<first:int,last:int>>"
    ).where(F.size("hit") > 0).union(copied)
    some = found.where("differ").join(hits.hint("merge"), ["anchor", "around"]).select("row", "first", F.explode("hit").alias("h"))
    some = some.select("row", (F.col("first") + F.col("h.first")).alias("a"), (F.col("first") + F.col("h.last") + window).alias("b"))
    every = found.where("NOT differ").select("row", F.col("first").alias("a"), (F.col("last") + window).alias("b"))
    return every.union(some).groupBy("row").agg(F.collect_set(F.struct("a", "b")).alias("spans"))


def without_repeats(docs: DataFrame, spans: DataFrame, remove: Callable[[bytes, list[tuple[int, int]]], dict], schema: str, kind: pa.DataType) -> DataFrame:
    """doc_id and what ``remove`` makes of every text and its merged spans; NULL texts count as empty."""

    @F.arrow_udf(schema)
    def removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([remove(t.as_py() or b"", covered([(s["a"], s["b"]) for s in x.as_py() or ()])) for t, x in zip(texts, spans)], kind)

    keyed = keyed_texts(docs).join(spans.hint("merge"), "row", "left")
    return keyed.select("doc_id", removed.asNondeterministic()("text", "spans").alias("r")).select("doc_id", "r.*")
