"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints are linked by a binary trie joined with itself: two nodes of the
trie are walked down together, their differing bits are added up, and a pair
of nodes is dropped once it differs in more bits than allowed.

Two fingerprints that differ in at most ``d`` bits agree on one of ``d + 1``
blocks of bits. Each fingerprint is therefore dealt out once per block with
that block rotated to the front, and every task walks the subtries whose
leading block is equal. A task keeps only 64-bit numbers, and reports a
spanning link for each fingerprint instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import Steps, components

#: Node pairs walked at once; more are walked in turns.
FRONTIER = 1 << 20
ONE = np.uint64(1)


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The signed 64-bit fingerprint of a text: A-Z lower-cased, split at ASCII
    white space, shingles hashed with XXH64 (seed 42), a bit set where over
    half of the hashes have it. Fewer words than a shingle count as one
    shingle; no words give 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - shingle]] if len(words) > shingle else [0]
    stops = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], 42) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (BIGINT) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = [simhash(t.as_py(), shingle) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """``root`` after the links a-b: the smallest member of each one's component."""
    while len(a):
        x, y = root[a], root[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def trie_links(prints: np.ndarray, lead: int, most: int) -> np.ndarray:
    """For sorted, distinct fingerprints: the position of the smallest one that
    each is linked to, over links of ``most`` bits or fewer whose first
    ``lead`` bits are equal.

    A node of the trie is a range of the sorted array. Neighbours at one bit
    are linked first, by search; a pair of nodes that lies wholly in one
    component already is not walked again, which keeps dense clusters cheap."""
    n = len(prints)
    root = np.arange(n)
    for bit in range(64 - lead):
        flipped = prints ^ (ONE << np.uint64(bit))
        at = np.minimum(np.searchsorted(prints, flipped), n - 1)
        hit = np.flatnonzero((prints[at] == flipped) & (at > np.arange(n)))
        root = roots(n, hit, at[hit], root)
    head = prints >> np.uint64(64 - lead)
    first = np.flatnonzero(np.r_[True, head[1:] != head[:-1]])
    last = np.r_[first[1:], n]
    work = [(lead, np.c_[first, last, first, last], np.zeros(len(first), np.int8))]
    while work:
        depth, pairs, bits = work.pop()
        # where the component changes next, for every position
        change = np.append(np.flatnonzero(root[1:] != root[:-1]) + 1, n)
        until = change[np.searchsorted(change, np.arange(n), side="right")]
        a, b, c, d = pairs.T
        settled = (until[a] >= b) & (until[c] >= d) & (root[a] == root[c])
        pairs, bits = pairs[~settled], bits[~settled]
        a, b, c, d = pairs.T
        single = (b - a == 1) & (d - c == 1)
        x, y = a[single], c[single]
        near = np.bitwise_count(prints[x] ^ prints[y]) <= most
        root = roots(n, x[near], y[near], root)
        pairs, bits = pairs[~single], bits[~single]
        if not len(pairs):
            continue
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            work += [(depth, pairs[half:], bits[half:]), (depth, pairs[:half], bits[:half])]
            continue
        ones = np.r_[0, np.cumsum((prints >> np.uint64(63 - depth)) & ONE, dtype=np.int64)]
        a, b, c, d = pairs.T
        m, k = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        same = a == c
        children = np.concatenate([np.c_[a, m, c, k], np.c_[m, b, k, d], np.c_[a, m, k, d], np.c_[m, b, c, k][~same]])
        spent = np.concatenate([bits, bits, bits + 1, bits[~same] + 1]).astype(np.int8)
        alive = (spent <= most) & (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3])
        work.append((depth + 1, children[alive], spent[alive]))
    return root


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Link documents whose fingerprints differ in ``most_bits`` bits or fewer.

    Returns one row per row of ``docs``: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id reachable over links, the
    document itself included. Texts without words, NULL included, have the
    fingerprint 0 and are linked like others. Exact copies share one
    fingerprint and cost one row here. Rows without a doc_id get a component
    when another row of their fingerprint has one."""
    blocks = most_bits + 1
    width = 64 // blocks
    steps = Steps(docs.sparkSession, "near_duplicates")
    prints = steps.cut(fingerprints(docs, shingle))
    distinct = steps.cut(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if b.num_rows]):
            return
        block, turned, ids = (np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in held]) for i in range(3))
        turned = turned.view(np.uint64)
        for k in range(blocks):
            own = np.flatnonzero(block == k)
            if not len(own):
                continue
            own = own[np.argsort(turned[own])]
            root = trie_links(turned[own], width, most_bits)
            linked = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[own[linked]]), pa.array(ids[own[root[linked]]])], ["u", "v"])

    turns = F.array(*[
        F.struct(F.lit(k).alias("block"), (F.shiftleft("fingerprint", k * width).bitwiseOR(
            F.shiftrightunsigned("fingerprint", 64 - k * width)) if k else F.col("fingerprint")).alias("turned"))
        for k in range(blocks)
    ])
    dealt = distinct.where("first_id IS NOT NULL").select(F.inline(turns), "first_id")
    links = dealt.repartition("block", F.shiftrightunsigned("turned", 64 - width)).mapInArrow(link, "u bigint, v bigint")
    root = components(links, steps)
    named = distinct.join(root, distinct.first_id == root.node, "left").select(
        "fingerprint", F.coalesce("root", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies, that of the smallest doc_id.

    Rows that share a doc_id stay or go together, and equal ones become one.
    Rows without a doc_id stay, as nothing can name them in a group."""
    linked = near_duplicates(docs, shingle, most_bits)
    gone = linked.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])
