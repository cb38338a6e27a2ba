"""Removing repeated word sequences, by a compressed FM-index.

Each shard of text pieces gets an FM-index: its Burrows-Wheeler transform in a
wavelet tree of packed bits. Backward search streams the pieces against it and
tells how long a match ends at each word, up to the threshold.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lodestar.llm.common import Steps
from lodestar.llm.repeats import Symbols, repeated_spans, without_repeats


class Bits:
    """A bit vector with counts of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.r_[bits, np.zeros(64 + -len(bits) % 64, bool)], bitorder="little").view("<u8")
        self.packed, self.before = packed, np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Counts how often sequences occur in ``text``, whole numbers from 0."""

    def __init__(self, text: np.ndarray, depth: int):
        """``depth``: the longest sequence that will be asked for. Suffixes need
        no order beyond it."""
        rank, span = text.astype(np.int64) + 1, 1
        while span < depth:
            after = np.r_[rank[span:], np.zeros(min(span, len(rank)), np.int64)]
            rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)[1] + 1
            span *= 2
        order = np.argsort(rank, kind="stable")
        self.top = int(text.max()) + 1  # stands before the first symbol
        last = np.where(order > 0, text[order - 1], self.top)
        self.first = np.searchsorted(np.sort(text), np.arange(self.top + 1))
        self.levels: list[Bits] = []
        self.depth = max(1, self.top.bit_length())
        for level in range(self.depth - 1, -1, -1):
            bits = (last >> level & 1).astype(bool)
            self.levels.append(Bits(bits))
            last = np.r_[last[~bits], last[bits]]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``at`` of the transform."""
        start = np.zeros_like(at)
        for level, bits in zip(range(self.depth - 1, -1, -1), self.levels):
            one = (symbol >> level & 1).astype(bool)
            a, b = bits.ones(start), bits.ones(at)
            start, at = np.where(one, bits.zeros + a, start - a), np.where(one, bits.zeros + b, at - b)
        return at - start

    def matches(self, text: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
        """For each place in ``ends``: the length of the longest sequence that ends
        before it and occurs at least twice in the index, up to ``most``."""
        length = np.zeros(len(ends), np.int64)
        open_, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
        for step in range(1, most + 1):
            symbol = text[ends[open_] - step]
            low, high = self.first[symbol] + self.rank(symbol, low), self.first[symbol] + self.rank(symbol, high)
            more = high - low > 1
            open_, low, high = open_[more], low[more], high[more]
            length[open_] = step
        return length


def match_words(pieces: list[Symbols], window: int) -> list[np.ndarray]:
    """For each piece, which of its runs of ``window`` words occur twice in all pieces."""
    gap = np.zeros(1, np.uint64)
    # a gap after each piece keeps matches from crossing pieces
    text = np.unique(np.concatenate(list(chain.from_iterable((p, gap) for p in pieces))), return_inverse=True)[1]
    first = np.cumsum([0, *(len(p) + 1 for p in pieces)])
    ends = [np.arange(a + window, a + len(p) + 1) for a, p in zip(first, pieces)]
    length = FMIndex(text, window).matches(text, np.concatenate(ends), window)
    return np.split(length >= window, np.cumsum(list(map(len, ends)))[:-1])


def word_symbols(text: bytes) -> Symbols:
    """XXH64 of every word between ASCII white space."""
    return np.array([xxhash.xxh64_intdigest(w) for w in text.split()], np.uint64)


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> dict:
    words = text.split()
    at, kept = 0, []
    for a, b in spans:
        kept += words[at:a]
        at = b
    kept += words[at:]
    joined = b" ".join(kept)
    return {"n_words": len(words), "n_removed": len(words) - len(kept), "kept": joined, "kept_sha256": hashlib.sha256(joined).hexdigest()}


def remove_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word covered by ``length`` consecutive words whose sequence
    also starts elsewhere, in the same or another document. Sequences may
    overlap and are judged on the input.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, kept (the
    remaining words, joined by spaces, as bytes) and its SHA-256. Words are compared by
    64-bit hashes. NULL texts have no words. Rows equal in doc_id and text count
    as repeats of each other."""
    steps = Steps(docs.sparkSession, "remove_repeats")
    spans = repeated_spans(docs, length, word_symbols, lambda s: s, match_words, steps)
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])
    return without_repeats(docs, spans, cut_words, "struct<n_words:bigint,n_removed:bigint,kept:binary,kept_sha256:string>", kind)
