"""Removing repeated byte strings, by a logarithmic family of suffix arrays.

Text pieces arrive in batches. A new batch gets a suffix array, which is
scanned in step with those of the existing levels for long matches; levels of
equal size are merged, so there are only about log2(batches) of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lodestar.llm.common import Steps
from lodestar.llm.repeats import Symbols, repeated_spans, without_repeats

#: Suffixes whose leading strings are held in memory at once.
BLOCK = 1 << 16
#: A fixed 64-bit number for every byte value.
BYTE_VALUES = np.random.default_rng(64).integers(0, 1 << 64, 256, dtype=np.uint64)


class SuffixLevels:
    """Suffix arrays over parts of one text, compared up to ``length`` bytes."""

    def __init__(self, text: np.ndarray, length: int):
        # entry i is the string of `length` bytes from i on; nothing is copied
        self.strings = np.ndarray((max(len(text) - length + 1, 0),), f"S{length}", buffer=text, strides=(1,))
        self.levels: list[np.ndarray] = []
        self.repeated = np.zeros(len(text), bool)

    def scan(self, level: np.ndarray, new: np.ndarray) -> np.ndarray:
        """Walk two suffix arrays in step; mark strings that both have. Returns
        where each suffix of ``new`` belongs in ``level``."""
        place = np.zeros(len(new), np.int64)
        for at in range(0, len(new), BLOCK):
            own = self.strings[new[at : at + BLOCK]]
            lo, hi = self._bound(level, own[0]), self._bound(level, own[-1], after=True)
            place[at : at + BLOCK] = lo
            for part in range(lo, hi, BLOCK):
                ids = level[part : min(part + BLOCK, hi)]
                theirs = self.strings[ids]
                where = np.searchsorted(theirs, own)
                place[at : at + BLOCK] += where
                same = np.flatnonzero(theirs[np.minimum(where, len(ids) - 1)] == own)
                self.repeated[new[at + same]] = True
                self.repeated[ids[np.minimum(where[same], len(ids) - 1)]] = True
        return place

    def _bound(self, level: np.ndarray, string: bytes, after: bool = False) -> int:
        lo, hi = 0, len(level)
        while lo < hi:
            mid = (lo + hi) // 2
            other = self.strings[level[mid]]
            lo, hi = (mid + 1, hi) if other < string or after and other == string else (lo, mid)
        return lo

    def add(self, starts: np.ndarray) -> None:
        """Index the suffixes from ``starts`` (a batch of at most BLOCK) on."""
        own = self.strings[starts]
        order = np.argsort(own, kind="stable")
        new, own = starts[order], own[order]
        same = np.flatnonzero(own[1:] == own[:-1])
        self.repeated[new[same]] = self.repeated[new[same + 1]] = True
        for level in self.levels[:-1]:
            self.scan(level, new)
        place = self.scan(self.levels[-1], new) if self.levels else None
        while self.levels and len(self.levels[-1]) <= len(new):
            level = self.levels.pop()
            new = np.insert(level, place if place is not None else self.scan(level, new), new)
            place = None
        self.levels.append(new)


def match_bytes(pieces: list[Symbols], window: int) -> list[np.ndarray]:
    """For each piece, which of its ``window``-byte strings occur twice in all pieces."""
    text = np.concatenate(pieces)
    first = np.cumsum([0, *map(len, pieces)])
    index = SuffixLevels(text, window)
    starts = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(first, first[1:])])
    for at in range(0, len(starts), BLOCK):
        index.add(starts[at : at + BLOCK])
    return [index.repeated[a : b - window + 1] for a, b in zip(first, first[1:])]


def byte_symbols(text: bytes) -> Symbols:
    return np.frombuffer(text, np.uint8)


def cut_bytes(text: bytes, spans: list[tuple[int, int]]) -> dict:
    at, kept = 0, []
    for a, b in spans:
        kept.append(text[at:a])
        at = b
    kept = b"".join([*kept, text[at:]])
    return {"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(spans), "kept": kept, "kept_sha256": hashlib.sha256(kept).hexdigest()}


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts
    elsewhere, in the same or another document. Strings may overlap and are
    judged on the input. Matches never cross documents.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs), kept (the remaining bytes) and its SHA-256. A cut can
    fall within a character, so ``kept`` is binary. NULL texts are empty. Rows
    equal in doc_id and text count as repeats of each other."""
    steps = Steps(docs.sparkSession, "remove_repeats")
    spans = repeated_spans(docs, length, byte_symbols, BYTE_VALUES.__getitem__, match_bytes, steps)
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])
    return without_repeats(docs, spans, cut_bytes, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary,kept_sha256:string>", kind)
