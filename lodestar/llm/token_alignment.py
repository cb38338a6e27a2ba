"""How the tokens of two tokenizers line up over the same texts.

Every text is tokenized twice, by a byte-level BPE (A) and by a SentencePiece
model (B). Where a token of both starts with a space at the same byte, the
tokens before it end together; such anchors cut the document into short windows
of token ids. Windows recur all the time, so each is aligned once and looked up
by its ids afterwards. Two tokens are linked where they end at the same byte; how
often two ids are linked is counted over all documents.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import Steps

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How a byte-level BPE splits a text before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows that a Python worker remembers at once, and the most ids of such a window.
REMEMBERED, LONGEST = 400_000, 64
#: Rows of the table of linked ids that every executor may hold.
MOST_SHARED = 1_000_000
#: Documents that are sent back at once.
ROWS = 500


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as they are and
    all other bytes as the letters from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE from its JSON file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters, special = byte_of_letter(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(spec["model"]["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        ids = [spec["model"]["vocab"][m] for m in merged]
        if ids != sorted(ids):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self.encode = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Pieces:
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = model.encode
        self.tokens = [
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]


class Aligner:
    """Aligns texts for a pair of tokenizers and remembers the windows it has seen."""

    def __init__(self, a: ByteLevel | Pieces, b: ByteLevel | Pieces):
        self.sides = a, b
        self.lengths = [[len(t) for t in side.tokens] for side in self.sides]
        self.names = [[str(i) for i in range(len(side.tokens))] for side in self.sides]
        self.sizes = [np.array(own) for own in self.lengths]
        self.spaced = [np.array([t[:1] == b" " for t in side.tokens]) for side in self.sides]
        #: Groups and links of a window by its ids, those of A first.
        self.seen: dict[bytes, tuple[str, bytes]] = {}

    def window(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """Groups of a window as text, and its linked ids, each as a * 2^32 + b."""
        (size_a, size_b), (name_a, name_b) = self.lengths, self.names
        groups, links, i0, j0, j, end_a, end_b = [], [], 0, 0, 0, 0, 0
        for i, t in enumerate(a, 1):
            end_a += size_a[t]
            while end_b < end_a:
                end_b += size_b[b[j]]
                j += 1
            if end_a == end_b:
                left = name_a[t] if i - i0 == 1 else ",".join([name_a[x] for x in a[i0:i]])
                right = name_b[b[j0]] if j - j0 == 1 else ",".join([name_b[x] for x in b[j0:j]])
                groups.append(f"{left}|{right}")
                links.append(t << 32 | b[j - 1])
                i0, j0 = i, j
        return ";".join(groups), array("q", links).tobytes()

    def cuts(self, ids: list[np.ndarray], n_bytes: int) -> list[np.ndarray]:
        """Where the windows of A and of B start, with the ends last: at tokens of
        both that start with a space at the same byte."""
        starts = [np.cumsum(sizes[own]) - sizes[own] for own, sizes in zip(ids, self.sizes)]
        anchors = np.zeros((2, n_bytes), bool)
        for mark, own, at, spaced in zip(anchors, ids, starts, self.spaced):
            mark[at[spaced[own]]] = True
        both = anchors[0] & anchors[1]
        both[0] = True
        return [np.append(np.flatnonzero(both[at]), len(at)) for at in starts]

    def align(self, text: bytes | None) -> tuple[int, int, str, np.ndarray]:
        """Tokens of A, tokens of B, groups and links; all empty for a text that
        is NULL or empty, or that the tokens of A or B don't give back byte for byte."""
        raw = b" " + (text or b"")
        plain = raw.decode("utf-8", "replace")
        a, b = self.sides[0].encode(plain), self.sides[1].encode(plain[1:])
        if not text or any(b"".join(map(side.tokens.__getitem__, own)) != raw for side, own in zip(self.sides, (a, b))):
            return 0, 0, "", np.array([], np.int64)
        ids = [np.frombuffer(array("i", own), np.int32) for own in (a, b)]
        cut_a, cut_b = self.cuts(ids, len(raw))
        # the ids of each window side by side, those of B told apart by their sign
        packed = np.empty(len(a) + len(b), np.int32)
        packed[np.arange(len(a)) + np.repeat(cut_b[:-1], np.diff(cut_a))] = ids[0]
        packed[np.arange(len(b)) + np.repeat(cut_a[1:], np.diff(cut_b))] = ~ids[1]
        data, ends = packed.tobytes(), (4 * (cut_a + cut_b)).tolist()
        keys = [data[i:j] for i, j in zip(ends, ends[1:])]
        found = list(map(self.seen.get, keys))
        if None in found:
            cut_a, cut_b = cut_a.tolist(), cut_b.tolist()
            for w in [w for w, known in enumerate(found) if known is None]:
                found[w] = self.seen.get(keys[w]) or self.window(a[cut_a[w] : cut_a[w + 1]], b[cut_b[w] : cut_b[w + 1]])
                if len(keys[w]) <= 4 * LONGEST:
                    self.seen[keys[w]] = found[w]
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
        groups, links = zip(*found)
        return len(a), len(b), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@functools.lru_cache(maxsize=1)
def aligner(folder: str | None) -> Aligner:
    """One for all tasks of a Python worker."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Aligner(ByteLevel(os.path.join(folder, BYTE_LEVEL)), Pieces(os.path.join(folder, PIECES)))


ALIGNED = "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups_sha256 STRING, links ARRAY<BIGINT>"


def aligned(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its tokens, its groups and its linked ids in order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(folder).align
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                found = [align(t) for t in part.column(1).to_pylist()]
                digest = [hashlib.sha256(f[2].encode()).hexdigest() if f[0] else "" for f in found]
                size = [len(f[3]) for f in found]
                ends = pa.array(np.cumsum([0, *size]), pa.int32())
                links = pa.ListArray.from_arrays(ends, np.concatenate([f[3] for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()), pa.array(size, pa.int64()), pa.array(digest, pa.string()), links],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(rows, ALIGNED)


def linked_ids(documents: DataFrame) -> DataFrame:
    """How often two ids are linked in all documents: link, n, and whether no
    other id of A is linked to the same id of B more often."""
    counts = documents.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    own = F.col("link").bitwiseAND(F.lit(2**32 - 1))
    most = counts.groupBy(own.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, own == F.col("b")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def align(docs: DataFrame, folder: str | None = None, most_shared: int = MOST_SHARED) -> DataFrame:
    """Tokens, groups and links of every document, and how usual its links are.

    Reads doc_id and text and returns one row per row of ``docs``: doc_id, n_a and
    n_b (tokens), n_groups (runs of tokens between shared ends), n_links, n_best
    (links to the id of A that the id of B is linked to most often, ties
    included), count_sum (over links, how often their ids are linked in all
    documents) and groups_sha256 (of the groups as ``a1,a2|b1;a3|b2``). Texts
    without tokens, see ``Aligner.align``, give zeros and ''. ``folder`` holds the two
    tokenizer files; without one the variable TOKENIZER_DIR names it.

    Links that make up at least one in ``most_shared`` of all links, so at most
    that many different ones, are looked up in every task. Rarer ones meet their
    counts by a shuffle, which they spread evenly."""
    steps = Steps(docs.sparkSession, "token_alignment")
    documents = steps.cut(aligned(docs, folder).withColumn("row", F.monotonically_increasing_id()))
    counts = steps.cut(linked_ids(documents))
    rows, total = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
    common = F.col("n") * most_shared >= (total or 0)
    keys = ["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
    links = documents.select(*keys, F.explode_outer("links").alias("link"))

    usual = F.broadcast(counts if rows <= most_shared else counts.where(common))
    found = links.join(usual, "link", "left")
    if rows > most_shared:
        found = found.unionByName(links.join(counts.where(~common), "link"))
    return found.groupBy(*keys).agg(F.sum(F.col("best").cast("bigint")).alias("n_best"), F.sum("n").alias("count_sum")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
