"""Secrets in texts, also those wrapped in encodings.

Each text is a work list of layers. A layer is searched, then unwrapped into
new ones, until nothing new comes out: the layer with its URL or Unicode
escapes decoded, and every part of it that is base64, decompressed if need be.
A layer that the same part has given before is not searched again; compressed
data is unpacked and searched piece by piece. Escapes keep the place of every
character, so a find behind them is mapped to its own characters; a find in
base64 is mapped to all of the base64.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.common import decoded

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Escapes, also those whose own mark is escaped any number of times.
URL_UNIT = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
UNICODE_UNIT = re.compile(r"\\(?:u005[Cc]|x5[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
#: Words with nothing but a line end and indents between them; text may stand before the first and after the last.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[\x20\t]*+(?:\r\n?|\n)[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")

#: Bytes of unpacked data that are searched at once, and that two pieces share:
#: a find there, with all that encodes it, can be so long.
PIECE, SHARED = 8 << 20, 1 << 20

Span = tuple[str, int, int]
#: A layer's text, and the one place in the text that it comes from, or where each of its characters starts.
Layer = tuple[str, tuple[int, int] | None, list[int] | None]


def plain_spans(text: str) -> list[Span]:
    """Finds in one layer, leftmost and without overlap for each kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def readable(data: bytes) -> Iterator[str]:
    """The text in ``data``; if it is compressed, in pieces that share their ends.
    Finds are ASCII, so other bytes can stand for any character; without zeros,
    UTF-16 reads like ASCII."""
    plain = lambda part: part.replace(b"\0", b"").decode("latin-1")
    before = None
    while data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        unpack = zlib.decompressobj(47)
        try:
            while data and not unpack.eof:
                part = unpack.decompress(data, PIECE)
                data = unpack.unconsumed_tail
                if part:
                    before = (before or b"")[-SHARED:] + part
                    yield plain(before)
        except zlib.error:
            break
        data = unpack.unused_data
    if before is None:
        yield plain(data)


def unescaped(text: str, unit: re.Pattern[str]) -> tuple[str, list[int]]:
    """The text with every escape as one character, and where each character
    starts in ``text``, with the end of the text last."""
    parts, starts, at = [], [], 0
    for m in unit.finditer(text):
        parts += [text[at : m.start()], chr(int(m[m.lastindex], 16))]
        starts += range(at, m.start() + 1)
        at = m.end()
    return "".join([*parts, text[at:]]), [*starts, *range(at, len(text) + 1)]


def base64_parts(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of what may be base64: every long word, and
    lines of one width joined with the shorter one that ends them."""
    for m in BASE64.finditer(text):
        yield *m.span(), m[0]
    for run in WRAPPED.finditer(text):
        lines = [m.span() for m in BASE64_LINE.finditer(text, *run.span())]
        widths = [len(text[a:b].rstrip("=")) for a, b in lines]
        first = 0
        while first < len(lines):
            last = first + 1
            while last < len(lines) and widths[last] == widths[first]:
                last += 1
            end = last + (last < len(lines) and widths[last] < widths[first])
            # the first line can be of another width, as other text may stand before it
            for start in {first, 0} if first == 1 else {first}:
                if end - start > 1 and sum(widths[start:end]) >= 16:
                    yield lines[start][0], lines[end - 1][1], "".join(text[a:b] for a, b in lines[start:end])
            first = last


def from_base64(body: str) -> Iterator[str]:
    """What base64 of either alphabet holds; a last character without a partner is left out."""
    body = body.rstrip("=").replace("-", "+").replace("_", "/")
    body = body[: len(body) - (len(body) % 4 == 1)]
    return readable(binascii.a2b_base64(body + "=" * (-len(body) % 4)))


def inner_layers(layer: str, place: tuple[int, int] | None, starts: list[int] | None) -> Iterator[Layer]:
    """Everything that one decoding makes of a layer."""
    for mark, unit in (("%", URL_UNIT), ("\\", UNICODE_UNIT)):
        if mark in layer and unit.search(layer):
            plain, at = unescaped(layer, unit)
            yield plain, place, None if place else [starts[i] for i in at] if starts else at
    for start, end, body in base64_parts(layer):
        for plain in from_base64(body):
            yield plain, place or ((starts[start], starts[end]) if starts else (start, end)), None


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Finds in the text itself, and these together with finds in its inner
    layers, each sorted by start, then kind as in ``KINDS``."""
    order = lambda s: (s[1], KINDS.index(s[0]), s[2])
    base = plain_spans(text)
    found, seen, work = set(base), set(), [inner_layers(text, None, None)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        plain, place, starts = layer
        known = hashlib.sha1(plain.encode("utf-8", "surrogatepass")).digest(), place
        if known not in seen:  # some archives unpack to themselves
            seen.add(known)
            found.update((kind, *(place or (starts[a], starts[b]))) for kind, a, b in plain_spans(plain))
            work.append(inner_layers(*layer))
    return sorted(base, key=order), sorted(found, key=order)


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with every find, or run of overlapping finds, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def scan(text: str = "text") -> Column:
    """Finds in a column of texts, as struct(base, spans); places are code
    points, end exclusive. NULL and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"struct<base:{SPANS},spans:{SPANS}>")
    def secrets(texts: pa.Array) -> pa.Array:
        both = [all_spans(t or "") for t in decoded(texts)]
        rows = [[[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in column] for column in (zip(*both) if both else ([], []))]
        return pa.StructArray.from_arrays([pa.array(r, kind) for r in rows], ["base", "spans"])

    return secrets.asNondeterministic()(F.col(text).cast("binary"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; other columns,
    and bytes that aren't valid UTF-8, stay."""

    @F.arrow_udf("binary")
    def clean(texts: pa.Array) -> pa.Array:
        keep = "surrogateescape"
        return pa.array([t and redacted(t, all_spans(t)[1]).encode("utf-8", keep) for t in decoded(texts, keep)], pa.binary())

    return docs.withColumn("text", clean(F.col("text").cast("binary")).cast("string"))
