"""Web archives: legacy ARC files are read, converted to WARC, and WARC is read back.

An ARC file starts with a block that tells its version, and with it how the
header line of each record is made up; a record's length stands last on that
line. A WARC record gets the same address, time and media type, an id that
follows from the archive and the place in it, and the digest of its payload.
Where a payload occurs more than once, one record keeps it as ``response`` and
the others become ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.common import Steps

#: Header lines of ARC records: address, IP, date and media type, in version 2
#: also status, checksum, redirection, offset and file name, and the length.
ARC_LINES = {
    b"1": re.compile(rb"(\S.*) (\S+) (\d{4,14}) (.*) (\d+)\s*"),
    b"2": re.compile(rb"(\S.*) (\S+) (\d{4,14}) (.*) \S+ \S+ \S+ \d+ \S+ (\d+)\s*"),
}
#: What the digits of a shortened date stand for.
EARLIEST = "00000101000000"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes that are sent back at once.
BATCH = 4 << 20

HTTP = "MAP<STRING, STRING>"
ARC = f"archive STRING, offset BIGINT, record_id STRING, uri STRING, ip STRING, date STRING, media_type STRING, cut_off BOOLEAN, http_header BINARY, http {HTTP}, payload BINARY, payload_bytes BIGINT, payload_digest STRING"
WARC = f"record_id STRING, record_type STRING, uri STRING, date STRING, refers_to STRING, http {HTTP}, payload BINARY, payload_bytes BIGINT, payload_digest STRING, intact BOOLEAN"
ARROW = {
    "STRING": pa.string(), "BIGINT": pa.int64(), "BINARY": pa.binary(), "BOOLEAN": pa.bool_(), HTTP: pa.map_(pa.string(), pa.string()),
}


def opened(content: bytes) -> BinaryIO:
    """A stream over an archive, unpacked as it is read."""
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """The HTTP header of a block with the blank line after it, its fields by
    lower-case name, and the payload. Blocks without one are payload only."""
    if not block.startswith(b"HTTP/"):
        return b"", {}, block
    end = re.search(rb"\r?\n\r?\n", block)
    head, payload = (block[: end.end()], block[end.end() :]) if end else (block, b"")
    return head, fields(head.split(b"\n")[1:]), payload


def fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def arc_records(content: bytes, archive: str) -> Iterator[dict]:
    """Records of one ARC file. Lines that are no header of the file's version are
    passed over; a record that the end of the file cuts off keeps what is there."""
    stream, header = opened(content), ARC_LINES[b"1"]
    while line := stream.readline():
        offset = stream.tell() - len(line)
        if line.startswith(b"filedesc://"):
            block = stream.read(int(line.split()[-1]))
            header = ARC_LINES[block[:1]]
            continue
        if not (found := header.fullmatch(line)):
            continue
        uri, ip, date, media_type, length = (x.decode("utf-8", "replace") for x in found.groups())
        block = stream.read(int(length))
        date += EARLIEST[len(date) :]
        http_header, http, payload = split_http(block)
        yield {
            "archive": archive, "offset": offset, "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}').urn}>", "uri": uri, "ip": ip,
            "date": "{}{}{}{}-{}{}-{}{}T{}{}:{}{}:{}{}Z".format(*date), "media_type": media_type, "cut_off": len(block) < int(length),
            "http_header": http_header, "http": http, "payload": payload, "payload_bytes": len(payload), "payload_digest": sha1(payload),
        }


def warc_records(content: bytes, archive: str) -> Iterator[dict]:
    """Records of one WARC file but its own description. ``intact`` tells
    whether a payload has the digest that its header states."""
    stream = opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = fields(list(iter(lambda: stream.readline().strip(), b"")))
        block = stream.read(int(head["content-length"]))
        if head["warc-type"] == "warcinfo":
            continue
        _, http, payload = split_http(block)
        stated = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        here = head["warc-type"] != "revisit"
        yield {
            "record_id": head["warc-record-id"], "record_type": head["warc-type"], "uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "refers_to": head.get("warc-refers-to"), "http": http, "payload": payload if here else None, "payload_bytes": len(payload) if here else None,
            "payload_digest": stated, "intact": sha1(payload) == stated if here else None,
        }


def read_archives(spark: SparkSession, folder: str, parse: Callable[[bytes, str], Iterator[dict]], columns: str, payloads: bool) -> DataFrame:
    """All records of the archives in a folder. One task reads an archive, which
    must be below 2 GB."""
    types = dict(c.split(" ", 1) for c in re.split(r", (?=[a-z])", columns))
    schema = pa.schema([(name, ARROW[kind]) for name, kind in types.items()])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = [], 0
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                for record in parse(content, path.rsplit("/", 1)[-1]):
                    if not payloads:
                        record["payload"] = None
                    part.append(record)
                    size += 1000 + len(record["payload"] or b"")
                    if size > BATCH:
                        yield pa.RecordBatch.from_pylist(part, schema)
                        part, size = [], 0
        yield pa.RecordBatch.from_pylist(part, schema)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(records, columns)


def read_arc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all ARC files in a folder, see ``ARC``; without ``payloads`` that column is NULL."""
    return read_archives(spark, folder, arc_records, ARC, payloads)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all WARC files in a folder, see ``WARC``. A revisit record has
    no payload of its own; ``originals`` finds the record that has it."""
    return read_archives(spark, folder, warc_records, WARC, payloads)


def originals(records: DataFrame) -> DataFrame:
    """``records`` as read from WARC, with ``original``: for a revisit the record_id,
    uri, http and payload_bytes of the record that holds its payload, else NULL."""
    first = records.where("record_type <> 'revisit'").select(F.struct("record_id", "uri", "http", "payload_bytes").alias("original"))
    return records.join(first, F.col("refers_to") == F.col("original.record_id"), "left")


def header(lines: dict[str, Column]) -> Column:
    """A WARC header; fields that are NULL are left out."""
    named = [F.concat(F.lit(f"{name}: "), value) for name, value in lines.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *named), F.lit("\r\n\r\n"))


def convert(spark: SparkSession, arcs: str, warcs: str, first: Column | None = None, least: int = 0) -> None:
    """Write the ARC files of folder ``arcs`` as gzipped WARC files to the new folder ``warcs``.

    Of the records with equal payloads of at least ``least`` bytes, the one that is
    smallest by ``first``, an expression on the columns of ``read_arc``, keeps the
    payload; without one that is the earliest. Ties go by archive and offset.
    Records without an HTTP header become ``resource`` records.

    Records are parsed twice, so that payloads need no shuffle as long as the
    table of repeated ones is small enough for Spark to send to every task."""
    place = [F.col("archive"), F.col("offset")]
    order = F.struct((F.col("date") if first is None else first).alias("by"), *place)
    steps = Steps(spark, "web_archive")
    known = steps.cut(read_arc(spark, arcs, payloads=False).where(F.col("payload_bytes") >= least).select(
        "payload_digest", "payload_bytes", order.alias("place"), F.struct("record_id", "uri", "date").alias("original")
    ))
    same = ["payload_digest", "payload_bytes"]
    kept = known.groupBy(*same).agg(F.min_by("original", "place").alias("original"), F.min("place").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = steps.cut(known.drop("original").join(kept, same).where("place <> kept").select("place.archive", "place.offset", "original"))

    records = read_arc(spark, arcs).join(again, ["archive", "offset"], "left")
    revisit = F.col("original").isNotNull()
    text = lambda c: F.col(c).cast("string")
    block = F.concat(text("http_header"), F.when(revisit, "").otherwise(text("payload")))
    is_http = F.octet_length("http_header") > 0
    head = header({
        "WARC-Type": F.when(revisit, "revisit").when(is_http, "response").otherwise("resource"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
        "WARC-IP-Address": F.when(F.col("ip") != "0.0.0.0", F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("payload_digest")),
        "WARC-Truncated": F.when(F.col("cut_off"), "unspecified"),
        "WARC-Profile": F.when(revisit, SAME_PAYLOAD),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "Content-Type": F.when(is_http, "application/http; msgtype=response").otherwise(F.col("media_type")),
        "Content-Length": F.octet_length(block).cast("string"),
    })
    records.select(F.concat(head, block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warcs)
