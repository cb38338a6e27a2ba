"""Converting and reading web archives. All pages are made up for the tests."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from lodestar.llm import web_archive as wa


def arc(version, records, tail=b""):
    """An archive of (uri, date, media type, block)."""
    about = f"{version} 0 test\nfields\n".encode()
    more = " 200 - - 0 x.arc" if version == 2 else ""
    parts = [b"filedesc://x.arc 0.0.0.0 20040101000000 text/plain%s %d\n%s\n" % (more.encode(), len(about), about)]
    parts += [f"{uri} 192.0.2.7 {date} {kind}{more} {len(block)}\n".encode() + block + b"\n" for uri, date, kind, block in records]
    return b"".join(parts) + tail


def http(payload, extra=b""):
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n" + extra + b"\r\n" + payload


PAGE = "<p>café http://a.example/ 1.2.3.4 20040101 text/html 5\r\n\r\nWARC/1.1\r\n</p>".encode()


@pytest.fixture()
def folder(tmp_path):
    source = tmp_path / "arc"
    source.mkdir()
    one = [
        ("http://a.example/", "20040203040506", "text/html; charset=utf-8", http(PAGE)),
        ("http://a.example/with space", "200402", "text/html", http(PAGE, b"X-Rank: 1\r\n")),
        ("dns:a.example", "20040203040506", "text/dns", b"a.example. IN A 192.0.2.7"),
        ("http://b.example/", "20040203040506", "text/html", http(b"\xff\xfe\x00 bytes")),
        ("http://c.example/", "20040203040506", "text/html", http(b"")),
    ]
    two = [("http://d.example/", "20050101000000", "text/html", http(PAGE)), ("http://e.example/", "20050101000000", "text/html", http(b""))]
    (source / "one.arc").write_bytes(arc(1, one, b"no header\n\nhttp://f.example/ 192.0.2.7 20040203040506 text/html 999\nHTTP/1.0 200 OK\r\n\r\ncut"))
    (source / "two.arc.gz").write_bytes(gzip.compress(arc(2, two)))
    return tmp_path


def test_archives_are_converted_and_read_back(spark, folder):
    wa.convert(spark, str(folder / "arc"), str(folder / "warc"))
    got = {r.uri: r for r in wa.originals(wa.read_warc(spark, str(folder / "warc"))).collect()}
    assert {u: (r.record_type, r.date) for u, r in got.items()} == {
        "http://a.example/": ("revisit", "2004-02-03T04:05:06Z"),
        "http://a.example/with space": ("response", "2004-02-01T00:00:00Z"),  # the earliest
        "dns:a.example": ("resource", "2004-02-03T04:05:06Z"),
        "http://b.example/": ("response", "2004-02-03T04:05:06Z"),
        "http://c.example/": ("response", "2004-02-03T04:05:06Z"),
        "http://d.example/": ("revisit", "2005-01-01T00:00:00Z"),
        "http://e.example/": ("revisit", "2005-01-01T00:00:00Z"),
        "http://f.example/": ("response", "2004-02-03T04:05:06Z"),
    }
    first = got["http://a.example/with space"]
    assert bytes(first.payload) == PAGE and first.http["x-rank"] == "1" and first.intact
    assert first.payload_digest == base64.b32encode(hashlib.sha1(PAGE).digest()).decode()
    assert bytes(got["http://b.example/"].payload) == b"\xff\xfe\x00 bytes" and bytes(got["http://f.example/"].payload) == b"cut"
    assert bytes(got["dns:a.example"].payload) == b"a.example. IN A 192.0.2.7"
    for uri in ("http://a.example/", "http://d.example/"):
        assert got[uri].refers_to == first.record_id and got[uri].original.uri == first.uri and got[uri].original.payload_bytes == len(PAGE)
        assert got[uri].http["content-type"] == "text/html" and got[uri].payload is None
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (folder / "warc").glob("*.gz"))
    assert text.count(b"WARC-Truncated: unspecified") == 1 and text.count(PAGE) == 1


def test_the_kept_record_can_be_chosen_and_small_payloads_left(spark, folder):
    wa.convert(spark, str(folder / "arc"), str(folder / "warc"), first=F.col("uri"), least=1)
    got = {r.uri: r.record_type for r in wa.read_warc(spark, str(folder / "warc"), payloads=False).collect()}
    assert got["http://a.example/"] == "response" and got["http://a.example/with space"] == got["http://d.example/"] == "revisit"
    assert got["http://c.example/"] == got["http://e.example/"] == "response"
