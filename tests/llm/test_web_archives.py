"""ARC archives converted to WARC and read back.  All archives are made up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from ballotspark.llm import web_archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def _arc(version, names, records):
    about = f"{version} 0 test\n{names}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain %d\n" % len(about) + about
    for uri, date, block in records:
        middle = "" if names == V1 else " 200 - - 0 x.arc"
        out += f"\n{uri} 192.0.2.7 {date} text/html{middle} {len(block)}\n".encode() + block
    return out + b"\n"


def _convert(spark, scratch, files, **options):
    os.makedirs(f"{scratch}/arc/deep")
    for name, body in files.items():
        with open(f"{scratch}/arc/{name}", "wb") as f:
            f.write(body)
    web_archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/warc", **options)
    return web_archives.read_warc(spark, f"{scratch}/warc").collect()


def test_round_trip(spark, scratch):
    """Payloads hold any bytes, also those that look like headers, line ends and records."""
    rng = random.Random(6)
    odd = [b"", b"\n\n", b"\r\n\r\nWARC/1.0\r\n\r\n", b"http://a/ 1.1.1.1 2 text/html 5\nabcde", bytes(range(256)), "é漢".encode(), rng.randbytes(70_000)]
    records = [(f"http://a.example/{i}", f"199901010000{i:02}", OK + p) for i, p in enumerate(odd)]
    got = _convert(spark, scratch, {"a.arc": _arc(1, V1, records[:4]), "deep/b.arc.gz": gzip.compress(_arc(2, V2, records[4:]))})
    found = {r.uri: r for r in got if r.type != "warcinfo"}
    assert len(got) == len(odd) + 2 and len({r.record_id for r in got}) == len(got)
    for (uri, date, _), payload in zip(records, odd, strict=True):
        r = found[uri]
        assert (r.type, bytes(r.payload), bytes(r.head), r.intact) == ("response", payload, OK, True)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.date == f"1999-01-01T00:00:{date[-2:]}Z" and r.payload_bytes == len(payload)


def test_equal_payloads_are_stored_once(spark, scratch):
    records = [(f"http://a.example/{i}", f"1999010100000{i}", OK + p) for i, p in enumerate([b"same", b"same", b"x", b"x", b"same"])]
    files = {"a.arc": _arc(1, V1, records[:2]), "b.arc": _arc(1, V1, records[2:])}
    found = {r.uri[-1]: r for r in _convert(spark, scratch, files, least_bytes=2) if r.uri}
    assert [found[str(i)].type for i in range(5)] == ["response", "revisit", "response", "response", "revisit"]
    assert {found[i].refers_to for i in "14"} == {found["0"].record_id}
    assert {(found[i].payload_bytes, found[i].payload_digest, found[i].payload) for i in "14"} == {
        (4, found["0"].payload_digest, None)}
    web_archives.convert_archives(spark, f"{scratch}/arc", f"{scratch}/last", prefer=F.col("uri"))
    last = web_archives.read_warc(spark, f"{scratch}/last", with_payload=False).where("type = 'response'").collect()
    assert sorted(r.uri[-1] for r in last) == ["3", "4"]


def test_odd_archives(spark, scratch):
    """An empty file, a name lookup, an address with a blank, stray lines, a short date and a cut-off end."""
    whole = _arc(1, V1, [("dns:a.example", "1999", b"a.example 192.0.2.7"), ("http://a.example/b c", "x", OK + b"1")])
    broken = _arc(1, V1, [("http://a.example/d", "19990101000000", OK + b"12345")]).replace(b"\nhttp", b"\nstray line\n\nhttp")[:-3]
    got = {r.uri: r for r in _convert(spark, scratch, {"a.arc": whole, "b.arc": broken, "c.arc": b""}) if r.uri}
    assert {u: (r.type, bytes(r.payload), r.date) for u, r in got.items()} == {
        "dns:a.example": ("resource", b"a.example 192.0.2.7", "1999-01-01T00:00:00Z"),
        "http://a.example/b c": ("response", b"1", "1996-01-01T00:00:00Z"),
        "http://a.example/d": ("response", b"123", "1999-01-01T00:00:00Z")}
    assert any("WARC-Truncated" in t.value for t in spark.read.text(f"{scratch}/warc").collect())
