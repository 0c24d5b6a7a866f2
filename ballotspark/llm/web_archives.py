"""Converting legacy ARC web archives to WARC, and reading WARC.

An ARC file starts with a version block that names the fields of all later header lines.  Each
header line ends with the length of the document behind it, so a file is cut by lengths alone,
whatever the documents hold.  The conversion makes up what WARC wants besides: record ids, times in
ISO form, record types and digests.  A payload that several records share is stored once.

Archives are read whole, one task each.  By custom they hold about 100 MB; Spark can't read files of 2 GB or more.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotspark.llm.storage import cut
from ballotspark.operators.lookup import bounded_broadcast

BATCH_BYTES = 16 << 20      # record content that a task hands on at a time
# Header fields if the version block names none.
ARC_FIELDS = {"1": "URL IP-address Archive-date Content-type Archive-length",
              "2": "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
HTTP_END = re.compile(rb"\r?\n\r?\n")
NAMED_FIELD = re.compile(r"^([^:\r\n]+):[ \t]*(.*?)\r?$", re.MULTILINE)

ARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("ip", pa.string()), ("date", pa.string()),
    ("media_type", pa.string()), ("head", pa.binary()), ("head_digest", pa.string()), ("block_digest", pa.string()),
    ("payload_digest", pa.string()), ("payload_key", pa.binary()), ("payload_bytes", pa.int64()), ("truncated", pa.bool_()),
    ("payload", pa.binary())])
WARC_RECORD = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("date", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("head", pa.binary()),
    ("payload", pa.binary())])


def digest(content: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers of a block and the payload behind them; other blocks are all payload."""
    end = HTTP_END.search(block) if block.startswith(b"HTTP/") else None
    return (block[:end.end()], block[end.end():]) if end else (b"", block)


def _header(line: bytes, names: list[str]) -> dict | None:
    """The fields of a header line, or None if it isn't one.  Blanks within the first field stay in it."""
    parts = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
    if len(parts) < len(names) or not parts[-1].isdecimal() or ":" not in parts[0]:
        return None
    return dict(zip(names, parts, strict=True))


def arc_blocks(body: bytes) -> Iterator[tuple[int, dict, bytes, bool]]:
    """``offset, header, block, truncated`` of every record in an ARC file.

    Lines that can't be a header are passed over, so reading goes on behind a damaged record.
    """
    names, at = ARC_FIELDS["1"].split(), 0
    while at < len(body):
        end = body.find(b"\n", at)
        end = len(body) if end < 0 else end
        line = body[at:end].rstrip(b"\r")
        version = line.startswith(b"filedesc:")
        header = _header(line, ARC_FIELDS["1"].split() if version else names)
        if header is None:
            at = end + 1
            continue
        length = int(header["Archive-length"])
        block = body[end + 1:end + 1 + length]
        if version:
            lines = block.decode("utf-8", "replace").splitlines()
            named = lines[1].split() if len(lines) > 1 else []
            names = named if named[-1:] == ["Archive-length"] else ARC_FIELDS.get(lines[0][:1] if lines else "", ARC_FIELDS["1"]).split()
        yield at, header, block, len(block) < length
        at = end + 1 + length


def _iso_time(date: str) -> str:
    """``yyyyMMddHHmmss`` as WARC writes it; missing digits are those of the year's first moment."""
    d = date + "19960101000000"[len(date):] if date.isdecimal() else "19960101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _arc_record(path: str, offset: int, header: dict, block: bytes, truncated: bool) -> dict:
    uri = header["URL"]
    head, payload = _split_http(block)
    kind = "warcinfo" if uri.startswith("filedesc:") else "response" if head else "resource"
    name = hashlib.blake2b(f"{path} {offset}".encode(), digest_size=16).digest()
    return {"record_id": f"urn:uuid:{uuid.UUID(bytes=name, version=5)}", "type": kind, "uri": uri, "ip": header.get("IP-address"),
            "date": _iso_time(header.get("Archive-date", "")), "media_type": header.get("Content-type"), "head": head,
            "head_digest": digest(head), "block_digest": digest(block), "payload_digest": digest(payload),
            "payload_key": hashlib.blake2b(payload, digest_size=16).digest(), "payload_bytes": len(payload),
            "truncated": truncated, "payload": payload}


def warc_records(body: bytes) -> Iterator[dict]:
    """Every record of a WARC file.  ``intact`` tells whether the payload has its stated digest; a
    revisit holds no payload, so it is null there."""
    at = body.find(b"WARC/")
    while at >= 0:
        end = HTTP_END.search(body, at)
        if end is None:
            return
        named = {k.lower(): v for k, v in NAMED_FIELD.findall(body[at:end.start()].decode("utf-8", "replace"))}
        length = int(named["content-length"])
        head, payload = _split_http(body[end.end():end.end() + length])
        stated = named.get("warc-payload-digest", "").removeprefix("sha1:")
        revisit = named["warc-type"] == "revisit"
        yield {"record_id": named["warc-record-id"].strip("<>"), "type": named["warc-type"], "uri": named.get("warc-target-uri"),
               "date": named.get("warc-date"), "refers_to": named.get("warc-refers-to", "").strip("<>") or None,
               "payload_digest": stated or digest(payload), "payload_bytes": int(named.get("payload-length", len(payload))),
               "intact": None if revisit else stated in ("", digest(payload)), "head": head, "payload": None if revisit else payload}
        at = body.find(b"WARC/", end.end() + length)


def _arc_file(path: str, body: bytes) -> Iterator[dict]:
    return (_arc_record(path, *block) for block in arc_blocks(body))


def _read(spark: SparkSession, location: str, records: Callable[[str, bytes], Iterator[dict]], schema: pa.Schema,
          with_payload: bool) -> DataFrame:
    """The records of all archives below ``location``; archives may be packed with gzip."""
    kept = schema if with_payload else schema.remove(schema.get_field_index("payload"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                body = content.as_buffer().to_pybytes()
                rows, size = [], 0
                for row in records(path.as_py(), gzip.decompress(body) if body[:2] == b"\x1f\x8b" else body):
                    rows.append(row)
                    size += len(row["head"]) + (len(row["payload"] or b"") if with_payload else 200)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kept)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kept)

    kinds = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long", pa.bool_(): "boolean"}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(location)
    return files.select("path", "content").mapInArrow(parse, ", ".join(f"{f.name} {kinds[f.type]}" for f in kept))


def read_arc(spark: SparkSession, location: str, with_payload: bool = True) -> DataFrame:
    """The records of ARC archives with what WARC needs to know of them."""
    return _read(spark, location, _arc_file, ARC_RECORD, with_payload)


def read_warc(spark: SparkSession, location: str, with_payload: bool = True) -> DataFrame:
    """The records of WARC archives."""
    return _read(spark, location, lambda _, body: warc_records(body), WARC_RECORD, with_payload)


def _revisits(records: DataFrame, prefer: Column, least_bytes: int) -> DataFrame:
    """``record_id, original``: responses whose payload another response keeps."""
    fits = (records.where((F.col("type") == "response") & (F.col("payload_bytes") >= least_bytes))
            .withColumn("first", F.struct(prefer.alias("prefer"), "record_id", "uri", "date")))
    shared = cut(fits.groupBy("payload_key").agg(F.max("first").alias("original"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    return cut(fits.join(bounded_broadcast(shared), "payload_key")
               .where(F.col("original.record_id") != F.col("record_id")).select("record_id", "original"))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _warc_text(record_type: Column) -> Column:
    """A WARC record without the blank lines at its end."""
    revisit = record_type == "revisit"
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    http = F.length("head") > 0
    original = F.col("original")
    fields = [
        F.lit("WARC/1.0"), _field("WARC-Type", record_type), _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.col("date")), F.when(record_type != "warcinfo", _field("WARC-Target-URI", F.col("uri"))),
        _field("WARC-IP-Address", F.when(F.col("ip").rlike(r"^(?!0\.0\.0\.0)[0-9A-Fa-f.:]+$"), F.col("ip"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _field("WARC-Refers-To", F.concat(F.lit("<"), original["record_id"], F.lit(">"))),
        _field("WARC-Refers-To-Target-URI", original["uri"]), _field("WARC-Refers-To-Date", original["date"]),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        _field("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(revisit, F.col("head_digest")).otherwise(F.col("block_digest")))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("Payload-Length", F.col("payload_bytes").cast("string")),
        _field("Content-Type", F.when(http, F.lit("application/http; msgtype=response")).otherwise(F.col("media_type"))),
        _field("Content-Length", F.octet_length(block).cast("string"))]
    head = F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), block).cast("string")


def convert_archives(spark: SparkSession, source: str, target: str, prefer: Column | None = None,
                     least_bytes: int = 0, compression: str = "none") -> None:
    """Write the ARC archives below ``source`` as WARC archives to the new folder ``target``.

    Version blocks become ``warcinfo`` records, HTTP answers ``response`` and other documents
    ``resource`` records.  Of responses with equal payloads of at least ``least_bytes`` bytes one keeps
    the payload, and ``revisit`` records point to it: the one with the highest ``prefer``, an expression
    on the columns of :func:`read_arc` but its payload, else the earliest.  Record ids follow from file and
    offset, so a rerun writes the same records.  A record cut short by the end of its file is marked as
    truncated; lines between records that are no header are left out; an empty archive gives no record.
    With ``compression="gzip"`` each archive is packed as a whole rather than record by record.
    """
    if prefer is None:
        prefer = -F.unix_timestamp(F.to_timestamp("date"))
    revisits = _revisits(read_arc(spark, source, with_payload=False), prefer, least_bytes)
    records = read_arc(spark, source).join(bounded_broadcast(revisits), "record_id", "left")
    kind = F.when(F.col("original").isNotNull(), F.lit("revisit")).otherwise(F.col("type"))
    # Every record is followed by two line ends, which the text format writes as its separator.
    (records.select(_warc_text(kind).alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", compression).text(target))
