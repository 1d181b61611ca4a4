"""Conversion of legacy ARC archives to WARC.

An ARC file starts with a version block that names the fields of its record headers. Version 1 headers
have five fields (URL, IP address, date, content type, length), version 2 headers ten, with the length
last in both. ``parse_arc`` follows the declared lengths. Every record gets what WARC asks for and ARC
lacks: a record id made from its URL, date and content, an ISO date, a type and SHA-1 digests. The IP
address is kept; ``-`` stands for none.

``convert`` marks records whose payload an earlier record holds as revisits. Which one comes first is
found by a pre-aggregated minimum over (digest, order); payloads are shuffled once, by record id, so a
payload that a third of all records share does not gather in a task. Records are written one gzip member
each, in files with a separate offset index, and can be read back from there.

Defined results: a header with the wrong number of fields or a length beyond the file raises ValueError;
records with equal order and payload are told apart by their place; empty payloads are payloads like any
other unless ``least_bytes`` says otherwise; non-HTTP records become resources; no archives, no records.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.llm.record_files import read_records, write_records
from linkflow.runtime import checkpoint

#: Number of header fields by ARC version.
ARC_FIELDS = {b"1": 5, b"2": 10}
_BATCH_BYTES = 16 << 20
_EMPTY_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("ip_address", pa.string()), ("date", pa.string()),
                     ("content_type", pa.string()), ("record_type", pa.string()), ("http_head", pa.binary()), ("payload", pa.binary()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])
RECORD = ("record_id string, uri string, ip_address string, date string, content_type string, record_type string, "
          "http_head binary, payload binary, payload_digest string, payload_bytes long")
_READ = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("ip_address", pa.string()),
                   ("record_type", pa.string()), ("http_head", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.string())])


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return b32encode(sha1(data).digest()).decode()


def split_http(body: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message with its closing empty line, and the payload. Lines end in CR LF or LF."""
    gap = _EMPTY_LINE.search(body)
    end = gap.end() if gap else len(body)
    return body[:end], body[end:]


def parse_arc(content: bytes, name: str = "") -> Iterator[tuple]:
    """The records of an uncompressed ARC file as rows of ``RECORD``, without its version block."""
    at, fields = 0, 0
    while at < len(content):
        line_end = content.find(b"\n", at)
        header = content[at:line_end].split(b" ")
        if line_end < 0 or not header[-1].isdigit() or (fields and len(header) != fields):
            raise ValueError(f"no record header at byte {at} of {name}")
        start = line_end + 1
        end = start + int(header[-1])
        if end > len(content):
            raise ValueError(f"a record at byte {at} of {name} goes beyond the end")
        body = content[start:end]
        if not fields:
            fields = ARC_FIELDS[body[:1]]
        else:
            uri, address, date, kind = (field.decode("utf-8", "replace") for field in header[:4])
            http = uri.startswith(("http:", "https:")) and body.startswith(b"HTTP/")
            head, payload = split_http(body) if http else (b"", body)
            found = digest(payload)
            record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {date} {digest(head)} {found} {name} {at}").urn
            yield (f"<{record_id}>", uri, None if address in ("", "-") else address,
                   datetime.strptime(date[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ"), kind,
                   "response" if http else "resource", head, payload, found, len(payload))
        at = end + (content[end:end + 1] == b"\n")


def read_arcs(archives: DataFrame) -> DataFrame:
    """The records of a table of ARC files (name, content); ``spark.read.format("binaryFile")`` gives
    one for files on any store."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for row in parse_arc(content.as_py(), name):
                    rows.append(row)
                    size += row[-1]
                    if size > _BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    return archives.select("name", "content").mapInArrow(run, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_RECORD)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RECORD)], schema=_RECORD)


def http_header(name: str, head: str = "http_head") -> Column:
    """The value of an HTTP header, null without it."""
    found = F.regexp_extract(F.col(head).cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def warc_record(row: dict) -> bytes:
    """A WARC/1.1 record as one gzip member; a revisit keeps the HTTP head and leaves out the payload."""
    revisit = row["refers_to"] is not None
    block = row["http_head"] + (b"" if revisit else row["payload"])
    http = bool(row["http_head"])
    fields = {
        "WARC-Type": "revisit" if revisit else row["record_type"],
        "WARC-Record-ID": row["record_id"], "WARC-Target-URI": row["uri"], "WARC-Date": row["date"],
        "WARC-IP-Address": row["ip_address"],
        "Content-Type": "application/http; msgtype=response" if http else row["content_type"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Truncated": "length" if revisit else None, "X-Payload-Length": row["payload_bytes"], "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def members(data: bytes) -> Iterator[bytes]:
    """The contents of the gzip members that ``data`` consists of."""
    at = 0
    while at < len(data):
        unpacker, out = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            piece = data[at:at + (1 << 14)]
            if not piece:
                raise ValueError("the archive ends inside a record")
            out.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        yield b"".join(out)


def convert(archives: DataFrame, folder: str, order: Column, least_bytes: int = 0) -> DataFrame:
    """Write the records of ``archives`` as WARC files under the new ``folder`` and return their index.

    Of equal payloads of at least ``least_bytes``, the record with the smallest ``order``, an expression
    over the records' columns, is written whole and the others refer to it. ``archives`` is read twice and
    must give the same names and contents each time, as files and stored tables do."""
    records = read_arcs(archives)
    place = F.struct(order.alias("order"), "record_id")
    light = checkpoint(records.select("payload_digest", "payload_bytes", place.alias("place")))
    long = light.where(F.col("payload_bytes") >= least_bytes)
    first = checkpoint(long.groupBy("payload_digest").agg(F.min("place").alias("first")))
    later = long.join(first, "payload_digest").where("place.record_id != first.record_id").select(
        "place.record_id", F.col("first.record_id").alias("refers_to"))
    marked = records.join(later, "record_id", "left")
    payload = F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload")

    def frame(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int]]:
        for i in range(batch.num_rows):
            yield warc_record({name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}), 1

    return write_records(marked.select(*[payload if c == "payload" else c for c in marked.columns]), folder, frame, ".warc.gz")


def read_warcs(index: DataFrame) -> DataFrame:
    """(record_id, uri, ip_address, record_type, http_head, payload_digest, payload_bytes, refers_to) of every
    record, read from the files; a block that does not fit its digest raises ValueError."""
    def parse(data: bytes, before: int) -> Iterator[tuple]:
        for record in members(data):
            head, _, rest = record.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            block = rest[:int(fields["Content-Length"])]
            if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            http = fields["Content-Type"].startswith("application/http")
            yield (fields["WARC-Record-ID"], fields["WARC-Target-URI"], fields.get("WARC-IP-Address"), fields["WARC-Type"],
                   split_http(block)[0].rstrip(b"\r\n").decode("utf-8", "replace") if http else None,
                   fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), fields.get("WARC-Refers-To"))

    return read_records(index, parse, "record_id string, uri string, ip_address string, record_type string, "
                        "http_head string, payload_digest string, payload_bytes long, refers_to string", _READ)
