"""Conversion of legacy ARC archives to WARC, and reading of the result.

An ARC file opens with a version block that names the fields of its record lines: five in
version 1, ten in version 2. Records are found by their declared lengths alone. Each becomes
a WARC record with an identifier, timestamp, type and digests derived from it. Of records
with equal payloads one is a response, and the others are revisits that refer to it and
store no payload.

Archives are written by Spark's text writer, with the record end as line separator, so that
they are committed as a whole and land where the session's other files do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.workarea import RunArea

#: Payload bytes in one archive, roughly; readers hold a whole file.
FILE_BYTES = 32 << 20
_BATCH_BYTES = 8 << 20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "record_id string, uri string, ip string, date string, mime string, http boolean, head binary, payload binary, payload_digest string"
RECORDS = "record_id string, record_type string, uri string, date string, refers_to_id string, payload_digest string, http_headers map<string,string>, payload binary"


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and content of each record of an ARC file, its version block left out.

    Addresses and content types may hold spaces; the date between them tells them apart. Files
    may be compressed, also record by record. A record that is cut off, or a line that isn't
    one of a record, raises ``ValueError``.
    """
    data = _plain(data)
    at, names = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].rstrip(b"\r")
        start = at + len(line) + 1 if end < 0 else end + 1
        if not line:
            at = start
            continue
        after_type = len(names) - 5 if names else 0
        found = re.fullmatch(rf"(.*) (\S+) (\d{{8,14}}) (.*?){r' (\S+)' * after_type} (\d+)", line.decode("utf-8", "replace"))
        columns = found.groups() if found else ("-1",)
        if not found or start + int(columns[-1]) > len(data):
            raise ValueError(f"no whole record at byte {at}")
        content = data[start : start + int(columns[-1])]
        at = start + len(content)
        if names is None:
            version, fields = content.decode("ascii", "replace").splitlines()[:2]
            names = fields.split()
            if version.split()[0] not in ("1", "2") or names[-1] != "Archive-length":
                raise ValueError(f"unknown ARC version {version!r}")
        else:
            yield dict(zip(names, columns)), content


def _plain(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def http_parts(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head with the empty line that ends it, and payload. Some servers end lines in bare line feeds."""
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _captured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, data in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
            rows, held = [], 0
            for number, (fields, content) in enumerate(arc_records(data or b"")):
                http = content.startswith(b"HTTP/")
                head, payload = http_parts(content) if http else (b"", content)
                digits = fields["Archive-date"].ljust(14, "0")
                date = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"
                own = uuid.uuid5(uuid.NAMESPACE_URL, f"{path} {number} {fields['URL']} {date}")
                rows.append((f"urn:uuid:{own}", fields["URL"], fields["IP-address"], date, fields["Content-type"], http, head, payload, digest(payload)))
                held += len(content)
                if held > _BATCH_BYTES:
                    yield _batch(rows, CAPTURES)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, CAPTURES)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "map<string,string>": pa.map_(pa.string(), pa.string())}
    names, types = zip(*(c.split(" ") for c in schema.split(", ")))
    return pa.record_batch([pa.array(c, kinds[t]) for c, t in zip(zip(*rows), types)], names=names)


def http_header(name: str) -> Column:
    """A header field of the stored HTTP head, or null."""
    found = F.regexp_extract(F.decode("head", "ISO-8859-1"), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert(archives: DataFrame, area: RunArea, prefer: Column | None = None, revisit_bytes: int = 0) -> str:
    """Write the records of ARC files (path, content) as WARC files; returns their folder.

    Among records with equal payloads of ``revisit_bytes`` or more, the one with the largest
    ``prefer`` is the response (default: the latest date) and the others revisit it. Ties go
    to the larger record id. Empty files and an empty table give no records.
    """
    captures = area.write(archives.select("path", "content").mapInArrow(_captured, CAPTURES), "captures")
    order = F.struct((F.col("date") if prefer is None else prefer).alias("by"), "record_id")
    size = F.octet_length("payload")
    long = captures.where("http").where(size >= revisit_bytes)
    kept = long.groupBy("payload_digest").agg(F.max(order)["record_id"].alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    marked = captures.join(area.write(kept, "repeated_payloads"), "payload_digest", "left")
    revisit = F.col("http") & (size >= revisit_bytes) & F.coalesce(F.col("kept_id") != F.col("record_id"), F.lit(False))
    kind = F.when(revisit, "revisit").when(F.col("http"), "response").otherwise("resource")
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    marked = marked.select("*", kind.alias("kind"), block.alias("block"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("kind")),
        line("WARC-Record-ID", F.format_string("<%s>", "record_id")),
        line("WARC-Target-URI", F.col("uri")),
        line("WARC-Date", F.col("date")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(F.col("kind") == "revisit", F.concat(line("WARC-Refers-To", F.format_string("<%s>", "kept_id")), line("WARC-Profile", F.lit(_IDENTICAL)))).otherwise(""),
        line("Content-Type", F.when(F.col("http"), "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
    )
    mean = captures.agg(F.avg(size)).first()[0] or 1.0
    records = marked.select(F.concat(header.cast("binary"), "block").cast("string").alias("value"))
    folder = area.table_path("warc")
    writer = records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    writer.option("maxRecordsPerFile", max(1, math.ceil(FILE_BYTES / mean))).text(folder)
    return folder


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        start = end + 4
        at = start + int(fields["content-length"]) + 4
        if at > len(data):
            raise ValueError("the last record is cut off")
        yield fields, data[start : at - 4]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch["content"].to_pylist():
            rows, held = [], 0
            for fields, block in warc_records(_plain(data)):
                kind = fields["warc-type"]
                head, payload = http_parts(block) if kind in ("response", "revisit") else (b"", block)
                http = [(n.lower(), v.strip()) for n, _, v in (x.partition(":") for x in head.decode("latin-1").splitlines()[1:] if x)]
                bare = lambda name: (fields.get(name) or "").strip("<>") or None
                found = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
                if kind != "revisit" and found != digest(payload):
                    raise ValueError(f"{bare('warc-record-id')}: the payload differs from its digest")
                rows.append((bare("warc-record-id"), kind, fields.get("warc-target-uri"), fields.get("warc-date"), bare("warc-refers-to"), found, list(dict(http).items()), None if kind == "revisit" else payload))
                held += len(block)
                if held > _BATCH_BYTES:
                    yield _batch(rows, RECORDS)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, RECORDS)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in a folder. Revisits have a null payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(_read, RECORDS)
