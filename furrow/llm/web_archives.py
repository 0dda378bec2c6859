"""Conversion of ARC archives, the format of older web crawls, into WARC archives.

An archive is one stream: a record's header declares its length, and only that says where the next one
begins. Spark reads the packed files line by line, each in one task, and a task puts the
records together again, so that no more than a few records are in memory. Spark also writes the
new archives; so they appear only when complete, on any file system that it knows.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.session import cut_lineage

SMALLEST_SHARED = 100  # bytes of a payload from which on equal ones are stored once
RECORDS_PER_FILE = 50_000
BATCH_BYTES = 1 << 24

# Fields of a record's header line by version of the format, if the archive doesn't name them itself.
ARC_FIELDS = {
    b"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    b"2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"],
}
CAPTURE = (
    "record_id string, kind string, url string, ip string, date string, content_type string, "
    "truncated boolean, http binary, payload binary, payload_bytes bigint, payload_digest string"
)
RECORD = (
    "record_id string, record_type string, refers_to string, url string, date string, "
    "http binary, payload binary, payload_bytes bigint, payload_digest string"
)


class _Stream:
    """The bytes of one archive, taken by line or by count."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.held = lines, None

    def line(self) -> bytes | None:
        """The next line without its end; None after the last one."""
        line, self.held = (next(self.lines, None), None) if self.held is None else (self.held, None)
        return line

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer if the archive ends before."""
        pieces, got = [], -1
        while got < size and size and (line := self.line()) is not None:
            pieces.append(line)
            got += len(line) + 1
        data = b"\n".join(pieces)
        if len(data) > size:
            self.held = data[size:]
        return data[:size]


def _text(value: bytes) -> str:
    return value.decode("utf-8", "replace")


def _split_http(document: bytes) -> tuple[bytes, bytes]:
    """Header of an HTTP response, with the empty line after it, and payload; what doesn't begin as one is all payload."""
    end = document.find(b"\r\n\r\n") if document.startswith(b"HTTP/") else -1
    return (document[: end + 4], document[end + 4 :]) if end >= 0 else (b"", document)


def arc_records(stream: _Stream, payloads: bool) -> Iterator[tuple]:
    """Rows of ``CAPTURE`` for the records of an ARC archive. Lines that are no header of its version are passed over."""
    fields = ARC_FIELDS[b"1"]
    while (line := stream.line()) is not None:
        about = line.startswith(b"filedesc://")
        values = line.rstrip(b"\r").rsplit(b" ", 9 if about and line.count(b" ") >= 9 else 4 if about else len(fields) - 1)
        if len(values) < 5 or not about and len(values) != len(fields) or not values[-1].isdigit():
            continue
        size = int(values[-1])
        document = stream.take(size)
        if about:  # the first record tells the version and names the fields
            version, _, names = document.partition(b"\n")
            named = _text(names.split(b"\n")[0]).split()
            fields = named if named[-1:] == ["Archive-length"] else ARC_FIELDS.get(version[:1], fields)
            named = ARC_FIELDS[b"1"]
        else:
            named = fields
        header = dict(zip(named, map(_text, values), strict=False))
        http, payload = (b"", document) if about else _split_http(document)
        digest = hashlib.sha256(payload).hexdigest()
        kind = "warcinfo" if about else "response" if http else "resource"
        name = "\n".join([kind, *map(_text, values), hashlib.sha256(http).hexdigest(), digest])
        yield (
            f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>",
            kind,
            header["URL"],
            header.get("IP-address"),
            header.get("Archive-date"),
            header.get("Content-type"),
            len(document) < size,
            http,
            payload if payloads else None,
            len(payload),
            digest,
        )


def warc_records(stream: _Stream, payloads: bool) -> Iterator[tuple]:
    """Rows of ``RECORD`` for the records of a WARC archive; digests are those of the payloads
    that are there. A revisit has no payload, but the digest of the one that it stands for."""
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.line()) and line != b"\r":
            name, _, value = _text(line).partition(":")
            header[name.lower()] = value.strip()
        http, payload = _split_http(stream.take(int(header.get("content-length", 0))))
        revisit = header.get("warc-type") == "revisit"
        yield (
            header.get("warc-record-id"),
            header.get("warc-type"),
            header.get("warc-refers-to"),
            header.get("warc-target-uri"),
            header.get("warc-date"),
            http,
            payload if payloads and not revisit else None,
            None if revisit else len(payload),
            header.get("warc-payload-digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        )


def _read(spark: SparkSession, path: str, records, schema: str, payloads: bool) -> DataFrame:
    names, types = zip(*(c.split() for c in schema.split(", ")), strict=True)
    arrow = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_()}

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, arrow[t]) for c, t in zip(zip(*rows), types, strict=True)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for b in batches for line in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        rows, size = [], 0
        for _, of_file in groupby(lines, itemgetter(0)):
            for row in records(_Stream(map(itemgetter(1), of_file)), payloads):
                rows.append(row)
                size += 500 + sum(len(x) for x in row if isinstance(x, bytes))
                if size > BATCH_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
        if rows:
            yield batch(rows)

    whole = F.when(F.col("_metadata.file_block_start") == 0, F.col("value").cast("binary")).otherwise(
        F.raise_error(F.lit("an archive that isn't packed can't be read in parts: pack it with gzip"))
    )
    lines = spark.read.text(path, lineSep="\n").select(F.xxhash64("_metadata.file_path").alias("file"), whole.alias("line"))
    return lines.mapInArrow(parse, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the ARC archives (version 1 or 2, ``.gz``) in ``path``, with a ``record_id`` that
    follows from the record alone, so that equal records have equal ones. ``http`` is the header of the response.
    ``truncated`` marks a record that ends before its declared length. Without ``payloads`` only their length and digest are given."""
    return _read(spark, path, arc_records, CAPTURE, payloads)


def _warc_text(first: Column) -> Column:
    """A record as the text of its lines; the last line's end is the writer's."""
    revisit = F.col("kind").isin("response", "resource") & (first != F.col("record_id"))
    digits = F.regexp_extract(F.coalesce("date", F.lit("")), "^[0-9]{4,14}", 0)
    date = F.concat(digits, F.substr(F.lit("19700101000000"), F.length(digits) + 1))
    date = F.regexp_replace(date, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    kind = F.when(F.col("kind") == "response", F.lit("application/http; msgtype=response"))
    kind = kind.when(F.col("kind") == "warcinfo", F.lit("text/plain"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.col("kind"))),
        F.concat(F.lit("WARC-Record-ID: "), F.col("record_id")),
        F.concat(F.lit("WARC-Date: "), date),
        F.when(F.col("kind") != "warcinfo", F.concat(F.lit("WARC-Target-URI: "), F.col("url"))),
        F.when(F.col("ip").rlike("^[0-9a-fA-F.:]+$") & (F.col("ip") != "0.0.0.0"), F.concat(F.lit("WARC-IP-Address: "), F.col("ip"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), first)),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(F.col("truncated"), F.lit("WARC-Truncated: unspecified")),
        F.concat(F.lit("Content-Type: "), F.coalesce(kind, "content_type", F.lit("application/octet-stream"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.octet_length(payload)),
        F.lit("\r\n"),
    ]
    return F.concat(F.concat_ws("\r\n", *lines).cast("binary"), "http", payload, F.lit(b"\r\n\r")).cast("string")


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column | None = None) -> None:
    """Write the records of the ARC archives in ``arc_path`` as WARC archives to the new folder ``warc_path``.

    Of records with equal payloads of at least ``SMALLEST_SHARED`` bytes, the first by ``order`` (a column
    over those of :func:`read_arc` without payloads; by date if not given) keeps the payload, and the others become
    revisits that refer to it. Missing digits of a date are filled from 1970-01-01. Repeated records are all written, equal as they are.
    """
    order = F.struct("date") if order is None else order
    heads = read_arc(spark, arc_path, payloads=False).where((F.col("payload_bytes") >= SMALLEST_SHARED) & (F.col("kind") != "warcinfo"))
    first = F.min(F.struct(order.alias("order"), "record_id"))["record_id"].alias("first_id")
    # Only payloads that occur more than once; written first, so that Spark knows their number when it joins.
    shared = cut_lineage(heads.groupBy("payload_digest").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"))
    records = read_arc(spark, arc_path).join(shared, "payload_digest", "left")
    lines = records.select(_warc_text(F.coalesce("first_id", "record_id")).alias("value"))
    lines.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path, compression="gzip", lineSep="\n")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC archives (``.gz``) in ``path``. ``payload_digest`` is worked out
    from the payload. Revisits have no payload of their own: see :func:`with_originals`."""
    return _read(spark, path, warc_records, RECORD, payloads)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` without payloads, and ``columns`` of the record that each revisit refers to, as ``original_...``."""
    records = cut_lineage(records.drop("payload"))
    sought = records.where("record_type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    originals = records.where("record_type <> 'revisit'").join(sought, "record_id", "left_semi").dropDuplicates(["record_id"])
    originals = originals.select(F.col("record_id").alias("refers_to"), *[F.col(c).alias(f"original_{c}") for c in columns])
    revisits = records.where("record_type = 'revisit'").join(cut_lineage(originals), "refers_to", "left")
    others = records.where("record_type <> 'revisit'")
    return revisits.unionByName(others, allowMissingColumns=True)
