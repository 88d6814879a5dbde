"""Converting legacy ARC web archives to WARC, and reading WARC back.

An ARC file is a version block, which names the fields of the header lines,
and then records: one header line, whose last field is the length of the
content, and the content. The version decides how many fields a header line
has; fields are counted from the right, since old URLs may hold spaces.

Each record becomes a WARC record with what ARC lacks: an identifier derived
from the record itself (converting again gives the same ones), an ISO date,
a type and a SHA-1 digest of the payload. The version block becomes a
``warcinfo`` record. Of captures with equal payloads, the earliest is the
``response`` and the others are ``revisit`` records that refer to it.

A header line that does not parse is skipped, and reading goes on at the next
line. A record that its file cuts short keeps the bytes there are. Empty
payloads are payloads like any other, and so are very long ones, as long as their
file fits into one value of 2 GB. Equal captures of one instant differ by URL,
then by their place in the archives. Folders without records give none.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# fields of a header line by the version in the version block
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_SCHEMA = ("archive string, place long, kind string, url string, date string, mime string, "
              "http_head binary, payload binary, payload_bytes long, payload_digest string, record_id string")
WARC_SCHEMA = ("record_type string, record_id string, date timestamp, url string, payload_digest string, "
               "payload_bytes long, refers_to_id string, refers_to_url string, refers_to_date timestamp, payload binary")
CHUNK = 1 << 20


class Stream:
    """Reads lines and byte counts from a file's bytes, unpacking gzip (also
    of many members) a piece at a time."""

    def __init__(self, content: bytes):
        self.packed, self.at = memoryview(content), 0
        self.gzip = zlib.decompressobj(31) if content[:2] == b"\x1f\x8b" else None
        self.buffer = bytearray()

    def _more(self) -> bool:
        if self.gzip and self.gzip.eof:
            self.packed, self.at = memoryview(self.gzip.unused_data + bytes(self.packed[self.at:])), 0
            self.gzip = zlib.decompressobj(31)
        piece = self.packed[self.at:self.at + CHUNK]
        self.at += len(piece)
        self.buffer += self.gzip.decompress(piece) if self.gzip else piece
        return bool(piece)

    def line(self) -> bytes | None:
        """The next line with its end, or None at the end of the file."""
        searched = 0
        while (end := self.buffer.find(b"\n", searched)) < 0:
            searched = len(self.buffer)
            if not self._more():
                end = len(self.buffer) - 1
                break
        found = bytes(self.buffer[:end + 1])
        del self.buffer[:end + 1]
        return found or None

    def take(self, size: int) -> bytes:
        while len(self.buffer) < size and self._more():
            pass
        found = bytes(self.buffer[:size])
        del self.buffer[:size]
        return found


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP head and body; content without a head is all body."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [m.end() for m in [re.search(rb"\r?\n\r?\n", content)] if m]
    return (content[:ends[0]], content[ends[0]:]) if ends else (content, b"")


def arc_records(archive: str, content: bytes):
    """The records of one ARC file, in order."""
    stream, fields, place = Stream(content), ARC_FIELDS["1"], 0
    while (line := stream.line()) is not None:
        text = line.strip()
        is_info = text.startswith(b"filedesc:")
        named = text.rsplit(b" ", len(fields) - 1)
        if not (text and text.rpartition(b" ")[2].isdigit() and (is_info or len(named) == len(fields))):
            continue
        body = stream.take(int(text.rpartition(b" ")[2]))
        if is_info:
            fields = ARC_FIELDS.get(body[:1].decode("latin-1"), fields)
            named = text.split(b" ")
        url, _, date, mime = (x.decode("utf-8", "replace") for x in named[:4])
        head, payload = (b"", body) if is_info else split_http(body)
        digest = payload_digest(payload)
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{archive} {place} {date} {url} {digest}")
        yield (archive, place, "warcinfo" if is_info else "response", url, date.ljust(14, "0")[:14], mime,
               head, payload, len(payload), digest, str(record_id))
        place += 1


def _batches(records, names: list[str], types: list[pa.DataType], byte_limit: int = 8 << 20):
    """Arrow batches of bounded size from an iterator of tuples."""
    rows, size = [], 0

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for row in records:
        rows.append(row)
        size += 200 + sum(len(x) for x in row if isinstance(x, bytes))
        if size >= byte_limit:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _files(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column("path")[i].as_py(), batch.column("content")[i].as_py()


def binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")


def read_arc(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of ARC files given as rows of path and content. Without
    ``payloads``, the records' contents are measured, but left out."""
    names = [f.split()[0] for f in ARC_SCHEMA.split(", ")]
    types = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.int64(), pa.string(), pa.string()]

    def parse(batches):
        # names, not paths: ids stay the same when archives move
        records = (r for path, content in _files(batches) for r in arc_records(path.rpartition("/")[2], content))
        yield from _batches(records if payloads else ((*r[:6], None, None, *r[8:]) for r in records), names, types)

    return archives.mapInArrow(parse, ARC_SCHEMA)


def with_originals(records: DataFrame, headers: DataFrame, least_bytes: int = 0, first: Column | None = None) -> DataFrame:
    """Adds ``original``: for a capture whose payload (of at least
    ``least_bytes``) an earlier capture already has, that capture's date, url
    and record_id. ``headers`` are the same records, contents not needed.
    ``first``, an expression over their columns, takes the place of the date
    in saying which of equal captures comes first."""
    own = F.struct((F.lit(0) if first is None else first).alias("first"), "date", "url", "archive", "place", "record_id")
    repeated = (headers.where((F.col("kind") == "response") & (F.col("payload_bytes") >= least_bytes))
                .groupBy("payload_digest").agg(F.min(own).alias("original"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("payload_digest").alias("repeated_digest"), "original"))
    is_copy = ((records["payload_digest"] == repeated["repeated_digest"]) & (records["kind"] == "response")
               & (own != F.col("original")))
    return records.join(repeated, is_copy, "left").drop("repeated_digest")


def _iso(date: Column) -> Column:
    return F.regexp_replace(date, "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")


def warc_bytes(records: DataFrame) -> DataFrame:
    """The WARC form of every record as one binary column, without the very
    last line feed."""
    is_copy = F.col("original").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.when(is_copy, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_copy, "revisit").otherwise(F.col("kind"))),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))),
        line("WARC-Date", _iso(F.col("date"))),
        F.when(F.col("kind") == "warcinfo", line("WARC-Filename", F.col("archive"))).otherwise(
            line("WARC-Target-URI", F.col("url"))),
        F.when(is_copy, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "original.record_id", F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("original.url")),
            line("WARC-Refers-To-Date", _iso(F.col("original.date"))))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Type", F.when(F.octet_length("http_head") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"))
    return records.select(F.concat(head.cast("binary"), block, F.lit("\r\n\r").cast("binary")).alias("record"))


def write_records(records: DataFrame, folder: str) -> None:
    """Write a binary column as gzip files, each value followed by a line
    feed. The text writer copies bytes as they are."""
    (records.select(F.col(records.columns[0]).cast("string").alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\n").text(folder))


def convert_archives(archives: DataFrame, folder: str, least_bytes: int = 0, first: Column | None = None) -> None:
    """Convert ARC files (rows of path and content) to WARC files in ``folder``.
    For ``least_bytes`` and ``first`` see ``with_originals``."""
    records = with_originals(read_arc(archives), read_arc(archives, payloads=False), least_bytes, first)
    write_records(warc_bytes(records), folder)


def warc_records(content: bytes):
    """Header fields (lower-case names) and block of every WARC record."""
    stream = Stream(content)
    while (line := stream.line()) is not None:
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.line()) and line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.take(int(fields.get("content-length") or 0))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in ``folder``. Revisits have no payload
    of their own; its length and digest come from their header."""
    names = [f.split()[0] for f in WARC_SCHEMA.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    bare = lambda value: value and value.removeprefix("<urn:uuid:").removesuffix(">")

    def parse(batches):
        def rows():
            for _, content in _files(batches):
                for f, block in warc_records(content):
                    is_copy = f.get("warc-type") == "revisit"
                    payload = None if is_copy else split_http(block)[1]
                    size = int(f.get("x-payload-length") or 0) if is_copy else len(payload)
                    digest = f.get("warc-payload-digest", "").removeprefix("sha1:") if is_copy else payload_digest(payload)
                    yield (f.get("warc-type"), bare(f.get("warc-record-id")), f.get("warc-date"), f.get("warc-target-uri"),
                           digest, size, bare(f.get("warc-refers-to")),
                           f.get("warc-refers-to-target-uri"), f.get("warc-refers-to-date"), payload)
        yield from _batches(rows(), names, types)

    return (binary_files(spark, folder).mapInArrow(parse, WARC_SCHEMA.replace("timestamp", "string"))
            .withColumns({c: F.try_to_timestamp(c) for c in ("date", "refers_to_date")}))
