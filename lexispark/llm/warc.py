"""Web pages in WARC archives: written once, read back record by record.

An archive is a sequence of gzip members with one record each, as crawlers exchange
them. A page is a ``response`` record. Of pages with equal payloads only that with the
smallest id is one; the others become ``revisit`` records, which name it and hold the
HTTP headers without the payload.

The reader never holds more than a record's headers and one piece of its content: it
decompresses a member piece by piece, frames the content by ``Content-Length`` and
computes both digests on the way.

Every write task makes its own archives under new names and reports them when they are
closed, so what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.batches import broadcast_if_small
from lexispark.session import fresh_dir

PIECE_BYTES = 1 << 16
#: An archive that has grown to this size is closed and the next one begun.
ARCHIVE_BYTES = 1_000_000_000
#: Groups of equal pages with more than this share of all pages are joined apart; there are fewer than its inverse.
HOT_SHARE = 1e-4

PAGE_URN = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, valid boolean")
BLANK_LINE = b"\r\n\r\n"


# ---------------------------------------------------------------- files


def _open(path: str, mode: str):
    """A shared file as a stream; ``path`` may have any scheme that Arrow's file systems know."""
    from pyarrow import fs

    if "://" not in path:  # Hadoop writes local paths as file:/folder
        system, name = fs.LocalFileSystem(), path.removeprefix("file:")
    else:
        system, name = fs.FileSystem.from_uri(path)
    if mode == "r":
        return system.open_input_stream(name, buffer_size=1 << 20)
    system.create_dir(name.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(name, buffer_size=1 << 20)


# ---------------------------------------------------------------- writing


def _digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _member(headers: dict[str, str], *content: bytes) -> bytes:
    """One record as a gzip member of its own."""
    block = hashlib.sha1()
    for part in content:
        block.update(part)
    headers |= {"WARC-Block-Digest": _digest(block.digest()), "Content-Length": str(sum(map(len, content)))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join([packer.compress(p) for p in (head.encode(), *content, BLANK_LINE)]) + packer.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """The record of one page: a revisit if ``first`` names an equal page, else a response."""
    name = f"{PAGE_URN}{'' if page_id is None else page_id}"
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or name)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<{name}>",
               "WARC-Date": date, "WARC-Target-URI": uri, "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": _digest(hashlib.sha1(payload).digest())}
    if first is None:
        return _member(headers, http, payload)
    return _member(headers | {"WARC-Refers-To": f"<{PAGE_URN}{first}>", "WARC-Profile": SAME_PAYLOAD}, http)


def first_of_equal(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``first``: the smallest id among pages with the same payload, where that is another page.

    Payloads below ``min_bytes`` have none. Only groups of equal pages are joined. The
    few that hold a large share of all pages are sent to every task, so such a group
    never meets in one.
    """
    same = F.struct(F.sha1("payload").alias("sha1"), F.length("payload").alias("size"), F.xxhash64("payload").alias("hash"))
    keyed = pages.withColumn("same", same)
    groups = (keyed.filter(F.col("same.size") >= min_bytes).groupBy("same")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    path = fresh_dir(pages.sparkSession, "equal-pages")
    groups.write.parquet(path)
    groups = pages.sparkSession.read.parquet(path)
    large = pages.count() * HOT_SHARE
    hot = groups.filter(F.col("n") > large).select("same", F.col("first").alias("hot"))
    rest = groups.filter(F.col("n") <= large).select(F.col("same").alias("other"), "first")
    # pages that are settled get keys of their own, which spread over all tasks
    settled = F.struct(F.lit("").alias("sha1"), F.lit(-1).alias("size"), F.xxhash64("page_id", "url").alias("hash"))
    found = (keyed.join(F.broadcast(hot), "same", "left")
             .withColumn("other", F.when(F.col("hot").isNull(), F.col("same")).otherwise(settled))
             .join(broadcast_if_small(rest), "other", "left"))
    first = F.coalesce("hot", "first")
    return found.select("page_id", "url", "payload", F.when(~first.eqNullSafe(F.col("page_id")), first).alias("first"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as archives under ``path``; returns ``archive, records, bytes`` of each.

    A null html has an empty payload, a null url becomes the record's own name. Rows
    that repeat the smallest id of equal pages are responses all; without any id, so
    are all. Pages with less than ``min_bytes`` of html are never revisits. Other
    columns are ignored. An empty table makes no archive.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None

        def close() -> pa.RecordBatch:
            archive.close()
            return pa.RecordBatch.from_pylist([{"archive": name, "records": records, "bytes": size}])

        for batch in batches:
            for page_id, url, payload, first in zip(*(batch.column(i) for i in range(4))):
                if archive is None:
                    name, records, size = f"{path}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    archive = _open(name, "w")
                    archive.write(_member({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date,
                                           "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                data = page_record(page_id.as_py(), url.as_py(), payload.as_py(), first.as_py(), date)
                archive.write(data)
                records, size = records + 1, size + len(data)
                if size >= archive_bytes:
                    yield close()
                    archive = None
        if archive is not None:
            yield close()

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    made = fresh_dir(spark, "archives")
    first_of_equal(rows, min_bytes).mapInArrow(write, "archive string, records long, bytes long").write.parquet(made)
    return spark.read.parquet(made)


# ---------------------------------------------------------------- reading


class Members:
    """The gzip members of a stream one after another, decompressed in pieces of bounded size."""

    def __init__(self, stream):
        self.stream, self.raw, self.member = stream, b"", None

    def next(self) -> bool:
        """Start the next member; False at the end of the stream."""
        self.raw = self.raw or self.stream.read(PIECE_BYTES)
        self.member = zlib.decompressobj(31)
        return bool(self.raw)

    def read(self) -> bytes:
        """The next piece of the member, empty at its end."""
        while not self.member.eof:
            self.raw = self.raw or self.stream.read(PIECE_BYTES)
            ended = not self.raw
            piece = self.member.decompress(self.raw, PIECE_BYTES)
            self.raw = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if piece:
                return piece
            if ended and not self.member.eof:
                raise ValueError("the archive ends within a record")
        return b""


def _until_blank_line(pieces: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and the bytes already read behind them."""
    head = b""
    while BLANK_LINE not in head:
        piece = next(pieces, b"")
        if not piece:
            raise ValueError("a record has no end of headers")
        head += piece
    head, rest = head.split(BLANK_LINE, 1)
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def _content(pieces: Iterator[bytes], rest: bytes, length: int, block) -> Iterator[bytes]:
    """Exactly ``length`` bytes of content, added to the digest ``block``; the record must end there."""
    while length > 0:
        rest = rest or next(pieces, b"")
        if not rest:
            raise ValueError("a record is shorter than its Content-Length")
        part, rest = rest[:length], rest[length:]
        length -= len(part)
        block.update(part)
        yield part
    while len(rest) <= len(BLANK_LINE) and (piece := next(pieces, b"")):
        rest += piece
    if rest != BLANK_LINE:
        raise ValueError("a record is longer than its Content-Length")


def read_records(stream, keep_payload: bool = False) -> Iterator[dict]:
    """The records of an open archive in order, as rows of ``RECORDS``.

    ``valid`` says that the block digest and, for records with a payload, the payload
    digest agree with the content. A revisit states the length and digest of the
    payload that it leaves out. ``keep_payload`` adds ``payload``. Damaged archives
    raise a ValueError or zlib.error.
    """
    members = Members(stream)
    while members.next():
        pieces = iter(members.read, b"")
        fields, rest = _until_blank_line(pieces)
        block, payload, size, kept = hashlib.sha1(), hashlib.sha1(), 0, []
        content = _content(pieces, rest, int(fields["content-length"]), block)
        kind, http = fields["warc-type"], {}
        if fields.get("content-type", "").startswith("application/http"):
            http, first = _until_blank_line(content)
            content = (part for parts in ([first], content) for part in parts)
        for part in content:
            payload.update(part)
            size += len(part)
            if keep_payload:
                kept.append(part)
        stated = fields.get("warc-payload-digest")
        valid = fields.get("warc-block-digest") in (None, _digest(block.digest()))
        if kind == "revisit":
            size = int(http.get("content-length", size))
        else:
            valid &= stated in (None, _digest(payload.digest()))
            stated = _digest(payload.digest())
        row = {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind,
               "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
               "payload_bytes": size, "payload_digest": stated and stated.removeprefix("sha1:"), "valid": valid}
        yield row | {"payload": b"".join(kept)} if keep_payload else row


def read_archives(archives: DataFrame, keep_payload: bool = False) -> DataFrame:
    """All records of the archives that the column ``archive`` names, one task reading an archive at a time."""
    schema = RECORDS + ", payload binary" * keep_payload
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
    arrow = pa.schema([(name, types[field.split()[1]]) for name, field in zip(names, schema.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with _open(name, "r") as stream:
                    for row in read_records(stream, keep_payload):
                        rows.append(row)
                        size += 200 + len(row.get("payload", b""))
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    number = max(1, archives.count())
    return archives.select("archive").repartition(number).mapInArrow(read, schema)


def page_of(record_id) -> F.Column:
    """The page id in a record's name; null for other records."""
    return F.regexp_extract(record_id, f"^{PAGE_URN}(-?[0-9]+)$", 1).try_cast("long")
