"""Web archives (WARC 1.1): one compressed member per record, read in parallel at any byte.

An archive is a file of gzip members, one for each record.  A reading task has
a range of bytes.  It looks for the first gzip header in its range whose
member starts a WARC record, reads on from record to record, and owns those
that start inside its range.  So one large archive is read by many tasks, and
no index is needed.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored
from fraudlens.session import new_work_dir
from fraudlens.sources.tables import read_table

#: Payloads of fewer bytes are stored again each time.
LEAST_REVISIT = 100
#: Compressed bytes of one reading task.
RANGE_BYTES = 64 << 20
#: Bytes read from a file at once, and passed on to be unpacked at once.
_READ, _STEP = 1 << 20, 1 << 15
#: Payload bytes that a reading task holds before it passes its records on.
_HELD = 4 << 20
#: A gzip header: the magic number, and deflate as the method.
_GZIP = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
           "payload_bytes long, payload_digest string")


def _record(record_id: str, uri: str | None, payload: bytes | None, length: int, digest: str, refers_to: str | None,
            date: str) -> bytes:
    """One compressed record; without payload it is a revisit, whose HTTP head still states the payload's length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = head + (payload or b"")
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", None if uri is None else quote(uri, safe=":/?#[]@!$&'()*+,;=%")),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("WARC-Refers-To", refers_to and f"<{refers_to}>"),
              ("WARC-Profile", refers_to and _PROFILE), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(block))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Archive ``(record_id, target_uri, payload, refers_to)`` rows; returns ``(path, bytes)`` of the files.

    A row with ``refers_to`` becomes a revisit of that record.  Each task
    writes one file under a name of its own, and only files of tasks that
    ended are returned, so a task that runs twice adds nothing.  ``folder`` is
    one that all executors reach.  A null payload counts as empty.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = FileSystem.from_uri(folder)
        path, size, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(batch[name] for name in ("record_id", "target_uri", "payload", "refers_to", "digest", "length"))):
                record_id, uri, payload, refers_to, digest, length = (value.as_py() for value in row)
                if out is None:
                    system.create_dir(root)
                    out = system.open_output_stream(path, compression=None)
                size += out.write(_record(record_id, uri, payload, length, digest, refers_to, stamp))
        if out is not None:
            out.close()
            yield pa.record_batch([pa.array([path]), pa.array([size])], ["path", "bytes"])

    payload = F.coalesce("payload", F.lit(b""))
    rows = pages.select("record_id", "target_uri", "refers_to", F.when(F.col("refers_to").isNull(), payload).alias("payload"),
                        F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("length"))
    return stored(rows.mapInArrow(write, "path string, bytes long"), "archives")


def list_archives(folder: str) -> list[tuple[str, int]]:
    """``(path, bytes)`` of all ``.warc.gz`` files in a folder and the folders below it.

    For archives from elsewhere: those that ``write_archives`` left behind may
    include files of tasks that were run again.
    """
    system, root = FileSystem.from_uri(folder)
    return [(f.path, f.size) for f in system.get_file_info(FileSelector(root, recursive=True))
            if f.type == FileType.File and f.path.endswith(".warc.gz")]


class _Window:
    """A few bytes of a file, from ``at`` on, that move forward."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file = file
        self.move(at)

    def move(self, at: int) -> None:
        self.file.seek(at)
        self.at, self.data, self.ahead = at, b"", memoryview(b"")

    def more(self) -> bool:
        if not self.ahead:
            self.ahead = memoryview(self.file.read(_READ))
        found, self.ahead = self.ahead[:_STEP], self.ahead[_STEP:]
        self.data += found
        return bool(found)

    def skip(self, count: int) -> None:
        self.at, self.data = self.at + count, self.data[count:]


def _starts_record(window: _Window) -> bool:
    """Whether the gzip member at the window's start decodes to the head of a record."""
    unpacker, at, found = zlib.decompressobj(wbits=31), 0, b""
    try:
        while len(found) < len(_VERSION) and not unpacker.eof:
            if at == len(window.data) and not window.more():
                return False
            found += unpacker.decompress(window.data[at:at + 512], 64)
            at = min(at + 512, len(window.data))
    except zlib.error:
        return False
    return found.startswith(_VERSION)


def _find_record(window: _Window, end: int) -> bool:
    """Move on to the next record that starts before ``end``."""
    while window.at < end:
        place = window.data.find(_GZIP)
        if place < 0:
            window.skip(max(len(window.data) - len(_GZIP) + 1, 0))
            if not window.more():
                return False
            continue
        window.skip(place)
        if window.at >= end:
            return False
        if _starts_record(window):
            return True
        window.skip(1)
    return False


def _read_member(window: _Window) -> bytes | None:
    """The content of the member at the window's start, which is then passed; null if it is damaged."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    begin = window.at
    try:
        while not unpacker.eof:
            if not window.data and not window.more():
                raise zlib.error("cut off")
            parts.append(unpacker.decompress(window.data))
            window.skip(len(window.data) - len(unpacker.unused_data))
    except zlib.error:
        # Search on right behind the damaged member's magic number.
        window.move(begin + 1)
        return None
    return b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(content: bytes) -> tuple | None:
    """The columns of ``RECORDS`` from an unpacked record; null if it is not whole.

    The payload is what follows the HTTP head, or the whole block of records
    that are not HTTP.  A revisit has no payload; its length and digest are
    those that its heads state.
    """
    head, gap, block = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not gap or not head.startswith(_VERSION) or not length.isdecimal() or len(block) < int(length):
        return None
    payload, http = block[:int(length)], {}
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(http_head)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    kind, digest, size = fields.get("warc-type"), hashlib.sha256(payload).hexdigest(), len(payload)
    if kind == "revisit":
        stated = http.get("content-length", "")
        payload, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        size = int(stated) if stated.isdecimal() else None
    return bare("warc-record-id"), kind, fields.get("warc-target-uri"), bare("warc-refers-to"), payload, size, digest


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple]:
    """The records that start at ``start`` or later and before ``end``; damaged ones are passed over."""
    window = _Window(file, start)
    while _find_record(window, end):
        content = _read_member(window)
        record = parse_record(content) if content is not None else None
        if record:
            yield record


def read_archives(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ``(path, bytes)`` archives, with the columns of ``RECORDS``.

    ``folder`` names the file system that holds the paths.  Files are dealt
    into ranges of ``range_bytes``, each one task's work.  A record belongs to
    the range in which it starts; damaged records are left out and reading
    goes on behind them.  An archive that is itself the uncompressed payload
    of a record can be taken for records of its own.
    """
    step = F.lit(range_bytes)
    ranges = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, step)).alias("start"))
    number = max(ranges.count(), 1)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.string()] * 4 + [pa.binary(), pa.int64(), pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, size = [], 0
                with system.open_input_file(path) as file:
                    for record in read_range(file, start, start + range_bytes):
                        rows.append(record)
                        size += record[5] or 0
                        if len(rows) == 1_000 or size > _HELD:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    return ranges.repartition(number).mapInArrow(read, RECORDS)


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT) -> DataFrame:
    """``pages`` with ``first_id``: the least ``page_id`` with the same payload, if the row has another id.

    Else it is null, as for payloads of fewer than ``least_bytes``.  A null id
    comes after all others.
    """
    digest = F.sha2("payload", 256)
    long_ones = pages.where(F.octet_length("payload") >= least_bytes)
    first = (long_ones.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    return (pages.withColumn("digest", digest).join(first, "digest", "left").drop("digest")
            .withColumn("first_id", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows, each payload of some length once; returns the files.

    A page's record is named ``urn:page:<page_id>``.
    """
    name = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    rows = mark_revisits(pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")))
    return write_archives(rows.select(name("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload",
                                      F.when(F.col("first_id").isNotNull(), name("first_id")).alias("refers_to")), folder)


def archived_pages(records: DataFrame) -> DataFrame:
    """Which page each record of ``archive_pages`` holds, and which page a revisit refers to."""
    page = lambda column: F.regexp_extract(column, "^urn:page:(.*)$", 1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def archive_stored_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the stored pages and report every record as the archives hold it."""
    folder = new_work_dir(spark, "warc")
    return archived_pages(read_archives(archive_pages(read_table(spark, root, "pages"), folder), folder))
