"""Web archives (WARC 1.1): writing pages as records, and reading archives that may be damaged.

**Writing.** Every page becomes a record of its own, packed as one gzip member, so
readers can start at any record. Of pages with equal payloads the one with the
smallest identifier holds it as a ``response``; the others are ``revisit`` records,
which state its length and digest and refer to it. Each task writes one file under
a hidden name and renames it when complete; a repeated task replaces its own file.

**Reading.** Each file is read by one task as a stream, which holds one record at a
time. A record counts if its member unpacks, its length leads to a record's end and
its digest, if stated, is right. Where a check fails, the reader looks for the
next gzip member or, in unpacked archives, the next version line from which a
record can be read, goes on there, and returns the skipped bytes as a row of its own.

Pages whose payload is NULL have an empty one, and those without a URL name none. A
NULL identifier gives way to any other; rows that repeat an identifier and its
payload are all alike. An empty table leaves a folder without files.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = b"\r\n"
ENDING = CRLF + CRLF
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK = 1 << 20
# A longer header, or a record stated to be longer than this, is taken for damage.
LONGEST_HEADER = 1 << 20
LONGEST_RECORD = 1 << 30
# Unpacked bytes of records that one Arrow batch holds, beyond the last record.
BATCH_BYTES = 16 << 20

RECORD_SCHEMA = (
    "file string, start long, end long, damage string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_bytes long, payload_digest string, payload binary"
)
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_ARROW_SCHEMA = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in RECORD_SCHEMA.split(", "))])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: Column | str) -> Column:
    """The identifier that a written page's record has."""
    return F.concat(F.lit("<urn:page:"), F.url_encode(F.coalesce(F.col(page_id).cast("string"), F.lit(""))), F.lit(">"))


def page_of(record: Column | str) -> Column:
    """The page's own identifier, as text, from its record's; NULL if it had none."""
    return F.nullif(F.url_decode(F.regexp_extract(record, "^<urn:page:(.*)>$", 1)), F.lit(""))


def _with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``first``, the smallest identifier with the same payload, to ``id``, ``url`` and ``payload``.

    Copies are dealt into as many runs as the session has shuffle partitions, so no
    task gets all rows of a payload, however many pages have it.
    """
    runs = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run = F.pmod(F.xxhash64("id", "url"), F.lit(runs))
    dealt = pages.withColumns({"digest": F.unhex(F.sha2("payload", 256)), "run": run})
    entries = dealt.where(F.octet_length("payload") >= least_bytes).groupBy("digest", "run").agg(F.min("id").alias("first"))
    firsts = entries.groupBy("digest").agg(F.min("first").alias("first"))
    down = entries.select("digest", "run").join(firsts, "digest")
    found = dealt.join(down, ["digest", "run"], "left")
    small = F.octet_length("payload") < least_bytes
    return found.select("id", "url", "payload", F.when(small, F.col("id")).otherwise(F.col("first")).alias("first"))


def _packed(page: dict, date: str) -> bytes:
    """One page as a gzip member."""
    payload = page["payload"]
    response = page["refers_to"] is None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if response else http
    fields = {
        "WARC-Type": "response" if response else "revisit",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": None if response else SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    pack = zlib.compressobj(wbits=31)
    return b"".join(pack.compress(part) for part in ("\r\n".join(lines).encode(), ENDING, block, ENDING)) + pack.flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    least_bytes: int = 0,
    at: dt.datetime | None = None,
) -> int:
    """Writes a record for each row into ``*.warc.gz`` files in ``folder``; returns their number.

    Payloads shorter than ``least_bytes`` are always written out. ``at`` is the
    records' date, by default the present time.
    """
    date = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, root = _file_system(folder)
    system.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        hidden, count = f"{root}/_{uuid.uuid4().hex}", 0
        out = None
        for batch in batches:
            for row in range(batch.num_rows):
                out = out or system.open_output_stream(hidden)
                out.write(_packed(batch.slice(row, 1).to_pylist()[0], date))
                count += 1
        if out is not None:
            out.close()
            system.move(hidden, f"{root}/part-{TaskContext.get().partitionId():05d}.warc.gz")
            yield pa.record_batch({"records": pa.array([count])})

    given = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = _with_first_copies(given, least_bytes).select(
        record_id("id").alias("record_id"),
        "url",
        "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first")), record_id("first")).alias("refers_to"),
    )
    return rows.mapInArrow(write, "records long").agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]


class _Ahead:
    """A stream of bytes, read as far ahead as is asked for."""

    def __init__(self, more: Callable[[], bytes]):
        self.more = more
        self.data = bytearray()
        self.start = 0

    def reach(self, size: int) -> int:
        """Reads on until ``size`` bytes are at hand or the stream ends; returns how many are."""
        while len(self.data) < size and (chunk := self.more()):
            self.data += chunk
        return len(self.data)

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.start += size

    def find(self, mark: bytes, limit: int | None = None) -> int:
        """Where ``mark`` comes next, at most ``limit`` bytes ahead, else -1."""
        at = 0
        while (found := self.data.find(mark, at)) < 0:
            size = len(self.data)
            at = max(0, size - len(mark) + 1)
            if (limit and size > limit) or self.reach(size + 1) == size:
                return -1
        return found

    def skip_to(self, mark: bytes) -> bool:
        """Drops everything before the next ``mark``, or all that is left; returns whether there is one."""
        while (at := self.data.find(mark)) < 0:
            self.drop(max(0, len(self.data) - len(mark) + 1))
            size = len(self.data)
            if self.reach(size + 1) == size:
                self.drop(size)
                return False
        self.drop(at)
        return True


def _fields(header: bytes) -> dict[str, str]:
    """Named fields of a header by their names in lower case; a line that starts with a blank continues the last."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", header).split(CRLF)[1:]
    named = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in named}


def _record(ahead: _Ahead) -> tuple[dict, int] | None:
    """The record at the start of ``ahead`` and its length, if it passes all checks."""
    ahead.reach(len(VERSION))
    if not ahead.data.startswith(VERSION) or (head := ahead.find(ENDING, LONGEST_HEADER)) < 0:
        return None
    header = bytes(ahead.data[:head])
    # A record that was cut off in its header runs into the next one's version line.
    if any(b":" not in line and line[:1] not in b" \t" for line in header.split(CRLF)[1:]):
        return None
    fields = _fields(header)
    stated = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,12}", stated) or int(stated) > LONGEST_RECORD:
        return None
    first, last = head + 4, head + 4 + int(stated)
    # One byte more than the record, so that a member's checksum is read too.
    ahead.reach(last + 5)
    if ahead.data[last : last + 4] != ENDING:
        return None
    block = bytes(ahead.data[first:last])
    digest = fields.get("warc-block-digest", "")
    if digest.lower().startswith("sha1:") and digest[5:].upper() != _digest(block):
        return None
    return _content(fields, block), last + 4


def _content(fields: dict[str, str], block: bytes) -> dict:
    """A record's row: its payload without the HTTP header, or what a revisit states of it."""
    payload, stated = block, {}
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = block.partition(ENDING)
        stated = _fields(header)
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
    }
    if row["record_type"] == "revisit":
        size = stated.get("content-length", "")
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
        return row | {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": digest or None}
    return row | {"payload_bytes": len(payload), "payload_digest": _digest(payload), "payload": payload}


def _plain_records(ahead: _Ahead) -> Iterator[dict]:
    """Records of an unpacked archive, and a row for each gap between them."""
    gap = None
    while ahead.reach(1):
        found = _record(ahead)
        if found is None:
            gap = ahead.start if gap is None else gap
            ahead.drop(1)
            ahead.skip_to(VERSION)
            continue
        if gap is not None:
            yield {"start": gap, "end": ahead.start, "damage": "no valid record"}
            gap = None
        row, size = found
        yield row | {"start": ahead.start, "end": ahead.start + size}
        ahead.drop(size)
    if gap is not None:
        yield {"start": gap, "end": ahead.start, "damage": "no valid record"}


def _member(file: pa.NativeFile, start: int, end: list[int]) -> Callable[[], bytes]:
    """Unpacks the gzip member at ``start`` piece by piece; puts into ``end`` where it ends."""
    unpack = zlib.decompressobj(wbits=31)
    file.seek(start)

    def more() -> bytes:
        while not unpack.eof:
            packed = unpack.unconsumed_tail or file.read(CHUNK)
            if not packed:
                raise zlib.error("the member is cut off")
            data = unpack.decompress(packed, CHUNK)
            if unpack.eof:
                end[:] = [file.tell() - len(unpack.unused_data)]
            if data:
                return data
        return b""

    return more


def _packed_records(file: pa.NativeFile, size: int) -> Iterator[dict]:
    """Records of an archive of gzip members, and a row for each gap between them. Places are those in the file."""
    start, gap = 0, None
    while start < size:
        end: list[int] = []
        try:
            for row in _plain_records(_Ahead(_member(file, start, end))):
                if gap is not None and row.get("damage") is None:
                    yield {"start": gap, "end": start, "damage": "no valid member"}
                    gap = None
                if gap is None:
                    inside = f" in unpacked bytes {row['start']} to {row['end']}" if row.get("damage") else ""
                    yield row | {"start": start, "end": end[0] if end else None, "damage": row["damage"] + inside if inside else None}
            start = end[0]
        except zlib.error:
            gap = start if gap is None else gap
            file.seek(start + 1)
            ahead = _Ahead(lambda: file.read(CHUNK))
            ahead.skip_to(MEMBER)
            start += 1 + ahead.start
    if gap is not None:
        yield {"start": gap, "end": size, "damage": "no valid member"}


def records_of_file(path: str) -> Iterator[dict]:
    """Rows of one archive, packed or not; see ``RECORD_SCHEMA``."""
    system, inside = _file_system(path)
    with system.open_input_file(inside) as file:
        packed = file.read(len(MEMBER)) == MEMBER or inside.endswith(".gz")
        file.seek(0)
        rows = _packed_records(file, file.size()) if packed else _plain_records(_Ahead(lambda: file.read(CHUNK)))
        for row in rows:
            yield row | {"file": path}


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + len(row.get("payload") or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, _ARROW_SCHEMA)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, _ARROW_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the ``*.warc`` and ``*.warc.gz`` files under ``path``, and every gap that had to be skipped.

    Rows of gaps have ``damage``, which says what was wrong, and no record. ``start``
    and ``end`` are places in the file; records of one gzip member share its own.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz}").option("recursiveFileLookup", "true").load(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                yield from _batches(records_of_file(file))

    return files.select("path").mapInArrow(read, RECORD_SCHEMA)
