"""Read web archives packaged as ZIP files, without unpacking them.

A package holds archive members (``archive/*.warc`` or ``.warc.gz``) and index
members (``indexes/*.cdx`` or ``.cdxj``, plain or gzipped) that give each
record's place.  Members are stored uncompressed, so a record is a byte range
of the package.  The reader parses the package's directory, classic or ZIP64,
reads the indexes, deals the ranges out over the cluster, and reads only those.
An archive that no index names is scanned for its records by one task.

A package without records gives no rows, and a record that is indexed twice
gives one.  Missing record headers come back as null, and a record without
content has an empty payload.  A damaged directory, a compressed member, a cut
archive and a range that does not hold exactly one record raise an error.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of neighbouring records that one row of the plan covers.
RANGE_BYTES = 4 << 20
# Bytes read at a time from an archive without an index; record headers must fit.
SCAN_BYTES = 1 << 16
_BIG = 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    name: str
    start: int
    size: int


def open_file(uri: str) -> BinaryIO:
    """Open a file of any store that Arrow knows, for random access."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return pa.fs.LocalFileSystem().open_input_file(parts.path)
    store, path = pa.fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def _read(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def _directory(file: BinaryIO) -> tuple[int, int]:
    """Start and size of the central directory."""
    file.seek(0, 2)
    length = file.tell()
    tail_start = max(0, length - 65557)  # the end record and the longest comment
    tail = _read(file, tail_start, length - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    size, start = struct.unpack_from("<II", tail, at + 12)
    locator = tail[at - 20:at] if at >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        end = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if end[:4] != b"PK\x06\x06":
            raise ValueError("damaged ZIP64 end record")
        size, start = struct.unpack_from("<QQ", end, 40)
    return start, size


def members(file: BinaryIO) -> list[Member]:
    """The stored members of a package, with the place of their bytes."""
    start, size = _directory(file)
    directory, at, found = _read(file, start, size), 0, []
    while at < len(directory):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full = struct.unpack_from("<II", directory, at + 20)
        name_size, extra_size, note_size = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that overflow
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full = next(wide) if full == _BIG else full
                packed = next(wide) if packed == _BIG else packed
                header = next(wide) if header == _BIG else header
            extra = extra[4 + length:]
        if not name.endswith("/"):
            if method:
                raise ValueError(f"{name} is compressed; records can only be read from stored members")
            local = struct.unpack("<HH", _read(file, header + 26, 4))
            found.append(Member(name, header + 30 + sum(local), packed))
        at += 46 + name_size + extra_size + note_size
    return found


def index_entries(index: bytes) -> Iterator[tuple[str, int, int]]:
    """Archive name, offset and length of every record that an index lists.

    Lines end in a JSON object, or follow a header that names their columns by
    letter: g is the archive, V the offset and S the length.  Lines without all
    three are left out.
    """
    if index[:2] == b"\x1f\x8b":
        index = gzip.decompress(index)
    columns: list[str] = []
    for line in index.decode("utf-8", "replace").splitlines():
        if line.lstrip().startswith("CDX "):
            columns = line.split()[1:]
            continue
        entry = json.loads(line[line.index("{"):]) if "{" in line and not columns else dict(zip(columns, line.split()))
        name, offset, length = (entry.get(long, entry.get(short)) for long, short in (
            ("filename", "g"), ("offset", "V"), ("length", "S")))
        if name and str(offset).isdigit() and str(length).isdigit():
            yield name, int(offset), int(length)


def _scan_compressed(file: BinaryIO, archive: Member) -> Iterator[tuple[int, int]]:
    """Records of a gzipped archive, in which each is compressed by itself."""
    start = at = archive.start
    end, inflate, data = at + archive.size, zlib.decompressobj(31), b""
    while data or at < end:
        if not data:
            data = _read(file, at, min(SCAN_BYTES, end - at))
            at += len(data)
            if not data:
                break
        inflate.decompress(data)
        data = inflate.unused_data
        if inflate.eof:
            yield start, at - len(data) - start
            start, inflate = at - len(data), zlib.decompressobj(31)
    if start < end:
        raise ValueError(f"{archive.name} ends inside a record")


def _scan_plain(file: BinaryIO, archive: Member) -> Iterator[tuple[int, int]]:
    """Records of an uncompressed archive; their contents are skipped, not read."""
    at, end = archive.start, archive.start + archive.size
    while at < end:
        head = _read(file, at, min(SCAN_BYTES, end - at)).partition(b"\r\n\r\n")
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", head[0])
        if not head[1] or not length:
            raise ValueError(f"{archive.name} holds a record without a length")
        size = len(head[0]) + 4 + int(length[1])
        if at + size > end:
            raise ValueError(f"{archive.name} ends inside a record")
        yield at, size
        at += size + 4  # two line ends close a record


def record_ranges(file: BinaryIO) -> list[tuple[int, int]]:
    """Start and size of every record in order, as bytes of the package."""
    stored = {m.name: m for m in members(file)}
    found, indexed = set(), set()
    for member in stored.values():
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name):
            for name, offset, length in index_entries(_read(file, member.start, member.size)):
                archive = stored[f"archive/{name}"]
                indexed.add(archive.name)
                found.add((archive.start + offset, length))
    for member in stored.values():
        if re.fullmatch(r"archive/.*\.warc(\.gz)?", member.name) and member.name not in indexed:
            found.update((_scan_compressed if member.name.endswith(".gz") else _scan_plain)(file, member))
    return sorted(found)


def parse_record(raw: bytes) -> dict[str, str | bytes | None]:
    """Headers and payload of one WARC record, compressed or not."""
    if raw[:2] == b"\x1f\x8b":
        raw = gzip.decompress(raw)
    head, _, content = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError("no WARC record at this place")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    length = int(fields.get("content-length", 0))
    if content[length:].strip(b"\r\n"):
        raise ValueError("more than one WARC record at this place")
    content = content[:length]
    if fields.get("content-type", "").startswith("application/http"):
        content = content.partition(b"\r\n\r\n")[2]
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
            "uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
            "declared_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload": content}


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, the form that WARC headers use."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


FIELDS = pa.schema([(name, pa.string()) for name in (
    "package", "record_id", "record_type", "uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the packages (``*.wacz``) under ``folder``.

    ``payload_digest`` is computed from the payload.  A revisit record has none
    of its own, so its digest is the declared one and its size is null; see
    ``resolve_revisits``.  With ``payloads`` off, payloads are read and checked
    but not returned.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_file(path) as file:
                    rows, size = [[]], 0
                    for start, length in record_ranges(file):
                        if size >= RANGE_BYTES:
                            rows.append([])
                            size = 0
                        rows[-1].append({"start": start, "size": length})
                        size += length
                yield pa.record_batch({"package": [path] * len(rows), "ranges": pa.array(rows, pa.list_(
                    pa.struct({"start": pa.int64(), "size": pa.int64()})))})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                records = []
                with open_file(row["package"]) as file:
                    for place in row["ranges"]:
                        record = parse_record(_read(file, place["start"], place["size"]))
                        payload, declared = record.pop("payload"), record.pop("declared_digest")
                        own = record["record_type"] != "revisit"
                        record |= {"package": row["package"], "payload_bytes": len(payload) if own else None,
                                   "payload_digest": payload_digest(payload) if own else declared,
                                   "payload": payload if own and payloads else None}
                        if own and declared and declared != record["payload_digest"]:
                            raise ValueError(f"{record['record_id']}: payload does not match its digest")
                        records.append(record)
                yield pa.RecordBatch.from_pylist(records, FIELDS)

    # Only names are listed here; contents are read by range.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz")
             .option("recursiveFileLookup", "true").load(folder).select("path"))
    ranges = files.mapInArrow(plan, "package string, ranges array<struct<start: long, size: long>>")
    found = ranges.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(
        read, "package string, record_id string, record_type string, uri string, refers_to string, "
              "payload_digest string, payload_bytes long, payload binary")
    return found if payloads else found.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the payload size of the record they refer to."""
    sizes = (records.where("record_type != 'revisit'").groupBy("record_id", "payload_digest")
             .agg(F.max("payload_bytes").alias("full_bytes"))
             .withColumnRenamed("record_id", "refers_to"))
    return (records.join(sizes, ["refers_to", "payload_digest"], "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "full_bytes")).drop("full_bytes")
            .select(*records.columns))
