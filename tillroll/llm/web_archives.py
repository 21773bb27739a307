"""Reading WARC records out of ZIP-packaged web archives without unpacking them.

A package is a ZIP file whose members are stored, not compressed: `archive/*.warc.gz` with
one gzip member per record, and `indexes/*.cdxj` with the place of each record. The ZIP
directory, ZIP64 included, tells where the members lie, the index where the records lie
in them, and tasks then read byte ranges of the package.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import partition_count

RANGE_BYTES = 8 << 20  # records of about this size are read together

_END, _END64, _LOCATOR64, _ENTRY = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2"
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload binary"
)


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path in it."""
    if re.match(r"[a-z][a-z0-9+.-]*:", path) and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)


def read_at(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    data = file.read(length)
    if len(data) != length:
        raise ValueError(f"{length} bytes wanted at {start}, but the file has {len(data)}")
    return data


class Member(NamedTuple):
    name: str
    method: int
    start: int  # of its local header
    size: int


def members(file: pa.NativeFile) -> list[Member]:
    """The central directory of a ZIP file."""
    size = file.size()
    tail_start = max(0, size - 22 - _FULL16)
    tail = read_at(file, tail_start, size - tail_start)
    at = tail.rfind(_END)
    while at >= 0 and (at + 22 > len(tail) or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(_END, 0, at)
    if at < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HLL", tail, at + 10)
    if (count == _FULL16 or _FULL32 in (length, start)) and tail_start + at >= 20:
        locator = read_at(file, tail_start + at - 20, 20)
        if locator.startswith(_LOCATOR64):
            end = read_at(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            if not end.startswith(_END64):
                raise ValueError("the ZIP64 directory end is damaged")
            count, length, start = struct.unpack_from("<QQQ", end, 32)
    directory, at, found = read_at(file, start, length), 0, []
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("the ZIP directory is damaged")
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, name_length, extra_length, comment_length = struct.unpack_from("<LLHHH", directory, at + 20)
        header = struct.unpack_from("<L", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_length].decode("utf-8", "replace")
        extra = directory[at + 46 + name_length :][:extra_length]
        while len(extra) >= 4:
            kind, room = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: holds only the fields that are full above, in this order
                values = iter(struct.unpack_from(f"<{room // 8}Q", extra, 4))
                plain = next(values) if plain == _FULL32 else plain
                packed = next(values) if packed == _FULL32 else packed
                header = next(values) if header == _FULL32 else header
            extra = extra[4 + room :]
        found.append(Member(name, method, header, packed))
        at += 46 + name_length + extra_length + comment_length
    return found


def data_start(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed in its package and can't be read in parts")
    name_length, extra_length = struct.unpack("<HH", read_at(file, member.start + 26, 4))
    return member.start + 30 + name_length + extra_length


def record_places(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """(start, length) in the package of every record that its indexes list."""
    found = {m.name: m for m in members(file)}
    archives = {n.rpartition("/")[2]: data_start(file, m) for n, m in found.items() if n.endswith(".warc.gz")}
    for name, member in found.items():
        if name.startswith("indexes/") and name.endswith(".cdxj"):
            for line in read_at(file, data_start(file, member), member.size).splitlines():
                entry = json.loads(line[line.index(b"{") :])
                yield archives[entry["filename"]] + int(entry["offset"]), int(entry["length"])


def parse_record(data: bytes) -> dict:
    """One gzipped WARC record; the payload of a revisit is null, as it is not in there."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    record_type, payload = headers.get("warc-type"), None
    if record_type != "revisit":
        payload = block[: int(headers["content-length"])]
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(b"\r\n\r\n")[2]
    digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    if payload is not None:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": headers.get("warc-record-id"), "record_type": record_type,
        "target_uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest, "payload": payload,
    }


def packages(spark: SparkSession, folder: str) -> DataFrame:
    """The paths of all packages in a folder; their contents are not read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder).select("path")


def read_records(paths: DataFrame) -> DataFrame:
    """All WARC records of the packages in column `path`, one row each.

    `payload_digest` is the base32 SHA-1 of the payload, for revisits as the record tells it.
    Records that no index lists are not read; a package without records gives no rows, and a
    damaged or compressed one fails with the reason. A path listed twice is read twice.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = open_path(path)
                rows, start, end, lengths = [], None, None, []
                with system.open_input_file(place) as file:
                    for at, length in sorted(record_places(file)):
                        if start is not None and (at != end or at + length - start > RANGE_BYTES):
                            rows.append((path, start, lengths))
                            start = None
                        if start is None:
                            start, lengths = at, []
                        lengths.append(length)
                        end = at + length
                if start is not None:
                    rows.append((path, start, lengths))
                columns = list(zip(*rows)) or [[], [], []]
                kinds = (pa.string(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["path", "start", "lengths"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, place = open_path(row["path"])
                with system.open_input_file(place) as file:
                    data, at, found = read_at(file, row["start"], sum(row["lengths"])), 0, []
                for length in row["lengths"]:
                    found.append(parse_record(data[at : at + length]))
                    at += length
                texts = [(n, pa.binary() if n == "payload" else pa.string()) for n in found[0]]
                yield pa.RecordBatch.from_pylist(found, pa.schema(texts))

    places = paths.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>")
    # A fixed number of tasks: these rows are tiny, what they stand for is not.
    tasks = partition_count(paths.sparkSession)
    return places.repartition(tasks, "path", "start").mapInArrow(records, RECORD_SCHEMA)


def without_payloads(records: DataFrame) -> DataFrame:
    """Records with the size of their payload, `payload_bytes`, in its place."""
    return records.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Records without payloads; revisits take size and digest from what they refer to.

    `records` should be stored, as it is read twice. A revisit whose record is missing keeps
    its own digest and has no size. If several records share an id, as repeated pages do, a
    revisit takes the largest of them and stays one row.
    """
    originals = records.where("record_type <> 'revisit'").groupBy(F.col("record_id").alias("original")).agg(
        F.max(F.struct("payload_bytes", "payload_digest")).alias("full")
    )
    joined = records.join(originals, F.col("refers_to") == F.col("original"), "left")
    return joined.withColumns({
        "payload_bytes": F.coalesce("payload_bytes", "full.payload_bytes"),
        "payload_digest": F.coalesce("full.payload_digest", "payload_digest"),
    }).drop("original", "full")
