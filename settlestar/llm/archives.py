"""Web archives packaged as ZIP files: written by Spark tasks, read by byte ranges.

An archive holds stored (uncompressed) members: WARC records, each compressed by
itself, and an index of their places. Readers find both through the ZIP directory
and fetch single records without extracting anything. Paths may name any file
system that PyArrow knows, also by the names that Spark uses for it, so driver and
executors can share them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlestar.plans.storage import pin

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"
_RUN = 1 << 24
"""Records are dealt to readers in stretches of about so many bytes."""


def address(path: str) -> str:
    """The address by which PyArrow finds what Spark finds at ``path``."""
    scheme, colon, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme == "dbfs":  # mounted as a local folder on every machine
        return f"/dbfs/{rest.lstrip('/')}"
    return path


def _record(row: dict, date: str) -> bytes:
    """One WARC record: a whole response, or the headers of one that repeats another."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: {row['content_type']}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    named = row["record_id"] is not None
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{quote(row['record_id'], safe='')}>" if named else f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["uri"], safe="%/:?#[]@!$&'()*+,;=~") if row["uri"] else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{_ID}{quote(row['refers_to'], safe='')}>" if revisit else None,
        "WARC-Profile": REVISIT if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, root = fs.FileSystem.from_uri(address(folder))
        # A new name for each attempt: what a lost task left behind is never read.
        name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for batch in (b for part in ([first], batches) for b in part):
                    for k in range(batch.num_rows):
                        row = batch.slice(k, 1).to_pylist()[0]
                        packed = gzip.compress(_record(row, date), 4, mtime=0)
                        data.write(packed)
                        index.append(json.dumps({"url": row["uri"], "offset": at, "length": len(packed)}))
                        at += len(packed)
            archive.writestr(INDEX, "".join(f"{line}\n" for line in index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64())], ["archive", "records"])

    return run


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one archive per partition into ``folder``; return their paths and record counts.

    ``records`` has ``record_id``, ``uri``, ``content_type``, ``payload`` (bytes; null
    is empty) and ``refers_to``, the id of the record with the same payload that this
    one repeats, or null. A record whose id is null gets a random one in the archive and
    is read back with null.
    """
    spark, made = records.sparkSession, records.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(made)
    rows = records.select("record_id", "uri", "content_type", "payload", "refers_to")
    return pin(rows.mapInArrow(_write(folder, date), "archive string, records long"))


class Member(NamedTuple):
    name: str
    start: int
    """Of its data in the file."""
    size: int
    stored: bool


def members(file) -> list[Member]:
    """The members of a ZIP file, from its central directory, 64-bit fields included."""
    end = file.seek(0, io.SEEK_END)
    tail_at = max(0, end - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read(end - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, size, start = struct.unpack("<H2I", tail[at + 10 : at + 20])
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\x06\x07":
        (place,) = struct.unpack("<Q", tail[at - 12 : at - 4])
        file.seek(place)
        count, size, start = struct.unpack("<3Q", file.read(56)[32:56])
    file.seek(start)
    directory, at, found = file.read(size), 0, []
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        (method,) = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, plain, n, extra, comment = struct.unpack("<2I3H", directory[at + 20 : at + 34])
        (header,) = struct.unpack("<I", directory[at + 42 : at + 46])
        name, fields = directory[at + 46 : at + 46 + n], directory[at + 46 + n : at + 46 + n + extra]
        while len(fields) >= 4:
            kind, length = struct.unpack("<2H", fields[:4])
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack(f"<{length // 8}Q", fields[4 : 4 + length // 8 * 8]))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            fields = fields[4 + length :]
        file.seek(header)
        own_name, own_extra = struct.unpack("<2H", file.read(30)[26:30])
        found.append(Member(name.decode(), header + 30 + own_name + own_extra, packed, method == 0))
        at += 46 + n + extra + comment
    return found


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the place of every record, from the archives' indexes."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            system, name = fs.FileSystem.from_uri(address(path))
            with system.open_input_file(name) as file:
                inside = {m.name: m for m in members(file) if m.stored}
                file.seek(inside[INDEX].start)
                lines = file.read(inside[INDEX].size).splitlines()
                start = inside[DATA].start
            places = [json.loads(line) for line in lines]
            columns = [[path] * len(places), [start + p["offset"] for p in places], [p["length"] for p in places]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["archive", "start", "length"])


def _headers(block: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in block.decode().split("\r\n")[1:])}


def parse_record(packed: bytes) -> dict:
    """The fields of one compressed record; a payload that isn't the one described is an error."""
    head, _, rest = gzip.decompress(packed).partition(b"\r\n\r\n")
    head = _headers(head)
    http, _, payload = rest[: int(head["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
    if head["warc-type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"payload of {head['warc-record-id']} is damaged")
    name = lambda field: unquote(own[len(_ID) :]) if (own := head.get(field, "")[1:-1]).startswith(_ID) else None
    return {
        "record_id": name("warc-record-id"), "uri": head.get("warc-target-uri"), "record_type": head["warc-type"], "refers_to": name("warc-refers-to"),
        "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": digest.hex(), "payload": payload,
    }


_READ = {"record_id": "string", "uri": "string", "record_type": "string", "refers_to": "string", "payload_bytes": "long", "payload_digest": "string", "payload": "binary"}
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _fetch(columns: list[str]):
    schema = pa.schema([(c, _ARROW[_READ[c]]) for c in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for place in batch.slice(at, 256).to_pylist():
                    if place["archive"] != path:
                        if file:
                            file.close()
                        path = place["archive"]
                        system, name = fs.FileSystem.from_uri(address(path))
                        file = system.open_input_file(name)
                    rows.append(parse_record(file.read_at(place["length"], place["start"])))
                yield pa.RecordBatch.from_pylist([{c: r[c] for c in columns} for r in rows], schema)
        if file:
            file.close()

    return run


def read_archives(archives: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Read all records of the archives whose paths are in column ``archive``.

    A revisit has the size and digest of the payload it repeats, and no payload.
    """
    columns = columns or list(_READ)
    places = archives.select("archive").repartition("archive").mapInArrow(_locate, "archive string, start long, length long")
    # Places are a few bytes each; a given number keeps Spark from joining partitions by that size.
    readers = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = places.repartition(readers, "archive", F.floor(F.col("start") / _RUN)).sortWithinPartitions("archive", "start")
    return dealt.mapInArrow(_fetch(columns), ", ".join(f"{c} {_READ[c]}" for c in columns))
