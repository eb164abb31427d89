"""Web archives in ZIP packages: written by tasks, found through directories, read by range.

A package holds one WARC file of separately compressed records and an index of their places, both
stored without further compression, so that a record can be read from the middle of the package. The
reader parses the central directory, with its ZIP64 fields where a package is large, and reads only the
index and the ranges asked for; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.session import new_run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Neighbouring records are read together up to about this many bytes.
_RANGE_BYTES = 4_000_000
#: A task reads ranges of about this many bytes at most, where there are more than the cluster has cores.
_TASK_BYTES = 128_000_000
_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a path or address."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class PackageWriter:
    """Writes a ZIP package of stored members to a stream, one after the other, with ZIP64 fields throughout."""

    def __init__(self, stream):
        self.stream, self.at, self.entries = stream, 0, []

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.at += len(data)

    def add(self, name: str, chunks: Iterator[bytes]) -> None:
        """Sizes are known only afterwards, so they follow the data and stand in the central directory."""
        start, crc, raw = self.at, 0, name.encode()
        self._put(struct.pack("<4s5H3I2H", _LOCAL, 45, 8, 0, 0, 33, 0, 0xFFFFFFFF, 0xFFFFFFFF, len(raw), 20) + raw
                  + struct.pack("<2H2Q", 1, 16, 0, 0))
        begin = self.at
        for chunk in chunks:
            crc = zlib.crc32(chunk, crc)
            self._put(chunk)
        size = self.at - begin
        self._put(struct.pack("<4sI2Q", b"PK\x07\x08", crc, size, size))
        self.entries.append((raw, crc, size, start))

    def close(self) -> None:
        start = self.at
        for raw, crc, size, at in self.entries:
            self._put(struct.pack("<4s6H3I5H2I", _ENTRY, 45, 45, 8, 0, 0, 33, crc, 0xFFFFFFFF, 0xFFFFFFFF, len(raw), 28,
                                  0, 0, 0, 0, 0xFFFFFFFF) + raw + struct.pack("<2H3Q", 1, 24, size, size, at))
        n, size, end = len(self.entries), self.at - start, self.at
        self._put(struct.pack("<4sQ2H2I4Q", _END64, 44, 45, 45, 0, 0, n, n, size, start))
        self._put(struct.pack("<4sIQI", _LOCATOR64, 0, end, 1))
        self._put(struct.pack("<4s4H2IH", _END, 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0))
        self.stream.close()


def package_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP package begins, and its length.

    ``file`` needs ``read_at(length, offset)``. Compressed members are left out: they have no ranges.
    """
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(_END)
    if at < 0:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack_from("<H2I", tail, at + 10)
    if (count == 0xFFFF or 0xFFFFFFFF in (length, start)) and tail[at - 20:at - 16] == _LOCATOR64:
        end64 = file.read_at(56, struct.unpack_from("<Q", tail, at - 12)[0])
        count, length, start = struct.unpack_from("<3Q", end64, 32)
    directory, at, found = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comment = struct.unpack_from("<2I3H", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode("utf-8", "replace")
        extra, k = directory[at + 46 + names:at + 46 + names + extras], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<2H", extra, k)
            if kind == 1:  # holds, in this order, just the fields that are full in the entry
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            k += 4 + n
        if method == 0:
            own_name, own_extra = struct.unpack("<2H", file.read_at(4, local + 26))
            found[name] = (local + 30 + own_name + own_extra, packed)
        at += 46 + names + extras + comment
    return found


def _record(page_id: int, url: str, kind: str, digest: str, refers_to: str | None, payload: bytes) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if kind == "revisit" else http + payload
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if kind == "revisit":
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields of an uncompressed record, and its payload without the HTTP header."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages below ``folder``; returns their paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest id holds the
    payload and the others refer to it. A null page is an empty payload, a null address an empty one.
    Rows without an id are left out; rows that repeat an id are each written.

    Every attempt of a task writes a file of its own name, and only those of successful attempts are
    returned, so a lost executor leaves at most a file that nobody reads.
    """
    spark = pages.sparkSession
    pages = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    equal = (pages.where(F.length("payload") >= least_bytes).groupBy(F.col("digest").alias("of"))
             .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint())
    # Ids travel as text: pandas would turn whole numbers beside nulls into floats.
    marked = pages.join(bounded_broadcast(equal), F.col("digest") == F.col("of"), "left").withColumn(
        "refers_to", F.when(F.col("holder") != F.col("page_id"), F.col("holder").cast("string")))
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    folder = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()

    def write(frames):
        out, at, index = None, 0, []

        def records():
            nonlocal at
            for frame in frames:
                for page_id, url, payload, digest, refers_to in frame.itertuples(index=False):
                    name = base64.b32encode(bytes.fromhex(digest)).decode()
                    data = _record(page_id, url, "response" if refers_to is None else "revisit", name, refers_to, payload)
                    index.append(json.dumps({"url": url, "page_id": page_id, "offset": at, "length": len(data)}))
                    at += len(data)
                    yield data

        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, inner = open_store(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        out = PackageWriter(store.open_output_stream(inner))
        out.add(ARCHIVE, records())
        out.add(INDEX, iter(["\n".join(index).encode()]))
        out.close()
        yield pd.DataFrame({"path": [path], "records": [at and len(index)]})

    return marked.select("page_id", "url", "payload", "digest", "refers_to").mapInPandas(write, "path string, records long").checkpoint()


def _ranges(frames):
    """Ranges of neighbouring records of each package, with the records' lengths, from its index."""
    for frame in frames:
        rows = []
        for path in frame.path:
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                members = package_members(file, file.size())
                at, size = members[INDEX]
                begin, held, lengths = members[ARCHIVE][0], 0, []
                for line in file.read_at(size, at).splitlines():
                    length = json.loads(line)["length"]
                    if lengths and held + length > _RANGE_BYTES:
                        rows.append((path, begin, lengths))
                        begin, held, lengths = begin + held, 0, []
                    lengths.append(length)
                    held += length
                if lengths:
                    rows.append((path, begin, lengths))
        yield pd.DataFrame(rows, columns=["path", "start", "lengths"])


def _page_id(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name][len("<urn:page:"):-1]) if name in fields else None


def _read_records(frames):
    for frame in frames:
        for path, start, lengths in frame.itertuples(index=False):
            store, inner = open_store(path)
            with store.open_input_file(inner) as file:
                data = memoryview(file.read_at(int(sum(lengths)), start))
            rows, at = [], 0
            for length in lengths:
                fields, payload = parse_record(zlib.decompress(data[at:at + length], 31))
                at += length
                digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
                page_id = _page_id(fields, "WARC-Record-ID")
                if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"{path}: the payload of page {page_id} doesn't match its digest")
                rows.append((page_id, fields["WARC-Target-URI"], fields["WARC-Type"], digest,
                             _page_id(fields, "WARC-Refers-To"), None if revisit else payload))
            columns = dict(zip(["page_id", "url", "record_type", "payload_digest", "refers_to", "payload"], map(list, zip(*rows))))
            yield pd.DataFrame(columns | {"refers_to": pd.array(columns["refers_to"], "Int64")})


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of packages (``path``): ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to``, ``payload``.

    The payload of a record that refers to another is null. Packages without records give no rows. Ranges are
    dealt evenly over as many tasks as the cluster runs at once, and over more where these would read too much.
    """
    context = packages.sparkSession.sparkContext
    ranges = packages.select("path").mapInPandas(_ranges, "path string, start long, lengths array<long>").checkpoint()
    count = ranges.count()
    tasks = max(1, min(count, max(context.defaultParallelism, count * _RANGE_BYTES // _TASK_BYTES)))
    return ranges.repartition(tasks).mapInPandas(
        _read_records, "page_id long, url string, record_type string, payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to packages in the shared folder and describe every record as read back.

    Records that refer to another take the size of the payload they share.
    """
    records = read_packages(write_packages(pages, new_run_dir(spark, "packages"))).select(
        "page_id", F.length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type", "refers_to").checkpoint()
    held = (records.join(records.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
            .where("record_type = 'response'").select(F.col("page_id").alias("holder"), F.col("payload_digest").alias("of"),
                                                     F.col("own_bytes").alias("shared_bytes")).distinct())
    return (records.join(held, (F.col("refers_to") == F.col("holder")) & (F.col("payload_digest") == F.col("of")), "left")
            .select("page_id", F.coalesce("own_bytes", "shared_bytes").alias("payload_bytes"), "payload_digest", "record_type",
                    "refers_to"))
