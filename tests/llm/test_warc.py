"""Packages written, read by range and read by another ZIP reader."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zipfile

import pytest
from pyarrow import BufferOutputStream

from tripmart.llm.warc import ARCHIVE, PackageWriter, archived_pages, package_members, read_packages, write_packages

SCHEMA = "page_id long, url string, html string, payload string"


class Bytes:
    def __init__(self, data):
        self.data = data

    def read_at(self, length, offset):
        return self.data[offset:offset + length]


def test_members_of_zip64_and_plain_packages():
    stream = BufferOutputStream()
    writer = PackageWriter(stream)
    writer.add("a", iter([b"one", b"two"]))
    writer.add("ü/b", iter([]))
    end = stream
    writer.stream = type("Open", (), {"write": end.write, "close": lambda self: None})()
    writer.close()
    data = end.getvalue().to_pybytes()
    members = package_members(Bytes(data), len(data))
    assert {n: data[a:a + size] for n, (a, size) in members.items()} == {"a": b"onetwo", "ü/b": b""}
    with zipfile.ZipFile(io.BytesIO(data)) as other:
        assert other.testzip() is None and other.read("a") == b"onetwo"

    plain = io.BytesIO()
    with zipfile.ZipFile(plain, "w") as other:
        other.writestr("x", b"text")
        other.writestr("packed", b"text" * 99, zipfile.ZIP_DEFLATED)
        other.comment = b"a comment"
    data = plain.getvalue()
    members = package_members(Bytes(data), len(data))
    assert list(members) == ["x"] and data[members["x"][0]:][:4] == b"text"
    with pytest.raises(ValueError):
        package_members(Bytes(b"no package"), 10)


def test_pages_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (3, "http://b/\r\nX: y", "", None), (4, "c", None, "x"),
             (5, "d", "long " * 300_000, "x"), (6, "e", "\r\n\r\n", "x"), (None, "f", "lost", "x")]
    df = spark.createDataFrame(pages, SCHEMA)
    packages = write_packages(df, str(tmp_path))
    texts = {r.page_id: r.payload for r in read_packages(packages).collect()}
    assert {i: bytes(t) for i, t in texts.items() if t is not None} == {2: "<p>é</p>".encode(), 4: b"", 5: b"long " * 300_000, 6: b"\r\n\r\n"}
    found = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, df).collect()}
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    holder = {1: 2, 3: 4}
    assert found == {i: (len((t or "").encode()), digest(t), "revisit" if i in holder else "response", holder.get(i))
                     for i, _, t, _ in pages if i}
    path = packages.where("records > 0").first().path.removeprefix("file:")
    with zipfile.ZipFile(path) as package:
        assert gzip.decompress(package.read(ARCHIVE)).startswith(b"WARC/1.1\r\n")
    assert archived_pages(spark, df.where("page_id > 99")).count() == 0


def test_large_ids_stay_exact(spark):
    top = 2 ** 63 - 1
    df = spark.createDataFrame([(top - i, "u", "same" if i < 3 else f"page {i}", None) for i in range(6)], SCHEMA)
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archived_pages(spark, df).collect()}
    assert found == {top: ("response", None, 4), top - 1: ("revisit", top, 4), top - 2: ("revisit", top, 4),
                     **{top - i: ("response", None, 6) for i in range(3, 6)}}
