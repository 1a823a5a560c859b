"""Read and write WARC archives as a Spark data source.

Call ``register_warc(spark)`` once, then use
``spark.read.format("warc").load(folder)`` and
``df.write.format("warc").mode("append").save(folder)``. Folders can be in any file system that
pyarrow opens by its URI.

A write is a set of files listed in a manifest, which appears when all tasks are
done; files that no manifest lists are left over from failed attempts and
aren't read. A folder without any manifest is read whole.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from .shipping import ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: The same without payloads; a read with this schema never loads them.
HEADERS_ONLY = SCHEMA.removesuffix(", payload binary")
#: Headers, and the size and digest of each response's payload as it was read; payloads are read in pieces and not kept.
VERIFIED = f"{HEADERS_ONLY}, read_bytes long, read_digest string"
#: Columns that come from a record's headers, with the header's name.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_DATE = "1970-01-01T00:00:00Z"


def _clean(value: str) -> str:
    """A header value on one line; control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: quote(m[0]), value).strip()


def record(row: dict) -> bytes:
    """One archive record; a revisit holds the HTTP headers of its page, but no payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (payload if row["record_type"] == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Date: {row.get('date') or _DATE}", "Content-Type: application/http; msgtype=response"]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    for column, header in HEADERS.items():
        if row[column] is not None:
            prefix, suffix = ("sha1:", "") if column == "payload_digest" else ("<", ">") if "Re" in header[4:7] else ("", "")
            lines.append(f"{header}: {prefix}{_clean(row[column])}{suffix}")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(file) -> dict[str, str]:
    """The named fields up to the next blank line; empty at the end of the file."""
    fields: dict[str, str] = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _measure(file, length: int) -> tuple[int, str]:
    """Size and base32 SHA-1 of what the file holds of the next ``length`` bytes."""
    sha, left = hashlib.sha1(), length
    while left and (piece := file.read(min(left, 1 << 20))):
        sha.update(piece)
        left -= len(piece)
    return length - left, base64.b32encode(sha.digest()).decode()


def read_records(file, wanted, payloads: bool, verify: bool = False) -> Iterator[dict]:
    """The records of one archive whose headers ``wanted`` accepts; other blocks are skipped unread.

    ``payload_bytes`` is the size of the stored payload; a revisit stores none, so it has what the HTTP headers
    of its page say, or null. With ``verify``, ``read_bytes`` and ``read_digest`` come from the payload itself.
    """
    while True:
        line = file.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue
        fields = _headers(file)
        length, start = int(fields.get("content-length", 0)), file.tell()
        row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
        for c in ("record_id", "refers_to"):
            row[c] = row[c] and row[c].removeprefix("<").removesuffix(">")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if wanted(row):
            row |= dict.fromkeys(["payload", "read_bytes", "read_digest"])
            size = ""
            if fields.get("content-type", "").startswith("application/http"):
                file.readline()
                size = _headers(file).get("content-length", "")
            body, stored = file.tell(), length - (file.tell() - start)
            if row["record_type"] == "revisit":
                row["payload_bytes"] = int(size) if re.fullmatch("[0-9]+", size) else None
            else:
                row["payload_bytes"] = stored
                if verify:
                    row["read_bytes"], row["read_digest"] = _measure(file, stored)
                    file.seek(body)
                if payloads:
                    row["payload"] = file.read(stored)
            yield row
        file.seek(start + length)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    """Archives that one task wrote."""

    names: list[str]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; Hadoop's names for S3 mean the same store."""
    path = re.sub(r"^s3[an]://", "s3://", path)
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


class WarcDataSource(DataSource):
    """``warc``: options ``path``, ``split_bytes`` (read, default 128 MB) and ``file_bytes`` (write, default 1 GB)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema, int(self.options.get("split_bytes", 128 << 20)))

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, use mode('append')")
        return WarcWriter(self.options["path"], int(self.options.get("file_bytes", 1 << 30)))


class WarcReader(DataSourceReader):
    """Plans files by size, applies header predicates before it reads a block, and reads payloads only if selected."""

    def __init__(self, path: str, schema: StructType, split_bytes: int) -> None:
        self.path, self.columns, self.split_bytes = path, schema.names, split_bytes
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.tests.append((column, type(f).__name__, f.value))
            else:
                yield f

    def _wanted(self, row: dict) -> bool:
        for column, kind, value in self.tests:
            has = row[column]
            if has is None or not (has == value if kind == "EqualTo" else has in value if kind == "In" else has.startswith(value)):
                return False
        return True

    def partitions(self) -> list[Files]:
        system, path = _open(self.path)
        found = {f.base_name: f for f in system.get_file_info(fs.FileSelector(path)) if f.is_file}
        manifests = [f for name, f in found.items() if name.startswith("_written-")]
        names = [n for m in manifests for n in json.loads(system.open_input_stream(m.path).read())] if manifests else [
            n for n in found if re.search(r"\.warc(\.gz)?$", n)]
        groups, size = [[]], 0
        for name in sorted(names):
            if groups[-1] and size + found[name].size > self.split_bytes:
                groups.append([])
                size = 0
            groups[-1].append(found[name].path)
            size += found[name].size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        system, _ = _open(self.path)
        for path in partition.paths:
            if path.endswith(".gz"):
                import gzip
                file = gzip.open(system.open_input_file(path))
            else:
                file = io.BufferedReader(system.open_input_file(path), 1 << 16)
            with file:
                verify = "read_bytes" in self.columns or "read_digest" in self.columns
                for row in read_records(file, self._wanted, "payload" in self.columns, verify):
                    yield tuple(row[c] for c in self.columns)


class WarcWriter(DataSourceArrowWriter):
    """Writes the columns of ``SCHEMA``; each task its own files."""

    def __init__(self, path: str, file_bytes: int) -> None:
        self.path, self.file_bytes = path, file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        names, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > self.file_bytes:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc")
                    out = system.open_output_stream(f"{path}/{names[-1]}", buffer_size=1 << 20)
                out.write(record(row))
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = _open(self.path)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/_written-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, and let Spark push filters down to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
