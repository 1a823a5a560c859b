"""Archives of odd pages, and archives that other programs wrote."""

import base64
import hashlib
import io

from nextword.llm.jobs import archive_pages, with_revisits
from nextword.llm.warc import SCHEMA, _open, read_records, record, register_warc


def everything(row):
    return True


def test_a_response_without_content_length_has_its_size():
    http = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = http + b"5\r\nhello\r\n0\r\n\r\n"
    head = "WARC/1.0\r\nWARC-Type: {}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: {}\r\n\r\n"
    file = io.BytesIO(head.format("response", len(block)).encode() + block + b"\r\n\r\n"
                      + head.format("revisit", len(http)).encode() + http + b"\r\n\r\n")
    response, revisit = read_records(file, everything, payloads=True)
    assert response["payload"] == block[len(http):] and response["payload_bytes"] == len(block) - len(http)
    assert revisit["payload"] is None and revisit["payload_bytes"] is None


def test_a_damaged_payload_has_another_digest():
    text = b"made up for this test " * 100_000
    digest = base64.b32encode(hashlib.sha1(text).digest()).decode()
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    whole = record(dict.fromkeys(names) | {"record_type": "response", "payload": text, "payload_bytes": len(text), "payload_digest": digest})
    read = lambda data: next(read_records(io.BytesIO(data), everything, payloads=False, verify=True))
    assert (read(whole)["read_bytes"], read(whole)["read_digest"]) == (len(text), digest)
    damaged = read(whole.replace(b"made up", b"made-up", 1))
    assert damaged["payload_digest"] == digest != damaged["read_digest"]
    assert read(whole[:-1000])["read_bytes"] == len(text) - 996  # cut off, with the four bytes after the payload


def test_pages_without_ids_keep_their_payload(spark, scratch):
    rows = [(None, "u", "a"), (3, "u", "a"), (2, "u", "a"), (2, "u", "a"), (None, None, None), (None, "u", "b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    register_warc(spark)
    with_revisits(pages).write.format("warc").mode("append").save(f"{scratch}/w")
    got = [(r.record_id or "", r.record_type, r.refers_to or "", None if r.payload is None else bytes(r.payload).decode())
           for r in spark.read.format("warc").load(f"{scratch}/w").collect()]
    first = ("urn:page:2", "response", "", "a")
    assert sorted(got) == [("", "response", "", ""), ("", "response", "", "a"), ("", "response", "", "b"), first, first,
                           ("urn:page:3", "revisit", "urn:page:2", None)]


def test_archived_pages_equal_their_payloads(spark, scratch):
    rows = [(i, "u", t) for i, t in enumerate(["x", "שלום", None, "", "x", "long " * 300_000, "x"])]
    for name, part in [("full", rows), ("empty", [])]:
        spark.createDataFrame(part, "page_id long, url string, html string").write.parquet(f"{scratch}/{name}/pages.parquet")
        first = {}
        expected = []
        for i, _, text in part:
            data = (text or "").encode()
            to = first.setdefault(data, i)
            sha = base64.b32encode(hashlib.sha1(data).digest()).decode()
            expected.append((i, len(data), sha, "response" if to == i else "revisit", None if to == i else to))
        got = archive_pages(spark, f"{scratch}/{name}").drop("target_uri").collect()
        assert sorted(map(tuple, got)) == expected


def test_names_of_the_same_store(monkeypatch):
    asked = []
    monkeypatch.setattr("nextword.llm.warc.fs.FileSystem", type("Fake", (), {"from_uri": staticmethod(asked.append)}))
    for name in ("s3", "s3a", "s3n"):
        _open(f"{name}://bucket/folder")
    assert asked == ["s3://bucket/folder"] * 3
