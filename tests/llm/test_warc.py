import base64
import hashlib
import struct

import pytest
import zstandard

from tessera.llm.warc import find_archives, parse_record, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, payload string, archive string, kept long"


def record(payload=b"x", kind="response", length=None, digest=None, drop=None):
    """A record made up for the tests, which may break a rule."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": "<urn:test:1>", "WARC-Date": "2024-01-01T00:00:00Z",
               "WARC-Payload-Digest": digest or "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
               "Content-Length": str(len(payload) if length is None else length)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if k != drop)
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + payload + b"\r\n\r\n"


def archive(path, records, dictionary=b"", tail=b""):
    """Writes frames with their dictionary, as other programs do."""
    held = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    packed = zstandard.compress(dictionary) if dictionary else b""
    head = struct.pack("<II", 0x184D2A5D, len(packed)) + packed if dictionary else b""
    path.write_bytes(head + b"".join(zstandard.ZstdCompressor(dict_data=held).compress(r) for r in records) + tail)


def test_pages_come_back(spark, tmp_path):
    copied, long = "copied page " * 100, "漢字 <p>text</p>\r\n\r\n" * 200_000
    texts = [f"<html>page {i} of the site {i * 7}</html>" * (i % 40) for i in range(300)] + [copied] * 30 + ["short"] * 5 + ["", None, long, long + "!"]
    rows = [(i, None if i % 50 == 0 else f"http://host/{i}?q=a b\r\nX: 1", text, "p", "a", 3) for i, text in enumerate(texts)]
    rows += [(None, "http://none", copied, "p", "a", 3)]
    written = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path))
    found = read_archives(written).collect()
    assert sum(r.records for r in written.collect()) == len(found) == len(rows) and not any(r.error for r in found)
    by_id = {r.record_id: r for r in found}
    copies = [i for i, text in enumerate(texts) if text == copied]
    for i, text in enumerate(texts):
        r, payload = by_id[f"urn:record:{i}"], (text or "").encode()
        revisit = i in copies[:-1]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", f"urn:record:{copies[-1]}") if revisit else ("response", None))
        assert r.payload is None if revisit else bytes(r.payload) == payload
    assert {r.archive.rsplit("/", 1)[1] for r in written.collect()} == {
        r.archive.rsplit("/", 1)[1] for r in find_archives(spark, str(tmp_path) + "/*").collect()}


def test_foreign_and_damaged_archives(spark, tmp_path):
    payloads = [b"hello %d " % i * 50 for i in range(500)]
    dictionary = zstandard.train_dictionary(2_000, payloads).as_bytes()
    archive(tmp_path / "a.warc.zst", [record(p) for p in payloads], dictionary)
    archive(tmp_path / "b.warc.zst", [record(p) for p in payloads[:3]], tail=b"\x50\x2a\x4d\x18\x02\0\0\0ab")
    whole = zstandard.compress(record(payloads[0]))
    archive(tmp_path / "c.warc.zst", [record(payloads[1])], tail=whole[:-9])
    archive(tmp_path / "d.warc.zst", [record(payloads[1])], tail=b"not a frame")
    (tmp_path / "e.warc.zst").write_bytes(b"")
    found = read_archives(find_archives(spark, str(tmp_path))).collect()
    of = lambda name: sorted((r for r in found if r.archive.endswith(f"{name}.warc.zst")), key=lambda r: r.offset)
    assert [bytes(r.payload) for r in of("a")] == payloads and len(of("b")) == 3 and not of("e")
    assert [r.error and r.error[:15] for r in of("c")] == [None, "the last record"]
    assert [r.error and r.error[:14] for r in of("d")] == [None, "not a readable"]


@pytest.mark.parametrize("content, error", [
    (record(), None), (record(length=2), "content of 1 bytes"), (record(length="x"), "content of"), (record(digest="sha1:" + "0" * 40), "the payload differs"),
    (record(drop="WARC-Date"), "without warc-date"), (b"HTTP/1.1 200 OK\r\n\r\n", "no WARC header"), (b"", "no WARC header"), (record() + b"more", "content of"),
])
def test_rules_of_a_record(content, error):
    row = parse_record(content)
    assert (row.get("error") or "").startswith(error or "") and bool(row.get("error")) == bool(error)
    assert (row.get("payload") is None) == bool(error)


def test_empty_table(spark, tmp_path):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))).count() == 0
