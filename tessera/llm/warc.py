"""Web archives (WARC) compressed with Zstandard: one frame per record, dictionary in front.

Archives are written and read by Spark tasks, one archive per task at a time, record by record. Paths
may be anything that Arrow's file systems open (a mounted folder, hdfs://, s3://, gs://); all executors
must reach them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Magic number of the skippable frame that holds a dictionary, and of a compressed frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528

#: A dictionary is trained for each archive on its first payloads: at most so many, and so many bytes of each.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 400, 4_000, 32_000

#: Shorter payloads are always written in full.
LEAST_REVISIT_BYTES = 1_000

READ_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

RECORDS = ("archive string, offset long, record_id string, record_type string, target_uri string, date string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary, error string")
FIELDS = [part.split()[0] for part in RECORDS.split(", ")]
TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
ARROW = pa.schema([(part.split()[0], TYPES[part.split()[1]]) for part in RECORDS.split(", ")])


def _record(page: dict, date: str) -> bytes:
    """A response with its payload, or a revisit with the HTTP header alone."""
    payload = page["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{page['record_id'] or uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["uri"] or "about:blank", safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<{page['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Trained on the beginnings of some payloads; none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p[:SAMPLE_BYTES] for p in payloads if p])
    except zstandard.ZstdError:
        return None


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    batches = (b for b in batches if b.num_rows)
    first = next(batches, None)
    if first is None:
        return
    dictionary = _dictionary(first.column("payload").slice(0, SAMPLE_RECORDS).to_pylist())
    system, path = FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.warc.zst")
    packer, records = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True), 0
    with system.open_output_stream(path, compression=None) as out:
        if dictionary:
            held = dictionary.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
        for batch in (b for part in ([first], batches) for b in part):
            for row in range(batch.num_rows):
                out.write(packer.compress(_record(batch.slice(row, 1).to_pylist()[0], date)))
            records += batch.num_rows
    yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{path.rsplit('/', 1)[1]}", "records": records}])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Writes one record per page to new archives in ``folder`` and returns them: ``archive``, ``records``.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest id is a response; the
    others become revisits that refer to it and hold no payload. Record ids are ``urn:record:<id>``; pages
    without an id get a random one and are always responses. Rows with the same id and payload are written
    as often as they occur, and those with the largest id are all responses. A null payload is empty, a null
    URL ``about:blank``. Other columns are ignored; an empty table gives no archive.

    ``folder`` is a URI that all executors reach; a new folder below it is used. The returned table lists
    only what successful tasks wrote, so the files of lost or repeated tasks are never read.
    """
    folder = f"{folder if '://' in folder or folder.startswith('file:') else 'file://' + folder}/archives-{uuid.uuid4().hex}"
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path)
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("uri"), payload.alias("payload"))
    digest = F.when(F.col("id").isNotNull() & (F.octet_length("payload") >= LEAST_REVISIT_BYTES), F.sha1("payload"))
    shared = rows.select("id", digest.alias("digest")).where("digest is not null").groupBy("digest").agg(
        F.max("id").alias("kept"), F.min("id").alias("least")).where("least < kept").select("digest", "kept")
    urn = lambda column: F.concat(F.lit("urn:record:"), F.col(column).cast("string"))
    records = rows.withColumn("digest", digest).join(shared, "digest", "left").select(
        urn("id").alias("record_id"), "uri", "payload", F.when(F.col("id") < F.col("kept"), urn("kept")).alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records.mapInArrow(partial(_write, folder=folder, date=date), "archive string, records long").write.parquet(f"{folder}/written")
    return pages.sparkSession.read.parquet(f"{folder}/written")


def _frames(stream) -> Iterator[tuple[int, bytes | str]]:
    """Offset and content of every frame of an archive; a text instead of bytes says what is wrong."""
    held, at, ended = b"", 0, False

    def fill(least: int) -> bytes:
        nonlocal held
        while len(held) < least and (more := stream.read(max(READ_BYTES, least - len(held)))):
            held += more
        return held

    dictionary = None
    if len(fill(8)) >= 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_FRAME:
        length = struct.unpack("<I", held[4:8])[0]
        content = fill(8 + length)[8:8 + length]
        if len(content) < length:
            yield 0, "the dictionary is cut off"
            return
        try:
            if content[:4] == struct.pack("<I", ZSTD_FRAME):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            dictionary = zstandard.ZstdCompressionDict(content)
        except zstandard.ZstdError as error:
            yield 0, f"not a readable dictionary: {error}"
            return
        held, at = held[8 + length:], 8 + length
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while fill(8):
        kind = struct.unpack("<I", held[:4])[0] if len(held) >= 8 else 0
        if kind & 0xFFFFFFF0 == 0x184D2A50:  # another skippable frame
            length = 8 + struct.unpack("<I", held[4:8])[0]
            held, at = fill(length)[length:], at + length
            continue
        frame, parts, taken, chunk = unpacker.decompressobj(), [], 0, held
        try:
            while True:
                parts.append(frame.decompress(chunk))
                taken += len(chunk)
                if frame.eof:
                    break
                chunk = stream.read(READ_BYTES)
                if not chunk:
                    yield at, "the last record is cut off"
                    return
        except zstandard.ZstdError as error:
            yield at, f"not a readable frame: {error}"
            return
        held = frame.unused_data
        yield at, b"".join(parts)
        at += taken - len(held)


def _headers(lines: bytes) -> dict[str, str]:
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", lines).decode("utf-8", "replace")
    pairs = (line.partition(":") for line in unfolded.split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _hex_digest(value: str | None) -> str | None:
    """A labelled SHA-1 digest, in base 32 or 16, as lower-case hex."""
    value = (value or "").rpartition(":")[2]
    if len(value) == 32:
        return base64.b32decode(value, casefold=True).hex()
    return value.lower() or None


def parse_record(content: bytes) -> dict:
    """The fields of one record; ``error`` says which rule it breaks, and the payload is then left out."""
    head, found, rest = content.partition(b"\r\n\r\n")
    headers = _headers(head)
    row = {"record_id": headers.get("warc-record-id", "").strip("<>") or None, "record_type": headers.get("warc-type"),
           "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
           "refers_to": headers.get("warc-refers-to", "").strip("<>") or None}
    if not found or not re.match(rb"WARC/\d\.\d\r\n", head):
        return row | {"error": "no WARC header"}
    missing = [name for name in REQUIRED if not headers.get(name)]
    if missing:
        return row | {"error": f"without {', '.join(missing)}"}
    length = headers["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return row | {"error": f"content of {max(0, len(rest) - 4)} bytes, announced as {length}"}
    block = rest[:-4]
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, found, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if row["record_type"] == "revisit":  # the payload lies in the record that it refers to
            announced = _headers(http).get("content-length", "")
            payload, size = None, int(announced) if announced.isdecimal() else None
    try:
        digest = _hex_digest(headers.get("warc-payload-digest"))
    except ValueError:
        return row | {"error": "unreadable digest"}
    if row["record_type"] != "revisit":
        actual = hashlib.sha1(payload).hexdigest()
        if digest and len(digest) == 40 and digest != actual:
            return row | {"error": "the payload differs from its digest"}
        digest = actual
    return row | {"payload_digest": digest, "payload_bytes": size, "payload": payload}


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for archive in (a for batch in batches for a in batch.column("archive").to_pylist()):
        system, path = FileSystem.from_uri(archive)
        rows, held = [], 0
        with system.open_input_stream(path, compression=None) as stream:
            for offset, content in _frames(stream):
                row = parse_record(content) if isinstance(content, bytes) else {"error": content}
                if not payloads:
                    row["payload"] = None
                rows.append(dict.fromkeys(FIELDS) | row | {"archive": archive, "offset": offset})
                held += len(row.get("payload") or b"") + 500
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives that column ``archive`` names, in any order.

    The dictionary comes from the leading skippable frame, itself compressed or not; archives without one
    are read too. A record must have the four required headers, the announced length and, for responses, a
    payload that matches its digest; otherwise ``error`` says what is wrong and the payload is null. After a
    damaged or cut-off frame, an archive can't be read on: its row of the error is its last. A revisit has the
    size and digest of the payload it stands for, but no payload. ``payloads=False`` leaves all of them out.
    """
    names = archives.select("archive").where("archive is not null")
    return names.repartition(max(1, names.count())).mapInArrow(partial(_read, payloads=payloads), RECORDS)  # a task per archive


def find_archives(spark: SparkSession, folder: str, pattern: str = "*.warc.zst") -> DataFrame:
    """The archives of a folder, by name; none of their content is read."""
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select(F.col("path").alias("archive"))
