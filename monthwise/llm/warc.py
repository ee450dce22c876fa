"""Web archives (``.warc.zst``): writing and reading records compressed with a shared dictionary.

An archive starts with a skippable frame that holds its Zstandard dictionary; each record follows as a
frame of its own, so a reader holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import slices

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = 0xFD2FB528
DICTIONARY_BYTES = 64 << 10
SEGMENT = 1024
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes bigint, problem string"
)


def record(name: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One response record, or a revisit record without payload when ``refers_to`` names a response."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", DATE)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url)))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", PROFILE)]
    else:
        block += payload
    fields += [("WARC-Payload-Digest", digest), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary(samples: list[bytes]) -> bytes:
    """Dictionary trained on the samples; empty when they are too few or too small to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT, d=8).as_bytes() if len(samples) > 7 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` (``name``, ``url``, ``payload``, ``refers_to``) to archives below ``folder``.

    Returns ``archive`` and ``records``, one row per archive, when the rows are computed. Each attempt of a
    task writes files of its own and only names those of a finished attempt, so store the result and
    read the archives it lists. ``folder`` must be a URI or path that all executors share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        records = (
            record(*row) for part in slices(batches, "payload")
            for row in zip(*(part.column(c).to_pylist() for c in ("name", "url", "payload", "refers_to")), strict=True)
        )
        item = next(records, None)
        while item is not None:
            first, size = [], 0
            while item is not None and size < SAMPLE_BYTES:
                first.append(item)
                size += len(item)
                item = next(records, None)
            shared = dictionary(first)
            packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None, write_checksum=True)
            name, count = f"{uuid.uuid4().hex}.warc.zst", 0
            store.create_dir(root, recursive=True)
            with store.open_output_stream(f"{root}/{name}") as out:
                if shared:
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared)
                for one in first:
                    out.write(packer.compress(one))
                count = len(first)
                first.clear()
                while item is not None and out.tell() < ARCHIVE_BYTES:
                    out.write(packer.compress(item))
                    count += 1
                    item = next(records, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder.rstrip('/')}/{name}"], "records": [count]})

    return rows.select("name", "url", F.col("payload").cast("binary").alias("payload"), "refers_to").mapInArrow(run, "archive string, records bigint")


def frames(stream) -> Iterator[bytes]:
    """The decoded frames of an archive, one at a time, after loading its dictionary."""
    data = stream.read(8)
    unpacker = zstandard.ZstdDecompressor()
    if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
        shared = stream.read(struct.unpack("<II", data)[1])
        if shared[:4] == struct.pack("<I", ZSTD_FRAME):  # the dictionary may itself be compressed
            shared = unpacker.decompress(shared)
        unpacker, data = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared)), b""
    while data := data or stream.read(CHUNK):
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := stream.read(CHUNK)):
                raise ValueError("the archive ends inside a record")
        data = frame.unused_data
        yield b"".join(parts)


def parsed(data: bytes) -> tuple:
    """Record id, type, target, reference, payload digest (hex) and length, and what is wrong, if anything.

    The lengths and the digest in the headers are held against the record's bytes.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    block, tail = rest[:-4], rest[-4:]
    http, _, payload = block.partition(b"\r\n\r\n")
    declared = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    size, digest = (int(declared[1]) if declared else None), fields.get("warc-payload-digest", "")
    hexed = base64.b32decode(digest[5:]).hex() if re.fullmatch("sha1:[A-Z2-7]{32}", digest) else None
    kind, problem = fields.get("warc-type"), None
    if not re.fullmatch(r"WARC/1\.[01]", version) or not {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys():
        problem = "headers"
    elif tail != b"\r\n\r\n" or fields["content-length"] != str(len(block)):
        problem = "record length"
    elif kind == "response" and size != len(payload):
        problem = "payload length"
    elif kind == "response" and hexed != hashlib.sha1(payload).hexdigest():
        problem = "payload digest"
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return strip("warc-record-id"), kind, fields.get("warc-target-uri"), strip("warc-refers-to"), hexed, size, problem


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives named in column ``archive``, one row per record.

    ``payload_digest`` is in hex and ``payload_bytes`` is the full payload's length, for revisits as well.
    ``problem`` says which check a record fails, else it is NULL; an archive that ends inside a record or
    is not Zstandard fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split(" ")[0] for part in READ_SCHEMA.split(", ")]
        for archive in (x for batch in batches for x in batch.column(0).to_pylist()):
            store, path = fs.FileSystem.from_uri(archive)
            with store.open_input_stream(path) as stream:
                rows = []
                for data in frames(stream):
                    rows.append((archive, *parsed(data)))
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), SCHEMA)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), SCHEMA)

    return archives.select("archive").mapInArrow(run, READ_SCHEMA)


SCHEMA = pa.schema([(part.split(" ")[0], pa.int64() if part.endswith("bigint") else pa.string()) for part in READ_SCHEMA.split(", ")])


def page_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Archive rows of ``pages`` (``page_id``, ``url``, ``html``) with repeated payloads as revisits.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the largest id keeps the payload and
    the others refer to it. A NULL page is an empty payload. Repeated rows of that largest id all keep it.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1 AND kept IS NOT NULL").select("digest", "kept")
    )
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("none")))
    return rows.join(repeated, "digest", "left").select(
        name(F.col("page_id")).alias("name"), "url", "payload",
        F.when(~F.col("kept").eqNullSafe(F.col("page_id")) & F.col("kept").isNotNull(), name(F.col("kept"))).alias("refers_to"),
    )
