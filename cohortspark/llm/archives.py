"""Writes web pages as Zstandard-compressed WARC archives and reads them back with checks."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.common import read_table
from cohortspark.session import ensure_checkpoint_dir

#: Magic number of the skippable frame that holds an archive's dictionary, and of a compressed frame.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
#: Records whose payload is at least so long and equals an earlier one are written as revisits.
MIN_REVISIT_BYTES = 0
#: A new archive begins after so many bytes, so that a reader holds one of bounded size.
ARCHIVE_BYTES = 32 << 20
SAMPLE_BYTES = 4 << 20
PAGE_URN = "urn:page:"

READ = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload binary, error string"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit that repeats the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive(records: list[bytes]) -> bytes:
    """A dictionary in a leading skippable frame (none if there is too little to learn from), then a frame per record."""
    import zstandard

    sample, size = [], 0
    for r in records:
        if size < SAMPLE_BYTES:
            sample.append(r[:1 << 17])
            size += len(sample[-1])
    try:
        shared = zstandard.train_dictionary(32 << 10, sample) if len(sample) > 7 else None
    except zstandard.ZstdError:
        shared = None
    frames = [struct.pack("<II", DICTIONARY_FRAME, len(shared.as_bytes())) + shared.as_bytes()] if shared else []
    compress = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True).compress
    return b"".join([*frames, *map(compress, records)])


def records_of(data: bytes) -> Iterator[tuple[bytes, str | None]]:
    """Each frame's record, and what is wrong with the frame; nothing can be read after a broken one."""
    import zstandard

    at, shared = 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        content = data[8:8 + size]
        if content[:4] == ZSTD_FRAME:  # the dictionary may itself be compressed
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        shared, at = zstandard.ZstdCompressionDict(content), 8 + size
    reader, view = zstandard.ZstdDecompressor(dict_data=shared), memoryview(data)
    while at < len(data):
        frame, parts, step = reader.decompressobj(), [], 1 << 16
        try:
            while not frame.eof and at < len(data):
                parts.append(frame.decompress(view[at:at + step]))
                at += step
        except zstandard.ZstdError as e:
            yield b"", f"broken frame: {e}"
            return
        if not frame.eof:
            yield b"", "frame cut short"
            return
        at = min(at, len(data)) - len(frame.unused_data)
        yield b"".join(parts), None


def parsed(raw: bytes) -> dict:
    """A record's page, type, payload length, digest and payload, with `error` set if a header or length is wrong."""
    out = dict.fromkeys(("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "url", "payload", "error"))
    head, found, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    page = lambda name: int(fields[name].strip("<>").removeprefix(PAGE_URN))
    try:
        if not found or not version.startswith("WARC/1."):
            raise ValueError("no WARC header")
        out |= {"record_type": fields["warc-type"], "page_id": page("warc-record-id"), "url": fields["warc-target-uri"]}
        length = int(fields["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError("Content-Length doesn't match the record")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        size = int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if out["record_type"] == "revisit":
            out["refers_to"] = page("warc-refers-to")
        elif len(payload) != size or payload_digest(payload) != digest:
            raise ValueError("payload doesn't match its length or digest")
        else:
            out["payload"] = payload
        out |= {"payload_bytes": size, "payload_digest": digest}
    except (KeyError, ValueError) as e:
        out["error"] = f"{type(e).__name__}: {e}"
    return out


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record per row of pages (page_id, url, html) to .warc.zst files in a folder that all executors reach.

    Of equal payloads of at least min_revisit_bytes that with the smallest page_id is a response, the others revisit
    it. Null html is an empty payload; rows without a page_id are left out. A task's files have names of their own
    and appear whole, so a repeated task replaces them with the same content.
    """
    pages = pages.filter("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.filter(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1(F.col("html").cast("binary")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    revisits = digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        task, records, size, n = TaskContext.get(), [], 0, 0

        def flush() -> None:
            name = f"{path}/part-{task.partitionId():06d}-{n:04d}.warc.zst"
            with store.open_output_stream(f"{name}.{task.taskAttemptId()}.tmp") as f:
                f.write(archive(records))
            store.move(f"{name}.{task.taskAttemptId()}.tmp", name)

        store.create_dir(path, recursive=True)
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                records.append(record(page_id, url, html.encode(), refers_to))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    flush()
                    records, size, n = [], 0, n + 1
        if records:
            flush()
        yield pa.RecordBatch.from_pydict({"files": pa.array([n + bool(records)], pa.int64())})

    pages.join(revisits, "page_id", "left").mapInArrow(write, "files long").agg(F.sum("files")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the .warc.zst files in a folder; `error` says what is wrong with a record, if anything."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("error", pa.string())])
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for raw, error in records_of(content.as_py()):
                    rows.append(dict.fromkeys(kind.names) | {"error": error} if error else parsed(raw))
                    size += len(raw)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kind)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, READ)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    folder = f"{ensure_checkpoint_dir(spark)}/cohortspark/llm/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, data_dir, "pages"), folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")
