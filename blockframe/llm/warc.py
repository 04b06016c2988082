"""Write pages to Zstandard-compressed WARC archives and read such archives."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockframe.llm.common import staged
from blockframe.session import new_work_dir

DICTIONARY_MAGIC = 0x184D2A5D   # skippable frame that holds the dictionary
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20          # start of an archive that its dictionary is trained on
ARCHIVE_BYTES = 64 << 20        # uncompressed records in an archive
END = b"\r\n\r\n"

RECORDS = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def _opened(uri: str) -> tuple[FileSystem, str]:
    """File system and path; Hadoop writes local paths as ``file:/...``."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri)


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, revisits: int | None) -> bytes:
    """A response record, or a revisit record that refers to page ``revisits``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if revisits is None else b"")
    # Line ends would break the header, so they are escaped.
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}",
            f"WARC-Record-ID: {_page_urn(page_id)}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisits is not None:
        head += [f"WARC-Refers-To: {_page_urn(revisits)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + END + block + END


def write_archive(out: BinaryIO, records: Iterator[bytes]) -> int:
    """Write a dictionary trained on the first records, then a frame for each record."""
    first, size, count = [], 0, 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = None
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:DICTIONARY_BYTES] for r in first])
        body = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(body)) + body)
    except zstandard.ZstdError:
        pass  # too few records to train on; the frames do without a dictionary
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    for part in (first, records):
        for record in part:
            out.write(compressor.compress(record))
            count += 1
    return count


def frames(stream: BinaryIO, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary that leads it."""
    rest, dictionary = stream.read(8), None
    if len(rest) == 8 and struct.unpack("<I", rest[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", rest[4:])[0]
        body, rest = stream.read(size), b""
        if len(body) != size:
            raise ValueError("archive ends inside its dictionary")
        if body.startswith(FRAME_MAGIC):  # dictionaries may be compressed themselves
            body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
        dictionary = zstandard.ZstdCompressionDict(body)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest := rest or stream.read(chunk):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not rest:
                raise ValueError("archive ends inside a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else stream.read(chunk)
        yield b"".join(parts)


def parsed(record: bytes) -> dict:
    """Fields of a record; an error if its header, lengths or digest are wrong."""
    head, _, rest = record.partition(END)
    first, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if not first.startswith("WARC/1.") or rest[size:] != END:
        raise ValueError(f"not a whole WARC record: {first[:40]!r}, {len(rest)} bytes for {size}")
    http, _, payload = rest[:size].partition(END)
    length = int(next(v for k, _, v in (x.partition(": ") for x in http.decode().split("\r\n"))
                      if k.lower() == "content-length"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != length
                               or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its length or digest")

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": kind,
            "payload_bytes": length, "payload_digest": digest, "refers_to": page(fields.get("WARC-Refers-To")),
            "payload": payload if kind == "response" else None}


def write_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and list the archives.

    Of the pages with one payload of at least ``least_bytes``, the one with the largest page_id is
    stored in full (each of its rows, if repeated) and the others refer to it.  A
    null html is an empty payload.  Each archive has a name of its own, and only those of tasks that
    succeeded are listed, so a task that runs again does no harm."""
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Stored, so that Spark can split the join with a payload that very many pages have.
    copies = staged(rows.where(F.length("payload") >= least_bytes).groupBy("digest")
                    .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(copies, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("latest"), F.col("latest")).alias("revisits"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record_bytes(*(c[i].as_py() for c in batch.columns))
                   for batch in batches for i in range(batch.num_rows))

        def part(first: bytes) -> Iterator[bytes]:
            size = len(first)
            yield first
            while size < ARCHIVE_BYTES and (record := next(records, None)) is not None:
                size += len(record)
                yield record

        while (first := next(records, None)) is not None:
            name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            system, path = _opened(name)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            with system.open_output_stream(path) as out:
                count = write_archive(out, part(first))
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([count], pa.int64())})

    return staged(rows.mapInArrow(write, "archive string, records long"), "archive-list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in column ``archive``, one archive at a time in a task.

    Without ``payloads`` they are checked but not returned.  A damaged archive is an error."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for name in (n for batch in batches for n in batch.column("archive").to_pylist()):
            system, path = _opened(name)
            rows, size = [], 0
            with system.open_input_stream(path) as stream:
                for record in map(parsed, frames(stream)):
                    size += len(record["payload"] or b"") if payloads else 100
                    rows.append(record if payloads else record | {"payload": None})
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    names = archives.select("archive")
    return names.repartition(max(1, names.count())).mapInArrow(read, RECORDS)
