"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own, so one can be
read without the frames before it.  A bundle ends with a skippable frame that
holds each frame's compressed and decompressed size (the public seekable format).
The index maps each record's identifier to its frame and its place there.
Bundles are written to any file system that pyarrow can address by URI.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm.storage import shared_folder, stored

#: Payloads of fewer bytes are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
BUNDLE_BYTES = 64 << 20
#: Bytes of records that a frame holds before compression; a longer record has a frame of its own.
FRAME_BYTES = 256 << 10

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "<urn:page:%d>"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer for frames of the given compressed and decompressed sizes."""
    body = b"".join(struct.pack("<II", *pair) for pair in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """The compressed and decompressed sizes of all frames of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(end - 9 - 8 * count)
    return list(struct.iter_unpack("<II", file.read(8 * count)))


def read_frame(file: pa.NativeFile, sizes: list[tuple[int, int]], number: int) -> bytes:
    """The records of one frame of an open bundle, whose seek table is ``sizes``."""
    import zstandard

    file.seek(sum(packed for packed, _ in sizes[:number]))
    return zstandard.ZstdDecompressor().decompress(file.read(sizes[number][0]))


def _open(uri: str) -> pa.NativeFile:
    files, path = _file_system(uri)
    return files.open_input_file(path)


def _file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _header_value(text: str) -> str:
    """Text that cannot end a header line: control characters are percent-encoded."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in text)


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit that names the record with the same payload."""
    block = b"" if refers_to is not None else _HTTP % len(payload) + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _ID % page_id,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else _header_value(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else _ID % refers_to,
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A record's headers, by lower-case name, and its payload without the HTTP headers."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    return headers, rest[: int(headers["content-length"])].partition(b"\r\n\r\n")[2]


def with_originals(pages: DataFrame, page_id: str = "page_id", html: str = "html", least: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest`` and ``refers_to`` for each page.

    Of pages with equal payloads of at least ``least`` bytes, all but the one
    of the greatest id refer to that one.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    keyed = pages.select(F.col(page_id).alias("id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = F.octet_length("payload") >= least
    original = keyed.where(long).groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers = F.when(long & (F.col("original") != F.col("id")), F.col("original"))
    return keyed.join(original, "digest", "left").select("id", "url", "payload", "digest", refers.alias("refers_to"))


def frames(rows: Iterable[dict], frame_bytes: int = FRAME_BYTES) -> Iterator[tuple[bytes, list[tuple[int, int, int]]]]:
    """Records joined into frames, each with the id, offset and length of its records."""
    data, places = bytearray(), []
    for row in rows:
        one = record(row["id"], row["url"], row["payload"], row["digest"], row["refers_to"])
        if data and len(data) + len(one) > frame_bytes:
            yield bytes(data), places
            data, places = bytearray(), []
        places.append((row["id"], len(data), len(one)))
        data += one
    if data:
        yield bytes(data), places


def write_archives(
    pages: DataFrame, page_id: str = "page_id", html: str = "html", bundle_bytes: int = BUNDLE_BYTES, frame_bytes: int = FRAME_BYTES
) -> DataFrame:
    """Writes a record for each page and returns the index: ``page_id``, ``bundle``, ``frame``, ``record_offset`` and ``record_bytes``.

    The offset counts from the start of the decompressed frame.  ``page_id`` must
    be unique; a null page is an empty one.  Bundles lie in a new folder under
    ``spark.checkpoint.dir``.  A task that runs again writes bundles of new names,
    and the index, stored once, names only those of the tasks that succeeded.
    """
    folder = shared_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        packer = zstandard.ZstdCompressor(level=3)
        filled = frames((row for batch in batches for k in range(0, batch.num_rows, 64) for row in batch.slice(k, 64).to_pylist()), frame_bytes)
        frame = next(filled, None)
        while frame:
            name, sizes, index, at = f"{uuid.uuid4().hex}.warc.zst", [], [], 0
            with files.open_output_stream(f"{root}/{name}", compression=None) as out:
                while frame and at < bundle_bytes:
                    data, places = frame
                    packed = packer.compress(data)
                    out.write(packed)
                    index += [(own, len(sizes), offset, length) for own, offset, length in places]
                    sizes.append((len(packed), len(data)))
                    at += len(packed)
                    frame = next(filled, None)
                out.write(seek_table(sizes))
            columns = [pa.array(x, pa.int64()) for x in zip(*index, strict=True)]
            yield pa.RecordBatch.from_arrays([columns[0], pa.array([f"{folder}/{name}"] * len(index)), *columns[1:]], names)

    names = [page_id, "bundle", "frame", "record_offset", "record_bytes"]
    index = with_originals(pages, page_id, html).mapInArrow(write, f"`{page_id}` long, bundle string, frame long, record_offset long, record_bytes long")
    return stored(index, "warc-index")


def read_records(spark: SparkSession, index: DataFrame, page_id: str = "page_id") -> DataFrame:
    """The records that ``index`` lists: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``,
    ``payload_bytes`` and ``payload_digest``.

    A revisit has no payload of its own (null), but states the full payload's
    size and digest.  A response's size and digest are those of what was read.
    Frames are found through their bundle's seek table, and only those that hold
    listed records are read, once for all neighbouring rows of the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        name, number, file, sizes, data = None, None, None, [], b""
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                out = []
                for row in batch.slice(k, 64).to_pylist():
                    if row["bundle"] != name:
                        name, number = row["bundle"], None
                        file = _open(name)
                        sizes = read_seek_table(file)
                    if row["frame"] != number:
                        number = row["frame"]
                        data = read_frame(file, sizes, number)
                    headers, payload = parse_record(data[row["record_offset"] : row["record_offset"] + row["record_bytes"]])
                    page = lambda key: int(headers[key].rpartition(":")[2].rstrip(">"))
                    own = headers["warc-type"] == "response"
                    out.append({
                        page_id: page("warc-record-id"),
                        "url": headers.get("warc-target-uri"),
                        "record_type": headers["warc-type"],
                        "refers_to": None if own else page("warc-refers-to"),
                        "payload": payload if own else None,
                        "payload_bytes": len(payload) if own else int(headers["x-payload-length"]),
                        "payload_digest": hashlib.sha1(payload).hexdigest() if own else headers["warc-payload-digest"].removeprefix("sha1:"),
                    })
                yield pa.RecordBatch.from_pylist(out, schema)

    fields = [(page_id, pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    schema = pa.schema(fields)
    return index.mapInArrow(read, f"`{page_id}` long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
