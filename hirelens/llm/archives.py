"""Write pages as WARC records into seekable Zstandard bundles, and read them back.

Records are grouped into frames that decompress on their own. Each bundle ends
with two frames that decompressors skip: the place of every record as its
frame and the offset within it, and the table of frame sizes that seekable
Zstandard readers look for. Any record can thus be read by decompressing one
frame, and any Zstandard tool can read a bundle from start to end.

Bundles are written and read by Spark's own sources, so they can be kept
wherever Spark keeps files. The text writer puts a separator after each row;
here that is the magic number which the format wants at the end of the file.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED = 100
#: Uncompressed bytes in a frame, and compressed bytes in a bundle, that are enough.
FRAME_BYTES, BUNDLE_BYTES = 1 << 18, 8 << 20
#: Magic numbers of skippable frames (for the places, for the seek table) and of the seek table's end.
PLACES, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1

URN = "urn:record:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, refers_to string, digest string, payload_bytes bigint, payload binary"


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record for each row into bundles below ``path``.

    Of the rows with equal payloads of at least ``LEAST_SHARED`` bytes, the one
    with the smallest id is a response and the others revisit it without a
    payload. Rows that repeat the smallest id are responses too. A null html
    is an empty payload; a null id or url leaves its header out. ``date`` is
    the WARC-Date of all records. Other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(html_col, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = rows.join(shared, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "digest", "payload",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"))
    bundles = marked.mapInArrow(lambda batches: _bundles(batches, date), "bundle binary")
    end = struct.pack("<I", SEEKABLE).decode("latin-1")
    (bundles.select(F.expr("substring(bundle, 1, octet_length(bundle) - 4)").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", end).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``; a revisit has no payload, but its digest and size."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    return files.mapInArrow(_records, RECORD)


def read_record(bundle: bytes, record_id: str) -> dict | None:
    """One record of a bundle by its id, decompressing only the frame that holds it."""
    places, frames = _footer(bundle)
    for name, frame, offset in places:
        if name == record_id:
            start, size = frames[frame]
            return _parse(zstandard.decompress(bundle[start:start + size]), offset)[0]
    return None


def _record(row: dict, date: str) -> bytes:
    revisit = row["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    block = head.encode() + (b"" if revisit else row["payload"])
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": row["id"] and f"<{URN}{row['id']}>", "WARC-Date": date,
              "WARC-Target-URI": row["url"] and "".join(row["url"].split()),
              "WARC-Payload-Digest": f"sha256:{row['digest']}",
              "WARC-Refers-To": f"<{URN}{row['refers_to']}>" if revisit else None,
              "WARC-Profile": PROFILE if revisit else None,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _skippable(magic: int, data: bytes) -> bytes:
    return struct.pack("<II", magic, len(data)) + data


class _Bundle:
    """Frames of one bundle so far, and the records of the frame that is being filled."""

    def __init__(self):
        self.frames, self.sizes, self.places = [], [], []
        self.open, self.open_bytes, self.bytes = [], 0, 0

    def add(self, name: str | None, record: bytes) -> None:
        self.places.append((name, len(self.frames), self.open_bytes))
        self.open.append(record)
        self.open_bytes += len(record)
        if self.open_bytes >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = zstandard.ZstdCompressor(write_checksum=True).compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append(struct.pack("<II", len(frame), self.open_bytes))
            self.bytes += len(frame)
            self.open, self.open_bytes = [], 0

    def finish(self) -> bytes:
        self.close_frame()
        places = _skippable(PLACES, json.dumps(self.places).encode())
        # The seek table lists every frame before it, the skipped one too.
        sizes = [*self.sizes, struct.pack("<II", len(places), 0)]
        table = b"".join(sizes) + struct.pack("<IBI", len(sizes), 0, SEEKABLE)
        return b"".join([*self.frames, places, _skippable(SEEK_TABLE, table)])


def _bundles(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    bundle = _Bundle()
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            bundle.add(row["id"], _record(row, date))
            if bundle.bytes >= BUNDLE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], ["bundle"])
                bundle = _Bundle()
    if bundle.places:
        yield pa.RecordBatch.from_arrays([pa.array([bundle.finish()], pa.binary())], ["bundle"])


def _footer(bundle: bytes) -> tuple[list, list[tuple[int, int]]]:
    """The places of the records, and where each frame starts and how long it is."""
    n, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    frames, start = [], 0
    for size, _ in struct.iter_unpack("<II", bundle[-9 - 8 * n:-9]):
        frames.append((start, size))
        start += size
    start, size = frames.pop()
    return json.loads(bundle[start + 8:start + size]), frames


def _parse(data: bytes, start: int) -> tuple[dict, int]:
    """The record that begins at ``start``, and where the next one does."""
    head_end = data.index(b"\r\n\r\n", start)
    fields = dict(line.split(": ", 1) for line in data[start:head_end].decode().split("\r\n")[1:])
    end = head_end + 4 + int(fields["Content-Length"])
    http_end = data.index(b"\r\n\r\n", head_end + 4)
    http = dict(line.split(": ", 1) for line in data[head_end + 4:http_end].decode().split("\r\n")[1:])
    revisit = fields["WARC-Type"] == "revisit"

    def name(field: str) -> str | None:
        return fields[field][len(URN) + 1:-1] if field in fields else None

    return {"record_id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "refers_to": name("WARC-Refers-To"), "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(http["Content-Length"]),
            "payload": None if revisit else data[http_end + 4:end]}, end + 4


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            bundle = content.as_py()
            for start, size in _footer(bundle)[1]:
                data, at, rows = zstandard.decompress(bundle[start:start + size]), 0, []
                while at < len(data):
                    row, at = _parse(data, at)
                    rows.append(row)
                yield pa.RecordBatch.from_pylist(rows, schema)
