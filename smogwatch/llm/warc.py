"""Web pages as WARC records in seekable Zstandard bundles.

Each task writes bundles of its own: records are grouped into independently
compressed frames, and a seek table of the frames closes the file (the public
seekable format, a skippable frame that other readers ignore).  The index
returned by the writer maps every record to a frame and an offset in it, so one
record is read by decompressing one frame.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.tables import materialize, open_folder, read_corpus
from smogwatch.session import run_dir

SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = 0x8F92EAB1
INDEX_SCHEMA = "bundle string, frame long, offset long, length long, page_id string"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


class BundleWriter:
    """Appends records to one bundle; ``frame_bytes`` is the size at which a frame is closed."""

    def __init__(self, folder: str, frame_bytes: int):
        import zstandard

        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        filesystem, path = open_folder(self.path)
        filesystem.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = filesystem.open_output_stream(path, compression=None)
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frame_bytes, self.frame, self.sizes = frame_bytes, bytearray(), []

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Where the record stands: bundle, frame, offset in the frame, length."""
        if self.frame and len(self.frame) + len(record) > self.frame_bytes:
            self.close_frame()
        place = (self.path, len(self.sizes), len(self.frame), len(record))
        self.frame += record
        return place

    def close_frame(self) -> None:
        data = self.compress(bytes(self.frame))
        self.file.write(data)
        self.sizes.append((len(data), len(self.frame)))
        self.frame.clear()

    def close(self) -> None:
        if self.frame:
            self.close_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, SEEK_TABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + len(footer))
                        + entries + footer)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle with the help of its seek table."""

    def __init__(self, path: str):
        filesystem, path = open_folder(path)
        self.file = filesystem.open_input_file(path)
        n_frames, _, magic = struct.unpack("<IBI", self.file.read_at(9, self.file.size() - 9))
        if magic != SEEK_TABLE_MAGIC:
            raise ValueError(f"no seek table at the end of {path}")
        table = self.file.read_at(8 * n_frames, self.file.size() - 9 - 8 * n_frames)
        self.frames, start = [], 0
        for packed, unpacked in struct.iter_unpack("<II", table):
            self.frames.append((start, packed, unpacked))
            start += packed

    def frame(self, number: int) -> bytes:
        import zstandard

        start, packed, unpacked = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), unpacked)


def record_uri(page_id: str | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def warc_record(page_id: str | None, url: str | None, payload: bytes, sha1: bytes,
                first_id: str | None, written_at: str) -> bytes:
    """A response record, or a revisit of page ``first_id`` that leaves the payload out."""
    revisit = first_id is not None
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": written_at,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1).decode(),
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = record_uri(first_id)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record written by ``warc_record``; a damaged payload raises an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    page = lambda uri: uri[len("<urn:page:"):-1] or None
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "payload": payload if response else None,
            "payload_bytes": int(fields["X-Payload-Length"]), "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": page(fields.get("WARC-Refers-To", "<urn:page:>"))}


def first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """For every page and payload that an earlier id also has: (page_id, sha1, first_id)."""
    sized = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", "sha1")
    firsts = (sized.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return (sized.join(firsts, "sha1").where(F.col("page_id") != F.col("first_id"))
            .select("page_id", "sha1", "first_id").distinct())


def write_bundles(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                  frame_bytes: int = 1 << 20, bundle_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the records' index.

    Equal payloads of at least ``min_revisit_bytes`` are stored once, under
    the smallest page_id; the other pages become revisit records.  A null html
    is an empty payload; a row without a page_id is always a response.  Files
    of a task that was repeated stay in the folder, but the index only names
    those of the attempt that counted.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("sha1"))
    rows = rows.join(first_copies(rows, min_revisit_bytes), ["page_id", "sha1"], "left").select(
        F.col("page_id").cast("string"), "url", "payload", "sha1", F.col("first_id").cast("string"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        bundle, size = None, 0
        for batch in batches:
            places = []
            for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                record = warc_record(*row, written_at)
                if bundle is None or size + len(record) > bundle_bytes:
                    if bundle:
                        bundle.close()
                    bundle, size = BundleWriter(folder, frame_bytes), 0
                places.append((*bundle.add(record), row.page_id))
                size += len(record)
            yield pd.DataFrame(places, columns=["bundle", "frame", "offset", "length", "page_id"])
        if bundle:
            bundle.close()

    return materialize(rows.mapInPandas(write, INDEX_SCHEMA), "warc_index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, in any number, read frame by frame."""
    schema = ("page_id string, url string, payload binary, payload_bytes long, "
              "payload_digest string, record_type string, refers_to string")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = reader = number = frame = None
        for batch in batches:
            for _, places in batch.groupby(["bundle", "frame"], sort=False):
                if places["bundle"].iat[0] != path:
                    path, number = places["bundle"].iat[0], None
                    reader = BundleReader(path)
                if places["frame"].iat[0] != number:
                    number = places["frame"].iat[0]
                    frame = reader.frame(number)
                yield pd.DataFrame([parse_record(frame[offset:offset + length]) for offset, length
                                    in zip(places["offset"], places["length"])])

    # As many tasks as there are bundles; the index itself is too small to be split.
    n_bundles = max(1, index.select("bundle").distinct().count())
    return (index.repartition(n_bundles, "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset").mapInPandas(read, schema))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the bundles back, and describe each page's record."""
    pages = read_corpus(spark, tables_dir, "pages")
    index = write_bundles(pages, run_dir(spark, "warc"))
    page_id = pages.schema["page_id"].dataType
    return read_records(index).select(
        F.col("page_id").cast(page_id), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(page_id))
