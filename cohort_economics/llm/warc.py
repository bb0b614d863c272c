"""Web archives that can be read from any record: WARC in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A footer lists the frames'
sizes (the seekable Zstandard format), so any Zstandard tool reads the whole file and a
reader that knows frame and offset reads one record. Tasks write and read the files
straight in the shared folder.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_economics.session import job_dir, materialize
from cohort_economics.sources.tables import table_path

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 1 << 30
REVISIT_BYTES = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id long, bundle string, frame int, offset int, length int"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: the page's HTTP response, or only its head if the payload is kept elsewhere."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


class _Bundle:
    """A bundle being written: frames one after the other, then the seek table."""

    def __init__(self, folder: str, name: str):
        system, root = fs.FileSystem.from_uri(folder)
        self.name, self.sizes, self.written = name, [], 0
        self.stream = system.open_output_stream(f"{root}/{name}", compression=None)
        self.frame = bytearray()
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in the frame."""
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self.flush()
        place = len(self.sizes), len(self.frame)
        self.frame += record
        return place

    def flush(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.stream.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.written += len(packed)
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self.flush()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.stream.close()


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a WARC record per row and return the index: record, bundle, frame and offset in the frame.

    Pages have ``page_id``, ``url``, ``html`` and ``refers_to``: null, or the page whose
    record holds the same payload. A null html is an empty payload. Other columns are not
    archived. The index is stored beside the bundles and names only those of tasks that
    finished, so a task that ran twice adds no record twice.
    """
    spark = pages.sparkSession
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{root}/bundles")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, bundle, part = TaskContext.get(), None, 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if bundle is None:
                    bundle = _Bundle(f"{folder}/bundles", f"{task.partitionId():06d}-{task.taskAttemptId()}-{part}.warc.zst")
                    part += 1
                record = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], date)
                index.append((row["page_id"], bundle.name, *bundle.add(record), len(record)))
                if bundle.written >= BUNDLE_BYTES:
                    bundle.close()
                    bundle = None
            columns = list(zip(*index, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()), strict=True)],
                ["page_id", "bundle", "frame", "offset", "length"])
        if bundle is not None:
            bundle.close()

    pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


@lru_cache(maxsize=64)
def _seek_table(folder: str, bundle: str) -> tuple[list[int], list[int]]:
    """Where the frames of a bundle begin, and their packed sizes."""
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/bundles/{bundle}") as file:
        end = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        entries = file.read_at(8 * count, end - 9 - 8 * count)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", entries)]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return starts, sizes


def _frame(folder: str, bundle: str, number: int) -> bytes:
    starts, sizes = _seek_table(folder, bundle)
    system, root = fs.FileSystem.from_uri(folder)
    with system.open_input_file(f"{root}/bundles/{bundle}") as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(sizes[number], starts[number]))


def _number(urn: str | None) -> int | None:
    digits = (urn or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def parse_record(data: bytes, offset: int) -> tuple[dict, int]:
    """The record at an offset, and where the next one begins."""
    body = data.index(b"\r\n\r\n", offset) + 4
    fields = dict(line.split(": ", 1) for line in data[offset:body - 4].decode().split("\r\n")[1:])
    end = body + int(fields["Content-Length"])
    payload = data.index(b"\r\n\r\n", body, end) + 4
    http = dict(line.split(": ", 1) for line in data[body:payload - 4].decode().split("\r\n")[1:])
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": _number(fields["WARC-Record-ID"]),
        "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "record_type": fields["WARC-Type"], "refers_to": _number(fields.get("WARC-Refers-To")),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "payload_bytes": int(http["Content-Length"]),
        "payload": data[payload:end] if fields["WARC-Type"] == "response" else None}, end + 4


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that an index names, read from their bundles frame by frame.

    Each frame is read once for all its records. A revisit has no payload of its own; its
    digest and length are those of the payload that it refers to.
    """
    frames = index.groupBy("bundle", "frame").agg(F.collect_list("offset").alias("offsets"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                data = _frame(folder, row["bundle"], row["frame"])
                yield pa.RecordBatch.from_pylist([parse_record(data, at)[0] for at in row["offsets"]], schema)

    return frames.mapInArrow(read, _RECORD)


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to``: of pages with equal html of at least ``least`` bytes, all but the one with the largest id refer to it.

    Small pages take no part in the search for copies, so they are not shuffled. The pages of
    one payload may be split over several tasks. Rows that repeat the largest id all keep
    their payload. A null id never keeps a payload
    for others, and refers to the largest id like any other.
    """
    pages = pages.drop("refers_to").withColumn("_digest", F.when(F.octet_length("html") >= least, F.sha1("html")))
    large = pages.where(F.col("_digest").isNotNull())
    kept = materialize(pages.sparkSession, large.groupBy("_digest").agg(
        F.max("page_id").alias("_kept"), F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).drop("_copies"), "kept_payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("_kept")), F.col("_kept"))
    referring = large.join(kept, "_digest", "left").withColumn("refers_to", refers).drop("_digest", "_kept")
    small = pages.where(F.col("_digest").isNull()).withColumn("refers_to", F.lit(None).cast(pages.schema["page_id"].dataType))
    return referring.unionByName(small.drop("_digest"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page, read the archives back, and report each record's type and payload."""
    pages = spark.read.parquet(table_path(base, "pages")).select("page_id", "url", "html")
    folder = job_dir(spark, "page_archives")
    index = write_bundles(with_revisits(pages), folder)
    records = read_records(index, folder)
    kept = records.select(
        "page_id", F.coalesce(F.octet_length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")
    return kept
