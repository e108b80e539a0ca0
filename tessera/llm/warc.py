"""Web archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with some records, followed by a seek
table in a skippable frame: the compressed and plain size of every frame.  Any Zstandard reader can
decompress the whole file, and a record is read alone by its frame and its offset in that frame.
Records follow WARC 1.1; a page whose payload is stored with another page becomes a ``revisit``.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, fresh_run_dir
from ..sources.tables import read_table

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
REVISIT_BYTES = 1000
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PAGE, _PROFILE = "urn:page:", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` is given."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head.append(f"Content-Length: {len(block)}")
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of each record of a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start = end + 4
        stop = start + int(headers["Content-Length"])
        yield at, headers, data[start:stop]
        at = stop + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    body = entries + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_frames(bundle: bytes) -> Iterator[tuple[int, bytes]]:
    """(frame number, plain bytes) of a bundle, by its seek table."""
    import zstandard

    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != _SEEKABLE:
        raise ValueError("the bundle has no seek table")
    at = 0
    reader = zstandard.ZstdDecompressor()
    for number, (packed, plain) in enumerate(struct.iter_unpack("<II", bundle[-9 - 8 * count:-9])):
        yield number, reader.decompress(bundle[at:at + packed], max_output_size=plain)
        at += packed


class _BundleWriter:
    """Bundles of one attempt at a task, so a second attempt never touches those of the first."""

    def __init__(self, folder: str):
        import zstandard
        from pyarrow import fs

        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.pack = zstandard.ZstdCompressor(level=3).compress
        self.count = 0
        self._reset()

    def _reset(self) -> None:
        self.frame, self.places, self.body, self.sizes = bytearray(), [], bytearray(), []
        self.index: list[tuple[int | None, int, int, int]] = []

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append((page_id, len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.places:
            packed = self.pack(bytes(self.frame))
            self.index += [(page_id, len(self.sizes), offset, size) for page_id, offset, size in self.places]
            self.sizes.append((len(packed), len(self.frame)))
            self.body += packed
            self.frame, self.places = bytearray(), []

    @property
    def full(self) -> bool:
        return len(self.body) >= BUNDLE_BYTES

    def close(self) -> pa.RecordBatch:
        """Write the bundle and return where its records are."""
        self._close_frame()
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{self.count:04d}.warc.zst"
        with self.store.open_output_stream(posixpath.join(self.folder, name), compression=None) as out:
            out.write(bytes(self.body) + seek_table(self.sizes))
        columns = list(zip(*self.index))
        batch = pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array([name] * len(self.index)),
             *(pa.array(c, pa.int64()) for c in columns[1:])], ["page_id", "bundle", "frame", "offset", "size"])
        self.count += 1
        self._reset()
        return batch


def write_bundles(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` as a record below ``folder``; returns page_id, bundle, frame, offset and size.

    Rows with equal payloads of at least 1000 bytes are stored once, with the largest page_id
    (with every row that repeats that id); the others are revisits that name it.  A null html is an
    empty payload, a null url is left out, and rows without page_id are stored as responses.
    ``folder`` is the URI of a folder that all executors can write.  Only bundles in the result count:
    an attempt at a task that was lost may leave others behind.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    keyed = rows.withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)))
    first = (keyed.where("digest IS NOT NULL").groupBy("digest")
             .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = keyed.join(first, "digest", "left").select(
        "page_id", "url", F.when(F.col("stored") > F.col("page_id"), F.col("stored")).alias("refers_to"), "payload")

    def run(batches):
        writer = None
        for batch in batches:
            for page_id, url, refers_to, payload in zip(*(c.to_pylist() for c in batch.columns)):
                writer = writer or _BundleWriter(folder)
                writer.add(page_id, warc_record(page_id, url, payload, refers_to))
                if writer.full:
                    yield writer.close()
        if writer and (writer.places or writer.sizes):
            yield writer.close()

    return cut_lineage(marked.mapInArrow(run, "page_id long, bundle string, frame long, offset long, size long"))


def read_bundles(spark: SparkSession, folder: str, bundles: list[str] | None = None) -> DataFrame:
    """One row per record of the named bundles in ``folder``, or of all its bundles, also where each record lies.

    payload_bytes and payload_digest are measured on the stored payload; revisits have none, and
    theirs come from the record's headers.  ``block`` is the stored HTTP message.
    """
    def number(name: str | None) -> int | None:
        digits = (name or "").strip("<>").removeprefix(_PAGE)
        return int(digits) if digits else None

    def run(batches):
        for batch in batches:
            for path, bundle in zip(batch.column(0).to_pylist(), batch.column(1)):
                for frame, data in read_frames(bundle.as_py()):
                    rows = []
                    for offset, headers, block in parse_records(data):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        if headers["WARC-Type"] == "revisit":  # the payload lies elsewhere
                            length = int(http.decode().rpartition("Content-Length: ")[2])
                            digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        else:
                            length, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        rows.append((number(headers["WARC-Record-ID"]), length, digest, headers["WARC-Type"],
                                     number(headers.get("WARC-Refers-To")), posixpath.basename(path), frame, offset,
                                     block))
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(),
                             pa.int64(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "bundle string, frame long, offset long, block binary")
    names = [part.split()[0] for part in schema.split(", ")]
    if bundles == []:
        return spark.createDataFrame([], schema)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "pages-*.warc.zst")
             .schema("path string, modificationTime timestamp, length long, content binary"))
    paths = folder if bundles is None else [f"{folder}/{name}" for name in bundles]
    return files.load(paths).select("path", "content").mapInArrow(run, schema)


def shared_folder(spark: SparkSession, path: str) -> str:
    """Create a folder where Spark's own writers would, and return its full URI."""
    spark.range(1).write.parquet(f"{path}/created")
    return spark.read.parquet(f"{path}/created").inputFiles()[0].rpartition("/created/")[0]


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in a fresh folder and describe the records read back."""
    folder = shared_folder(spark, fresh_run_dir(spark, "page_archive"))
    index = write_bundles(read_table(spark, data_dir, "pages"), folder)
    bundles = [r.bundle for r in index.select("bundle").distinct().collect()]
    return read_bundles(spark, folder, bundles).drop("bundle", "frame", "offset", "block")
