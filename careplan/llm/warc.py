"""Web archive (WARC) files as a Spark data source, and archives without repeated payloads.

``spark.dataSource.register(WarcSource)`` makes the format ``warc`` known; see ``WarcSource``.
Files are gzip-compressed by record. Each record's gzip header notes its compressed size in
the extra field ``sl``, so that a reader can step over records without inflating them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from careplan.llm.hot_keys import look_up
from careplan.llm.staging import staged
from careplan.session import fresh_dir

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "refers_to string, content_length long, payload binary")
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
# Fixed part of a gzip member's header with an extra field of one entry: "sl", 8 bytes long.
GZIP_START = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8)
SIZES_END = len(GZIP_START) + 8


def member(record: bytes, level: int) -> bytes:
    """A record as a gzip member that notes its own compressed and full size."""
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    sizes = struct.pack("<II", SIZES_END + len(body) + 8, len(record) & 0xFFFFFFFF)
    return GZIP_START + sizes + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row) -> bytes:
    """A ``response`` or ``revisit`` record; a revisit keeps the HTTP header but no payload."""
    payload = bytes(row["payload"] or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['content_length']}\r\n\r\n"
    block = http.encode() + payload
    head = ["WARC/1.1"] + [f"{name}: {one_line(row[field])}" for field, name in HEADERS.items() if row[field] is not None]
    if row["record_type"] == "revisit":
        head.append(f"WARC-Profile: {SAME_PAYLOAD}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def one_line(value: str) -> str:
    """A header's value without line breaks, which would end the header."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def split_headers(lines: bytes) -> dict[str, str]:
    """Header names in lower case with their values; the first line has none."""
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class Stream:
    """Reads one file's records in order, inflating only as much as is asked for."""

    def __init__(self, source, chunk: int = 1 << 16):
        self.source, self.chunk, self.raw = source, chunk, b""

    def _more(self, least: int) -> bool:
        while len(self.raw) < least:
            if not (new := self.source.read(max(self.chunk, least - len(self.raw)))):
                return False
            self.raw += new
        return True

    def records(self) -> Iterator[tuple[dict[str, str], bytes, "Stream"]]:
        """Each record's headers and a way to its block; a block that isn't read is skipped."""
        while self._more(1):
            if self.raw[:2] == b"\x1f\x8b":
                yield from self._compressed()
            else:
                yield from self._plain()

    def _compressed(self):
        self._more(SIZES_END)
        noted = self.raw[:4] == GZIP_START[:4] and self.raw[10:16] == GZIP_START[10:]
        inflate, out = zlib.decompressobj(31), b""
        if noted:  # the whole member is at hand; of its content only the headers are inflated
            size = struct.unpack("<I", self.raw[16:20])[0]
            self._more(size)
            whole, self.raw = self.raw[:size], self.raw[size:]
            rest = whole
            while b"\r\n\r\n" not in out and rest:
                out += inflate.decompress(rest, 1024)
                rest = inflate.unconsumed_tail
            head, _, start = out.partition(b"\r\n\r\n")
            headers = split_headers(head)
            yield headers, lambda: (start + inflate.decompress(rest))[:int(headers.get("content-length", 0))]
            return
        while not inflate.eof and self._more(1):
            out += inflate.decompress(self.raw)
            self.raw = inflate.unused_data
        head, _, block = out.partition(b"\r\n\r\n")
        headers = split_headers(head)
        yield headers, lambda: block[:int(headers.get("content-length", 0))]

    def _plain(self):
        while b"\r\n\r\n" not in self.raw:
            if not self._more(len(self.raw) + 1):
                self.raw = b""
                return
        head, _, self.raw = self.raw.partition(b"\r\n\r\n")
        if not head.strip():
            return
        headers = split_headers(head)
        size = int(headers.get("content-length", 0))
        self._more(size + 4)
        block, self.raw = self.raw[:size], self.raw[size + 4:]
        yield headers, lambda: block


def opened(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``path``, and the path within it. ``s3a`` and ``s3n``, Hadoop's names for S3, are read as ``s3``."""
    scheme, colon, rest = path.partition("://")
    try:
        return fs.FileSystem.from_uri(f"s3://{rest}" if colon and scheme in ("s3a", "s3n") else path)
    except pa.ArrowInvalid as error:
        raise ValueError(f"pyarrow can't open {path!r}, so no archives can be kept there: name a folder in another store") from error


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One task per file. Conditions on headers are met before any payload is inflated."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path, with_payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = opened(self.path)
        found = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [WarcFile(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and f.base_name.endswith((".warc", ".warc.gz")) and f.base_name[0] not in "._"]

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, _ = opened(self.path)
        with store.open_input_stream(partition.path, compression=None) as source:
            for headers, block in Stream(source).records():
                row = {field: headers.get(name.lower()) for field, name in HEADERS.items()}
                if any(row[field] not in values for field, values in self.wanted.items()):
                    continue
                http, payload = {}, None
                if self.with_payload:
                    body = block()
                    if headers.get("content-type", "").startswith("application/http"):
                        head, _, body = body.partition(b"\r\n\r\n")
                        http = split_headers(head)
                    payload = None if row["record_type"] == "revisit" else body
                length = http.get("content-length") or (len(payload) if payload is not None else None)
                yield (*row.values(), None if length is None else int(length), payload)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceWriter):
    """One file per task, under a hidden name until the whole write is complete."""

    def __init__(self, path: str, level: int):
        self.path, self.level = path, level

    def write(self, iterator: Iterator) -> Written:
        store, folder = opened(self.path)
        name, target = f"{folder}/.{uuid.uuid4().hex}.warc.gz", None
        for row in iterator:
            if target is None:
                store.create_dir(folder, recursive=True)
                target = store.open_output_stream(name, compression=None)
            target.write(member(record_bytes(row), self.level))
        if target is None:
            return Written(None)
        target.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = opened(self.path)
        for i, message in enumerate(m for m in messages if m and m.path):
            store.move(message.path, f"{folder}/part-{i:05d}-{message.path.rpartition('/.')[2]}")

    def abort(self, messages: list[Written | None]) -> None:
        """Hidden files of a failed write are never read; they stay."""


class WarcSource(DataSource):
    """Format ``warc``: a folder of archives, read or written as rows of ``SCHEMA``.

    The folder may be on any store that pyarrow can open. Options: ``path``; ``payload`` (reading),
    ``false`` to leave ``payload`` and ``content_length`` null and inflate headers only; ``level``
    (writing), the compression level. Set ``spark.sql.python.filterPushdown.enabled``
    to let the reader skip records by type or another header.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("level", "3")))


def page_records(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` as WARC records in which a repeated payload is stored once.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest
    ``page_id`` becomes a response and the others revisit it. Smaller payloads, null ones
    included (empty), are always responses. Rows that share the smallest ``page_id`` are all
    responses, as are pages without an id that have nothing to revisit. Columns other than
    ``page_id, url, html`` are ignored.
    """
    payload = F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8")
    rows = pages.select(pages["page_id"].cast("string").alias("page"), pages["page_id"].alias("page_id"),
                        pages["url"].alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("content_length", F.octet_length("payload").cast("long"))
    first = staged(rows.where(F.col("content_length") >= least_bytes).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-payloads")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull())
    uri = F.lit("<urn:page:")
    return look_up(rows, first, "digest", F.struct("page_id", "target_uri")).select(
        F.concat(uri, "page", F.lit(">")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, F.concat(uri, F.col("first").cast("string"), F.lit(">"))).alias("refers_to"),
        "content_length", F.when(~revisit, F.col("payload")).alias("payload"))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives in a folder."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` to WARC archives in a new folder and return the records read back."""
    spark = pages.sparkSession
    path = path or fresh_dir(spark, "warc")
    spark.dataSource.register(WarcSource)
    page_records(pages).write.format("warc").mode("append").save(path)
    return read_archives(spark, path)
