"""Web archives (WARC 1.1) compressed with a shared Zstandard dictionary.

A file begins with a frame that plain decompressors skip; it holds a dictionary trained on records like those that follow.
Every record is a frame of its own with a checksum, so one can be read by its place in the file. A payload that
another page already has is not stored again: its record revisits that page's response.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.files import opened
from tessera.operators.joins import join_by_frequent_keys
from tessera.session import run_folder

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: The dictionary is trained on at most this many pages, none of them larger than ``SAMPLE_BYTES``.
SAMPLE_PAGES, SAMPLE_BYTES = 500, 1 << 16
FILE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE, _END = b"\r\n", b"\r\n\r\n"
#: Record ids are UUIDs of the free-form version 8, whose last 62 bits and two before them are the page's id.
_FREE_FORM = (0x7E55E7A0C0DE << 80) | (8 << 76) | (2 << 62)


def record_id(page_id: int | None) -> str:
    """The record id of a page; one without an id gets a random UUID."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    page = page_id & 0xFFFF_FFFF_FFFF_FFFF
    return f"<urn:uuid:{uuid.UUID(int=_FREE_FORM | (page >> 62) << 64 | page & (1 << 62) - 1)}>"


def page_id_of(record: str) -> int | None:
    """The page that a record id stands for."""
    value = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    page = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return None if value >> 80 != _FREE_FORM >> 80 else page - (1 << 64 if page >> 63 else 0)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, name: str, date: str, fields: dict[str, str], block: bytes) -> bytes:
    """One record with its headers."""
    head = {"WARC-Type": kind, "WARC-Record-ID": name, "WARC-Date": date} | fields | {"Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + _LINE + block + _END


def page_record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """The response record of a page, or, where ``refers_to`` names the page that has its payload, the record of a revisit."""
    name = record_id(page_id)
    fields = {"WARC-Target-URI": re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url or name.strip("<>")),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    if refers_to is None:
        return record("response", name, date, fields, block + (payload or b""))
    return record("revisit", name, date, fields | {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": REVISIT}, block)


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; empty if they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records, k=512, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


class ArchiveWriter:
    """Writes records to one new file."""

    def __init__(self, path: str, dictionary: bytes, date: str) -> None:
        self.path, self.file, self.size = path, opened(path, write=True), 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        self.zstd = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        if dictionary:
            self._put(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
        self.add(record("warcinfo", record_id(None), date, {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))

    def _put(self, data: bytes) -> tuple[int, int]:
        self.file.write(data)
        self.size += len(data)
        return self.size - len(data), len(data)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a record; returns where its frame begins and how long it is."""
        return self._put(self.zstd.compress(data))


def _dictionary(file: pa.NativeFile) -> bytes:
    """The dictionary at the start of a file, and the file at its first record."""
    head = file.read(8)
    if len(head) == 8:
        magic, size = struct.unpack("<II", head)
        if magic == DICTIONARY_FRAME:
            found = file.read(size)
            return zstandard.ZstdDecompressor().decompress(found) if found[:4] == zstandard.FRAME_HEADER else found
    file.seek(0)
    return b""


def _decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    dictionary = _dictionary(file)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def parse(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in a stream of plain bytes."""
    held = b""

    def need(done) -> int:
        nonlocal held
        while (at := done()) < 0:
            more = stream.read(1 << 20)
            if not more:
                return -1
            held = held + more
        return at

    while (at := need(lambda: held.find(_END))) >= 0:
        fields = _fields(held[:at])
        held, size = held[at + 4:], int(fields["content-length"])
        parts, missing = [held], size + 4 - len(held)
        while missing > 0 and (more := stream.read(missing)):
            parts.append(more)
            missing -= len(more)
        held = b"".join(parts)
        if held[size:size + 4] != _END:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, held[:size]
        held = held[size + 4:]
    if held:
        raise ValueError("the archive ends within a record")


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records of a file, one after another; a damaged frame raises an error."""
    with opened(path) as file:
        unzip = _decompressor(file)
        with unzip.stream_reader(file, read_across_frames=True, closefd=False) as stream:
            yield from parse(stream)


def read_record(path: str, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """One record, by its place in the file."""
    with opened(path) as file:
        unzip = _decompressor(file)
        with unzip.stream_reader(file.read_at(length, offset)) as stream:
            return next(parse(stream))


def _page(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(_END)
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} does not fit its digest")
    refers_to = page_id_of(fields["warc-refers-to"]) if kind == "revisit" else None
    return (page_id_of(fields["warc-record-id"]), fields["warc-target-uri"], int(_fields(http)["content-length"]), digest, kind, refers_to,
            payload.decode() if kind == "response" else None)


def _digests(pages: DataFrame) -> DataFrame:
    html = F.coalesce(F.col("html"), F.lit(""))
    return pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(html).alias("sha1"), F.octet_length(html).cast("long").alias("size"))


def repeated_payloads(pages: DataFrame) -> DataFrame:
    """``page_id, sha1, refers_to`` of every page whose payload a page with a smaller id has."""
    keys = _digests(pages).select("page_id", "sha1", "size").where("page_id is not null")
    groups = (keys.groupBy("sha1", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1").checkpoint())
    return (join_by_frequent_keys(keys, groups, ["sha1", "size"], "pages").where("page_id > refers_to")
            .select("page_id", "sha1", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page to archives under ``folder``, which the cluster must share.

    Of pages with equal payloads, the one with the smallest ``page_id`` has the response; the others revisit it. Returns the index,
    itself stored there: ``page_id, path, offset, length``. A task that is run again writes new files, and only those in the index count.
    A null ``html`` is an empty payload. Pages without an id always have responses, as have rows that repeat the smallest id.
    """
    spark, date = pages.sparkSession, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    again = repeated_payloads(pages).withColumnRenamed("page_id", "again").withColumnRenamed("sha1", "same")
    rows = _digests(pages)
    rows = (rows.join(again, (F.col("page_id") == F.col("again")) & (F.col("sha1") == F.col("same")), "left")
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "sha1", "refers_to"))

    def made(batch: pa.RecordBatch) -> Iterator[tuple[int | None, bytes]]:
        for i in range(batch.num_rows):
            page_id, url, html, size, sha1, refers_to = (c[i].as_py() for c in batch.columns)
            digest = base64.b32encode(bytes.fromhex(sha1)).decode()
            yield page_id, page_record(page_id, url, html.encode() if html else b"", size, digest, refers_to, date)

    small = _digests(pages).where(F.col("size") <= SAMPLE_BYTES)
    chosen = small.select("page_id", "sha1").orderBy(F.xxhash64("page_id", "sha1")).limit(SAMPLE_PAGES)
    sample = (small.join(F.broadcast(chosen.distinct()), ["page_id", "sha1"])
              .select("page_id", "url", "html", "size", "sha1", F.lit(None).cast("long").alias("refers_to")).limit(SAMPLE_PAGES).toArrow())
    dictionary = train_dictionary([data for batch in sample.to_batches() for _, data in made(batch)])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, out = TaskContext.get().partitionId(), None
        for batch in batches:
            index = []
            for page_id, data in made(batch):
                if out is None or out.size >= FILE_BYTES:
                    if out is not None:
                        out.file.close()
                    out = ArchiveWriter(f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.warc.zst", dictionary, date)
                index.append((page_id, out.path, *out.add(data)))
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                                                 ["page_id", "path", "offset", "length"])
        if out is not None:
            out.file.close()

    rows.mapInArrow(write, "page_id long, path string, offset long, length long").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """The pages in all archives of an index: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, html``.

    Size and digest are those of the full payload; ``html`` is null for revisits.
    """
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for fields, block in read_archive(path):
                    if fields["warc-type"] == "warcinfo":
                        continue
                    rows.append(_page(fields, block))
                    size += len(block)
                    if size >= 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    paths = index.select("path").distinct().checkpoint()
    return (paths.repartition(max(1, paths.count())).mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"))


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write archives to a new folder of this run and return their pages as read back."""
    return read_archives(write_archives(pages, run_folder(pages.sparkSession, "warc")))
