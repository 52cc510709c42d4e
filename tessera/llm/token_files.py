"""Token ids in compressed files that allow reading single documents.

A file holds independent zstandard frames, each with whole documents and a checksum of its own,
then two frames that a plain decompressor skips: an index of the documents and, last, a
seek table in the public seekable format, with size and checksum of every frame. A reader
takes the table from the end of the file and decompresses only the frames it needs.
"""

from __future__ import annotations

import os
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import text_batches
from tessera.llm.files import opened
from tessera.session import run_folder

FRAME_BYTES = 1 << 20
END_ID = 0
CACHED_PIECES = 1_000_000

_SKIPPABLE, _INDEX, _SEEKABLE = 0x184D2A5E, 0x184D2A50, 0x8F92EAB1
#: How the byte-level vocabulary cuts a text before merging; no token crosses a cut.
_PIECES = text_batches.splitter(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PieceEncoder(dict):
    """Ids of texts by the tokenizers library; as a dict, the ids of pieces met so far."""

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text, equal to encoding it whole."""
        cut = [None if any(s in t for s in self.special) else _PIECES(t) for t in texts]
        if len(self) >= CACHED_PIECES:
            self.clear()
        new = list(set().union(*filter(None, cut)).difference(self))
        for piece, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self[piece] = array("I", found.ids).tobytes()
        return [array("I", self.tokenizer.encode(t, add_special_tokens=False).ids).tobytes() if pieces is None
                else b"".join(map(self.__getitem__, pieces)) for t, pieces in zip(texts, cut)]


@lru_cache(maxsize=1)
def encoder_at(path: str) -> PieceEncoder:
    return PieceEncoder(path)


class FrameWriter:
    """Writes documents to one open file, a frame for about every ``FRAME_BYTES`` of ids."""

    def __init__(self, file) -> None:
        self.file, self.zstd = file, zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.waiting: list[bytes] = []
        self.size = 0
        self.frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)
        if self.size >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        plain = b"".join(self.waiting)
        if plain:
            packed = self.zstd.compress(plain)
            self.file.write(packed)
            self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.waiting, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), "n_tokens": pa.array(self.lengths, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        index = self.zstd.compress(sink.getvalue())
        self.file.write(struct.pack("<II", _INDEX, len(index)) + index)
        frames = [*self.frames, (len(index) + 8, 0, 0)]
        self.file.write(struct.pack("<II", _SKIPPABLE, 12 * len(frames) + 9) + b"".join(struct.pack("<III", *f) for f in frames)
                        + struct.pack("<IBI", len(frames), 0x80, _SEEKABLE))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode every whole text, end it with id 0, and write all in ascending ``doc_id`` order under ``folder``.

    ``folder`` must be shared by the cluster. Returns the list of files, itself stored there:
    ``part`` (their order), ``path, n_tokens, start`` (ids in earlier files). A task that is run
    again writes a new file; only files on the list count. A null text has the end id only;
    rows without ``doc_id`` come first; repeated ids stay side by side.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, out, total = TaskContext.get().partitionId(), encoder_at(tokenizer_path), None, 0
        end = array("I", [END_ID]).tobytes()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.ids.zst"
        for rows, _, _ in text_batches.slices(batches):
            if out is None:
                out = FrameWriter(opened(path, write=True))
            texts = rows.column("text").fill_null("").to_pylist()
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts)):
                out.add(doc_id, ids + end)
                total += len(ids) // 4 + 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([path]), pa.array([total])], ["part", "path", "n_tokens"])

    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(write, "part long, path string, n_tokens long").write.parquet(f"{folder}/files"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return docs.sparkSession.read.parquet(f"{folder}/files").withColumn(
        "start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_file(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``doc_id``, place of its first id in the file, and ids of each wanted document (None: all).

    Only frames with such documents are read. A frame whose checksum fails raises an error.
    """
    with opened(path) as f:
        size = f.size()
        n, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != _SEEKABLE:
            raise ValueError(f"{path} does not end in a seek table")
        frames = np.frombuffer(f.read_at(12 * n, size - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        begin = np.concatenate(([0], np.cumsum(frames[:, 0])))
        unzip = zstandard.ZstdDecompressor()
        with pa.ipc.open_stream(unzip.decompress(f.read_at(int(frames[-1, 0]) - 8, int(begin[n - 1]) + 8))) as s:
            index = s.read_all()
        doc_ids, lengths = index.column("doc_id").to_pylist(), index.column("n_tokens").to_numpy()
        starts = np.concatenate(([0], np.cumsum(lengths)))
        frame_starts = np.concatenate(([0], np.cumsum(frames[:-1, 1]))) // 4
        frame_of = np.searchsorted(frame_starts, starts[:-1], side="right") - 1
        held, plain = -1, b""
        for i, doc_id in enumerate(doc_ids):
            if wanted is not None and doc_id not in wanted:
                continue
            if frame_of[i] != held:
                held = int(frame_of[i])
                plain = unzip.decompress(f.read_at(int(frames[held, 0]), int(begin[held])))
                if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != frames[held, 2]:
                    raise ValueError(f"checksum of frame {held} in {path} does not fit")
            a = 4 * int(starts[i] - frame_starts[held])
            yield doc_id, int(starts[i]), plain[a:a + 4 * int(lengths[i])]


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the listed files: ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                              ["doc_id", "start", "n_tokens", "ids"])
        for listed in batches:
            for path, start in zip(listed.column("path").to_pylist(), listed.column("start").to_pylist()):
                rows, size = [], 0
                for doc_id, at, ids in read_file(path):
                    rows.append((doc_id, start + at, len(ids) // 4, ids))
                    size += len(ids)
                    if size >= 4 * FRAME_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def store_and_read(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write token files to a new folder of this run and return their documents as read back."""
    folder = f"{run_folder(docs.sparkSession, 'token_files')}"
    return read_token_files(write_token_files(docs, tokenizer_path, folder))
