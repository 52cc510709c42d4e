"""Byte-pair encoding and decoding with a vocabulary file whose words carry an end mark.

A word's symbols form a doubly linked list. Candidate merges wait in a priority queue by
rank, then place; an entry whose symbols have merged with others meanwhile is stale and
skipped. Decoding concatenates vocabulary strings. Tasks keep a bounded table of the words they have seen.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text_batches

CACHED_BYTES = 1 << 26


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or the next free one from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordBpe(dict):
    """Encoder and decoder for one vocabulary file; as a dict, the little-endian ids of each word met."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.held = 0
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, added = spec["model"], spec["added_tokens"]
        ids = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.first = [ids.get(c) for c in byte_letters()]
        self.last = [ids.get(c + self.end) for c in byte_letters()]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.strings = {i: s for s, i in ids.items()} | {t["id"]: t["content"] for t in added}
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if added else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = text_batches.splitter(pattern)

    def __missing__(self, word: str) -> bytes:
        found = array("I", self.merge(word.encode())).tobytes()
        self.held += len(word) + len(found) + 180  # and what Python adds to two strings and an entry
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0
        self[word] = found
        return found

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        ids = [self.first[b] for b in word[:-1]] + [self.last[word[-1]]]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(*found, i, ids[i], ids[i + 1]) for i in range(n - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapify(queue)
        while queue:
            _, new, i, a, b = heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := merges.get((new, ids[k])):
                    heappush(queue, (*found, i, new, ids[k]))
            if (h := before[i]) >= 0 and (found := merges.get((ids[h], new))):
                heappush(queue, (*found, h, ids[h], new))
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers; strings of special tokens become their ids."""
        parts = self.cut.split(text) if self.cut and "<" in text else [text]
        return b"".join(self.special[p] if k % 2 else self._plain(p) for k, p in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # a capital sigma has one lower case here, also at a word's end
        return b"".join(map(self.__getitem__, self.words(text.lower())))

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of ids, one after another with a blank between."""
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> WordBpe:
    return WordBpe(path)


FIELDS = {"ids": "binary", "decoded": "string", "n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}


def encode_and_decode(docs: DataFrame, path: str, fields: tuple[str, ...] = tuple(FIELDS)) -> DataFrame:
    """Encode every whole text with the vocabulary at ``path`` (on every executor), then decode the ids.

    Returns ``doc_id`` and the ``fields`` asked for: ``ids`` (little-endian unsigned 32-bit integers), ``decoded`` and,
    for checks without moving either, ``n_tokens, ids_sha256, decoded_sha256``. A null text
    counts as empty: no ids and an empty string.
    """
    make = {"ids": lambda ids, text: ids, "decoded": lambda ids, text: text, "n_tokens": lambda ids, text: len(ids) // 4,
            "ids_sha256": lambda ids, text: hashlib.sha256(ids).hexdigest(), "decoded_sha256": lambda ids, text: hashlib.sha256(text.encode()).hexdigest()}
    kinds = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer_at(path)
        for part, _, _ in text_batches.slices(batches):
            rows = [[] for _ in fields]
            for text in part.column("text"):
                ids = bpe.encode(text.as_py() or "")
                decoded = bpe.decode(ids)
                for column, f in zip(rows, fields):
                    column.append(make[f](ids, decoded))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, kinds[FIELDS[f]]) for c, f in zip(rows, fields))], ["doc_id", *fields])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(["doc_id long", *(f"{f} {FIELDS[f]}" for f in fields)]))
