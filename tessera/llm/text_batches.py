"""Arrow batches of texts as flat byte arrays, in slices of bounded size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (the end last). Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Each batch in slices of about ``SLICE_BYTES`` of text (a longer text stands alone), with its flat bytes."""
    for batch in batches:
        data, at = flat(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + SLICE_BYTES, side="right")) - 1)
            last = min(last, batch.num_rows)
            yield batch.slice(first, last - first), data[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


def words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every run of non-blank bytes, and how many begin before each text (total last).

    Blank means ASCII white space; runs never cross from one text into the next.
    """
    ink = ~SPACE[data]
    opens, closes = ink.copy(), ink.copy()
    opens[1:] &= ~ink[:-1]
    closes[:-1] &= ~ink[1:]
    edge = at[(at > 0) & (at < len(data))]
    opens[edge] = ink[edge]
    closes[edge - 1] = ink[edge - 1]
    begin = np.flatnonzero(opens)
    return begin, np.flatnonzero(closes) + 1, np.searchsorted(begin, at)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


#: Longer words are hashed one by one.
_SHORT = 256
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of the words ``data[begin:end]``, eight bytes of all words at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 1,), (1,), writeable=False)
    size = end - begin
    out = mix(size.astype(np.uint64) + np.uint64(seed + 1) * np.uint64(0x9E3779B97F4A7C15))
    left = np.flatnonzero(size <= _SHORT)
    done = 0
    while len(left):
        out[left] = mix((out[left] ^ (eight[begin[left] + done] & _MASKS[np.minimum(size[left] - done, 8)])) + np.uint64(1))
        done += 8
        left = left[size[left] > done]
    for i in np.flatnonzero(size > _SHORT):
        out[i] = xxhash.xxh3_64_intdigest(data[begin[i]:end[i]], seed=seed)
    return out


#: Accented letters without the two signs among them.
_ACCENTED = "À-ÖØ-öø-ɏ"
_LATIN_ONLY = re.compile(f"[\\x00-\\x7F{_ACCENTED}]*").fullmatch


def splitter(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of a pattern with the classes ``\\p{L}``, ``\\p{N}``, ``\\s`` and ``\\S``.

    Texts in Latin script, where these are short lists of characters, take the faster engine.
    """
    def listed(found: re.Match) -> str:
        inside = re.sub(r"\\p\{L\}|\\p\{N\}|\\s", lambda m: {r"\p{L}": f"A-Za-z{_ACCENTED}", r"\p{N}": "0-9", r"\s": r" \t\n\r\f\v"}[m[0]], found[0].strip("[]"))
        return f"[{inside}]"

    latin = re.compile(re.sub(r"\[[^\]]*\]|\\p\{L\}|\\p\{N\}|\\s", listed, pattern.replace(r"\S", r"[^\s]"))).findall
    every = regex.compile(pattern).findall
    return lambda text: latin(text) if _LATIN_ONLY(text) else every(text)
