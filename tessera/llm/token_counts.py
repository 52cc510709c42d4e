"""Token counts by a finite-state transducer compiled from a SentencePiece BPE vocabulary.

The transducer reads characters and annotates each transition with the change in the
number of tokens, so a text's count is the sum along its path. A state records what can
still matter: every recent place from which some vocabulary piece could still be
completed, with the last token before that place and the tokens emitted since. That is a finite
set, compiled transition by transition as texts need it. A blank after another character
always returns to the start state, since no piece continues over it. A chunk of text is thus
a state map that is known but for its first and last runs; maps compose associatively, so
chunks of a long text are counted in parallel and scanned together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tessera.llm import text_batches

BLANK = "▁"
CACHED_BYTES = 1 << 26
CACHED_STATES = 300_000
CHUNK_CHARACTERS = 1 << 16

_NORMAL = 1
_NEVER = float("inf")
_LATE_BLANK = re.compile(f"(?<=[^{BLANK}]){BLANK}")


class ChunkMap(NamedTuple):
    """What a chunk does to any state: its text up to the first return to the start state, the
    tokens between there and the last return, and the text after it. ``last`` is None if
    the chunk never returns there."""

    first: str
    count: int
    last: str | None


class State(dict):
    """Transitions compiled so far: character to next state and change of the count. ``places``
    lists what can still become a piece: characters so far, token before them, tokens emitted since."""

    __slots__ = ("places",)


class CountingTransducer(dict):
    """Token counts under one vocabulary; as a dict, the tokens of each run between returns to the start state."""

    def __init__(self, path: str) -> None:
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        self.rank = {p.piece: -p.score for p in model.pieces if p.type == _NORMAL}
        self.begins = {p[:k] for p in self.rank for k in range(1, len(p))}
        if any(BLANK in p.lstrip(BLANK) or "\n" in p for p in self.rank):
            raise ValueError("a piece continues over a blank or line end; runs would not be independent")
        self.held = 0
        self.grown: dict[str, tuple] = {}
        self.whole = {p for p in self.rank if len(p) < 2 or self.split(p) == [p]}
        self.states: dict[tuple, State] = {}
        self.start = self.state((("", "", 0),))

    def split(self, text: str) -> list[str]:
        """Merge neighbours, best-ranked piece first and leftmost among equals, until none is left."""
        parts = list(text)
        while (found := self._best(parts))[0] < _NEVER:
            parts[found[1]:found[1] + 2] = [parts[found[1]] + parts[found[1] + 1]]
        return parts

    def _best(self, parts: list[str]) -> tuple[float, int]:
        return min(((self.rank.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(_NEVER, 0))

    def edges(self, token: str) -> tuple[list, list, bool]:
        """How the first and the last part of a token grow as it is merged: each part with the
        rank of the merge that ends it; and whether ranks only rose on the way."""
        found = self.grown.get(token)
        if found is None:
            parts, low, steady = list(token), -1, True
            left, right = [], []
            while (best := self._best(parts))[0] < _NEVER:
                rank, i = best
                steady, low = steady and rank >= low, rank
                if i == 0:
                    left.append((parts[0], rank))
                if i == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            found = self.grown[token] = [*left, (parts[0], _NEVER)], [*right, (parts[-1], _NEVER)], steady
        return found

    def stand(self, a: str, b: str) -> bool:
        """Whether tokens ``a`` and ``b`` can follow each other: no merge over their border comes first."""
        if not a:
            return True
        _, right, steady = self.edges(a)
        left, _, also = self.edges(b)
        if not (steady and also):
            return self.split(a + b) == [a, b]
        i = j = 0
        while True:
            (x, end_x), (y, end_y) = right[i], left[j]
            over = self.rank.get(x + y, _NEVER)
            if over < end_x and over <= end_y:
                return False
            if end_x == end_y == _NEVER:
                return True
            if end_x <= end_y:
                i += 1
            else:
                j += 1

    def state(self, places: tuple) -> State:
        found = self.states.get(places)
        if found is None:
            found = self.states[places] = State()
            found.places = places
        return found

    def step(self, state: State, c: str) -> tuple[State, int]:
        """Next state and change of the count; compiled at its first use."""
        if c not in self.rank:  # spelled in bytes, which never merge
            found = self.state((("", c, 0),)), len(c.encode())
        else:
            grown = [(begun + c, before, since) for begun, before, since in state.places]
            token, emitted = next((x, 1 - since) for x, before, since in grown if x in self.whole and self.stand(before, x))
            found = self.state((*[(x, before, since + emitted) for x, before, since in grown if x in self.begins],
                                ("", token, 0))), emitted
        state[c] = found
        return found

    def __missing__(self, run: str) -> int:
        if len(self.states) >= CACHED_STATES:
            self.states.clear()
            self.start = self.state((("", "", 0),))
        state, total = self.start, 0
        for c in run:
            state, emitted = state.get(c) or self.step(state, c)
            total += emitted
        self.held += len(run) + 100
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0
        self[run] = total
        return total

    def chunk(self, text: str) -> ChunkMap:
        """The state map of a chunk, in which blanks are written as the vocabulary writes them."""
        text = _LATE_BLANK.sub(f" {BLANK}", text) if BLANK * 2 in text else text[:1] + text[1:].replace(BLANK, f" {BLANK}")
        first, *runs = text.replace("\n", " \n ").split(" ")
        if not runs:
            return ChunkMap(first, 0, None)
        last = runs.pop()
        return ChunkMap(first, sum(map(self.__getitem__, runs)), last)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together."""
        if a.last is None:
            joined = self.chunk(a.first + b.first)
            return ChunkMap(joined.first, joined.count, b.last if joined.last is None else joined.last) if b.last is None \
                else self._closed(joined, b)
        middle = self.chunk(a.last + b.first)
        if middle.last is None:
            return ChunkMap(a.first, a.count, middle.first) if b.last is None \
                else ChunkMap(a.first, a.count + self[middle.first] + b.count, b.last)
        count = a.count + self[middle.first] + middle.count
        return ChunkMap(a.first, count, middle.last) if b.last is None \
            else ChunkMap(a.first, count + self[middle.last] + b.count, b.last)

    def composed(self, maps: list[ChunkMap]) -> ChunkMap:
        """The map of a whole text: neighbours are composed two by two, in rounds, so that no part is gone over more than once a round."""
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return maps[0]

    def _closed(self, joined: ChunkMap, b: ChunkMap) -> ChunkMap:
        if joined.last is None:
            return ChunkMap(joined.first, b.count, b.last)
        return ChunkMap(joined.first, joined.count + self[joined.last] + b.count, b.last)

    def total(self, whole: ChunkMap) -> int:
        """Tokens of a text whose map starts in the start state."""
        return self[whole.first] + whole.count + (self[whole.last] if whole.last is not None else 0)


@lru_cache(maxsize=1)
def transducer_at(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, path: str, chunk_characters: int = CHUNK_CHARACTERS) -> DataFrame:
    """Tokens of every whole text under the SentencePiece BPE model at ``path`` (on every executor).

    Returns ``doc_id, n_bytes, n_tokens`` for every row, without begin or end tokens. A
    null text counts as empty and has none. Rows may repeat, also with the same ``doc_id``.
    """
    def maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = transducer_at(path)
        for part, _, _ in text_batches.slices(batches, "chunk"):
            out = []
            for text, place, chunks in zip(*(part.column(c).to_pylist() for c in ("chunk", "place", "chunks"))):
                text = text.replace(" ", BLANK)
                found = count.chunk(BLANK + text if text and not place else text)
                out.append(found if chunks > 1 else ChunkMap("", count.total(found), ""))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "n_bytes", "text_key", "place")),
                 *(pa.array(x, k) for x, k in zip(zip(*out), (pa.string(), pa.int64(), pa.string())))],
                ["doc_id", "n_bytes", "text_key", "place", "first", "count", "last"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = transducer_at(path)
        for batch in batches:
            totals = [count.total(count.composed([ChunkMap(m["first"], m["count"], m["last"]) for m in row])) for row in batch.column("maps").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()),
                                              batch.column("copies")], ["doc_id", "n_bytes", "n_tokens", "copies"])

    size = F.lit(chunk_characters)
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("text").alias("text_key"),
                    F.greatest(F.lit(1), F.ceil(F.char_length("text") / size)).cast("int").alias("chunks"), "text")
            .select("doc_id", "n_bytes", "text_key", "chunks", F.posexplode(
                F.when(F.col("chunks") == 1, F.array("text")).otherwise(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_characters}}}"), F.lit(0))))
                .alias("place", "chunk")))
    mapped = rows.mapInArrow(maps, "doc_id long, n_bytes long, text_key long, place int, first string, count long, last string")
    whole = mapped.groupBy("doc_id", "n_bytes", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("place", "first", "count", "last"))).alias("maps"),
        F.count_if(F.col("place") == 0).cast("int").alias("copies"))
    return (whole.select("doc_id", "n_bytes", "copies", "maps")
            .mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long, copies int")
            .select("doc_id", "n_bytes", "n_tokens", F.explode(F.sequence(F.lit(1), "copies"))).drop("col"))
