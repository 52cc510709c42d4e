"""Licence scan: tags and notice phrases found by an Aho-Corasick automaton, expressions evaluated.

All phrases are matched in one pass over the words of a text. Where an identifier tag is
found, the licence expression after it (``MIT OR (Apache-2.0 AND BSD-3-Clause)``) is put in
postfix order by a shunting-yard parser and evaluated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text_batches

#: Notice phrases, as lower-case words, and the label each stands for.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

MORE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"

#: How freely a text under each label may be reused, from 0 to 1; other labels get ``UNKNOWN``.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.5

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_TAG_TEXT = re.compile(r"spdx[^0-9a-z]+license[^0-9a-z]+identifier[^0-9a-z(]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
_SYMBOL = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_STRENGTH = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order; ``with`` binds before ``and``, ``and`` before ``or``.

    Reading stops where the text no longer is an expression, so words after a tag line
    do no harm. Returns an empty list if nothing usable stands there.
    """
    out: list[str] = []
    held: list[str] = []
    operand_next, at, depth = True, 0, 0
    whole: tuple[list[str], list[str]] = ([], [])
    while m := _SYMBOL.match(expression, at):
        symbol, at = m[1], m.end()
        low = symbol.lower()
        if operand_next:
            if symbol == "(":
                held.append(symbol)
                depth += 1
                continue
            if symbol == ")" or low in _STRENGTH:
                break
            out.append(low)
            operand_next = False
        elif symbol == ")" and depth:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
            depth -= 1
        elif low in _STRENGTH:
            while held and _STRENGTH.get(held[-1], 0) >= _STRENGTH[low]:
                out.append(held.pop())
            held.append(low)
            operand_next = True
        else:
            break
        if not operand_next and not depth:
            whole = (list(out), list(held))
    out, held = whole
    return out + held[::-1]


def family(identifier: str) -> str:
    """The label of a licence identifier: its known family, or itself."""
    plain = re.sub(r"(-\d[\w.]*)?(-only|-or-later|\+)?$", "", identifier)
    return next((x for x in (identifier, plain, plain.split("-")[0]) if x in FREEDOM), identifier)


def evaluate(symbols: list[str]) -> tuple[set[str], float]:
    """Labels named in a postfix expression, and its freedom: the best of ``or``, the least of ``and``."""
    labels: set[str] = set()
    held: list[float] = []
    exception = {symbols[i - 1] for i, s in enumerate(symbols) if s == "with"}
    for s in symbols:
        if s not in _STRENGTH:
            held.append(FREEDOM.get(family(s), UNKNOWN))
            if s not in exception:
                labels.add(family(s))
            continue
        b, a = held.pop(), held.pop()
        held.append(max(a, b) if s == "or" else min(a, b) if s == "and" else a)
    return labels, held[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = (text or "").encode("utf-8", "replace").translate(_WORDS).split()
    line = f" {b' '.join(words).decode('utf-8', 'replace')} "
    base: list[int] = []
    base_labels: set[str] = set()
    labels: set[str] = set()
    scores: list[float] = []
    tagged = False
    for end, phrase in automaton.iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            base.append(end - len(phrase) - 1)
            base_labels.add(BASE_PHRASES[phrase])
        label = BASE_PHRASES.get(phrase) or MORE_PHRASES[phrase]
        labels.add(label)
        scores.append(FREEDOM[label])
    for m in _TAG_TEXT.finditer(text) if tagged else ():
        if symbols := postfix(m[1]):
            named, freedom = evaluate(symbols)
            labels |= named
            scores.append(freedom)
    first, last = (line.count(" ", 0, at(base)) if base else None for at in (min, max))
    return (len(words), len(base), first, last,
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), min(scores, default=UNKNOWN))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence tags and notices in every whole text.

    A-Z are lower-cased; words are runs of letters a-z, digits and non-ASCII characters.
    Returns for every row ``doc_id``, ``n_words``, ``n_base`` (places where a base phrase
    stands), ``first_word`` and ``last_word`` (smallest and largest word number where
    one starts, null without any), ``base_labels`` and ``labels`` (sorted, joined by
    commas, empty without any) and ``score``: how freely the text may be reused by its
    most restrictive notice, 0.5 if it has none. A null text counts as empty.
    """
    schema = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for part, _, _ in text_batches.slices(batches):
            columns = zip(*(scan_text(t, automaton) for t in part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema)
