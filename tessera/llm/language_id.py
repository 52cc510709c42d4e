"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language over every labelled text; the result is one
matrix of log probabilities with a fixed number of columns, small enough to broadcast.
Scoring looks up the rows of a text's n-grams and adds them up, batch by batch, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm import text_batches

BUCKETS = 1 << 15
SMOOTHING = 0.5
UNDETERMINED = "und"

#: How much less likely an n-gram of a text may be on average, in natural logarithms: than is usual in the language that
#: fits best, and in the labelled language than in that one. The second number, over the root of the n-grams, is added,
#: since short texts vary more. Of 10,000 documents that the model had not learned from, none was over the first limit,
#: and over the second were only two English texts with a German label.
MOST_UNUSUAL = (1.5, 40.0)
MOST_MISPLACED = (0.8, 10.0)

_LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """``languages`` in ascending order; ``log_probability`` has a row per n-gram bucket, a column per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray


def characters(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 ``data`` after lower-casing A-Z, digits and blanks folded, and where each text begins."""
    lead = (data & 0xC0) != 0x80
    begin = np.flatnonzero(lead)
    code = np.zeros(len(begin), np.uint32)
    low = text_batches.LOWER[data]
    low = np.where(text_batches.SPACE[data], np.uint8(0x20), np.where((data >= 0x30) & (data <= 0x39), np.uint8(0x30), low))
    length = np.diff(np.append(begin, len(data)))
    for k in range(4):
        more = length > k
        code[more] = (code[more] << 8) | low[begin[more] + k]
    return code, np.searchsorted(begin, at)


def ngram_buckets(code: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, 3: the bucket of the n-gram that begins at each character, and whether it stays in its text."""
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(code))
    h = np.zeros(len(code), np.uint32)
    for n in range(1, 4):
        h = h * np.uint32(0x01000193)
        h[:len(code) - n + 1] += code[n - 1:] * np.uint32(0x9E3779B1)
        yield (((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(17)).astype(np.int64), room >= n


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row's ``text`` and ``lang``; rows where either is null teach nothing.

    Counts are summed on the cluster; what reaches the driver has at most ``BUCKETS``
    entries for each language. Without any usable row the model knows no language.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, int] = {}
        grams: dict[str, np.ndarray] = {}
        for part, data, at in text_batches.slices(batches):
            code, first = characters(data, at)
            langs = part.column("lang").to_pylist()
            names = sorted(set(langs))
            number = {x: i for i, x in enumerate(names)}
            owner = np.repeat([number[x] for x in langs], np.diff(first)).astype(np.int64) * BUCKETS
            found = np.zeros(BUCKETS * len(names), np.int64)
            for bucket, inside in ngram_buckets(code, first):
                found += np.bincount((owner + bucket)[inside], minlength=len(found))
            for i, x in enumerate(names):
                grams[x] = grams.get(x, 0) + found[i * BUCKETS:(i + 1) * BUCKETS]
                texts[x] = texts.get(x, 0) + langs.count(x)
        for x, found in grams.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * (len(seen) + 1)), pa.array(np.append(seen, -1)), pa.array(np.append(found[seen], texts[x]))],
                ["lang", "bucket", "n"])

    rows = (labelled.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(counts, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    lang = np.array(rows.column("lang").to_pylist(), dtype=object)
    bucket, n = rows.column("bucket").to_numpy(), rows.column("n").to_numpy()
    languages = sorted(set(lang))
    total = np.full((BUCKETS, len(languages)), SMOOTHING)
    prior = np.zeros(len(languages))
    for i, x in enumerate(languages):
        own = lang == x
        grams = own & (bucket >= 0)
        total[bucket[grams], i] += n[grams]
        prior[i] = n[own & (bucket < 0)].sum()
    return LanguageModel(languages, np.log(prior / max(1, prior.sum())), np.log(total / total.sum(axis=0)))


def identify(docs: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",), label: str | None = None,
             text: str = "text") -> DataFrame:
    """Predict each text's language from the text alone; ``text`` names its column.

    Returns the columns ``keep`` and ``lang_pred, score`` for every row; ``score`` is the posterior
    probability of the predicted language. A text that is null or has no letter gets
    ``und`` and score 0, and so does every text if the model knows no language. Equal
    posteriors go to the first language in ascending order.

    With ``label``, a column of languages, there is also ``accepted``. It is false for a text without
    a language, for one whose n-grams fit no known language, and for one that clearly fits another
    language than its label. A null or unknown label can't disagree.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, table = known.value
        usual = (table * np.exp(table)).sum(axis=0)
        number = {x: i for i, x in enumerate(languages)}
        for part, data, at in text_batches.slices(batches, read):
            code, first = characters(data, at)
            total = np.tile(prior, (part.num_rows, 1))
            filled = np.flatnonzero(np.diff(first))
            for bucket, inside in ngram_buckets(code, first) if len(languages) else ():
                for i in range(len(languages)):
                    weight = table[:, i][bucket] * inside
                    total[filled, i] += np.add.reduceat(weight, first[filled]) if len(filled) else 0
            usable = np.array(part.column("lettered").to_pylist(), bool) & (len(languages) > 0)
            if languages:
                share = np.exp(total - total.max(axis=1, keepdims=True))
                best = share.argmax(axis=1)
                top = share.max(axis=1) / share.sum(axis=1)
            else:
                best, top = np.zeros(part.num_rows, int), np.zeros(part.num_rows)
            found = [pa.array([languages[b] if u else UNDETERMINED for b, u in zip(best, usable)]), pa.array(np.where(usable, top, 0.0))]
            if label and languages:
                grams = np.maximum(1, sum(np.maximum(0, np.diff(first) - k) for k in range(3)))
                mean, row = (total - prior) / grams[:, None], np.arange(part.num_rows)
                labelled = np.array([number.get(x, b) for x, b in zip(part.column("label").to_pylist(), best)], int)
                unusual, misplaced = usual[best] - mean[row, best], mean[row, best] - mean[row, labelled]
                fits = [x <= most + short / np.sqrt(grams) for x, (most, short) in ((unusual, MOST_UNUSUAL), (misplaced, MOST_MISPLACED))]
                found.append(pa.array(usable & fits[0] & fits[1]))
            elif label:
                found.append(pa.array(usable))
            yield pa.RecordBatch.from_arrays([*(part.column(f"kept_{c}") for c in keep), *found], names)

    names = [*keep, "lang_pred", "score", *(["accepted"] if label else [])]
    read = f"kept_{text}" if text in keep else "text"  # so that no text is sent twice
    schema = T.StructType([*(T.StructField(c, docs.schema[c].dataType) for c in keep), T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), *([T.StructField("accepted", T.BooleanType())] if label else [])])
    return (docs.select(F.coalesce(F.col(text).rlike(_LETTER), F.lit(False)).alias("lettered"),
                        *([F.col(text).alias("text")] if text not in keep else []), *([F.col(label).alias("label")] if label else []),
                        *(F.col(c).alias(f"kept_{c}") for c in keep))
            .mapInArrow(score, schema))
