"""Collocations against a plain count of every phrase. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tessera.llm import collocations


def plain(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q for p, b in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if 100 * b >= 80 * f[q := p[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in held:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return out


def test_collocations_equal_a_plain_count(spark):
    draw = random.Random(3)
    words = ["the", "of", "New", "york", "é", "naïve", "x" * 300, "a", "\x00", "a\x00", "漢字", "12", "it's", " "]
    rows = [("".join(draw.choice(words[:4 + i % 11]) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", new york city "]) for _ in range(draw.randrange(90))),
             ("en", "fr", None)[i % 3], "kept", 1) for i in range(300)]
    rows += [(None, "en", "", 1), ("", None, "", 1), (" .\r\n", "de", "", 1), (rows[5][0] * 400, "en", "", 1)] + rows[:20]
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string, times int").repartition(5)
    for least, top in ((30, 2000), (5, 40)):
        got = [tuple(r) for r in collocations.collocations(docs, least, top).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, least, top)


def test_a_phrase_spread_thinly_over_all_shards_is_found(spark):
    rows = [(f"only{i} rare pair once{i}", "en") for i in range(30)] + [(f"x{i} almost pair", "en") for i in range(29)]
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert [(r.phrase, r.a, r.l, r.r, r.n) for r in got] == [("rare pair", 30, 30, 59, 207)]


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_codes_survive_packing():
    codes = np.random.default_rng(2).integers(0, 1 << collocations.CODE_BITS, 5000, dtype=np.uint64)
    codes = np.concatenate((codes, codes[:700], codes[:1].repeat(70_000), np.array([0, (1 << 40) - 1], np.uint64)))
    got = Counter()
    for row in collocations.pack(codes, 8):
        for code, times in zip(*collocations.unpack(*row, 8)):
            got[int(code)] += int(times)
    assert got == Counter(codes.tolist())
