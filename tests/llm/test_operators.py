"""Each operator against a plain version of itself, on small tables with odd rows. All texts are made up."""

import array
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (bpe, chunk_recipes, components, language_id, licenses, near_duplicates, quality_outliers, slot_shards,
                         source_mix, token_counts, token_files)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bit long, score string, component string"
STORY = " ".join(f"word{i % 97} goes{i} on" for i in range(120))
LONG = " ".join(f"w{i * 7919 % 5003}" for i in range(30_000)) + " <|endoftext|> É́ ß"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " \n\t ", "12 34 !", "One", STORY, STORY.upper(), STORY + " end", STORY.replace("goes7 ", "went "), LONG, LONG,
             "la maison est grande et le chat dort", "the house is large and the cat sleeps", "a b c d\na b c d\na b c d", "漢字 かな  double  blanks\r\n",
             "Licensed under CC-BY. All rights reserved. CC BY", "x" * 5000]
    rows = [(i, t, ("fr", "en", None)[i % 3], ("b", None, "a")[i % 3], 1, i, "kept", "x") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "no id", None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for r in rows:
        groups[lower(r[1])].append(r[0])
    want = Counter((r[0], keep := max((i for i in g if i is not None), default=None), len(g), r[0] == keep, hashlib.sha256(lower(r[1]).encode()).hexdigest())
                   for r in rows for g in [groups[lower(r[1])]])
    assert Counter(map(tuple, chunk_recipes.exact_duplicates(docs).collect())) == want
    assert chunk_recipes.exact_duplicates(empty).count() == 0


def test_chunks_join_to_the_text(spark):
    text = "Short one. " * 400 + "y" * 20_000 + "\n end"
    cut = spark.createDataFrame([(text,)], "text string").select(chunk_recipes.chunks(F.col("text"))).first()[0]
    assert "".join(cut) == text and 5 < len(cut) and max(map(len, cut)) <= 8193


def near_groups(rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(lower(text))
        if i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if a and b and i < j and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates(docs, rows, empty):
    got = near_duplicates.near_duplicate_groups(docs).collect()
    want = near_groups(rows)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_duplicates_around_the_threshold(spark):
    """A family of edited copies, of which some pairs link and some just don't, and no copy of which is like all others."""
    base = [f"t{i}" for i in range(120)]
    rows = []
    for i in range(150):
        text = list(base)
        for k in range(i % 12):
            text[(i * 31 + k * 17) % 120] = f"e{i}x{k}" if i % 5 else f"shared{k}"
        rows.append((i, " ".join(text)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(rows)


def test_every_text_of_a_repeated_id_is_linked(spark):
    """Id 10 has the texts of 1, 5 and 9; rows without an id link nothing."""
    text = {i: " ".join(f"t{i}x{k}" for k in range(30)) for i in (1, 5, 9, 20, 21)}
    rows = [*text.items(), (10, text[1]), (10, text[5]), (10, text[9]), (None, text[20]), (None, text[21])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id is not null").collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (5, 1), (9, 1), (10, 1), (20, 20), (21, 21)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    got = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_bpe_equals_the_library(docs, rows, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    want = Counter((r[0], array.array("I", x).tobytes(), library.decode(x, skip_special_tokens=False)) for r, x in zip(rows, ids))
    got = bpe.encode_and_decode(docs, path).select("doc_id", "ids", "decoded").collect()
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in got) == want
    assert bpe.encode_and_decode(empty, path).count() == 0


def test_token_counts_equal_the_library(docs, rows, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or ""))) for r in rows)
    for size in (1 << 16, 7):
        small = docs.where("length(text) < 6000 or text is null") if size == 7 else docs
        expect = want if size > 7 else Counter({k: n for k, n in want.items() if k[1] < 6000})
        assert Counter(map(tuple, token_counts.count_tokens(small, path, size).collect())) == expect
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_files(spark, docs, rows, empty, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs, path, str(tmp_path / "ids"))
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]
    want = Counter((r[0], array.array("I", [*library.encode(r[1] or "", add_special_tokens=False).ids, 0]).tobytes()) for r in rows)
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == want
    only = [x for f in files.collect() for x in token_files.read_file(f.path, {9})]
    assert [(i, ids) for i, _, ids in only] == [(r.doc_id, bytes(r.ids)) for r in got if r.doc_id == 9]
    assert token_files.store_and_read(empty, path).count() == 0


def test_a_damaged_frame_is_found(docs, tmp_path):
    files = token_files.write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "ids"))
    path = max((f.path for f in files.collect()), key=os.path.getsize)
    data = bytearray(open(path, "rb").read())
    data[40] ^= 0xFF
    open(path, "wb").write(data)
    with pytest.raises(Exception, match="checksum|[Cc]orrupt|[Zz]std"):
        list(token_files.read_file(path))


def test_shards(docs, rows, empty):
    got = slot_shards.shard_by_bytes(docs, 4).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows)
    for shard in range(4):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    assert slot_shards.shard_by_bytes(empty, 4).count() == 0


def test_rebalancing_moves_little(spark):
    sizes = spark.range(slot_shards.SLOTS).selectExpr("id as virtual_slot", "100 + id % 7 as bytes")
    old = slot_shards.rebalance(slot_shards.first_map(spark, 10), sizes, 10)
    new = slot_shards.rebalance(old, sizes, 11)
    both = old.alias("o").join(new.alias("n"), "virtual_slot").selectExpr("virtual_slot", "o.shard as a", "n.shard as b").collect()
    loads = Counter()
    for r in both:
        loads[r.b] += 100 + r.virtual_slot % 7
    assert len(loads) == 11 and max(loads.values()) < 1.02 * min(loads.values())
    assert sum(r.a != r.b for r in both) < 1.1 * slot_shards.SLOTS / 11


def test_mix(docs, rows, empty):
    taken, mix = source_mix.mix_sources(docs, block_words=64)
    got = taken.collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(words(r[1]))
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((r[0], r[3], len(words(r[1]))) for r in rows)
    want, free, left = {}, {"a": 5, "b": 2, None: 1}, 1.5 * sum(sizes.values())
    while over := {s for s, w in free.items() if left * w / sum(free.values()) > 2 * sizes[s]}:
        for s in over:
            want[s] = 2 * sizes[s]
            del free[s]
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    want |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert all(r.source_size == sizes[source] and r.target == pytest.approx(want[source]) and r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
    assert mix.selectExpr("sum(last_word - first_word)").first()[0] == sum(r.taken for r in got)
    assert Counter(source_mix.mix_sources(docs, block_words=64)[0].collect()) == Counter(got)
    assert source_mix.mix_sources(empty)[0].count() == 0


def test_statistics_and_outliers(spark, docs, rows, empty):
    def plain(text):
        w = words(text)
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {k for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for k in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
    got = quality_outliers.judge_quality(docs).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((r[0], *plain(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) and not (r.base_failed and r.kept) for r in got)
    assert quality_outliers.judge_quality(empty).count() == 0
    clean = [(i, " ".join(f"plain{i * k % 89} text{k}" for k in range(20 + i % 30)), "en", "s") for i in range(200)]
    junk = [(1000 + i, " ".join(f"$$#{k * i} |" for k in range(40)), "en", "s") for i in range(40)]
    verdicts = quality_outliers.judge_quality(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in verdicts if not r.kept} == {i for i, *_ in junk}


def test_repeats_do_not_depend_on_the_length_of_a_text(spark, monkeypatch):
    """Places that take 52 bits, as in an endless text, leave 12 bits of each window's hash to sort by."""
    monkeypatch.setattr(quality_outliers, "_place_bits", lambda: F.lit(52))
    text = " ".join(f"w{i}" for i in range(3000))
    docs = spark.createDataFrame([(1, text), (2, text + " w5 w6 w7 w8 w9 w10")], "doc_id long, text string").selectExpr("*", "'en' as lang", "'s' as source")
    assert {r.doc_id: r.n_repeat_words for r in quality_outliers.text_statistics(docs).collect()} == {1: 0, 2: 12}


def test_language(docs, rows, empty, spark):
    french = ["le chat dort sur la maison", "une grande maison est dans la rue", "il est le roi de la ville"]
    english = ["the cat sleeps on the house", "a large house stands in the street", "he is the king of the town"]
    model = language_id.train(spark.createDataFrame([(t, x) for x, ts in (("fr", french), ("en", english)) for t in ts] + [(None, "fr"), ("x", None)],
                                                    "text string, lang string"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert (got[11].lang_pred, got[12].lang_pred) == ("fr", "en") and got[11].score > 0.9
    assert {i for i, r in got.items() if r.lang_pred == "und"} >= {0, 1, 2, 3} and all(0 <= r.score <= 1 for r in got.values())
    assert language_id.identify(empty, model).count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(empty)).collect()} == {"und"}


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null")
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    right = language_id.identify(docs.where("doc_id % 2 = 1"), model, keep=("doc_id", "lang"))
    assert right.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_licenses(docs, empty):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    found = got[15]
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (9, 3, 2, 7)
    assert found.base_labels == "cc-by,reserved" and found.score == 0
    assert got[0].n_words == 0 and got[0].first_word is None and got[0].labels == ""
    assert licenses.scan_licenses(empty).count() == 0


@pytest.mark.parametrize("expression, order, labels, freedom", [
    ("MIT OR GPL-3.0-only AND Apache-2.0", ["mit", "gpl-3.0-only", "apache-2.0", "and", "or"], {"mit", "gpl", "apache"}, 0.9),
    ("(MIT OR GPL-2.0) AND Apache-2.0", ["mit", "gpl-2.0", "or", "apache-2.0", "and"], {"mit", "gpl", "apache"}, 0.9),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0 and then", ["gpl-2.0-or-later", "classpath-exception-2.0", "with", "then", "and"], None, None),
    ("MIT) more", ["mit"], {"mit"}, 0.9),
    ("MIT OR", ["mit"], {"mit"}, 0.9),
    ("OR", [], None, None),
])
def test_license_expressions(expression, order, labels, freedom):
    found = licenses.postfix(expression)
    assert found == order
    if labels:
        assert licenses.evaluate(found) == (labels, freedom)


def test_many_notices_in_a_long_text():
    """Twice the notices take about twice the time."""
    import time
    taken = []
    for n in (40_000, 160_000):
        start = time.perf_counter()
        found = licenses.scan_text("cc by " * n, licenses._automaton())
        taken.append(time.perf_counter() - start)
        assert found[:4] == (2 * n, n, 0, 2 * n - 2)
    assert taken[1] < 12 * taken[0]
