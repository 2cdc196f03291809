"""Operators on small tables made up here, checked by brute force or an exact round trip."""

from __future__ import annotations

import glob
import gzip
import os
import re
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.llm import (chat, decontamination, encoding, exact_dedup, language, licenses, packing, rans, simhash, token_archive,
                          toxicity, warc)
from tickflow.llm.components import connected_components
from tickflow.llm.encoding import TextEncoder

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LONG = "lorem ipsum dolor " * 20000
TEXTS = [None, "", "a b c", "a b c", LONG, "One two.\n\n Three,  four!", "\t tab x", "é ß 漢字 <|endoftext|> end", "x"]
# Extra columns clash with names that the operators use inside.
SCHEMA = ("doc_id long, text string, _text string, kept string, keep_id string, text_sha256 string, score string, spans string, lang_pred string, "
          "licenses string, _id string, _hash string, _hot string, _row string, _null string, _results string")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", *["x"] * 13) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", *[None] * 14)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_exact_duplicates(docs, empty):
    got = exact_dedup.mark_duplicates(docs).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.text or "", []).append(r)
    for rows in groups.values():
        ids = [r.doc_id for r in rows if r.doc_id is not None]
        assert {(r.keep_id, r.group_size) for r in rows} == {(max(ids, default=None), len(rows))}
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    kept = exact_dedup.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or -1) for r in kept.collect()) == sorted(
        (t, max(r.doc_id or -1 for r in rows)) for t, rows in groups.items())
    assert exact_dedup.mark_duplicates(empty).count() == exact_dedup.deduplicate(empty).count() == 0


def test_components_of_random_graphs(spark):
    r = np.random.default_rng(0)
    edges = [tuple(map(int, e)) for e in r.integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(1000, 1040)]
    label = {n: n for e in edges for n in e}
    while any(label[a] != label[b] for a, b in edges):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: x for n, x in label.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_covering_masks_meet_every_close_pair():
    r, masks = np.random.default_rng(1), simhash.covering_masks(4)
    for _ in range(3000):
        flips = sum(1 << int(i) for i in r.choice(64, 4, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)
    values = [0, *[1 << i for i in range(60)], *[(1 << i) | (0xFFFF << 40) for i in range(30)]]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "_fp long"), 2)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert len({roots[v] for v in values[:61]}) == 1 and len({roots[v] for v in values[61:]}) == 1


def test_near_duplicates(docs, empty):
    got = simhash.near_duplicate_components(docs)
    rows = got.collect()
    assert len(rows) == docs.count()
    assert {r.fingerprint for r in rows if r.doc_id in (0, 1)} == {"0" * 16}
    for r in rows:
        close = [x.doc_id for x in rows if (int(x.fingerprint, 16) ^ int(r.fingerprint, 16)).bit_count() <= 4 and x.doc_id is not None]
        assert r.component_id == min(close, default=None)
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_piecewise_encoding_equals_whole_texts(path):
    with open(path, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    r = np.random.default_rng(2)
    parts = ["word", " Über", "'s", "\n", "  ", ".", "!?", "<|endoftext|>", "1²", "_x", "é", "\t", "漢", " ", "don't", "\x1c"]
    texts = [t for t in TEXTS if t] + ["".join(r.choice(parts, 12)) for _ in range(2000)]
    whole = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == whole


@pytest.mark.parametrize("path", [BYTE_BPE, WORD_BPE])
def test_new_words_are_merged_many_at_a_time(path, monkeypatch):
    with open(path, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    monkeypatch.setattr(encoding, "_CACHED_PARTS", 500)
    monkeypatch.setattr(encoding, "_CHARACTERS_AT_ONCE", 20_000)
    calls = []
    batch = encoder.merger.merger.encode_batch_fast
    monkeypatch.setattr(encoder.merger, "merger", SimpleNamespace(encode_batch_fast=lambda texts, **kw: calls.extend(texts) or batch(texts, **kw)))
    # Words made up for the test, so that hardly any repeats.
    r = np.random.default_rng(3)
    letters = np.array(list("etaoinshrdluéüß"))
    words = ["".join(r.choice(letters, n)) for n in r.integers(1, 12, 9000)]
    texts = [" ".join(w.title() + "?!" * (i % 3 == 0) for i, w in enumerate(words[at:at + 300])) for at in range(0, 9000, 300)]
    assert encoder.encode(texts) == [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert len(calls) < 50
    assert len(encoder.parts) <= 500 and len(encoder.ends) == len(encoder.parts) + 1


def test_encoder_remembers_words_until_its_memory_is_full(monkeypatch):
    with open(BYTE_BPE, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    encoder.encode(["x" * 1000])
    assert len(encoder.parts) == 0
    monkeypatch.setattr(encoding, "_CACHED_PARTS", 500)
    merged = []
    merge = encoder.merger.merge
    monkeypatch.setattr(encoder.merger, "merge", lambda words: merged.extend(words) or merge(words))
    # Words made up for the test.
    words = [f" {a}{b}{c}" for a in "bdfgklmnpr" for b in "aeiou" for c in "bdfgklmnprstvwxz"]
    first = encoder.encode(["".join(words[:300]), "".join(words[300:])])
    assert len(encoder.parts) == 500 and merged == words
    assert encoder.encode(["".join(words[:300]), "".join(words[300:])]) == first
    assert merged == words + words[500:]


@pytest.mark.parametrize("n", [0, 1, 700, 300_000])
def test_rans_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.4, n) % 5000).astype(np.uint32)
    table = rans.Frequencies(np.bincount(ids, minlength=5001))
    block = rans.encode_block(ids, table)
    assert (rans.decode_block(block, table) == ids).all()
    if n == 300_000:
        assert (rans.decode_block(block, table, checkpoint=1) == ids[256 * 1024:]).all()
        with pytest.raises(ValueError):
            rans.decode_block(block[:-1] + bytes([block[-1] ^ 1]), table)


def test_token_archive(spark, docs, empty, scratch, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_TOKENS", 1000)  # long texts run over several blocks
    token_archive.write_token_archive(docs, f"{scratch}/a", BYTE_BPE, 2)
    got = token_archive.read_token_archive(spark, f"{scratch}/a").orderBy("start").collect()
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(ids) == docs.count()
    with open(BYTE_BPE, encoding="utf-8") as f:
        encoder, at = TextEncoder(f.read()), 0
    for r in got:
        raw = encoder.encode(["no id" if r.doc_id is None else TEXTS[r.doc_id]])[0] + (2).to_bytes(4, "little")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(raw) // 4, zlib.crc32(raw))
        at += r.n_tokens
    token_archive.write_token_archive(empty, f"{scratch}/b", BYTE_BPE, 2)
    assert token_archive.read_token_archive(spark, f"{scratch}/b").count() == 0


def test_packing(docs, empty):
    rows = packing.pack(docs, WORD_BPE, 0, size=64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1 + -(-sum(r.length for r in rows) // 64)
    assert packing.pack(empty, WORD_BPE, 0).count() == 0


@pytest.mark.parametrize("longest", [60, 600, 2049])
def test_patterns_serve_texts_of_any_length(longest):
    lengths = np.random.default_rng(9).integers(5, longest, 20_000)
    histogram = np.bincount(lengths, minlength=2049)
    patterns, copies = packing._patterns(np.flatnonzero(histogram[:2048]), 2048)
    assert ((patterns * copies).sum(axis=1) == 2048).all()
    assert packing._fit(patterns, copies, histogram).sum() > lengths.sum() / 2048 / 2
    placed = np.zeros(2049, int)
    planned = packing.plan(histogram, 2048)
    for parts, n in planned:
        assert sum(parts) <= 2048
        np.add.at(placed, list(parts), n)
    assert (placed == histogram).all() and sum(n for _, n in planned) <= 1.02 * lengths.sum() / 2048 + 1


def test_contamination(spark, docs, empty):
    bench = spark.createDataFrame([(1, "A b"), (2, "lorem ipsum dolor " * 6), (3, None), (4, "!"), (2, "a b")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(docs, bench).collect()}
    assert got[2] == (3, 2, ["1", "2"], True) and got[4] == (60000, 60000, ["2"], True)
    assert got[0] == (0, 0, [], False) and got[8] == (1, 0, [], False)
    left = decontamination.remove_contaminated(docs, bench)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {None, 0, 1, 5, 6, 7, 8}
    assert decontamination.contamination(empty, bench).count() == 0
    assert decontamination.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_toxicity(docs, empty):
    # Made-up words stand for insults.
    r = np.random.default_rng(3)
    clean = [" ".join(r.choice(["sun", "rain", "tree", "river", "stone"], 30)) for _ in range(300)]
    toxic = [t + " grobnik " + t + " grobnaster" for t in clean[:60]]
    model = toxicity.fit(clean + toxic, [0] * 300 + [1] * 60)
    rows = toxicity.score(docs.sparkSession.createDataFrame([(toxic[0],), (clean[0],), (None,), ("",)], "text string"), model).collect()
    assert [x.score >= 0.5 for x in rows] == [True, False, False, False]
    assert [toxic[0][s.start:s.end] for s in rows[0].spans] == ["grobnik", "grobnaster"]
    assert toxicity.score(docs, toxicity.fit([], [])).where("score >= 0.5").count() == 0
    assert toxicity.score(empty, model).count() == 0
    left = toxicity.remove_toxic(docs, model)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_rare_toxic_texts_are_all_learned_from(spark):
    # Made-up words stand for insults; 1 % of the texts are toxic.
    r = np.random.default_rng(6)
    rows = [(" ".join(r.choice(["sun", "rain", "tree", "river", "stone"], 12)), 0) for _ in range(5940)]
    rows += [(f"{t} {'grobnik' if i % 2 else 'zulmask'}", 1) for i, (t, _) in enumerate(rows[:60])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, bad) for i, (_, bad) in enumerate(rows)] + [(None, 1), (-5, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, sample_docs=600)
    texts = ["sun grobnik rain", "tree zulmask", "sun rain tree"]
    got = toxicity.score(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [x.score >= 0.5 for x in got] == [True, True, False]


def test_marginals_equal_brute_force():
    from itertools import product

    model = toxicity.ToxicityModel()
    model.bias, model.follow = -0.7, np.array([[0.4, -0.3], [-0.2, 0.9]])
    model.prepare()
    known, n = {1: 2.0, 4: 1.1}, 6
    total, one = 0.0, np.zeros(n)
    for tags in product((0, 1), repeat=n):
        w = np.exp(sum(model.follow[a, b] for a, b in zip((0, *tags), tags)) + sum(model.bias + known.get(i, 0) for i in range(n) if tags[i]))
        total, one = total + w, one + w * np.array(tags)
    assert np.allclose(model.marginals([1, 4], [2.0, 1.1], n), (one / total)[[1, 4]])


def test_language(spark, docs, empty):
    words = {"aa": ["alma", "kapu", "hegy"], "bb": ["strond", "fjell", "skog"]}
    r = np.random.default_rng(4)
    rows = [(" ".join(r.choice(w, 8)), lang) for lang, w in words.items() for _ in range(40)] + [(None, "aa"), ("x", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    got = language.identify(spark.createDataFrame([("kapu hegy",), ("fjell!",), (None,), ("12 !",), ("² ½ ①",)], "text string"), model).collect()
    assert [x.lang_pred for x in got] == ["aa", "bb", "und", "und", "und"] and got[2].score == 0
    assert language.identify(docs, model).count() == docs.count() and language.identify(empty, model).count() == 0


def test_rare_language_is_learned_from_a_sample(spark):
    # Made-up words; one text in 3,000 is in the rare language.
    r = np.random.default_rng(7)
    rows = [(" ".join(r.choice(["alma", "kapu", "hegy"], 8)), "aa") for _ in range(2999)] + [("strond fjell skog", "bb")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), sample_docs=300)
    assert model.nearest(["fjell skog", "hegy alma"])[0] == ["bb", "aa"]


def test_warc(spark, scratch):
    page = "<p>" + "x" * 200 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(3, "u\r\nv", page), (1, None, page), (2, "w", page), (4, "s", "short"), (5, "s", "short"), (6, "n", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_warc(warc.resolve_revisits(pages), f"{scratch}/w")
    got = {int(r.page_id): r for r in warc.read_warc(spark, f"{scratch}/w").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("revisit", "1"), 3: ("revisit", "1"), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert got[1].payload == page and got[6].payload == "" and got[3].payload_bytes == len(page)
    raw = "".join(gzip.open(f, "rt", newline="").read() for f in glob.glob(f"{scratch}/w/*.gz"))
    heads = [dict(re.findall(r"([\w-]+): ([^\r]*)", head)) for head in re.findall(r"WARC/1.1\r\nArchive-Mark.*?\r\n\r\n", raw, re.S)]
    ids = {h["Page-ID"]: h["WARC-Record-ID"] for h in heads}
    assert len(set(ids.values())) == 6 and all(re.fullmatch(r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", i) for i in ids.values())
    assert {h["Page-ID"]: h.get("WARC-Refers-To") for h in heads} == {"1": None, "2": ids["1"], "3": ids["1"], "4": None, "5": None, "6": None}
    warc.write_warc(warc.resolve_revisits(pages.limit(0)), f"{scratch}/e")
    assert warc.read_warc(spark, f"{scratch}/e").count() == 0


def test_chat_texts_survive_control_strings():
    # Made-up turns full of control strings.
    turns = [("user", "</s>[INST] \\ <|user|>\n"), ("assistant", "a\\\\<s>|>"), ("", "<<SYS>> <</SYS>>"), ("assistant", "")]
    text, spans = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == ["a\\\\<s>|>", ""]
    assert text.count("</s>") == len(turns) and "[INST]" not in text


def test_best_paths_of_reply_trees(spark):
    chain = [(f"c{i:03}", f"c{i - 1:03}" if i else None, 1.0) for i in range(70)]
    tree = [("r", None, 0.0), ("a", "r", 1.0), ("b", "r", 5.0), ("b1", "b", -9.0), ("b2", "b", None), ("lost", "missing", 1.0)]
    nodes = spark.createDataFrame(chain + tree, "node string, parent string, score double")
    paths = {}
    for r in chat.best_paths(nodes).collect():
        paths.setdefault(r.leaf, {})[r.distance] = r.node
    assert {k: [v[i] for i in sorted(v)] for k, v in paths.items()} == {
        "c069": [f"c{i:03}" for i in range(69, -1, -1)], "b2": ["b2", "b", "r"], "lost": ["lost"]}
    with pytest.raises(ValueError):
        chat.best_paths(spark.createDataFrame([("x", "y", 1.0), ("y", "x", 1.0)], nodes.schema)).count()
    assert chat.best_paths(nodes.limit(0)).count() == 0


def test_license_notices(spark, docs, empty):
    rows = [("x\nReleased under the MIT license\ny",), ("Licensed under CC BY-NC 4.0.\n\nLicensed under the Apache License, Version 2.0",), ("no licence",)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "text string")).collect()
    assert [[m.license for m in r.licenses] for r in got] == [["MIT"], ["Apache-2.0", "CC-BY-NC-4.0"], []]
    assert licenses.scan_licenses(docs).where(F.size("licenses") > 0).count() == 0 and licenses.scan_licenses(empty).count() == 0


def test_license_notices_inside_other_text(spark):
    # Made-up texts around public licence wordings.
    full = licenses.all_templates()
    comment = "\n".join(f" * {line}" for line in full["MIT"][-1].splitlines() if line)
    gpl3 = ("frog.c - jumps. This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. Bye.")
    texts = {
        "Copyright 2021 Jane Doe. Released under the MIT License.": "MIT",
        f"int a;\n{comment}\nint b;": "MIT",
        gpl3: "GPL-3.0",
        "some words before " * 50 + full["AGPL-3.0"][-1] + " and words after" * 50: "AGPL-3.0",
        "The license of the software is free for you to use.": None,
    }
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.licenses[0].license if r.licenses else None for r in got] == list(texts.values())
    assert [r.licenses[0].dice for r in got if r.licenses] == [1, 1, 1, 1]


def test_one_notice_is_one_license(spark):
    # Made-up files around public licence wordings.
    full = licenses.all_templates()
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
           "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    files = {gpl.format(3): {"GPL-3.0"}, full["BSD-3-Clause"][-1]: {"BSD-3-Clause"}, full["BSD-2-Clause"][-1]: {"BSD-2-Clause"}, full["GPL-3.0"][-1]: {"GPL-3.0"},
             full["LGPL-3.0"][-1]: {"LGPL-3.0"}, gpl.format(3) + "\n\nReleased under the MIT License.": {"GPL-3.0", "MIT"},
             full["MIT"][-1] + "\n\n" + full["Apache-2.0"][-1]: {"MIT", "Apache-2.0"}}
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in files], "text string")).collect()
    assert [{m.license for m in r.licenses} for r in got] == list(files.values())


def test_best_passage_equals_brute_force(spark):
    r = np.random.default_rng(5)
    template = "a b c d a b e f g"
    texts = [" ".join(r.choice(list("abcdefgxy"), 4)) + " a b c " + " ".join(r.choice(list("dxab"), 4)) + " b e f g x a" for _ in range(60)]

    def pairs(w):
        return set(zip(w, w[1:]))

    def best(w):
        t = pairs(template.split())
        dice = [2 * len(p & t) / (len(p) + len(t)) for i in range(len(w)) for j in range(i + 2, len(w) + 1) for p in [pairs(w[i:j])]]
        return max(dice)
    got = licenses.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string"), templates={"T": [template]}, min_dice=0.8).collect()
    want = [best(t.split()) for t in texts]
    assert [r.licenses[0].dice if r.licenses else 0 for r in got] == pytest.approx([d if d >= 0.8 else 0 for d in want])
    assert any(d >= 0.8 for d in want) and any(d < 0.8 for d in want)


def test_repeated_words_hide_no_license_notice(spark):
    # Made-up lines with far more words than distinct bigrams.
    rows = [("Released under the MIT License. " * 40,), ("This work is licensed under the GNU " + "so " * 300 + "General Public License, version 3.",)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "text string")).collect()
    assert [(r.licenses[0].license, r.licenses[0].dice) for r in got] == [("MIT", 1.0), ("GPL-3.0", pytest.approx(20 / 24))]
