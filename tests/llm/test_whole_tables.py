"""The queries over small tables made up here: every returned column against a plain computation."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickflow.llm import queries

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "Ru", "té") for b in ("ba", "den", "s", "漢") for c in ("", "n", "ix")]
PASSAGE = " ".join(f"item{i}" for i in range(30))
SCHEMA = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "benchmark": "item_id long, text string",
          "labels": "doc_id long, quality int, toxic int", "pages": "page_id long, url string, html string"}


def texts() -> list[str | None]:
    r = np.random.default_rng(11)
    plain = [" ".join(r.choice(WORDS, n)) for n in r.integers(1, 120, 60)]
    near = [t + " end" for t in plain[:10]]
    odd = [None, "", None, " \t\n", "²", "!", "a B c", "A b C", PASSAGE.upper(), plain[5] + " " + PASSAGE, " ".join(r.choice(WORDS, 800)) + f", {PASSAGE[:90]}",
           " ".join(r.choice(WORDS, 6000)), "x" * 5000, "a\rb\x0bc\x1cd e"]
    # Made-up word in place of an insult.
    return plain + near + plain[:8] + odd + [f"{t} grobnik" for t in plain[20:50]]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folder of the tables, and the texts by document id."""
    folder, rows = str(tmp_path_factory.mktemp("tables")), dict(enumerate(texts(), 3))
    data = {
        "documents": [(i, t, "aa" if i % 3 else None, None, 0) for i, t in rows.items()],
        "benchmark": [(2, PASSAGE), (10, "A b"), (1, None), (3, "?!"), (4, PASSAGE[7:])],
        "labels": [(i, None, int("grobnik" in (t or ""))) for i, t in rows.items()],
        "pages": [(i, None, t and t[:150]) for i, t in rows.items()]}
    for name, values in data.items():
        spark.createDataFrame(values, SCHEMA[name]).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder, rows


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def ids(name: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark, tables):
    folder, docs = tables
    same = {}
    for i, t in docs.items():
        same.setdefault(t or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), sha(t)) for t, g in same.items() for i in g}
    got = queries.exact_duplicates(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(docs)


def test_near_duplicates(spark, tables):
    folder, docs = tables
    prints = {}
    for i, t in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 4]), 42) for j in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in docs}
    for _ in docs:
        before = dict(root)
        for a in docs:
            root[a] = min(root[b] for b in docs if (prints[a] ^ prints[b]).bit_count() <= 4)
        if root == before:
            break
    assert {tuple(r) for r in queries.near_duplicates(spark, folder).collect()} == {(i, f"{prints[i]:016x}", root[i]) for i in docs}
    assert 10 < len(set(root.values())) < len(docs) - 8


def test_archived_tokens(spark, tables):
    folder, docs = tables
    want, at = set(), 0
    for i, t in docs.items():
        tokens = ids("byte_bpe_50k.json", t, 2)
        want.add((i, at, len(tokens), zlib.crc32(tokens.tobytes())))
        at += len(tokens)
    assert {tuple(r) for r in queries.archived_tokens(spark, folder).collect()} == want


def test_packed_sequences(spark, tables):
    folder, docs = tables
    want, total = set(), 0
    for i, t in docs.items():
        tokens = ids("word_bpe_49k.json", t, 0)
        total += len(tokens)
        want |= {(i, n, s, len(tokens[s:s + 2048]), zlib.crc32(tokens[s:s + 2048].tobytes())) for n, s in enumerate(range(0, len(tokens), 2048))}
    got = queries.packed_sequences(spark, folder).orderBy("sequence_id", "offset").collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    filled = {}
    for r in got:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048 and len(filled) <= -(-total // 2048) + 1


def test_benchmark_contamination(spark, tables):
    folder, docs = tables
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {i: word.findall(lower(t)) for i, t in ((2, PASSAGE), (10, "A b"), (4, PASSAGE[7:]))}
    want = set()
    for i, t in docs.items():
        words, hit, found = word.findall(lower(t)), set(), set()
        for item, w in items.items():
            n = min(13, len(w))
            windows = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)}
            at = [j for j in range(len(words) - n + 1) if tuple(words[j:j + n]) in windows]
            hit.update(k for j in at for k in range(j, j + n))
            found.update([str(item)] if at else [])
        want.add((i, len(words), len(hit), len(found), sha(",".join(sorted(found))), len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert {tuple(r) for r in queries.benchmark_contamination(spark, folder).collect()} == want
    assert {w[3] for w in want} >= {0, 1, 2} and any(w[2] and not w[5] for w in want)


def test_archived_pages(spark, tables):
    folder, docs = tables
    first, want = {}, set()
    for i, t in docs.items():
        data = (t or "")[:150].encode()
        original = first.setdefault(data, i) if len(data) >= 100 else i
        want.add((i, len(data), hashlib.sha256(data).hexdigest(), "response" if original == i else "revisit", None if original == i else original))
    assert {tuple(r) for r in queries.archived_pages(spark, folder).collect()} == want
    assert any(w[4] for w in want)


def test_learned_queries_hold_rows_out(spark, tables):
    folder, docs = tables
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}
    for r in queries.toxicity_scores(spark, folder).collect():
        assert r.held_out == held_out[r.doc_id] and 0 <= r.score <= 1
        assert r.predicted == int(r.score >= 0.5) == int("grobnik" in (docs[r.doc_id] or ""))
    for r in queries.languages(spark, folder).collect():
        lettered = any(c.isalpha() for c in docs[r.doc_id] or "")
        assert (r.held_out, r.lang_pred) == (held_out[r.doc_id], "aa" if lettered else "und") and 0 <= r.score <= 1


def test_pipeline_stages_take_effect(spark, tables):
    folder, docs = tables
    table = spark.read.parquet(f"{folder}/documents.parquet")
    # Repeated rows, a row of nulls and a column whose name the stages use inside.
    table = table.unionByName(table.where("doc_id < 8")).unionByName(spark.createDataFrame([(None,) * 5], table.schema)).withColumn("_text", F.lit("x"))
    left, ids_left = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, folder)
        assert kept.columns == table.columns
        rows = kept.collect()
        left[name], ids_left[name] = [r.text or "" for r in rows], {r.doc_id for r in rows}
    everything = [r.text or "" for r in table.collect()]
    assert sorted(left["toxicity"]) == sorted(t for t in everything if "grobnik" not in t)
    assert sorted(left["exact_dedup"]) == sorted(set(everything))
    assert len(ids_left["near_dedup"]) == len(queries.near_duplicates(spark, folder).select("component_id").distinct().collect())
    assert set(everything) - set(left["decontamination"]) == {t for t in everything if "item12 item13" in lower(t) and len(t) < 3000} | {"a B c", "A b C", "a\rb\x0bc\x1cd e"}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), folder).count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, tables):
    folder, docs = tables
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    texts = [docs[i] or "" for i in packed]
    assert len(set(texts)) == len(texts) > 20
    assert not [t for t in texts if "grobnik" in t or t == PASSAGE.upper()]
