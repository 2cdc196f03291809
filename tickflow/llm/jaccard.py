"""Documents joined by the Jaccard similarity of their word shingles, with R-trees over group counts.

Every shingle belongs to one of a few groups by its hash. The numbers of a document's
shingles in the groups are a point, and for two points the sum of the smaller numbers
bounds how many shingles the documents share. An R-tree node keeps the largest number of
each group below it, which gives the same bound for all its points at once. Only pairs
that the tree lets through are bounded again with more groups, the more the longer the
texts, and what remains is compared shingle by shingle.

Trees are built in tasks, so similar documents must meet in one. Both of two similar
documents have one of their rarest shared shingles among the rarest of their own, and each
of these leads to a cell of its own. In a crowded cell most documents are copies with
small changes: they are linked through a few leading documents first. Then the trees are
searched for links between parts that are still apart: first for the nearest point of each
document, then, between the parts left after that, for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.groups import attach_groups, saved

GROUPS = 256
# Groups by which the frequency of shingles is told; their counts fit any task.
RARITY_BITS = 16
# Bits of the filter that keeps most documents without any candidate from being read in full.
FILTER_BITS = 1 << 23
LEADERS = 4
# Points of one cell that share a tree.
CELL = 4096
_FANOUT = 16
_PAIRS_AT_ONCE = 1 << 14


def shingle_hashes(text: bytes | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a UTF-8 text.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words is one
    shingle; one without any has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    words = min(words, len(h))
    out = np.full(len(h) - words + 1, words, np.uint64)
    for i in range(words):
        out = (out ^ h[i:len(h) - words + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out * np.uint64(0xBF58476D1CE4E5B9))


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def _fine_counts(shingles: np.ndarray) -> bytes:
    """Numbers of shingles in a power of two of groups, more than there are shingles."""
    bits = max(GROUPS.bit_length() - 1, len(shingles).bit_length())
    return np.bincount(shingles >> np.uint64(64 - bits), minlength=1 << bits).astype("<u2").tobytes()


def most_shared(a: bytes, b: bytes) -> int:
    """Bound for the number of shingles that two sets share, from their fine counts."""
    x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    n = min(len(x), len(y))
    return int(np.minimum(x.reshape(n, -1).sum(axis=1), y.reshape(n, -1).sum(axis=1)).sum())


def _rarity(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of all documents fall in each of a fixed number of groups."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen += np.bincount(shingle_hashes(text, words) >> np.uint64(64 - RARITY_BITS), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], names=["g", "n"])

    found = docs.select("text").mapInArrow(count, "g long, n long").groupBy("g").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << RARITY_BITS, np.int64)
    out[found["g"].to_numpy()] = found["n"].to_numpy()
    return out


def _points(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, node, proof, n, counts, fine, keys, n_short`` of every document.

    ``node`` names the shingle set (null if empty) and ``proof`` checks the name; ``keys`` are the
    rarest shingles, of which a document meets smaller ones by all and larger ones by the first ``n_short``.
    """
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(docs, words))

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = rarity.value
        for batch in batches:
            sets = [shingle_hashes(t, words) for t in batch["text"].to_pylist()]
            counts = [np.bincount(s >> np.uint64(56), minlength=GROUPS).astype("<u4").tobytes() for s in sets]
            rarest = [s[np.lexsort((s, common[s >> np.uint64(64 - RARITY_BITS)]))[:len(s) + 1 + -percent * len(s) // 100 if len(s) else 0]] for s in sets]
            n = np.array([len(s) for s in sets], np.int64)
            node = pa.array([int(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64)) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], node, _signed([xxhash.xxh64_intdigest(s.tobytes()) for s in sets]), pa.array(n), pa.array(counts, pa.binary()),
                 pa.array(map(_fine_counts, sets), pa.binary()), _lists(rarest), pa.array(n + 1 + -2 * percent * n // (100 + percent))],
                names=["id", "node", "proof", "n", "counts", "fine", "keys", "n_short"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(points, f"id {kind}, node long, proof long, n long, counts binary, fine binary, keys array<long>, n_short long")


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` of the documents with the given ``ids (id)``, and of few others."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("_word"), F.pmod(place, F.lit(64)).cast("int")
    bits = ids.select(word, bit.alias("_bit")).groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    wanted = docs.select("text", word, bit.alias("_bit")).join(F.broadcast(bits), "_word").where("getbit(_bits, _bit) = 1")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(t, words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([_signed([xxhash.xxh3_64_intdigest(s.tobytes()) for s in found]), _lists(found)], names=["node", "shingles"])

    found = wanted.select("text").mapInArrow(sets, "node long, shingles array<long>")
    return saved(found.groupBy("node").agg(F.any_value("shingles").alias("shingles")), "shingle-sets")


def _verified(pairs: DataFrame, docs: DataFrame, points: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough: first by their fine counts, then shingle by shingle."""
    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([most_shared(x, y) * (100 + percent) >= percent * both for x, y, both in zip(a, b, n)], dtype=bool)

    side = lambda c: points.select(F.col("node").alias(c), *[F.col(x).alias(f"{c}_{x}") for x in ("n", "fine", "first")])
    pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidate-pairs")
    pairs = (pairs.join(side("a"), "a").join(side("b"), "b").where(F.least("a_n", "b_n") * 100 >= F.greatest("a_n", "b_n") * percent)
             .where(possible("a_fine", "b_fine", F.col("a_n") + F.col("b_n"))))
    pairs = saved(pairs.select("a", "b", (F.col("a_n") + F.col("b_n")).alias("n"), "a_first", "b_first"), "close-pairs")
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a_first", "b_first")).alias("id")), words)
    of = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return saved(pairs.join(of("a"), "a").join(of("b"), "b").where(shared * (100 + percent) >= F.col("n") * percent).select("a", "b"), "links")


class CountTree:
    """R-tree over points of group counts; points of one part lie together.

    Each level holds, for groups of ``_FANOUT`` entries of the level below, the largest
    counts, the smallest number of shingles and the first and last part.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, parts: np.ndarray):
        self.order = np.lexsort((sizes, parts))
        level = counts[self.order], sizes[self.order], parts[self.order], parts[self.order]
        self.levels = [level]
        while len(level[1]) > _FANOUT:
            starts = np.arange(0, len(level[1]), _FANOUT)
            level = tuple(f.reduceat(x, starts) for f, x in zip((np.maximum, np.minimum, np.minimum, np.maximum), level))
            self.levels.append(level)

    def search(self, counts: np.ndarray, sizes: np.ndarray, parts: np.ndarray, percent: int) -> np.ndarray:
        """``query, point`` and the bound for their similarity, for all pairs in different parts that may be similar enough."""
        found = [np.zeros((3, 0))]
        step = max(1, _PAIRS_AT_ONCE // max(1, len(self.order)))
        for at in range(0, len(sizes), step):
            top = len(self.levels[-1][1])
            query, entry = np.repeat(np.arange(at, min(at + step, len(sizes))), top), None
            entry = np.tile(np.arange(top), len(query) // max(1, top))
            for depth in range(len(self.levels) - 1, -1, -1):
                most, least, first, last = self.levels[depth]
                shared = np.minimum(counts[query], most[entry]).sum(axis=1, dtype=np.int64)
                near = (shared * (100 + percent) >= (sizes[query] + least[entry]) * percent) & ((first[entry] != parts[query]) | (last[entry] != parts[query]))
                query, entry, shared = query[near], entry[near], shared[near]
                if depth:
                    query = np.repeat(query, _FANOUT)
                    entry = (entry[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                    real = entry < len(self.levels[depth - 1][1])
                    query, entry = query[real], entry[real]
            found.append(np.vstack([query, self.order[entry], shared / (sizes[query] + least[entry])]))
        return np.hstack(found)


def _search_cells(percent: int, nearest: bool):
    """Candidate pairs of each cell, or only one for each query; a cell may run over several Arrow batches."""
    def candidates(rows: pa.Table) -> pa.RecordBatch:
        node, part, n = (rows[c].to_numpy() for c in ("node", "part", "n"))
        home, apart, short = (rows[c].to_numpy(zero_copy_only=False) for c in ("home", "apart", "short"))
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<u4").reshape(-1, GROUPS)
        tree, query = np.flatnonzero(home), np.flatnonzero(apart)
        found = CountTree(counts[tree], n[tree], part[tree]).search(counts[query], n[query], part[query], percent)
        a, b = query[found[0].astype(int)], tree[found[1].astype(int)]
        meet = np.flatnonzero(np.where(n[a] < n[b], short[a], short[b]))  # the smaller one's rarer shingles count
        if nearest:
            meet = meet[np.lexsort((-found[2][meet], a[meet]))]
            meet = meet[np.unique(a[meet], return_index=True)[1]]
        return pa.RecordBatch.from_arrays([pa.array(node[a[meet]]), pa.array(node[b[meet]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            key, slice_no = rows["key"].to_numpy(), rows["slice"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (slice_no[1:] != slice_no[:-1])]) if len(key) else np.zeros(1, int)
            for a, b in zip(starts, starts[1:]):
                yield candidates(rows.slice(a, b - a))
            held = rows.slice(starts[-1])  # may go on in the next batch
        if held is not None and len(held):
            yield candidates(held)
    return run


def _cells(members: DataFrame, points: DataFrame, linked: DataFrame) -> DataFrame:
    """Members of the cells that hold parts not linked yet, cut into slices of about ``CELL`` points.

    Every member has one home slice, where it is a point of the tree. Those outside the
    largest part search all slices.
    """
    parts = linked.select("node", F.col("root").alias("part"))
    members = saved(members.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node")), "cell-members")
    cells = (members.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
             .agg(F.max(F.struct("n", "part"))["part"].alias("main"), F.ceil(F.sum("n") / CELL).cast("int").alias("slices"), F.count(F.lit(1)).alias("n_parts")))
    cells = saved(cells.where("n_parts > 1").drop("n_parts"), "cells")
    home = F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")
    rows = (members.join(cells, "key").withColumn("apart", F.col("part") != F.col("main"))
            .withColumn("slice", F.explode(F.when(F.col("apart"), F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array(home))))
            .withColumn("home", F.col("slice") == home))
    return rows.join(points.select("node", "n", "counts"), "node").select("key", "slice", "node", "part", "n", "counts", "short", "home", "apart")


def similar_links(docs: DataFrame, points: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar ones of ``points (node, first, n, counts, fine, keys, n_short)``.

    Every two similar points are connected through the links, all of which are verified.
    """
    keys = points.select("node", "n_short", F.posexplode("keys").alias("place", "key")).select("key", "node", (F.col("place") < F.col("n_short")).alias("short"))
    mask = F.xxhash64(F.pmod("key", F.lit(LEADERS)))
    leader = F.min(F.col("node").bitwiseXOR(mask)).bitwiseXOR(F.first(mask))
    crowded = saved(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.count_if("short").alias("n_short"), leader.alias("leader"))
                    .where("n > 1 and n_short > 0").select("key", "leader"), "crowded-keys")
    members = saved(keys.join(crowded, "key"), "key-members")
    verified = lambda pairs: _verified(pairs, docs, points, words, percent)
    through_leaders = verified(members.where("node <> leader").select(F.col("node").alias("a"), F.col("leader").alias("b")))
    links = through_leaders
    for nearest in (True, False):
        cells = _cells(members.drop("leader"), points, connected_components(links))
        cells = cells.repartition("key", "slice").sortWithinPartitions("key", "slice")
        links = links.unionByName(verified(cells.mapInArrow(_search_cells(percent, nearest), "a long, b long")))
    return links


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``docs``.

    Documents link when the shingles they share are at least ``percent`` per cent of those
    that either has. ``component_id`` is the smallest id reachable over links, the row's
    own included; null where no row of the component has an id. Null texts and texts without
    words have no shingles and link with nothing, not even with each other.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = saved(_points(docs, shingle_words, percent), "shingle-points")
    same = lambda *names: [F.any_value(c).alias(c) for c in names]
    points = saved(rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("size"), F.min("proof").alias("low"), F.max("proof").alias("high"),
        *same("n", "counts", "fine", "keys", "n_short")), "distinct-points")
    if points.where("low <> high").take(1):
        raise ValueError("two different shingle sets share a 64-bit name")
    roots = saved(connected_components(similar_links(docs, points, shingle_words, percent)), "roots")
    rooted = saved(points.select("node", "first", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted-points")
    first = saved(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "component-ids")
    found = saved(rooted.join(first, "root").select("node", "component_id", "size"), "point-components")
    return attach_groups(rows.select("id", "node", "n"), found, "node", "size").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
