"""Packs token sequences of many lengths into few training sequences of a fixed size.

The plan is made from the histogram of lengths alone, so its size depends on the
sequence size and not on the corpus: patterns of up to three lengths, or of one short
length many times and another, that fill a sequence are fitted to the histogram by non-negative least squares, repeat counts are
rounded down, and what remains is packed best-fit, longest first. Documents then look up
their place by their rank among the documents of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.encoding import encoder, read_tokenizer
from tickflow.llm.groups import saved

PAIRS_PER_LENGTH = 3
TRIPLES_PER_LENGTH = 6
FIT_STEPS = 1500
# Numbers of copies tried for a short length: as many as fit, and up to two fewer.
COPIES_TRIED = 3
TEXTS_AT_ONCE = 256
PIECES_AT_ONCE = 1000


def _patterns(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that fill a sequence to the last token: rows of three lengths (0 for none), and how often each occurs.

    For each length: the best partners, for a spread of second lengths the best third, and
    for short lengths many copies with one length that fills the rest.
    """
    first = np.repeat(lengths, PAIRS_PER_LENGTH)
    near = np.searchsorted(lengths, size - first, side="right") - 1 - np.tile(np.arange(PAIRS_PER_LENGTH), len(lengths))
    pairs = np.column_stack([first, np.where(near >= 0, lengths[np.maximum(near, 0)], 0), np.zeros_like(first)])
    spread = lengths[np.linspace(0, len(lengths) - 1, TRIPLES_PER_LENGTH).astype(int)]
    first, second = np.repeat(lengths, len(spread)), np.tile(spread, len(lengths))
    near = np.searchsorted(lengths, size - first - second, side="right") - 1
    triples = np.column_stack([first, second, np.where(near >= 0, lengths[np.maximum(near, 0)], 0)])
    rows = np.vstack([pairs[pairs[:, 1] > 0], triples[triples[:, 2] > 0]])
    rows = rows[rows.sum(axis=1) == size]
    rows = np.unique(np.sort(rows, axis=1)[:, ::-1], axis=0).reshape(-1, 3)
    short = np.repeat(lengths[lengths * 3 <= size], COPIES_TRIED)
    copies = size // short - np.tile(np.arange(COPIES_TRIED), len(short) // COPIES_TRIED)
    rest = size - short * copies
    fits = (copies > 2) & np.isin(rest, np.r_[0, lengths]) & (rest != short)
    many = np.column_stack([short, rest, np.zeros_like(short)])[fits]
    times = np.column_stack([copies, np.ones_like(short), np.ones_like(short)])[fits]
    return np.vstack([rows, many]), np.vstack([np.ones_like(rows), times])


def _fit(patterns: np.ndarray, copies: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeat counts x >= 0 that minimise the squared gap between patterns and histogram.

    Projected gradient with momentum. Gaps weigh by length: long documents left over
    cost most.
    """
    weight = np.arange(len(histogram)) / len(histogram)
    weight[0] = 0

    def gradient(x: np.ndarray) -> np.ndarray:
        used = np.bincount(patterns.ravel(), (x[:, None] * copies).ravel(), len(histogram))
        return ((weight * (used - histogram))[patterns] * copies).sum(axis=1)

    bound = copies.sum(axis=1).max() * np.max(weight * np.bincount(patterns.ravel(), copies.ravel(), len(histogram)))
    x = y = np.zeros(len(patterns))
    for step in range(FIT_STEPS):
        new = np.maximum(0, y - gradient(y) / bound)
        y = new + step / (step + 3) * (new - x)
        x = new
    return x


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: equal sequences are filled as one group."""
    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: tuple[int, ...], n: int) -> None:
        if room not in open_at:
            open_at[room] = []
            insort(rooms, room)
        open_at[room].append((pattern, n))

    for length in range(len(left) - 1, 0, -1):
        count = int(left[length])
        while count:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                each = min(count, size // length)
                n = count // each
                put(size - each * length, (length,) * each, n)
                count -= n * each
                continue
            room = rooms[i]
            pattern, n = open_at[room].pop()
            if not open_at[room]:
                del open_at[room]
                rooms.pop(i)
            if n > count:
                put(room, pattern, n - count)
                n = count
            put(room - length, (*pattern, length), n)
            count -= n
    return [g for groups in open_at.values() for g in groups]


def plan(histogram: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths of one sequence, number of such sequences)`` for ``histogram[length]`` documents.

    Every document has exactly one place; no sequence is longer than ``size``.
    """
    left = np.zeros(size + 1, np.int64)
    left[:len(histogram)] = histogram[:size + 1]
    out = [((size,), int(left[size]))] if left[size] else []
    left[size] = left[0] = 0
    lengths = np.flatnonzero(left)
    if len(lengths):
        patterns, copies = _patterns(lengths, size)
        fitted = _fit(patterns, copies, left) if len(patterns) else np.zeros(0)
        for i in np.argsort(-fitted, kind="stable"):
            parts = np.repeat(patterns[i], copies[i] * (patterns[i] > 0))
            each, need = np.unique(parts, return_counts=True)
            n = min(int(fitted[i]), int((left[each] // need).min()))
            if n:
                left[each] -= n * need
                out.append((tuple(parts.tolist()), n))
    return out + _best_fit(left, size)


class Places:
    """Places of all documents: looked up by length and rank among documents of that length."""

    def __init__(self, planned: list[tuple[tuple[int, ...], int]], size: int):
        taken = np.zeros(size + 1, np.int64)
        rows, sequence = [], 0
        for lengths, n in planned:
            offset = 0
            for length in lengths:
                rows.append((length, taken[length], sequence, offset))
                taken[length] += n
                offset += length
            sequence += n
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.length, self.rank, self.sequence, self.offset = table.T
        self.first = np.searchsorted(self.length, np.arange(size + 2))

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.empty(len(length), np.int64)
        for n in np.unique(length):
            a, b = self.first[n], self.first[n + 1]
            mine = length == n
            at[mine] = a + np.searchsorted(self.rank[a:b], rank[mine], side="right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def _cut(batches: Iterator[pa.RecordBatch], size: int, tokenizer_json: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Pieces of at most ``size`` ids, each numbered among the task's pieces of its length.

    Texts leave the batch a few hundred at a time, and pieces are handed on as they come,
    which bounds the memory of a task.
    """
    end = end_id.to_bytes(4, "little")
    part, seen = TaskContext.get().partitionId(), [0] * (size + 1)
    names = ["doc", "piece", "start", "length", "ids", "part", "nth"]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    for batch in batches:
        docs, texts = batch.column("doc"), batch.column("text")
        slices = (texts.slice(at, TEXTS_AT_ONCE).to_pylist() for at in range(0, len(texts), TEXTS_AT_ONCE))
        rows = []
        for doc, ids in zip(docs.to_pylist(), encoder(tokenizer_json, "I").each(chain.from_iterable(slices))):
            ids += end
            for piece, start in enumerate(range(0, len(ids) // 4, size)):
                mine = ids[4 * start:4 * (start + size)]
                n = len(mine) // 4
                rows.append((doc, piece, start, n, mine, part, seen[n]))
                seen[n] += 1
                if len(rows) == PIECES_AT_ONCE:
                    yield table(rows)
                    rows = []
        if rows:
            yield table(rows)


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``id_col, piece, start, length, ids, ids_crc32, sequence_id, offset``.

    A document is its token ids and ``end_id`` (a null text: only that). Only documents of
    more than ``size`` ids are cut, into pieces of ``size`` and a rest. Sequence ids and the
    offsets inside a sequence run without gaps from 0. ``ids`` are little-endian unsigned
    32-bit integers; ids and repeated rows of the input play no part in the packing.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    tokenizer_json = read_tokenizer(tokenizer_path)
    texts = docs.select(F.col(id_col).cast("string").alias("doc"), F.col(text_col).alias("text"))
    pieces = saved(texts.mapInArrow(
        lambda b: _cut(b, size, tokenizer_json, end_id), "doc string, piece int, start long, length long, ids binary, part int, nth long"), "pieces")
    counts = saved(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-lengths")
    # At most one row per length reaches the driver.
    by_length = counts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    histogram = np.zeros(size + 1, np.int64)
    histogram[by_length.length.to_numpy(np.int64)] = by_length.n
    places = Places(plan(histogram, size), size)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(np.int64), rank.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (pieces.withColumn("ids_crc32", F.crc32("ids")).join(ranks, ["length", "part"])
            .withColumn("_place", place("length", F.col("before") + F.col("nth")))
            .select(F.col("doc").cast(id_type).alias(id_col), "piece", "start", "length", "ids", "ids_crc32",
                    "_place.sequence_id", "_place.offset"))
