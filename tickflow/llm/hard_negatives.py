"""Hard negatives: rows of another class that score almost as high as an anchor's positives.

Each positive allows negatives in a window of scores below its own. The windows of one
anchor overlap, so their upper limits cut the scores into disjoint slots. Every task keeps
the best few negatives of each slot, the tasks' lists are merged slot by slot, and since
the slots follow each other in descending order, the best negatives of a window are the
first ones found from its slot downwards.

Anchors are a stated query set: blocks of them, bounded in number, are sent to all tasks,
each of which reads its part of the table once per block. No vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.groups import saved

# Numbers sent to the tasks at once, and scores computed at once.
BLOCK_VALUES = 1 << 21
_SCORES_AT_ONCE = 1 << 19
# Whole numbers up to this size are exact as doubles.
_EXACT = 2 ** 53


def _integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row per vector; short vectors end in zeros."""
    sizes = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = flat[inside]
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, which hold whole numbers."""
    if max(np.abs(a).max(initial=0), 1) * max(np.abs(b).max(initial=0), 1) * max(a.shape[1], 1) < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return (whole(a) @ whole(b).T).astype(np.int64)  # fails if a product does not fit


def _best(group: np.ndarray, score: np.ndarray, row_id: np.ndarray, n: int) -> np.ndarray:
    """Indexes of the ``n`` best rows of each group: highest score first, then smallest id."""
    order = np.lexsort((row_id, -score, group))
    starts = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1]]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < n]


class _Block:
    """Anchors as arrays; ``limits`` holds the slots' upper limits in descending order."""

    def __init__(self, rows: pa.Table, width: int, scale: int, slots: int = 0):
        self.ids, self.labels = (rows[c].to_numpy() for c in ("id", "label"))
        self.width, self.scale = width, scale
        self.vectors = _integers(rows["vector"].combine_chunks(), width, scale)
        self.limits = np.array(rows["upper"].to_pylist(), np.int64).reshape(len(rows), slots) if slots else None


def _search(block, keep: int, slots: int, wanted: Callable) -> Callable:
    """A task's best ``keep`` rows per anchor and slot.

    ``wanted(block, scores, labels, ids, slot)`` marks which of the scores count for a slot.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        b = block.value
        held = np.zeros((4, 0), np.int64)  # anchor and slot, score, id, label
        floor = np.full((slots, len(b.ids)), np.iinfo(np.int64).min)
        step = max(1, _SCORES_AT_ONCE // max(1, len(b.ids)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids, labels = (part[c].to_numpy() for c in ("id", "label"))
                scores = _products(_integers(part["vector"], b.width, b.scale), b.vectors)
                found = [held]
                for slot in range(slots):
                    # Only rows that reach the worst row kept so far can change the result.
                    row, anchor = np.nonzero(wanted(b, scores, labels[:, None], ids[:, None], slot) & (scores >= floor[slot]))
                    found.append(np.vstack([anchor * slots + slot, scores[row, anchor], ids[row], labels[row]]))
                held = np.hstack(found)
                held = held[:, _best(held[0], held[1], held[2], keep)]
                groups, first, size = np.unique(held[0], return_index=True, return_counts=True)
                full = size == keep
                floor[groups[full] % slots, groups[full] // slots] = held[1][first[full] + keep - 1]
        anchor = b.ids[held[0] // slots] if held.size else held[0]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchor, held[0] % slots, held[1], held[2])],
                                         names=["anchor_id", "slot", "score", "id"])
    return run


def _is_positive(b: _Block, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray, slot: int) -> np.ndarray:
    return (labels == b.labels) & (ids != b.ids)


def _is_negative(b: _Block, scores: np.ndarray, labels: np.ndarray, ids: np.ndarray, slot: int) -> np.ndarray:
    inside = (labels != b.labels) & (scores <= b.limits[:, slot])
    return inside & (scores > b.limits[:, slot + 1]) if slot + 1 < b.limits.shape[1] else inside


def _per_slot(rows: DataFrame, block: _Block, keep: int, slots: int, wanted: Callable) -> DataFrame:
    """The tasks' lists, merged: ``anchor_id, slot, score, id, place`` with places from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(block)
    found = rows.mapInArrow(_search(shared, keep, slots, wanted), "anchor_id long, slot long, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as ``floor(scale * x)``, and a score is their inner product. For each
    anchor and each of its ``positives`` best rows of the same label, returns the best
    ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of the
    positive's score (none if that is negative). Ties go to the smaller id.

    Rows without an id, label or vector, or with a null, infinite or undefined component,
    take no part. Missing components at a vector's end count as zero. Ids and labels are
    whole numbers; an id that is repeated among the anchors is one anchor, the one with
    the smallest label and vector.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    table = rows.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    table = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("long").alias("label"),
                         F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    anchors = saved(table.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"), "anchors")
    table = table.select("id", "vector", "label")
    n, width = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks, width = -(-n * max(width or 0, 1) // BLOCK_VALUES), width or 0
    out = None
    for i in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i)
        best = saved(_per_slot(table, _Block(block.toArrow(), width, scale), positives, 1, _is_positive), "positives")
        windows = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                              F.expr(f"({high} * score - pmod({high} * score, 100)) div 100").alias("upper"))
        limits = windows.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("upper"), asc=False).alias("upper"))
        # Anchors with fewer different limits repeat the last one: the slot between equal limits is empty.
        limits = limits.withColumn("upper", F.expr(f"transform(sequence(0, {positives - 1}), i -> upper[least(i, size(upper) - 1)])"))
        slots = _Block(block.join(limits, "id").toArrow(), width, scale, positives)
        found = _per_slot(table, slots, negatives, positives, _is_negative)
        merged = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))).alias("all"))
        first = F.slice(F.filter("all", lambda x: -x["minus"] <= F.col("upper")), 1, negatives)
        inside = F.filter(first, lambda x: -x["minus"] * 100 >= F.col("positive_score") * low)
        part = saved(windows.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "row"))
                     .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("row.id").alias("negative_id"),
                             "positive_score", (-F.col("row.minus")).alias("negative_score")), "hard-negatives")
        out = part if out is None else out.unionByName(part)
    return out if out is not None else rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
