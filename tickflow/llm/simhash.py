"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of the XXH64 hashes of its
word shingles have it set. Documents link when their fingerprints differ in few bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickflow.llm.components import connected_components
from tickflow.llm.groups import attach_groups, saved

HASH_SEED = 42
_ROWS_AT_ONCE = 1 << 15
# Largest number of fingerprints of one bucket that are compared in one go.
CELL = 1024


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit fingerprint. ASCII letters are lower-cased and words end at ASCII white space.

    A text shorter than a shingle is one shingle; a null text or one without words is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0] + [e + 1 for e in ends]
    last = ends[shingle_words - 1:] or ends[-1:]
    counts, hashed = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(last), _ROWS_AT_ONCE):
        part = slice(at, at + _ROWS_AT_ONCE)
        h = np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(starts[part], last[part])], "<u8")
        counts += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(last), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with ``_fp``, the fingerprint as a signed 64-bit integer."""
    @F.pandas_udf(LongType())
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
    return docs.withColumn("_fp", fp(F.col(text_col)))


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that two values differing in at most ``radius`` bits agree under one.

    Every bit position gets a non-zero vector of ``radius + 1`` bits, and every such
    vector ``v`` gives a mask of the positions whose vectors have odd overlap with it.
    ``radius`` vectors cannot span the space, so some ``v`` has even overlap with all the
    differing positions: its mask leaves them out.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(64) if ((i % n + 1) & v).bit_count() & 1) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def local_links(group: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each group which are connected within ``radius``.

    ``group`` is sorted. Returns index pairs ``(member, root)``: one per member that is
    not its own root, however many pairs are close.
    """
    label = np.arange(len(fp))
    at, shift = label[:-1], 1
    while len(at):
        at = at[at + shift < len(fp)]
        at = at[group[at] == group[at + shift]]
        near = at[np.bitwise_count(fp[at] ^ fp[at + shift]) <= radius]
        u, v = near, near + shift
        while len(u):
            a, b = label[u], label[v]
            apart = a != b
            u, v, a, b = u[apart], v[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
        shift += 1
    member = np.flatnonzero(label != np.arange(len(fp)))
    return member, label[member]


def _links_of_cells(radius: int):
    """Compares the rows of each cell; a cell may run over several Arrow batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def links(rows: np.ndarray) -> pa.RecordBatch:
            group = np.cumsum(np.r_[0, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)]) if len(rows) else rows[:, 0]
            fp = rows[:, 4].copy().view(np.uint64)
            a, b = local_links(group, fp, radius)
            return pa.RecordBatch.from_arrays([pa.array(fp[a].view(np.int64)), pa.array(fp[b].view(np.int64))], names=["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = rows if held is None else np.vstack([held, rows])
            if not len(rows):
                continue
            # The last cell may go on in the next batch.
            cut = int(np.argmax((rows[:, :4] == rows[-1, :4]).all(axis=1)))
            held = rows[cut:]
            if cut:
                yield links(rows[:cut])
        if held is not None:
            yield links(held)
    return run


def near_links(fps: DataFrame, radius: int = 4) -> DataFrame:
    """``(a, b)`` links between distinct fingerprints ``fps (_fp)``.

    Every pair within ``radius`` bits is connected through the returned links, each of
    which joins fingerprints of one component. Buckets are cut into cells of bounded
    size, and each pair of cells is compared, so a crowded bucket is spread over tasks.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("_fp").bitwiseAND(F.lit(_signed(m))).alias("k"))
                               for i, m in enumerate(covering_masks(radius))]))
    buckets = fps.select("_fp", keys.alias("_b")).select("_b.t", "_b.k", "_fp")
    # A table of its own, so that Spark can split the join where a bucket is crowded.
    crowded = saved(buckets.groupBy("t", "k").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "crowded-buckets")
    parts = F.ceil(F.col("n") / CELL).cast("int")
    members = (buckets.join(crowded, ["t", "k"])
               .select("t", "k", "_fp", parts.alias("p"), F.pmod(F.xxhash64("_fp"), parts).cast("int").alias("s"))
               .select("t", "k", "_fp", "s", F.explode(F.sequence(F.lit(0), F.col("p") - 1)).alias("o"))
               .select("t", "k", F.least("s", "o").alias("x"), F.greatest("s", "o").alias("y"), "_fp"))
    cells = members.repartition("t", "k", "x", "y").sortWithinPartitions("t", "k", "x", "y")
    return cells.mapInArrow(_links_of_cells(radius), "a long, b long")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``radius``
    differing bits, the row's own included; null where no row of the component has an
    id. Texts without words have fingerprint 0 and link like any other.
    """
    rows = saved(with_fingerprint(docs.select(F.col(id_col), F.col(text_col)), text_col, shingle_words)
                 .select(id_col, "_fp"), "fingerprints")
    classes = saved(rows.groupBy("_fp").agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")), "fingerprint-classes")
    roots = connected_components(near_links(classes.select("_fp"), radius))
    rooted = saved(classes.join(roots.withColumnRenamed("node", "_fp"), "_fp", "left")
                   .withColumn("root", F.coalesce("root", "_fp")), "fingerprint-roots")
    first = saved(rooted.groupBy("root").agg(F.min("_first").alias("component_id")), "component-ids")
    found = saved(rooted.join(first, "root").select("_fp", "component_id", "_n"), "fingerprint-components")
    return attach_groups(rows, found, "_fp", "_n").select(
        id_col, F.lpad(F.lower(F.hex("_fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id.

    Among equal ids (or nulls, which are smallest) a hash of the text decides; rows that
    repeat both the id and the text stay or go together.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))
    found = near_duplicate_components(docs.select(row.alias("_row"), F.col(text_col)), "_row", text_col, shingle_words, radius)
    kept = found.where("_row = component_id").select(F.col("_row.id").alias("_id"), F.col("_row.hash").alias("_hash")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_id"]) & (F.xxhash64(docs[text_col]) == kept["_hash"]), "left_semi")
