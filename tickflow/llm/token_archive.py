"""Token ids of a corpus in compact binary files that tasks can decode side by side.

An archive folder holds ``frequencies`` (Parquet: how often each token id occurs in the
whole corpus) and ``blocks``: files whose records follow ascending document ids. A record
is a document table and one rANS block; a long document may run over several records of
one file. Files are written and read by Spark, so any store that it reaches will do.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.encoding import token_ids, vocabulary_size
from tickflow.llm.groups import saved
from tickflow.llm.rans import Frequencies, block_size, decode_block, encode_block

BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 22
# Texts whose ids are counted in one go: a count takes as long as the vocabulary, however short the text.
TEXTS_AT_ONCE = 256
_RECORD = struct.Struct("<II")  # number of the file, entries of the document table
# An entry: document id, whether it is null, whether the document goes on from the record before, ids here.
_ENTRY = np.dtype([("doc", "<i8"), ("null", "u1"), ("more", "u1"), ("n", "<u4")])


def _count_ids(batches: Iterator[pd.DataFrame], dtype: str) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            n = np.bincount(np.frombuffer(b"".join(batch.ids[at:at + TEXTS_AT_ONCE]), dtype))
            if len(n) > len(total):
                total = np.pad(total, (0, len(n) - len(total)))
            total[:len(n)] += n
    at = np.flatnonzero(total)
    yield pd.DataFrame({"id": at, "n": total[at]})


def _table(frequencies: DataFrame) -> Frequencies:
    """At most one row per id of the vocabulary reaches the driver."""
    rows = frequencies.toPandas()
    counts = np.zeros(int(rows.id.max()) + 1 if len(rows) else 1, np.int64)
    counts[rows.id.to_numpy(np.int64)] = rows.n
    return Frequencies(counts)


def _records(batches: Iterator[pd.DataFrame], table: Frequencies, dtype: str) -> Iterator[pd.DataFrame]:
    part = TaskContext.get().partitionId()
    entries: list[tuple] = []
    held: list[np.ndarray] = []
    room = BLOCK_TOKENS

    def record() -> pd.DataFrame:
        ids = np.concatenate(held)
        head = _RECORD.pack(part, len(entries)) + np.array(entries, _ENTRY).tobytes()
        return pd.DataFrame({"record": [head + encode_block(ids, table)]})

    for batch in batches:
        for doc, ids in zip(batch.doc, batch.ids):
            ids, more = np.frombuffer(ids, dtype), 0
            null = doc is None or doc is pd.NA or doc != doc
            while True:
                piece, ids = ids[:room], ids[room:]
                entries.append((0 if null else int(doc), null, more, len(piece)))
                held.append(piece)
                room, more = room - len(piece), 1
                if not room:
                    yield record()
                    entries, held, room = [], [], BLOCK_TOKENS
                if not len(ids):
                    break
    if entries:
        yield record()


def write_token_archive(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text, ``end_id`` behind it, and writes the archive to the new folder ``path``.

    A null text counts as empty. Documents with a null id come first; the order among
    equal ids is that of a hash of their token ids.
    """
    code, dtype = ("H", "<u2") if vocabulary_size(tokenizer_path) <= 1 << 16 else ("I", "<u4")
    ids = token_ids(F.col(text_col), tokenizer_path, end_id, code)
    tokens = saved(docs.select(F.col(id_col).cast("bigint").alias("doc"), ids.alias("ids")), "token-ids")
    counts = tokens.select("ids").mapInPandas(lambda b: _count_ids(b, dtype), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.write.parquet(f"{path}/frequencies")
    counts = docs.sparkSession.read.parquet(f"{path}/frequencies")
    files = (counts.agg(F.sum("n")).first()[0] or 0) // FILE_TOKENS + 1
    order = [F.col("doc").asc_nulls_first(), F.xxhash64("ids")]
    table = _table(counts)
    records = (tokens.repartitionByRange(files, "doc").sortWithinPartitions(*order)
               .select(F.col("doc").cast("string").alias("doc"), "ids").mapInPandas(lambda b: _records(b, table, dtype), "record binary"))
    # The text writer copies the bytes of a string as they are and puts a newline behind each record.
    records.select(F.col("record").cast("string")).write.text(f"{path}/blocks")


def _documents(batches: Iterator[pd.DataFrame], table: Frequencies) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for data in batch.content:
            at, start, rows, part = 0, 0, [], 0
            while at < len(data):
                part, n = _RECORD.unpack_from(data, at)
                entries = np.frombuffer(data, _ENTRY, n, at + _RECORD.size)
                at += _RECORD.size + n * _ENTRY.itemsize
                ids = decode_block(data, table, at).astype("<u4")
                at += block_size(data, at) + 1
                pos = 0
                for doc, null, more, length in entries.tolist():
                    piece = ids[pos:pos + length].tobytes()
                    pos += length
                    if more:
                        rows[-1][3] += length
                        rows[-1][4] = zlib.crc32(piece, rows[-1][4])
                    else:
                        rows.append([None if null else doc, part, start, length, zlib.crc32(piece)])
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "part", "start", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document of an archive, decoded from its blocks.

    ``start`` counts the ids of all documents before it. Damaged blocks fail the read.
    """
    table = _table(spark.read.parquet(f"{path}/frequencies"))
    files = spark.read.format("binaryFile").load(f"{path}/blocks").where("length > 0").select("content")
    rows = saved(files.mapInPandas(lambda b: _documents(b, table), "doc_id long, part long, start long, n_tokens long, ids_crc32 long"), "decoded")
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(offsets, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
