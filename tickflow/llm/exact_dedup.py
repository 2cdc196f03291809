"""Exact duplicates: texts that are equal character for character.

Copies are combined in three steps, each of which groups by the text itself next to its
SHA-256: inside a map task, inside a salted group, and over the winners of the salts. A
text that fills a third of the table reaches the last step as one row per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.groups import attach_groups, saved

SALTS = 16


def _text(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def _winners(keyed: DataFrame, first: list[Column], second: list[Column]) -> DataFrame:
    """One row per distinct ``_text``; a partial aggregation in each map task comes first."""
    salted = keyed.groupBy("_digest", "_text", "_salt").agg(*first)
    return salted.groupBy("_digest", "_text").agg(*second)


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``keep_id, group_size, kept, text_sha256``.

    The row with the largest id of each group of equal texts is kept. A null text counts
    as empty; a null id is smaller than any other. Rows that repeat both the id and the
    text of the kept row are marked kept as well (``deduplicate`` returns one of them).
    The four replace columns of the same name.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    keyed = docs.select(F.col(id_col).alias("_id"), _text(text_col).alias("_text")).select(
        "_id", "_text", F.sha2("_text", 256).alias("_digest"), F.pmod(F.hash("_id"), F.lit(SALTS)).alias("_salt"))
    groups = saved(
        _winners(keyed, [F.max("_id").alias("_id"), F.count(F.lit(1)).alias("_n")],
                 [F.max("_id").alias("keep_id"), F.sum("_n").alias("group_size")])
        .select(F.col("_digest").alias("text_sha256"), "keep_id", "group_size"), "text-groups")
    if groups.groupBy("text_sha256").count().where("count > 1").take(1):
        raise ValueError("two different texts share a SHA-256 digest")
    marked = attach_groups(docs.withColumn("text_sha256", F.sha2(_text(text_col), 256)),
                           groups, "text_sha256", "group_size")
    return marked.withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of ``docs`` per distinct text: the one with the largest id.

    Among rows with equal text and id, a hash of the whole row decides. Null and empty
    texts are one group.
    """
    rank = F.struct(F.col(id_col).alias("id"), F.xxhash64(*[F.col(c) for c in docs.columns]).alias("h"))
    others = [c for c in docs.columns if c != text_col]
    keyed = docs.select(
        _text(text_col).alias("_text"), rank.alias("_rank"),
        F.struct(F.col(text_col).isNull().alias("null"), F.struct(*others).alias("row")).alias("_row")).select(
        "*", F.sha2("_text", 256).alias("_digest"), F.pmod(F.col("_rank.h"), F.lit(SALTS)).alias("_salt"))
    best = [F.max_by("_row", "_rank").alias("_row"), F.max("_rank").alias("_rank")]
    won = _winners(keyed, best, best)
    text = F.when(~F.col("_row.null"), F.col("_text")).alias(text_col)
    return won.select(*[text if c == text_col else F.col("_row.row")[c].alias(c) for c in docs.columns])
