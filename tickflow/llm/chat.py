"""Reply trees turned into conversations for training.

Self-joins double the distance each node looks up the tree, so a tree of any depth takes
a logarithmic number of rounds. The best-scored branches of each tree are laid out as
root-to-leaf paths, and each path is formatted as one conversation.

A turn reads ``<|role|>``, a newline, the text, ``</s>`` and a newline. Control strings
of this and other common templates inside roles and texts are broken up by a backslash
behind their first character; backslashes are doubled, so the texts can be restored.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.groups import saved, with_results

_CONTROL = re.compile(r"<(?=/?s>|\||</?SYS>>)|\|(?=>)|\[(?=/?INST\])")
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.DOTALL)
TURNS = "array<struct<role:string,text:string>>"


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation and the ``(start, end)`` of each assistant text in it: the loss mask."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role or '')}|>\n", escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts.append(f"{head}{body}</s>\n")
        at += len(parts[-1])
    return "".join(parts), spans


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(conversation)]


def best_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """``(leaf, node, distance)`` for the nodes of the best root-to-leaf paths of each tree.

    ``nodes`` has ``node`` (unique), ``parent`` and ``score``. A path scores the sum over
    its nodes, null counting 0; ties go to the smaller leaf. A parent that is not in the
    table makes its child a root. Nodes that form a circle raise an error.
    """
    known = nodes.select(F.col("node").alias("parent"))
    linked = (nodes.where("parent is not null").join(known, "parent", "left_semi").select("node", F.col("parent").alias("up")))
    state = saved(nodes.select("node", F.coalesce("score", F.lit(0)).cast("double").alias("total")).join(linked, "node", "left")
                  .select("node", "up", F.col("node").alias("top"), "total"), "reply-steps")
    steps, limit = [state], nodes.count().bit_length() + 1
    while steps[-1].where("up is not null").take(1):
        if len(steps) > limit:
            raise ValueError("replies form a circle")
        above = steps[-1].select(F.col("node").alias("up"), F.col("up").alias("up2"), F.col("top").alias("top2"), F.col("total").alias("total2"))
        steps.append(saved(steps[-1].join(above, "up", "left").select(
            "node", F.col("up2").alias("up"), F.coalesce("top2", "top").alias("top"),
            (F.col("total") + F.coalesce("total2", F.lit(0.0))).alias("total")), "reply-steps"))
    leaves = steps[-1].join(linked.select(F.col("up").alias("node")), "node", "left_anti")
    rank = F.row_number().over(Window.partitionBy("top").orderBy(F.desc("total"), "node"))
    paths = saved(leaves.withColumn("_rank", rank).where(F.col("_rank") <= branches)
                  .select(F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("distance")), "reply-paths")
    for k in range(len(steps) - 2, -1, -1):
        higher = (paths.join(steps[k].where("up is not null").select("node", "up"), "node")
                  .select("leaf", F.col("up").alias("node"), F.col("distance") + (1 << k)))
        paths = saved(paths.union(higher), "reply-paths")
    return paths


def format_trees(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """``leaf, conversation, loss_spans``: one formatted conversation per chosen path.

    ``nodes`` has ``node, parent, score, role, text``; see ``best_paths``. Null roles and
    texts count as empty.
    """
    @F.pandas_udf("conversation string, loss_spans array<struct<start:int,end:int>>")
    def formatted(turns: pd.Series) -> pd.DataFrame:
        found = [format_turns([(t["role"], t["text"]) for t in x]) for x in turns]
        return pd.DataFrame({"conversation": [c for c, _ in found],
                             "loss_spans": [[{"start": a, "end": b} for a, b in s] for _, s in found]})
    turns = (best_paths(nodes.select("node", "parent", "score"), branches).join(nodes.select("node", "role", "text"), "node")
             .groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("place"), "role", "text"))).alias("turns")))
    return turns.withColumn("_f", formatted("turns")).select("leaf", "_f.*")


def read_turns(conversations: DataFrame) -> DataFrame:
    """``conversations`` with ``turns`` and ``loss_texts``, restored from the formatted text.

    The two replace columns of the same name.
    """
    @F.pandas_udf(f"turns {TURNS}, loss_texts array<string>")
    def parsed(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"turns": [[{"role": r, "text": t} for r, t in parse_turns(c)] for c in texts],
                             "loss_texts": [[unescape(c[s["start"]:s["end"]]) for s in x] for c, x in zip(texts, spans)]})
    return with_results(conversations, parsed("conversation", "loss_spans"), ["turns", "loss_texts"])
