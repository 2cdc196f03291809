"""Cheapest repair of conversations whose turns are missing, repeated, cut off or out of turn.

A repaired conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn. To find the cheapest edits, every turn becomes one of a few symbols
by its role and fault. Re-Pair turns the pairs of symbols that are frequent across all
conversations into rules of a grammar. A turn's edits form a transfer matrix: the least cost, and
the edits that reach it, from each state of a conversation to each other one. A rule's
matrix is the min-plus product of its parts' and serves every conversation that uses it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.groups import saved

MAX_RULES = 256
RULES_PER_ROUND = 32
# Turn numbers that are brought together at once; a conversation may have any number of them.
SEGMENT_TURNS = 4096
_FIRST_RULE = 0xE000  # private characters stand for rules

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_COMPLETE = (0, 3)

# A rope spells a string: it is a string, or a tuple of two ropes and the length.
Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[2]


def _joined(a: Rope, b: Rope) -> Rope:
    return (a, b, _length(a) + _length(b)) if a and b else a or b


def spell(rope: Rope) -> str:
    out, rest = [], [rope]
    while rest:
        x = rest.pop()
        if isinstance(x, str):
            out.append(x)
        else:
            rest += (x[1], x[0])
    return "".join(out)


def _before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` spells a string that sorts before that of ``b``; parts they share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) and _length(x) >= _length(y):
            left += (x[1], x[0])
            right.append(y)
        elif isinstance(y, tuple):
            right += (y[1], y[0])
            left.append(x)
        elif isinstance(x, tuple):
            left += (x[1], x[0])
            right.append(y)
        else:
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x[:n] < y[:n]
            left += [x[n:]] if x[n:] else []
            right += [y[n:]] if y[n:] else []
    return not left and bool(right)


def _offer(m: Matrix, at: tuple[int, int], cost: int, edits: Rope) -> None:
    """Equal costs over the same turns never come from edits of which one begins the other: an insertion costs."""
    held = m.get(at)
    if held is None or cost < held[0] or cost == held[0] and _before(edits, held[1]):
        m[at] = cost, edits


def times(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the edits of ``a``, then those of ``b``."""
    out: Matrix = {}
    for (i, k), (cost, edits) in a.items():
        for (k2, j), (more, then) in b.items():
            if k == k2:
                _offer(out, (i, j), cost + more, _joined(edits, then))
    return out


def _insertions() -> Matrix:
    step = {(i, j): (INSERT_COST, INSERT) for (i, role), j in _NEXT.items() if role != "s"}
    none = {(i, i): (0, "") for i in range(4)}
    once = none | {at: x for at, x in step.items() if at not in none}
    return times(once, once)


def _turn_matrix(symbol: str) -> Matrix:
    """Edits of one turn, after any insertions: see ``_symbol`` for the letters."""
    m: Matrix = {(i, i): (DELETE_COST, DELETE) for i in range(4)}
    if symbol != "x":
        extra = TRUNCATED_COST if symbol.isupper() else 0
        for (i, role), j in _NEXT.items():
            if role == symbol.lower():
                _offer(m, (i, j), extra, KEEP)
            elif role != "s":
                _offer(m, (i, j), extra + REROLE_COST, REROLE)
    return times(_insertions(), m)


@lru_cache(maxsize=4)
def _matrices(rules: tuple[str, ...]) -> dict[str, Matrix]:
    """One matrix per symbol and rule; a rule's parts come before it."""
    found = {s: _turn_matrix(s) for s in "xsuaoSUAO"}
    for i, (left, right) in enumerate(rules):
        found[chr(_FIRST_RULE + i)] = times(found[left], found[right])
    return found


@lru_cache(maxsize=100_000)
def _packed(symbols: str, rules: tuple[str, ...]) -> str:
    for i, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(_FIRST_RULE + i))
    return symbols


@lru_cache(maxsize=100_000)
def cheapest_edits(segments: tuple[str, ...], rules: tuple[str, ...] = ()) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones, the first in ASCII order."""
    matrices, at = _matrices(rules), {(0, 0): (0, "")}
    for segment in segments:
        for symbol in _packed(segment, rules):
            at = times(at, matrices[symbol])
    ends, best = times(at, _insertions()), {}
    for state in _COMPLETE:
        if (0, state) in ends:
            _offer(best, (0, 0), *ends[0, state])
    return best[0, 0][0], spell(best[0, 0][1])


def learn_rules(sequences: DataFrame, max_rules: int = MAX_RULES) -> tuple[str, ...]:
    """Re-Pair over ``sequences (symbols, n)``: pairs in the order in which they become rules.

    Each round replaces the most frequent pairs that do not compete for a symbol, until no
    pair occurs twice. The number of rules is bounded; what they leave is read symbol by symbol.
    """
    rules: list[str] = []
    work = sequences.select("symbols", "n")
    letters = F.split("symbols", "")
    pairs = F.zip_with(letters, F.slice(letters, F.lit(2), F.greatest(F.size(letters) - 1, F.lit(0))), lambda a, b: F.concat(a, b))
    while len(rules) < max_rules:
        counts = (work.where("length(symbols) > 1").select(F.explode(pairs).alias("pair"), "n").dropna()
                  .groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1 and length(pair) = 2"))
        firsts, seconds, new = set(), set(), []
        for (pair, _) in counts.orderBy(F.desc("n"), "pair").limit(RULES_PER_ROUND).collect():
            if len(rules) + len(new) < max_rules and pair[0] not in seconds and pair[1] not in firsts:
                firsts.add(pair[0])
                seconds.add(pair[1])
                new.append(pair)
        if not new:
            break
        packed = F.col("symbols")
        for pair in new:
            packed = F.replace(packed, F.lit(pair), F.lit(chr(_FIRST_RULE + len(rules))))
            rules.append(pair)
        work = saved(work.select(packed.alias("symbols"), "n"), "packed-sequences")
    return tuple(rules)


def _symbol() -> Column:
    """``x`` for a turn that must go, else the initial of its role, ``o`` for others; upper case if cut off."""
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise(F.lit("o"))
    return (F.when(F.col("fault").isin("blank", "duplicate"), "x")
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))


def mark_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, copy, fault``: the first fault of every turn, or null.

    ``blank``: nothing but white space. ``duplicate``: role and text occurred earlier in
    the conversation; ``copy`` counts them. ``truncated``: does not end in ``.``, ``!`` or ``?``.
    Null roles and texts count as one space.
    """
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text"))
    end = F.substring(F.rtrim(F.translate("text", "\t\n\v\f\r", "     ")), -1, 1)
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    return rows.withColumn("copy", copy).withColumn(
        "fault", F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))


def _spelled_out(batches: Iterator[pa.RecordBatch], out: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Reads each conversation's plan, then its turns, and emits the plan with the repaired text's digest."""
    done, plan, digest, edits, last, before, empty = [], None, None, iter(()), "", None, True

    def add(role: str, text: str) -> None:
        nonlocal last, empty
        digest.update((("" if empty else "\n") + f"{role}:{text}").encode("utf-8", "replace"))
        last, empty = role[:1], False

    def other() -> str:
        return "assistant" if last == "u" else "user"

    def next_edit() -> str | None:
        for edit in edits:
            if edit != INSERT:
                return edit
            add(other(), "")
        return None

    def finish() -> None:
        if plan is not None:
            next_edit()
            done.append(plan | {"repaired_sha256": digest.hexdigest()})

    for batch in batches:
        for row in batch.to_pylist():
            if row["is_plan"]:
                finish()
                plan, digest, edits = {n: row[n] for n in out.names if n in row} | {"illegal": 0}, hashlib.sha256(), iter(row["audit"])
                last, before, empty = "", None, True
                continue
            plan["illegal"] += before is not None and before + row["role"][:1] not in ("su", "ua", "au")
            before = row["role"][:1]
            edit = next_edit()
            if edit != DELETE:
                add(row["role"] if edit == KEEP else other(), row["text"])
        yield pa.RecordBatch.from_pylist(done, out)
        done.clear()
    finish()
    yield pa.RecordBatch.from_pylist(done, out)


def repair_conversations(conversations: DataFrame, ids: DataFrame | None = None, max_rules: int = MAX_RULES) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``conversations`` has ``conv_id, turn, role, text``; turns are taken in the order of
    ``turn`` (nulls first), then role and text. Edits: keep a turn (``K``, free), make it a
    user's or assistant's (``R``, 1), delete it (``D``, 2; blank and duplicate turns must go),
    insert an empty user's or assistant's turn (``I``, 5). A truncated turn that stays costs 5.

    Columns: ``conv_id``; ``gaps``, the missing turn numbers; the numbers of ``blank``,
    ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours; ``cost``; ``audit``, the
    edits in order, the first in ASCII order of equally cheap ones; ``repaired_sha256`` of
    the repaired ``role:text`` lines. Conversations of ``ids (conv_id)`` without any turn have
    zeros, no edits and the digest of an empty text. A null ``conv_id`` is one conversation.

    Only the digest needs a conversation's texts in one task; they pass through it one by one.
    """
    turns = saved(mark_faults(conversations), "marked-turns")
    place = F.struct("turn", "role", "text", "copy", _symbol().alias("symbol"))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = ["blank", "duplicate", "truncated"]
    segments = saved(
        turns.groupBy("conv_id", F.floor(F.col("turn") / SEGMENT_TURNS).alias("segment")).agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(place)), lambda x: x["symbol"]), "").alias("symbols"),
            F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("numbers"), *map(count, faults)),
        "segments")
    rules = learn_rules(saved(segments.groupBy("symbols").agg(F.count(F.lit(1)).alias("n")), "sequences"), max_rules)
    if ids is not None:
        segments = segments.unionByName(ids.select("conv_id").distinct(), allowMissingColumns=True)

    @F.pandas_udf("cost long, audit string")
    def edits(sequences: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(tuple(s), rules) for s in sequences], columns=["cost", "audit"])

    parts = F.sort_array(F.collect_list(F.when(F.col("symbols").isNotNull(), F.struct("segment", "symbols"))))
    sums = [F.coalesce(F.sum(f), F.lit(0)).alias(f) for f in faults]
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps")
    plans = (segments.groupBy("conv_id").agg(gaps, *sums, F.transform(parts, lambda x: x["symbols"]).alias("sequence"))
             .withColumn("_edits", edits("sequence")).select("conv_id", "gaps", *faults, "_edits.*", F.lit(True).alias("is_plan")))
    both = plans.unionByName(turns.select("conv_id", "turn", "role", "text", "copy", F.lit(False).alias("is_plan")), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("is_plan"), "turn", "role", "text", "copy")
    schema = plans.select("conv_id", "gaps", *faults, F.lit(0).cast("long").alias("illegal"), "cost", "audit",
                          F.lit("").alias("repaired_sha256")).schema
    names = {f.name: f.dataType.simpleString() for f in schema}
    key = pa.string() if names["conv_id"] == "string" else pa.int64()
    out = pa.schema([("conv_id", key), *[(n, pa.string() if t == "string" else pa.int64()) for n, t in names.items() if n != "conv_id"]])
    return ordered.mapInArrow(lambda batches: _spelled_out(batches, out), ", ".join(f"`{n}` {t}" for n, t in names.items()))
