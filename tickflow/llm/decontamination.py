"""Finds documents that contain passages of evaluation sets, with DataFrame functions only.

Texts are lower-cased (A-Z) and cut into words of ASCII letters, digits and all non-ASCII
characters. A benchmark item occurs where any window of its words does. A bit set over
the first and last words of all windows, of fixed size and sent along with the plan,
tells which places of a document are worth a look; those are then joined with the
windows themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.groups import saved

WINDOW_WORDS = 13
# Words of 64 bits in the bit set; full, it lets more places through but loses none.
BIT_WORDS = 1 << 14
_NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, _NOT_A_WORD), "")


def _bit(first: Column, last: Column, length: Column) -> Column:
    return F.pmod(F.xxhash64(first, last, length), F.lit(BIT_WORDS * 64))


def _window(of: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(of, start + 1, length), " ")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """``window, length, first, last, items``: every distinct window and the items that hold it.

    An item of fewer words than a window is one window; one without words has none.
    """
    length = F.least(F.size("w"), F.lit(size))
    return (benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where(F.size("w") > 0)
            .select("item", "w", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("w") - length)).alias("i"))
            .select("item", "length", _window(F.col("w"), F.col("i"), F.col("length")).alias("window"),
                    F.get("w", F.col("i")).alias("first"), F.get("w", F.col("i") + F.col("length") - 1).alias("last"))
            .groupBy("window", "length", "first", "last").agg(F.collect_set("item").alias("items")))


def _places(windows: DataFrame, of: Column) -> Column:
    """Array of ``(i, length, window)`` for the places of a document that the bit set lets through."""
    bit = _bit(F.col("first"), F.col("last"), F.col("length"))
    bits = dict(windows.select(bit.alias("b")).groupBy(F.shiftright("b", 6).alias("at"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("b") % 64).cast("int"))).alias("bits")).collect())
    # A cast of a constant is computed once, when the plan is made.
    table = F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(BIT_WORDS))), ",").cast("array<bigint>")
    lengths = [r[0] for r in windows.select("length").distinct().collect()]

    def found(n: int) -> Column:
        def is_set(i: Column) -> Column:
            b = _bit(F.get(of, i), F.get(of, i + F.lit(n - 1)), F.lit(n))
            return F.call_function("getbit", F.get(table, F.shiftright(b, 6).cast("int")), (b % 64).cast("int")) == 1
        starts = F.when(F.size(of) >= n, F.sequence(F.lit(0), F.size(of) - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(starts, is_set), lambda i: F.struct(i.alias("i"), F.lit(n).alias("length"), _window(of, i, F.lit(n)).alias("window")))

    if not lengths:
        return F.array().cast("array<struct<i:int,length:int,window:string>>")
    return F.concat(*[found(n) for n in sorted(lengths)])


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the sorted ``(i, length)`` spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(acc: Column, s: Column) -> Column:
        end = F.greatest(acc["end"], s["i"] + s["length"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], s["i"])).cast("bigint").alias("n"))
    return F.aggregate(F.array_sort(spans), start, add, lambda acc: acc["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", min_share: int = 20) -> DataFrame:
    """``id_col, text_sha256, n_words, n_hit, items, contaminated`` for every row of ``docs``.

    ``n_hit`` counts the words inside occurrences of a window and ``items`` the sorted ids
    of the items they belong to. A document is contaminated when at least one in
    ``min_share`` of its words is hit. A null text has no words; items without an id hit
    words but are not listed. Repeated rows are reported as often as they occur.
    """
    windows = saved(benchmark_windows(benchmark, item_col), "benchmark-windows")
    cut = docs.select(F.col(id_col).alias("_id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("text_sha256"),
                      F.monotonically_increasing_id().alias("_row"), words(F.col(text_col)).alias("_w"))
    places = cut.select("_id", "text_sha256", "_row", F.size("_w").cast("bigint").alias("n_words"),
                        F.explode_outer(_places(windows, F.col("_w"))).alias("_p"))
    # Documents without a place to look at are dealt evenly by a key that meets no window.
    key = F.coalesce("_p.window", F.concat(F.lit(" "), F.col("_row").cast("string")))
    found = (places.withColumn("window", key).join(windows.select("window", "items"), "window", "left")
             .groupBy("_row", "_id", "text_sha256", "n_words")
             .agg(F.collect_list(F.when(F.col("items").isNotNull(), F.struct("_p.i", "_p.length"))).alias("spans"),
                  F.collect_set("items").alias("items")))
    n_hit = _covered(F.col("spans"))
    return (found.select(F.col("_id").alias(id_col), "text_sha256", "n_words", n_hit.alias("n_hit"),
                         F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * min_share >= F.col("n_words"))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; see ``contamination``."""
    bad = saved(contamination(docs, benchmark, id_col, text_col).where("contaminated").select("text_sha256").distinct(), "contaminated")
    digest = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    return docs.join(bad, digest == bad["text_sha256"], "left_anti")
