"""Licence notices found by comparing passages with templates, with DataFrame functions only.

A text is the row of its pairs of neighbouring lower-case words (bigrams). A passage is
compared with a template by the Dice coefficient of their sets of bigrams. The best
passage begins and ends where a run of the template's bigrams does, so those are the only
places to try. Texts that lack too many of a template's bigrams are not searched for it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.groups import spare_name

MIN_DICE = 0.8

# Public wordings of licence notices, by SPDX identifier; full texts lie in license_texts.
_GNU = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format(":", "General", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GNU.format(";", "General", "2")],
    "LGPL-3.0": [_GNU.format(":", "Lesser General", "3")],
    "LGPL-2.1": [_GNU.format(";", "Lesser General", "2.1").replace("program", "library")],
    "AGPL-3.0": [_GNU.format(":", "Affero General", "3")],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "ISC": ["Licensed under the ISC License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
}


def all_templates() -> dict[str, list[str]]:
    """``TEMPLATES`` and the full licence texts."""
    out = {name: list(texts) for name, texts in TEMPLATES.items()}
    folder = os.path.join(os.path.dirname(os.path.abspath(__file__)), "license_texts")
    for file in sorted(os.listdir(folder)):
        with open(os.path.join(folder, file), encoding="utf-8") as f:
            out.setdefault(file.removesuffix(".txt"), []).append(f.read())
    return out


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _bigrams(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words, in order."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return _let(words, lambda w: F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, c: F.xxhash64(a, c)))


def _known(spark: SparkSession, templates: dict[str, list[str]]) -> Column:
    """Array of ``(license, length, keys)``: a template's number of bigrams, and its distinct ones."""
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    table = spark.createDataFrame(rows, "license string, text string").select("license", _bigrams(F.col("text")).alias("b")).collect()
    return F.array(*[F.struct(F.lit(r.license).alias("license"), F.lit(len(r.b)).alias("length"),
                              F.split(F.lit(" ".join(map(str, sorted(set(r.b))))), " ").cast("array<bigint>").alias("keys"))
                     for r in table if r.b]).cast("array<struct<license:string,length:int,keys:array<bigint>>>")


def _earlier(bigrams: Column) -> Column:
    """For every bigram the position where it occurred last, -1 for none."""
    def before(s: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            last = F.get(s, i - 1)
            return F.struct(x["at"].alias("at"), F.when(last["key"] == x["key"], last["at"]).otherwise(-1).alias("last"))
        return F.sort_array(F.transform(s, one))["last"]
    return _let(F.sort_array(F.transform(bigrams, lambda b, i: F.struct(b.alias("key"), i.alias("at")))), before)


def _best_passage(bigrams: Column, earlier: Column, t: Column, least: float, most: float) -> Column:
    """Highest Dice coefficient of a template and any passage of up to ``most`` times its length."""
    size, span = F.size(t["keys"]), F.ceil(t["length"] * most).cast("int")
    step = F.ceil(span / 4).cast("int")

    def search(rows: Column) -> Column:
        def from_start(start: Column) -> Column:
            def grow(a: Column, r: Column) -> Column:
                new = r["last"] < start
                shared, both = a["shared"] + (new & r["hit"]).cast("int"), a["both"] + new.cast("int")
                return F.struct(shared.alias("shared"), both.alias("both"), F.greatest(a["dice"], 2 * shared / both).alias("dice"))
            first = F.struct(F.lit(0).alias("shared"), size.alias("both"), F.lit(0.0).alias("dice"))
            return F.aggregate(F.slice(rows, start + 1, span), first, grow, lambda a: a["dice"])

        def starts(at: Column) -> Column:
            # No passage that begins in this stretch can match if all of them together lack too much.
            enough = F.size(F.array_intersect(F.slice(bigrams, at + 1, span + step), t["keys"])) >= least * size
            places = F.sequence(at, F.least(at + step, F.size(bigrams)) - 1)
            return F.when(enough, F.filter(places, lambda i: F.get(rows, i)["hit"] & ~F.coalesce(F.get(rows, i - 1)["hit"], F.lit(False)))).otherwise(
                F.array().cast("array<int>"))
        stretches = F.sequence(F.lit(0), F.size(bigrams) - 1, step)
        return F.array_max(F.transform(F.flatten(F.transform(stretches, starts)), from_start))
    hits = F.zip_with(bigrams, earlier, lambda b, e: F.struct(e.alias("last"), F.array_contains(t["keys"], b).alias("hit")))
    return _let(hits, search)


def scan_licenses(docs: DataFrame, text_col: str = "text", templates: dict[str, list[str]] | None = None,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """``docs`` with ``licenses``: ``(license, dice)`` of each licence found, best match first.

    A notice may stand anywhere in a text. Of several matches with one licence the best
    counts; equal ones are ordered by name. Licences share much of their wording, so a further
    licence is listed only if most of what sets it apart from the better matches is there too. Null texts and texts without a notice have an
    empty array. Repeated bigrams of a passage count once. Passages of many more words than
    their template, but few distinct bigrams, are found as lines, paragraphs or whole texts.
    """
    templates = all_templates() if templates is None else templates
    least, most = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    text = F.coalesce(F.col(text_col), F.lit(""))
    bigrams, near, found = (spare_name(docs, n) for n in ("_bigrams", "_near", "_found"))
    b = F.col(bigrams)
    close = F.filter(_known(docs.sparkSession, templates), lambda t: (F.size(b) >= least * F.size(t["keys"])) & (
        F.size(F.array_intersect(t["keys"], b)) >= least * F.size(t["keys"])))
    parts = F.transform(F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, "\n\\s*\n"), F.array(text))),
                        lambda p: F.array_distinct(_bigrams(p)))

    def matches(earlier: Column, parts: Column) -> Column:
        def one(t: Column) -> Column:
            whole = F.transform(parts, lambda p: 2 * F.size(F.array_intersect(p, t["keys"])) / (F.size(p) + F.size(t["keys"])))
            dice = F.greatest(_best_passage(b, earlier, t, least, most), F.array_max(whole))
            return F.struct((-dice).alias("d"), t["license"].alias("license"), t["keys"].alias("keys"))
        return F.array_sort(F.filter(F.transform(F.col(near), one), lambda m: m["d"] <= -min_dice))
    none = F.array().cast("array<struct<d:double,license:string,keys:array<bigint>>>")
    searched = F.when(F.size(near) > 0, _let(_earlier(b), lambda e: _let(parts, lambda p: matches(e, p)))).otherwise(none)

    def add(held: Column, m: Column) -> Column:
        """Adds a match to ``held (keys, licenses)`` unless better ones explain it."""
        def judge(own: Column) -> Column:
            again = F.exists(held["licenses"], lambda x: x["license"] == m["license"])
            shown = (F.size(own) > 0) & (F.size(F.array_intersect(own, b)) >= least * F.size(own))
            entry = F.array(F.struct(m["license"].alias("license"), F.abs(m["d"]).alias("dice")))
            return F.struct(F.when(again | shown, F.array_union(held["keys"], m["keys"])).otherwise(held["keys"]).alias("keys"),
                            F.when(shown & ~again, F.concat(held["licenses"], entry)).otherwise(held["licenses"]).alias("licenses"))
        return _let(F.array_except(m["keys"], held["keys"]), judge)
    start = F.struct(F.array().cast("array<bigint>").alias("keys"), F.array().cast("array<struct<license:string,dice:double>>").alias("licenses"))
    best = F.aggregate(found, start, add, lambda held: held["licenses"])
    return (docs.withColumn(bigrams, _bigrams(text)).withColumn(near, close).withColumn(found, searched)
            .withColumn("licenses", best).drop(bigrams, near, found))
