"""Record-level operators: JSON arrays to rows, validation, decoding and cleaning.

All are projections, filters or generators, so they run inside one stage and accept
streaming DataFrames as well as batch ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import json as J


def explode_json_array(df: DataFrame, text_col: str, keep: Sequence[str] = (), element: str = "el") -> DataFrame:
    """One row per element of a JSON-array text column, with its 0-based ``pos``.

    A value that is not a JSON array (null, HTML, an error object, cut-off text) and the
    empty array give no rows. ``element`` is the element as VARIANT.
    """
    return df.select(*keep, F.posexplode(J.json_array_elements(F.col(text_col))).alias("pos", element))


def with_raw(df: DataFrame, element: str = "el", out: str = "raw") -> DataFrame:
    """Add the element's JSON text; a JSON null element gives null."""
    return df.withColumn(out, J.element_json(F.col(element)))


def has_key(el: Column, key: str = "id") -> Column:
    """True when the element is a JSON object holding ``key``, whatever its value."""
    return J.element_field(el, key).isNotNull()


def validate_elements(df: DataFrame, element: str = "el", required: str = "id") -> DataFrame:
    """Add ``is_valid`` and ``reason``: valid elements are JSON objects that have ``required``.

    A null value for the key is still valid. ``reason`` is null for valid elements.
    """
    el = F.col(element)
    valid = has_key(el, required)
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(el.isNull() | F.is_variant_null(el), F.lit("null element"))
        .when(~F.schema_of_variant(el).startswith("OBJECT"), F.lit("not an object"))
        .otherwise(F.lit(f"object without {required}"))
    )
    return df.withColumn("is_valid", F.coalesce(valid, F.lit(False))).withColumn("reason", reason)


def element_key_text(el: Column, key: str = "id") -> Column:
    """Message key of an element: the key's text, or the text None when it is JSON null."""
    v = J.element_field(el, key)
    return F.when(F.is_variant_null(v), F.lit("None")).otherwise(J.variant_text(v))


def decode_utf8(col: Column) -> Column:
    """Strict UTF-8 decoding of bytes: invalid input raises instead of being replaced."""
    return F.validate_utf8(col.cast("string"))


def text_fields(fields) -> str:
    """DDL of a struct of STRING fields: a JSON string gives its content, other values their JSON text."""
    return ", ".join(f"`{f}` STRING" for f in fields)


def decode_ticks(messages: DataFrame, failfast: bool = True, exact_numbers: bool = True) -> DataFrame:
    """Decode topic messages into the tick fields the analyses read, as text.

    Keeps ``topic, partition, offset, timestamp``, the key as text and the value text
    ``record``, and adds ``id``, ``name`` and the four metrics: a JSON string's content, a
    number's text (as written in the source with ``exact_numbers``), null for JSON null
    or a missing field. With ``failfast`` a value that is not valid UTF-8 JSON fails the
    job.
    """
    record = decode_utf8(F.col("value")) if failfast else F.col("value").cast("string")
    mode = {"mode": "FAILFAST"} if failfast else {"mode": "PERMISSIVE"}
    df = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        record.alias("record"),
    ).withColumn("_t", F.from_json(F.col("record"), text_fields(J.TICK_FIELDS), mode))
    cols = [F.col(c) for c in ("topic", "partition", "offset", "timestamp", "key", "record")]
    for f in J.TICK_FIELDS:
        text = F.col("_t")[f]
        if exact_numbers and f in J.METRICS:
            text = J.exact_number_text(F.col("record"), f, text)
        cols.append(text.alias(f))
    return df.select(*cols)


def clean_metrics(ticks: DataFrame, label: str = "name", metrics: Sequence[str] = J.METRICS,
                  keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Dashboard cleaning of decoded ticks (text fields, as :func:`decode_ticks` gives them).

    Keeps rows whose ``label`` is present and not null and whose metrics are all
    numeric - a JSON number, or a string that without surrounding white space is a
    finite decimal number; a number's text always passes that rule - and returns the
    metrics as DOUBLE.
    """
    # Behind a generator the filter reads finished values; it would repeat the JSON parse otherwise.
    row = F.struct(F.col(label), *[J.decimal_text_to_double(F.col(m)).alias(m) for m in metrics])
    out = ticks.select(*keep, F.inline(F.array(row)))
    cond = F.col(label).isNotNull()
    for m in metrics:
        cond = cond & F.col(m).isNotNull()
    return out.where(cond)


def select_complete(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project ``keep`` and ``cols`` and drop rows with a null or NaN in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.select(*keep, *cols).where(cond)
