"""JSON column expressions for tick objects.

Fields are parsed as STRING where only their text matters (a string's content, or the
JSON text of any other value) - the cheapest parse - and as VARIANT where the JSON type
matters: a VARIANT keeps a number distinguishable from numeric text, and JSON null from
a missing field. Everything here is a built-in Spark expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of a tick object that the analyses read.
TICK_FIELDS = ("id", "name", "current_price", "market_cap", "total_volume", "price_change_24h")

# The four metrics of the dashboard and the regression.
METRICS = ("current_price", "market_cap", "total_volume", "price_change_24h")

# Finite decimal text with optional surrounding white space: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent. "NaN", "1d", "n/a" and ""
# do not match.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant_schema(fields: Iterable[str]) -> str:
    """DDL of a struct whose fields are all VARIANT, for ``from_json``."""
    return ", ".join(f"`{f}` VARIANT" for f in fields)


def parse_fields(text: Column, fields: Iterable[str] = TICK_FIELDS, failfast: bool = False) -> Column:
    """Parse a JSON object into a struct of VARIANT fields.

    With ``failfast`` a value that is not valid JSON raises when the row is evaluated;
    otherwise such a value parses to null fields.
    """
    options = {"mode": "FAILFAST"} if failfast else {"mode": "PERMISSIVE"}
    return F.from_json(text, variant_schema(fields), options)


def variant_text(v: Column) -> Column:
    """Text of a JSON value: a string's content, a number's text, null for null or missing."""
    return v.cast("string")


def is_json_number(v: Column) -> Column:
    """True when the VARIANT holds a JSON number."""
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")


def json_number(v: Column) -> Column:
    """The value as DOUBLE when it is a JSON number, else null (numeric text gives null)."""
    return F.when(v.isNotNull() & is_json_number(v), v.cast("double"))


def decimal_text_to_double(text: Column) -> Column:
    """DOUBLE of text that, with surrounding white space removed, is a finite decimal number."""
    # The cast itself ignores surrounding white space; an exponent too large gives
    # infinity, which is not finite. The pattern already excludes NaN.
    d = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def numeric(v: Column) -> Column:
    """DOUBLE of a JSON number, or of a JSON string holding a finite decimal number.

    A number's text always matches the decimal pattern, so numbers and numeric strings
    share one rule; booleans, objects, arrays and other text give null.
    """
    return decimal_text_to_double(variant_text(v))


def exact_number_text(raw_json: Column, field: str, parsed_text: Column) -> Column:
    """Text of a field as written in the source JSON.

    The parser prints numbers in its own notation (``1.5E-6``); when the field holds a
    number, the digits written in the source are taken instead, provided they denote
    the same value. Strings, nulls and other values keep the parsed text.
    """
    pattern = '"' + field + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    raw = F.regexp_extract(raw_json, pattern, 1)
    same = (raw != "") & (raw.try_cast("double") == parsed_text.try_cast("double"))
    return F.when(same, raw).otherwise(parsed_text)


def single_line(text: Column) -> Column:
    """Put JSON text on one line; raw line breaks can only sit between tokens."""
    return F.regexp_replace(text, r"[\r\n]+", " ")


def json_array_elements(text: Column) -> Column:
    """ARRAY<VARIANT> of a JSON array text; null for anything that is not a JSON array.

    Each element is a VARIANT of its own, whose size limit then holds for elements and not
    for the whole text. The array is parsed as a field of an object with a field behind it,
    whose name depends on the text. Only if the text is one whole array does the object have
    exactly these two keys.
    """
    last = F.xxhash64(text).cast("string")
    json = F.concat(F.lit('{"array":'), text, F.lit(',"'), last, F.lit('":true}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.when(F.json_object_keys(json) == F.array(F.lit("array"), last), F.from_json(json, "array ARRAY<VARIANT>", strict)["array"])


def element_json(el: Column) -> Column:
    """JSON text of an array element; a JSON null element gives null."""
    return F.when(~F.is_variant_null(el), F.to_json(el))


def element_field(el: Column, field: str) -> Column:
    """A field of an element as VARIANT: JSON null stays a VARIANT null, missing is null."""
    return F.try_variant_get(el, f"$.{field}", "variant")
