"""File datasets: versioned JSON outputs, JSON arrays, JSON lines and tab-separated text.

Replacing outputs are written as versions: each run writes a new ``version=...`` folder
below the dataset root and readers take the newest complete one. A failed or empty run
therefore never destroys the previous output, and nothing older is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.json import single_line

# Timestamps are written with microseconds and an explicit offset, so they read back exactly.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(root: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest complete version below ``root`` (one with ``_SUCCESS``), or None."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    names = []
    for status in fs.listStatus(hroot):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("version="):
            if fs.exists(p.suffix("/_SUCCESS")):
                names.append(p.toString())
    return max(names) if names else None


def write_json_version(df: DataFrame, root: str, keep_nulls: bool = True) -> tuple[str | None, int]:
    """Write ``df`` as JSON lines into a new version of ``root``.

    Nothing is written when ``df`` has no rows, so the previous version stays current.
    Returns the version path (or None) and the number of records written; the count is
    observed during the write rather than by a second pass.
    """
    if df.isEmpty():
        return None, 0
    path = new_version_path(root)
    obs = Observation("written")
    (df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists")
     .option("ignoreNullFields", str(not keep_nulls).lower())
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .json(path))
    return path, int(obs.get["n"])


def read_json_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current version of a JSON dataset read with a fixed schema (empty if none)."""
    path = current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_json_arrays(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Files that each hold one JSON array of objects, one row per element.

    A whole file is one record, so a file cannot be split across tasks; use
    :func:`tickflow.operators.records.explode_json_array` on a text column when element
    positions matter.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def write_json_lines(df: DataFrame, text_col: str, path: str) -> None:
    """Write one JSON text per line (JSON Lines)."""
    df.select(single_line(F.col(text_col)).alias("value")).write.mode("errorifexists").text(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines with a fixed schema, one row per line.

    Fields typed VARIANT keep their JSON type, so a number stays distinguishable from
    numeric text; fields typed STRING give a string's content or other values' JSON text.
    """
    return spark.read.text(path).select(F.from_json(F.col("value"), schema).alias("_j")).select("_j.*")


# Tab-separated text in the text format of database bulk loads: fields are separated by
# a tab, a null is written as \N, and a backslash, tab, line feed or carriage return
# inside a value is written as \\, \t, \n or \r. Every record is one line, and nulls,
# empty text and the text "None" stay distinct.
_NULL = "\\N"


def _escape(c: Column) -> Column:
    s = c.cast("string")
    for raw, esc in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        s = F.replace(s, F.lit(raw), F.lit(esc))
    return F.when(c.isNull(), F.lit(_NULL)).otherwise(s)


def _unescape(c: Column) -> Column:
    # Escaped backslashes first split the text; what remains are the t/n/r escapes.
    def piece(p: Column) -> Column:
        for raw, esc in (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            p = F.replace(p, F.lit(esc), F.lit(raw))
        return p

    parts = F.transform(F.split(c, r"\\\\"), piece)
    return F.when(c == F.lit(_NULL), F.lit(None)).otherwise(F.array_join(parts, "\\"))


def write_tsv(df: DataFrame, path: str) -> None:
    """Write every row as one tab-separated line without a header."""
    line = F.concat_ws("\t", *[_escape(F.col(c)) for c in df.columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read lines written by :func:`write_tsv` with a fixed schema (``name TYPE, ...``)."""
    fields = [f.strip().split() for f in schema.split(",")]
    parts = F.split(F.col("value"), "\t")
    cols = [_unescape(parts[i]).cast(t).alias(n) for i, (n, t) in enumerate(fields)]
    return spark.read.text(path).select(*cols)
