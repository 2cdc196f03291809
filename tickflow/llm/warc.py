"""Web pages in WARC archives that hold every payload once.

Headers are grouped by the SHA-256 of their payload; the first page of a group is written
as a response, the others as revisit records that refer to it. Everything runs in
DataFrame functions: Spark's text writer puts the blank lines behind each record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.groups import attach_groups, saved, spare_name

MIN_REVISIT_BYTES = 100
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                     min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``payload_bytes, payload_digest, record_type, refers_to``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the smallest id is the
    response; a null payload is empty. Pages that repeat its id as well are responses too,
    and pages without an id are larger than all others. The four replace columns of the same name.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    copies = spare_name(pages, "_copies")
    headers = pages.drop("refers_to").withColumn("payload_bytes", F.octet_length(payload).cast("bigint")).withColumn("payload_digest", F.sha2(payload, 256))
    groups = saved(headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                   .agg(F.min(id_col).alias("refers_to"), F.count(F.lit(1)).alias(copies)), "payloads")
    found = attach_groups(headers, groups.where(F.col(copies) > 1), "payload_digest", copies)
    revisit = F.col("refers_to").isNotNull() & ~F.col(id_col).eqNullSafe(F.col("refers_to"))
    return (found.withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(F.col("record_type") == "revisit", F.col("refers_to"))).drop(copies))


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))


def write_warc(records: DataFrame, path: str, id_col: str = "page_id", payload_col: str = "html", url_col: str = "url") -> None:
    """Writes resolved pages as gzip-compressed WARC 1.1 files to the new folder ``path``.

    The first header of each record carries a mark that is new for every archive, so a
    reader can cut the files at records whatever the payloads hold. The record id of a
    response follows from that mark, its page and its payload, so a revisit record names
    the original without a look at it; only rows that repeat both share a record id.
    """
    line_breaks, mark = r"[\r\n]+", uuid.uuid4().hex

    def record_id(page: Column) -> Column:
        digest = F.md5(F.concat_ws(" ", F.lit(mark), page.cast("string"), F.col("payload_digest")))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))
    is_revisit = F.col("record_type") == "revisit"
    body = F.when(is_revisit, F.lit("")).otherwise(F.coalesce(F.col(payload_col), F.lit("")))
    record = F.concat(
        F.lit(f"WARC/1.1\r\nArchive-Mark: {mark}"), _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.when(is_revisit, F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).otherwise(record_id(F.col(id_col)))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace(F.col(url_col), line_breaks, " ")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _header("Page-ID", F.col(id_col)), _header("Payload-Length", F.col("payload_bytes")),
        _header("WARC-Profile", F.when(is_revisit, _PROFILE)),
        _header("WARC-Refers-To", F.when(is_revisit, record_id(F.col("refers_to")))), _header("WARC-Refers-To-Page", F.col("refers_to")),
        F.lit("\r\nContent-Type: text/html"), _header("Content-Length", F.octet_length(body)), F.lit(_END), body)
    records.select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload`` of each record.

    For responses, length and digest are taken from the payload itself; a payload that does
    not have its declared length fails the read.
    """
    first = spark.read.option("lineSep", "\r\n").text(path).limit(2).collect()
    if len(first) < 2:
        return spark.createDataFrame([], "page_id string, url string, payload_bytes long, payload_digest string, "
                                         "record_type string, refers_to string, payload string")
    start = f"{first[0][0]}\r\n{first[1][0]}\r\n"
    raw = spark.read.option("lineSep", start).text(path).where("value <> ''")
    cut = F.instr("value", _END)
    raw = raw.select(F.concat(F.lit("\r\n"), F.substring("value", F.lit(1), cut - 1), F.lit("\r\n")).alias("head"),
                     F.substring("value", cut + len(_END), F.char_length("value") - cut - 2 * len(_END) + 1).alias("payload"))

    def value(name: str) -> Column:
        found = F.regexp_extract("head", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
        return F.when(F.contains("head", F.lit(f"\r\n{name}: ")), found)
    length = F.octet_length("payload").cast("bigint")
    checked = F.when(length == value("Content-Length").cast("bigint"), length).otherwise(
        F.raise_error(F.lit("a record does not have its declared length")).cast("bigint"))
    is_revisit = F.col("record_type") == "revisit"
    return (raw.withColumn("record_type", value("WARC-Type")).withColumn("_length", checked)
            .select(value("Page-ID").alias("page_id"), value("WARC-Target-URI").alias("url"),
                    F.when(is_revisit, value("Payload-Length").cast("bigint")).otherwise(F.col("_length")).alias("payload_bytes"),
                    F.when(is_revisit, F.substring(value("WARC-Payload-Digest"), 8, 64)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
                    "record_type", value("WARC-Refers-To-Page").alias("refers_to"), "payload"))
