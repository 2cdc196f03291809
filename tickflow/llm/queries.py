"""The operators applied to whole tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm import decontamination, exact_dedup, jaccard, language, licenses, packing, simhash, token_archive, toxicity, warc
from tickflow.session import fresh_dir
from tickflow.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which of the group is kept."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicate_components(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of documents that share at least 80 % of their five-word shingles."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to an archive and reports what it decodes to."""
    path = fresh_dir(spark, "token-archive")
    token_archive.write_token_archive(read_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_archive.read_token_archive(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document, or piece of one, in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=0).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from all learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model learned from the labelled documents that are not held out."""
    return toxicity.train(documents.where(~held_out()), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic words of every document."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity_model(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of passages of benchmark items, and of which."""
    found = decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out()))
    return language.identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC files that hold each payload once, and reads the records back."""
    path = fresh_dir(spark, "warc")
    warc.write_warc(warc.resolve_revisits(read_table(spark, data_dir, "pages")), path)
    return warc.read_warc(spark, path).select(
        F.col("page_id").cast("bigint"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("bigint"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document; ``license`` is the best match, null without any."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.get("licenses.license", F.lit(0)).alias("license"), F.get("licenses.dice", F.lit(0)).alias("dice"), "licenses")
