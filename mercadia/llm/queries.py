"""The operators applied to the tables of a corpus folder.

Every function takes the session and a folder holding the tables as Parquet
and returns the operator's result over whole tables and whole texts.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadia.llm import (
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    personal_data,
    warc,
)
from mercadia.plans.storage import shared_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The training order of all documents under temperature mixing, one row per use of a document."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix_sources(documents)
    return mixed.select("doc_id", "mixed.*")


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    documents = _table(spark, folder, "documents")
    network = language_id.train_network(documents.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify_languages(documents, network)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return ngram_join.link_documents(_table(spark, folder, "documents"))


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_extraction.extract_main_text(_table(spark, folder, "pages"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives in the shared folder, and their records read back."""
    archive = f"{shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).drop("payload")


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "line_dedup.*", "text")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the fixed kinds and all places as text."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.FIXED],
        F.sha2(joined(F.col("fixed")), 256).alias("base_sha256"),
        joined(F.concat("fixed", "added")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and place of every piece of every document."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
