"""The corpus jobs as functions of a session and a folder of tables.

Each reads whole tables ``<folder>/<name>.parquet`` and returns its full result.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.llm import bpe, embedding_graph, licences, main_text, mixing, passages, phrases, quality_rules, simhash, token_files, toxicity, warc
from monthwise.session import cut_lineage, work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules (as bits) and verdict of every document.

    ``base_failed`` covers documents of fewer than 20 words and those that mostly repeat themselves; ``kept`` also
    asks for few symbols, capitals and repeated lines, and for words of usual length.
    """
    ledger = quality_rules.ledger(_table(spark, data_dir, "documents"))
    return ledger.withColumn("base_failed", ~quality_rules.passes(quality_rules.BASE)).withColumn("kept", quality_rules.passes(quality_rules.CURRENT))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and decision of every document for a flatter mix of sources, languages and topics."""
    return mixing.mixture(_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web archive records of every page, written below the working folder and read back."""
    folder = work_path(spark, "archives", uuid.uuid4().hex)
    written = cut_lineage(warc.write_archives(warc.page_records(_table(spark, data_dir, "pages")), folder))
    records = warc.read_archives(written.repartition(max(1, written.count())))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("bigint")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
        "target_uri", "problem",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    docs = _table(spark, data_dir, "documents")
    return licences.licence_statements(docs, licences.fit(docs))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page, without menus, notices, adverts and the like."""
    return main_text.extracted(_table(spark, data_dir, "pages"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return embedding_graph.near_duplicates(_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with another one, and where."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, by a model fitted on the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.severity(docs, toxicity.fit(docs, _table(spark, data_dir, "labels")))


def tokenizer_spec(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every row of ``docs``."""
    return bpe.encoded(docs, spec, decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests."""
    return token_digests(_table(spark, data_dir, "documents"), tokenizer_spec())


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the training sequences, as read back from their files."""
    folder = work_path(spark, "sequences", uuid.uuid4().hex)
    files = token_files.write_sequences(_table(spark, data_dir, "documents"), tokenizer_spec(name="byte_bpe_50k.json"), folder)
    return token_files.read_documents(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language, of phrases found 100 times or more."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
