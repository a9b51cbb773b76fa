"""Corpus jobs over the stored tables in ``folder``, each returning a digest per row."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlens.llm import (
    exact,
    mixing,
    order_minhash,
    packing,
    secrets,
    simhash,
    token_files,
    toxicity,
    warc,
    wordpiece,
)
from tremorlens.llm.scratch import small_batches
from tremorlens.session import run_folder
from tremorlens.sources.tables import read_table, spread


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file, below ``folder`` or ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    small_batches(spark)
    return spread(read_table(spark, folder, "documents").select("doc_id", "text", "source"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: SimHash fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        "component_id")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per piece of a training sequence: where it comes from, where it goes, checksum of its ids."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json", tokenizers)).read_text()
    return packing.pack(_documents(spark, folder), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "context", "step")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which of the equal texts stays, and a digest of the text without space."""
    return exact.exact_groups(_documents(spark, folder), digests=True).withColumnRenamed(
        "digest", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    return mixing.mix(_documents(spark, folder), read_table(spark, folder, "labels")).drop("draw")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files, read them back and report each record."""
    small_batches(spark)
    target = run_folder(spark, "warc")
    warc.write_archive(spread(read_table(spark, folder, "pages").select("page_id", "url", "html")), target)
    return warc.read_archive(spark, target, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: words, and tokens by greedy longest match."""
    vocabulary = wordpiece.read_vocabulary(tokenizer_file("piece_bpe_32k.model", tokenizers))
    return wordpiece.count_tokens(_documents(spark, folder), vocabulary)


def token_archive(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as files of token ids, read them back and report each document."""
    tokenizer = Path(tokenizer_file("word_bpe_49k.json", tokenizers)).read_text()
    target = run_folder(spark, "token-files")
    token_files.write_tokens(_documents(spark, folder), target, tokenizer)
    return token_files.read_tokens(spark, target, F.crc32).withColumnRenamed("ids", "ids_crc32")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: order-sensitive fingerprints of its text and an edited copy, and their likeness."""
    return order_minhash.compare_neighbours(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: toxicity score and decision, by a model that never saw the held-out labels."""
    docs, held_out = _documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets each rule finds, a digest of these, and all spans."""
    def count(kind: str) -> Column:
        return F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(_documents(spark, folder)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2("base", 256).alias("base_sha256"), "spans")
