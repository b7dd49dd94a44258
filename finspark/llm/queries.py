"""Corpus jobs over the landed tables: each is ``job(spark, data_dir)``."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm import (byte_bpe, decontamination, exact_dedup, line_dedup, quality, simhash,
                          substring_dedup, toxicity, url_filter)
from finspark.session import ship_package

#: Host, path and action of each rule.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Stable fold of a document by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def corpus_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 words that occur elsewhere are gone.

    One row per document: ``doc_id, n_words, n_removed`` and ``kept_sha256``,
    the digest of the kept words joined by single spaces.
    """
    passages = substring_dedup.repeated_passages(_table(spark, data_dir, "documents"))
    return substring_dedup.remove_spans(passages).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items: ``doc_id, item_id, agreement, n_hits``."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two folds of three.

    ``doc_id, held_out, score, predicted`` and ``evidence``, the ids of the
    nearest labelled examples.
    """
    docs, held_out = _table(spark, data_dir, "documents"), _fold(3) == 1
    examples = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), examples).alias("p"))
            .select("doc_id", "held_out", "p.score", (F.col("p.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                    "p.evidence"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier one up to one word: ``doc_id, line_no, first_doc_id, first_line_no``."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both.

    ``doc_id, n_tokens, ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256``.  The rank file defaults to
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ship_package(spark)
    ranks = byte_bpe.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, decode = byte_bpe.encode_and_decode(ranks)
    return (_table(spark, data_dir, "documents").select("doc_id", encode("text").alias("ids"))
            .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode("ids"), 256).alias("decoded_sha256")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page by the URL rules, and pages without a rule by their aliases: ``page_id, host, path, rule, verdict``."""
    pages = _table(spark, data_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.filter_urls(pages, url_filter.page_links(pages), rules)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash differs in at most three bits: ``doc_id, fingerprint, component_id``."""
    return simhash.simhash_groups(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdicts of every document; ``kept`` is false for junk."""
    return quality.quality_rules(_table(spark, data_dir, "documents"))
