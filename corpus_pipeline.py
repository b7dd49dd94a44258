"""Prepare a document table for training, one stage after the other.

``STAGES`` lists name and function of each stage.  A function takes
``(spark, docs, data_dir)`` and returns the documents that go on, with the
columns they came with; the last returns token ids.  ``run`` writes the result
of each stage as Parquet in the shared checkpoint folder and reads it again, so
a failed job repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.llm import byte_bpe, decontamination, language, line_dedup, simhash
from finspark.session import ship_package, work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and name the language of those that lack it.

    Null texts and texts without a letter go.  Where no document names its
    language, none is learned, and all texts with a letter stay as they are.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Spark does not move a filter below an exploded column, so each text is judged once.
    lang = F.explode(F.array(language.predict_language(F.col("text"), model)["lang"]))
    told = docs.select(F.struct(*docs.columns).alias("doc"), lang.alias("told"))
    return told.where("told != 'und'").select(
        *(F.coalesce("doc.lang", "told").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus, up to one word."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to: ``doc_id, n_tokens, token_ids, text``."""
    ship_package(spark)
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, decode = byte_bpe.encode_and_decode(ranks)
    return docs.select("doc_id", encode("text").alias("token_ids")).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
        decode("token_ids").cast("string").alias("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
