"""Quarterly statements kept current while their JSON files land in a folder.

A company's newest usable document decides all its quarters.  Every micro-batch
writes the quarters of the newest documents it brings; which document counts is
settled when the table is read, so files may land in any order and portions,
and a late older file changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.operators import statements as ST
from finspark.operators.tables import append_batch, read_batches
from finspark.plans.filings import FACTS_B
from finspark.sources.files import stream_folder
from finspark.sources.tables import STATEMENT_DOCS
from finspark.streaming.chat import run_to_end

DOCUMENT = ["landed_at", "file_name"]
QUARTERS = T.StructType([STATEMENT_DOCS[name] for name in DOCUMENT] + FACTS_B.fields)
QUARANTINE = T.StructType(STATEMENT_DOCS.fields + [T.StructField("reason", T.StringType())])


def land_statements(files: DataFrame, table: str, checkpoint: str):
    """Load the files that landed since the last run, then stop.

    ``table`` gets two folders: ``quarters``, and ``quarantine`` with the
    unusable documents and why they are unusable.  A document without any
    quarter leaves one row without a date, which takes its company's earlier
    quarters away.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ST.parse_documents(batch).persist()
        unusable = parsed.where("status != 'ok'").select("file_name", F.col("status").alias("reason"))
        append_batch(batch.join(unusable, "file_name").select(*QUARANTINE.fieldNames()),
                     os.path.join(table, "quarantine"), batch_id)
        newest = ST.latest_documents(parsed)
        quarters = ST.statements_to_wide(ST.documents_long(newest))
        append_batch(newest.select("code", *DOCUMENT).join(quarters, "code", "left").select(*QUARTERS.fieldNames()),
                     os.path.join(table, "quarters"), batch_id)
        parsed.unpersist()

    return run_to_end(files.writeStream.foreachBatch(write), checkpoint)


def read_statements(spark: SparkSession, table: str) -> DataFrame:
    """One row per company and quarter of its newest usable document."""
    rows = read_batches(spark, os.path.join(table, "quarters"), QUARTERS)
    version = [*DOCUMENT, "batch"]
    newest = rows.groupBy("code").agg(F.max(F.struct(*version)).alias("newest")).select("code", "newest.*")
    return rows.join(newest, ["code", *version], "left_semi").where("date is not null").select(*FACTS_B.fieldNames())


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Unusable documents with the ``reason``."""
    return read_batches(spark, os.path.join(table, "quarantine"), QUARANTINE).drop("batch")


def statements_of_folder(spark: SparkSession, folder: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring ``table`` up to date with the files of ``folder`` and return it."""
    land_statements(stream_folder(spark, folder, max_files_per_trigger).drop("code"), table, checkpoint)
    return read_statements(spark, table)
