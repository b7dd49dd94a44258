"""Exact duplicates by content hash, confirmed on the bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.session import ensure_checkpoint_dir

WHITE_SPACE = " \t\n\x0b\f\r"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Find the group of equal texts of every row and the row that stays.

    Texts are equal when they are identical without white space; null counts
    as empty.  Of equal texts the longest original stays, then the smallest
    id.  Rows are grouped by a 128-bit digest.  The smallest and the largest
    text of a group are the same bytes exactly when the digest has not
    collided, and both are combined inside the map tasks, so a text repeated
    a billion times still costs one row per task.  Groups that did collide are
    grouped again by the text itself.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Repeated rows with the same id count as members and are
    all kept or all dropped; a null id sorts before all others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("n"),
                        F.translate(text, WHITE_SPACE, "").alias("body"))
            .withColumn("digest", digest(F.col("body"))))
    best = F.min(F.struct((-F.col("n")).alias("n"), "doc_id"))["doc_id"].alias("keep_id")
    groups = (rows.groupBy("digest")
              .agg(F.min("body").alias("low"), F.max("body").alias("high"),
                   F.count("*").alias("group_size"), best)
              .select("digest", "keep_id", "group_size", F.sha2("low", 256).alias("text_sha256"),
                      (F.col("low") == F.col("high")).alias("same_bytes"))
              .checkpoint())
    members = rows.select("doc_id", "digest").join(groups.where("same_bytes"), "digest")
    collided = groups.where("not same_bytes").select("digest")
    if not collided.isEmpty():
        apart = rows.join(collided, "digest", "left_semi").select("doc_id", "n", "body")
        by_text = apart.groupBy("body").agg(F.count("*").alias("group_size"), best)
        members = members.drop("digest", "same_bytes").unionByName(
            apart.join(by_text, "body")
            .select("doc_id", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")))
    return members.select("doc_id", "keep_id", "group_size",
                          F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
