"""Find benchmark passages in training documents, also with changed words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Positions of a seed that must agree (1) and that may differ (0).
MASKS = ("11011011", "11100111")
#: Most benchmark seeds that are broadcast; beyond it both sides are shuffled.
BROADCAST_SEEDS = 1_000_000


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _seeds(texts: DataFrame, words: str, masks: tuple[str, ...]) -> DataFrame:
    """Replace ``words`` by one row per position and mask: ``start, seed``."""
    others = [c for c in texts.columns if c != words]
    hashed = texts.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"))
    span = len(masks[0])
    # Shifted copies of the array side by side give each position its next tokens as columns.
    shifted = F.arrays_zip(*(F.slice("hashes", i + 1, F.size("hashes")).alias(f"h{i}") for i in range(span)))
    seeds = [F.xxhash64(F.lit(k), *(F.col(f"next.h{i}") for i, bit in enumerate(mask) if bit == "1"))
             for k, mask in enumerate(masks)]
    return (hashed.select(*others, F.posexplode(shifted).alias("start", "next"))
            .where(F.col(f"next.h{span - 1}").isNotNull())
            .select(*others, "start", F.explode(F.array(*seeds)).alias("seed")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", masks: tuple[str, ...] = MASKS,
                       reach: int = 8, min_agreement: float = 0.8,
                       broadcast_seeds: int = BROADCAST_SEEDS) -> DataFrame:
    """Documents that hold a passage of a benchmark item: ``doc_id, item_id, agreement, n_hits``.

    Every position of both texts is hashed under fixed masks that ignore some
    tokens, so a hit survives changed words there.  Around a hit, up to
    ``reach`` tokens of the item on either side of the seed are compared with
    the document's; at least ``min_agreement`` of them must be equal.
    Returns one row per document and item with the best agreement.

    Only ids, positions and hashes are scanned; texts are read again for
    documents with a hit.  Benchmark seeds are broadcast only if there are at
    most ``broadcast_seeds``; otherwise Spark shuffles both sides.  Null texts
    and items shorter than a mask (eight tokens) never match.
    """
    span = len(masks[0])
    items = benchmark.select(F.col(item_col).alias("item_id"), tokens(F.col(item_text_col)).alias("item_words"))
    words = docs.select(F.col(id_col).alias("doc_id"), tokens(F.col(text_col)).alias("words"))
    seeds = _seeds(items, "item_words", masks).withColumnRenamed("start", "item_start")
    if seeds.count() <= broadcast_seeds:
        seeds = F.broadcast(seeds)
    hits = (_seeds(words, "words", masks).join(seeds, "seed")
            .select("doc_id", "item_id", "start", "item_start").distinct())
    before = F.least(F.col("item_start"), F.lit(reach))
    ahead = F.greatest(before - F.col("start"), F.lit(0))
    passage = F.slice("item_words", F.col("item_start") - before + 1, before + span + reach)
    found = F.slice("words", F.col("start") - before + ahead + 1, F.size("passage"))
    # A passage that begins before the document does is compared from the document's first token on.
    aligned = F.zip_with(found, F.slice("passage", ahead + 1, F.size("passage")), lambda a, b: a.eqNullSafe(b))
    agreement = F.size(F.filter(aligned, lambda same: same)) / F.size("passage")
    return (hits.join(items, "item_id").withColumn("passage", passage).drop("item_words")
            .join(words, "doc_id").select("doc_id", "item_id", agreement.alias("agreement"))
            .groupBy("doc_id", "item_id").agg(F.max("agreement").alias("agreement"), F.count("*").alias("n_hits"))
            .where(F.col("agreement") >= min_agreement))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold no benchmark passage, with all their columns."""
    found = benchmark_overlaps(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("id")).distinct()
    return docs.select(F.struct("*").alias("doc")).join(found, F.col("doc")[id_col] == F.col("id"), "left_anti").select("doc.*")
