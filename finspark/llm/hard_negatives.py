"""Hard negatives: rows of another label that score nearly as high as the positives of an anchor."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from finspark.session import ensure_checkpoint_dir, ship_package, work_dir

#: One-bit codes per vector, each of what the ones before leave over, and bits of an anchor's components.
LEVELS, BITS = 4, 8
#: Anchors broadcast at once, and pairs compared at once in a task.
BLOCK_ANCHORS, TILE_PAIRS = 4096, 500_000
NONE = -(1 << 62)


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no direction of the data suits the signs badly."""
    return np.linalg.qr(np.random.default_rng(42).standard_normal((size, size)))[0]


class Codes:
    """Integer vectors with their one-bit codes.

    A code holds the signs of a rotated vector.  Its ``fit`` is the inner
    product of vector and unit code vector: how much of the vector lies along
    the code.  What is left is at right angles to it and is coded again.
    """

    def __init__(self, rows: pd.DataFrame, size: int):
        self.ids, self.labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        self.vectors = np.zeros((len(rows), size), np.int64)
        for vector, values in zip(self.vectors, rows["vector"]):
            vector[:len(values)] = values
        self.turned = self.vectors @ rotation(size)
        self.norm = np.linalg.norm(self.turned, axis=1)

    def encode(self) -> Codes:
        left, size = self.turned.copy(), self.turned.shape[1]
        self.codes = np.empty((LEVELS, len(left), size // 64), np.uint64)
        self.fit = np.empty((LEVELS, len(left)))
        for level in range(LEVELS):
            signs = np.where(left > 0, 1.0, -1.0) / size ** 0.5
            self.codes[level] = np.packbits(left > 0, axis=1).view(np.uint64)
            self.fit[level] = (left * signs).sum(axis=1)
            left -= self.fit[level][:, None] * signs
        return self


class Anchors(Codes):
    """Anchors as bit planes, so that a product with a code is a few counts of common bits."""

    def __init__(self, rows: pd.DataFrame, size: int):
        super().__init__(rows, size)
        self.lowest = self.turned.min(axis=1, keepdims=True)
        self.step = np.maximum(self.turned.max(axis=1, keepdims=True) - self.lowest, 1e-300) / ((1 << BITS) - 1)
        steps = np.rint((self.turned - self.lowest) / self.step)
        self.error = np.linalg.norm(self.turned - self.lowest - self.step * steps, axis=1)
        self.planes = np.stack([np.packbits(steps.astype(np.int64) >> b & 1, axis=1).view(np.uint64) for b in range(BITS)], 1)
        self.bits = np.bitwise_count(self.planes).sum(axis=2, dtype=np.int64)

    def along(self, i: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Inner products of coarse anchors ``i`` with unit code vectors."""
        size = self.turned.shape[1]
        total = self.lowest[i, 0] * (2 * np.bitwise_count(codes).sum(axis=1, dtype=np.int64) - size)
        for b in range(BITS):
            common = np.bitwise_count(self.planes[i, b] & codes).sum(axis=1, dtype=np.int64)
            total += self.step[i, 0] * (1 << b) * (2 * common - self.bits[i, b])
        return total / size ** 0.5

    def scores(self, i: np.ndarray, rows: Codes, j: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Pairs of anchors ``i`` and rows ``j`` that score between ``low`` and ``high`` of the anchor, with exact scores.

        By Cauchy and Schwarz, what the codes leave over adds at most the
        product of both lengths.  Pairs whose interval lies outside the bounds
        are dropped code by code; the rest are scored with integers.
        """
        estimate, left, fits = np.zeros(len(i)), rows.norm[j] ** 2, np.zeros(len(i))
        for level in range(LEVELS):
            fit = rows.fit[level][j]
            estimate = estimate + fit * self.along(i, rows.codes[level][j])
            left, fits = left - fit ** 2, fits + fit
            reach = self.norm[i] * (np.sqrt(np.maximum(left, 0)) + 1e-6 * rows.norm[j]) + self.error[i] * fits + 1e-6
            kept = (estimate + reach >= low[i]) & (estimate - reach <= high[i])
            i, j, estimate, left, fits = i[kept], j[kept], estimate[kept], left[kept], fits[kept]
        score = np.einsum("ij,ij->i", self.vectors[i], rows.vectors[j])
        kept = (score >= low[i]) & (score <= high[i])
        return i[kept], j[kept], score[kept]


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of each group: highest score, then smallest id."""
    order = np.lexsort((ids, -score, group))
    starts = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - starts < k]


def _search(codes: DataFrame, anchors: pd.DataFrame, size: int, bounds: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """Best ``k`` rows of each task within each of an anchor's bounds: ``anchor_id, slot, vec_id, score``.

    ``bounds`` holds lowest and highest score by anchor and slot.
    """
    shared = codes.sparkSession.sparkContext.broadcast((anchors, bounds))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, (low, high) = Anchors(shared.value[0], size), np.moveaxis(shared.value[1], 2, 0)
        n, slots = low.shape
        group, score, ids = (np.zeros(0, np.int64) for _ in range(3))
        needed = low.copy()
        for batch in batches:
            for start in range(0, len(batch), max(1, TILE_PAIRS // n)):
                rows = Codes(batch.iloc[start:start + max(1, TILE_PAIRS // n)], size).encode()
                i, j = np.nonzero(((table.labels[:, None] == rows.labels) == same_label) & (table.ids[:, None] != rows.ids))
                i, j, found = table.scores(i, rows, j, needed.min(axis=1), high.max(axis=1))
                for slot in range(slots):
                    fits = (found >= needed[i, slot]) & (found <= high[i, slot])
                    group = np.concatenate([group, i[fits] * slots + slot])
                    score, ids = np.concatenate([score, found[fits]]), np.concatenate([ids, rows.ids[j[fits]]])
                best = _first(group, score, ids, k)
                group, score, ids = group[best], score[best], ids[best]
                # A full slot takes nothing below its last score.
                full = np.flatnonzero(np.bincount(group, minlength=n * slots) == k)
                needed.reshape(-1)[full] = score[np.searchsorted(group, full, "right") - 1]
        yield pd.DataFrame({"anchor_id": table.ids[group // slots], "slot": group % slots, "vec_id": ids, "score": score})

    found = codes.mapInPandas(compare, "anchor_id long, slot int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and positive, the best rows of another label that score a little lower than the positive.

    Components are multiplied by ``scale`` and rounded down; a score is the
    integer inner product with the anchor.  Higher scores come first, then
    smaller ids.  An anchor's positives are its first ``positives`` other rows
    of its label.  Negatives of a positive score from ``least`` to ``most`` per
    cent of it.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; pairs without negatives have no row.

    Rows with a null id, label, vector or component, with a component that is
    not finite, or so large that scores could pass 64 bits, take no part.  Of
    rows with one id, that with the smallest label and vector counts.  Missing
    components of shorter vectors count as zero.

    Anchors are broadcast in blocks of about 4,096, and every task compares a
    block with its share of the rows, so rows are never shuffled to meet
    anchors.  The result of each block is written to the shared checkpoint
    folder.
    """
    spark = rows.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    given = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    size = max(64, ceil((given.agg(F.max(F.size("vector"))).first()[0] or 0) / 64) * 64)
    limit = int((2 ** 61 / size) ** 0.5)
    usable = F.forall("vector", lambda x: F.coalesce(F.abs(x * scale) < limit, F.lit(False)))
    tasks = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = (given.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
             .select("vec_id", F.struct("label", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector"), "anchor").alias("row"))
             .repartition(tasks, "vec_id").groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*").checkpoint())

    folder, paths = work_dir(spark, "hard-negatives"), []
    blocks = ceil(table.where("anchor").count() / BLOCK_ANCHORS)
    for block in range(blocks):
        anchors = (table.where("anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
                   .select("vec_id", "label", "vector").toPandas())
        if not len(anchors):
            continue
        everything = np.broadcast_to(np.array([NONE, -NONE]), (len(anchors), 1, 2))
        near = _search(table, anchors, size, everything, positives, same_label=True).toPandas()
        at = pd.Series(np.arange(len(anchors)), anchors["vec_id"])[near["anchor_id"]].to_numpy()
        bounds = np.broadcast_to(np.array([-NONE, NONE]), (len(anchors), positives, 2)).copy()
        bounds[at, near["rank"] - 1, 0] = -(-least * near["score"] // 100)
        bounds[at, near["rank"] - 1, 1] = most * near["score"] // 100
        partners = spark.createDataFrame(
            near.assign(slot=near["rank"] - 1)[["anchor_id", "slot", "vec_id", "score"]],
            "anchor_id long, slot int, positive_id long, positive_score long")
        paths.append(f"{folder}/{block}")
        (_search(table, anchors, size, bounds, negatives, same_label=False).join(partners, ["anchor_id", "slot"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(paths[-1]))
    if not paths:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.parquet(*paths)
