"""Rank statistics of a score against a bad label: KS and accuracy ratio.

The score is first aggregated to ``(group, score) -> (n_bad, n_good)``
with map-side partial aggregation.  Running totals over the ordered
scores are then computed without ever putting a whole group in one task:
the counts are range-partitioned on ``(group, score)``, each partition
takes its own running sums, and the totals of earlier partitions are added
from a table of at most ``partitions x groups`` rows (a bound we choose,
so broadcasting it is safe).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finspark.session import ensure_checkpoint_dir


def running_counts(counts: DataFrame, group: str, order: str, cols: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same group whose
    ``order`` is at or below this row's (rows must be unique per group and
    order).

    Rows are range-partitioned on ``(group, order)`` and summed inside each
    partition.  Only groups that span a partition boundary need an offset
    from earlier partitions; there are at most two per boundary, so the
    offset table has at most ``2 x partitions`` rows and is broadcast."""
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled anew each time a plan runs. The rows are stored with their partition
    # number, so the running sums and the offsets always speak of the same partitions.
    ensure_checkpoint_dir(spark)
    ranged = counts.repartitionByRange(n, group, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    local_w = (Window.partitionBy(group, "_pid").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(local_w).alias(f"_loc_{c}") for c in cols])
    part = ranged.groupBy(group, "_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    per_group = Window.partitionBy(group)
    before = per_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (part.withColumn("_parts", F.count(F.lit(1)).over(per_group))
               .where(F.col("_parts") > 1)
               .select(group, "_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                        for c in cols]))
    joined = local.join(F.broadcast(offsets), [group, "_pid"], "left")
    return joined.select(*counts.columns,
                         *[(F.col(f"_loc_{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0))).alias(f"cum_{c}")
                           for c in cols])


def ks_ar(scored: DataFrame, score: str, label: str = "label", group: str | None = None,
          partitions: int | None = None) -> DataFrame:
    """``(group, n, ks, ar)``; higher scores are read as riskier.

    ``ks`` is the largest gap between the cumulative bad and good shares over
    distinct scores; ``ar = 2 * auc - 1`` with ties counting one half.  Both
    are null when a group has no bads or no goods.  Rows with a null score
    are left out.
    """
    g = group or "_group"
    base = scored if group else scored.withColumn("_group", F.lit(""))
    counts = (base.where(F.col(score).isNotNull())
              .groupBy(g, score)
              .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("n_bad"),
                   F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("n_good")))
    # The counts feed the range sampling, the running sums and the totals:
    # checkpoint them once instead of recomputing the input three times.
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    cum = running_counts(counts, g, score, ["n_bad", "n_good"], partitions)
    totals = counts.groupBy(g).agg(F.sum("n_bad").alias("B"), F.sum("n_good").alias("G"))
    stats = (cum.join(totals, g)
             .groupBy(g)
             .agg(F.first("B").alias("B"), F.first("G").alias("G"),
                  F.max(F.abs(F.try_divide(F.col("cum_n_bad"), F.col("B"))
                                     - F.try_divide(F.col("cum_n_good"), F.col("G")))).alias("ks"),
                  F.sum(F.col("n_bad").cast("double")
                        * (F.col("cum_n_good") - F.col("n_good") + F.col("n_good") * 0.5)).alias("_wins")))
    defined = (F.col("B") > 0) & (F.col("G") > 0)
    out = stats.select(
        F.col(g).alias(g), (F.col("B") + F.col("G")).cast("long").alias("n"),
        F.when(defined, F.col("ks")).alias("ks"),
        F.when(defined, 2.0 * F.try_divide(F.col("_wins"), F.col("B").cast("double") * F.col("G")) - 1.0).alias("ar"))
    return out if group else out.drop("_group")
