"""Bin statistics, weight of evidence and information value.

All per-row work is one ``groupBy(feature, bin)`` with map-side partial
aggregation; the per-feature totals are windows over that small result
(features x bins rows), never over the accounts.

Weight of evidence uses label 1 as bad:
``woe = ln(good_share / bad_share)``, ``iv = sum((good_share - bad_share) * woe)``.
A bin with no goods or no bads gets 0.5 added to both of its counts before
the shares are taken (totals unchanged).  When every account is good, or
every account is bad, woe and iv are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_features(df: DataFrame, features: list[str], ids: list[str],
                     value_type: str = "double") -> DataFrame:
    """``(ids..., feature, value)`` with one row per input row and feature."""
    return df.select(*ids, *[F.col(f).cast(value_type).alias(f) for f in features]) \
        .unpivot(ids, features, "feature", "value")


def bin_counts(long: DataFrame, bin_col: str = "bin", label: str = "label",
               group: str = "feature") -> DataFrame:
    """``(group, bin, n, n_bad, n_good, bad_rate)`` from one row per account."""
    return (long.groupBy(group, bin_col)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("n_bad"),
                 F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("n_good"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n")))


def woe_iv(counts: DataFrame, group: str = "feature") -> DataFrame:
    """Add ``woe`` and ``iv`` to bin counts (one row per group and bin)."""
    by_group = Window.partitionBy(group)
    total_bad = F.sum("n_bad").over(by_group)
    total_good = F.sum("n_good").over(by_group)
    pad = F.when((F.col("n_bad") == 0) | (F.col("n_good") == 0), F.lit(0.5)).otherwise(F.lit(0.0))
    defined = (F.col("_tb") > 0) & (F.col("_tg") > 0)
    out = (counts
           .withColumn("_tb", total_bad).withColumn("_tg", total_good)
           .withColumn("_gs", F.when(defined, (F.col("n_good") + pad) / F.col("_tg")))
           .withColumn("_bs", F.when(defined, (F.col("n_bad") + pad) / F.col("_tb")))
           .withColumn("woe", F.log(F.col("_gs") / F.col("_bs")))
           .withColumn("_part", (F.col("_gs") - F.col("_bs")) * F.col("woe")))
    out = out.withColumn("iv", F.when(defined, F.sum("_part").over(by_group)))
    return out.drop("_tb", "_tg", "_gs", "_bs", "_part")


def rule_bins(col, rules: list[tuple[str, float]]) -> Column:
    """Index of the first matching ``(operator, value)`` rule, else null.

    ``[("==", 0), ("==", 1), (">=", 2)]`` gives 0 for 0, 1 for 1 and 2 for
    2 or more.
    """
    c = F.col(col) if isinstance(col, str) else col
    ops = {"==": c.__eq__, ">=": c.__ge__, ">": c.__gt__, "<=": c.__le__, "<": c.__lt__}
    expr = None
    for i, (op, value) in enumerate(rules):
        cond = ops[op](F.lit(value))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def assign_interval(col, cuts: list[float]) -> Column:
    """Bin of a value for sorted cut points: the number of cuts strictly below
    it, so intervals are closed on the right: ``(-inf, c1], (c1, c2], ...``.
    Null stays null (its own bin)."""
    c = F.col(col) if isinstance(col, str) else col
    if not cuts:
        return F.when(c.isNotNull(), F.lit(0))
    return F.when(c.isNotNull(), sum((F.when(c > F.lit(float(x)), 1).otherwise(0) for x in cuts),
                                     F.lit(0)))


def is_monotone(bin_rates: DataFrame, group: str = "feature", order: str = "bin",
                rate: str = "bad_rate") -> DataFrame:
    """``(group, n_bins, monotone)``: bad rate never falls, or never rises,
    across ordered bins; one or two bins are always monotone."""
    w = Window.partitionBy(group).orderBy(order)
    step = F.col(rate) - F.lag(rate).over(w)
    return (bin_rates.withColumn("_step", step)
            .groupBy(group)
            .agg(F.count(F.lit(1)).cast("int").alias("n_bins"),
                 F.coalesce(F.bool_and(F.coalesce(F.col("_step") >= 0, F.lit(True))), F.lit(True)).alias("_up"),
                 F.coalesce(F.bool_and(F.coalesce(F.col("_step") <= 0, F.lit(True))), F.lit(True)).alias("_down"))
            .select(group, "n_bins", ((F.col("n_bins") <= 2) | F.col("_up") | F.col("_down")).alias("monotone")))
