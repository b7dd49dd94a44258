"""Supervised binning of numeric features (ChiMerge, after Kerber 1992).

1. Pre-bins: up to 99 quantile cut points per feature, all features in one
   ``percentile_approx`` aggregation; each value's pre-bin is the number of
   cuts strictly below it (intervals closed on the right).
2. One ``groupBy(feature, prebin)`` gives good/bad counts: at most 100 rows
   per feature, whatever the number of accounts.
3. Per feature, on those counts only: repeatedly merge the adjacent pair
   with the lowest chi-square (leftmost on ties) down to ``max_bins``; then
   merge every single-class bin, and every bin under ``min_share`` of the
   accounts, into the neighbour with the lower chi-square.
4. Monotone binning lowers ``max_bins`` from five until the bad rate is
   monotone (two bins always are), reusing the same counts.

Null values are a bin of their own (index -1).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.session import ship_package

PREBIN_PROBS = [i / 100 for i in range(1, 100)]
NULL_BIN = -1

BIN_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("max_bins", T.IntegerType()),
    T.StructField("bin", T.IntegerType()), T.StructField("upper", T.DoubleType()),
    T.StructField("n", T.LongType()), T.StructField("n_bad", T.LongType())])


def _chi2(a, b) -> float:
    """Chi-square of two adjacent bins given as (good, bad) counts; cells
    with an expected count of zero add nothing."""
    g1, b1 = a[0], a[1]
    g2, b2 = b[0], b[1]
    n1, n2 = g1 + b1, g2 + b2
    total = n1 + n2
    if total == 0:
        return 0.0
    cg, cb = g1 + g2, b1 + b2
    chi = 0.0
    for obs, row, col in ((g1, n1, cg), (b1, n1, cb), (g2, n2, cg), (b2, n2, cb)):
        expected = row * col / total
        if expected > 0:
            chi += (obs - expected) ** 2 / expected
    return chi


def _merge(bins: list[list], i: int) -> None:
    """Merge bin ``i`` with bin ``i + 1`` (bins are [good, bad, upper])."""
    a, b = bins[i], bins.pop(i + 1)
    bins[i] = [a[0] + b[0], a[1] + b[1], b[2]]


def _merge_into_neighbour(bins: list[list], i: int) -> None:
    if i == 0:
        _merge(bins, 0)
    elif i == len(bins) - 1:
        _merge(bins, i - 1)
    else:
        left = _chi2(bins[i - 1], bins[i])
        right = _chi2(bins[i], bins[i + 1])
        _merge(bins, i - 1 if left <= right else i)


def chi_merge(counts: list[list], max_bins: int, min_share: float) -> list[list]:
    """ChiMerge over ordered ``[good, bad, upper]`` pre-bins."""
    bins = [list(b) for b in counts]
    total = sum(g + b for g, b, _ in bins)
    chis = [_chi2(bins[i], bins[i + 1]) for i in range(len(bins) - 1)]
    while len(bins) > max_bins:
        i = min(range(len(chis)), key=chis.__getitem__)
        _merge(bins, i)
        chis.pop(i)
        if i > 0:
            chis[i - 1] = _chi2(bins[i - 1], bins[i])
        if i < len(bins) - 1:
            chis[i] = _chi2(bins[i], bins[i + 1])
    while len(bins) > 1:
        single = [i for i, (g, b, _) in enumerate(bins) if g == 0 or b == 0]
        if not single:
            break
        _merge_into_neighbour(bins, single[0])
    while len(bins) > 1 and total > 0:
        small = [i for i, (g, b, _) in enumerate(bins) if (g + b) / total < min_share]
        if not small:
            break
        _merge_into_neighbour(bins, min(small, key=lambda i: (bins[i][0] + bins[i][1], i)))
    return bins


def _monotone(bins: list[list]) -> bool:
    rates = [b / (g + b) for g, b, _ in bins if g + b > 0]
    steps = np.diff(rates)
    return len(rates) <= 2 or bool(np.all(steps >= 0) or np.all(steps <= 0))


def _binner(max_bins: int, min_share: float, monotone: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        feature = pdf["feature"].iloc[0]
        nulls = pdf[pdf["prebin"] == NULL_BIN]
        body = pdf[pdf["prebin"] != NULL_BIN].sort_values("prebin")
        counts = [[int(r.n - r.n_bad), int(r.n_bad), float(r.upper)] for r in body.itertuples()]
        limit = max_bins
        bins = chi_merge(counts, limit, min_share) if counts else []
        while monotone and limit > 2 and not _monotone(bins):
            limit -= 1
            bins = chi_merge(counts, limit, min_share)
        rows = [(feature, limit, i, None if i == len(bins) - 1 else up, g + b, b)
                for i, (g, b, up) in enumerate(bins)]
        if len(nulls):
            rows.append((feature, limit, NULL_BIN, None, int(nulls["n"].sum()), int(nulls["n_bad"].sum())))
        return pd.DataFrame(rows, columns=BIN_SCHEMA.fieldNames())
    return run


def prebin_cuts(long: DataFrame) -> dict[str, list[float]]:
    """Distinct quantile cut points per feature (at most 99 each)."""
    q = long.where(F.col("value").isNotNull()).groupBy("feature").agg(
        F.percentile_approx("value", PREBIN_PROBS, 10000).alias("q")).collect()
    return {r["feature"]: sorted(set(float(x) for x in r["q"])) for r in q}


def interval_bin(value: Column, cuts: Column) -> Column:
    """Number of cuts strictly below the value; null values get ``NULL_BIN``."""
    return F.when(value.isNull(), F.lit(NULL_BIN)).otherwise(F.size(F.filter(cuts, lambda c: c < value)))


def _cut_map(cuts: dict[str, list[float]]) -> Column:
    pairs = []
    for f, cs in cuts.items():
        pairs += [F.lit(f), F.array(*[F.lit(float(c)) for c in cs]).cast("array<double>")]
    return F.create_map(*pairs)


def fit_bins(long: DataFrame, max_bins: int = 5, min_share: float = 0.05, monotone: bool = False) -> DataFrame:
    """Final bins per feature of ``(feature, value, label)`` rows:
    ``(feature, max_bins, bin, upper, n, n_bad)``; ``upper`` is the bin's
    closed right edge, null for the last bin and the null bin."""
    ship_package(long.sparkSession)
    cuts = prebin_cuts(long)
    cut_of = _cut_map(cuts)[F.col("feature")]
    prebinned = long.withColumn("prebin", interval_bin(F.col("value"), F.coalesce(cut_of, F.array().cast("array<double>"))))
    counts = prebinned.groupBy("feature", "prebin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("n_bad"),
        F.max("value").alias("upper"))
    return counts.groupBy("feature").applyInPandas(_binner(max_bins, min_share, monotone), BIN_SCHEMA)


def cuts_of(bins) -> dict[str, list[float]]:
    """Final cut points per feature from a ``fit_bins`` result (a DataFrame
    or its collected rows; features x at most five bins)."""
    rows = bins.collect() if hasattr(bins, "collect") else bins
    out: dict[str, list[float]] = {r["feature"]: [] for r in rows}
    for r in sorted(rows, key=lambda r: (r["feature"], r["bin"])):
        if r["bin"] >= 0 and r["upper"] is not None:
            out[r["feature"]].append(r["upper"])
    return out


def assign(col: Column, cuts: list[float]) -> Column:
    """Interval bin of a column for literal cut points (null: ``NULL_BIN``)."""
    return interval_bin(col, F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>"))
