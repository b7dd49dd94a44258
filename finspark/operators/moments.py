"""Pairwise co-moments of many numeric columns in one distributed pass.

Each task turns its Arrow batches into NumPy matrices and adds up, for every
ordered pair of columns ``(a, b)``, the sums over rows where both are
non-null: count, sum of a, sum of b, sums of squares and the cross product.
Tasks emit ``p x p`` partial rows, which one small ``groupBy`` adds up, so
the shuffle carries ``p^2 x tasks`` rows whatever the table size.

Values are centred on each column's global mean (one cheap aggregation
first), which keeps ``n * sum(ab) - sum(a) * sum(b)`` free of cancellation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.session import ship_package

#: Share of the sum of squares up to which a variance counts as rounding.
CONSTANT = 1e-11

_MOMENT_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()), T.StructField("sa", T.DoubleType()),
    T.StructField("sb", T.DoubleType()), T.StructField("saa", T.DoubleType()),
    T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
])


def _partial_moments(names: list[str], shift: np.ndarray):
    p = len(names)
    ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")

    def run(batches):
        n = np.zeros((p, p)); sa = np.zeros((p, p)); saa = np.zeros((p, p)); sab = np.zeros((p, p))
        seen = False
        for pdf in batches:
            x = pdf[names].to_numpy(dtype="float64", na_value=np.nan) - shift
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n += mf.T @ mf
            sa += x0.T @ mf          # sum of a over rows where b is present
            saa += (x0 * x0).T @ mf
            sab += x0.T @ x0
            seen = True
        if not seen:
            return
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel().round().astype("int64"), "sa": sa.ravel(), "sb": sa.T.ravel(),
            "saa": saa.ravel(), "sbb": saa.T.ravel(), "sab": sab.ravel()})

    return run


def pairwise_moments(df: DataFrame, names: list[str], centre: bool = True) -> DataFrame:
    """``(i, j, n, sa, sb, saa, sbb, sab)`` summed over the whole table, for
    column indexes ``i, j`` into ``names`` (values shifted by their means
    when ``centre``)."""
    ship_package(df.sparkSession)
    data = df.select(*[F.col(c).cast("double").alias(c) for c in names])
    if centre:
        means = data.agg(*[F.avg(c).alias(c) for c in names]).first()
        shift = np.array([0.0 if means[c] is None else float(means[c]) for c in names])
    else:
        shift = np.zeros(len(names))
    partial = data.mapInPandas(_partial_moments(names, shift), _MOMENT_SCHEMA)
    return (partial.groupBy("i", "j")
            .agg(*[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]]))


def pearson(df: DataFrame, names: list[str]) -> DataFrame:
    """``(feature_a, feature_b, n, corr)`` for every unordered pair, by byte
    order of names; null when fewer than two rows or a constant side."""
    ordered = sorted(names, key=lambda s: s.encode())
    mom = pairwise_moments(df, ordered).where(F.col("i") < F.col("j"))
    lookup = F.array(*[F.lit(c) for c in ordered])
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    # Rounding leaves a constant column a variance that is tiny beside its sum of squares.
    varies = (va > CONSTANT * F.col("saa")) & (vb > CONSTANT * F.col("sbb"))
    corr = F.when((F.col("n") >= 2) & varies,
                  F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / F.sqrt(va * vb))))
    return mom.select(F.element_at(lookup, F.col("i") + 1).alias("feature_a"),
                      F.element_at(lookup, F.col("j") + 1).alias("feature_b"),
                      F.col("n").cast("long").alias("n"), corr.alias("corr"))


def gram_matrix(df: DataFrame, names: list[str]) -> np.ndarray:
    """Uncentred ``X'X`` (nulls as 0) as a ``p x p`` NumPy array."""
    mom = pairwise_moments(df, names, centre=False).select("i", "j", "sab").collect()
    g = np.zeros((len(names), len(names)))
    for row in mom:
        g[row["i"], row["j"]] = row["sab"]
    return g
