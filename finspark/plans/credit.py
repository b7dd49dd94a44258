"""Behavioural credit scorecard: features, screens, binning and WOE.

All jobs read the wide ``behaviour`` panel (one row per card account).
Features are per-row expressions (no shuffle); every screen is one
aggregation over ``(feature, value)`` with map-side partial aggregation,
whose result has at most features x distinct-values rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finspark.operators import behaviour as B
from finspark.operators.binning import (
    bin_counts, is_monotone, rule_bins, unpivot_features, woe_iv,
)
from finspark.operators.moments import pearson
from finspark.operators.ranking import ks_ar
from finspark.session import work_dir
from finspark.sources.tables import read_table

# Bins the scorecard uses for the six hand-merged discrete features:
# (operator, value) rules, the bin being the index of the first match.
MERGE_RULES: dict[str, list[tuple[str, float]]] = {
    "maxDelqL1M": [("==", 0), ("==", 1), (">=", 2)],
    "maxDelqL3M": [("==", 0), ("==", 1), (">=", 2)],
    "maxDelqL6M": [("==", 0), ("==", 1), (">=", 2)],
    "M2FreqL12M": [("==", 0), (">=", 1)],
    "M1FreqL3M": [("==", 0), (">=", 1)],
    "M2FreqL3M": [("==", 0), (">=", 1)],
}

IV_SCREEN = 0.02          # minimum information value kept by the screens
SMALL_BIN_SHARE = 0.05    # smallest acceptable bin share
DOMINANT_SHARE = 0.95     # a value holding more than this makes a feature near-constant


def behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behaviour")


def features(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """``account_id, label`` and the requested behaviour features."""
    return B.behaviour_features(behaviour(spark, data_dir), names)


# ---------------------------------------------------------------- features

def behaviour_months_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide panel as one row per account and month 0..12."""
    return B.months_to_long(behaviour(spark, data_dir))


def delinquency_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst delinquency and delinquency counts over 1/3/6/12-month windows."""
    return B.behaviour_features(behaviour(spark, data_dir), B.DELINQUENCY_FEATURES,
                                keep=("account_id",))


def utilization_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, maximum and rises of spend over limit in trailing windows."""
    return B.behaviour_features(behaviour(spark, data_dir), B.UTILIZATION_FEATURES,
                                keep=("account_id",))


def payment_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum and pooled payment-to-balance ratios."""
    return B.behaviour_features(behaviour(spark, data_dir), B.PAYMENT_FEATURES,
                                keep=("account_id",))


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Persist a feature table (cutting its lineage) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def behaviour_feature_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All 39 features and the label per account, written as a table."""
    path = out_path or work_dir(spark, "behaviour_features")
    return write_feature_table(features(spark, data_dir), path)


def account_split(spark: SparkSession, data_dir: str, seed: int = 42, train_share: float = 0.7,
                  out_path: str | None = None) -> DataFrame:
    """Deterministic 70/30 split: a hash of ``(account_id, seed)``.

    A hash, unlike ``randomSplit``, gives the same split whatever the row
    order or partitioning.  Writes the split partitioned by ``split`` (so
    the train and test tables are two folders) and reads it back.
    """
    df = behaviour(spark, data_dir).select("account_id")
    out = df.select("account_id", split_column("account_id", seed, train_share).alias("split"))
    path = out_path or work_dir(spark, "account_split")
    out.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("account_id", "split")


def split_column(key: str, seed: int, train_share: float = 0.7) -> Column:
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10000))
    return F.when(bucket < int(round(train_share * 10000)), F.lit("train")).otherwise(F.lit("test"))


# ---------------------------------------------------------------- screens

def _discrete_long(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    names = names or B.DISCRETE_FEATURES
    return unpivot_features(features(spark, data_dir, names), names, ["label"], "int")


def feature_kinds(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Numeric when a feature has more than ``limit`` distinct values."""
    long = unpivot_features(features(spark, data_dir), B.FEATURES, [], "double")
    return (long.where(F.col("value").isNotNull())
            .groupBy("feature").agg(F.count_distinct("value").alias("n_distinct"))
            .select("feature", "n_distinct",
                    F.when(F.col("n_distinct") > limit, "numeric").otherwise("categorical").alias("kind")))


def value_bad_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and bad rate for every value of every feature."""
    long = unpivot_features(features(spark, data_dir), B.FEATURES, ["label"], "double")
    return (long.groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("long").alias("n_bad"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n")))


def _value_counts(spark, data_dir) -> DataFrame:
    return (_discrete_long(spark, data_dir).groupBy("feature", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def bin_share_check(spark: SparkSession, data_dir: str, floor: float = SMALL_BIN_SHARE) -> DataFrame:
    """Share of accounts per value, flagging features with a bin under 5%."""
    by_feature = Window.partitionBy("feature")
    counts = _value_counts(spark, data_dir)
    share = F.col("n") / F.sum("n").over(by_feature)
    return (counts.withColumn("share", share)
            .withColumn("small_bin", F.min("share").over(by_feature) < floor)
            .select("feature", "value", "n", "share", "small_bin"))


def dominant_feature_screen(spark: SparkSession, data_dir: str, limit: float = DOMINANT_SHARE) -> DataFrame:
    """Drop features whose most common value holds more than 95% of accounts."""
    by_feature = Window.partitionBy("feature")
    counts = _value_counts(spark, data_dir).withColumn("share", F.col("n") / F.sum("n").over(by_feature))
    return (counts.groupBy("feature").agg(F.max("share").alias("max_share"))
            .withColumn("keep", F.col("max_share") <= limit))


def bad_rate_monotone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the bad rate is monotone across each feature's ordered values."""
    counts = bin_counts(_discrete_long(spark, data_dir), "value")
    return is_monotone(counts, order="value")


def woe_iv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE of every value of every discrete feature, and each feature's IV."""
    counts = bin_counts(_discrete_long(spark, data_dir), "value")
    return woe_iv(counts).withColumn("iv_pass", F.col("iv") >= IV_SCREEN) \
        .select("feature", "value", "n", "n_bad", "n_good", "bad_rate", "woe", "iv", "iv_pass")


def iv_feature_ranking(spark: SparkSession, data_dir: str, minimum: float = IV_SCREEN) -> DataFrame:
    """Discrete features with IV at or above 0.02, ranked by IV."""
    ivs = woe_iv_table(spark, data_dir).select("feature", "iv").distinct()
    return (ivs.where(F.col("iv") >= minimum)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("iv"), "feature")).cast("int")))


# ---------------------------------------------------------------- merged bins and WOE

def merged_bins(feats: DataFrame, rules: dict[str, list] | None = None,
                keep: tuple[str, ...] = ("account_id", "label")) -> DataFrame:
    """Each rule-binned feature replaced by its bin index."""
    rules = rules or MERGE_RULES
    return feats.select(*keep, *[rule_bins(f, r).alias(f) for f, r in rules.items()])


def merged_woe_table(feats: DataFrame, rules: dict[str, list] | None = None) -> DataFrame:
    rules = rules or MERGE_RULES
    binned = merged_bins(feats, rules)
    long = unpivot_features(binned, list(rules), ["label"], "int").withColumnRenamed("value", "bin")
    return woe_iv(bin_counts(long, "bin")) \
        .select("feature", "bin", "n", "n_bad", "n_good", "bad_rate", "woe", "iv")


def merged_bin_woe_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """WOE and IV of the six hand-merged discrete features."""
    return merged_woe_table(features(spark, data_dir, list(MERGE_RULES)))


def worst_delinquency_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate, WOE and IV of the worst delinquency in three months."""
    rules = {"maxDelqL3M": MERGE_RULES["maxDelqL3M"]}
    return merged_woe_table(features(spark, data_dir, ["maxDelqL3M"]), rules)


def woe_lookup(woe: DataFrame) -> dict[str, dict[int, float]]:
    """Collect a WOE table (features x bins rows, bounded by the bin rules)."""
    table: dict[str, dict[int, float]] = {}
    for row in woe.select("feature", "bin", "woe").collect():
        table.setdefault(row["feature"], {})[int(row["bin"])] = row["woe"]
    return table


def woe_column(bin_col: Column, mapping: dict[int, float]) -> Column:
    """Bin index to WOE through a literal map; an unseen bin encodes as 0."""
    pairs = []
    for b, w in sorted(mapping.items()):
        pairs += [F.lit(int(b)), F.lit(w).cast("double")]
    if not pairs:
        return F.lit(0.0)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), bin_col), F.lit(0.0))


def woe_encode(binned: DataFrame, table: dict[str, dict[int, float]],
               keep: tuple[str, ...] = ("account_id", "label")) -> DataFrame:
    """Replace each binned feature by ``<feature>_WOE`` (a per-row projection)."""
    return binned.select(*keep, *[woe_column(F.col(f), m).alias(f"{f}_WOE") for f, m in table.items()])


def woe_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's merged bins replaced by their training WOE."""
    feats = features(spark, data_dir, list(MERGE_RULES))
    table = woe_lookup(merged_woe_table(feats))
    table = {f: table.get(f, {}) for f in MERGE_RULES}
    return woe_encode(merged_bins(feats), table)


# ---------------------------------------------------------------- univariate power, correlation

def feature_ks_ar(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS and accuracy ratio of every feature against the bad label."""
    long = unpivot_features(features(spark, data_dir), B.FEATURES, ["label"], "double")
    return ks_ar(long, "value", group="feature")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 39 features."""
    return pearson(features(spark, data_dir), B.FEATURES)


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests
# Stated independently of the expressions above: the panel is unpivoted to
# one row per account, month (and flag), and windows become FILTER clauses.

_DELQ_LONG = """
    SELECT account_id, label,
           CAST(substr(name, 5, 1) AS INTEGER) AS k,
           CAST(substr(name, 7) AS INTEGER) AS month, flag
    FROM (UNPIVOT behaviour ON COLUMNS('^Delq[123]_[0-9]+$') INTO NAME name VALUE flag)
"""

DELINQUENCY_WINDOW_FEATURES_SQL = f"""
WITH d AS ({_DELQ_LONG}), acc AS (SELECT account_id FROM behaviour)
SELECT acc.account_id,
""" + ",\n".join(
    [f"  CAST(coalesce(max(k) FILTER (WHERE flag = 1 AND month > {12 - w}), 0) AS INTEGER) AS maxDelqL{w}M"
     for w in (1, 3, 6, 12)]
    + [f"  CAST(count(*) FILTER (WHERE flag = 1 AND k = {k + 1} AND month > {12 - w}) AS INTEGER) AS M{k}FreqL{w}M"
       for w in (1, 3, 6, 12) for k in (0, 1, 2)]) + """
FROM acc LEFT JOIN d ON acc.account_id = d.account_id
GROUP BY acc.account_id
"""

WORST_DELINQUENCY_WOE_SQL = f"""
WITH d AS ({_DELQ_LONG}),
lv AS (SELECT b.account_id, b.label,
              coalesce(max(d.k) FILTER (WHERE d.flag = 1 AND d.month > 9), 0) AS v
       FROM behaviour b LEFT JOIN d ON b.account_id = d.account_id GROUP BY b.account_id, b.label),
c AS (SELECT CASE WHEN v = 0 THEN 0 WHEN v = 1 THEN 1 ELSE 2 END AS bin, count(*) AS n,
             sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_bad,
             sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_good
      FROM lv GROUP BY 1),
t AS (SELECT sum(n_bad) AS tb, sum(n_good) AS tg FROM c),
s AS (SELECT c.*, t.tb, t.tg,
             CASE WHEN n_bad = 0 OR n_good = 0 THEN 0.5 ELSE 0.0 END AS pad FROM c CROSS JOIN t),
r AS (SELECT *, CASE WHEN tb > 0 AND tg > 0 THEN (n_good + pad) / tg END AS gs,
                CASE WHEN tb > 0 AND tg > 0 THEN (n_bad + pad) / tb END AS bs FROM s)
SELECT 'maxDelqL3M' AS feature, CAST(bin AS INTEGER) AS bin, CAST(n AS BIGINT) AS n,
       CAST(n_bad AS BIGINT) AS n_bad, CAST(n_good AS BIGINT) AS n_good,
       CAST(n_bad AS DOUBLE) / n AS bad_rate, ln(gs / bs) AS woe,
       sum((gs - bs) * ln(gs / bs)) OVER () AS iv
FROM r
"""

UTILIZATION_WINDOW_FEATURES_SQL = """
WITH s AS (
  SELECT account_id, CAST(substr(name, 7) AS INTEGER) AS month,
         CASE WHEN isnan(spend) THEN NULL ELSE spend END AS spend,
         CASE WHEN isnan(Loan_Amount) OR Loan_Amount = 0 THEN NULL ELSE Loan_Amount END AS lim
  FROM (UNPIVOT (SELECT account_id, Loan_Amount, COLUMNS('^Spend_[0-9]+$') FROM behaviour)
        ON COLUMNS('^Spend_[0-9]+$') INTO NAME name VALUE spend)),
u AS (SELECT account_id, month, spend / lim AS u FROM s),
p AS (SELECT a.account_id, a.month, a.u, b.u AS prev
      FROM u a LEFT JOIN u b ON a.account_id = b.account_id AND b.month = a.month - 1)
SELECT account_id,
""" + ",\n".join(
    [f"  avg(u) FILTER (WHERE month > {12 - w}) AS avgUrateL{w}M,\n  max(u) FILTER (WHERE month > {12 - w}) AS maxUrateL{w}M"
     for w in (1, 3, 6, 12)]
    + [f"  CAST(count(*) FILTER (WHERE month >= {14 - w} AND u > prev) AS INTEGER) AS increaseUrateL{w}M"
       for w in (3, 6, 12)]) + """
FROM p GROUP BY account_id
"""

PAYMENT_WINDOW_FEATURES_SQL = """
WITH pay AS (
  SELECT account_id, CAST(substr(name, 9) AS INTEGER) AS month, CASE WHEN isnan(v) THEN NULL ELSE v END AS pay
  FROM (UNPIVOT (SELECT account_id, COLUMNS('^Payment_[0-9]+$') FROM behaviour)
        ON COLUMNS('^Payment_[0-9]+$') INTO NAME name VALUE v)),
bal AS (
  SELECT account_id, CAST(substr(name, 4) AS INTEGER) + 1 AS month, CASE WHEN isnan(v) THEN NULL ELSE v END AS bal
  FROM (UNPIVOT (SELECT account_id, COLUMNS('^OS_[0-9]+$') FROM behaviour)
        ON COLUMNS('^OS_[0-9]+$') INTO NAME name VALUE v)),
j AS (SELECT pay.account_id, pay.month, pay.pay, bal.bal,
             CASE WHEN pay.pay IS NULL OR bal.bal IS NULL THEN NULL
                  WHEN bal.bal > 0 THEN pay.pay / bal.bal ELSE 1.0 END AS ratio
      FROM pay JOIN bal ON pay.account_id = bal.account_id AND pay.month = bal.month)
SELECT account_id,
""" + ",\n".join(
    f"""  min(ratio) FILTER (WHERE month > {12 - w}) AS minPayL{w}M,
  max(ratio) FILTER (WHERE month > {12 - w}) AS maxPayL{w}M,
  CASE WHEN count(*) FILTER (WHERE month > {12 - w} AND ratio IS NOT NULL) = 0 THEN NULL
       WHEN sum(bal) FILTER (WHERE month > {12 - w} AND ratio IS NOT NULL) <= 0 THEN 1.0
       ELSE sum(pay) FILTER (WHERE month > {12 - w} AND ratio IS NOT NULL)
            / sum(bal) FILTER (WHERE month > {12 - w} AND ratio IS NOT NULL) END AS avgPayL{w}M"""
    for w in (1, 3, 6, 12)) + """
FROM j GROUP BY account_id
"""

BEHAVIOUR_MONTHS_LONG_SQL = """
WITH m AS (SELECT unnest(range(0, 13)) AS month)
SELECT b.account_id, CAST(m.month AS INTEGER) AS month,
  CASE m.month """ + " ".join(f"WHEN {i} THEN Delq1_{i}" for i in range(1, 13)) + """ END AS delq1,
  CASE m.month """ + " ".join(f"WHEN {i} THEN Delq2_{i}" for i in range(1, 13)) + """ END AS delq2,
  CASE m.month """ + " ".join(f"WHEN {i} THEN Delq3_{i}" for i in range(1, 13)) + """ END AS delq3,
  CASE m.month """ + " ".join(f"WHEN {i} THEN (CASE WHEN isnan(Spend_{i}) THEN NULL ELSE Spend_{i} END)"
                              for i in range(1, 13)) + """ END AS spend,
  CASE m.month """ + " ".join(f"WHEN {i} THEN (CASE WHEN isnan(Payment_{i}) THEN NULL ELSE Payment_{i} END)"
                              for i in range(1, 13)) + """ END AS payment,
  CASE m.month """ + " ".join(f"WHEN {i} THEN (CASE WHEN isnan(OS_{i}) THEN NULL ELSE OS_{i} END)"
                              for i in range(0, 12)) + """ END AS os,
  CASE WHEN isnan(b.Loan_Amount) THEN NULL ELSE b.Loan_Amount END AS loan_amount, b.label
FROM behaviour b CROSS JOIN m
"""


def behaviour_features_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 39 features as of every month 1..12, for tracking how accounts'
    risk profiles move over the year (trailing windows over the long panel)."""
    return B.features_by_month(B.months_to_long(behaviour(spark, data_dir)))


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts that move from each delinquency stage to each other, month by month."""
    return B.stage_moves(behaviour(spark, data_dir))


DELINQUENCY_ROLL_RATES_SQL = f"""
WITH stages AS (SELECT account_id, month, label, CASE WHEN delq3 = 1 THEN 3 WHEN delq2 = 1 THEN 2 WHEN delq1 = 1 THEN 1 ELSE 0 END AS stage
                FROM ({BEHAVIOUR_MONTHS_LONG_SQL}) WHERE month >= 1),
moves AS (SELECT month, label, lag(stage) OVER (PARTITION BY account_id ORDER BY month) AS a, stage AS b FROM stages)
SELECT CAST(m AS INTEGER) AS month, CAST(f AS INTEGER) AS from_stage, CAST(t AS INTEGER) AS to_stage,
       count(a) AS n, count(*) FILTER (WHERE label = 1) AS n_bad,
       count(a) / nullif((SELECT count(*) FROM stages WHERE stage = f AND stages.month = m - 1), 0) AS share
FROM range(2, 13) months(m) CROSS JOIN range(4) x(f) CROSS JOIN range(4) y(t)
LEFT JOIN moves ON moves.month = m AND a = f AND b = t
GROUP BY m, f, t
"""
