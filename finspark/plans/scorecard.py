"""Scorecard modelling: screening, logistic fits, stepwise selection,
evaluation, and a savable scorecard applied to unseen accounts.

Only bin counts, ``p x p`` matrices and coefficients reach the driver; every
pass over accounts is a Spark aggregation, and scoring is one projection
with no shuffle.
"""

from __future__ import annotations

import json
import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.operators import behaviour as B
from finspark.operators import chimerge as CM
from finspark.operators.binning import bin_counts, rule_bins, unpivot_features, woe_iv
from finspark.operators.logit import compress, fit_logit, fit_logits, terms_frame
from finspark.operators.moments import gram_matrix, pearson
from finspark.operators.ranking import ks_ar, running_counts
from finspark.plans import credit as C
from finspark.session import work_dir

CORRELATION_LIMIT = 0.7
VIF_LIMIT = 10.0
P_VALUE_LIMIT = 0.1
START_FEATURES = 5
#: Candidates that forward selection fits in the same passes.
LOOK_AHEAD = 8
BASE_POINTS = 500.0
PDO = 50.0
PASS_LEVEL = 0.30
GBT_PARAMS = dict(maxIter=100, maxDepth=3, stepSize=0.1, seed=7)
TOP_IMPORTANT = 5


def to_points(log_odds: Column) -> Column:
    """``500 - 50 / ln 2 * log_odds``: higher points are safer."""
    return F.lit(BASE_POINTS) - F.lit(PDO / math.log(2)) * log_odds


def log_odds(coefficients: dict[str, float]) -> Column:
    """Intercept plus the weighted sum of the model's columns."""
    expr = F.lit(float(coefficients.get("intercept", 0.0)))
    for term, coef in coefficients.items():
        if term != "intercept":
            expr = expr + F.lit(float(coef)) * F.col(term)
    return expr


# ---------------------------------------------------------------- screens on the six merged features

def woe_columns() -> list[str]:
    return [f"{f}_WOE" for f in C.MERGE_RULES]


def _encoded(spark, data_dir) -> tuple[DataFrame, dict[str, float]]:
    feats = C.features(spark, data_dir, list(C.MERGE_RULES))
    woe = C.merged_woe_table(feats).persist()
    table = C.woe_lookup(woe)
    ivs = {r["feature"]: r["iv"] for r in woe.select("feature", "iv").distinct().collect()}
    encoded = C.woe_encode(C.merged_bins(feats), {f: table.get(f, {}) for f in C.MERGE_RULES})
    return encoded, ivs


def prune_correlated(encoded: DataFrame, ivs: dict[str, float], limit: float = CORRELATION_LIMIT) -> list[tuple]:
    """Greedy pruning in descending IV (then name): a feature is dropped when
    its absolute correlation with a kept, higher-ranked feature exceeds
    ``limit``.  Returns ``(feature, rank, iv, kept, dropped_by)``."""
    names = sorted(ivs, key=lambda f: (-(ivs[f] if ivs[f] is not None else -math.inf), f))
    corr = {}
    for r in pearson(encoded, [f"{f}_WOE" for f in names]).collect():
        corr[(r["feature_a"], r["feature_b"])] = corr[(r["feature_b"], r["feature_a"])] = r["corr"]
    kept, rows = [], []
    for rank, f in enumerate(names, start=1):
        by = next((k for k in kept if corr.get((f"{f}_WOE", f"{k}_WOE")) is not None
                   and abs(corr[(f"{f}_WOE", f"{k}_WOE")]) > limit), None)
        if by is None:
            kept.append(f)
        rows.append((f, rank, ivs[f], by is None, by))
    return rows


def correlated_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation screen of the six WOE features in descending IV."""
    encoded, ivs = _encoded(spark, data_dir)
    return spark.createDataFrame(prune_correlated(encoded, ivs),
                                 "feature string, rank int, iv double, kept boolean, dropped_by string")


def _kept(spark, data_dir):
    encoded, ivs = _encoded(spark, data_dir)
    rows = prune_correlated(encoded, ivs)
    kept = [r[0] for r in rows if r[3]]
    return encoded, ivs, kept


def vif(df: DataFrame, columns: list[str]) -> list[tuple]:
    """``VIF[i] = G[i,i] * inv(G)[i,i]`` for the uncentred Gram matrix."""
    if not columns:
        return []
    g = gram_matrix(df, columns)
    try:
        if np.linalg.cond(g) > 1e12:
            raise np.linalg.LinAlgError
        inv = np.linalg.inv(g)
    except np.linalg.LinAlgError:
        return [(c, None, False) for c in columns]
    return [(c, float(g[i, i] * inv[i, i]), bool(g[i, i] * inv[i, i] < VIF_LIMIT)) for i, c in enumerate(columns)]


def vif_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIF of each WOE feature kept by the correlation screen."""
    encoded, _, kept = _kept(spark, data_dir)
    rows = vif(encoded, [f"{f}_WOE" for f in kept])
    return spark.createDataFrame([(c[: -len("_WOE")], v, ok) for c, v, ok in rows],
                                 "feature string, vif double, below_limit boolean")


def logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the pruned WOE features with Wald p-values."""
    encoded, _, kept = _kept(spark, data_dir)
    cols = [f"{f}_WOE" for f in kept]
    return terms_frame(spark, fit_logit(encoded, cols))


def sign_check(encoded: DataFrame, full: list[dict] | None) -> list[tuple]:
    """Refit each feature with a positive coefficient alone; all in the same passes."""
    positive = [r["term"] for r in full or [] if r["term"] != "intercept" and r["coefficient"] > 0]
    if not positive:
        return []
    alone = fit_logits(compress(encoded, positive), [[t] for t in positive], intercept=False)
    return [(t, fit[0]["coefficient"], fit[0]["p_value"], fit[0]["coefficient"] < 0) for t, fit in zip(positive, alone) if fit]


def single_feature_sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each positive-coefficient feature refitted alone without an intercept."""
    encoded, _, kept = _kept(spark, data_dir)
    cols = [f"{f}_WOE" for f in kept]
    full = fit_logit(encoded, cols)
    return spark.createDataFrame(sign_check(encoded, full),
                                 "feature string, coefficient double, p_value double, negative boolean")


def forward_select(encoded: DataFrame, ranked: list[str], start: int = START_FEATURES) -> tuple[list[str], list[dict] | None]:
    """Keep each further candidate only if every coefficient (intercept
    included) is negative; returns the accepted columns and their final fit.

    The next few candidates are fitted together, each added to the columns
    accepted so far.  The first that passes is kept, which settles those before
    it; those after it are fitted again beside it."""
    weighted = compress(encoded, ranked).persist()
    accepted, rest = list(ranked[:start]), list(ranked[start:])
    final = fit_logit(encoded, accepted, weighted=weighted)
    while rest:
        warm = {r["term"]: r["coefficient"] for r in final or []}
        trials = fit_logits(weighted, [accepted + [c] for c in rest[:LOOK_AHEAD]], start=warm)
        passed = next((i for i, trial in enumerate(trials) if trial and all(r["coefficient"] < 0 for r in trial)), None)
        if passed is not None:
            accepted.append(rest[passed])
            final = trials[passed]
        rest = rest[len(trials) if passed is None else passed + 1:]
    weighted.unpersist()
    return accepted, final


def backward_eliminate(encoded: DataFrame, cols: list[str], alpha: float = P_VALUE_LIMIT) -> list[dict] | None:
    """Drop the feature with the largest p-value (ties: the later name) until
    all are at most ``alpha``."""
    weighted = compress(encoded, cols).persist()
    current = list(cols)
    warm = None
    while True:
        fit = fit_logit(encoded, current, weighted=weighted, start=warm)
        if fit is None:
            weighted.unpersist()
            return None
        feats = [r for r in fit if r["term"] != "intercept"]
        worst = max(feats, key=lambda r: (r["p_value"], r["term"]), default=None)
        if worst is None or worst["p_value"] <= alpha:
            weighted.unpersist()
            return fit
        current.remove(worst["term"])
        warm = {r["term"]: r["coefficient"] for r in fit if r["term"] != worst["term"]}


def _ranked_kept(spark, data_dir):
    encoded, ivs, kept = _kept(spark, data_dir)
    ranked = sorted(kept, key=lambda f: (-ivs[f], f))
    return encoded, [f"{f}_WOE" for f in ranked]


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stepwise forward selection keeping all-negative coefficients."""
    encoded, ranked = _ranked_kept(spark, data_dir)
    return terms_frame(spark, forward_select(encoded, ranked)[1])


def _backward(spark, data_dir):
    encoded, ranked = _ranked_kept(spark, data_dir)
    accepted, _ = forward_select(encoded, ranked)
    return encoded, backward_eliminate(encoded, accepted)


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination by p-value from the forward-selected features."""
    return terms_frame(spark, _backward(spark, data_dir)[1])


def _points(spark, data_dir):
    encoded, terms = _backward(spark, data_dir)
    coefs = {r["term"]: r["coefficient"] for r in terms or []}
    lo = log_odds(coefs)
    return encoded.select("account_id", "label", lo.alias("log_odds"), to_points(lo).alias("score"))


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds and points for every account from the final model."""
    return _points(spark, data_dir).select("account_id", "log_odds", "score")


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max, every bin listed."""
    spark = df.sparkSession
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n long")
    width = (hi - lo) / bins
    edges = [lo + k * width for k in range(1, bins)]
    idx = F.lit(1) + sum((F.when(F.col(col) >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    if hi == lo:
        idx = F.lit(1)
    counts = {r["bin"]: r["n"] for r in df.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(b, lo + (b - 1) * width, lo + b * width, int(counts.get(b, 0))) for b in range(1, bins + 1)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double, n long")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of scorecard points."""
    return histogram(_points(spark, data_dir), "score")


def evaluate(scored: DataFrame, score: str = "log_odds") -> DataFrame:
    stats = ks_ar(scored, score)
    return stats.select("n", "ks", "ar", F.coalesce((F.col("ks") > PASS_LEVEL) & (F.col("ar") > PASS_LEVEL),
                                                    F.lit(False)).alias("passed"))


def ks_ar_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS and AR of the scorecard, accepted when both exceed 0.30."""
    return evaluate(_points(spark, data_dir))


def tree_feature_importance(spark: SparkSession, data_dir: str, top: int = TOP_IMPORTANT) -> DataFrame:
    """Gradient-boosted tree importance of the 39 features; top five kept."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    feats = C.features(spark, data_dir).fillna(0.0)
    data = VectorAssembler(inputCols=B.FEATURES, outputCol="x", handleInvalid="keep").transform(feats)
    model = GBTClassifier(featuresCol="x", labelCol="label", **GBT_PARAMS).fit(data)
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(B.FEATURES, imp), key=lambda t: (-t[1], t[0]))
    rows = [(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int").where(F.col("rank") <= top)


# ---------------------------------------------------------------- ChiMerge bins

def _numeric_long(spark, data_dir, names=None) -> DataFrame:
    names = names or B.FEATURES
    return unpivot_features(C.features(spark, data_dir, names), names, ["label"], "double")


def numeric_features(spark: SparkSession, data_dir: str) -> list[str]:
    return [r["feature"] for r in C.feature_kinds(spark, data_dir).where(F.col("kind") == "numeric").collect()]


def chi_merge_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ChiMerge bins (at most five, each at least 5%) of numeric features:
    one row per bin with its closed right edge (null for the last)."""
    names = sorted(numeric_features(spark, data_dir))
    return CM.fit_bins(_numeric_long(spark, data_dir, names), 5, 0.05, monotone=False)


def monotone_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monotone ChiMerge bins of numeric features, with the accounts
    assigned to them counted per bin."""
    names = sorted(numeric_features(spark, data_dir))
    long = _numeric_long(spark, data_dir, names)
    fitted = CM.fit_bins(long, 5, 0.05, monotone=True).collect()
    cuts = CM.cuts_of(fitted)
    limits = {r["feature"]: r["max_bins"] for r in fitted}
    assigned = long.withColumn("bin", CM.interval_bin(F.col("value"), CM._cut_map(cuts)[F.col("feature")]))
    counts = bin_counts(assigned, "bin")
    limit = F.create_map(*[x for f, m in limits.items() for x in (F.lit(f), F.lit(m))])
    return counts.select("feature", limit[F.col("feature")].alias("max_bins"), "bin", "n", "n_bad", "bad_rate")


# ---------------------------------------------------------------- the savable scorecard

class Scorecard:
    """Bins, WOE per bin and coefficients; ``transform`` is one projection."""

    def __init__(self, bins: dict[str, dict], woe: dict[str, dict[int, float]], coefficients: dict[str, float]):
        self.bins, self.woe, self.coefficients = bins, woe, coefficients

    @property
    def features(self) -> list[str]:
        return [t[: -len("_WOE")] for t in self.coefficients if t != "intercept"]

    def bin_column(self, feature: str) -> Column:
        spec = self.bins[feature]
        if spec["kind"] == "rules":
            return rule_bins(feature, [tuple(r) for r in spec["rules"]])
        return CM.assign(F.col(feature), spec["cuts"])

    def encode(self, feats: DataFrame, keep=("account_id",)) -> DataFrame:
        cols = [C.woe_column(self.bin_column(f), self.woe.get(f, {})).alias(f"{f}_WOE") for f in self.features]
        return feats.select(*keep, *cols)

    def transform(self, feats: DataFrame, keep=("account_id",)) -> DataFrame:
        lo = log_odds(self.coefficients)
        return self.encode(feats, keep).select(*keep, lo.alias("log_odds"), to_points(lo).alias("score"))

    def reasons(self, feats: DataFrame) -> DataFrame:
        """Points that each feature costs an account against the feature's best bin, costliest first.

        One row per account and feature; ties go by name.  Ranks are taken
        inside the account's row, so nothing is shuffled."""
        def cost(feature: str) -> Column:
            weight = -PDO / math.log(2) * self.coefficients[f"{feature}_WOE"]
            best = max(weight * woe for woe in self.woe[feature].values())
            lost = F.lit(best) - F.lit(weight) * F.col(f"{feature}_WOE")
            return F.struct((F.lit(0.0) - lost).alias("gain"), F.lit(feature).alias("feature"), F.col(f"{feature}_WOE").alias("woe"))

        costs = F.array(*map(cost, self.features)) if self.features else F.array().cast(
            "array<struct<gain: double, feature: string, woe: double>>")
        return self.encode(feats).select("account_id", F.posexplode(F.array_sort(costs)).alias("place", "cost")).select(
            "account_id", "cost.feature", "cost.woe", (F.lit(0.0) - F.col("cost.gain")).alias("points_lost"),
            (F.col("place") + 1).alias("reason_rank"))

    def to_json(self) -> str:
        woe = {f: {str(k): v for k, v in m.items()} for f, m in self.woe.items()}
        return json.dumps({"bins": self.bins, "woe": woe, "coefficients": self.coefficients}, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Scorecard":
        doc = json.loads(text)
        woe = {f: {int(k): v for k, v in m.items()} for f, m in doc["woe"].items()}
        return cls(doc["bins"], woe, doc["coefficients"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        return cls.from_json(spark.read.json(path).first()["model"])


def develop(train: DataFrame, report: dict | None = None) -> Scorecard:
    """Fit a scorecard on training accounts (``account_id, label`` and the 39
    features): bins, WOE, IV screen, correlation screen, VIF, forward and
    backward selection."""
    report = report if report is not None else {}
    others = [f for f in B.FEATURES if f not in C.MERGE_RULES]
    long = unpivot_features(train, others, ["label"], "double")
    fitted = CM.fit_bins(long, 5, 0.05, monotone=True).collect()
    bins: dict[str, dict] = {f: {"kind": "rules", "rules": [list(r) for r in rules]} for f, rules in C.MERGE_RULES.items()}
    for f, cuts in CM.cuts_of(fitted).items():
        bins[f] = {"kind": "cuts", "cuts": cuts}
    card = Scorecard(bins, {}, {})
    binned = train.select("account_id", "label", *[card.bin_column(f).alias(f) for f in B.FEATURES])
    stats = woe_iv(bin_counts(unpivot_features(binned, B.FEATURES, ["label"], "int").withColumnRenamed("value", "bin"),
                              "bin")).collect()
    woe: dict[str, dict[int, float]] = {}
    ivs: dict[str, float] = {}
    for r in stats:
        woe.setdefault(r["feature"], {})[int(r["bin"])] = r["woe"] if r["woe"] is not None else 0.0
        ivs[r["feature"]] = r["iv"]
    passed = [f for f in B.FEATURES if ivs.get(f) is not None and ivs[f] >= C.IV_SCREEN]
    report["iv"] = {f: ivs.get(f) for f in B.FEATURES}
    encoded = C.woe_encode(binned, {f: woe[f] for f in passed}, keep=("account_id", "label")).persist()
    pruned = prune_correlated(encoded, {f: ivs[f] for f in passed})
    kept = [r[0] for r in pruned if r[3]]
    report["correlation"] = pruned
    report["vif"] = vif(encoded, [f"{f}_WOE" for f in kept])
    ranked = [f"{f}_WOE" for f in sorted(kept, key=lambda f: (-ivs[f], f))]
    accepted, _ = forward_select(encoded, ranked)
    final = backward_eliminate(encoded, accepted) or []
    # A positive coefficient would reward risk: drop the largest and fit again until there is none.
    while wrong := [r for r in final if r["term"] != "intercept" and r["coefficient"] >= 0]:
        worst = max(wrong, key=lambda r: (r["coefficient"], r["term"]))["term"]
        final = backward_eliminate(encoded, [r["term"] for r in final if r["term"] not in ("intercept", worst)]) or []
    coefs = {r["term"]: r["coefficient"] for r in final}
    report["terms"] = final
    encoded.unpersist()
    chosen = [t[: -len("_WOE")] for t in coefs if t != "intercept"]
    return Scorecard({f: bins[f] for f in chosen}, {f: woe[f] for f in chosen}, coefs)


def scorecard_development(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          seed: int = 42, report: dict | None = None) -> DataFrame:
    """End-to-end development on a 70/30 split; returns held-out scores.

    Writes the split tables, the fitted model (reloadable) and a report with
    the IV, correlation and VIF screens and KS/AR on train and test."""
    out = out_dir or work_dir(spark, "scorecard")
    report = report if report is not None else {}
    split = C.account_split(spark, data_dir, seed, out_path=os.path.join(out, "split"))
    feats = C.features(spark, data_dir).join(split, "account_id")
    feats.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out, "accounts"))
    accounts = spark.read.parquet(os.path.join(out, "accounts"))
    train, test = (accounts.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    card = develop(train, report)
    model_path = os.path.join(out, "model")
    card.save(spark, model_path)
    card = Scorecard.load(spark, model_path)
    both = (card.transform(train, keep=("account_id", "label")).withColumn("part", F.lit("train"))
            .unionByName(card.transform(test, keep=("account_id", "label")).withColumn("part", F.lit("test"))))
    for row in ks_ar(both, "log_odds", group="part").collect():
        passed = row["ks"] is not None and row["ar"] is not None and row["ks"] > PASS_LEVEL and row["ar"] > PASS_LEVEL
        report[f"ks_ar_{row['part']}"] = {"n": row["n"], "ks": row["ks"], "ar": row["ar"], "passed": passed}
    spark.createDataFrame([(json.dumps(report, default=str),)], "report string").coalesce(1) \
        .write.mode("overwrite").json(os.path.join(out, "report"))
    return card.transform(test)


def cutoffs(scored: DataFrame) -> DataFrame:
    """What each whole number of points would do as a cut-off, from accounts with ``score`` and ``label``.

    Accounts with at least that many points are accepted, the others refused."""
    one = F.lit("all")
    counts = (scored.where(F.col("score").isNotNull()).groupBy(F.floor("score").cast("int").alias("points"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_bad")).withColumn("group", one))
    total = counts.groupBy("group").agg(F.sum("n").alias("all"), F.sum("n_bad").alias("all_bad"))
    refused, refused_bad = F.col("cum_n") - F.col("n"), F.col("cum_n_bad") - F.col("n_bad")
    return running_counts(counts, "group", "points", ["n", "n_bad"]).join(F.broadcast(total), "group").select(
        "points", "n", "n_bad", ((F.col("all") - refused) / F.col("all")).alias("accept_share"),
        ((F.col("all_bad") - refused_bad) / (F.col("all") - refused)).alias("accept_bad_rate"),
        F.try_divide(refused_bad, F.col("all_bad")).alias("bad_refused_share"))


def scorecard_cutoffs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Acceptance and bad rates of every possible cut-off on the held-out accounts of a new scorecard."""
    out = out_dir or work_dir(spark, "scorecard")
    scored = scorecard_development(spark, data_dir, out_dir=out)
    labels = spark.read.parquet(os.path.join(out, "accounts")).select("account_id", "label")
    return cutoffs(scored.join(labels, "account_id"))


def saved_scorecard(spark: SparkSession, data_dir: str, model_path: str | None = None) -> Scorecard:
    """Load a saved scorecard, developed first when no path is given."""
    if model_path is None:
        base = work_dir(spark, "scorecard")
        scorecard_development(spark, data_dir, out_dir=base)
        model_path = os.path.join(base, "model")
    return Scorecard.load(spark, model_path)


def score_reasons(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """What lowers each account's score: the points lost per feature of a saved scorecard."""
    return saved_scorecard(spark, data_dir, model_path).reasons(C.features(spark, data_dir))


def scorecard_scoring(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      out_path: str | None = None) -> DataFrame:
    """Score every account with a saved scorecard (developed first when no
    model path is given) and write the scored table."""
    card = saved_scorecard(spark, data_dir, model_path)
    path = out_path or work_dir(spark, "scored")
    card.transform(C.features(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
