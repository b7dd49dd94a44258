import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from finspark.operators import chimerge as CM
from finspark.operators.logit import compress, fit_logit, fit_logits
from finspark.plans import credit as C
from finspark.plans import scorecard as SC
from finspark.plans.scorecard_stage import ScorecardEstimator


def _newton(x, y, intercept=True):
    X = np.column_stack([np.ones(len(x))] + [x]) if intercept else x
    b = np.zeros(X.shape[1])
    for _ in range(100):
        mu = 1 / (1 + np.exp(-X @ b))
        H = X.T @ (X * (mu * (1 - mu))[:, None])
        b = b + np.linalg.solve(H, X.T @ (y - mu))
    mu = 1 / (1 + np.exp(-X @ b))
    H = X.T @ (X * (mu * (1 - mu))[:, None])
    return b, np.sqrt(np.diag(np.linalg.inv(H)))


@pytest.mark.parametrize("intercept", [True, False])
def test_logit_matches_numpy(spark, intercept):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 4, (400, 2)).astype(float) - 1.5
    y = (rng.random(400) < 1 / (1 + np.exp(-(0.3 - 0.8 * x[:, 0] + 0.4 * x[:, 1])))).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y)], "a double, b double, label int")
    rows = fit_logit(df, ["a", "b"], intercept=intercept)
    beta, se = _newton(x, y, intercept)
    assert [r["coefficient"] for r in rows] == pytest.approx(list(beta), rel=1e-8)
    assert [r["std_error"] for r in rows] == pytest.approx(list(se), rel=1e-6)
    for r in rows:
        assert r["p_value"] == pytest.approx(math.erfc(abs(r["coefficient"] / r["std_error"]) / math.sqrt(2)))


def test_separation_gives_no_fit(spark):
    df = spark.createDataFrame([(float(v), int(v > 0)) for v in (-2, -1, 1, 2) * 5], "a double, label int")
    assert fit_logit(df, ["a"]) is None


def test_models_fitted_together_are_those_fitted_alone(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 3, (600, 4)).astype(float)
    y = (rng.random(600) < 1 / (1 + np.exp(1 - x @ [0.9, -0.5, 0.2, 0.0]))).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(c)) for r, c in zip(x, y)], "a double, b double, c double, d double, label int")
    df = df.withColumn("sure", F.col("label").cast("double"))
    models = [["a"], ["b", "c"], ["sure"], ["d", "a", "b"], []]
    together = fit_logits(compress(df, ["a", "b", "c", "d", "sure"]), models)
    assert together[2] is None
    for features, fit in zip(models, together):
        alone = fit_logit(df, features)
        assert (fit is None) == (alone is None)
        for r, s in zip(fit or [], alone or [], strict=True):
            assert r["term"] == s["term"] and r["coefficient"] == pytest.approx(s["coefficient"], rel=1e-8, abs=1e-9)


def test_forward_selection_accepts_only_negative_coefficients(spark, monkeypatch):
    """The same choice as trying one candidate after the other."""
    rng = np.random.default_rng(5)
    x = rng.integers(0, 3, (900, 6)).astype(float)
    x[:, 4] = np.where(rng.random(900) < 0.7, x[:, 0], x[:, 4])
    y = (rng.random(900) < 1 / (1 + np.exp(0.2 + x @ [0.8, 0.5, -0.4, 0.3, 0.1, 0.4]))).astype(int)
    names = [f"f{i}" for i in range(6)]
    df = spark.createDataFrame([(*map(float, r), int(c)) for r, c in zip(x, y)], ", ".join(f"{n} double" for n in names) + ", label int")
    accepted = names[:1]
    for candidate in names[1:]:
        fit = fit_logit(df, accepted + [candidate])
        if all(r["coefficient"] < 0 for r in fit):
            accepted.append(candidate)
    assert 2 < len(accepted) < 6
    for ahead in (1, 2, 8):
        monkeypatch.setattr(SC, "LOOK_AHEAD", ahead)
        chosen, final = SC.forward_select(df, names, start=1)
        assert chosen == accepted and [r["term"] for r in final] == ["intercept", *accepted]


def test_points(spark):
    odds = [0.0, -math.log(2), math.log(4)]
    got = spark.createDataFrame([(o,) for o in odds], "o double").select(SC.to_points(F.col("o"))).collect()
    assert [r[0] for r in got] == pytest.approx([500, 550, 400])


def test_log_odds_add_up(spark):
    row = spark.createDataFrame([(2.0, 3.0)], "a double, b double").select(SC.log_odds({"intercept": -1.0, "a": 0.5, "b": -2.0})).first()
    assert row[0] == pytest.approx(-1 + 1 - 6)


def test_vif_matches_least_squares(spark):
    rng = np.random.default_rng(8)
    x = rng.random((200, 3))
    x[:, 2] += x[:, 0]
    got = SC.vif(spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double"), ["a", "b", "c"])
    for i, (name, value, _) in enumerate(got):
        rest = np.delete(x, i, axis=1)
        left = x[:, i] - rest @ np.linalg.lstsq(rest, x[:, i], rcond=None)[0]
        assert name == "abc"[i] and value == pytest.approx((x[:, i] ** 2).sum() / (left ** 2).sum())


def test_the_weaker_of_two_correlated_features_goes(spark):
    rng = np.random.default_rng(9)
    a, b = rng.random(300), rng.random(300)
    rows = [(float(p), float(p + 0.1 * q), float(q)) for p, q in zip(a, b)]
    pruned = SC.prune_correlated(spark.createDataFrame(rows, "weak_WOE double, strong_WOE double, other_WOE double"),
                                 {"weak": 0.2, "strong": 0.5, "other": 0.1})
    assert pruned == [("strong", 1, 0.5, True, None), ("weak", 2, 0.2, False, "strong"), ("other", 3, 0.1, True, None)]


def test_chi_merge_respects_constraints():
    counts = [[50 - i, i % 7 + 1, float(i)] for i in range(40)]
    bins = CM.chi_merge(counts, 5, 0.05)
    total = sum(g + b for g, b, _ in counts)
    assert len(bins) <= 5
    assert all((g + b) / total >= 0.05 for g, b, _ in bins)
    assert all(g > 0 and b > 0 for g, b, _ in bins)
    assert [u for _, _, u in bins] == sorted(u for _, _, u in bins)


def test_monotone_bins_are_monotone(spark, sf):
    rows = SC.monotone_bins(spark, sf).where(F.col("bin") >= 0).collect()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r["feature"], []).append((r["bin"], r["bad_rate"]))
    for feature, bins in by_feature.items():
        rates = [b for _, b in sorted(bins)]
        steps = np.diff(rates)
        assert len(rates) <= 2 or np.all(steps >= -1e-12) or np.all(steps <= 1e-12), feature


def test_histogram_counts_everyone(spark, sf):
    hist = SC.score_histogram(spark, sf).collect()
    assert [r["bin"] for r in hist] == list(range(1, 11))
    assert sum(r["n"] for r in hist) == 500


def test_selection_laws(spark, sf):
    back = SC.backward_elimination(spark, sf).collect()
    assert all(r["p_value"] <= 0.1 for r in back if r["term"] != "intercept")
    ks = SC.ks_ar_evaluation(spark, sf).first()
    assert ks["n"] == 500 and ks["passed"] == (ks["ks"] > 0.3 and ks["ar"] > 0.3)
    pruning = SC.correlated_feature_pruning(spark, sf).collect()
    assert sorted(r["rank"] for r in pruning) == list(range(1, 7))
    assert all((r["dropped_by"] is None) == r["kept"] for r in pruning)


def test_saved_scorecard_scores_identically(spark, sf):
    out = tempfile.mkdtemp(prefix="card-")
    report = {}
    held_out = SC.scorecard_development(spark, sf, out_dir=out, report=report)
    test_ids = spark.read.parquet(f"{out}/split").where(F.col("split") == "test").select("account_id")
    assert sorted(r[0] for r in held_out.select("account_id").collect()) == sorted(r[0] for r in test_ids.collect())
    card = SC.Scorecard.load(spark, f"{out}/model")
    assert all(c < 0 for t, c in card.coefficients.items() if t != "intercept")
    assert all(r["p_value"] <= 0.1 for r in report["terms"] if r["term"] != "intercept")
    again = card.transform(C.features(spark, sf)).withColumnRenamed("score", "again")
    pairs = again.join(held_out, "account_id").select("score", "again").collect()
    assert len(pairs) == held_out.count() and all(a == b for a, b in pairs)
    scored = SC.scorecard_scoring(spark, sf, model_path=f"{out}/model")
    twice = SC.scorecard_scoring(spark, sf, model_path=f"{out}/model")
    assert sorted(scored.collect()) == sorted(twice.collect())
    assert scored.count() == 500


def test_development_report_has_screens_and_both_evaluations(spark, sf):
    out = tempfile.mkdtemp(prefix="card-report-")
    report = {}
    SC.scorecard_development(spark, sf, out_dir=out, report=report).count()
    assert set(report) >= {"iv", "correlation", "vif", "terms", "ks_ar_train", "ks_ar_test"}
    assert report["ks_ar_train"]["n"] + report["ks_ar_test"]["n"] == 500


def test_score_reasons_explain_the_score(spark, sf, tmp_path):
    # Made-up model: two features share all their weights, and bins beyond those known count as 0.
    rules = {"kind": "cuts", "cuts": [0.2, 0.6]}
    woe = {"avgUrateL1M": {0: -1.0, 1: 0.5, 2: 1.5}, "maxUrateL3M": {0: 0.25, 1: -0.5}, "avgUrateL12M": {0: -1.0, 1: 0.5, 2: 1.5}}
    card = SC.Scorecard({f: rules for f in woe}, woe, {"intercept": -1.0, "maxUrateL3M_WOE": -0.75, "avgUrateL12M_WOE": -0.5, "avgUrateL1M_WOE": -0.5})
    card.save(spark, str(tmp_path))
    scores = {r["account_id"]: r["score"] for r in SC.scorecard_scoring(spark, sf, str(tmp_path)).collect()}
    reasons = {}
    for r in SC.score_reasons(spark, sf, str(tmp_path)).collect():
        reasons.setdefault(r["account_id"], []).append(r)
    assert reasons.keys() == scores.keys()
    sums = []
    for account, rows in reasons.items():
        rows.sort(key=lambda r: r["reason_rank"])
        assert [r["reason_rank"] for r in rows] == [1, 2, 3]
        assert rows == sorted(rows, key=lambda r: (-r["points_lost"], r["feature"]))
        sums.append(scores[account] + sum(r["points_lost"] for r in rows))
        for r in rows:
            points = {w: -50 / math.log(2) * card.coefficients[r["feature"] + "_WOE"] * w for w in [r["woe"], *woe[r["feature"]].values()]}
            best = max(points[w] for w in woe[r["feature"]].values())
            assert r["points_lost"] == pytest.approx(best - points[r["woe"]])
    assert max(sums) == pytest.approx(min(sums))


def test_model_without_features_gives_no_reasons(spark, sf):
    assert SC.Scorecard({}, {}, {"intercept": 1.0}).reasons(C.features(spark, sf)).count() == 0


def test_scorecard_in_a_pipeline(spark, sf, tmp_path):
    named = SQLTransformer(statement="SELECT * FROM __THIS__ WHERE account_id IS NOT NULL")
    accounts = C.features(spark, sf).withColumn("branch", F.lit("kept"))
    path = str(tmp_path / "pipeline")
    Pipeline(stages=[named, ScorecardEstimator()]).save(path)
    fitted = Pipeline.load(path).fit(accounts)
    fitted.save(str(tmp_path / "model"))
    card = fitted.stages[-1].scorecard
    assert card.features
    scored = PipelineModel.load(str(tmp_path / "model")).transform(accounts)
    assert scored.columns == accounts.columns + ["log_odds", "score"]
    assert sorted(scored.select("account_id", "log_odds", "score").collect()) == sorted(card.transform(accounts).collect())
