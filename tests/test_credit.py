import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from finspark.operators import behaviour as B
from finspark.operators.binning import bin_counts, woe_iv
from finspark.operators.ranking import ks_ar
from finspark.plans import credit as C
from finspark.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("job, sql, key", [
    (C.worst_delinquency_woe, C.WORST_DELINQUENCY_WOE_SQL, [1]),
    (C.delinquency_window_features, C.DELINQUENCY_WINDOW_FEATURES_SQL, [0]),
    (C.utilization_window_features, C.UTILIZATION_WINDOW_FEATURES_SQL, [0]),
    (C.payment_window_features, C.PAYMENT_WINDOW_FEATURES_SQL, [0]),
    (C.behaviour_months_long, C.BEHAVIOUR_MONTHS_LONG_SQL, [0, 1]),
    (C.delinquency_roll_rates, C.DELINQUENCY_ROLL_RATES_SQL, [0, 1, 2]),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql), key)


def _panel(spark, rows):
    """One-account panels; unspecified cells are 0 (made up for the test)."""
    schema = SCHEMAS["behaviour"]
    full = []
    for i, cells in enumerate(rows):
        base = {f.name: (0 if f.dataType.simpleString() == "int" else 0.0) for f in schema.fields}
        base.update(account_id=i + 1, label=0, Loan_Amount=1000.0)
        base.update(cells)
        full.append(tuple(base[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_three_month_golden_case(spark):
    panel = _panel(spark, [{
        "Spend_10": 100.0, "Spend_11": 300.0, "Spend_12": 200.0,
        "Payment_10": 50.0, "Payment_11": 30.0, "Payment_12": 100.0,
        "OS_9": 100.0, "OS_10": 0.0, "OS_11": 400.0,
        "Delq1_10": 1, "Delq2_11": 1}])
    r = B.behaviour_features(panel).first()
    assert r["avgUrateL3M"] == pytest.approx(0.2) and r["maxUrateL3M"] == pytest.approx(0.3)
    assert r["increaseUrateL3M"] == 1
    assert r["minPayL3M"] == pytest.approx(0.25) and r["maxPayL3M"] == 1.0
    assert r["avgPayL3M"] == pytest.approx(0.36)
    assert (r["maxDelqL3M"], r["M0FreqL3M"], r["M1FreqL3M"], r["M2FreqL3M"]) == (2, 1, 1, 0)


def test_missing_values_are_not_carried(spark):
    panel = _panel(spark, [{"Spend_10": 100.0, "Spend_11": float("nan"), "Spend_12": 50.0,
                            "Loan_Amount": 0.0},
                           {"Spend_11": None, "Spend_12": 10.0, "Payment_12": -5.0, "OS_11": None}])
    rows = {r["account_id"]: r for r in B.behaviour_features(panel).collect()}
    assert rows[1]["avgUrateL3M"] is None and rows[1]["increaseUrateL3M"] == 0
    assert rows[2]["increaseUrateL3M"] == 0  # month 11 missing: no pair with month 12
    assert rows[2]["minPayL1M"] is None and rows[2]["avgPayL1M"] is None


def test_feature_table_is_join_of_parts(spark, sf):
    whole = C.behaviour_feature_table(spark, sf)
    parts = (C.delinquency_window_features(spark, sf)
             .join(C.utilization_window_features(spark, sf), "account_id")
             .join(C.payment_window_features(spark, sf), "account_id"))
    assert whole.drop("label").exceptAll(parts.select(*whole.drop("label").columns)).isEmpty()
    assert whole.count() == spark.read.parquet(f"{sf}/behaviour.parquet").count()


def test_woe_golden_case(spark):
    counts = [(0, 22379, 1108), (1, 4800, 1966), (2, 824, 767), (3, 96, 89)]
    merged = [("M1FreqL3M", 0 if v == 0 else 1, n, bad) for v, n, bad in counts]
    df = spark.createDataFrame(merged, "feature string, bin int, n long, n_bad long") \
        .groupBy("feature", "bin").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad")) \
        .withColumn("n_good", F.col("n") - F.col("n_bad")).withColumn("bad_rate", F.col("n_bad") / F.col("n"))
    rows = {r["bin"]: r for r in woe_iv(df).collect()}
    assert rows[0]["woe"] == pytest.approx(1.1383566599817516, rel=1e-12)
    assert rows[1]["woe"] == pytest.approx(-1.7898564039068015, rel=1e-12)
    assert rows[0]["iv"] == pytest.approx(1.7515413713105232, rel=1e-12)


def test_woe_pads_empty_class_and_nulls_without_bads(spark):
    long = spark.createDataFrame([("f", 0, 0), ("f", 0, 1), ("f", 1, 0), ("g", 0, 0)],
                                 "feature string, bin int, label int")
    rows = {(r["feature"], r["bin"]): r for r in woe_iv(bin_counts(long, "bin")).collect()}
    assert rows[("f", 1)]["woe"] == pytest.approx(math.log((1.5 / 2) / (0.5 / 1)))
    assert rows[("g", 0)]["woe"] is None and rows[("g", 0)]["iv"] is None


def test_merged_bins_follow_rules(spark, sf):
    woe = C.merged_bin_woe_iv(spark, sf).collect()
    bins = {(r["feature"], r["bin"]) for r in woe}
    assert {b for f, b in bins if f == "maxDelqL3M"} <= {0, 1, 2}
    assert {b for f, b in bins if f == "M2FreqL12M"} <= {0, 1}
    enc = C.woe_encoding(spark, sf)
    assert enc.count() == 500
    per_bin = enc.groupBy("maxDelqL3M_WOE").count().count()
    assert per_bin <= 3


def test_ks_ar_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    score = rng.integers(0, 20, 300).astype(float)
    label = (rng.random(300) < 0.2 + score / 40).astype(int)
    df = spark.createDataFrame([(float(s), int(l)) for s, l in zip(score, label)], "s double, label int")
    got = ks_ar(df, "s", partitions=4).first()
    bad, good = score[label == 1], score[label == 0]
    ks = max(abs((bad <= v).mean() - (good <= v).mean()) for v in np.unique(score))
    auc = np.mean([(b > g) + 0.5 * (b == g) for b in bad for g in good])
    assert got["ks"] == pytest.approx(ks) and got["ar"] == pytest.approx(2 * auc - 1)
    assert got["n"] == 300


def test_ks_ar_without_bads_is_null(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "s double, label int")
    r = ks_ar(df, "s").first()
    assert r["ks"] is None and r["ar"] is None


def test_split_is_stable_and_near_seventy_percent(spark, sf):
    a = C.account_split(spark, sf, seed=42)
    b = C.account_split(spark, sf, seed=42)
    assert a.exceptAll(b).isEmpty()
    other = C.account_split(spark, sf, seed=43)
    assert not a.exceptAll(other).isEmpty()
    n = a.count()
    share = a.where(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= max(0.01, 3 * math.sqrt(0.21 / n))


def test_screens(spark, sf):
    kinds = {r["feature"]: r for r in C.feature_kinds(spark, sf).collect()}
    assert len(kinds) == 39 and kinds["maxDelqL3M"]["kind"] == "categorical"
    share = C.bin_share_check(spark, sf).groupBy("feature").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in share)
    rates = C.value_bad_rates(spark, sf).groupBy("feature").agg(F.sum("n").alias("n")).collect()
    assert {r["n"] for r in rates} == {500}
    ranking = C.iv_feature_ranking(spark, sf).orderBy("rank").collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(ranking) + 1))
    assert all(r["iv"] >= 0.02 for r in ranking)


def test_correlations_match_numpy(spark, sf):
    feats = C.features(spark, sf).toPandas()
    got = {(r["feature_a"], r["feature_b"]): r for r in C.feature_correlations(spark, sf).collect()}
    assert len(got) == 741
    a, b = "avgUrateL3M", "maxPayL6M"
    key = (a, b) if a.encode() < b.encode() else (b, a)
    both = feats[[a, b]].dropna()
    assert got[key]["n"] == len(both)
    assert got[key]["corr"] == pytest.approx(np.corrcoef(both[a], both[b])[0, 1], rel=1e-9)


def test_constant_columns_have_no_correlation(spark):
    from finspark.operators.moments import pearson

    constants = {f"c{i}": v for i, v in enumerate([0.0, 0.1, 1 / 3, 0.7, 1e-9, 123456.789, -2.3, 1e12 / 7])}
    df = spark.range(1000).select(F.rand(1).alias("x"), (1e6 + F.rand(2)).alias("y"), *(F.lit(v).alias(n) for n, v in constants.items()),
                                  F.when(F.col("id") < 500, 0.1).otherwise(F.lit(None)).alias("half"), F.when(F.col("id") < 500, 5.5).otherwise(F.rand(3)).alias("z"))
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in pearson(df, df.columns).collect()}
    varied = {pair for pair in got if set(pair) <= {"x", "y", "z"}}
    assert len(varied) == 3 and {pair for pair, corr in got.items() if corr is not None} == varied


def test_features_by_month_agree_at_the_latest_month(spark, sf):
    by_month = C.behaviour_features_by_month(spark, sf)
    latest = by_month.where(F.col("month") == 12).drop("month")
    table = C.features(spark, sf)
    cols = table.columns
    a = sorted(map(tuple, latest.select(*cols).collect()), key=lambda r: r[0])
    b = sorted(map(tuple, table.collect()), key=lambda r: r[0])
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u is None and v is None) or u == pytest.approx(v, rel=1e-9, abs=1e-12)
    assert by_month.count() == 12 * table.count()
