import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from finspark.plans import segment as SG
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("job, sql, key", [
    (SG.loans_dedup_first, SG.LOANS_DEDUP_FIRST_SQL, [0]),
    (SG.customer_loan_rollup, SG.CUSTOMER_LOAN_ROLLUP_SQL, [0]),
    (SG.undisbursed_ratios, SG.UNDISBURSED_RATIOS_SQL, [0]),
    (SG.loans_clean, SG.LOANS_CLEAN_SQL, [0]),
])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    assert_same_rows(job(spark, d), duck(d, sql), key)


def test_dedup_is_idempotent(spark, sf):
    once = SG.loans_dedup_first(spark, sf)
    assert SG.dedup_first(once).count() == once.count()


def test_profile_quartiles_match_numpy(spark, sf):
    prof = {r["column_name"]: r for r in SG.loan_profile(spark, sf).collect()}
    approx = {r["column_name"]: r for r in SG.loan_profile_approx(spark, sf).collect()}
    amt = np.array([r[0] for r in spark.read.parquet(f"{sf}/loans.parquet").select("Loan_Amt").collect()
                    if r[0] is not None])
    assert prof["Loan_Amt"]["p25"] == pytest.approx(np.quantile(amt, 0.25))
    assert prof["Loan_Amt"]["stddev"] == pytest.approx(np.std(amt, ddof=1))
    srt = np.sort(amt)
    for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        ranks = np.nonzero(srt == approx["Loan_Amt"][name])[0]
        assert ranks.size and min(abs(ranks - p * len(srt))) <= 0.01 * len(srt) + 1
    assert prof["Loan_Term"]["data_type"] == "int"


@pytest.mark.parametrize("size", [0, 1, 2, 5, 400])
def test_exact_quantiles_of_ties_and_nulls(spark, size):
    rng = np.random.default_rng(size)
    values = {"a": rng.integers(0, 9, size).astype(float), "b": rng.random(size)}
    rows = [(c, float(v)) for c, column in values.items() for v in column] + [("a", None), ("none", None)]
    got = SG.exact_quantiles(spark.createDataFrame(rows, "column_name string, v double"), {"low": 0.25, "mid": 0.5, "top": 1.0}).collect()
    assert {r["column_name"] for r in got} == ({"a", "b"} if size else set())
    for r in got:
        assert list(r)[1:] == pytest.approx(list(np.quantile(values[r["column_name"]], [0.25, 0.5, 1])))


def test_multi_hot_rows_are_uniform(spark, sf):
    mh = SG.customer_multi_hot(spark, sf)
    per_customer = mh.groupBy("CUST_ID").count().select("count").distinct().collect()
    assert len(per_customer) == 1


def test_features_and_scaling(spark, sf):
    scaled = SG.rollup_min_max_scale(spark, sf)
    for c in SG.SCALED:
        lo, hi = scaled.agg(F.min(c), F.max(c)).first()
        assert lo >= 0 and hi <= 1
    feats = SG.segmentation_features(spark, sf)
    sizes = feats.select(F.size("features"), F.size("feature_names")).distinct().collect()
    assert len(sizes) == 1 and sizes[0][0] == sizes[0][1]
    head = SG.customer_sample_head(spark, sf, n=10).collect()
    assert [r["CUST_ID"] for r in head] == sorted(r["CUST_ID"] for r in feats.collect())[:10]


def test_segments_are_a_kmeans_fixed_point_and_silhouette_exact(spark, sf):
    vectors = SG.segmentation_features(spark, sf)
    clusters = SG.assign_clusters(vectors)
    pdf = vectors.join(clusters, "CUST_ID").toPandas()
    x = np.array(pdf["features"].tolist())
    lab = pdf["cluster"].to_numpy()
    assert set(lab) == {0, 1, 2}
    means = {c: x[lab == c].mean(0) for c in set(lab)}
    d = np.stack([np.linalg.norm(x - means[c], axis=1) for c in sorted(means)], axis=1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(1) + 1e-6)
    got = SG.silhouette(vectors, clusters).first()
    dist = np.linalg.norm(x[:, None, :] - x[None, :, :], axis=2)
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = dist[i, own].sum() / (own.sum() - 1)
        b = min(dist[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert got["silhouette"] == pytest.approx(np.mean(s), abs=1e-9)
    assert got["n_customers"] == len(x) and got["n_clusters"] == 3


def test_clustering_stops_at_rounding_noise(spark):
    """K-means would go on for a thousand rounds if centres had to stand still to the last digit."""
    assert 0 < SG._kmeans(3).getTol() <= 1e-9


def test_clustering_reports_from_few_tasks(spark):
    rows = spark.range(0, 3000, numPartitions=64).select(
        F.col("id").cast("string").alias("CUST_ID"), F.array(F.rand(1), F.rand(2)).alias("features"))
    assert SG._points(rows).rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_reference_sample_has_the_smallest_hashes_and_sends_few_others(spark):
    rows = spark.range(0, 20_000, numPartitions=8).select(
        F.col("id").cast("string").alias("CUST_ID"), F.array(F.lit(0.5)).alias("features"), F.lit(0).alias("cluster"))
    first = [r[0] for r in rows.orderBy(F.xxhash64("CUST_ID"), "CUST_ID").limit(500).collect()]
    found = SG.reference_sample(rows, 20_000, 500)
    assert [r["CUST_ID"] for r in found.collect()] == first
    assert "_h#" in (plan := found._jdf.queryExecution().optimizedPlan().toString()) and "Filter" in plan
    assert SG.reference_sample(rows.limit(300), 300, 500).count() == 300


def test_loan_lists_are_ordered_and_complete(spark, sf):
    lists = SG.customer_loan_lists(spark, sf)
    deduped = SG.loans_dedup_first(spark, sf)
    assert lists.agg(F.sum("n_loans")).first()[0] == deduped.count()
    for r in lists.limit(20).collect():
        ids = [x["row_id"] for x in r["loans"]]
        assert ids == sorted(ids) and len(ids) == r["n_loans"]
