"""Borrower segmentation from loan histories.

Loans are de-duplicated, cleaned, rolled up per customer, scaled and
multi-hot encoded, then clustered with ``pyspark.ml`` k-means.  Repeated
loan records are collapsed with ``min_by`` under partial aggregation, so a
group of copies holding a large share of the table is reduced inside every
task before the shuffle.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.columns import nan_to_null
from finspark.operators.ranking import running_counts
from finspark.session import ensure_checkpoint_dir, ship_package, work_dir
from finspark.sources.files import any_charset, read_csv
from finspark.sources.tables import LOANS, read_table

DEDUP_KEY = ["CUST_ID", "Loan_Type", "Loan_Term", "Start_Date", "End_Date", "Loan_Amt",
             "Undisbursed_Amt", "Business_Type_Code"]
FILL_NINE = ["Interest_Payment", "Credit_Level"]
DROPPED = ["Business_Type_Name", "Marriage_Interpret", "Edu_Level", "Monthky_Income", "Job", "Industry"]
NUMERIC = ["Loan_Term", "Loan_Amt", "Undisbursed_Amt", "Interest_Rate", "Interest_Payment", "Credit_Level", "Age"]
SCALED = ["max_term", "min_term", "mean_term", "total_amt", "mean_amt", "total_undisbursed",
          "mean_undisbursed", "min_rate", "max_rate"]
UNSCALED = ["n_loan_types", "n_loans", "ratio_of_totals", "ratio_of_means"]
CATEGORICAL = ["Business_Type_Code", "Interest_Payment", "Credit_Level", "Repay_Way", "Rural",
               "External_Ind", "Gender"]
N_CLUSTERS = 3
ELBOW_KS = range(2, 7)
SEED = 7
MAX_ROUNDS = 1000       # far beyond the rounds k-means needs until no centre moves, where it stops by itself
# Sums of doubles differ in their last digits with the order of tasks, so centres never stand quite still. One customer
# that changes sides moves a centre farther than this, up to a hundred million customers.
STILL = 1e-9
# Reference customers of the silhouette. Its values lie in [-1, 1], so the mean over 10,000 random ones has a
# standard error of at most 0.01, and an error of 0.02 is two of those.
SILHOUETTE_SAMPLE = 10000
DISTANCE_ROWS = 256


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")


def load_loan_export(spark: SparkSession, export_path: str, table_path: str | None = None) -> DataFrame:
    """Load the bank's loan export, CSV files in GB2312, into a typed Parquet table.

    Empty text and NaN become null; all other text is kept as it is, line
    breaks and outer spaces included.
    """
    path = table_path or work_dir(spark, "loans")
    with any_charset(spark):
        rows = read_csv(spark, export_path, LOANS, "GB2312", multi_line=True)
        values = {"string": lambda c: F.nullif(F.col(c), F.lit("")), "double": nan_to_null}
        (rows.select(*[values.get(kind, F.col)(name).alias(name) for name, kind in rows.dtypes])
         .write.mode("overwrite").parquet(path))
    return spark.read.schema(LOANS).parquet(path)


def dedup_first(df: DataFrame, keys: list[str] = DEDUP_KEY, order: str = "row_id") -> DataFrame:
    """The row with the smallest ``order`` of each key (null keys equal)."""
    cols = df.columns
    first = F.min_by(F.struct(*cols), F.col(order))
    return df.groupBy(*keys).agg(first.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def loans_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated loan records removed, keeping the first of each key."""
    return dedup_first(loans(spark, data_dir))


def deduped_columns(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    """De-duplicated loans carrying only the key, ``row_id`` and ``extra``
    columns, so the scan and the shuffle read nothing else."""
    cols = ["row_id", *DEDUP_KEY, *[c for c in extra if c not in DEDUP_KEY and c != "row_id"]]
    return dedup_first(loans(spark, data_dir).select(*cols))


ROLLUP_INPUT = ["CUST_ID", "Loan_Type", "Loan_Term", "Loan_Amt", "Undisbursed_Amt", "Interest_Rate"]


def clean(df: DataFrame) -> DataFrame:
    return df.fillna(9, FILL_NINE).drop(*DROPPED)


def loans_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated loans with two coded fields filled and six columns dropped."""
    return clean(loans_dedup_first(spark, data_dir))


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def exact_quantiles(long: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Quantiles of ``v`` by ``column_name``, interpolated between neighbouring values.

    Equal values are counted first.  Running counts over range partitions then
    tell which values stand at the wanted ranks, so no task holds all values of
    a column."""
    counts = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count("*").alias("n"))
    total = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    ranked = running_counts(counts, "column_name", "v", ["n"]).join(F.broadcast(total), "column_name")

    def quantile(share: float) -> Column:
        rank = (F.col("total") - 1) * F.lit(share)

        def value_at(place: Column) -> Column:
            return F.max(F.when((F.col("cum_n") > place) & (F.col("cum_n") - F.col("n") <= place), F.col("v")))

        low, high = value_at(F.floor(rank)), value_at(F.ceil(rank))
        part = F.max(rank - F.floor(rank))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    return ranked.groupBy("column_name").agg(*(quantile(share).alias(name) for name, share in shares.items()))


def profile(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per numeric column: type, counts, mean, sample deviation, min,
    quartiles (exact, or approximate within ``1/accuracy`` in rank) and max."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]) \
        .unpivot([], columns, "column_name", "v")
    stats = [F.count(F.lit(1)).alias("n_rows"), F.count("v").alias("non_null"), F.avg("v").alias("mean"),
             F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max")]
    if exact:
        found = long.groupBy("column_name").agg(*stats).join(exact_quantiles(long, QUARTILES), "column_name", "left")
    else:
        found = long.groupBy("column_name").agg(
            *stats, *(F.percentile_approx("v", share, accuracy).alias(name) for name, share in QUARTILES.items()))
    dtype = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(types[c]))])
    return found.select("column_name", dtype[F.col("column_name")].alias("data_type"), "n_rows", "non_null",
                        "mean", "stddev", "min", *QUARTILES, "max")


def loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw loan table with exact quartiles."""
    return profile(loans(spark, data_dir), NUMERIC, exact=True)


def loan_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the raw loan table with approximate quartiles."""
    return profile(loans(spark, data_dir), NUMERIC, exact=False)


def rollup(deduped: DataFrame) -> DataFrame:
    return deduped.groupBy("CUST_ID").agg(
        F.count_distinct("Loan_Type").alias("n_loan_types"), F.count(F.lit(1)).alias("n_loans"),
        F.max("Loan_Term").alias("max_term"), F.min("Loan_Term").alias("min_term"),
        F.avg("Loan_Term").alias("mean_term"), F.sum("Loan_Amt").alias("total_amt"),
        F.avg("Loan_Amt").alias("mean_amt"), F.sum("Undisbursed_Amt").alias("total_undisbursed"),
        F.avg("Undisbursed_Amt").alias("mean_undisbursed"), F.min("Interest_Rate").alias("min_rate"),
        F.max("Interest_Rate").alias("max_rate"))


def customer_loan_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer loan aggregates."""
    return rollup(deduped_columns(spark, data_dir, ROLLUP_INPUT))


def _ratio(num, den):
    return F.when(F.col(den) != 0, F.try_divide(F.col(num), F.col(den)))


def with_ratios(rolled: DataFrame) -> DataFrame:
    return rolled.select("*", _ratio("total_undisbursed", "total_amt").alias("ratio_of_totals"),
                         _ratio("mean_undisbursed", "mean_amt").alias("ratio_of_means"))


def undisbursed_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undisbursed share of each customer's borrowing, two ways."""
    return with_ratios(customer_loan_rollup(spark, data_dir)).select("CUST_ID", "ratio_of_totals", "ratio_of_means")


def customer_loan_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's loans as a list ordered by row_id."""
    fields = ["row_id", "Loan_Type", "Loan_Term", "Start_Date", "End_Date", "Loan_Amt", "Undisbursed_Amt",
              "Interest_Rate"]
    lists = deduped_columns(spark, data_dir, fields).groupBy("CUST_ID").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("loans"))
    return lists.select("CUST_ID", F.size("loans").cast("int").alias("n_loans"), "loans")


def min_max_scale(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """``(x - min) / (max - min)`` with min and max over all rows (one small
    aggregation, applied as literals); 0 when max equals min."""
    bounds = df.agg(*[F.min(c).alias(f"lo_{c}") for c in columns],
                    *[F.max(c).alias(f"hi_{c}") for c in columns]).first()
    out = []
    for c in columns:
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None:
            out.append(F.col(c).cast("double").alias(c))
        elif hi == lo:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(lo)) / F.lit(float(hi - lo))).cast("double").alias(c))
    return df.select(*keep[:1], *out, *keep[1:])


def scaled_rollup(deduped: DataFrame) -> DataFrame:
    return min_max_scale(with_ratios(rollup(deduped)), SCALED, ["CUST_ID", *UNSCALED])


def rollup_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine aggregates scaled to [0, 1]; counts and ratios unscaled."""
    return scaled_rollup(deduped_columns(spark, data_dir, ROLLUP_INPUT))


def _as_text(col: str):
    return F.col(col).cast("string")


def category_levels(cleaned: DataFrame) -> DataFrame:
    """One row whose ``all_levels`` lists every (place, attribute, level) of the
    table, attributes in order and levels by byte order."""
    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(a).alias("attribute"), _as_text(a).alias("level"))
                      for i, a in enumerate(CATEGORICAL)])
    return (cleaned.select(F.explode(pairs).alias("p")).where(F.col("p.level").isNotNull())
            .agg(F.sort_array(F.collect_set("p")).alias("all_levels")))


def customer_levels(cleaned: DataFrame) -> DataFrame:
    """``(CUST_ID, levels)``: the set of ``attribute=level`` tags a customer has."""
    tags = F.array(*[F.concat(F.lit(a + "="), _as_text(a)) for a in CATEGORICAL])
    return cleaned.select("CUST_ID", F.explode(tags).alias("t")).where(F.col("t").isNotNull()) \
        .groupBy("CUST_ID").agg(F.collect_set("t").alias("levels"))


def _tag(level):
    return F.concat(level["attribute"], F.lit("="), level["level"])


def multi_hot(cleaned: DataFrame, levels: DataFrame) -> DataFrame:
    """A row per customer and level; ``levels`` is the single row of ``category_levels``."""
    return (customer_levels(cleaned).join(F.broadcast(levels)).select("CUST_ID", "levels", F.explode("all_levels").alias("l"))
            .select("CUST_ID", "l.attribute", "l.level", F.concat("l.attribute", F.lit("_"), "l.level").alias("feature_name"),
                    F.array_contains("levels", _tag(F.col("l"))).cast("int").alias("has_level")))


def customer_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when any of the customer's loans has the level, per attribute level."""
    cleaned = loans_clean(spark, data_dir)
    return multi_hot(cleaned, category_levels(cleaned))


def feature_vectors(cleaned: DataFrame) -> DataFrame:
    """``(CUST_ID, features, feature_names)``; nulls become 0."""
    joined = (scaled_rollup(cleaned).join(customer_levels(cleaned), "CUST_ID", "left")
              .withColumn("levels", F.coalesce("levels", F.array().cast("array<string>")))
              .join(F.broadcast(category_levels(cleaned))))
    numbers = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in SCALED + UNSCALED])
    flags = F.transform("all_levels", lambda l: F.array_contains("levels", _tag(l)).cast("double"))
    names = F.transform("all_levels", lambda l: F.concat(l["attribute"], F.lit("_"), l["level"]))
    return joined.select("CUST_ID", F.concat(numbers, flags).alias("features"),
                         F.concat(F.array(*[F.lit(n) for n in SCALED + UNSCALED]), names).alias("feature_names"))


def segmentation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's clustering feature vector."""
    # Totals, levels and their bounds all come from the cleaned loans, so these are worked out once.
    ensure_checkpoint_dir(spark)
    return feature_vectors(clean(deduped_columns(spark, data_dir, [*ROLLUP_INPUT, *CATEGORICAL])).checkpoint())


def customer_sample_head(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` customers by CUST_ID (a top-k, not a sort of all)."""
    return segmentation_features(spark, data_dir).orderBy("CUST_ID").limit(n)


def _kmeans(k: int, seed: int = SEED) -> KMeans:
    return KMeans(k=k, seed=seed, featuresCol="v", predictionCol="cluster", maxIter=MAX_ROUNDS, tol=STILL)


def _points(vectors: DataFrame) -> DataFrame:
    """``(CUST_ID, v)`` in two partitions per core at most.

    K-means runs two stages a round, and every task reports to the driver, so
    the number of tasks must not grow with the number of customers."""
    return (vectors.select("CUST_ID", array_to_vector("features").alias("v"))
            .coalesce(2 * vectors.sparkSession.sparkContext.defaultParallelism))


def elbow(vectors: DataFrame, ks=ELBOW_KS) -> DataFrame:
    data = _points(vectors).persist()
    rows = [(k, float(_kmeans(k).fit(data).summary.trainingCost)) for k in ks]
    data.unpersist()
    return vectors.sparkSession.createDataFrame(rows, "k int, wcss double")


def kmeans_elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 2..6."""
    return elbow(segmentation_features(spark, data_dir))


def assign_clusters(vectors: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    data = _points(vectors)
    model = _kmeans(k).fit(data)
    return model.transform(data).select("CUST_ID", F.col("cluster").cast("int").alias("cluster"))


def reference_sample(data: DataFrame, n_rows: int, sample: int) -> DataFrame:
    """The ``sample`` customers with the smallest hashes of CUST_ID, of about ``n_rows``."""
    hashed = data.withColumn("_h", F.xxhash64("CUST_ID"))
    # Every partition sends its smallest hashes to the driver; rows far above the wanted ones stay out of that.
    share = 2 * sample / max(n_rows, 1)
    if share < 1:
        hashed = hashed.where(F.col("_h") < int(share * 2**64) - 2**63)
    return hashed.orderBy("_h", "CUST_ID").limit(sample).select("CUST_ID", "features", "cluster")


def silhouette(vectors: DataFrame, clusters: DataFrame, sample: int = SILHOUETTE_SAMPLE) -> DataFrame:
    """Mean Euclidean silhouette.

    Each customer of a reference sample (the ``sample`` smallest hashes of
    CUST_ID, all customers when fewer) gets its mean distance to every
    cluster from one pass over all customers: tasks compare their rows with
    the sample matrix in NumPy and emit per (sample customer, cluster)
    partial sums, which a small aggregation adds up."""
    spark = vectors.sparkSession
    ship_package(spark)
    data = vectors.join(clusters, "CUST_ID").select("CUST_ID", "features", "cluster")
    ref = reference_sample(data, vectors.count(), sample).collect()
    ref_x = np.array([r["features"] for r in ref], dtype="float64")
    ref_id = list(range(len(ref)))
    bref = spark.sparkContext.broadcast(ref_x)

    def partial(batches):
        x_ref = bref.value
        ref_squares = (x_ref * x_ref).sum(1)
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for pdf in batches:
            # A few rows at a time: each brings a distance to every sample customer.
            for low in range(0, len(pdf), DISTANCE_ROWS):
                rows = pdf[low:low + DISTANCE_ROWS]
                x, own = np.stack(rows["features"].to_numpy()), rows["cluster"].to_numpy()
                dist = x @ (-2 * x_ref.T)
                dist += (x * x).sum(1)[:, None]
                dist += ref_squares
                np.sqrt(np.maximum(dist, 0.0, out=dist), out=dist)
                for c in np.unique(own):
                    sums[c] = sums.get(c, 0) + (own == c).astype("float64") @ dist
                    counts[c] = counts.get(c, 0) + int((own == c).sum())
        for c, s in sums.items():
            yield pd.DataFrame({"ref": ref_id, "cluster": int(c), "dsum": s, "n": counts[c]})

    schema = "ref int, cluster int, dsum double, n long"
    totals = (data.coalesce(spark.sparkContext.defaultParallelism).mapInPandas(partial, schema).groupBy("ref", "cluster")
              .agg(F.sum("dsum").alias("dsum"), F.sum("n").alias("n")).collect())
    bref.unpersist()
    means: dict[int, dict[int, tuple[float, int]]] = {}
    for r in totals:
        means.setdefault(r["ref"], {})[r["cluster"]] = (r["dsum"], r["n"])
    scores = []
    for i, row in enumerate(ref):
        own = row["cluster"]
        own_sum, own_n = means.get(i, {}).get(own, (0.0, 1))
        if own_n <= 1:
            scores.append(0.0)
            continue
        a = own_sum / (own_n - 1)
        others = [s / n for c, (s, n) in means.get(i, {}).items() if c != own and n > 0]
        if not others:
            scores.append(0.0)
            continue
        b = min(others)
        scores.append((b - a) / max(a, b) if max(a, b) > 0 else 0.0)
    sizes = [n for _, n in means.get(0, {}).values()]
    value = float(np.mean(scores)) if scores else None
    return spark.createDataFrame([(sum(sizes), len(sizes), value)],
                                 "n_customers long, n_clusters int, silhouette double")


def borrower_segmentation(spark: SparkSession, data_dir: str, out_path: str | None = None,
                          report: dict | None = None) -> DataFrame:
    """Three k-means segments of borrowers, written as the segment table.
    The elbow costs (k = 2..6) and the silhouette are reported: written as a
    small JSON table beside the segments, and put into ``report`` when given."""
    vectors = segmentation_features(spark, data_dir).persist()
    clusters = assign_clusters(vectors)
    path = out_path or work_dir(spark, "segments")
    clusters.write.mode("overwrite").parquet(path)
    segments = spark.read.parquet(path)
    report = report if report is not None else {}
    report["elbow"] = [tuple(r) for r in elbow(vectors).collect()]
    report["silhouette"] = silhouette(vectors, segments).first()["silhouette"]
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1) \
        .write.mode("overwrite").json(path.rstrip("/") + "_report")
    vectors.unpersist()
    return segments


def cluster_silhouette(spark: SparkSession, data_dir: str, sample: int = SILHOUETTE_SAMPLE) -> DataFrame:
    """Mean silhouette of the borrower segmentation, estimated from ``sample`` random customers."""
    vectors = segmentation_features(spark, data_dir).persist()
    clusters = assign_clusters(vectors)
    out = silhouette(vectors, clusters, sample)
    vectors.unpersist()
    return out


def loan_column_screen(spark: SparkSession, data_dir: str, max_null_share: float = 0.5,
                       out_path: str | None = None) -> DataFrame:
    """Missing values of every loan column, and whether it has too many to keep.

    Also writes the de-duplicated loans without the dropped columns."""
    rows = loans_dedup_first(spark, data_dir).fillna(9, FILL_NINE).persist()
    floating = {name for name, kind in rows.dtypes if kind == "double"}
    missing = {c: F.col(c).isNull() | (F.isnan(c) if c in floating else F.lit(False)) for c in rows.columns}
    counts = rows.agg(F.count("*").alias("n"), *[F.count_if(m).alias(c) for c, m in missing.items()]).first()
    total = counts["n"]
    report = [(c, counts[c], counts[c] / total if total else 0.0) for c in rows.columns]
    dropped = [c for c, _, share in report if share > max_null_share]
    rows.drop(*dropped).write.parquet(out_path or work_dir(spark, "screened_loans"))
    rows.unpersist()
    return spark.createDataFrame([(*r, r[0] in dropped) for r in report],
                                 "column_name string, n_null long, null_share double, dropped boolean")


# ---------------------------------------------------------------- expected results as DuckDB SQL, for tests

LOANS_DEDUP_FIRST_SQL = """
SELECT * FROM loans
QUALIFY row_number() OVER (PARTITION BY CUST_ID, Loan_Type, Loan_Term, Start_Date, End_Date, Loan_Amt,
                                        Undisbursed_Amt, Business_Type_Code ORDER BY row_id) = 1
"""

CUSTOMER_LOAN_ROLLUP_SQL = f"""
WITH d AS ({LOANS_DEDUP_FIRST_SQL})
SELECT CUST_ID, CAST(count(DISTINCT Loan_Type) AS BIGINT) AS n_loan_types, CAST(count(*) AS BIGINT) AS n_loans,
       max(Loan_Term) AS max_term, min(Loan_Term) AS min_term, avg(Loan_Term) AS mean_term,
       sum(Loan_Amt) AS total_amt, avg(Loan_Amt) AS mean_amt,
       sum(Undisbursed_Amt) AS total_undisbursed, avg(Undisbursed_Amt) AS mean_undisbursed,
       min(Interest_Rate) AS min_rate, max(Interest_Rate) AS max_rate
FROM d GROUP BY CUST_ID
"""

UNDISBURSED_RATIOS_SQL = f"""
WITH r AS ({CUSTOMER_LOAN_ROLLUP_SQL})
SELECT CUST_ID,
       CASE WHEN total_amt <> 0 THEN total_undisbursed / total_amt END AS ratio_of_totals,
       CASE WHEN mean_amt <> 0 THEN mean_undisbursed / mean_amt END AS ratio_of_means
FROM r
"""

LOANS_CLEAN_SQL = f"""
WITH d AS ({LOANS_DEDUP_FIRST_SQL})
SELECT row_id, CUST_ID, Loan_Type, Loan_Term, Start_Date, End_Date, Loan_Amt, Undisbursed_Amt, Business_Type_Code,
       Credit_Ind, Interest_Rate, Repay_Way, Pay_Way, coalesce(Interest_Payment, 9) AS Interest_Payment, Marriage,
       Rural, External_Ind, coalesce(Credit_Level, 9) AS Credit_Level, Gender, Age
FROM d
"""
