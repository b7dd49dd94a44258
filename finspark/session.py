"""Session helpers.

Jobs never hard-code a scratch location.  Anything that must outlive a
stage (checkpoints, written intermediate tables, saved models) goes under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "finspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(_DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for
    a local session that has none configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) visible to every executor")
    path = tempfile.mkdtemp(prefix="finspark-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "work", f"{name}-{uuid.uuid4().hex[:12]}")


def bound_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python workers in batches of at most ``BATCH_BYTES``.

    Spark fills a batch with 10,000 rows or 64 MB, which the executor and each
    of its workers hold several times over.  A limit that the session has
    already been given is kept."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, str(BATCH_BYTES))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``finspark`` importable in Python workers of a local session.

    Grouped pandas functions are pickled by reference to this package, so
    workers need it on their path.  A local session gets the package zipped
    and added with ``addPyFile``; on a cluster, ship it at submit time
    (``spark-submit --py-files finspark.zip`` or an installed wheel), so no
    machine-local folder is involved.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or not sc.master.startswith("local"):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="finspark-py-")
    archive = shutil.make_archive(os.path.join(staging, "finspark"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="finspark")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def spread(df, min_partitions: int | None = None):
    """Repartition a DataFrame that comes from too few input splits, so
    CPU-heavy per-row work (JSON parsing, explodes) uses every core.  A no-op
    when the scan already has enough splits, as large inputs do."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
