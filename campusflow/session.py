"""Session construction and storage locations.

Stored tables live under one warehouse root.  The root is, in order:
the ``campusflow.warehouse.dir`` setting, a ``campusflow`` folder inside the
cluster's ``spark.checkpoint.dir``, or one inside ``spark.sql.warehouse.dir``.
Each input dataset gets its own scope below the root, so runs over different
source folders never overwrite each other's partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "campusflow.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "campusflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE on, UI off, UTC, dynamic overwrite."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    explicit = _conf(spark, WAREHOUSE_CONF)
    if explicit:
        return explicit.rstrip("/")
    shared = _conf(spark, "spark.checkpoint.dir")
    if shared:
        return shared.rstrip("/") + "/campusflow"
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/campusflow"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the same from whatever folder the session was started."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def dataset_scope(spark: SparkSession, data_dir: str) -> str:
    """Warehouse folder for the tables derived from one input folder."""
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/ds_{tag}"


def catalog_database(spark: SparkSession, data_dir: str) -> str:
    """Catalog database name for the bucketed tables of one input folder."""
    return "campusflow_" + hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
