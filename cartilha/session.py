"""Spark session settings and the shared work folder.

Jobs write their layers and streaming checkpoints under a root they are
given.  When a caller has no root of its own (the catalogue functions that
take only a source folder), a fresh folder is taken under the cluster's
shared ``spark.checkpoint.dir``; the setting is read from the session and
never invented here, because a machine-local folder would not survive the
loss of an executor on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # JSON allows an object to repeat a key; accept it, the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "cartilha", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; entries of ``conf`` override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors "
            "(for example on HDFS or an object store) in the session configuration"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_root(spark)}/cartilha/{purpose}-{uuid.uuid4().hex[:12]}"
