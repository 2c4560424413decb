"""Session settings and storage locations shared by the jobs.

All jobs read and write timestamps as UTC wall-clock values, so the session
zone is pinned to UTC. Stored tables go under a *lake root*: the value of the
``bazaar.lake.root`` setting if present, otherwise a folder inside
``spark.sql.warehouse.dir``. Both are cluster-wide locations, never a folder
that only one machine can see.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "bazaar.lake.root"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and turn on adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Day-partitioned tables have about a thousand folders. Listing them in
    # parallel is right, but one task per folder mostly measures scheduling;
    # a few folders per task keeps the listing parallel and cheap.
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(key, "10000") == "10000":
        spark.conf.set(key, str(max(8, spark.sparkContext.defaultParallelism * 2)))
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def lake_root(spark: SparkSession, scope: str | None = None) -> str:
    """Root folder for stored tables.

    ``scope`` (for example the input folder) gives each input its own sub
    folder, so jobs over different inputs never overwrite each other.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None) or f"{warehouse_dir(spark)}/bazaar_lake"
    root = root.rstrip("/")
    if scope is None:
        return root
    return f"{root}/{scope_key(scope)}"


def scope_key(scope: str) -> str:
    return "s" + hashlib.sha1(scope.encode()).hexdigest()[:10]


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set one under the lake only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{lake_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
