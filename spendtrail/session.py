"""Session helpers: building a session and locating the shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}


def build_session(master: str | None = None, app: str = "spendtrail", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def tune_for_validation(spark: SparkSession) -> None:
    """Runtime SQL settings the validation plans need.

    The checks add dozens of aliased flag expressions per table; Catalyst's
    constraint propagation infers constraints over every alias combination and
    its planning time grows exponentially with them (minutes for a plan that
    runs in seconds).  Turning it off only drops inferred filters, which these
    plans do not rely on.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage with ``checkpoint()``.

    Taken from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting).  Only when neither is set does it fall
    back to a folder inside the session's warehouse, the storage the cluster
    already shares for tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not named:
        named = warehouse_path(spark, "_checkpoints")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's warehouse folder (``spark.sql.warehouse.dir``)."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return "/".join([root.rstrip("/"), *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, run-unique folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a new folder and return them as read from there.

    Zstandard packs the texts of this data closer than Spark's default codec."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can read."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().toString() for status in found or ()]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for code that opens files with Python I/O."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_dir(path: str) -> str:
    os.makedirs(local_path(path), exist_ok=True)
    return path
