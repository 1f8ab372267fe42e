"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Settings every faena job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, dates are computed in UTC, and
# checkpointed intermediates are removed once nothing refers to them.
DEFAULT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "faena",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:
        return None


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the cluster's shared checkpoint location.

    Written tables, stream checkpoints and lineage cuts go under the folder
    named by ``spark.checkpoint.dir``, which every executor can reach, or
    under the warehouse folder if that setting is missing.
    """
    root = _conf(spark, CHECKPOINT_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    root = root.rstrip("/")
    return "/".join([root, "faena", *parts]) if parts else f"{root}/faena"


def input_tag(path: str) -> str:
    """Short stable tag of an input folder, used to keep outputs apart."""
    norm = os.path.abspath(path) if "://" not in path else path
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Output folder of one job over one input folder."""
    return shared_dir(spark, job, input_tag(tables_dir))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the shared checkpoint folder.

    Used for reduced intermediate tables (weekly totals) that a plan reads
    several times: the raw rows are scanned once, and a lost executor
    re-reads the stored table instead of recomputing it from the raw rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder and return it."""
    path = shared_dir(spark, "lineage")
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
    except Exception:
        pass
    return path
