"""Session settings the jobs rely on, and the shared folder they write scratch output to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC.

    Event times are UTC wall-clock text; parsing, dates, hours and epoch seconds
    must not shift with the JVM's zone or around daylight-saving changes.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that do not expose one (such as Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting must name shared storage; jobs never fall back to
    a machine-local folder there.  In local mode, when it is unset, a fresh
    temporary folder is created and registered so tests can run.
    """
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root and sc is not None:
        root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    if sc is not None:
        sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Make ``ledgerlens`` importable by Python workers that run its grouped-map functions.

    On a cluster the package is installed on executors or shipped with
    ``--py-files``; in local mode the folder holding the package is added to
    the workers' ``PYTHONPATH``.
    """
    sc = _context(spark)
    if sc is None or not _is_local(spark):
        return


    parent = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = sc.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [parent])


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared checkpoint root and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the start of the job) and lets a job overwrite the tables it read.
    """
    path = run_folder(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
