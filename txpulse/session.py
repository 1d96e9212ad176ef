"""Spark session helpers.

The library never creates a session behind a caller's back: jobs receive one.
:func:`build_session` is a convenience for command-line runs and notebooks.
"""

from __future__ import annotations

import hashlib
import importlib
import importlib.util
import pkgutil
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "txpulse", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``; on a cluster this must name a
    storage every executor and the driver can reach.
    """
    folder = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
              or spark.sparkContext.getCheckpointDir())
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the whole cluster")
    return folder.rstrip("/")


def run_tag(spark: SparkSession) -> str:
    """Namespace of saved intermediate results (models, replays) under the
    shared folder; set ``spark.txpulse.runTag`` to start from a clean slate."""
    return spark.conf.get("spark.txpulse.runTag", "shared")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for one run's intermediate output.

    It lies under the folder that ``spark.txpulse.scratchDir`` names, else under
    the shared folder.  Results may read such tables long after the call, so
    nothing here deletes them: name one folder for a run and drop it whole once
    its results are no longer read.
    """
    folder = spark.conf.get("spark.txpulse.scratchDir", None) or f"{shared_folder(spark)}/txpulse"
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table written under the shared folder: what reads it several
    times computes it once, a lost executor costs nothing, and no cache is left
    behind."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder so that
    ``DataFrame.checkpoint()`` and iterative MLlib estimators can cut lineage."""
    if spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir()
    folder = f"{shared_folder(spark)}/txpulse/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def code_fingerprint() -> str:
    """A short hash of the library's source, so that results saved by one
    version of the code (models, replayed runs) are never reused by another.
    The corpus operators have no part in them.  Sources are asked of each
    module's loader, which works in a zip as well."""
    import txpulse
    parts = [m for m in pkgutil.iter_modules(txpulse.__path__, "txpulse.") if m.name != "txpulse.llm"]
    inner = [m for p in parts if p.ispkg
             for m in pkgutil.iter_modules(importlib.import_module(p.name).__path__, f"{p.name}.")]
    names = sorted(m.name for m in parts + inner)
    h = hashlib.sha1()
    for name in names:
        spec = importlib.util.find_spec(name)
        h.update(f"{name}\n{spec.loader.get_source(name) or ''}".encode())
    return h.hexdigest()[:12]


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short hash of the names, sizes and times of Parquet tables' files, so
    that results saved for replaced data are never reused."""
    def state(path: str):
        files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size",
                                                "_metadata.file_modification_time").distinct()
        return files.agg(F.count("*"), F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()
    return hashlib.sha1(repr([tuple(state(p)) for p in paths]).encode()).hexdigest()[:12]
