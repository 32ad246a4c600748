"""Session settings and shared storage locations.

Every job reads its scratch and output locations from the session, so the
same code runs on a laptop and on a cluster whose shared folders are named in
the cluster configuration.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "shoplens.output.dir"
# Version of the on-disk layout of job outputs and stream checkpoints; a new
# layout starts from fresh folders instead of appending to old ones.
LAYOUT_VERSION = "v3"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shoplens", extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume.

    UTC session time (bucket arithmetic is epoch based anyway), adaptive
    execution with partition coalescing and skew-join splitting, and no UI
    server.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the cluster configuration and must be a
    shared file system. When it is unset (local runs and tests) a folder
    under the session's warehouse directory is used and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    path = _join(base, "_checkpoints")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    ``shoplens.output.dir`` when set, else the session warehouse directory.
    Both are shared locations on a cluster.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return root.rstrip("/")


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder for one job over one input folder.

    The same job over the same input always lands in the same folder, which
    is what makes reruns overwrite rather than accumulate.
    """
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return _join(output_root(spark), LAYOUT_VERSION, job, tag)


def stream_checkpoint(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint folder of one streaming job over one input folder."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return _join(checkpoint_dir(spark), "streams", LAYOUT_VERSION, job, tag)


def write_run(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder of this run's own under ``path`` and read it back.

    Results of earlier runs stay as they are, so whatever still reads them
    lazily, or runs at the same time, is not disturbed.
    """
    own = _join(path, f"run-{uuid.uuid4().hex}")
    df.write.parquet(own)
    return df.sparkSession.read.parquet(own)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    For an intermediate that several branches of a plan read: they scan the
    written files instead of each recomputing the shuffles and windows behind
    it, and the lineage is cut there, so a lost executor recomputes from the
    files rather than from the raw tables.
    """
    path = _join(checkpoint_dir(df.sparkSession), "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _join(base: str, *parts: str) -> str:
    if base.startswith("file:"):
        base = base[len("file:"):]
    return "/".join([base.rstrip("/"), *parts])
