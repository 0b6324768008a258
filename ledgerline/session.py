"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "ledgerline.output.dir"


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs rely on.

    AQE stays on so Spark can coalesce small shuffles, turn a join into a
    broadcast join when the measured side is small and split skewed join
    partitions at run time.  Times are pinned to UTC so that dates and
    timestamps do not shift with the machine's zone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Base folder for tables the jobs write.

    Taken from ``ledgerline.output.dir`` if set, else from a ``ledgerline``
    folder below the cluster's ``spark.checkpoint.dir``, which every executor
    can reach.  Without either setting a job cannot know a shared location,
    so it stops rather than write to a machine-local folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ckpt:
            raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = ckpt.rstrip("/") + "/ledgerline"
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one below the shared folder if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    target = conf_dir or f"{shared_dir(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Iterative jobs call this so that a lost executor recomputes from the
    checkpoint instead of replaying every earlier iteration.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    For sides with one row per file, whose number grows with the export: past
    the limit Spark picks the join by measured sizes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath)] if fs.exists(hpath) else []


__all__ = ["build_session", "shared_dir", "run_dir", "ensure_checkpoint_dir", "cut_lineage",
           "broadcast_if_small", "path_exists", "folder_names", "OUTPUT_DIR_CONF"]
