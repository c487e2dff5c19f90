"""Session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Trip timestamps are wall-clock instants and windows align to the UTC
    epoch; under any other zone a one-day window no longer matches the
    event date.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    When the setting is absent and Spark runs in local mode (tests, a laptop)
    a fresh folder is made and registered; on a cluster the setting is
    required, because a machine-local folder would not survive the loss of an
    executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return str(current.get()).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="meterline-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def fs_and_path(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def make_empty_file(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``, whose presence marks a step as done."""
    fs, hpath = fs_and_path(spark, path)
    fs.create(hpath).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
