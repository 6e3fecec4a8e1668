"""Session helpers: a local session for development and a shared scratch area.

Jobs that cut lineage or stage intermediate files write under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared storage
(HDFS, S3, ...) so that a lost executor's output can be recomputed or reread by
another one.  Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    app: str = "weir",
    cores: str | int = "*",
    shuffle_partitions: int = 8,
    driver_memory: str | None = None,
) -> SparkSession:
    """A local-mode session with adaptive execution and without the web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up only where it is unset.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  A local-mode session without one gets a new temporary
    folder; any other master must name shared storage, so this raises instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; stage beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage"
        )
    root = tempfile.mkdtemp(prefix="weir-checkpoints-")
    sc.setCheckpointDir(root)
    return root


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` has ``value`` within, and what it had before afterwards."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def _located(spark: SparkSession, path: str):
    """The Hadoop file system that Spark uses for ``path``, and the path there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _located(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _located(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared checkpoint root for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/weir/{name}-{uuid.uuid4().hex[:12]}"
    files, place = _located(spark, path)
    files.mkdirs(place)
    return path
