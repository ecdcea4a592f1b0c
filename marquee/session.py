"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _local_cores(master: str) -> int:
    """Worker threads of a ``local``, ``local[n]``, ``local[*]`` or ``local[n,retries]`` master."""
    inside = master[len("local"):].strip("[]")
    if inside == "":
        return 1
    if inside == "*":
        return os.cpu_count() or 1
    return int(inside.split(",")[0])


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "marquee") -> SparkSession:
    """Create or fetch a session with the settings the operators are tuned for.

    AQE stays on so joins against small dimensions become broadcasts only when
    their measured size is under the threshold, skewed shuffle partitions are
    split, and small shuffles are coalesced at run time. A local session uses one
    shuffle partition per core; on a cluster the configured number is kept (set it
    generously -- AQE merges partitions that turn out small).
    """
    builder = SparkSession.builder.appName(app_name).config("spark.python.sql.dataFrameDebugging.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions or (master and master.startswith("local")):
        parts = shuffle_partitions or _local_cores(master)
        builder = builder.config("spark.sql.shuffle.partitions", str(parts))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir``. A local session without one
    gets a fresh folder under the system temp directory; a cluster without one is
    a configuration error, because executors cannot share a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="marquee-checkpoints-")
    sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, name: str) -> str:
    """A path for one run of a job inside the shared checkpoint folder; nothing is there yet."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that several readers each take their own columns."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
