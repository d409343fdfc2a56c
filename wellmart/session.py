"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


# Folders that ``materialize`` has written inside the current ``temporary_tables`` block.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def build_session(master: str = "local[*]", app_name: str = "wellmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, from the session.

    Uses the context's checkpoint directory or ``spark.checkpoint.dir``. Only a
    local-mode session with neither set gets a fresh folder of its own; a
    cluster session without the setting is an error, because a machine-local
    folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="wellmart-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df, label: str = "table"):
    """Write ``df`` as a Parquet table in a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage of a derived table that later steps read several times;
    the written files survive the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, label)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def finished_runs(spark: SparkSession, folder: str, last_table: str) -> list[str]:
    """Subfolders of ``folder`` in which Spark has marked ``last_table`` as complete.

    For jobs that add to a table run by run: each run writes to a new subfolder and
    its last table last, so what a stopped run left behind is never read.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", last_table, "_SUCCESS"))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(status.getPath().getParent().getParent().toString() for status in found)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside the block when the block ends.

    For jobs that publish their results inside the block; what is derived from
    these tables cannot be read afterwards.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for path in written:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
