"""Spark session settings and the shared folder for checkpoints and job tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and skew-join
# splitting of hot guests such as fleet accounts), UTC session time, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cohort_economics", extra: dict | None = None) -> SparkSession:
    """A session with the job defaults; on a cluster pass the cluster's master and sizes."""
    b = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without one gets a folder under its warehouse. On a cluster that
    folder could lie on each machine's own disk, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's tables and streaming state under the checkpoint root.

    A fixed ``run_id`` lets a restarted job find its state again; without one every
    call gets a fresh folder.
    """
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{job}/{run_id or uuid.uuid4().hex}"


# Tables stored inside each open block of temporary_tables, the innermost block last.
_STORED: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that jobs store inside this block when it ends.

    Results are lazy and read these tables, so write or collect them inside the block.
    """
    stored: list[str] = []
    _STORED.append(stored)
    try:
        yield
    finally:
        _STORED.remove(stored)
        for name in stored:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and return the stored table.

    Used for derived tables that several stages of one job read: they are computed
    once, a lost executor re-reads the files instead of recomputing the joins behind
    them, and the planner sees their real size.
    """
    path = job_dir(spark, f"shared/{name}")
    if _STORED:
        _STORED[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
