"""Session settings and the shared working folder.

Jobs that persist intermediate or final tables write them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be on shared storage
so that a lost executor or a restarted driver can still read them.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a deployment of these jobs should carry.  Adaptive execution re-plans
# joins and coalesces partitions at run time and splits skewed join partitions
# (one agency customer and a few flash-sale departures hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Per-key streaming state (lifecycle, sign-ups) lives in RocksDB rather than on the
    # JVM heap, with changelog checkpoints so each micro-batch uploads only what changed.  The
    # row-based state processors require RocksDB; those streams select it when it is unset.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tourspark",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def join_after_union(spark: SparkSession) -> None:
    """Have Spark shuffle the result of a union before it is joined.

    Spark 4.1 may take the parts of a union for dealt alike and join them as they are. Adaptive execution then
    merges the partitions of each part on its own, and the join fails: "Can't zip RDDs with unequal numbers of
    partitions". Tables kept in layers are such unions.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


# Stored bytes that a task reads in jobs over keys and other short rows, and partitions that their shuffles start from.
KEY_TASK_BYTES = 8 << 20
KEY_PARTITIONS = 1000


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Have jobs that start in this block spread their rows over more tasks.

    Keys and rows of ids and counts are stored in a few bytes each, and Spark sizes tasks by stored bytes. A usual task
    then holds millions of them, which take many times their stored size in memory once they are grouped or sorted.
    """
    wanted = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": KEY_TASK_BYTES,
              "spark.sql.adaptive.coalescePartitions.initialPartitionNum": KEY_PARTITIONS,
              "spark.sql.files.maxPartitionBytes": 2 * KEY_TASK_BYTES}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class NoSharedDirError(RuntimeError):
    """Raised when a job needs shared storage but none is configured."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A session that runs in this process alone may leave it unset and gets a scratch folder.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", context.master):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tourspark-"))
        path = context.getCheckpointDir()
    if not path:
        raise NoSharedDirError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder on shared storage")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
