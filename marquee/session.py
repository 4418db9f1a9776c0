"""Spark session settings and the shared work folder used by jobs.

The analyses are plain DataFrame plans; the settings here only make the
physical plan sensible: adaptive execution re-plans joins and coalesces
shuffle partitions at run time, skewed joins are split, and timestamps are
read in UTC so hour buckets match the catalogue's own clock.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every session running these jobs should carry.  Adaptive
# execution coalesces small shuffle partitions, splits skewed join
# partitions, and turns joins into broadcasts when a side proves small at
# run time.  Streaming state lives in RocksDB on local disk, so large key
# sets (record ids, pairs) do not fill the heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Added on a shared cluster: coalesce shuffle partitions to a target size
# instead of keeping one per core, so large jobs do not run many tiny tasks.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, leave ``master`` unset and let ``spark-submit`` decide,
    pass ``cluster=True``, and size ``shuffle_partitions`` so one shuffle
    partition holds roughly 128-256 MB of the largest stage's shuffle data
    (adaptive execution then merges the ones that turn out small).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}))
    for key, value in conf.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) before running catalogue jobs on a cluster")
        root = tempfile.mkdtemp(prefix="marquee-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def small_shuffle_partitions(table: DataFrame, rows_each: int = 250_000) -> Iterator[None]:
    """While it lasts, shuffles have a partition for every ``rows_each`` rows of
    ``table``, if the session asks for fewer, and adaptive execution merges them
    only up to 16 MB: the memory of a task then does not grow with the table.

    Only jobs that run inside are affected, not plans that run later.
    """
    conf, parts = table.sparkSession.conf, "spark.sql.shuffle.partitions"
    wanted = {parts: str(max(int(conf.get(parts)), table.count() // rows_each)),
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    before = {key: conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            conf.set(key, value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, S3, ...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
