"""Session helpers: where jobs write tables and checkpoints.

Jobs that write (ingest, merges, streams, member forecasts) put their tables
under one shared root. It is read from the session:

* ``spark.leadlens.warehouse`` when set, else
* ``<spark.checkpoint.dir>/leadlens``, the shared folder the cluster names.

Only a local-mode session with neither setting gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.leadlens.warehouse"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set only for local sessions that lack one."""
    root = _conf(spark, CHECKPOINT_CONF)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    root = _conf(spark, WAREHOUSE_CONF)
    if root is None:
        root = f"{checkpoint_root(spark)}/leadlens"
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_root(spark)}/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the warehouse (one per run of a job)."""
    return f"{warehouse_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a folder or file exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def materialize(df):
    """Compute `df` once and cut its lineage with a reliable checkpoint in the shared folder.

    Used where one intermediate result feeds several branches of a job, so
    that it is neither recomputed per branch nor lost with an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings for one write, `__` standing for a dot; the earlier ones return afterwards."""
    names = {name.replace("__", "."): value for name, value in values.items()}
    earlier = {name: spark.conf.get(name, None) for name in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


#: Bytes of a Parquet row group, the least that one task can read.
ROW_GROUP = 1 << 24


def small_splits(spark: SparkSession):
    """Let each task read one row group, for sums by many keys: a task holds all keys it meets in memory."""
    return settings(spark, spark__sql__files__maxPartitionBytes=str(ROW_GROUP))


def write_parquet(df, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write `df` as Parquet.

    Cleaning is one long expression; Java only compiles methods of up to 8,000
    bytes, so Spark is told to split it. A few partition folders are written
    side by side, which saves sorting all rows by them first.
    """
    spark = df.sparkSession
    writer = df.write.mode(mode).option("parquet.block.size", str(ROW_GROUP))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with settings(spark, spark__sql__codegen__hugeMethodLimit="8000",
                  spark__sql__maxConcurrentOutputFileWriters="4" if partition_by else "0"):
        writer.parquet(path)
