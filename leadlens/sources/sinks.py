"""Versioned Parquet tables under the session's warehouse folder.

A table is a folder ``<warehouse>/<name>/`` holding one sub-folder per
version, ``v=<epoch millis>-<random>``. A job that replaces a table writes a
new version; readers take the newest version that has Spark's ``_SUCCESS``
marker, so a failed write is never read and nothing earlier is deleted.
Appends add files to the current version.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadlens.session import path_exists, table_path, write_parquet


def scoped(source: str, name: str) -> str:
    """Table name qualified by the input folder it is derived from.

    Jobs over different input folders keep separate tables, so merging or
    appending never mixes two sources; reruns over one source share them.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"src-{digest}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(spark: SparkSession, name: str) -> str:
    return f"{table_path(spark, name)}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def current_version_path(spark: SparkSession, name: str) -> str | None:
    """Newest complete version of a table, or None when it has none."""
    root = table_path(spark, name)
    if not path_exists(spark, root):
        return None
    fs, hroot = _fs(spark, root)
    names = sorted((s.getPath().getName() for s in fs.listStatus(hroot) if s.isDirectory()), reverse=True)
    for n in names:
        if n.startswith("v=") and path_exists(spark, f"{root}/{n}/_SUCCESS"):
            return f"{root}/{n}"
    return None


def write_version(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write `df` as a new version of table `name` (replacing it for readers); returns its path."""
    spark = df.sparkSession
    path = new_version_path(spark, name)
    write_parquet(df, path, partition_by)
    return path


def append_to_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> str:
    """Append `df` to the current version of table `name` (a new version when none exists)."""
    spark = df.sparkSession
    path = current_version_path(spark, name)
    if path is None:
        return write_version(df, name, partition_by)
    write_parquet(df, path, partition_by, "append")
    return path


def read_current(spark: SparkSession, name: str) -> DataFrame | None:
    path = current_version_path(spark, name)
    return None if path is None else spark.read.parquet(path)
