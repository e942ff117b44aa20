"""Shared pieces of the corpus operators: reading documents, stored intermediates, words, counters."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.session import checkpoint_root, path_exists, table_path

#: A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    Cuts lineage: later steps neither recompute `df` nor depend on the
    executors that made it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/steps/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def plain_names(df: DataFrame, *used: str) -> DataFrame:
    """`df` with its columns renamed c0, c1, ... except those that are used, so that no other name can clash."""
    return df.toDF(*[c if c in used else f"c{i}" for i, c in enumerate(df.columns)])


def folder_key(base_dir: str) -> str:
    """Short stable name for the tables that belong to one input folder."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]


def append_batch(df: DataFrame, name: str) -> None:
    """Append `df` to the shared table `name` as one atomic batch folder."""
    df.write.parquet(f"{table_path(df.sparkSession, name)}/batch-{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, name: str, schema: str) -> DataFrame:
    """All complete batches of the shared table `name`; empty when there are none."""
    root = table_path(spark, name)
    paths = []
    if path_exists(spark, root):
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(root)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        paths = [s.getPath().toString() for s in fs.listStatus(folder)]
        paths = [p for p in paths if path_exists(spark, f"{p}/_SUCCESS")]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def words(text: Column) -> Column:
    """Array of the text's words; empty for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def running_total(df: DataFrame, key: str, order: list[Column], bucket: Column, amount: str, name: str) -> DataFrame:
    """Add `name`: the sum of `amount` over earlier rows of the same `key`, by `bucket` and then `order`.

    `bucket` cuts each key into consecutive ranges of the order. Totals per
    (key, bucket) are summed first, so a key that holds a third of all rows is
    still spread over its buckets, and only the small table of totals meets in
    one window per key. `key` must not be null.
    """
    cut = df.withColumn("_bucket", bucket)
    totals = cut.groupBy(key, "_bucket").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(key, "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = cut.withColumn("_inner", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    out = inner.join(starts, [key, "_bucket"])
    return out.withColumn(name, (F.col("_inner") + F.col("_start")).cast("long")).drop("_bucket", "_inner", "_start")
