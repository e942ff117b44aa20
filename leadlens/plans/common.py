"""Inputs shared by the named jobs: cleaned rows and attributed rows of an input folder.

Cleaning raw export text is the most expensive step of most jobs, so the
cleaned rows are materialized once per version of the input: a table keyed
by a fingerprint of the export (size, file count, modification time) is
written on first use and read by every later job, as a load step followed
by many reports. A changed export, or changed cleaning code, gets a new key
and is cleaned again.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions import dates, numbers, text
from leadlens.operators import cleaning, periods
from leadlens.operators.attribution import entity_rows
from leadlens.operators.cleaning import clean_lines
from leadlens.session import small_splits
from leadlens.sources.sinks import current_version_path, scoped, write_version
from leadlens.sources.tables import read_export

CLEANED_TABLE = "cleaned_export"

# Digest of the cleaning rules' source: rows cleaned by other rules are never reused.
CLEANING_CODE = hashlib.sha1(
    "".join(inspect.getsource(m) for m in (text, numbers, dates, cleaning)).encode("utf-8")
).hexdigest()[:10]

RUNNING_TABLE = "running_totals"
RUNNING_CODE = hashlib.sha1((CLEANING_CODE + inspect.getsource(periods)).encode("utf-8")).hexdigest()[:10]


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of a dataset's total size, file count and modification time."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    stamp = fs.getFileStatus(hpath).getModificationTime()
    text = f"{path}|{summary.getLength()}|{summary.getFileCount()}|{stamp}"
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def cleaned_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned campaign rows of `<base_dir>/campaign_export.parquet` (materialized per input version)."""
    source = f"{base_dir.rstrip('/')}/campaign_export.parquet"
    name = scoped(base_dir, f"{CLEANED_TABLE}/fp={input_fingerprint(spark, source)}-{CLEANING_CODE}")
    path = current_version_path(spark, name)
    if path is None:
        path = write_version(clean_lines(read_export(spark, base_dir)), name)
    return spark.read.parquet(path)


def running_totals(spark: SparkSession, base_dir: str, kinds: Sequence[str] = periods.KINDS) -> DataFrame:
    """Running totals by day of the cleaned rows' items (materialized per kind and input version, as those are)."""
    source = f"{base_dir.rstrip('/')}/campaign_export.parquet"
    version = f"fp={input_fingerprint(spark, source)}-{RUNNING_CODE}"
    paths = []
    for kind in kinds:
        name = scoped(base_dir, f"{RUNNING_TABLE}/{kind}/{version}")
        path = current_version_path(spark, name)
        if path is None:
            with small_splits(spark):
                path = write_version(periods.running_items(periods.day_items(cleaned_rows(spark, base_dir), (kind,))), name)
        paths.append(path)
    return spark.read.parquet(*paths)


def entity_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributed list items plus ad rows: the input of every per-entity job."""
    return entity_rows(cleaned_rows(spark, base_dir))


def entity_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """`entity_input` with each advertiser's day in one partition: lines are shuffled before their lists are taken apart."""
    return entity_rows(cleaned_rows(spark, base_dir).repartition("partner", "date"))
