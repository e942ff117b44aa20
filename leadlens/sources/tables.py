"""Readers for the input tables.

Each input is one Parquet dataset ``<base_dir>/<name>.parquet``. Readers
select only the columns a job needs so that Parquet column pruning and
predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_TEXT_COLUMNS = (
    "date", "partner", "leads", "spend", "goals",
    "locations", "primary_target", "secondary_target", "ad",
    "cost_per_lead", "impressions",
)
REQUIRED_COLUMNS = ("date", "partner", "leads", "spend", "goals")
EXPORT_COLUMNS = ("line_id", "export_file", "exported_at", "line_no", *EXPORT_TEXT_COLUMNS)

def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    Parquet splits at row-group boundaries, so a small table written as one
    row group is read by one task; cleaning is CPU-heavy per line, so such a
    scan is spread before it. Large inputs already have far more splits than
    cores and pass through unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """campaign_export: one row per landed export line, every value still text; absent optional columns are null."""
    raw = read_table(spark, base_dir, "campaign_export")
    absent = {c: F.lit(None).cast("string") for c in EXPORT_TEXT_COLUMNS
              if c not in REQUIRED_COLUMNS and c not in raw.columns}
    return spread(raw.withColumns(absent).select(*EXPORT_COLUMNS))


def read_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """upload_files: one row per uploaded CSV file with its raw bytes."""
    return read_table(spark, base_dir, "upload_files").select("file_id", "file_name", "uploaded_at", "content")


def read_member_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """member_forecasts, one row per (partner, model, step); repeated copies of a key collapse."""
    df = read_table(spark, base_dir, "member_forecasts").select(
        "partner", "model", F.col("step").cast("int").alias("step"),
        "leads", "spend", "goals", "variance", "factors",
    )
    return df.dropDuplicates(["partner", "model", "step"])


def read_model_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """model_weights, one row per (partner, model); repeated copies of a key collapse."""
    df = read_table(spark, base_dir, "model_weights").select("partner", "model", "weight")
    return df.dropDuplicates(["partner", "model"])


def read_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_requests").select(
        "request_id", "partner", "start_date", "end_date", "forecast_days", "requested_at"
    )


def read_combination_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "combination_requests").select(
        "request_id", "partner", "location", "primary_target", "secondary_target"
    )
