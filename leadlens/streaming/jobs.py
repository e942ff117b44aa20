"""Structured Streaming jobs over arriving export lines.

Source: the export dataset read as a file stream (new Parquet files are new
lines). Progress (source offsets and aggregation state) lives in a
checkpoint folder under the warehouse, so a stopped job resumes where it
stopped. Sinks commit each micro-batch exactly once: a batch is written to a
staging folder and renamed to ``batch=<id>``; a replayed batch whose folder
already exists is skipped. Nothing is deleted.

Each job runs with ``trigger(availableNow=True)``: it processes everything
that has arrived, then stops; running it again picks up only new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from leadlens.functions.numbers import ratio_or_null, stable_sum
from leadlens.operators.attribution import ATTRIBUTED_COLUMNS, attribute_dimensions, entity_rows
from leadlens.operators.cleaning import CLEAN_COLUMNS, clean_lines
from leadlens.plans.reference_sql import with_inputs
from leadlens.session import path_exists, table_path, write_parquet
from leadlens.sources.sinks import scoped
from leadlens.sources.tables import EXPORT_COLUMNS

LATE_AFTER_DAYS = 28

STREAM_INGEST_CAMPAIGN_EXPORT_SQL = with_inputs("""
SELECT line_id, date, partner, leads, spend, goals, reported_cost_per_lead, impressions,
       locations, primary_target, secondary_target, ad
FROM cleaned
""")

STREAM_PARTNER_DAY_TOTALS_SQL = with_inputs("""
SELECT partner, date, count(*) AS row_count, exact_sum(leads) AS leads, exact_sum(spend) AS spend,
       exact_sum(goals) AS goals, CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END
       AS cost_per_lead
FROM cleaned WHERE NOT (date < CAST(exported_at AS DATE) - INTERVAL 28 DAY)
GROUP BY partner, date
""")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A folder is streamed as is; a single file is named through a one-name glob of its folder."""
    fs, hpath = _fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/{{{name}}}"


def export_stream(spark: SparkSession, export_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines as a stream; schema taken from the data's footer.

    Files count whatever their modification time: the source's default leaves
    out files more than a week older than the newest one.
    """
    schema = spark.read.parquet(export_path).select(*EXPORT_COLUMNS).schema
    reader: DataStreamReader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(spark, export_path))


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:012d}"


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Commit one micro-batch's rows under ``path/batch=<id>`` exactly once (staging + rename)."""
    spark = df.sparkSession
    final = batch_path(path, batch_id)
    if path_exists(spark, final):
        return
    staging = f"{path}/_staging/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    write_parquet(df, staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staging} as {final}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All committed batches of a streamed table, with their batch id."""
    if not path_exists(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(f"{path}/batch=*")


def _run(query) -> None:
    query.awaitTermination()


def _root(spark: SparkSession, base_dir: str, job: str) -> str:
    """Folder of a streaming job's tables and checkpoints, per input folder."""
    return table_path(spark, scoped(base_dir, f"streams/{job}"))


def run_ingest_stream(spark: SparkSession, export_path: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Clean arriving lines and append them to `root/campaign`; attributed rows to `root/attributed`."""
    lines = export_stream(spark, export_path, max_files_per_trigger)
    campaign, attributed = f"{root}/campaign", f"{root}/attributed"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(clean_lines(batch, keep=()), campaign, batch_id)
        rows = batch.sparkSession.read.parquet(batch_path(campaign, batch_id))  # cleaned once
        write_batch_once(attribute_dimensions(rows).select(*ATTRIBUTED_COLUMNS), attributed, batch_id)

    _run(lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/_checkpoint/ingest")
         .trigger(availableNow=True).start())


def stream_ingest_campaign_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the export into the cleaned campaign table (and attributed side table); return the table."""
    root = _root(spark, base_dir, "ingest")
    run_ingest_stream(spark, f"{base_dir.rstrip('/')}/campaign_export.parquet", root)
    return read_batches(spark, f"{root}/campaign").select(*CLEAN_COLUMNS)


def _latest_per_key(updates: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Current value of each key in an update log: the row from the latest batch."""
    best = F.max_by(F.struct(*cols), F.col("batch")).alias("v")
    return updates.groupBy(*keys).agg(best).select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


def run_entity_totals_stream(spark: SparkSession, export_path: str, root: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Running per-entity totals kept in streaming state; each batch publishes the changed keys."""
    lines = export_stream(spark, export_path, max_files_per_trigger)
    items = entity_rows(clean_lines(lines, keep=()))
    totals = items.groupBy("partner", "dimension", "entity").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[stable_sum(m).alias(m) for m in ("leads", "spend", "goals")],
    )
    updates = f"{root}/updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, updates, batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{root}/_checkpoint/totals").trigger(availableNow=True).start())


def stream_entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-entity totals kept current over the export stream; returns the current totals."""
    root = _root(spark, base_dir, "entity_totals")
    run_entity_totals_stream(spark, f"{base_dir.rstrip('/')}/campaign_export.parquet", root)
    keys = ["partner", "dimension", "entity"]
    current = _latest_per_key(read_batches(spark, f"{root}/updates"), keys, ["row_count", "leads", "spend", "goals"])
    return current.withColumn("cost_per_lead", ratio_or_null("spend", "leads"))


def late_line(date_col: str = "date", exported_col: str = "exported_at", days: int = LATE_AFTER_DAYS):
    """True when a line's result day is more than `days` days before the calendar day it was exported."""
    return F.col(date_col) < F.date_sub(F.to_date(F.col(exported_col)), days)


def run_partner_day_stream(spark: SparkSession, export_path: str, root: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Daily totals of on-time lines in streaming state; late lines go to a side table."""
    lines = clean_lines(export_stream(spark, export_path, max_files_per_trigger), keep=("exported_at",))
    late = lines.filter(late_line()).select("line_id", "partner", "date", "exported_at")
    on_time = lines.filter(~late_line())
    totals = on_time.groupBy("partner", "date").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[stable_sum(m).alias(m) for m in ("leads", "spend", "goals")],
    )

    def late_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{root}/late_lines", batch_id)

    def totals_sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, f"{root}/updates", batch_id)

    q1 = late.writeStream.foreachBatch(late_sink).option("checkpointLocation", f"{root}/_checkpoint/late") \
        .trigger(availableNow=True).start()
    q2 = totals.writeStream.outputMode("update").foreachBatch(totals_sink) \
        .option("checkpointLocation", f"{root}/_checkpoint/totals").trigger(availableNow=True).start()
    _run(q1)
    _run(q2)


def stream_partner_day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per advertiser from the export stream, late lines set aside; returns current totals."""
    root = _root(spark, base_dir, "partner_day_totals")
    run_partner_day_stream(spark, f"{base_dir.rstrip('/')}/campaign_export.parquet", root)
    current = _latest_per_key(read_batches(spark, f"{root}/updates"), ["partner", "date"],
                              ["row_count", "leads", "spend", "goals"])
    return current.withColumn("cost_per_lead", ratio_or_null("spend", "leads"))


def late_lines(spark: SparkSession, base_dir: str) -> DataFrame | None:
    """The side table of late lines written by `stream_partner_day_totals`."""
    root = _root(spark, base_dir, "partner_day_totals")
    return read_batches(spark, f"{root}/late_lines")

