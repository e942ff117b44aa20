"""Compare two sources of campaign rows day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import parts_total, sum_parts

MEASURES = ("leads", "spend", "goals")
CONTENT = (*MEASURES, "locations", "primary_target", "secondary_target", "ad")
#: Sums that differ by less than this are the same amount.
SAME_WITHIN = 0.005


def compare_sources(export: DataFrame, upload: DataFrame) -> DataFrame:
    """Counts and exact sums of both sources per advertiser and day, rows found in both, and a status.

    Rows of equal content are counted together first; a content repeats as
    often as the source with fewer copies has it.
    """
    keys = ["partner", "date"]
    part = lambda rows, name: rows.select(*keys, *CONTENT, F.lit(name).alias("source"))
    of = lambda name, value: F.when(F.col("source") == name, value)
    sides = ("export", "upload")
    sums = [column for side in sides for m in MEASURES for column in sum_parts(of(side, F.col(m)), f"{side}_{m}")]
    contents = part(export, "export").unionByName(part(upload, "upload")).groupBy(*keys, *CONTENT).agg(
        *[F.count(of(side, 1)).alias(f"{side}_rows") for side in sides], *sums)
    counts = [c for c in contents.columns if c not in (*keys, *CONTENT)]
    days = contents.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in counts], F.sum(F.least("export_rows", "upload_rows")).alias("repeated_rows"))
    totals = [parts_total(f"{side}_{m}").alias(f"{side}_{m}") for m in MEASURES for side in sides]
    days = days.select(*keys, "export_rows", "upload_rows", "repeated_rows", *totals)
    same = F.lit(True)
    for m in MEASURES:
        same = same & (F.abs(F.col(f"export_{m}") - F.col(f"upload_{m}")) < SAME_WITHIN)
    status = F.when(F.col("upload_rows") == 0, "export only").when(F.col("export_rows") == 0, "upload only").when(
        same, "same").otherwise("different")
    return days.withColumn("status", status).select(
        *keys, "status", "export_rows", "upload_rows", "repeated_rows", *[f"{side}_{m}" for m in MEASURES for side in sides])
