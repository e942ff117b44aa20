"""Merging re-exported days into the campaign table.

An advertiser-day may arrive in several export files (re-exports). The rows
of the file with the latest ``exported_at`` (ties to the larger file name)
replace all earlier rows of that day. Applying a file again changes nothing
(lines are keyed by ``line_id``), and files may be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import parts_total, sum_parts


def merge_campaign_days(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Existing merged rows + newly arrived cleaned rows -> merged rows.

    Both inputs carry line_id, export_file, exported_at, partner, date and the
    cleaned values. The winning file per (partner, date) is a partial
    aggregate joined back on the day; adaptive execution splits hot days.
    """
    if existing is None:
        rows = incoming
    else:
        # A line delivered again replaces its stored copy, so reapplying a file changes nothing
        # and a re-cleaned line takes its new values.
        kept = existing.join(incoming.select("line_id"), "line_id", "left_anti")
        rows = kept.unionByName(incoming.select(*existing.columns))
    latest = rows.groupBy("partner", "date").agg(F.max(F.struct("exported_at", "export_file")).alias("_w"))
    return (
        rows.join(latest, ["partner", "date"])
        .filter((F.col("exported_at") == F.col("_w.exported_at")) & (F.col("export_file") == F.col("_w.export_file")))
        .drop("_w")
    )


DAY_KEYS = ["partner", "date", "export_file"]
MEASURES = ("leads", "spend", "goals")


def day_versions(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Every version of each advertiser-day: existing ones and those of newly arrived cleaned rows.

    A file's rows for a day are one version of it, valid from its export until
    the next version's. A file that arrives again replaces its own versions,
    so files may come in any order and repeatedly.
    """
    arrived = incoming.groupBy(*DAY_KEYS).agg(
        F.max("exported_at").alias("valid_from"), F.count(F.lit(1)).alias("row_count"),
        *[part for m in MEASURES for part in sum_parts(m, m)],
    ).select(*DAY_KEYS, "valid_from", "row_count", *[parts_total(m).alias(m) for m in MEASURES])
    if existing is not None:
        files = arrived.select("export_file").distinct()
        arrived = existing.select(*arrived.columns).join(files, "export_file", "left_anti").unionByName(arrived)
    order = Window.partitionBy("partner", "date").orderBy("valid_from", "export_file")  # one row per file
    return arrived.select(
        "partner", "date", F.row_number().over(order).cast("int").alias("version"), "export_file", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"), "row_count", *MEASURES)
