"""One stored campaign table, fed by the export and by uploaded files, that reports are answered from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import cleaning, periods
from leadlens.operators.attribution import ATTRIBUTED_COLUMNS, attribute_dimensions
from leadlens.plans.ingest import ATTRIBUTED_TABLE, CAMPAIGN_TABLE
from leadlens.plans.reports import report_rows
from leadlens.plans.uploads import accepted_rows, next_line_id
from leadlens.session import small_splits
from leadlens.sources import uploads
from leadlens.sources.sinks import read_current, scoped, write_version
from leadlens.sources.tables import read_export, read_report_requests, read_table, read_uploads


def refresh_campaign_table(spark: SparkSession, base_dir: str) -> None:
    """Replace the stored campaign table with the landed export and all accepted uploads.

    Both sources are written as one new version, which readers see only when
    it is complete: a failure at any point leaves the earlier table in place.
    Files that lack a required column are left out. Nothing is deduplicated,
    so a day that was exported and uploaded counts twice. Line ids of uploaded
    records follow those of the export.
    """
    landed = read_table(spark, base_dir, "campaign_export")
    cleaning.require_columns(landed)
    files, data = uploads.parse_uploads(read_uploads(spark, base_dir))
    uploaded = accepted_rows(files, data, next_line_id(landed)).select(*cleaning.CLEAN_COLUMNS)
    exported = cleaning.clean_lines(read_export(spark, base_dir)).select(*cleaning.CLEAN_COLUMNS)
    path = write_version(exported.unionByName(uploaded), scoped(base_dir, CAMPAIGN_TABLE))
    write_version(attribute_dimensions(spark.read.parquet(path)).select(*ATTRIBUTED_COLUMNS),
                  scoped(base_dir, ATTRIBUTED_TABLE), ("dimension",))


def stored_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every report request from the stored campaign table, whatever its rows came from."""
    campaign = read_current(spark, scoped(base_dir, CAMPAIGN_TABLE))
    if campaign is None:
        raise LookupError(f"no campaign table has been loaded for {base_dir}")
    requests = read_report_requests(spark, base_dir)
    asked = campaign.join(requests.select("partner").distinct(), "partner", "left_semi")
    with small_splits(spark):
        return report_rows(periods.running_items(periods.day_items(asked)), requests)


def refresh_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load export and uploads into one table, then report on every request from it."""
    refresh_campaign_table(spark, base_dir)
    return stored_report(spark, base_dir)
