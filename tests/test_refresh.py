"""The stored campaign table fed by export and uploads, and the reports answered from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import row_diff
from leadlens.operators import periods
from leadlens.plans import refresh, reports
from leadlens.session import ROW_GROUP, materialize


def copy_of(spark, sf_dir, target, upload_rows, requests=None):
    """The tables of a folder, with other uploads and perhaps other requests."""
    spark.read.parquet(f"{sf_dir}/campaign_export.parquet").write.parquet(f"{target}/campaign_export.parquet")
    requests = spark.read.parquet(f"{sf_dir}/report_requests.parquet") if requests is None else requests
    requests.write.parquet(f"{target}/report_requests.parquet")
    upload_rows.write.parquet(f"{target}/upload_files.parquet")


def test_without_uploads_the_report_is_the_export_s(spark, sf_dir, tmp_path):
    empty = spark.read.parquet(f"{sf_dir}/upload_files.parquet").limit(0)
    copy_of(spark, sf_dir, tmp_path, empty)
    got = refresh.refresh_and_report(spark, str(tmp_path)).collect()
    assert row_diff([tuple(r) for r in got], [tuple(r) for r in reports.partner_report(spark, sf_dir).collect()]) is None


def test_extreme_values_do_not_swallow_later_results(spark):
    # Made-up rows: a clipped junk value on one day, taken back on the next.
    rows = spark.createDataFrame(
        [("P", f"2024-01-0{d}", x, 1.0, 0.1, "A", "", "", "ad") for d, x in ((1, 1e30), (2, 7.5), (3, -1e30), (4, 5.0), (5, 3.5e15))],
        "partner string, date string, leads double, spend double, goals double, locations string, primary_target string, "
        "secondary_target string, ad string").withColumn("date", F.col("date").cast("date"))
    running = periods.running_items(periods.day_items(rows))
    requests = spark.createDataFrame([(1, "P", "2024-01-02", "2024-01-02"), (2, "P", "2024-01-01", "2024-01-04"),
                                      (3, "P", "2024-01-04", "2024-01-05"), (4, "Q", "2024-01-01", "2024-01-05")],
                                     "request_id long, partner string, start_date string, end_date string")
    requests = requests.withColumns({c: F.col(c).cast("date") for c in ("start_date", "end_date")})
    items = periods.attach_requests(periods.period_items(running, requests), requests).where("kind = 'all'").collect()
    assert {r.request_id: (r.row_count, r.leads, r.goals) for r in items} == {
        1: (1, 7.5, 0.1), 2: (4, 12.5, 0.4), 3: (2, 3.5e15 + 5, 0.2)}


def test_each_kind_of_item_reads_only_its_own_columns(spark):
    # Made-up rows without ads or audiences.
    rows = spark.sql("SELECT 'P' partner, DATE'2024-01-01' date, 2D leads, 1D spend, 0D goals, 'ad' ad FROM range(3)")
    got = periods.running_items(periods.day_items(rows, (periods.AD, periods.ALL))).collect()
    assert {(r.kind, r.item, r.row_count, float(r.leads)) for r in got} == {("ad", "ad", 3, 6.0), ("all", "", 3, 6.0)}


@pytest.mark.parametrize("report", [reports.period_top_ads, reports.partner_report])
def test_period_totals_read_one_row_group_per_task(spark, sf_dir, monkeypatch, report):
    sizes = []

    def noted(df):
        sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return materialize(df)

    monkeypatch.setattr(reports, "materialize", noted)
    report(spark, sf_dir)
    assert sizes[0] == str(ROW_GROUP)
