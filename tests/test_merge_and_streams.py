"""Merge laws of the campaign-days table and stop/resume of the streaming jobs."""

from __future__ import annotations

import itertools
import os
import tempfile

from pyspark.sql import functions as F

from conftest import row_diff
from leadlens.operators.cleaning import CLEAN_COLUMNS, clean_lines
from leadlens.operators.merge import merge_campaign_days
from leadlens.operators.totals import grouped_totals
from leadlens.operators.attribution import entity_rows
from leadlens.sources.tables import read_export
from leadlens.streaming import jobs as streams


def _key(df):
    return sorted(r.line_id for r in df.select("line_id").collect())


def test_merge_any_order_and_reapply(spark, sf_dir):
    rows = clean_lines(read_export(spark, sf_dir))
    files = [r.export_file for r in rows.select("export_file").distinct().orderBy("export_file").collect()][:4]
    parts = [rows.filter(F.col("export_file") == f) for f in files]
    everything = rows.filter(F.col("export_file").isin(files))
    want = _key(merge_campaign_days(None, everything))
    for order in [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)]:
        table = None
        for i in order:
            # Materialize each small merged state, as a stored table would be between loads.
            merged = merge_campaign_days(table, parts[i])
            table = spark.createDataFrame(merged.collect(), merged.schema)
        assert _key(table) == want
    full = merge_campaign_days(None, everything)
    again = merge_campaign_days(spark.createDataFrame(full.collect(), full.schema), parts[1])
    assert _key(again) == want


def _split_export(spark, sf_dir, pieces):
    """Copy the export into several files by line_id range (a stand-in for files arriving over time)."""
    raw = spark.read.parquet(os.path.join(sf_dir, "campaign_export.parquet"))
    lo, hi = raw.agg(F.min("line_id"), F.max("line_id")).first()
    step = (hi - lo) // pieces + 1
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = []
    for i in range(pieces):
        part = raw.filter((F.col("line_id") >= lo + i * step) & (F.col("line_id") < lo + (i + 1) * step))
        path = os.path.join(folder, f"chunk={i}")
        part.coalesce(1).write.parquet(path)
        chunks.append(path)
    return folder, chunks


def test_ingest_stream_resumes_without_loss_or_duplicates(spark, sf_dir):
    _, chunks = _split_export(spark, sf_dir, 3)
    arrivals = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def arrive(i):
        src = [f for f in os.listdir(chunks[i]) if f.endswith(".parquet")][0]
        os.link(os.path.join(chunks[i], src), os.path.join(arrivals, f"part-{i}.parquet"))

    arrive(0)
    streams.run_ingest_stream(spark, arrivals, out, max_files_per_trigger=1)
    first = streams.read_batches(spark, f"{out}/campaign").count()
    arrive(1)
    arrive(2)
    streams.run_ingest_stream(spark, arrivals, out, max_files_per_trigger=1)
    streams.run_ingest_stream(spark, arrivals, out, max_files_per_trigger=1)  # nothing new: no change
    got = streams.read_batches(spark, f"{out}/campaign").select(*CLEAN_COLUMNS)
    want = clean_lines(read_export(spark, sf_dir), keep=())
    assert 0 < first < got.count()
    assert row_diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    attributed = streams.read_batches(spark, f"{out}/attributed")
    assert attributed.count() == entity_rows(want).filter(F.col("dimension") != "ad").count()


def test_entity_totals_stream_across_restarts(spark, sf_dir):
    _, chunks = _split_export(spark, sf_dir, 2)
    arrivals = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, c in enumerate(chunks):
        src = [f for f in os.listdir(c) if f.endswith(".parquet")][0]
        os.link(os.path.join(c, src), os.path.join(arrivals, f"part-{i}.parquet"))
        streams.run_entity_totals_stream(spark, arrivals, out, max_files_per_trigger=1)
    keys = ["partner", "dimension", "entity"]
    got = streams._latest_per_key(streams.read_batches(spark, f"{out}/updates"), keys,
                                  ["row_count", "leads", "spend", "goals"])
    want = grouped_totals(entity_rows(clean_lines(read_export(spark, sf_dir))), keys).drop("cost_per_lead")
    assert row_diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()]) is None


def test_partner_day_stream_sets_late_lines_aside(spark, sf_dir):
    got = streams.stream_partner_day_totals(spark, sf_dir)
    late = streams.late_lines(spark, sf_dir)
    rows = clean_lines(read_export(spark, sf_dir), keep=("exported_at",))
    n_late = rows.filter(streams.late_line()).count()
    assert late.count() == n_late
    assert got.agg(F.sum("row_count")).first()[0] + n_late == rows.count()
    assert list(itertools.islice(got.columns, 2)) == ["partner", "date"]


def test_partition_folders_are_written_without_sorting_and_settings_return(spark, tmp_path):
    from leadlens.session import settings, write_parquet

    name = "spark.sql.maxConcurrentOutputFileWriters"
    earlier = spark.conf.get(name)
    with settings(spark, spark__sql__maxConcurrentOutputFileWriters="9"):
        assert spark.conf.get(name) == "9"
    write_parquet(spark.range(20).selectExpr("id", "id % 3 AS part"), str(tmp_path / "t"), ("part",))
    assert spark.conf.get(name) == earlier
    assert sorted((r.id, r.part) for r in spark.read.parquet(str(tmp_path / "t")).collect()) == [(i, i % 3) for i in range(20)]
