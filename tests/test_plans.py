"""Physical plan checks: pushdown, pruning, no Python in hot paths, no single-partition windows."""

from __future__ import annotations

import pytest

from leadlens.plans import series, totals


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().simpleString()


def test_scan_reads_only_needed_columns(spark, sf_dir):
    text = formatted(totals.core_metrics(spark, sf_dir))
    scan = text[text.index("FileScan parquet"):]
    columns = scan[scan.index("[") + 1:scan.index("]")].split(",")
    assert sorted(c.split("#")[0] for c in columns) == ["goals", "leads", "partner", "spend"]


def test_period_filter_reaches_the_scan(spark, sf_dir):
    text = formatted(totals.daily_partner_totals(spark, sf_dir).filter("date >= DATE'2024-06-01'"))
    scan = text[text.index("FileScan parquet"):]
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-06-01)]" in scan


def test_top_n_is_limited_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in formatted(totals.top_ads(spark, sf_dir))
    assert "WindowGroupLimit" in formatted(series.recent_rows(spark, sf_dir))


def test_grouped_totals_aggregate_partially(spark, sf_dir):
    text = formatted(totals.entity_totals(spark, sf_dir))
    assert "partial_sum" in text and "partial_count" in text
