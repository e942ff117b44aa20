"""Inputs with missing columns, stray quotes, old files and short histories (rows made up for the tests)."""

import csv
import io

import pytest

from leadlens.operators.cleaning import MissingColumnsError
from leadlens.operators.ranking import numbered_labels
from leadlens.operators.timeseries import seasonality
from leadlens.plans.ingest import ingest_campaign_export


def test_ingest_names_every_missing_column(spark, sf_dir, tmp_path):
    export = spark.read.parquet(f"{sf_dir}/campaign_export.parquet").limit(50)
    export.drop("spend", "goals").write.parquet(f"{tmp_path}/a/campaign_export.parquet")
    with pytest.raises(MissingColumnsError) as error:
        ingest_campaign_export(spark, f"{tmp_path}/a")
    assert "spend" in str(error.value) and "goals" in str(error.value)
    export.drop("impressions").write.parquet(f"{tmp_path}/b/campaign_export.parquet")
    assert ingest_campaign_export(spark, f"{tmp_path}/b").count() == 1
    export.drop("secondary_target", "locations", "ad").write.parquet(f"{tmp_path}/c/campaign_export.parquet")
    assert ingest_campaign_export(spark, f"{tmp_path}/c").first()["row_count"] > 40


def test_short_histories_keep_all_lags(spark):
    rows = spark.range(5).selectExpr("'a' AS partner", "id AS line_id", "date_add(date'2024-01-01', int(id)) AS date", "double(id) AS leads")
    got = {r["lag"]: (r["correlation"], r["seasonal"]) for r in seasonality(rows).collect()}
    assert got == {7: (None, False), 14: (None, False), 30: (None, False)}


def test_large_groups_with_more_columns_are_numbered_in_order(spark):
    rows = spark.range(400_000).selectExpr("'g' AS g", "lpad(string(id * 7919 % 400000), 7, '0') AS combination", "id AS x", "id * 2 AS y")
    wrong = numbered_labels(rows, ["g"], hot_rows=1000).where("idx <> int(combination)")
    assert wrong.count() == 0
