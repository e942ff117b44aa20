"""Shared fixtures: a local Spark session, the test-data folder and DuckDB views over it."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "campaign_export", "upload_files", "member_forecasts", "model_weights", "report_requests", "combination_requests",
)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("leadlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.leadlens.warehouse", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v) or v == 0:
            return v
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized_rows(rows, digits=6):
    """Rows with doubles rounded to `digits` significant digits, sorted (for ordering and diffs)."""
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def row_diff(got_rows, want_rows, rel=1e-9, abs_tol=1e-9):
    """First differing pair of rows (after sorting), or None when all match within tolerance."""
    key = lambda r: repr(tuple(_norm(v, 6) for v in r))
    got = sorted((tuple(r) for r in got_rows), key=key)
    want = sorted((tuple(r) for r in want_rows), key=key)
    if len(got) != len(want):
        return (f"{len(got)} rows", f"{len(want)} rows")
    for g, w in zip(got, want):
        if not _close(tuple(g), tuple(w), rel, abs_tol):
            return (g, w)
    return None


def assert_same_rows(spark_df, duck_rows, rel=1e-9, abs_tol=1e-9):
    diff = row_diff([tuple(r) for r in spark_df.collect()], duck_rows, rel, abs_tol)
    assert diff is None, f"{diff[0]} != {diff[1]}"
