"""The skew-safe ordered operators agree with a plain per-group window, however the groups are cut."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlens.operators import sequence


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: one hot group, several small ones, repeated dates and line ids out of order."""
    rnd = random.Random(7)
    data = []
    line = 0
    for g, n in [("hot", 400), ("a", 3), ("b", 1), ("c", 37)]:
        for _ in range(n):
            line += rnd.randint(1, 5)
            day = pd.Timestamp("2024-01-01") + pd.Timedelta(days=rnd.randint(0, 20))
            data.append((g, day.date(), line, float(rnd.randint(0, 9))))
    rnd.shuffle(data)
    return spark.createDataFrame(data, "g string, date date, line_id bigint, x double")


@pytest.mark.parametrize("span,bucket,hot", [(4, 5, 10), (1 << 20, 1 << 20, 10), (16, 32, 0), (4, 5, 1 << 20)])
def test_number_rows_and_lookback_match_a_plain_window(rows, span, bucket, hot):
    w = Window.partitionBy("g").orderBy("date", "line_id")
    want = rows.select(
        "line_id", F.row_number().over(w).alias("seq"), F.lag("x", 3).over(w).alias("lag3"),
        F.sum("x").over(w.rowsBetween(-4, 0)).alias("sum5"),
    )
    got = sequence.with_lookback(
        rows, ["g"],
        lambda w2: {"lag3": F.lag("x", 3).over(w2), "sum5": F.sum("x").over(w2.rowsBetween(-4, 0))},
        lookback=4, keep_seq=True, bucket_rows=bucket, hot_rows=hot,
    )
    seq_only = sequence.number_rows(rows, ["g"], split_span=span)
    w_rows = {r.line_id: (r.seq, r.lag3, r.sum5) for r in want.collect()}
    g_rows = {r.line_id: (r._seq, r.lag3, r.sum5) for r in got.collect()}
    assert g_rows == w_rows
    assert {r.line_id: r._seq for r in seq_only.collect()} == {k: v[0] for k, v in w_rows.items()}


@pytest.mark.parametrize("span,hot", [(3, 10), (1 << 20, 10), (3, 0), (3, 1 << 20)])
def test_with_previous_matches_lag(rows, span, hot):
    w = Window.partitionBy("g").orderBy("date", "line_id")
    want = {r.line_id: r.p for r in rows.select("line_id", F.lag("x", 1).over(w).alias("p")).collect()}
    got = sequence.with_previous(rows, ["g"], ["x"], split_span=span, hot_rows=hot)
    assert {r.line_id: r.prev_x for r in got.collect()} == want


def test_columns_on_columns_share_one_pass(rows):
    w = Window.partitionBy("g").orderBy("date", "line_id")
    total = lambda w2: {"sum5": F.sum("x").over(w2.rowsBetween(-4, 0))}
    before = lambda w2: {"lag2": F.lag("sum5", 2).over(w2)}
    want = {r.line_id: r.lag2 for r in rows.select("*", total(w)["sum5"].alias("sum5")).select(
        "line_id", before(w)["lag2"].alias("lag2")).collect()}
    got = sequence.with_lookback(rows, ["g"], total, then=before, lookback=6, bucket_rows=7, hot_rows=10, split_span=4)
    assert {r.line_id: r.lag2 for r in got.collect()} == want


def test_last_rows(rows):
    got = sequence.last_rows(rows, ["g"], 2).collect()
    assert sorted((r.g, r.position) for r in got) == [("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 2),
                                                      ("hot", 1), ("hot", 2)]


@pytest.mark.parametrize("hot", [0, 5, 1 << 20])
def test_numbered_labels_any_group_size(spark, hot):
    from leadlens.operators.ranking import numbered_labels

    # Made-up list texts: one large group and a few small ones.
    items = [("big", f"list {i:04d}") for i in range(300)] + [("small", t) for t in ("b", "a", "Long location name here")]
    df = spark.createDataFrame(items, "g string, combination string")
    got = {(r.g, r.combination): (r.idx, r.label) for r in numbered_labels(df, ["g"], hot_rows=hot).collect()}
    for g in ("big", "small"):
        texts = sorted(t for gg, t in items if gg == g)
        for i, t in enumerate(texts):
            short = t if len(t) <= 15 else t[:15] + "..."
            assert got[(g, t)] == (i, f"{i}. {short}")
