"""Resampled rankings and scores: against a plain resampling of rows, exact scores and repeated reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from leadlens.operators import resampling
from leadlens.plans import planning

DAY = dt.date(2024, 1, 1)


def test_ranges_are_ordered_and_repeat(spark, sf_dir):
    first, second = (sorted(map(tuple, planning.score_confidence(spark, sf_dir).collect()), key=repr) for _ in range(2))
    assert first == second
    for _, _, _, score, low, high, defined in first:
        assert (low is None) == (score is None or defined == 0) and (low is None or 0 <= low <= high <= 100)


def test_ranks_equal_plain_resampling(spark, monkeypatch):
    monkeypatch.setattr(resampling, "TASK_ITEMS", 2)  # several tasks for one advertiser
    rng = np.random.default_rng(1)
    rows = [(i, DAY + dt.timedelta(i % 15), "a", float(rng.poisson(2)), float(rng.integers(50, 90)), 0.0,
             ", ".join(rng.choice(["Ash", "Birch", "Cedar", "Dale"], 2, replace=False)), "", "twin,Twin", "") for i in range(60)]
    rows.append((99, DAY, "idle", 0.0, 5.0, 0.0, "Ash", "", "", ""))
    schema = ("line_id long, date date, partner string, leads double, spend double, goals double, locations string, "
              "primary_target string, secondary_target string, ad string")
    got = {(r.partner, r.dimension, r.entity): r for r in resampling.rank_confidence(spark.createDataFrame(rows, schema)).collect()}
    draws, top, cheaper = 4000, {}, {}
    names = ["Ash", "Birch", "Cedar", "Dale"]
    for _ in range(draws):
        times = rng.poisson(1, 15)
        leads, spend = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0.0)
        for row in rows[:-1]:
            for name in row[6].split(", "):
                leads[name] += times[row[0] % 15] * row[3]
                spend[name] += times[row[0] % 15] * row[4]
        whole = sum(spend.values()) / sum(leads.values())  # every row lists two names, so the ratio is the advertiser's
        best = min(names, key=lambda n: (-leads[n], n))
        top[best] = top.get(best, 0) + 1
        for n in names:
            cheaper[n] = cheaper.get(n, 0) + (spend[n] / leads[n] < 0.99 * whole)
    for n in names:
        assert got["a", "locations", n].top_share == pytest.approx(top.get(n, 0) / draws, abs=0.05)
        assert got["a", "locations", n].cheaper_share == pytest.approx(cheaper[n] / draws, abs=0.05)
    assert (got["a", "secondary", "Twin"].top_share, got["a", "secondary", "twin"].top_share) == (1.0, 0.0)
    idle = got["idle", "locations", "Ash"]
    assert (idle.leads, idle.cost_per_lead, idle.top_share, idle.cheaper_share) == (0.0, None, None, None)
