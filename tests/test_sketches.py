"""Approximate jobs against exact brute-force answers, within their allowed error."""

from __future__ import annotations

import math
import os

import pytest

from conftest import duck_for
from leadlens.plans import totals
from leadlens.plans.reference_sql import with_inputs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_within_ten_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = dict(((p, d), n) for p, d, n in duck_for(base).sql(with_inputs(
        "SELECT partner, dimension, count(DISTINCT entity) FROM entity_input GROUP BY partner, dimension"
    )).fetchall())
    got = {(r.partner, r.dimension): r.distinct_entities for r in totals.approx_distinct_entities(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quantiles_within_rank_error(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    values: dict[str, list[float]] = {}
    for p, v in duck_for(base).sql(with_inputs("SELECT partner, spend / leads FROM cleaned WHERE leads > 0")).fetchall():
        values.setdefault(p, []).append(v)
    got = {r.partner: r for r in totals.approx_cost_per_lead_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for p, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[p].n == n
        for q, est in ((0.5, got[p].p50), (0.9, got[p].p90), (0.99, got[p].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, (p, q, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (p, q)
