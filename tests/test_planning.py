"""Spend curves, budgets, level shifts, completeness, spellings and source comparison against brute force."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck_for
from leadlens.operators import spend_curves, suggestions
from leadlens.operators.day_patterns import level_shifts, level_starts
from leadlens.operators.reconciliation import compare_sources
from leadlens.operators.spellings import similar_spellings
from leadlens.plans import planning

DAY = dt.date(2024, 1, 1)


def best_ramps(x, y, weight):
    """The least squared error over every set of ramps whose best weights are not negative."""
    best = None
    for size in range(len(x)):
        for used in itertools.combinations(range(1, len(x)), size):
            ramps = np.column_stack([np.ones(len(x)), *(np.minimum(x, x[j]) - x[0] for j in used)])
            fit = np.linalg.lstsq(ramps * np.sqrt(weight)[:, None], y * np.sqrt(weight), rcond=None)[0]
            if (fit[1:] >= -1e-12).all():
                level = ramps @ fit
                loss = (weight * (y - level) ** 2).sum()
                if best is None or loss < best[0] - 1e-12:
                    best = loss, level
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_curve_is_the_nearest_rising_concave_function(seed):
    rng = np.random.default_rng(seed)
    x = np.sort(rng.choice(500, 7, replace=False)).astype(float)
    y, weight = rng.normal(np.sqrt(x), 4), rng.integers(1, 4, 7).astype(float)
    assert np.allclose(spend_curves.fit_curve(x, y, weight), best_ramps(x, y, weight), atol=1e-6 * np.abs(y).max())


def test_curve_of_a_dip(spark):
    days = spark.createDataFrame([("a", 0.0, 0.0), ("a", 100.0, 10.0), ("a", 200.0, 6.0), ("b", 5.0, 2.0)],
                                 "partner string, spend double, leads double")
    got = spend_curves.response_curves(days)
    assert_same_rows(got, [("a", 0.0, 1, 0.0, 0.0, 0.08), ("a", 100.0, 1, 10.0, 8.0, 0.0), ("a", 200.0, 1, 6.0, 8.0, 0.0),
                           ("b", 5.0, 1, 2.0, 2.0, 0.0)], abs_tol=1e-6)


def test_curves_never_fall_and_flatten(spark, sf_dir):
    curves = planning.spend_response_curves(spark, sf_dir).toPandas()
    for _, c in curves.groupby("partner"):
        c = c.sort_values("spend")
        slope = np.diff(c.fitted_leads) / np.diff(c.spend)
        assert (slope >= -1e-9).all() and (np.diff(slope) <= 1e-6).all()


def greedy_leads(parts, budget, step):
    """Give the budget out in small steps, each to the part that gains most by it."""
    spend = [p[0][0] for p in parts]
    value = lambda p, s: np.interp(s, *p)
    for _ in range(round((budget - sum(spend)) / step)):
        gains = [value(p, s + step) - value(p, s) if s + step <= p[0][-1] + 1e-9 else -1 for p, s in zip(parts, spend)]
        spend[int(np.argmax(gains))] += step
    return sum(value(p, s) for p, s in zip(parts, spend))


def test_budget_brings_the_most_leads(spark):
    rng = np.random.default_rng(5)
    rows = [("a", f"part {p}", DAY + dt.timedelta(d), float(rng.poisson(3 + p * np.sqrt(s) / 4)), float(s))
            for p in range(4) for d, s in enumerate(rng.choice(300, 12, replace=False))]
    rows.append(("b", "only", DAY, 4.0, 70.0))
    days = spark.createDataFrame(rows, "partner string, part string, date date, leads double, spend double")
    got = spend_curves.divide_budget(days, "partner", ["part"]).toPandas()
    curves = spend_curves.response_curves(days, ["partner", "part"]).toPandas()
    only = got[got.partner == "b"].iloc[0]
    assert (only.current_spend, only.recommended_spend, only.expected_leads) == (70.0, 70.0, 4.0)
    got = got[got.partner == "a"].sort_values("part")
    assert abs(got.recommended_spend.sum() - got.current_spend.sum()) < 1e-6
    parts = [(c.spend.to_numpy(), c.fitted_leads.to_numpy())
             for _, c in curves[curves.partner == "a"].sort_values(["part", "spend"]).groupby("part")]
    for row, (x, y) in zip(got.itertuples(), parts):
        assert x[0] - 1e-9 <= row.recommended_spend <= x[-1] + 1e-9
        assert abs(row.expected_leads - np.interp(row.recommended_spend, x, y)) < 1e-6
        assert abs(row.current_leads - np.interp(row.current_spend, x, y)) < 1e-6
    assert got.expected_leads.sum() >= 0.99 * greedy_leads(parts, got.current_spend.sum(), 0.25)


def every_cut(n, least):
    yield [0]
    for first in range(least, n - least + 1):
        for rest in every_cut(n - first, least):
            yield [0, *[first + r for r in rest]]


@pytest.mark.parametrize("seed", range(8))
def test_levels_equal_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 4, 27).astype(float) + np.repeat([0, 6, 1], 9) * (seed % 3)
    charge = np.square(np.diff(x)).mean() * np.log(len(x))
    cost = lambda cut: sum(np.square(x[a:b] - x[a:b].mean()).sum() + charge for a, b in zip(cut, [*cut[1:], len(x)]))
    assert level_starts(x) == min(every_cut(len(x), 7), key=lambda cut: (round(cost(cut), 8), len(cut), cut))


def test_levels_of_a_step_and_of_equal_days():
    assert level_starts(np.repeat([5.0, 9.0], 10)) == [0, 10]
    assert level_starts(np.full(40, 0.1)) == [0]
    assert level_starts(np.array([1.0])) == [0]


def test_level_rows(spark):
    days = spark.createDataFrame([("a", DAY + dt.timedelta(i), 5.0 if i < 10 else 9.0) for i in range(20)],
                                 "partner string, date date, leads double")
    got = level_shifts(days)
    assert_same_rows(got, [("a", 1, DAY, DAY + dt.timedelta(9), 10, 5.0, None),
                           ("a", 2, DAY + dt.timedelta(10), DAY + dt.timedelta(19), 10, 9.0, 4.0)])


@pytest.mark.parametrize("job, sql", [
    (planning.similar_past_weeks, planning.SIMILAR_PAST_WEEKS_SQL),
    (planning.complete_recent_days, planning.COMPLETE_RECENT_DAYS_SQL),
    (planning.match_item_spellings, planning.MATCH_ITEM_SPELLINGS_SQL),
    (planning.suggest_untried_items, planning.SUGGEST_UNTRIED_ITEMS_SQL),
])
def test_jobs_equal_their_sql(spark, sf_dir, job, sql, monkeypatch):
    monkeypatch.setattr(suggestions, "GROUP", 16)  # several groups of advertisers
    got = job(spark, sf_dir)
    want = duck_for(sf_dir).sql(f"SELECT {', '.join(got.columns)} FROM ({sql}) q").fetchall()
    assert want
    assert_same_rows(got, want)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_spellings_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    # Made-up place names: random edits of a few texts of every length, some with letters beyond ASCII.
    names = ["Fir", "fir", "Ashford (10 mi)", "Ashford (15 mi)", "Überlingen  am See", "überlingen am see"]
    for length in (8, 9, 10, 11, 18, 19, 20, 27, 30, 45, 61):
        base = "".join(rng.choice(list("abcde é"), length)).strip() or "x"
        for _ in range(12):
            text = list(base)
            for _ in range(rng.integers(0, 5)):
                at = int(rng.integers(0, len(text)))
                text[at:at + int(rng.integers(0, 2))] = rng.choice(list("abcdeé1"), int(rng.integers(0, 2)))
            names.append("".join(text).strip() or "y")
    rows = [("locations", n) for i, n in enumerate(names) for _ in range(1 + i % 3)]
    got = {(r.entity, r.variant, r.distance, r.row_count, r.variant_row_count)
           for r in similar_spellings(spark.createDataFrame(rows, "dimension string, entity string")).collect()}
    count = {n: sum(1 for _, other in rows if other == n) for n in names}
    want = set()
    for a, b in itertools.permutations(count, 2):
        fa, fb = " ".join(a.lower().split()), " ".join(b.lower().split())
        digits = lambda s: [c for c in s if c in "0123456789"]
        if (-count[a], a) < (-count[b], b) and digits(fa) == digits(fb) and edits(fa, fb) * 10 <= max(len(fa), len(fb)):
            want.add((a, b, edits(fa, fb), count[a], count[b]))
    assert got == want and len(want) > 50


def test_sources_side_by_side(spark):
    schema = ("partner string, date date, leads double, spend double, goals double, locations string, primary_target string, "
              "secondary_target string, ad string")
    row = lambda partner, leads, ad="": (partner, DAY, leads, 0.1, 0.0, "", "", "", ad)
    export = [row("both", 1.0), row("both", 1.0), row("both", 2.0), row("apart", 1.0), row("mine", 1e20), row("mine", 1.0)]
    upload = [row("both", 2.0, "x"), row("both", 1.0), row("both", 1.0), row("apart", 3.0), row("theirs", 1.0)]
    got = compare_sources(spark.createDataFrame(export, schema), spark.createDataFrame(upload, schema)).select(
        "partner", "status", "export_rows", "upload_rows", "repeated_rows", "export_leads", "upload_leads", F.round("export_spend", 9))
    assert_same_rows(got, [("both", "same", 3, 3, 2, 4.0, 4.0, 0.3), ("apart", "different", 1, 1, 0, 1.0, 3.0, 0.1),
                           ("mine", "export only", 2, 0, 0, 1e20, 0.0, 0.2), ("theirs", "upload only", 0, 1, 0, 0.0, 1.0, 0.0)])
