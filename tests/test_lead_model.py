"""The sequence model against a brute-force pandas / NumPy fit of the same definition."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from leadlens.operators import forecast, lead_model
from leadlens.plans import forecasts
from leadlens.plans.common import cleaned_rows
from leadlens.session import materialize


def brute_force(rows: pd.DataFrame) -> dict:
    out = {}
    feats = list(lead_model.FEATURES)
    k = len(feats) + 1
    for partner, g in rows.sort_values(["partner", "date", "line_id"]).groupby("partner"):
        g = g.reset_index(drop=True)
        g[list(lead_model.TARGETS)] = g[list(lead_model.TARGETS)].clip(-lead_model.LARGEST, lead_model.LARGEST)
        # Each window computed on its own: running sums would lose small values once a clipped one has passed through.
        for n in (7, 30):
            full = g["leads"].rolling(n).count() == n
            g[f"leads_ma_{n}"] = np.where(full, g["leads"].rolling(n).apply(np.mean, raw=True), 0.0)
        std = g["leads"].rolling(7).apply(lambda a: np.std(a, ddof=1), raw=True)
        g["leads_std_7"] = np.where(g["leads"].rolling(7).count() == 7, std, 0.0)
        doy = pd.to_datetime(g["date"]).dt.dayofyear.astype(float)
        g["sin_7_1"] = np.sin(2 * math.pi / 7 * doy)
        g["cos_7_1"] = np.cos(2 * math.pi / 7 * doy)
        x_all = np.column_stack([np.ones(len(g)), g[feats].to_numpy(float)])
        y_all = g[list(lead_model.TARGETS)].to_numpy(float)
        last = x_all[-1]
        for h in range(1, lead_model.HORIZON + 1):
            x, y = x_all[:-h], y_all[h:]
            if len(x) == 0:
                continue
            mean, sd = x[:, 1:].mean(axis=0), x[:, 1:].std(axis=0)
            live = sd > 1e-12 * np.maximum(1.0, np.abs(mean))
            z = np.where(live, (x[:, 1:] - mean) / np.where(live, sd, 1.0), 0.0)
            gram = z.T @ z / len(x) + lead_model.RIDGE * np.eye(k - 1)
            z_last = np.where(live, (last[1:] - mean) / np.where(live, sd, 1.0), 0.0)
            preds = []
            for t in range(3):
                yc = y[:, t] - y[:, t].mean()
                b = np.linalg.solve(gram, z.T @ yc / len(x))
                preds.append(float(y[:, t].mean() + z_last @ b))
            out[(partner, h)] = preds
    return out


def test_matches_brute_force(spark, sf_dir):
    rows = cleaned_rows(spark, sf_dir)
    want = brute_force(rows.select("partner", "date", "line_id", "leads", "spend", "goals").toPandas())
    got = {(r.partner, r.step): [r.leads, r.spend, r.goals] for r in lead_model.forecast(rows).collect()}
    partners = {r.partner for r in rows.select("partner").distinct().collect()}
    assert set(got) == {(p, h) for p in partners for h in range(1, lead_model.HORIZON + 1)}
    recent = rows.select("partner", "date", "line_id", "leads", "spend", "goals").toPandas().sort_values(["date", "line_id"])
    for p, last in recent.groupby("partner"):
        last = last[list(lead_model.TARGETS)].tail(7)
        means = last.clip(-lead_model.LARGEST, lead_model.LARGEST).mean().tolist()
        for h in range(1, lead_model.HORIZON + 1):
            want.setdefault((p, h), means)
    for key, values in want.items():
        for g, w in zip(got[key], values):
            assert math.isclose(g, w, rel_tol=1e-6, abs_tol=1e-6), (key, got[key], values)


def test_ensemble_stays_between_its_members(spark, sf_dir):
    members = materialize(forecasts.fitted_members(cleaned_rows(spark, sf_dir)))
    none = spark.createDataFrame([], "partner string, model string, weight double")
    blended = forecast.blend(members, forecast.rescaled_weights(members, none))
    span = members.groupBy("partner", "step").agg(F.min("leads").alias("low"), F.max("leads").alias("high"))
    slack = F.lit(1e-9) * (1 + F.abs("low") + F.abs("high"))
    both = blended.join(span, ["partner", "step"])
    assert both.count() == span.count()
    assert both.where((F.col("leads") < F.col("low") - slack) | (F.col("leads") > F.col("high") + slack)).count() == 0


def test_forecast_cycle_for_any_horizon(spark, sf_dir, tmp_path):
    base = str(tmp_path)
    export = spark.read.parquet(f"{sf_dir}/campaign_export.parquet")
    names = [r[0] for r in cleaned_rows(spark, sf_dir).groupBy("partner").count().orderBy(F.desc("count")).limit(3).select("partner").collect()]
    export.where(F.trim("partner").isin(names)).write.parquet(f"{base}/campaign_export.parquet")
    spark.read.parquet(f"{sf_dir}/model_weights.parquet").write.parquet(f"{base}/model_weights.parquet")
    asked = [(1, names[0], 1), (2, names[0], 60), (3, names[1], None), (4, names[2], 0), (5, "nobody", 7), (6, names[2], 7)]
    spark.createDataFrame(asked, "request_id long, partner string, forecast_days int").selectExpr(
        "*", "date'2024-01-01' AS start_date", "date'2024-01-02' AS end_date", "now() AS requested_at").write.parquet(
        f"{base}/report_requests.parquet")
    first = forecasts.predict_performance(spark, base).collect()
    steps = {i: [r.step for r in sorted(first) if r.request_id == i] for i in range(1, 7)}
    assert steps == {1: [1], 2: [*range(1, 61)], 3: [*range(1, 8)], 4: [], 5: [], 6: [*range(1, 8)]}
    by_key = {(r.request_id, r.step): r for r in first}
    assert by_key[(1, 1)][1:] == by_key[(2, 1)][1:]
    plain = {(r.partner, r.step): r.leads for r in lead_model.forecast(cleaned_rows(spark, base)).collect()}
    for r in first:
        members = [x for x in (r.trend_leads, r.pattern_leads, r.time_series_leads) if x is not None]
        slack = 1e-9 * max(map(abs, members)) + 1e-9
        assert min(members) - slack <= r.leads <= max(members) + slack and math.isfinite(r.time_series_leads)
        if r.request_id == 2 and r.step <= 7:
            assert math.isclose(r.time_series_leads, plain[(names[0], r.step)], rel_tol=1e-9)
    weights = {(r.partner, r.model): r.weight for r in forecasts.current_weights(spark, base).collect()}
    for r in forecasts.predict_performance(spark, base).where("request_id = 2").collect():
        want = sum(weights[(names[0], m)] * r[f"{m}_leads"] for m in forecast.INITIAL_WEIGHTS)
        assert math.isclose(r.leads, want, rel_tol=1e-6)
