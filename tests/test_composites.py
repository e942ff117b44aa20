"""Composite reports agree with the standalone jobs they are assembled from."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import row_diff
from leadlens.plans import forecasts, insights, reports, series, totals
from leadlens.plans.common import cleaned_rows


def rows_of(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_partner_report_sections(spark, sf_dir):
    rep = reports.partner_report(spark, sf_dir)
    top = rep.filter(F.col("section") == "top_entities")
    assert row_diff(
        rows_of(top, ["request_id", "dimension", "rank", "item", "leads", "spend", "goals", "cost_per_lead"]),
        rows_of(reports.period_top_entities(spark, sf_dir), ["request_id", "dimension", "rank", "entity", "leads",
                                                             "spend", "goals", "cost_per_lead"]),
    ) is None
    combos = rep.filter(F.col("section") == "combinations")
    assert row_diff(
        rows_of(combos, ["request_id", "dimension", "rank", "item", "label", "leads"]),
        rows_of(reports.period_combination_totals(spark, sf_dir), ["request_id", "dimension", "idx", "combination",
                                                                   "label", "leads"]),
    ) is None
    ads = rep.filter(F.col("section") == "top_ads")
    assert row_diff(rows_of(ads, ["request_id", "rank", "item", "leads"]),
                    rows_of(reports.period_top_ads(spark, sf_dir), ["request_id", "rank", "ad", "leads"])) is None
    heads = rep.filter("section = 'report' AND status = 'ok'").select("request_id", "leads", "spend", "cost_per_lead")
    best = rep.filter(F.col("section") == "best").select(
        "request_id", "dimension", "row_count", "item", F.col("leads").alias("best_leads"), F.col("goals").alias("best_goals"))
    # An advertiser whose ads are all blank has no best ad.
    want = reports.period_dimension_summary(spark, sf_dir).where("best IS NOT NULL")
    assert row_diff(
        rows_of(heads.join(best, "request_id"), ["request_id", "dimension", "row_count", "leads", "spend", "cost_per_lead",
                                                 "item", "best_leads", "best_goals"]),
        rows_of(want, ["request_id", "dimension", "row_count", "total_leads", "total_spend", "cost_per_lead",
                       "best", "best_leads", "best_goals"]),
    ) is None


def test_every_request_has_a_report_row_with_its_dates_and_status(spark, sf_dir):
    requests = {r.request_id: r for r in spark.read.parquet(f"{sf_dir}/report_requests.parquet").collect()}
    heads = reports.partner_report(spark, sf_dir).where("section = 'report'").collect()
    partners = {r.partner for r in totals.list_partners(spark, sf_dir).collect()}
    assert sorted(r.request_id for r in heads) == sorted(requests)
    for r in heads:
        q = requests[r.request_id]
        assert (r.start_date, r.end_date) == (q.start_date, q.end_date)
        if not (q.start_date and q.end_date and q.start_date <= q.end_date):
            assert r.status == "invalid dates" and r.row_count == 0
        else:
            assert (r.status == "unknown partner") == (q.partner not in partners)
            assert (r.status == "ok") == (r.row_count > 0)


def test_performance_analysis_sections(spark, sf_dir):
    pa = insights.performance_analysis(spark, sf_dir)
    score = pa.filter((F.col("section") == "score") & (F.col("item") == "score"))
    assert row_diff(rows_of(score, ["partner", "value"]),
                    rows_of(series.strength_score(spark, sf_dir), ["partner", "score"])) is None
    metric = pa.filter((F.col("section") == "metric") & (F.col("item") == "total_leads"))
    assert row_diff(rows_of(metric, ["partner", "value"]),
                    rows_of(totals.core_metrics(spark, sf_dir), ["partner", "total_leads"])) is None
    fc = pa.filter(F.col("section") == "forecast")
    assert row_diff(rows_of(fc, ["partner", "step", "value", "lower", "upper"]),
                    rows_of(forecasts.forecast_recent_average(spark, sf_dir),
                            ["partner", "step", "forecast", "lower", "upper"])) is None
    anomalies = pa.filter(F.col("section") == "anomaly")
    assert sorted(r.line_id for r in anomalies.select("line_id").collect()) == \
        sorted(r.line_id for r in series.detect_anomalies(spark, sf_dir).select("line_id").collect())


def test_insights_batch_sections(spark, sf_dir):
    batch = insights.partner_insights_batch(spark, sf_dir)
    overview = insights.partner_overview(spark, sf_dir)
    ov = batch.filter((F.col("section") == "overview") & (F.col("item") == "leads_trend"))
    assert row_diff(rows_of(ov, ["partner", "value"]), rows_of(overview, ["partner", "leads_trend"])) is None
    actual = batch.filter(F.col("section") == "actual")
    assert row_diff(rows_of(actual, ["partner", "step", "date", "value"]),
                    rows_of(series.recent_rows(spark, sf_dir), ["partner", "position", "date", "leads"])) is None
    recs = batch.filter(F.col("section") == "recommendation").groupBy("partner").count()
    assert {r["count"] for r in recs.collect()} == {2}
    assert batch.filter(F.col("section") == "forecast").select("partner").distinct().count() == overview.count()


def test_recommendations_and_formats(spark, sf_dir):
    overview = {r.partner: r for r in insights.partner_overview(spark, sf_dir).collect()}
    for r in insights.recommendations(spark, sf_dir).collect():
        o = overview[r.partner]
        if r.kind == "lead_generation":
            assert (r.total_leads, r.cost_per_lead) == (o.total_leads, o.cost_per_lead)
        else:
            assert r.trend == o.leads_trend
            assert math.isclose(r.potential_improvement, min(max(1.2 * o.conversion_rate, -1e30), 1e30))
    for r in insights.format_metric_columns(spark, sf_dir).collect():
        o = overview[r.partner]
        assert r.total_spend == f"₹{o.total_spend:,.2f}" and r.total_leads == f"{o.total_leads:,.0f}"
        assert r.conversion_rate == f"{o.conversion_rate:.1f}%" and r.leads_trend == f"{o.leads_trend:+.1f}%"


def test_ensemble_blends_the_fitted_members(spark, sf_dir):
    from leadlens.operators import forecast
    from leadlens.sources.tables import read_model_weights

    members = forecasts.fitted_members(cleaned_rows(spark, sf_dir))
    assert {r.model for r in members.select("model").distinct().collect()} == {"trend", "pattern", "time_series"}
    stored = {(r.partner, r.model): r.weight for r in read_model_weights(spark, sf_dir).collect()}
    sums = {}
    for r in members.collect():
        w = stored.get((r.partner, r.model), forecast.INITIAL_WEIGHTS[r.model])
        have = sums.setdefault((r.partner, r.step), [0.0, 0.0, 0.0, 0.0])
        for i, x in enumerate((1.0, r.leads, r.spend, r.goals)):
            have[i] += w * x
    want = [(*k, *(x / total for x in values)) for k, (total, *values) in sums.items()]
    got = forecasts.ensemble_lead_forecast(spark, sf_dir)
    assert row_diff(rows_of(got, ["partner", "step", "leads", "spend", "goals"]), want, rel=1e-6) is None
    # Lower bounds are floored at 0 (a falling trend may forecast below it); upper bounds never are.
    assert got.filter("leads_lower < 0 OR leads_upper < leads").count() == 0


def test_holdout_weights_sum_to_one_and_ignore_held_rows(spark, sf_dir):
    got = forecasts.holdout_member_weights(spark, sf_dir)
    sums = got.groupBy("partner").agg(F.sum("weight").alias("w")).collect()
    assert sums and all(math.isclose(r.w, 1.0, rel_tol=1e-9) for r in sums)
    assert {r.model for r in got.select("model").distinct().collect()} <= {"trend", "pattern", "time_series"}
    # Errors are mean squared differences against the held-out rows.
    assert got.filter("error < 0").count() == 0
