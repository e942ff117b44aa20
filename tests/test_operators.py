"""Operators on small hand-built rows: cleaning rules, worked examples and edge cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from leadlens.operators import attribution, cleaning, forecast, insights, timeseries, totals

D = dt.date

RAW_COLUMNS = ("line_id", "export_file", "exported_at", "line_no", "date", "partner", "leads", "spend", "goals",
               "locations", "primary_target", "secondary_target", "ad", "cost_per_lead", "impressions")


def raw_lines(spark, rows):
    """Raw export lines from dicts; missing columns are null."""
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    schema = ("line_id bigint, export_file string, exported_at timestamp, line_no int, date string, partner string, "
              "leads string, spend string, goals string, locations string, primary_target string, "
              "secondary_target string, ad string, cost_per_lead string, impressions string")
    return spark.createDataFrame(full, schema)


def campaign(spark, leads, spend=None, goals=None, dates=None, partner="P"):
    """Cleaned rows of one partner: consecutive days from 1 January 2024 unless given."""
    n = len(leads)
    spend = spend or [10.0 * x for x in leads]
    goals = goals or [0.2 * x for x in leads]
    dates = dates or [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(n)]
    rows = [(i, dates[i], partner, float(leads[i]), float(spend[i]), float(goals[i]), "Loc A", "Aud", "", "Ad 1")
            for i in range(n)]
    return spark.createDataFrame(
        rows, "line_id bigint, date date, partner string, leads double, spend double, goals double, "
              "locations string, primary_target string, secondary_target string, ad string")


def sample(spark):
    """Three days: 100, 120 and 110 leads; spend 10x, goals 0.2x; days 1 and 3 share their targeting."""
    rows = [
        (1, D(2024, 1, 1), "Demo", 100.0, 1000.0, 20.0, "North Park", "Runners", "Premium", "Ad A"),
        (2, D(2024, 1, 2), "Demo", 120.0, 1200.0, 24.0, "South Bay", "Cyclists", "Travel", "Ad B"),
        (3, D(2024, 1, 3), "Demo", 110.0, 1100.0, 22.0, "North Park", "Runners", "Premium", "Ad A"),
    ]
    return spark.createDataFrame(
        rows, "line_id bigint, date date, partner string, leads double, spend double, goals double, "
              "locations string, primary_target string, secondary_target string, ad string")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_parse_dates(spark):
    df = raw_lines(spark, [{"line_id": i, "date": d, "partner": "P", "leads": "1", "spend": "1", "goals": "1"}
                           for i, d in enumerate(["2024-01-05", "soon", "", "2024-02-30", None, "31/12/2024",
                                                  "2024-03-01 10:00:00", "3/4/2024", " 2024-05-06\t"])])
    got = {r.line_id: r.date for r in cleaning.parsed_dates(df).collect()}
    assert got == {0: D(2024, 1, 5), 6: D(2024, 3, 1), 7: D(2024, 3, 4), 8: D(2024, 5, 6)}


@pytest.mark.parametrize("raw,value", [
    ("₹1,234.50", 1234.5), ("$5", 5.0), ("1_000", 1000.0), ("12%", 12.0), ("-3", -3.0), ("1e3", 1000.0),
    (None, 0.0), ("", 0.0), ("#DIV/0!", 0.0), ("#VALUE!", 0.0), ("NaN", 0.0), ("€5", 0.0), ("(100)", 0.0),
    ("5f", 0.0), ("1e40", 1e30), ("inf", 1e30), ("-inf", -1e30), ("$ 5", 5.0), (" 5.00 ", 5.0), (".5", 0.5),
    ("N/A", 0.0), ("-", 0.0), ("0x1p3", 0.0), ("Infinity", 1e30),
])
def test_clean_measure(spark, raw, value):
    df = raw_lines(spark, [{"line_id": 1, "leads": raw, "spend": "0", "goals": "0"}])
    assert one(cleaning.clean_measures_only(df)).leads == value


@pytest.mark.parametrize("raw,value", [("$5", 0.0), ("5", 5.0), (" 5.00 ", 5.0), ("1,234", 0.0), ("NaN", 0.0),
                                       ("-inf", -1e30), ("1e40", 1e30), (None, 0.0)])
def test_coerce_measure(spark, raw, value):
    df = raw_lines(spark, [{"line_id": 1, "leads": raw, "spend": "0", "goals": "0"}])
    assert one(cleaning.coerce_saved_measures(df)).leads == value


@pytest.mark.parametrize("raw,value", [(" x ", "x"), (None, ""), ("None", ""), ("none", "none"), ("\tnan\n", ""),
                                       (" a, b ", "a, b")])
def test_clean_text(spark, raw, value):
    df = raw_lines(spark, [{"line_id": 1, "partner": raw}])
    assert one(cleaning.clean_texts_only(df)).partner == value


def test_require_columns_names_all_missing(spark):
    df = raw_lines(spark, [{"line_id": 1}]).drop("spend", "goals")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        cleaning.clean_lines(df)
    assert err.value.missing == ["spend", "goals"]


def test_sanitize_ratios(spark):
    rows = campaign(spark, [0, 0, 4], spend=[5, 0, 2], goals=[1, 0, 8])
    got = {r.line_id: (r.cost_per_lead, r.goal_rate) for r in cleaning.sanitize_row_ratios(rows).collect()}
    assert got == {0: (0.0, 0.0), 1: (0.0, 0.0), 2: (0.5, 2.0)}


def test_attribution_copies_full_results(spark):
    rows = campaign(spark, [4]).withColumn("locations", F.lit("a, b,,a,"))
    got = attribution.attribute_dimensions(rows).filter(F.col("dimension") == "locations").collect()
    assert sorted((r.position, r.entity, r.leads) for r in got) == [(1, "a", 4.0), (2, "b", 4.0), (4, "a", 4.0)]


def test_sample_core_metrics(spark):
    r = one(totals.core_metrics(sample(spark)))
    assert (r.total_leads, r.total_spend, r.total_goals, r.cost_per_lead, r.conversion_rate) == (330, 3300, 66, 10, 20)


def test_zero_lead_cost_per_lead(spark):
    rows = campaign(spark, [0], spend=[50], goals=[0])
    assert one(totals.core_metrics(rows)).cost_per_lead == 0.0
    items = totals.grouped_totals(attribution.entity_rows(rows), ["partner", "dimension", "entity"]).collect()
    assert all(r.cost_per_lead is None for r in items)


def test_sample_top_location(spark):
    items = totals.grouped_totals(attribution.attribute_dimensions(sample(spark)), ["dimension", "entity"])
    best = items.filter(F.col("dimension") == "locations").orderBy(F.col("leads").desc()).first()
    assert (best.entity, best.leads, best.goals, best.cost_per_lead) == ("North Park", 210.0, 42.0, 10.0)


def test_exact_sum_is_order_independent(spark):
    rows = campaign(spark, [5, 1e30, 7, -1e30, 3])
    assert one(totals.core_metrics(rows)).total_leads == 15.0


def test_trends_sample_and_zero_rules(spark):
    r = one(timeseries.measure_trends(sample(spark)))
    assert r.leads_trend == pytest.approx(5.833333, abs=1e-6)
    assert r.spend_trend == pytest.approx(5.833333, abs=1e-6)
    assert one(timeseries.measure_trends(campaign(spark, [4, 2, 0, 0]))).leads_trend == pytest.approx(-75.0)
    assert one(timeseries.measure_trends(campaign(spark, [4, 0, 0, 2]))).leads_trend == math.inf


def test_rolling_frames(spark):
    got = timeseries.rolling_features(sample(spark).select("line_id", "partner", "date", "leads", "spend", "goals"))
    rows = sorted(got.collect(), key=lambda r: r.line_id)
    assert [r.leads_ma_3 for r in rows] == [0.0, 0.0, 110.0]
    assert [r.leads_std_3 for r in rows] == [0.0, 0.0, 10.0]
    assert all(r.leads_ma_7 == 0.0 for r in rows)
    cpl = timeseries.rolling_features(campaign(spark, [1, 0, 1, 1, 1], spend=[1, 2, 3, 4, 5]))
    assert [r.cost_per_lead_ma_3 for r in sorted(cpl.collect(), key=lambda r: r.line_id)] == [0, 0, 0, 0, 4.0]


def test_seasonality_constant_is_false(spark):
    got = timeseries.seasonality(campaign(spark, [5] * 40)).collect()
    assert {r.lag for r in got} == {7, 14, 30}
    assert all(r.correlation is None and r.seasonal is False for r in got)


def test_anomalies(spark):
    rows = campaign(spark, [10] * 9 + [100])
    got = timeseries.anomalies(rows).collect()
    assert [r.leads for r in got] == [100.0]
    assert got[0].mean_leads == pytest.approx(19.0) and got[0].stddev_leads == pytest.approx(28.4605, abs=1e-4)
    assert timeseries.anomalies(campaign(spark, [7] * 5)).count() == 0


def test_forecasts_on_sample(spark):
    req = spark.createDataFrame([(1, "Demo", None), (2, "Demo", 0), (3, "Nobody", 3)],
                                "request_id bigint, partner string, forecast_days int")
    band = forecast.mean_band(sample(spark), req).collect()
    assert len(band) == 7 and {r.request_id for r in band} == {1}
    r = min(band, key=lambda x: x.step)
    assert (r.forecast, r.lower, r.upper, r.date) == (110.0, 90.0, 130.0, D(2024, 1, 4))
    avg = forecast.recent_average(sample(spark)).collect()
    assert len(avg) == 7 and avg[0].forecast == 110.0
    assert (avg[0].lower, avg[0].upper) == pytest.approx((88.0, 132.0))
    single = forecast.mean_band(campaign(spark, [5]), spark.createDataFrame(
        [(1, "P", 2)], "request_id bigint, partner string, forecast_days int")).collect()
    assert all((r.forecast, r.lower, r.upper) == (5.0, 5.0, 5.0) for r in single)


def test_blend_intervals_and_weights(spark):
    members = spark.createDataFrame(
        [("P", m, 1, v, v, v, var, [m]) for m, v, var in [("time_series", 10.0, 1.0), ("trend", 20.0, 4.0),
                                                          ("pattern", 30.0, 7.0)]],
        "partner string, model string, step int, leads double, spend double, goals double, variance double, "
        "factors array<string>")
    weights = spark.createDataFrame([], "partner string, model string, weight double")
    blended = forecast.blend(members, weights)
    r = one(blended)
    assert r.leads == pytest.approx(17.0) and r.factors == ["time_series", "trend", "pattern"]
    iv = one(forecast.intervals(blended))
    assert (iv.leads_lower, iv.leads_upper) == pytest.approx((13.080072, 20.919928), abs=1e-6)
    errors = spark.createDataFrame(
        [("P", m, 1, 10.0 + e, 10.0 + e, 10.0 + e, None, None) for m, e in [("a", 1.0), ("b", 2 ** 0.5), ("c", 2.0)]],
        members.schema)
    actual = spark.createDataFrame([("P", 1, 10.0, 10.0, 10.0)], "partner string, step int, leads double, "
                                   "spend double, goals double")
    w = {r.model: r.weight for r in forecast.inverse_error_weights(errors, actual).collect()}
    assert w == pytest.approx({"a": 4 / 7, "b": 2 / 7, "c": 1 / 7})


def test_insights_and_recommendations(spark):
    rows = sample(spark)
    msgs = {r.kind: r for r in insights.insights(timeseries.measure_trends(rows), totals.core_metrics(rows)).collect()}
    assert msgs["lead_trend"].direction == "increasing" and msgs["cost_per_lead"].value == 10.0
    overview = totals.core_metrics(rows).join(timeseries.measure_trends(rows), "partner")
    recs = {r.kind: r for r in insights.recommendations(overview).collect()}
    assert recs["conversion"].potential_improvement == pytest.approx(24.0)
    assert recs["lead_generation"].total_leads == 330.0


def test_format_values(spark):
    df = spark.createDataFrame([(1234.5, 2.675, 5.8333, -3.0, 0.0, 1e27)], "a double, b double, c double, "
                               "d double, e double, f double")
    r = one(df.select(
        insights.format_value("a", "money").alias("a"), insights.format_value("b", "money").alias("b"),
        insights.format_value("c", "signed_percent").alias("c"), insights.format_value("d", "signed_percent").alias("d"),
        insights.format_value("e", "signed_percent").alias("e"), insights.format_value("a", "count").alias("n"),
        insights.format_value("f", "money").alias("f"),
    ))
    assert (r.a, r.b, r.c, r.d, r.e, r.n) == ("₹1,234.50", "₹2.67", "+5.8%", "-3.0%", "+0.0%", "1,234")
    assert r.f == f"₹{1e27:,.2f}"


@pytest.mark.parametrize("span", [1 << 20, 2])
def test_mean_steps_reach_over_days_and_pieces(spark, monkeypatch, span):
    monkeypatch.setattr(timeseries.sequence, "SPLIT_SPAN", span)
    leads, days = [4, 8, 6, 0, 3, 3, 9], [1, 1, 1, 1, 2, 5, 5]
    rows = campaign(spark, leads, spend=[1] * 7, goals=[0] * 7, dates=[D(2024, 1, d) for d in days])
    rows = rows.unionByName(rows.where("line_id = 0").withColumn("partner", F.lit(None).cast("string")))
    got = {r.partner: r for r in timeseries.mean_steps(rows, ["partner"]).collect()}
    assert got["P"].leads_step == math.inf and got["P"].spend_step == 0 and got["P"].goals_step is None
    assert got[None].leads_step is None
    finite = timeseries.mean_steps(rows.where("leads > 0"), ["partner"]).where("partner = 'P'").first().leads_step
    kept = [x for x in leads if x]
    assert finite == pytest.approx(statistics.mean(b / a - 1 for a, b in zip(kept, kept[1:])))
