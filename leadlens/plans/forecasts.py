"""Forecast jobs: flat bands, recent averages, ensemble members, blending and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import forecast, lead_model
from leadlens.operators.sequence import last_rows
from leadlens.plans.common import cleaned_rows
from leadlens.plans.reference_sql import with_inputs
from leadlens.session import materialize
from leadlens.sources.sinks import read_current, scoped, write_version
from leadlens.sources.tables import read_member_forecasts, read_model_weights, read_report_requests

MEMBER_FORECASTS_TABLE = "member_forecasts"
SEQUENCE_MEMBER_TABLE = "time_series_member"
ENSEMBLE_WEIGHTS_TABLE = "ensemble_weights"


def forecast_mean_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per forecast request: flat lead forecast from the advertiser's last 30 rows with a 2-sigma band."""
    requests = read_report_requests(spark, base_dir)
    return forecast.mean_band(cleaned_rows(spark, base_dir), requests)


FORECAST_MEAN_BAND_SQL = with_inputs("""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY partner ORDER BY date DESC, line_id DESC) AS p FROM cleaned),
s AS (SELECT partner, exact_sum(leads) / count(*) AS f, coalesce(stddev_samp(leads), 0) AS sd, max(date) AS d
      FROM r WHERE p <= 30 GROUP BY partner),
q AS (SELECT request_id, partner, coalesce(forecast_days, 7) AS h FROM report_requests)
SELECT q.request_id, CAST(st.step AS INTEGER) AS step, CAST(s.d + CAST(st.step AS INTEGER) AS DATE) AS date,
       s.f AS forecast, greatest(0, s.f - 2 * s.sd) AS lower, s.f + 2 * s.sd AS upper
FROM q JOIN s ON q.partner = s.partner, LATERAL (SELECT unnest(range(1, q.h + 1)) AS step) st
WHERE q.h > 0
""")


def forecast_recent_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven steps per advertiser at the mean of its last seven rows, band 0.8x to 1.2x."""
    return forecast.recent_average(cleaned_rows(spark, base_dir))


FORECAST_RECENT_AVERAGE_SQL = with_inputs("""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY partner ORDER BY date DESC, line_id DESC) AS p FROM cleaned),
s AS (SELECT partner, exact_sum(leads) / count(*) AS f FROM r WHERE p <= 7 GROUP BY partner)
SELECT partner, CAST(step AS INTEGER) AS step, f AS forecast, 0.8 * f AS lower, 1.2 * f AS upper
FROM s, (SELECT unnest(range(1, 8)) AS step) t
""")


def blend_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted blend of member forecasts per advertiser and step, with concatenated factors."""
    members = read_member_forecasts(spark, base_dir)
    weights = read_model_weights(spark, base_dir)
    return forecast.blend(members, weights).drop("_mean_var")


_WEIGHTED = """
WITH m AS (SELECT DISTINCT ON (partner, model, step) * FROM member_forecasts),
w AS (SELECT DISTINCT ON (partner, model) * FROM model_weights),
j AS (
  SELECT m.*, coalesce(w.weight, CASE m.model WHEN 'time_series' THEN 0.5 WHEN 'trend' THEN 0.3
                                               WHEN 'pattern' THEN 0.2 END) AS wt,
         CASE m.model WHEN 'time_series' THEN 0 WHEN 'trend' THEN 1 WHEN 'pattern' THEN 2 ELSE 3 END AS r
  FROM m LEFT JOIN w ON m.partner = w.partner AND m.model = w.model)
"""

BLEND_FORECASTS_SQL = with_inputs(_WEIGHTED + """
SELECT partner, step, sum(wt * leads) AS leads, sum(wt * spend) AS spend, sum(wt * goals) AS goals,
       flatten(list(factors ORDER BY r) FILTER (WHERE factors IS NOT NULL)) AS factors
FROM j GROUP BY partner, step
""")


def forecast_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """95% intervals around blended forecasts from the members' mean variance."""
    members = read_member_forecasts(spark, base_dir)
    weights = read_model_weights(spark, base_dir)
    return forecast.intervals(forecast.blend(members, weights))


FORECAST_INTERVALS_SQL = with_inputs(_WEIGHTED + """
, b AS (SELECT partner, step, sum(wt * leads) AS leads, sum(wt * spend) AS spend, sum(wt * goals) AS goals,
              sqrt(coalesce(avg(variance), 0)) AS s FROM j GROUP BY partner, step)
SELECT partner, step,
       leads, CASE WHEN leads IS NOT NULL THEN greatest(0, leads - 1.959963984540054 * s) END AS leads_lower,
       leads + 1.959963984540054 * s AS leads_upper,
       spend, CASE WHEN spend IS NOT NULL THEN greatest(0, spend - 1.959963984540054 * s) END AS spend_lower,
       spend + 1.959963984540054 * s AS spend_upper,
       goals, CASE WHEN goals IS NOT NULL THEN greatest(0, goals - 1.959963984540054 * s) END AS goals_lower,
       goals + 1.959963984540054 * s AS goals_upper
FROM b
""")


def inverse_error_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """New ensemble weights from each member's squared error against the last seven actual rows."""
    members = read_member_forecasts(spark, base_dir)
    actuals = forecast.recent_actuals(cleaned_rows(spark, base_dir))
    return forecast.inverse_error_weights(members, actuals).select("partner", "model", "error", "weight")


INVERSE_ERROR_WEIGHTS_SQL = with_inputs("""
WITH m AS (SELECT DISTINCT ON (partner, model, step) * FROM member_forecasts),
r AS (SELECT *, row_number() OVER (PARTITION BY partner ORDER BY date DESC, line_id DESC) AS p FROM cleaned),
a AS (SELECT partner, CAST(count(*) OVER (PARTITION BY partner) - p + 1 AS INTEGER) AS step, leads, spend, goals
      FROM r WHERE p <= 7),
e AS (SELECT m.partner, m.model, avg(power(m.leads - a.leads, 2)) AS el, avg(power(m.spend - a.spend, 2)) AS es,
             avg(power(m.goals - a.goals, 2)) AS eg
      FROM m JOIN a ON m.partner = a.partner AND m.step = a.step GROUP BY m.partner, m.model),
f AS (SELECT partner, model,
             (coalesce(el, 0) + coalesce(es, 0) + coalesce(eg, 0))
             / nullif((el IS NOT NULL)::INT + (es IS NOT NULL)::INT + (eg IS NOT NULL)::INT, 0) AS error FROM e),
g AS (SELECT *, sum(CASE WHEN error = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY partner) AS z,
             sum(CASE WHEN error <> 0 THEN 1 / error END) OVER (PARTITION BY partner) AS si
      FROM f WHERE error IS NOT NULL)
SELECT partner, model, error,
       CASE WHEN z > 0 THEN CASE WHEN error = 0 THEN 1.0 / z ELSE 0 END ELSE (1 / error) / si END AS weight
FROM g
""")


def fit_member_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the 'trend' and 'pattern' members per advertiser and write their seven-step forecasts.

    Writes a new version of the member-forecast table (the blending input)
    and returns it as written.
    """
    rows = cleaned_rows(spark, base_dir)
    members = forecast.trend_members(rows).unionByName(forecast.pattern_members(rows))
    path = write_version(members, scoped(base_dir, MEMBER_FORECASTS_TABLE))
    return spark.read.parquet(path)


FIT_MEMBER_FORECASTS_SQL = with_inputs("""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY partner ORDER BY date DESC, line_id DESC) AS p FROM cleaned),
t AS (SELECT partner, leads, spend, goals, CAST(count(*) OVER (PARTITION BY partner) - p + 1 AS DOUBLE) AS i,
             count(*) OVER (PARTITION BY partner) AS m FROM r WHERE p <= 30),
fit AS (SELECT partner, max(m) AS m,
               regr_slope(leads, i) AS bl, regr_intercept(leads, i) AS al,
               regr_slope(spend, i) AS bs, regr_intercept(spend, i) AS as_,
               regr_slope(goals, i) AS bg, regr_intercept(goals, i) AS ag
        FROM t GROUP BY partner HAVING max(m) >= 2),
rss AS (SELECT t.partner, sum(power(t.leads - (fit.al + fit.bl * t.i), 2)) AS rss FROM t JOIN fit USING (partner)
        GROUP BY t.partner),
steps AS (SELECT unnest(range(1, 8)) AS step),
trend AS (
  SELECT fit.partner, 'trend' AS model, CAST(step AS INTEGER) AS step, al + bl * (m + step) AS leads,
         as_ + bs * (m + step) AS spend, ag + bg * (m + step) AS goals,
         CASE WHEN m >= 3 THEN rss / (m - 2) END AS variance
  FROM fit JOIN rss USING (partner), steps),
wd AS (SELECT partner, isodow(date) AS dw, exact_sum(leads) / count(*) AS ml, exact_sum(spend) / count(*) AS ms,
              exact_sum(goals) / count(*) AS mg, var_samp(leads) AS v FROM cleaned GROUP BY partner, isodow(date)),
latest AS (SELECT partner, max(date) AS d FROM cleaned GROUP BY partner),
pattern AS (
  SELECT l.partner, 'pattern' AS model, CAST(step AS INTEGER) AS step, coalesce(ml, 0) AS leads,
         coalesce(ms, 0) AS spend, coalesce(mg, 0) AS goals, v AS variance
  FROM latest l CROSS JOIN steps LEFT JOIN wd ON wd.partner = l.partner
       AND wd.dw = isodow(CAST(l.d + CAST(step AS INTEGER) AS DATE)))
SELECT * FROM trend UNION ALL SELECT * FROM pattern
""")


def neural_lead_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the per-advertiser sequence model on the temporal features and forecast seven steps.

    The result has the member-forecast shape (model 'time_series'), is
    written as a new version of its table for blending, and is returned as
    written.
    """
    members = lead_model.forecast(cleaned_rows(spark, base_dir))
    path = write_version(members, scoped(base_dir, SEQUENCE_MEMBER_TABLE))
    return spark.read.parquet(path)


def fitted_members(rows: DataFrame, horizon: int | DataFrame = 7) -> DataFrame:
    """Trend, weekday-pattern and sequence-model members fitted from cleaned rows."""
    return (
        forecast.trend_members(rows, steps=horizon)
        .unionByName(forecast.pattern_members(rows, horizon))
        .unionByName(lead_model.forecast(rows, horizon))
    )


def ensemble_lead_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-step ensemble forecast per advertiser from members fitted on the export itself.

    The trend, weekday-pattern and sequence-model members are fitted from the
    cleaned rows, blended with the stored model weights (initial weights
    where none are stored) and given 95% intervals from their mean variance.
    Weights are rescaled over the members that an advertiser has.
    """
    members = materialize(fitted_members(cleaned_rows(spark, base_dir)))
    weights = forecast.rescaled_weights(members, read_model_weights(spark, base_dir))
    return forecast.intervals(forecast.blend(members, weights))


def holdout_member_weights(spark: SparkSession, base_dir: str, holdout: int = 7) -> DataFrame:
    """Ensemble weights from a held-out check: members fitted without each advertiser's last
    `holdout` rows are scored against those rows (oldest held-out row = step 1).

    Returns partner, model, error and weight, as `inverse_error_weights` does.
    """
    rows = cleaned_rows(spark, base_dir)
    held = forecast.recent_actuals(rows.select("partner", "date", "line_id", "leads", "spend", "goals"), holdout)
    held_ids = last_rows(rows.select("partner", "date", "line_id"), ["partner"], holdout).select("line_id")
    training = rows.join(held_ids, "line_id", "left_anti")
    members = fitted_members(training).filter(F.col("step") <= holdout)
    return forecast.inverse_error_weights(members, held).select("partner", "model", "error", "weight")


def current_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ensemble weights in force: those written by the last forecast run, else the given model weights."""
    given, written = read_model_weights(spark, base_dir), read_current(spark, scoped(base_dir, ENSEMBLE_WEIGHTS_TABLE))
    if written is None:
        return given
    return written.select("partner", "model", "weight").unionByName(
        given.join(written.select("partner").distinct(), "partner", "left_anti"))


def predict_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole forecasting cycle for every forecast request.

    Fits the three ensemble members for the advertisers asked for, as far
    ahead as asked, writes their forecasts, and blends them with the current
    weights, rescaled over the members present. Then the members are scored
    on every advertiser's held-out last rows, and the resulting weights are
    written for the next run.
    """
    rows = cleaned_rows(spark, base_dir)
    requests = forecast.request_steps(read_report_requests(spark, base_dir))
    farthest = materialize(requests.groupBy("partner").agg(F.max("horizon").alias("horizon")))
    asked = rows.join(farthest.select("partner"), "partner", "left_semi")
    path = write_version(fitted_members(asked, farthest), scoped(base_dir, MEMBER_FORECASTS_TABLE))
    members = spark.read.parquet(path)
    weights = forecast.rescaled_weights(members, current_weights(spark, base_dir))
    blended = forecast.blend(members, weights)
    leads_of = members.groupBy("partner", "step").agg(
        *[F.max(F.when(F.col("model") == m, F.col("leads"))).alias(f"{m}_leads") for m in ("trend", "pattern", "time_series")])
    latest = asked.groupBy("partner").agg(F.max("date").alias("latest"))
    steps = forecast.intervals(blended).join(blended.select("partner", "step", "factors"), ["partner", "step"]).join(
        leads_of, ["partner", "step"]).join(latest, "partner")
    out = materialize(requests.join(steps, "partner").where("step <= horizon").select(
        "request_id", "step", F.date_add("latest", F.col("step")).alias("date"),
        *[f"{m}{bound}" for m in forecast.MEASURES for bound in ("", "_lower", "_upper")],
        "trend_leads", "pattern_leads", "time_series_leads", "factors"))
    write_version(holdout_member_weights(spark, base_dir), scoped(base_dir, ENSEMBLE_WEIGHTS_TABLE))
    return out
