"""Dashboard insights: messages, recommendations, formatted metrics and composite panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.numbers import finite_or_zero
from leadlens.operators import forecast, insights, scoring, timeseries, totals
from leadlens.operators.sequence import last_rows
from leadlens.plans.common import cleaned_rows
from leadlens.plans.reference_sql import with_inputs
from leadlens.plans.series import trend_sql_body
from leadlens.sources.tables import read_report_requests


def _overview(rows: DataFrame) -> DataFrame:
    trends = timeseries.measure_trends(rows)
    return totals.core_metrics(rows).join(trends, "partner").select(
        "partner", "total_leads", "total_spend", "total_goals", "cost_per_lead", "conversion_rate",
        finite_or_zero("leads_trend").alias("leads_trend"),
        finite_or_zero("spend_trend").alias("spend_trend"),
    )


def partner_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline metrics plus lead and spend trends made finite (null, NaN, infinity -> 0)."""
    return _overview(cleaned_rows(spark, base_dir))


_CORE = """
core AS (
  SELECT partner,
         greatest(least(exact_sum(leads), 1e30), -1e30) AS total_leads,
         greatest(least(exact_sum(spend), 1e30), -1e30) AS total_spend,
         greatest(least(exact_sum(goals), 1e30), -1e30) AS total_goals,
         greatest(least(CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) ELSE 0 END, 1e30), -1e30)
           AS cost_per_lead,
         greatest(least(CASE WHEN exact_sum(leads) > 0 THEN 100 * exact_sum(goals) / exact_sum(leads) ELSE 0 END, 1e30),
                  -1e30) AS conversion_rate
  FROM cleaned GROUP BY partner)"""

_SAFE = "(CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0 ELSE greatest(least({x}, 1e30), -1e30) END)"

PARTNER_OVERVIEW_SQL = with_inputs(f"""
WITH {_CORE}, tr AS ({trend_sql_body('cleaned', 'partner', 'WINDOW w AS (PARTITION BY partner ORDER BY date, line_id)')})
SELECT core.*, {_SAFE.format(x='tr.leads_trend')} AS leads_trend, {_SAFE.format(x='tr.spend_trend')} AS spend_trend
FROM core JOIN tr USING (partner)
""")


def extract_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser: a message on a lead trend beyond 5% (either way) and on the cost per lead."""
    rows = cleaned_rows(spark, base_dir)
    return insights.insights(timeseries.measure_trends(rows), totals.core_metrics(rows))


def recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two standing recommendation records per advertiser: lead generation and conversion."""
    return insights.recommendations(_overview(cleaned_rows(spark, base_dir)))


def format_metric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline metrics as display text: rupee amounts, counts and (signed) percentages."""
    o = _overview(cleaned_rows(spark, base_dir))
    return o.select(
        "partner",
        insights.format_value("total_leads", "count").alias("total_leads"),
        insights.format_value("total_spend", "money").alias("total_spend"),
        insights.format_value("cost_per_lead", "money").alias("cost_per_lead"),
        insights.format_value("conversion_rate", "percent").alias("conversion_rate"),
        insights.format_value("leads_trend", "signed_percent").alias("leads_trend"),
        insights.format_value("spend_trend", "signed_percent").alias("spend_trend"),
    )


def performance_analysis(spark: SparkSession, base_dir: str, entity_column: str | None = None,
                         entity_value: str | None = None) -> DataFrame:
    """One analysis per advertiser as a long table: score, metrics, trends, forecast, insights, anomalies.

    Optionally narrowed to the rows whose `entity_column` (a cleaned text
    column such as 'locations') equals `entity_value` exactly; both must be
    given. Sections: 'score' (item = component or 'score'), 'metric',
    'trend', 'forecast' (step 1-7 with lower/upper), 'insight' (text) and
    'anomaly' (line_id, date, leads, text).
    """
    rows = cleaned_rows(spark, base_dir)
    if entity_column and entity_value:
        rows = rows.filter(F.col(entity_column) == entity_value)
    cols = ["partner", "section", "item", "step", "line_id", "date", "value", "lower", "upper", "text"]

    def long(df: DataFrame, section: str, items: list[str]) -> DataFrame:
        stack = F.array(*[F.struct(F.lit(i).alias("item"), F.col(i).cast("double").alias("value")) for i in items])
        return df.select("partner", F.inline(stack)).select(
            "partner", F.lit(section).alias("section"), "item", F.lit(None).cast("int").alias("step"),
            F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("date").alias("date"), "value",
            F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(None).cast("string").alias("text"),
        )

    score = long(scoring.strength_scores(rows), "score", [*scoring.COMPONENTS, "score"])
    metrics = long(totals.core_metrics(rows), "metric",
                   ["total_leads", "total_spend", "total_goals", "cost_per_lead", "conversion_rate"])
    trends_df = timeseries.measure_trends(rows)
    trends = long(trends_df, "trend", ["leads_trend", "spend_trend", "goals_trend"])
    fc = forecast.recent_average(rows).select(
        "partner", F.lit("forecast").alias("section"), F.lit("leads").alias("item"), "step",
        F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("date").alias("date"),
        F.col("forecast").alias("value"), "lower", "upper", F.lit(None).cast("string").alias("text"),
    )
    ins = insights.insights(trends_df, totals.core_metrics(rows)).select(
        "partner", F.lit("insight").alias("section"), F.col("kind").alias("item"), F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("date").alias("date"), "value",
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
        F.col("message").alias("text"),
    )
    anom = timeseries.anomalies(rows.select("partner", "line_id", "date", "leads")).select(
        "partner", F.lit("anomaly").alias("section"), F.lit("leads").alias("item"), F.lit(None).cast("int").alias("step"),
        "line_id", "date", F.col("leads").alias("value"),
        (F.col("mean_leads") - F.lit(2.0) * F.col("stddev_leads")).alias("lower"),
        (F.col("mean_leads") + F.lit(2.0) * F.col("stddev_leads")).alias("upper"),
        F.format_string("Leads of %s lie outside %.2f +- 2 x %.2f", F.col("leads").cast("string"),
                        F.col("mean_leads"), F.col("stddev_leads")).alias("text"),
    )
    return score.unionByName(metrics).unionByName(trends).unionByName(fc).unionByName(ins).unionByName(anom).select(*cols)


def partner_insights_batch(spark: SparkSession, base_dir: str, history: int = 30) -> DataFrame:
    """The insights panel for every advertiser as one long table.

    Sections: 'forecast' (flat 30-row mean with two-sigma band; horizon from
    the advertiser's latest report request, 7 when it has none or gives
    none), 'actual' (last 30 rows), 'overview' (metrics and safe trends) and
    'recommendation' (the two records' key figures and titles).
    """
    rows = cleaned_rows(spark, base_dir)
    req = read_report_requests(spark, base_dir)
    # Latest request per advertiser as a partial aggregate (requests of one advertiser may be many).
    latest = req.groupBy("partner").agg(
        F.max_by("forecast_days", F.struct("requested_at", "request_id")).alias("forecast_days")
    )
    partners = rows.select("partner").distinct()
    horizon = partners.join(latest, "partner", "left").select(
        F.col("partner").alias("request_id"), "partner", "forecast_days"
    )
    cols = ["partner", "section", "item", "step", "date", "value", "lower", "upper", "text"]
    fc = forecast.mean_band(rows, horizon.withColumn("request_id", F.col("partner"))).select(
        F.col("request_id").alias("partner"), F.lit("forecast").alias("section"), F.lit("leads").alias("item"), "step",
        "date", F.col("forecast").alias("value"), "lower", "upper", F.lit(None).cast("string").alias("text"),
    )
    actual = last_rows(rows.select("partner", "date", "line_id", "leads"), ["partner"], history).select(
        "partner", F.lit("actual").alias("section"), F.lit("leads").alias("item"), F.col("position").alias("step"),
        "date", F.col("leads").alias("value"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.lit(None).cast("string").alias("text"),
    )
    overview = _overview(rows)
    items = ["total_leads", "total_spend", "total_goals", "cost_per_lead", "conversion_rate", "leads_trend", "spend_trend"]
    ov = overview.select("partner", F.inline(F.array(*[
        F.struct(F.lit(i).alias("item"), F.col(i).alias("value")) for i in items
    ]))).select(
        "partner", F.lit("overview").alias("section"), "item", F.lit(None).cast("int").alias("step"),
        F.lit(None).cast("date").alias("date"), "value", F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.lit(None).cast("string").alias("text"),
    )
    rec = insights.recommendations(overview).select(
        "partner", F.lit("recommendation").alias("section"), F.col("kind").alias("item"),
        F.lit(None).cast("int").alias("step"), F.lit(None).cast("date").alias("date"),
        F.coalesce("potential_improvement", "cost_per_lead").alias("value"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"), F.concat_ws(": ", "title", "description").alias("text"),
    )
    return fc.unionByName(actual).unionByName(ov).unionByName(rec).select(*cols)


# Messages are free text, so this reference leaves them out.
EXTRACT_INSIGHTS_SQL = with_inputs(f"""
WITH {_CORE}, tr AS ({trend_sql_body('cleaned', 'partner', 'WINDOW w AS (PARTITION BY partner ORDER BY date, line_id)')})
SELECT partner, kind, value, direction FROM (
  SELECT partner, 'lead_trend' AS kind, leads_trend AS value,
         CASE WHEN leads_trend > 0 THEN 'increasing' ELSE 'decreasing' END AS direction
  FROM tr WHERE leads_trend IS NOT NULL AND abs(leads_trend) > 5
  UNION ALL
  SELECT partner, 'cost_per_lead', cost_per_lead, NULL FROM core WHERE cost_per_lead > 0) x
""")
