"""Totals, summaries and rankings over whole histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.text import short_label
from leadlens.operators import ranking, totals
from leadlens.operators.attribution import combination_rows
from leadlens.plans.common import cleaned_rows, entity_input
from leadlens.plans.reference_sql import with_inputs

LIST_DIMS = ("locations", "primary", "secondary")


def entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and cost per lead per (partner, dimension, entity), ads included."""
    return totals.grouped_totals(entity_input(spark, base_dir), ["partner", "dimension", "entity"])


ENTITY_TOTALS_SQL = with_inputs("""
SELECT partner, dimension, entity, count(*) AS row_count, exact_sum(leads) AS leads, exact_sum(spend) AS spend,
       exact_sum(goals) AS goals, CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END AS cost_per_lead
FROM entity_input GROUP BY partner, dimension, entity
""")


def entity_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily totals per attributed location, audience and ad: the series behind per-item charts."""
    return totals.grouped_totals(entity_input(spark, base_dir), ["partner", "dimension", "entity", "date"]).select(
        "partner", "dimension", "entity", "date", "row_count", "leads", "spend", "goals", "cost_per_lead"
    )


ENTITY_DAILY_TOTALS_SQL = with_inputs("""
SELECT partner, dimension, entity, date, count(*) AS row_count, exact_sum(leads) AS leads, exact_sum(spend) AS spend,
       exact_sum(goals) AS goals, CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END
       AS cost_per_lead
FROM entity_input GROUP BY partner, dimension, entity, date
""")


def top_entities(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n locations, primary and secondary audiences with the most leads per advertiser."""
    t = entity_totals(spark, base_dir).filter(F.col("dimension").isin(*LIST_DIMS))
    return ranking.rank_by_leads(t, ["partner", "dimension"], "entity", n).select(
        "partner", "dimension", "rank", "entity", "leads", "spend", "goals", "cost_per_lead"
    )


TOP_ENTITIES_SQL = with_inputs("""
SELECT partner, dimension, CAST(rank AS INTEGER) AS rank, entity, leads, spend, goals, cost_per_lead FROM (
  SELECT *, row_number() OVER (PARTITION BY partner, dimension ORDER BY leads DESC, entity) AS rank FROM (
    SELECT partner, dimension, entity, exact_sum(leads) AS leads, exact_sum(spend) AS spend, exact_sum(goals) AS goals,
           CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END AS cost_per_lead
    FROM attributed GROUP BY partner, dimension, entity) t) r
WHERE rank <= 10
""")


def top_ads(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n ads with the most leads per advertiser; blank ads are left out."""
    rows = cleaned_rows(spark, base_dir).filter(F.col("ad") != "")
    t = totals.grouped_totals(rows, ["partner", "ad"])
    return ranking.rank_by_leads(t, ["partner"], "ad", n).select(
        "partner", "rank", "ad", "leads", "spend", "goals", "cost_per_lead"
    )


TOP_ADS_SQL = with_inputs("""
SELECT partner, CAST(rank AS INTEGER) AS rank, ad, leads, spend, goals, cost_per_lead FROM (
  SELECT *, row_number() OVER (PARTITION BY partner ORDER BY leads DESC, ad) AS rank FROM (
    SELECT partner, ad, exact_sum(leads) AS leads, exact_sum(spend) AS spend, exact_sum(goals) AS goals,
           CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END AS cost_per_lead
    FROM cleaned WHERE ad <> '' GROUP BY partner, ad) t) r
WHERE rank <= 10
""")


def _combination_totals(rows: DataFrame) -> DataFrame:
    return totals.grouped_totals(combination_rows(rows), ["partner", "dimension", "combination"])


def combination_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals per whole, unsplit targeting list ('' included) per advertiser and dimension."""
    return _combination_totals(cleaned_rows(spark, base_dir)).select(
        "partner", "dimension", "combination", "row_count", "leads", "spend", "goals", "cost_per_lead"
    )


_COMBINATIONS = """
  SELECT partner, 'locations' AS dimension, locations AS combination, leads, spend, goals FROM cleaned
  UNION ALL SELECT partner, 'primary', primary_target, leads, spend, goals FROM cleaned
  UNION ALL SELECT partner, 'secondary', secondary_target, leads, spend, goals FROM cleaned
"""

COMBINATION_TOTALS_SQL = with_inputs(f"""
SELECT partner, dimension, combination, count(*) AS row_count, exact_sum(leads) AS leads, exact_sum(spend) AS spend,
       exact_sum(goals) AS goals, CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END AS cost_per_lead
FROM ({_COMBINATIONS}) c GROUP BY partner, dimension, combination
""")


def numbered_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each advertiser's targeting lists numbered from 0 in text order, with a short chart label."""
    t = _combination_totals(cleaned_rows(spark, base_dir)).select("partner", "dimension", "combination")
    return ranking.numbered_labels(t, ["partner", "dimension"]).select(
        "partner", "dimension", "combination", "idx", "label"
    )


NUMBERED_LABELS_SQL = with_inputs(f"""
SELECT partner, dimension, combination, CAST(idx AS INTEGER) AS idx,
       CAST(idx AS VARCHAR) || '. ' || CASE WHEN length(combination) > 15 THEN substr(combination, 1, 15) || '...'
                                            ELSE combination END AS label
FROM (SELECT partner, dimension, combination,
             row_number() OVER (PARTITION BY partner, dimension ORDER BY combination) - 1 AS idx
      FROM (SELECT DISTINCT partner, dimension, combination FROM ({_COMBINATIONS}) c) d) n
""")


def short_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart label of every attributed entity and ad name: first 15 characters plus '...' when longer."""
    keys = entity_input(spark, base_dir).select("partner", "dimension", "entity").distinct()
    return keys.withColumn("short_label", short_label("entity"))


SHORT_LABELS_SQL = with_inputs("""
SELECT partner, dimension, entity,
       CASE WHEN length(entity) > 15 THEN substr(entity, 1, 15) || '...' ELSE entity END AS short_label
FROM (SELECT DISTINCT partner, dimension, entity FROM entity_input) d
""")


def dimension_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser and dimension: totals, cost per lead and the best whole targeting list."""
    rows = cleaned_rows(spark, base_dir)
    combos = _combination_totals(rows)
    return totals.summary_with_best(rows, combos, ["partner", "dimension"], "combination",
                                    overall_keys=["partner"]).select(
        "partner", "dimension", "total_leads", "total_spend", "cost_per_lead",
        "best", "best_leads", "best_cost_per_lead", "best_goals",
    )


DIMENSION_SUMMARY_SQL = with_inputs(f"""
WITH c AS (
  SELECT partner, dimension, combination, exact_sum(leads) AS leads, exact_sum(spend) AS spend, exact_sum(goals) AS goals
  FROM ({_COMBINATIONS}) x GROUP BY partner, dimension, combination),
b AS (
  SELECT *, row_number() OVER (PARTITION BY partner, dimension ORDER BY leads DESC, combination) AS rn FROM c),
t AS (SELECT partner, exact_sum(leads) AS total_leads, exact_sum(spend) AS total_spend FROM cleaned GROUP BY partner)
SELECT t.partner, b.dimension, t.total_leads, t.total_spend,
       CASE WHEN t.total_leads > 0 THEN t.total_spend / t.total_leads END AS cost_per_lead,
       b.combination AS best, b.leads AS best_leads,
       CASE WHEN b.leads > 0 THEN b.spend / b.leads END AS best_cost_per_lead, b.goals AS best_goals
FROM t JOIN b ON t.partner = b.partner AND b.rn = 1
""")


def ad_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser: totals over all rows and the ad (not blank) with the most leads."""
    rows = cleaned_rows(spark, base_dir)
    ads = totals.grouped_totals(rows.filter(F.col("ad") != ""), ["partner", "ad"])
    return totals.summary_with_best(rows, ads, ["partner"], "ad", prefix="best_ad").select(
        "partner", "total_leads", "total_spend", "cost_per_lead",
        "best_ad",
        F.col("best_ad_leads").alias("best_leads"),
        F.col("best_ad_cost_per_lead").alias("best_cost_per_lead"),
        F.col("best_ad_goals").alias("best_goals"),
    )


AD_SUMMARY_SQL = with_inputs("""
WITH a AS (
  SELECT partner, ad, exact_sum(leads) AS leads, exact_sum(spend) AS spend, exact_sum(goals) AS goals,
         row_number() OVER (PARTITION BY partner ORDER BY exact_sum(leads) DESC, ad) AS rn
  FROM cleaned WHERE ad <> '' GROUP BY partner, ad),
t AS (SELECT partner, exact_sum(leads) AS total_leads, exact_sum(spend) AS total_spend FROM cleaned GROUP BY partner)
SELECT t.partner, t.total_leads, t.total_spend,
       CASE WHEN t.total_leads > 0 THEN t.total_spend / t.total_leads END AS cost_per_lead,
       a.ad AS best_ad, a.leads AS best_leads, CASE WHEN a.leads > 0 THEN a.spend / a.leads END AS best_cost_per_lead,
       a.goals AS best_goals
FROM t LEFT JOIN a ON t.partner = a.partner AND a.rn = 1
""")


def core_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline totals, cost per lead and conversion rate per advertiser."""
    return totals.core_metrics(cleaned_rows(spark, base_dir))


CORE_METRICS_SQL = with_inputs("""
SELECT partner,
       greatest(least(exact_sum(leads), 1e30), -1e30) AS total_leads,
       greatest(least(exact_sum(spend), 1e30), -1e30) AS total_spend,
       greatest(least(exact_sum(goals), 1e30), -1e30) AS total_goals,
       greatest(least(CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) ELSE 0 END, 1e30), -1e30) AS cost_per_lead,
       greatest(least(CASE WHEN exact_sum(leads) > 0 THEN 100 * exact_sum(goals) / exact_sum(leads) ELSE 0 END, 1e30), -1e30)
         AS conversion_rate
FROM cleaned GROUP BY partner
""")


def daily_partner_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser and result day: row count, summed results and cost per lead."""
    return totals.grouped_totals(cleaned_rows(spark, base_dir), ["partner", "date"]).select(
        "partner", "date", "row_count", "leads", "spend", "goals", "cost_per_lead"
    )


DAILY_PARTNER_TOTALS_SQL = with_inputs("""
SELECT partner, date, count(*) AS row_count, exact_sum(leads) AS leads, exact_sum(spend) AS spend, exact_sum(goals) AS goals,
       CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END AS cost_per_lead
FROM cleaned GROUP BY partner, date
""")


def list_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct cleaned advertiser name, ascending by code point."""
    return cleaned_rows(spark, base_dir).select("partner").distinct().orderBy("partner")


LIST_PARTNERS_SQL = with_inputs("SELECT DISTINCT partner FROM cleaned ORDER BY partner")


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per advertiser: number of cleaned rows and latest result date as yyyy-MM-dd."""
    return (
        cleaned_rows(spark, base_dir)
        .groupBy("partner")
        .agg(F.count(F.lit(1)).alias("row_count"), F.date_format(F.max("date"), "yyyy-MM-dd").alias("latest_date"))
    )


INGEST_SUMMARY_SQL = with_inputs("""
SELECT partner, count(*) AS row_count, strftime(max(date), '%Y-%m-%d') AS latest_date FROM cleaned GROUP BY partner
""")


def approx_distinct_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of distinct entities per advertiser and dimension.

    Counted exactly, as a distinct over (partner, dimension, entity) followed
    by a count: both steps aggregate partially, and the distinct keys are
    bounded by the targeting vocabulary, not by the rows. A HyperLogLog
    sketch can miss by one on groups of a handful of items (a hash
    collision), which is more than a tenth of such a group.
    """
    keys = entity_input(spark, base_dir).select("partner", "dimension", "entity").distinct()
    return keys.groupBy("partner", "dimension").agg(F.count(F.lit(1)).alias("distinct_entities"))


def approx_cost_per_lead_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of row-level cost per lead (rows with leads > 0)."""
    rows = cleaned_rows(spark, base_dir).filter(F.col("leads") > 0)
    q = F.percentile_approx(F.col("spend") / F.col("leads"), [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("partner").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "partner", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
