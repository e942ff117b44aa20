"""Jobs that help to plan and to judge campaigns: spend curves, budgets, levels, similar weeks and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import day_patterns, resampling, spend_curves
from leadlens.operators.attribution import attribute_dimensions
from leadlens.operators.day_totals import day_totals
from leadlens.operators.reconciliation import compare_sources
from leadlens.operators.spellings import similar_spellings
from leadlens.operators.suggestions import untried_items
from leadlens.plans.common import cleaned_rows
from leadlens.plans.reference_sql import WS, with_inputs
from leadlens.plans.uploads import accepted_rows
from leadlens.sources import uploads
from leadlens.sources.tables import read_uploads

COMBINATION = ("locations", "primary_target", "secondary_target")

_USABLE = "usable AS (SELECT * FROM cleaned WHERE abs(leads) < 1e30 AND abs(spend) < 1e30)"
_DAYS = f"""{_USABLE},
days AS (SELECT partner, date, exact_sum(leads) AS leads, round(exact_sum(spend), 2) AS spend
         FROM usable GROUP BY partner, date)"""


def spend_response_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many leads each advertiser's daily spend brings, and how many more the next rupee would."""
    return spend_curves.response_curves(day_totals(cleaned_rows(spark, base_dir)))


def allocate_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each advertiser's daily budget, divided among its targeting combinations so that it brings the most leads."""
    days = day_totals(cleaned_rows(spark, base_dir), ("partner", *COMBINATION))
    return spend_curves.divide_budget(days, "partner", COMBINATION)


def lead_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dates on which an advertiser's daily leads moved to a lasting new level."""
    return day_patterns.level_shifts(day_totals(cleaned_rows(spark, base_dir)))


def similar_past_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five past weeks most like each advertiser's latest one, and the leads that followed them."""
    return day_patterns.similar_weeks(day_totals(cleaned_rows(spark, base_dir)))


SIMILAR_PAST_WEEKS_SQL = with_inputs(f"""
WITH {_DAYS},
d AS (SELECT *, row_number() OVER (PARTITION BY partner ORDER BY date) AS i, count(*) OVER (PARTITION BY partner) AS n FROM days),
w AS (SELECT c.partner, c.i, sum((c7.leads - l.leads) * (c7.leads - l.leads)) AS apart
      FROM d c JOIN d c7 ON c7.partner = c.partner AND c7.i BETWEEN c.i AND c.i + 6
      JOIN d l ON l.partner = c.partner AND l.i = l.n - 6 + c7.i - c.i
      WHERE c.i + 13 <= c.n GROUP BY c.partner, c.i),
r AS (SELECT *, row_number() OVER (PARTITION BY partner ORDER BY apart, i DESC) AS rank FROM w)
SELECT r.partner, CAST(rank AS INTEGER) AS rank, min(d.date) FILTER (WHERE d.i = r.i) AS start_date,
       min(d.date) FILTER (WHERE d.i = r.i + 6) AS end_date, sqrt(apart) AS distance,
       sum(d.leads) FILTER (WHERE d.i > r.i + 6) AS next_leads
FROM r JOIN d ON d.partner = r.partner AND d.i BETWEEN r.i AND r.i + 13
WHERE rank <= 5 GROUP BY r.partner, rank, apart
""")


def complete_recent_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's leads so far and, from how late lines usually arrive, the final number to expect."""
    return day_patterns.complete_days(cleaned_rows(spark, base_dir))


COMPLETE_RECENT_DAYS_SQL = with_inputs(f"""
WITH {_USABLE},
last AS (SELECT max(CAST(exported_at AS DATE)) AS now FROM usable),
u AS (SELECT partner, date, leads, greatest(CAST(exported_at AS DATE) - date, 0) AS delay, greatest(now - date, 0) AS age
      FROM usable, last),
late AS (SELECT DISTINCT delay - 1 AS a FROM u WHERE delay > 0),
g AS (SELECT a, sum(leads) FILTER (WHERE delay <= a) AS s0, sum(leads) FILTER (WHERE delay <= a + 1) AS s1
      FROM late JOIN u ON age > a GROUP BY a),
days AS (SELECT partner, date, age, exact_sum(leads) AS reported_leads FROM u GROUP BY partner, date, age),
f AS (SELECT ages.age, coalesce(product(s1 / s0), 1) AS growth FROM (SELECT DISTINCT age FROM days) ages
      LEFT JOIN g ON g.a >= ages.age AND s0 > 0 AND s1 > 0 GROUP BY ages.age)
SELECT partner, date, CAST(days.age AS INTEGER) AS age, reported_leads, 1 / growth AS completeness, reported_leads * growth AS expected_leads
FROM days JOIN f ON f.age = days.age
""")


def reconcile_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the landed export and the uploaded files report for every advertiser and day, side by side."""
    files, data = uploads.parse_uploads(read_uploads(spark, base_dir))
    return compare_sources(cleaned_rows(spark, base_dir), accepted_rows(files, data, 0))


def match_item_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations and audiences that are probably one item spelled differently."""
    return similar_spellings(attribute_dimensions(cleaned_rows(spark, base_dir)))


MATCH_ITEM_SPELLINGS_SQL = with_inputs(f"""
WITH e AS (SELECT dimension, entity, count(*) AS n, regexp_replace(lower(entity), '[' || {WS} || ']+', ' ', 'g') AS form
           FROM attributed GROUP BY dimension, entity),
p AS (SELECT a.dimension, a.entity, b.entity AS variant, levenshtein(a.form, b.form) AS distance, a.n AS row_count,
             b.n AS variant_row_count, greatest(length(a.form), length(b.form)) AS longer
      FROM e a JOIN e b ON a.dimension = b.dimension AND (a.n > b.n OR (a.n = b.n AND a.entity < b.entity))
      WHERE regexp_replace(a.form, '[^0-9]', '', 'g') = regexp_replace(b.form, '[^0-9]', '', 'g'))
SELECT dimension, entity, variant, CAST(distance AS INTEGER) AS distance, row_count, variant_row_count
FROM p WHERE distance * 10 <= longer
""")


def item_rank_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How surely each location, audience and ad is an advertiser's best, or cheaper than its average."""
    return resampling.rank_confidence(cleaned_rows(spark, base_dir))


def score_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each advertiser's strength score with a range that shows how much of it may be chance."""
    return resampling.score_ranges(cleaned_rows(spark, base_dir))


def suggest_untried_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations and audiences that an advertiser has never used but that brought similar advertisers cheap leads."""
    return untried_items(cleaned_rows(spark, base_dir))


SUGGEST_UNTRIED_ITEMS_SQL = with_inputs(f"""
WITH {_USABLE},
own AS (SELECT partner, CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END AS own_cost
        FROM usable GROUP BY partner),
i AS (SELECT partner, dimension, lower(entity) AS entity,
             CASE WHEN exact_sum(leads) > 0 THEN exact_sum(spend) / exact_sum(leads) END AS cost
      FROM attributed WHERE abs(leads) < 1e30 AND abs(spend) < 1e30 GROUP BY partner, dimension, lower(entity)),
n AS (SELECT partner, count(*) AS n FROM i GROUP BY partner),
s AS (SELECT a.partner, b.partner AS other, count(*) AS common
      FROM i a JOIN i b ON a.dimension = b.dimension AND a.entity = b.entity AND a.partner <> b.partner GROUP BY ALL),
j AS (SELECT s.partner, s.other, common / (x.n + y.n - common) AS alike
      FROM s JOIN n x ON x.partner = s.partner JOIN n y ON y.partner = s.other),
c AS (SELECT j.partner, i.dimension, i.entity, round(sum(alike), 6) AS score, count(*) AS supporters
      FROM j JOIN i ON i.partner = j.other JOIN own ON own.partner = j.other AND i.cost < 0.99 * own_cost
      WHERE NOT EXISTS (SELECT 1 FROM i k WHERE k.partner = j.partner AND k.dimension = i.dimension AND k.entity = i.entity)
      GROUP BY j.partner, i.dimension, i.entity),
r AS (SELECT *, row_number() OVER (PARTITION BY partner, dimension ORDER BY score DESC, entity) AS rank FROM c)
SELECT partner, dimension, CAST(rank AS INTEGER) AS rank, entity, score, supporters FROM r WHERE rank <= 10
""")
