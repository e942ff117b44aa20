"""Per-request period reports and the composite dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import periods, ranking, totals
from leadlens.functions.numbers import extreme_total
from leadlens.plans.common import running_totals
from leadlens.plans.reference_sql import with_inputs
from leadlens.session import materialize, small_splits
from leadlens.sources.tables import read_report_requests

PERIOD_DIMS = ("locations", "primary", "secondary")


PK = periods.PERIOD_KEYS


def _stored_items(running: DataFrame, requests: DataFrame) -> DataFrame:
    """Totals of all periods, computed at once, so that each task only reads and sums one row group."""
    with small_splits(running.sparkSession):
        return materialize(periods.period_items(running, requests))


def _period(spark: SparkSession, base_dir: str, kinds) -> DataFrame:
    return _stored_items(running_totals(spark, base_dir, kinds), read_report_requests(spark, base_dir))


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_report_requests(spark, base_dir)


def _top_entities(items: DataFrame, n: int = 10) -> DataFrame:
    t = items.filter(F.col("kind") == periods.ENTITY).withColumnRenamed("item", "entity")
    return ranking.rank_by_leads(t, [*PK, "dimension"], "entity", n).select(
        *PK, "dimension", "rank", "entity", "leads", "spend", "goals", "cost_per_lead"
    )


def _top_ads(items: DataFrame, n: int = 10) -> DataFrame:
    t = items.filter((F.col("kind") == periods.AD) & (F.col("item") != "")).withColumnRenamed("item", "ad")
    return ranking.rank_by_leads(t, PK, "ad", n).select(*PK, "rank", "ad", "leads", "spend", "goals", "cost_per_lead")


def _combinations(items: DataFrame) -> DataFrame:
    t = items.filter(F.col("kind") == periods.COMBINATION).withColumnRenamed("item", "combination")
    return ranking.numbered_labels(t, [*PK, "dimension"]).select(
        *PK, "dimension", "combination", "idx", "label", "leads", "spend", "goals", "cost_per_lead"
    )


def _summaries(items: DataFrame) -> DataFrame:
    combos = items.filter(F.col("kind") == periods.COMBINATION).withColumnRenamed("item", "key")
    ads = items.filter((F.col("kind") == periods.AD) & (F.col("item") != "")).withColumnRenamed("item", "key")
    best = totals.best_of(combos.unionByName(ads), [*PK, "dimension"], "key")
    overall = items.filter(F.col("kind") == periods.ALL).select(
        *PK, "row_count", F.col("leads").alias("total_leads"), F.col("spend").alias("total_spend"), "cost_per_lead")
    dims = overall.select("*", F.explode(F.array(*[F.lit(d) for d in (*PERIOD_DIMS, "ad")])).alias("dimension"))
    return dims.join(best, [*PK, "dimension"], "left").select(
        *PK, "dimension", "row_count", "total_leads", "total_spend", "cost_per_lead",
        "best", "best_leads", "best_cost_per_lead", "best_goals",
    )


def period_top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report request: top ten locations, primary and secondary audiences of the period by leads."""
    per_period = _top_entities(_period(spark, base_dir, (periods.ENTITY,)))
    return periods.attach_requests(per_period, _requests(spark, base_dir))


_REQ = """
WITH q AS (SELECT request_id, partner, start_date, end_date FROM report_requests
           WHERE start_date IS NOT NULL AND end_date IS NOT NULL)
"""

PERIOD_TOP_ENTITIES_SQL = with_inputs(_REQ + """
SELECT request_id, dimension, CAST(rank AS INTEGER) AS rank, entity, leads, spend, goals, cost_per_lead FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id, dimension ORDER BY leads DESC, entity) AS rank FROM (
    SELECT q.request_id, a.dimension, a.entity, exact_sum(a.leads) AS leads, exact_sum(a.spend) AS spend,
           exact_sum(a.goals) AS goals,
           CASE WHEN exact_sum(a.leads) > 0 THEN exact_sum(a.spend) / exact_sum(a.leads) END AS cost_per_lead
    FROM q JOIN attributed a ON a.partner = q.partner AND a.date BETWEEN q.start_date AND q.end_date
    GROUP BY q.request_id, a.dimension, a.entity) t) r
WHERE rank <= 10
""")


def period_top_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report request: top ten ads of the period by leads (blank ads left out)."""
    per_period = _top_ads(_period(spark, base_dir, (periods.AD,)))
    return periods.attach_requests(per_period, _requests(spark, base_dir))


PERIOD_TOP_ADS_SQL = with_inputs(_REQ + """
SELECT request_id, CAST(rank AS INTEGER) AS rank, ad, leads, spend, goals, cost_per_lead FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY leads DESC, ad) AS rank FROM (
    SELECT q.request_id, c.ad, exact_sum(c.leads) AS leads, exact_sum(c.spend) AS spend, exact_sum(c.goals) AS goals,
           CASE WHEN exact_sum(c.leads) > 0 THEN exact_sum(c.spend) / exact_sum(c.leads) END AS cost_per_lead
    FROM q JOIN cleaned c ON c.partner = q.partner AND c.date BETWEEN q.start_date AND q.end_date
    WHERE c.ad <> '' GROUP BY q.request_id, c.ad) t) r
WHERE rank <= 10
""")


def period_combination_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report request: totals per whole targeting list of the period, numbered and labelled."""
    per_period = _combinations(_period(spark, base_dir, (periods.COMBINATION,)))
    return periods.attach_requests(per_period, _requests(spark, base_dir))


_PERIOD_COMBOS = _REQ + """
, pc AS (
  SELECT q.request_id, x.dimension, x.combination, count(*) AS row_count, exact_sum(x.leads) AS leads,
         exact_sum(x.spend) AS spend, exact_sum(x.goals) AS goals
  FROM q JOIN (
    SELECT partner, date, 'locations' AS dimension, locations AS combination, leads, spend, goals FROM cleaned
    UNION ALL SELECT partner, date, 'primary', primary_target, leads, spend, goals FROM cleaned
    UNION ALL SELECT partner, date, 'secondary', secondary_target, leads, spend, goals FROM cleaned) x
  ON x.partner = q.partner AND x.date BETWEEN q.start_date AND q.end_date
  GROUP BY q.request_id, x.dimension, x.combination)
"""

PERIOD_COMBINATION_TOTALS_SQL = with_inputs(_PERIOD_COMBOS + """
SELECT request_id, dimension, combination, CAST(idx AS INTEGER) AS idx,
       CAST(idx AS VARCHAR) || '. ' || CASE WHEN length(combination) > 15 THEN substr(combination, 1, 15) || '...'
                                            ELSE combination END AS label,
       leads, spend, goals, CASE WHEN leads > 0 THEN spend / leads END AS cost_per_lead
FROM (SELECT *, row_number() OVER (PARTITION BY request_id, dimension ORDER BY combination) - 1 AS idx FROM pc) n
""")


def period_dimension_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report request: location, audience and ad summaries of the period with the record count."""
    per_period = _summaries(_period(spark, base_dir, (periods.COMBINATION, periods.AD, periods.ALL)))
    return periods.attach_requests(per_period, _requests(spark, base_dir))


PERIOD_DIMENSION_SUMMARY_SQL = with_inputs(_PERIOD_COMBOS + """
, pa AS (
  SELECT q.request_id, 'ad' AS dimension, c.ad AS combination, count(*) AS row_count, exact_sum(c.leads) AS leads,
         exact_sum(c.spend) AS spend, exact_sum(c.goals) AS goals
  FROM q JOIN cleaned c ON c.partner = q.partner AND c.date BETWEEN q.start_date AND q.end_date
  GROUP BY q.request_id, c.ad),
allk AS (SELECT * FROM pc UNION ALL SELECT * FROM pa),
tot AS (SELECT q.request_id, count(*) AS row_count, exact_sum(c.leads) AS total_leads, exact_sum(c.spend) AS total_spend
        FROM q JOIN cleaned c ON c.partner = q.partner AND c.date BETWEEN q.start_date AND q.end_date
        GROUP BY q.request_id),
dims AS (SELECT unnest(['locations', 'primary', 'secondary', 'ad']) AS dimension),
best AS (SELECT *, row_number() OVER (PARTITION BY request_id, dimension ORDER BY leads DESC, combination) AS rn
         FROM allk WHERE dimension <> 'ad' OR combination <> '')
SELECT t.request_id, d.dimension, t.row_count, t.total_leads, t.total_spend,
       CASE WHEN t.total_leads > 0 THEN t.total_spend / t.total_leads END AS cost_per_lead,
       b.combination AS best, b.leads AS best_leads, CASE WHEN b.leads > 0 THEN b.spend / b.leads END AS best_cost_per_lead,
       b.goals AS best_goals
FROM tot t CROSS JOIN dims d
LEFT JOIN best b ON b.request_id = t.request_id AND b.dimension = d.dimension AND b.rn = 1
""")


REPORT_COLUMNS = ("section", "dimension", "rank", "item", "label", "leads", "spend", "goals", "cost_per_lead")


def report_rows(running: DataFrame, requests: DataFrame) -> DataFrame:
    """Every chart dataset and summary of each request's period, as one long table.

    Sections: 'report' (one row per request with the period's totals),
    'top_entities' (item = entity), 'combinations' (rank and label count the
    whole lists from 0), 'top_ads' (item = ad) and 'best' (per dimension the
    whole list or ad with the most leads). Every row carries the request's
    dates, the number of rows in its period and a status: 'ok', 'invalid
    dates' (one missing, or the end before the start), 'unknown partner' or
    'no rows'; only the 'report' row is there unless the status is 'ok'.
    """
    items = _stored_items(running, requests)
    known = running.where(F.col("kind") == periods.ALL).select(F.col("partner").alias("_p_partner")).distinct()
    none = F.lit(None).cast("string")
    parts = [
        _top_entities(items).select(*PK, F.lit("top_entities").alias("section"), "dimension", "rank",
                                    F.col("entity").alias("item"), none.alias("label"), *REPORT_COLUMNS[5:]),
        _combinations(items).select(*PK, F.lit("combinations").alias("section"), "dimension", F.col("idx").alias("rank"),
                                    F.col("combination").alias("item"), "label", *REPORT_COLUMNS[5:]),
        _top_ads(items).select(*PK, F.lit("top_ads").alias("section"), F.lit("ad").alias("dimension"), "rank",
                               F.col("ad").alias("item"), none.alias("label"), *REPORT_COLUMNS[5:]),
        ranking.rank_by_leads(
            items.where(F.col("kind").isin(periods.COMBINATION, periods.AD) & ((F.col("kind") != periods.AD) | (F.col("item") != ""))),
            [*PK, "dimension"], "item", 1).select(*PK, F.lit("best").alias("section"), "dimension", "rank", "item",
                                                  none.alias("label"), *REPORT_COLUMNS[5:]),
    ]
    sections = parts[0]
    for part in parts[1:]:
        sections = sections.unionByName(part)
    overall = items.where(F.col("kind") == periods.ALL).select(*PK, "row_count", *REPORT_COLUMNS[5:])
    asked = requests.select("request_id", F.col("partner").alias("_p_partner"), F.col("start_date").alias("_p_start"),
                            F.col("end_date").alias("_p_end"))
    status = (F.when(~F.coalesce(F.col("_p_start") <= F.col("_p_end"), F.lit(False)), "invalid dates")
              .when(F.col("_known").isNull(), "unknown partner").when(F.col("row_count").isNull(), "no rows").otherwise("ok"))
    heads = asked.join(known.withColumn("_known", F.lit(True)), "_p_partner", "left").join(overall, PK, "left").select(
        "request_id", *PK, F.lit("report").alias("section"), F.lit("all").alias("dimension"), F.lit(0).alias("rank"),
        none.alias("item"), none.alias("label"), *REPORT_COLUMNS[5:], status.alias("status"),
        F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"))
    heads = materialize(heads)
    body = heads.where("status = 'ok'").select("request_id", *PK, "status", "row_count").join(sections, PK)
    out = heads.unionByName(body.select(heads.columns))
    return out.select("request_id", *REPORT_COLUMNS, "status", "row_count",
                      F.col("_p_start").alias("start_date"), F.col("_p_end").alias("end_date"))


def partner_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full report of every request over the exported rows (see `report_rows`)."""
    return report_rows(running_totals(spark, base_dir), _requests(spark, base_dir))


def period_entity_prefix_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals by day of every location, audience and ad; values from 1e15 up are summed apart."""
    rows = running_totals(spark, base_dir, (periods.ENTITY, periods.AD)).where("item != ''")
    return rows.select(
        "partner", "dimension", F.col("item").alias("entity"), "date", "row_count",
        *[F.col(m).cast("double").alias(m) for m in periods.MEASURES],
        *[extreme_total(m).alias(f"extreme_{m}") for m in periods.MEASURES])


_SPLIT_SUMS = ", ".join(
    [f"CAST(sum(sum(CASE WHEN abs({m}) < 1e15 THEN CAST({m} AS DECIMAL(28,12)) ELSE 0 END)) OVER w AS DOUBLE) AS {m}"
     for m in periods.MEASURES]
    + [f"CAST(sum(sum(CASE WHEN abs({m}) >= 1e15 THEN CAST({m} AS DECIMAL(38,0)) ELSE 0 END)) OVER w AS DOUBLE) AS extreme_{m}"
       for m in periods.MEASURES])

PERIOD_ENTITY_PREFIX_TOTALS_SQL = with_inputs(f"""
SELECT partner, dimension, entity, date, CAST(sum(count(*)) OVER w AS BIGINT) AS row_count, {_SPLIT_SUMS}
FROM entity_input GROUP BY partner, dimension, entity, date
WINDOW w AS (PARTITION BY partner, dimension, entity ORDER BY date)
""")


def compare_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """What changed against the preceding period of equal length, overall and per location, audience and ad."""
    running = running_totals(spark, base_dir, (periods.ENTITY, periods.AD, periods.ALL)).where(
        (F.col("kind") != periods.AD) | (F.col("item") != ""))
    changes = periods.period_changes(running, _requests(spark, base_dir))
    ranked = ranking.rank_within(changes, ["request_id", "dimension"], [F.abs("leads_change").desc(), F.col("entity")])
    return ranked.select(
        "request_id", "dimension", "entity", "rank", "leads", "spend", "goals", "cost_per_lead", "previous_leads",
        "previous_spend", "previous_goals", "previous_cost_per_lead", "leads_change")


def _side(m: str, inside: str) -> str:
    return (f"coalesce(sum(CASE WHEN {inside} AND abs({m}) < 1e15 THEN CAST({m} AS DECIMAL(28,12)) END), 0)::DOUBLE + "
            f"coalesce(sum(CASE WHEN {inside} AND abs({m}) >= 1e15 THEN CAST({m} AS DECIMAL(38,0)) END), 0)::DOUBLE")


_NOW, _BEFORE = "date >= start_date", "date < start_date"

COMPARE_PERIODS_SQL = with_inputs(_REQ + f"""
, x AS (SELECT partner, dimension, entity, date, leads, spend, goals FROM entity_input
        UNION ALL SELECT partner, 'all', '', date, leads, spend, goals FROM cleaned),
t AS (SELECT request_id, dimension, entity,
             {', '.join(f'{_side(m, _NOW)} AS {m}, {_side(m, _BEFORE)} AS previous_{m}' for m in periods.MEASURES)}
      FROM q JOIN x ON x.partner = q.partner AND start_date <= end_date AND date <= end_date
           AND date >= start_date - CAST(end_date - start_date + 1 AS INTEGER)
      GROUP BY request_id, dimension, entity)
SELECT request_id, dimension, entity,
       CAST(row_number() OVER (PARTITION BY request_id, dimension ORDER BY abs(leads - previous_leads) DESC, entity) AS INTEGER) AS rank,
       leads, spend, goals, CASE WHEN leads > 0 THEN spend / leads END AS cost_per_lead,
       previous_leads, previous_spend, previous_goals,
       CASE WHEN previous_leads > 0 THEN previous_spend / previous_leads END AS previous_cost_per_lead,
       leads - previous_leads AS leads_change
FROM t
""")
