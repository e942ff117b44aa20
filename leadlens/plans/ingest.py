"""Cleaning, validation, attribution and loading of campaign export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.operators import cleaning
from leadlens.operators.attribution import ATTRIBUTED_COLUMNS, attribute_dimensions
from leadlens.operators.merge import day_versions, merge_campaign_days
from leadlens.plans.common import cleaned_rows
from leadlens.plans.reference_sql import WS, coerce_sql, date_sql, measure_sql, text_sql, with_inputs
from leadlens.sources.sinks import read_current, scoped, write_version
from leadlens.sources.tables import read_export, read_table

CAMPAIGN_TABLE = "campaign"
ATTRIBUTED_TABLE = "attributed"
QUARANTINE_TABLE = "quarantine"
CAMPAIGN_DAYS_TABLE = "campaign_days"
DAY_HISTORY_TABLE = "campaign_day_history"


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """line_id and calendar day of every export line whose date text is valid."""
    return cleaning.parsed_dates(read_export(spark, base_dir))


PARSE_DATES_SQL = with_inputs(f"""
SELECT line_id, d AS date FROM (SELECT line_id, {date_sql('date')} AS d FROM campaign_export) x WHERE d IS NOT NULL
""")


def clean_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five measures of every export line as doubles: junk 0, symbols removed, clipped."""
    return cleaning.clean_measures_only(read_export(spark, base_dir))


CLEAN_NUMERIC_COLUMNS_SQL = with_inputs(f"""
SELECT line_id, {measure_sql('leads')} AS leads, {measure_sql('spend')} AS spend, {measure_sql('goals')} AS goals,
       {measure_sql('cost_per_lead')} AS reported_cost_per_lead, {measure_sql('impressions')} AS impressions
FROM campaign_export
""")


def clean_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advertiser, list and ad texts of every export line: trimmed, placeholders blank, never null."""
    return cleaning.clean_texts_only(read_export(spark, base_dir))


CLEAN_TEXT_COLUMNS_SQL = with_inputs(f"""
SELECT line_id, {text_sql('partner')} AS partner, {text_sql('locations')} AS locations,
       {text_sql('primary_target')} AS primary_target, {text_sql('secondary_target')} AS secondary_target,
       {text_sql('ad')} AS ad
FROM campaign_export
""")


def coerce_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain numeric reading of the measures, as when reloading saved text (symbols make 0)."""
    return cleaning.coerce_saved_measures(read_export(spark, base_dir))


COERCE_MEASURES_SQL = with_inputs(f"""
SELECT line_id, {coerce_sql('leads')} AS leads, {coerce_sql('spend')} AS spend, {coerce_sql('goals')} AS goals
FROM campaign_export
""")


def sanitize_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned row, cost per lead and goal rate that are always finite (undefined -> 0)."""
    return cleaning.sanitize_row_ratios(cleaned_rows(spark, base_dir))


SANITIZE_MEASURES_SQL = with_inputs("""
SELECT line_id,
       CASE WHEN leads = 0 THEN 0 ELSE greatest(least(spend / leads, 1e30), -1e30) END AS cost_per_lead,
       CASE WHEN leads = 0 THEN 0 ELSE greatest(least(goals / leads, 1e30), -1e30) END AS goal_rate
FROM cleaned
""")


def attribute_dimensions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-empty item of each row's location and audience lists, with full results."""
    return attribute_dimensions(cleaned_rows(spark, base_dir)).select(*ATTRIBUTED_COLUMNS)


ATTRIBUTE_DIMENSIONS_SQL = with_inputs(
    "SELECT line_id, date, partner, dimension, position, entity, leads, spend, goals FROM attributed"
)


def validate_campaign_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine table: one row per (export line, problem) that cleaning drops or silently alters.

    Writes a new version of the quarantine table and returns it as written.
    """
    problems = cleaning.line_problems(read_export(spark, base_dir))
    path = write_version(problems, scoped(base_dir, QUARANTINE_TABLE))
    return spark.read.parquet(path)


def _problems_sql() -> str:
    def junk(c: str) -> str:
        s = f"trim(translate(trim({c}, WS_), '₹$,_%', ''), WS_)"
        return (f"({c} IS NOT NULL AND lower({s}) NOT IN ('', 'nan', 'none', '#div/0!', '#value!') "
                f"AND {measure_sql(c)} = 0 AND NOT regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))")
    parts = [f"SELECT line_id, export_file, line_no, 'date' AS problem, date AS raw_value FROM campaign_export "
             f"WHERE {date_sql('date')} IS NULL",
             f"SELECT line_id, export_file, line_no, 'partner', partner FROM campaign_export WHERE {text_sql('partner')} = ''"]
    parts += [f"SELECT line_id, export_file, line_no, '{m}', {m} FROM campaign_export WHERE {junk(m)}"
              for m in ("leads", "spend", "goals")]
    body = "\nUNION ALL\n".join(parts).replace("WS_", WS)
    return with_inputs(f"SELECT line_id, export_file, CAST(line_no AS INTEGER) AS line_no, problem, raw_value FROM ({body}) p")


VALIDATE_CAMPAIGN_ROWS_SQL = _problems_sql()


def ingest_campaign_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean every export line, write the campaign table and the attributed table (by dimension).

    Fails before writing when a required column is missing. Each run writes
    new versions of both tables, replacing the earlier ones for readers.
    Returns one row: row_count and latest_date (yyyy-MM-dd).
    """
    cleaning.require_columns(read_table(spark, base_dir, "campaign_export"))
    rows = cleaning.clean_lines(read_export(spark, base_dir)).select(*cleaning.CLEAN_COLUMNS)
    campaign_path = write_version(rows, scoped(base_dir, CAMPAIGN_TABLE))
    campaign = spark.read.parquet(campaign_path)
    write_version(attribute_dimensions(campaign).select(*ATTRIBUTED_COLUMNS), scoped(base_dir, ATTRIBUTED_TABLE),
                  ("dimension",))
    return campaign.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("latest_date"),
    )


INGEST_CAMPAIGN_EXPORT_SQL = with_inputs(
    "SELECT count(*) AS row_count, strftime(max(date), '%Y-%m-%d') AS latest_date FROM cleaned"
)

MERGED_COLUMNS = (
    "line_id", "export_file", "date", "partner", "leads", "spend", "goals",
    "locations", "primary_target", "secondary_target", "ad",
)


def upsert_campaign_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the export's files into the campaign-days table; the latest export of each day wins.

    The current table version (if any) is merged with the cleaned export and
    written as a new version; reapplying the same lines changes nothing.
    """
    incoming = cleaned_rows(spark, base_dir)
    existing = read_current(spark, scoped(base_dir, CAMPAIGN_DAYS_TABLE))
    merged = merge_campaign_days(existing, incoming.select(*(existing.columns if existing is not None else incoming.columns)))
    path = write_version(merged, scoped(base_dir, CAMPAIGN_DAYS_TABLE))
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


UPSERT_CAMPAIGN_DAYS_SQL = with_inputs("""
WITH w AS (SELECT partner, date, max(exported_at) AS ts FROM cleaned GROUP BY partner, date),
f AS (SELECT c.partner, c.date, max(c.export_file) AS f FROM cleaned c JOIN w ON c.partner = w.partner
      AND c.date = w.date AND c.exported_at = w.ts GROUP BY c.partner, c.date)
SELECT line_id, export_file, c.date, c.partner, leads, spend, goals, locations, primary_target, secondary_target, ad
FROM cleaned c JOIN w ON c.partner = w.partner AND c.date = w.date AND c.exported_at = w.ts
JOIN f ON c.partner = f.partner AND c.date = f.date AND c.export_file = f.f
""")


def campaign_day_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add the export's files to the history of daily totals, which keeps every version of a restated day.

    Writes a new version of the history table and returns it as written;
    loading the same files again, or in another order, changes nothing.
    """
    name = scoped(base_dir, DAY_HISTORY_TABLE)
    path = write_version(day_versions(read_current(spark, name), cleaned_rows(spark, base_dir)), name)
    return spark.read.parquet(path)


CAMPAIGN_DAY_HISTORY_SQL = with_inputs("""
SELECT partner, date, CAST(row_number() OVER w AS INTEGER) AS version, export_file, valid_from,
       lead(valid_from) OVER w AS valid_to, row_count, leads, spend, goals
FROM (SELECT partner, date, export_file, max(exported_at) AS valid_from, count(*) AS row_count,
             exact_sum(leads) AS leads, exact_sum(spend) AS spend, exact_sum(goals) AS goals
      FROM cleaned GROUP BY partner, date, export_file) v
WINDOW w AS (PARTITION BY partner, date ORDER BY valid_from, export_file)
""")
