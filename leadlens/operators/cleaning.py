"""Cleaning of raw export lines into typed campaign rows.

One projection and one filter: no shuffle. The same rules serve the batch
ingest, the streaming ingest and uploaded CSV files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.dates import parse_campaign_date
from leadlens.functions.numbers import clean_measure, coerce_measure, extended_ratio, finite_or_zero, measure_is_junk
from leadlens.functions.text import clean_text

REQUIRED_COLUMNS = ("date", "partner", "leads", "spend", "goals")
MEASURES = ("leads", "spend", "goals")
TEXT_COLUMNS = ("partner", "locations", "primary_target", "secondary_target", "ad")
# Optional reported figures: (raw export column, cleaned column).
REPORTED = (("cost_per_lead", "reported_cost_per_lead"), ("impressions", "impressions"))

CLEAN_COLUMNS = (
    "line_id", "date", "partner", "leads", "spend", "goals", "reported_cost_per_lead", "impressions",
    "locations", "primary_target", "secondary_target", "ad",
)


class MissingColumnsError(ValueError):
    """Raised before any work when required campaign columns are absent."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required campaign columns: " + ", ".join(missing))


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail, naming every missing required column, without running a job."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def _opt(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def numeric_columns(df: DataFrame) -> list[Column]:
    """The five cleaned measures of a raw line."""
    cols = [clean_measure(F.col(m)).alias(m) for m in MEASURES]
    cols += [clean_measure(_opt(df, raw)).alias(out) for raw, out in REPORTED]
    return cols


def text_columns(df: DataFrame) -> list[Column]:
    return [clean_text(_opt(df, c)).alias(c) for c in TEXT_COLUMNS]


def clean_lines(df: DataFrame, keep=("export_file", "exported_at")) -> DataFrame:
    """Raw lines -> cleaned campaign rows; lines without a valid date are dropped.

    Output: line_id, date, partner, the five measures, the four list/ad texts,
    plus any `keep` columns present in the input. Repeated content is kept.
    """
    require_columns(df)
    extra = [c for c in keep if c in df.columns]
    out = df.select(
        "line_id",
        parse_campaign_date("date").alias("date"),
        *numeric_columns(df),
        *text_columns(df),
        *extra,
    ).filter(F.col("date").isNotNull())
    return out.select(*CLEAN_COLUMNS, *extra)


def clean_measures_only(df: DataFrame) -> DataFrame:
    return df.select("line_id", *numeric_columns(df))


def clean_texts_only(df: DataFrame) -> DataFrame:
    return df.select("line_id", *text_columns(df))


def parsed_dates(df: DataFrame) -> DataFrame:
    """line_id and parsed date of every line whose date text is valid."""
    return df.select("line_id", parse_campaign_date("date").alias("date")).filter(F.col("date").isNotNull())


def coerce_saved_measures(df: DataFrame) -> DataFrame:
    """The reload path: plain numeric reading of saved text, without removing symbols."""
    return df.select("line_id", *[coerce_measure(F.col(m)).alias(m) for m in MEASURES])


def sanitize_row_ratios(rows: DataFrame) -> DataFrame:
    """Per cleaned row, cost per lead and goal rate that are always finite."""
    return rows.select(
        "line_id",
        finite_or_zero(extended_ratio("spend", "leads")).alias("cost_per_lead"),
        finite_or_zero(extended_ratio("goals", "leads")).alias("goal_rate"),
    )


def line_problems(df: DataFrame) -> DataFrame:
    """One row per (line, problem) that cleaning drops or silently alters.

    Problems: 'date' (no valid date: line dropped), 'partner' (blank after
    cleaning), and 'leads' / 'spend' / 'goals' (present, not a placeholder,
    yet not a number, so it became 0).
    """
    checks = [
        ("date", parse_campaign_date("date").isNull(), F.col("date")),
        ("partner", clean_text("partner") == "", F.col("partner")),
    ] + [(m, measure_is_junk(m), F.col(m)) for m in MEASURES]
    problems = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("problem"), raw.alias("raw_value"))) for name, cond, raw in checks
    ])
    return (
        df.select("line_id", "export_file", "line_no", F.explode(F.array_compact(problems)).alias("p"))
        .select("line_id", "export_file", F.col("line_no").cast("int").alias("line_no"), "p.problem", "p.raw_value")
    )
