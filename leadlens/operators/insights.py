"""Insight messages, standing recommendations and display formatting per advertiser.

These work on per-advertiser tables (one row per advertiser), produced by
aggregations, so their cost does not depend on the number of campaign rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import clip

TREND_THRESHOLD = 5.0
IMPROVEMENT_FACTOR = 1.2


def insights(trends: DataFrame, metrics: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Zero to two messages per advertiser: a lead trend beyond +-threshold % and the cost per lead."""
    j = trends.select("partner", "leads_trend").join(metrics.select("partner", "cost_per_lead"), "partner")
    trend = F.col("leads_trend")
    direction = F.when(trend > 0, "increasing").otherwise("decreasing")
    trend_row = F.when(
        trend.isNotNull() & (F.abs(trend) > threshold),
        F.struct(
            F.lit("lead_trend").alias("kind"), trend.alias("value"), direction.alias("direction"),
            F.format_string("Leads are %s by %.1f%% per row on average", direction, F.abs(trend)).alias("message"),
        ),
    )
    cpl = F.col("cost_per_lead")
    cpl_row = F.when(
        cpl > 0,
        F.struct(
            F.lit("cost_per_lead").alias("kind"), cpl.alias("value"), F.lit(None).cast("string").alias("direction"),
            F.format_string("Current cost per lead is %.2f", cpl).alias("message"),
        ),
    )
    return j.select("partner", F.explode(F.array_compact(F.array(trend_row, cpl_row))).alias("i")).select(
        "partner", "i.kind", "i.value", "i.direction", "i.message"
    )


def recommendations(overview: DataFrame) -> DataFrame:
    """Two records per advertiser: lead generation (headline metrics) and conversion (trend, potential)."""
    null_d = F.lit(None).cast("double")
    lead_gen = F.struct(
        F.lit("lead_generation").alias("kind"),
        F.col("total_leads").alias("total_leads"), F.col("total_spend").alias("total_spend"),
        F.col("total_goals").alias("total_goals"), F.col("cost_per_lead").alias("cost_per_lead"),
        F.col("conversion_rate").alias("conversion_rate"), null_d.alias("trend"), null_d.alias("potential_improvement"),
        F.lit("Lead generation").alias("title"),
        F.format_string("%.0f leads at a cost per lead of %.2f", F.col("total_leads"), F.col("cost_per_lead"))
        .alias("description"),
        F.array(F.lit("Shift budget to the best locations"), F.lit("Refresh the best-performing ads")).alias("actions"),
    )
    conversion = F.struct(
        F.lit("conversion").alias("kind"),
        null_d.alias("total_leads"), null_d.alias("total_spend"), null_d.alias("total_goals"), null_d.alias("cost_per_lead"),
        F.col("conversion_rate").alias("conversion_rate"), F.col("leads_trend").alias("trend"),
        clip(F.lit(IMPROVEMENT_FACTOR) * F.col("conversion_rate")).alias("potential_improvement"),
        F.lit("Conversion").alias("title"),
        F.format_string("Conversion rate is %.1f%% with a lead trend of %.1f%%", F.col("conversion_rate"),
                        F.col("leads_trend")).alias("description"),
        F.array(F.lit("Follow up on new leads faster"), F.lit("Test landing page variants")).alias("actions"),
    )
    return overview.select("partner", F.inline(F.array(lead_gen, conversion)))


# Display formats: (prefix, Python format spec, suffix).
FORMATS = {
    "money": ("₹", ",.2f", ""),
    "count": ("", ",.0f", ""),
    "percent": ("", ".1f", "%"),
    "signed_percent": ("", "+.1f", "%"),
}


def _formatter(kind: str):
    prefix, spec, suffix = FORMATS[kind]

    # Self-contained (closure over plain strings) so executors need no copy of this package.
    @F.pandas_udf("string")
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else prefix + format(float(v), spec) + suffix)

    return fmt


def format_value(c: Column | str, kind: str) -> Column:
    """Display text of a number: 'money' (rupees, 2 decimals), 'count', 'percent', 'signed_percent'.

    Rounds from the exact binary value with ties to even, as Python's format
    does; Spark's format_number rounds a shortest-decimal rendering instead,
    which differs for large clipped values. Runs as an Arrow-batched pandas
    UDF on per-advertiser rows only.
    """
    return _formatter(kind)(F.col(c) if isinstance(c, str) else c)
