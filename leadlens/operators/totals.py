"""Grouped totals. Every aggregate here is decomposable, so Spark pre-aggregates
on the map side and a hot advertiser never lands whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import clip, ratio_or_null, stable_sum


def sums(prefix: str = "") -> list:
    return [stable_sum(m).alias(f"{prefix}{m}") for m in ("leads", "spend", "goals")]


def grouped_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    """row_count, leads, spend, goals and cost_per_lead (null unless leads > 0) per key."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"), *sums())
        .withColumn("cost_per_lead", ratio_or_null("spend", "leads"))
    )


def core_metrics(rows: DataFrame, keys=("partner",)) -> DataFrame:
    """Totals per key; cost per lead and conversion rate are 0 unless total leads > 0; all clipped."""
    agg = rows.groupBy(*keys).agg(*sums("total_"))
    has_leads = F.col("total_leads") > 0
    cpl = F.when(has_leads, F.col("total_spend") / F.col("total_leads")).otherwise(0.0)
    conv = F.when(has_leads, F.lit(100.0) * F.col("total_goals") / F.col("total_leads")).otherwise(0.0)
    return agg.select(
        *keys,
        clip("total_leads").alias("total_leads"),
        clip("total_spend").alias("total_spend"),
        clip("total_goals").alias("total_goals"),
        clip(cpl).alias("cost_per_lead"),
        clip(conv).alias("conversion_rate"),
    )


def best_of(totals: DataFrame, keys: list[str], item: str, prefix: str = "best") -> DataFrame:
    """Per key, the item with the most leads (ties to the smaller item), as one partial aggregate.

    `totals` holds one row per (keys, item) with leads, spend, goals.
    Returns keys, <prefix>, <prefix>_leads, <prefix>_cost_per_lead, <prefix>_goals.
    """
    rank_key = F.struct(-F.col("leads"), F.col(item))
    pick = F.min_by(F.struct(F.col(item).alias("v"), "leads", "spend", "goals"), rank_key).alias("b")
    return totals.groupBy(*keys).agg(pick).select(
        *keys,
        F.col("b.v").alias(prefix),
        F.col("b.leads").alias(f"{prefix}_leads"),
        ratio_or_null("b.spend", "b.leads").alias(f"{prefix}_cost_per_lead"),
        F.col("b.goals").alias(f"{prefix}_goals"),
    )


def summary_with_best(rows: DataFrame, totals: DataFrame, keys: list[str], item: str, prefix: str = "best",
                      overall_keys: list[str] | None = None) -> DataFrame:
    """Overall leads / spend / cost per lead of `rows` per `overall_keys` (default `keys`),
    joined with the best item of `totals` per `keys`.

    When `keys` extends `overall_keys` (e.g. partner and dimension), `totals`
    must hold every wanted `keys` combination.
    """
    okeys = list(overall_keys or keys)
    overall = (
        rows.groupBy(*okeys)
        .agg(stable_sum("leads").alias("total_leads"), stable_sum("spend").alias("total_spend"))
        .withColumn("cost_per_lead", ratio_or_null("total_spend", "total_leads"))
    )
    best = best_of(totals, keys, item, prefix)
    if okeys == list(keys):
        return overall.join(best, okeys, "left")
    return best.join(overall, okeys)
