"""Daily series of a group: the input of curves, level shifts and week comparisons.

After `day_totals` a group has at most one row per calendar day, however many
rows its days had, so later steps may take a group's whole series into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import CLIP, stable_sum


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows whose leads and spend are amounts that could be read; cleaning clips unreadable ones to the limits."""
    within = lambda c: (F.col(c) > -CLIP) & (F.col(c) < CLIP)
    return rows.where(within("leads") & within("spend"))


def day_totals(rows: DataFrame, keys: Sequence[str] = ("partner",)) -> DataFrame:
    """(keys, date, leads, spend) per group and day with usable rows; spend is rounded to two decimals."""
    return usable_rows(rows).groupBy(*keys, "date").agg(
        stable_sum("leads").alias("leads"), (F.round(stable_sum("spend"), 2) + F.lit(0.0)).alias("spend"))
