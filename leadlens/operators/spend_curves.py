"""What daily spend brings: concave response curves, and budgets divided by them.

A curve is the least-squares fit to a group's days among functions of spend
that never fall and whose gain per rupee never grows. Such a function is a
constant plus ramps that rise up to one of the day spends and stay level
after it, each with a weight of at least 0. Few ramps are needed, so they are
added one at a time, the most useful first, until none improves the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from leadlens.session import materialize

#: A ramp is added only when its slope of the squared error, for leads scaled to 1 and per day, exceeds this.
LEAST_GAIN = 1e-12
#: Gains per rupee that differ by less than one part in this many count as equal when a budget is divided.
GAIN_STEPS = 1000


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values at ascending, distinct `x` of the rising concave function nearest to `y`."""
    scale = float(np.abs(y).max()) or 1.0
    target, total = y / scale, weight.sum()
    level = np.full(len(x), (weight * target).sum() / total)
    if len(x) == 1:
        return y.astype(float)
    reach, root = x - x[0], np.sqrt(weight)
    used, height, loss = [], np.zeros(0), np.inf
    while len(used) < len(x) - 1:
        rest = weight * (target - level)
        if (now := (rest * (target - level)).sum()) >= loss:
            break  # no further progress in double precision
        loss = now
        gain = np.cumsum(rest * reach)[1:] / reach[1:] + (rest.sum() - np.cumsum(rest)[1:])
        gain[[j - 1 for j in used]] = -np.inf
        if gain.max() <= LEAST_GAIN * total:
            break
        used, height = [*used, int(gain.argmax()) + 1], np.append(height, 0.0)
        while True:
            ramps = np.column_stack([np.ones(len(x)), *(np.minimum(reach / reach[j], 1.0) for j in used)])
            best = np.linalg.lstsq(ramps * root[:, None], target * root, rcond=None)[0]
            falling = best[1:] <= 0
            if not falling.any():
                height = best[1:]
                break
            # Move towards the best weights until the first ramp vanishes, and go on without it.
            ratio = np.where(falling, height / np.maximum(height - best[1:], 1e-300), np.inf)
            height = height + min(ratio.min(), 1.0) * (best[1:] - height)
            keep = np.arange(len(used)) != ratio.argmin()
            used, height = [j for j, k in zip(used, keep) if k], height[keep]
            if not used:
                best = np.array([(weight * target).sum() / total])
                ramps = np.ones((len(x), 1))
                break
        level = ramps @ best
    return np.maximum.accumulate(level) * scale


@F.pandas_udf(StructType([StructField(name, ArrayType(DoubleType())) for name in ("fitted_leads", "next_rupee_leads")]))
def _curves(spends: pd.Series, leads: pd.Series, days: pd.Series) -> pd.DataFrame:
    """Each group's curve at its day spends, and what the next rupee adds there."""
    out = []
    for x, y, weight in zip(spends, leads, days):
        x = np.asarray(x, float)
        fitted = fit_curve(x, np.asarray(y, float), np.asarray(weight, float))
        # Within a straight piece the gain is its slope, so that large spends do not swallow the rupee.
        slope = np.append(np.diff(fitted) / np.diff(x), 0.0)
        out.append((fitted, np.where(np.append(np.diff(x) >= 1, True), slope, np.interp(x + 1, x, fitted) - fitted)))
    return pd.DataFrame(out, columns=["fitted_leads", "next_rupee_leads"])


def _fitted_points(days: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: its distinct day spends in order, with days, mean leads and the curve there."""
    points = days.groupBy(*keys, "spend").agg(F.count(F.lit(1)).alias("days"), F.avg("leads").alias("mean_leads"))
    groups = points.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("spend", "days", "mean_leads"))).alias("p"))
    curve = _curves(F.col("p.spend"), F.col("p.mean_leads"), F.col("p.days"))
    return groups.withColumn("curve", curve).select(*keys, F.arrays_zip(
        F.col("p.spend").alias("spend"), F.col("p.days").alias("days"), F.col("p.mean_leads").alias("mean_leads"),
        F.col("curve.fitted_leads").alias("fitted_leads"), F.col("curve.next_rupee_leads").alias("next_rupee_leads")).alias("points"))


def response_curves(days: DataFrame, keys: Sequence[str] = ("partner",)) -> DataFrame:
    """One row per group and distinct day spend: days, mean_leads, fitted_leads and next_rupee_leads.

    `days` has one row per group and calendar day. The curve is straight
    between neighbouring spends and level above the largest one.
    """
    return _fitted_points(days, list(keys)).select(*keys, F.inline("points"))


def _segments(points: Column) -> Column:
    """Straight pieces between neighbouring curve points: start, length and gain per rupee."""
    def piece(right: Column, i: Column) -> Column:
        left = F.element_at(points, i + 1)
        length = right["spend"] - left["spend"]
        return F.struct(left["spend"].alias("start"), length.alias("length"),
                        ((right["fitted_leads"] - left["fitted_leads"]) / length).alias("gain"))
    return F.transform(F.slice(points, 2, F.greatest(F.size(points), F.lit(1))), piece)


def _leads_at(spend: Column) -> Column:
    """Value of a group's curve, from its lowest point and its segments."""
    part = lambda s: F.least(F.greatest(spend - s["start"], F.lit(0.0)), s["length"])
    return F.aggregate("segments", F.col("lowest_leads"), lambda total, s: total + s["gain"] * part(s))


def _gain_class(gain: Column) -> Column:
    return F.when(gain > 0, F.floor(F.ln(gain) * GAIN_STEPS)).otherwise(F.lit(-(1 << 40))).cast("long")


def divide_budget(days: DataFrame, owner: str, parts: Sequence[str]) -> DataFrame:
    """Each owner's mean daily spend, divided among its parts so that their curves bring the most leads.

    Every part keeps within the daily spends it has had. Rupees go where the
    next one brings most: per owner, the lengths of curve segments are added
    up by gain per rupee, highest first, until the budget is spent. Only these
    sums, at most one per class of nearly equal gains, meet in one task.
    """
    keys = [owner, *parts]
    total = lambda value: F.aggregate("points", F.lit(0.0), lambda t, p: t + value(p))
    curves = materialize(_fitted_points(days, keys).select(
        *keys, (total(lambda p: p["spend"] * p["days"]) / total(lambda p: p["days"])).alias("current_spend"),
        F.col("points")[0]["spend"].alias("lowest"), F.col("points")[0]["fitted_leads"].alias("lowest_leads"),
        _segments(F.col("points")).alias("segments")))
    free = curves.groupBy(owner).agg(F.sum(F.col("current_spend") - F.col("lowest")).alias("free"))
    classes = curves.select(owner, F.explode("segments").alias("s")).groupBy(
        owner, _gain_class(F.col("s.gain")).alias("gain_class")).agg(F.sum("s.length").alias("length"))
    earlier = Window.partitionBy(owner).orderBy(F.desc("gain_class")).rowsBetween(Window.unboundedPreceding, -1)
    filled = classes.withColumn("before", F.coalesce(F.sum("length").over(earlier), F.lit(0.0))).join(free, owner)
    last = filled.where(F.col("before") < F.col("free")).groupBy(owner).agg(
        F.min_by(F.struct("gain_class", F.least((F.col("free") - F.col("before")) / F.col("length"), F.lit(1.0)).alias("share")),
                 "gain_class").alias("last"))
    rank = lambda s: _gain_class(s["gain"])
    taken = lambda s: F.when(rank(s) > F.col("last.gain_class"), s["length"]).when(
        rank(s) == F.col("last.gain_class"), s["length"] * F.col("last.share")).otherwise(0.0)
    extra = F.aggregate("segments", F.lit(0.0), lambda total, s: total + taken(s))
    return curves.join(last, owner, "left").withColumn(
        "recommended_spend", F.col("lowest") + F.when(F.col("last").isNull(), 0.0).otherwise(extra)).select(
        *keys, "current_spend", "recommended_spend", _leads_at(F.col("current_spend")).alias("current_leads"),
        _leads_at(F.col("recommended_spend")).alias("expected_leads"))
