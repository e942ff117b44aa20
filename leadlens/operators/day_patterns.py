"""Patterns in daily series: lasting level shifts, similar weeks, and days still being reported."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import parts_total, stable_sum, sum_parts
from leadlens.operators.day_totals import usable_rows

#: A new level must last this many days.
LEAST_DAYS = 7
WEEK = 7
SIMILAR_WEEKS = 5

_PARTS = ("leads", "leads_high", "leads_low")


def level_starts(x: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """First places of the stretches that `x` is cut into.

    Minimises the squared deviations from the stretches' means plus a charge
    per stretch of 2 v ln(n), where v is half the mean squared day-to-day
    change. Equal cuts go to fewer stretches, then to the earlier cut.
    """
    n = len(x)
    if n < 2 * least:
        return [0]
    x = x - np.median(x)
    charge = np.square(np.diff(x)).mean() * np.log(n)
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    equal = 1e-11 * (squares[-1] + charge)
    cost, count, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0.0
    for i in range(n - least, -1, -1):  # the best cut of the days from i on
        ends = np.arange(i + least, n + 1)
        apart = squares[ends] - squares[i] - np.square(sums[ends] - sums[i]) / (ends - i)
        costs = np.maximum(apart, 0.0) + charge + cost[ends]
        best = ends[costs <= costs.min() + equal]
        best = best[count[best] == count[best].min()][0]
        cost[i], count[i], following[i] = costs[best - i - least], count[best] + 1, best
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _stretches(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date", ignore_index=True)
    x = days["leads"].to_numpy(float)
    starts = level_starts(x)
    ends = [*starts[1:], len(x)]
    means = np.array([x[a:b].mean() for a, b in zip(starts, ends)])
    change = pd.Series([None, *np.diff(means)], dtype="Float64")
    return pd.DataFrame({
        "partner": days["partner"].iloc[0], "stretch": range(1, len(starts) + 1),
        "start_date": days["date"].iloc[starts].to_numpy(), "end_date": days["date"].iloc[[b - 1 for b in ends]].to_numpy(),
        "days": np.diff([*starts, len(x)]), "mean_leads": means, "change": change})


def level_shifts(days: DataFrame) -> DataFrame:
    """Stretches of days on one level of leads, numbered in date order, with the change from the one before."""
    return days.select("partner", "date", "leads").groupBy("partner").applyInPandas(
        _stretches, "partner string, stretch int, start_date date, end_date date, days long, mean_leads double, change double")


def similar_weeks(days: DataFrame, n: int = SIMILAR_WEEKS) -> DataFrame:
    """Per partner, the n earlier weeks whose daily leads are nearest to the last week's, and the leads after them."""
    order = Window.partitionBy("partner").orderBy("date")
    weeks = days.select(
        "partner", F.col("date").alias("start_date"), F.lead("date", WEEK - 1).over(order).alias("end_date"),
        F.collect_list("leads").over(order.rowsBetween(0, WEEK - 1)).alias("week"),
        F.sum("leads").over(order.rowsBetween(WEEK, 2 * WEEK - 1)).alias("next_leads"),
        F.count(F.lit(1)).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("days_left"))
    latest = weeks.where(F.col("days_left") == WEEK).select("partner", F.col("week").alias("latest"))
    squares = F.zip_with("week", "latest", lambda a, b: (a - b) * (a - b))
    apart = weeks.where(F.col("days_left") >= 2 * WEEK).join(latest, "partner").withColumn(
        "apart", F.aggregate(squares, F.lit(0.0), lambda total, s: total + s))
    nearest = Window.partitionBy("partner").orderBy("apart", F.desc("start_date"))
    return apart.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= n).select(
        "partner", "rank", "start_date", "end_date", F.sqrt("apart").alias("distance"), "next_leads")


def complete_days(rows: DataFrame) -> DataFrame:
    """Each day's leads so far and the share of its final leads that usually has arrived at its age.

    How leads grow from one day of age to the next is learned from all
    advertisers' older dates. Every (age, delay) total adds to the ages it
    covers by one step up and one step down; exact sums make the running
    totals free of rounding, so ages without late lines grow by exactly 1.
    """
    exported = F.to_date("exported_at")
    rows = usable_rows(rows).select("partner", "date", "leads", exported.alias("exported"))
    days = rows.groupBy("partner", "date").agg(stable_sum("leads").alias("reported_leads"))
    now = rows.agg(F.max("exported")).first()[0]
    age = F.greatest(F.datediff(F.lit(now).cast("date"), "date"), F.lit(0)).alias("age")
    lines = rows.groupBy("date", F.greatest(F.datediff("exported", "date"), F.lit(0)).alias("delay")).agg(
        *sum_parts("leads", "leads")).select(age, "delay", *_PARTS)
    step = lambda at, up, total: F.struct(at.cast("int").alias("age"), F.lit(up).alias("up"), F.lit(total).alias("total"))
    steps = F.array(step(F.col("delay"), True, "until"), step(F.col("age"), False, "until"),
                    step(F.greatest(F.col("delay") - 1, F.lit(0)), True, "next"), step(F.col("age"), False, "next"))
    moves = lines.select(F.explode(steps).alias("at"), *_PARTS)
    signed = lambda part: F.when(F.col("at.up"), F.col(part)).otherwise(-F.col(part))
    summed = lambda name, part: F.sum(F.when(F.col("at.total") == name, signed(part)).otherwise(0)).alias(f"{name}_{part}")
    ages = moves.groupBy("at.age").agg(*[summed(name, part) for name in ("until", "next") for part in _PARTS])
    up_to = Window.orderBy("age")  # one row per day of age
    ages = ages.select("age", *[F.sum(f"{name}_{part}").over(up_to).alias(f"{name}_{part}")
                                for name in ("until", "next") for part in _PARTS])
    before, after = parts_total("until_leads"), parts_total("next_leads")
    growth = ages.select("age", F.when((before > 0) & (after > 0), after / before).otherwise(1.0).alias("growth"))
    later = Window.orderBy(F.desc("age"))
    arrived = growth.select("age", (1 / F.product("growth").over(later)).alias("completeness"))
    share = F.coalesce("completeness", F.lit(1.0))
    return days.select("partner", "date", age, "reported_leads").join(arrived, "age", "left").select(
        "partner", "date", "age", "reported_leads", share.alias("completeness"), (F.col("reported_leads") / share).alias("expected_leads"))
