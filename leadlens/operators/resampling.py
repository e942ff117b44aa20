"""How much of a ranking or a score may be chance, from resampled days.

A resample counts all rows of an advertiser's day K times, K being a Poisson
number with mean 1. The numbers follow from the advertiser, the date and the
resample alone, so every task draws the same ones and a rerun repeats them.
Rows are added up by day first; what a task holds is bounded by the calendar.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import extended_mean_parts, ratio_or_null, stable_sum
from leadlens.operators.attribution import entity_rows
from leadlens.operators.day_totals import usable_rows
from leadlens.operators.scoring import SCORE_WEIGHTS, strength_scores
from leadlens.operators.timeseries import step_term, with_previous
from leadlens.session import materialize

#: The standard error of a share is at most 0.5 / sqrt(RESAMPLES), about 0.011.
RESAMPLES = 2000
#: Items of one advertiser that a task compares at a time.
TASK_ITEMS = 512
#: An item is cheaper when its cost per lead is below this part of the advertiser's.
CHEAPER_BELOW = 0.99
#: Share of resampled scores inside the returned range.
COVERAGE = 0.95


def day_counts(partner: str, dates: np.ndarray) -> np.ndarray:
    """How often each resample counts each date: one row per date."""
    name = zlib.crc32(partner.encode("utf-8"))
    draw = lambda day: np.random.Generator(np.random.Philox(key=[name, int(day)])).poisson(1.0, RESAMPLES)
    days = pd.to_datetime(pd.Series(dates)).to_numpy().astype("datetime64[D]").astype(np.int64)
    return np.array([draw(day + (1 << 32)) for day in days], float).reshape(len(days), RESAMPLES)


def _resample_items(part: pd.DataFrame) -> pd.DataFrame:
    """One block of an advertiser's items: each one's share of cheaper resamples, and every resample's best items.

    Rows without a dimension are the advertiser's own days.
    """
    partner = part["partner"].iloc[0]
    day, dates = pd.factorize(part["date"])
    counts = day_counts(partner, dates)
    own = part["dimension"].isna().to_numpy()
    listed = part[~own]
    names = listed[["dimension", "entity"]].drop_duplicates().sort_values(["dimension", "entity"], ignore_index=True)
    at = pd.MultiIndex.from_frame(names).get_indexer(pd.MultiIndex.from_frame(listed[["dimension", "entity"]]))

    def resampled(measure: str) -> tuple[np.ndarray, np.ndarray]:
        table = np.zeros((len(names) + 1, len(dates)))
        table[at, day[~own]] = listed[measure]
        table[-1, day[own]] = part.loc[own, measure]
        sums = np.round(table @ counts, 6)  # equal items stay equal, whatever the order of addition
        return sums[:-1], sums[-1]

    (leads, own_leads), (spend, own_spend) = resampled("leads"), resampled("spend")
    both = (leads > 0) & (own_leads > 0)
    cheaper = both & (spend * own_leads < CHEAPER_BELOW * own_spend * leads)
    compared = both.sum(axis=1)
    shares = names.assign(cheaper_share=np.where(compared > 0, cheaper.sum(axis=1) / np.maximum(compared, 1), np.nan))
    best = []
    for dimension, group in names.groupby("dimension"):
        mine = leads[group.index]
        first = mine.argmax(axis=0)
        top = mine[first, np.arange(RESAMPLES)]
        won = np.flatnonzero(top > 0)
        best.append(pd.DataFrame({"dimension": dimension, "entity": group["entity"].to_numpy()[first[won]],
                                  "resample": won, "leads": top[won]}))
    out = pd.concat([shares, *best], ignore_index=True).assign(partner=partner)
    out["resample"] = out["resample"].astype("Int64")
    return out[["partner", "dimension", "entity", "resample", "leads", "cheaper_share"]]


def rank_confidence(rows: DataFrame) -> DataFrame:
    """Per item: how often it leads its dimension, and how often it is cheaper than the advertiser's average."""
    rows, item = usable_rows(rows), ["partner", "dimension", "entity"]
    sums = [stable_sum(m).alias(m) for m in ("leads", "spend")]
    days = materialize(entity_rows(rows).groupBy(*item, "date").agg(*sums))
    totals = days.groupBy(*item).agg(*sums)
    blocks = totals.groupBy("partner").agg(F.ceil(F.count(F.lit(1)) / TASK_ITEMS).alias("blocks"))
    listed = days.join(blocks, "partner").withColumn("block", F.pmod(F.xxhash64("dimension", "entity"), "blocks"))
    own = rows.groupBy("partner", "date").agg(*sums).join(blocks, "partner").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = materialize(listed.unionByName(own, allowMissingColumns=True).groupBy("partner", "block").applyInPandas(
        _resample_items, "partner string, dimension string, entity string, resample long, leads double, cheaper_share double"))
    winners = found.where("resample IS NOT NULL").groupBy("partner", "dimension", "resample").agg(
        F.min_by("entity", F.struct(-F.col("leads"), "entity")).alias("entity"))
    wins = winners.groupBy(*item).agg(F.count(F.lit(1)).alias("wins"))
    held = winners.groupBy("partner", "dimension").agg(F.count(F.lit(1)).alias("held"))
    cheaper = found.where("resample IS NULL").select(*item, F.nanvl("cheaper_share", F.lit(None)).alias("cheaper_share"))
    return totals.join(cheaper, item).join(held, ["partner", "dimension"], "left").join(wins, item, "left").select(
        *item, "leads", ratio_or_null("spend", "leads").alias("cost_per_lead"),
        F.when(F.col("held") > 0, F.coalesce("wins", F.lit(0)) / F.col("held")).alias("top_share"), "cheaper_share")


def _ratio(a, b):
    return np.where((a == 0) & (b == 0), np.nan, a / b)


def scores_of(days: pd.DataFrame, counts: np.ndarray) -> np.ndarray:
    """Strength score of every column of `counts`, which says how often each day is counted; NaN where undefined."""
    add = lambda name: days[name].fillna(0).to_numpy(float) @ counts
    seen = counts > 0
    extreme = lambda name, worst, pick: pick(np.where(seen, days[name].fillna(worst).to_numpy(float)[:, None], worst), axis=0)
    with np.errstate(all="ignore"):
        n, leads, ratios = add("row_count"), add("leads"), add("ratios")
        mean = leads / n
        spread = np.sqrt(np.maximum(add("squares") - leads * mean, 0) / (n - 1))
        growth = add("growth_sum") / add("growth_n")
        up, down = add("growth_pinf") > 0, add("growth_ninf") > 0
        growth = np.where(up & down, np.nan, np.where(up, np.inf, np.where(down, -np.inf, growth)))
        parts = {
            "lead_volume": np.clip(_ratio(mean, extreme("most", -np.inf, np.max)), 0, 1),
            "cost_efficiency": 1 / (1 + _ratio(add("costs") / ratios, extreme("least_cost", np.inf, np.min))),
            "goal_rate": add("rates") / ratios,
            "consistency": 1 / (1 + _ratio(spread, mean)),
            "growth": 1 + growth,
        }
        return np.clip(100 * sum(weight * parts[name] for name, weight in SCORE_WEIGHTS.items()), 0, 100)


def _score_range(days: pd.DataFrame) -> pd.DataFrame:
    partner = days["partner"].iloc[0]
    scores = scores_of(days, day_counts(partner, days["date"].to_numpy()))
    scores = scores[~np.isnan(scores)]
    low, high = np.quantile(scores, [(1 - COVERAGE) / 2, (1 + COVERAGE) / 2]) if len(scores) else (None, None)
    return pd.DataFrame({"partner": [partner], "days": [len(days)], "score_low": [low], "score_high": [high],
                         "defined_share": [len(scores) / RESAMPLES]})


def score_days(rows: DataFrame) -> DataFrame:
    """Per advertiser and day, the sums and extremes that a strength score is made of."""
    has = F.col("leads") != 0
    cost, rate = F.when(has, F.col("spend") / F.col("leads")), F.when(has, F.col("goals") / F.col("leads"))
    lagged = with_previous(rows.select("partner", "date", "line_id", "leads", "spend", "goals"), ["partner"], measures=("leads",))
    return lagged.groupBy("partner", "date").agg(
        F.count(F.lit(1)).alias("row_count"), stable_sum("leads").alias("leads"), F.max("leads").alias("most"),
        F.sum(F.col("leads") * F.col("leads")).alias("squares"), F.count(cost).alias("ratios"), F.sum(cost).alias("costs"),
        F.min(cost).alias("least_cost"), F.sum(rate).alias("rates"), *extended_mean_parts(step_term("leads", "prev_leads"), "growth"))


def score_ranges(rows: DataFrame) -> DataFrame:
    """Each advertiser's strength score with the range that holds 95% of its resampled scores.

    `defined_share` is the part of the resamples in which the score is defined.
    An undefined score has no range.
    """
    ranges = score_days(rows).groupBy("partner").applyInPandas(
        _score_range, "partner string, days long, score_low double, score_high double, defined_share double")
    known = lambda end: F.when(F.col("score").isNotNull(), F.col(end)).alias(end)
    return strength_scores(rows).select("partner", "row_count", "score").join(ranges, "partner").select(
        "partner", "row_count", "days", "score", known("score_low"), known("score_high"), "defined_share")
