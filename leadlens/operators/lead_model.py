"""A per-advertiser sequence model over the temporal features: the ensemble's `time_series` member.

The model is one linear layer per advertiser and horizon h = 1..7: from the
features of a row it predicts leads, spend and goals h rows later. It is
fitted by ridge least squares on standardized features, in closed form.
Everything the fit needs -
X'X, X'y and y'y over all training pairs - is a sum, so Spark aggregates it
per (advertiser, horizon) with partial aggregation; no advertiser's history
is ever gathered in one task. Only the small normal-equation systems (9 x 9,
seven per advertiser) are solved with NumPy inside tasks.

Forecasts beyond a week are rolled forward: the week just forecast takes the
place of the latest results, and the same seven models give the next week.

Values are clipped to 1e9 first, so that junk such as '1e40' cannot drown all
other results in the squared sums. Where no model can be fitted, the mean of
the advertiser's last rows stands in, so every advertiser gets every step.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadlens.functions.numbers import clip
from leadlens.operators.sequence import DEFAULT_ORDER, last_rows, with_lookback
from leadlens.operators.forecast import with_horizon, with_steps
from leadlens.operators.timeseries import rolling_columns

FEATURES = ("leads", "spend", "goals", "leads_ma_7", "leads_ma_30", "leads_std_7", "sin_7_1", "cos_7_1")
TARGETS = ("leads", "spend", "goals")
HORIZON = 7
# Rows behind the longest rolling feature.
LONGEST = 30
# Ridge penalty on standardized features (relative to the per-pair variance).
RIDGE = 1e-3
LARGEST = 1e9
# Standardized features of rolled-forward weeks stay within this many deviations, so that no long forecast runs away.
FARTHEST = 5.0

OUTPUT_SCHEMA = (
    "partner string, model string, step int, leads double, spend double, goals double, variance double, "
    "factors array<string>"
)


def _clipped(rows: DataFrame) -> DataFrame:
    return rows.select("partner", *DEFAULT_ORDER, *[clip(t, LARGEST).alias(t) for t in TARGETS])


def _feature_columns(w: WindowSpec) -> dict[str, Column]:
    rolling = rolling_columns(w, 7) | rolling_columns(w, 30)
    angle = F.lit(2 * math.pi / 7) * F.dayofyear("date").cast("double")
    return {f: rolling[f] for f in ("leads_ma_7", "leads_ma_30", "leads_std_7")} | {
        "sin_7_1": F.sin(angle), "cos_7_1": F.cos(angle)}


def latest_features(rows: DataFrame) -> DataFrame:
    """(partner, date, features) of each advertiser's last row; its last 30 rows settle them."""
    recent = last_rows(_clipped(rows), ["partner"], LONGEST).drop("position")
    own = Window.partitionBy("partner").orderBy(*DEFAULT_ORDER)
    features = recent.select("*", *[c.alias(n) for n, c in _feature_columns(own).items()])
    return last_rows(features, ["partner"], 1).select("partner", "date", *FEATURES)


def training_pairs(rows: DataFrame) -> DataFrame:
    """(partner, h, x = [1, features of row t], y = targets of row t + h) for every pair."""

    def lags(w):
        return {f"_x{h}": F.lag(F.array(F.lit(1.0), *FEATURES), h).over(w) for h in range(1, HORIZON + 1)}

    lagged = with_lookback(_clipped(rows), ["partner"], _feature_columns, then=lags, lookback=LONGEST - 1 + HORIZON)
    pairs = F.array(*[F.struct(F.lit(h).alias("h"), F.col(f"_x{h}").alias("x")) for h in range(1, HORIZON + 1)])
    out = lagged.select("partner", *TARGETS, F.explode(pairs).alias("p")).select("partner", "p.h", "p.x", *TARGETS)
    return out.where(F.col("x").isNotNull())  # null where there is no row h rows earlier


def normal_equations(pairs: DataFrame) -> DataFrame:
    """Per (partner, h): n, the upper triangle of X'X, X'y and y'y for each target."""
    k = len(FEATURES) + 1
    x = F.col("x")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(x[i] * F.col(t)).alias(f"xy_{t}_{i}") for t in TARGETS for i in range(k)]
    aggs += [F.sum(F.col(t) * F.col(t)).alias(f"yy_{t}") for t in TARGETS]
    return pairs.groupBy("partner", "h").agg(*aggs)


def _fit(r: dict, k: int) -> tuple:
    """One ridge system: feature means, inverse deviations, (mean, weights) per target and the leads' error variance.

    Means and covariances of the features come from the sums, features are
    standardized (constant ones get no weight), and the ridge system
    (Z'Z/n + ridge I) b = Z'(y - mean y)/n is solved per target.
    """
    n, p = float(r["n"]), k - 1
    sx = np.array([r[f"xx_0_{j}"] for j in range(1, k)])
    sxx = np.zeros((p, p))
    for i in range(1, k):
        for j in range(i, k):
            sxx[i - 1, j - 1] = sxx[j - 1, i - 1] = r[f"xx_{i}_{j}"]
    mean = sx / n
    cov = sxx / n - np.outer(mean, mean)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    live = sd > 1e-12 * np.maximum(1.0, np.abs(mean))
    inv = np.where(live, 1.0 / np.where(live, sd, 1.0), 0.0)
    gram = cov * np.outer(inv, inv) + RIDGE * np.eye(p)
    lines, variance = {}, None
    for t in TARGETS:
        y_mean = r[f"xy_{t}_0"] / n
        c = (np.array([r[f"xy_{t}_{j}"] for j in range(1, k)]) / n - mean * y_mean) * inv
        b = np.linalg.solve(gram, c)
        lines[t] = (y_mean, b)
        if t == "leads" and n > k:
            syy = r[f"yy_{t}"] / n - y_mean * y_mean
            rss = n * (syy - 2 * b @ c + b @ (gram - RIDGE * np.eye(p)) @ b)
            variance = float(max(rss, 0.0) / (n - k))
    return mean, inv, lines, variance


def _next_week(last: np.ndarray, week: list[dict], date: datetime.date) -> np.ndarray:
    """The model features after a forecast week that ends on `date`."""
    leads = np.array([day["leads"] for day in week])
    of = dict(zip(FEATURES, last))
    angle = 2 * math.pi / 7 * date.timetuple().tm_yday
    return np.array([
        *(week[-1][t] for t in TARGETS), leads.mean(), of["leads_ma_30"] + 7 / 30 * (leads.mean() - of["leads_ma_30"]),
        leads.std(ddof=1), math.sin(angle), math.cos(angle)])


def _forecast_partner(systems: pd.DataFrame) -> pd.DataFrame:
    """All steps of one advertiser from its (up to seven) fitted systems."""
    rows = systems.sort_values("h").to_dict("records")
    models = {int(r["h"]): (_fit(r, len(FEATURES) + 1), int(r["n"])) for r in rows}
    first, out = rows[0], []
    last, date = np.array([first[f"f_{j}"] for j in range(len(FEATURES))], float), first["last_date"]
    for start in range(0, int(first["horizon"]), HORIZON):
        week = []
        for h, ((mean, inv, lines, variance), n) in models.items():
            z = (last - mean) * inv
            z = np.clip(z, -FARTHEST, FARTHEST) if start else z
            week.append({t: float(y + z @ b) for t, (y, b) in lines.items()})
            if start + h <= first["horizon"]:
                out.append({"partner": first["partner"], "model": "time_series", "step": start + h, **week[-1], "variance": variance,
                            "factors": ["linear sequence model", f"{n} training pairs"]})
        if len(models) < HORIZON:  # too short a history to roll forward
            break
        date = min(date, datetime.date.max - datetime.timedelta(HORIZON)) + datetime.timedelta(HORIZON)
        last = _next_week(last, week, date)
    return pd.DataFrame(out, columns=["partner", "model", "step", *TARGETS, "variance", "factors"])


def recent_means(rows: DataFrame, horizon: int | DataFrame = HORIZON, n: int = 7) -> DataFrame:
    """Per advertiser and step, a member row holding the means of its last n rows."""
    recent = last_rows(_clipped(rows), ["partner"], n)
    means = recent.groupBy("partner").agg(*[F.avg(t).alias(t) for t in TARGETS])
    mean = F.struct(
        F.lit("time_series").alias("model"), *TARGETS, F.lit(None).cast("double").alias("variance"),
        F.array(F.lit("recent average")).alias("factors"))
    return with_steps(means.select("partner", mean.alias("_mean")), horizon)


def forecast(rows: DataFrame, horizon: int | DataFrame = HORIZON) -> DataFrame:
    """Forecasts of leads, spend and goals per advertiser and step (member rows, model 'time_series').

    `horizon` is the number of steps, or a table (partner, horizon) with each advertiser's own.
    """
    latest = with_horizon(latest_features(rows), horizon).select(
        "partner", F.col("date").alias("last_date"), "horizon", *[F.col(f).alias(f"f_{i}") for i, f in enumerate(FEATURES)])
    systems = normal_equations(training_pairs(rows)).join(latest, "partner")
    fitted = systems.groupBy("partner").applyInPandas(_forecast_partner, OUTPUT_SCHEMA)
    model = F.struct(*[c for c in fitted.columns if c not in ("partner", "step")]).alias("_model")
    out = recent_means(rows, horizon).join(fitted.select("partner", "step", model), ["partner", "step"], "left")
    return out.select("partner", F.coalesce("_model", "_mean").alias("m"), "step").select(
        "partner", "m.model", "step", "m.leads", "m.spend", "m.goals", "m.variance", "m.factors")
