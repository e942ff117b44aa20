"""Lead forecasts and ensemble blending.

Inputs that grow with the data (campaign rows) are reduced to each
advertiser's last few rows with `last_rows` (a map-side group limit) or to
mergeable aggregates before any join; member forecast tables are per
advertiser, model and step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import stable_avg
from leadlens.operators.sequence import DEFAULT_ORDER, last_rows

MEASURES = ("leads", "spend", "goals")
# Ensemble members in blending order, with the weight used when an advertiser has no stored weight.
INITIAL_WEIGHTS = {"time_series": 0.5, "trend": 0.3, "pattern": 0.2}
# Two-sided 95% standard normal quantile.
Z_95 = 1.959963984540054


def with_horizon(per_partner: DataFrame, horizon: int | DataFrame) -> DataFrame:
    """Add `horizon`: one number for all, or each advertiser's own from a table (partner, horizon)."""
    if isinstance(horizon, int):
        return per_partner.withColumn("horizon", F.lit(horizon))
    return per_partner.join(horizon.select("partner", "horizon"), "partner")


def with_steps(per_partner: DataFrame, horizon: int | DataFrame) -> DataFrame:
    """Repeat every advertiser's row for steps 1 to its horizon."""
    steps = F.explode(F.sequence(F.lit(1), F.col("horizon"))).alias("step")
    return with_horizon(per_partner, horizon).select(*per_partner.columns, steps)


def request_steps(requests: DataFrame, default_horizon: int = 7) -> DataFrame:
    """(request_id, partner, horizon) of the requests that ask for at least one step."""
    h = F.coalesce(F.col("forecast_days"), F.lit(default_horizon)).cast("int")
    return requests.select("request_id", "partner", h.alias("horizon")).where("horizon > 0")


def mean_band(rows: DataFrame, requests: DataFrame, history: int = 30, sigmas: float = 2.0,
              default_horizon: int = 7) -> DataFrame:
    """Flat forecast per request: mean leads of the advertiser's last `history` rows, +-`sigmas` band.

    `requests` has request_id, partner, forecast_days. Unknown partners give
    nothing; horizon null -> `default_horizon`; horizon <= 0 -> no rows.
    Steps are dated from the advertiser's latest date.
    """
    recent = last_rows(rows.select("partner", *DEFAULT_ORDER, "leads"), ["partner"], history)
    stats = recent.groupBy("partner").agg(
        stable_avg("leads").alias("forecast"),
        F.coalesce(F.stddev_samp("leads"), F.lit(0.0)).alias("s"),
        F.max("date").alias("last_date"),
    )
    h = F.coalesce(F.col("forecast_days"), F.lit(default_horizon))
    req = requests.select("request_id", "partner", h.alias("h")).filter(F.col("h") > 0)
    out = req.join(stats, "partner").select(
        "request_id", F.explode(F.sequence(F.lit(1), F.col("h"))).alias("step"), "last_date", "forecast", "s"
    )
    return out.select(
        "request_id",
        F.col("step").cast("int").alias("step"),
        F.date_add("last_date", F.col("step")).alias("date"),
        "forecast",
        F.greatest(F.lit(0.0), F.col("forecast") - F.lit(sigmas) * F.col("s")).alias("lower"),
        (F.col("forecast") + F.lit(sigmas) * F.col("s")).alias("upper"),
    )


def recent_average(rows: DataFrame, keys: Sequence[str] = ("partner",), n: int = 7, steps: int = 7,
                   band: float = 0.2) -> DataFrame:
    """`steps` identical forecasts at the mean leads of the last n rows, band (1 -+ band) x forecast."""
    keys = list(keys)
    recent = last_rows(rows.select(*keys, *DEFAULT_ORDER, "leads"), keys, n)
    mean = recent.groupBy(*keys).agg(stable_avg("leads").alias("forecast"))
    return mean.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"),
        "forecast",
        (F.lit(1.0 - band) * F.col("forecast")).alias("lower"),
        (F.lit(1.0 + band) * F.col("forecast")).alias("upper"),
    )


def _model_rank() -> Column:
    expr = F.lit(len(INITIAL_WEIGHTS))
    for i, m in reversed(list(enumerate(INITIAL_WEIGHTS))):
        expr = F.when(F.col("model") == m, F.lit(i)).otherwise(expr)
    return expr


def _initial_weight() -> Column:
    expr = F.lit(None).cast("double")
    for m, w in INITIAL_WEIGHTS.items():
        expr = F.when(F.col("model") == m, F.lit(w)).otherwise(expr)
    return expr


def weighted_members(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Member rows with their weight: the stored one (per step, if stored so), else the model's initial weight."""
    keys = [c for c in ("partner", "model", "step") if c in weights.columns]
    return members.join(weights.withColumnRenamed("weight", "_stored"), keys, "left").withColumn(
        "weight", F.coalesce(F.col("_stored"), _initial_weight())
    )


def rescaled_weights(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Weights per (partner, model, step) that add up to 1 over the members present at that step.

    Members share equally where none of those present has a positive weight.
    """
    per = Window.partitionBy("partner", "step")
    m = weighted_members(members, weights).withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    total, present = F.sum("weight").over(per), F.count(F.lit(1)).over(per)
    return m.select("partner", "model", "step", F.when(total > 0, F.col("weight") / total).otherwise(
        F.lit(1.0) / present).alias("weight"))


def blend(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Per (partner, step): weighted sums of member values (nulls skipped, no renormalizing),
    concatenated factor lists in member order, and the mean member variance."""
    m = weighted_members(members, weights)
    parts = F.sort_array(F.collect_list(F.struct(_model_rank().alias("r"), F.col("factors").alias("f"))))
    agg = m.groupBy("partner", "step").agg(
        *[F.sum(F.col("weight") * F.col(x)).alias(x) for x in MEASURES],
        parts.alias("_parts"),
        F.avg("variance").alias("_mean_var"),
    )
    factors = F.flatten(F.filter(F.transform(F.col("_parts"), lambda p: p["f"]), lambda f: f.isNotNull()))
    return agg.select("partner", "step", *MEASURES, factors.alias("factors"), "_mean_var")


def intervals(blended: DataFrame, z: float = Z_95) -> DataFrame:
    """Bounds m -+ z*s per measure, lower floored at 0, s = sqrt(mean member variance) or 0."""
    s = F.sqrt(F.coalesce(F.col("_mean_var"), F.lit(0.0)))
    cols = []
    for x in MEASURES:
        v = F.col(x)
        cols += [v, F.when(v.isNotNull(), F.greatest(F.lit(0.0), v - F.lit(z) * s)).alias(f"{x}_lower"),
                 F.when(v.isNotNull(), v + F.lit(z) * s).alias(f"{x}_upper")]
    return blended.select("partner", "step", *cols)


def recent_actuals(rows: DataFrame, n: int = 7) -> DataFrame:
    """Each advertiser's last n rows as steps 1..k, oldest first."""
    recent = last_rows(rows.select("partner", *DEFAULT_ORDER, *MEASURES), ["partner"], n)
    count = F.count(F.lit(1)).over(Window.partitionBy("partner"))
    return recent.select("partner", (count - F.col("position") + 1).cast("int").alias("step"), *MEASURES)


def inverse_error_weights(members: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per (partner, model): mean squared error against actual steps and weight proportional to 1/error.

    Models whose errors are 0 share all the weight equally. Models without a
    defined error are omitted; weights sum to 1 per advertiser.
    """
    a = actuals.select("partner", "step", *[F.col(x).alias(f"a_{x}") for x in MEASURES])
    j = members.join(a, ["partner", "step"])
    mse = j.groupBy("partner", "model").agg(*[F.avg(F.pow(F.col(x) - F.col(f"a_{x}"), 2)).alias(f"e_{x}") for x in MEASURES])
    defined = sum((F.col(f"e_{x}").isNotNull().cast("int") for x in MEASURES), F.lit(0))
    total = sum((F.coalesce(F.col(f"e_{x}"), F.lit(0.0)) for x in MEASURES), F.lit(0.0))
    err = mse.select("partner", "model", F.when(defined > 0, total / defined).alias("error")).filter(
        F.col("error").isNotNull()
    )
    per = Window.partitionBy("partner")
    zeros = F.sum((F.col("error") == 0).cast("int")).over(per)
    inv = F.when(F.col("error") != 0, F.lit(1.0) / F.col("error"))
    weight = F.when(zeros > 0, F.when(F.col("error") == 0, F.lit(1.0) / zeros).otherwise(F.lit(0.0))).otherwise(
        inv / F.sum(inv).over(per)
    )
    return err.withColumn("weight", weight)


def trend_members(rows: DataFrame, history: int = 30, steps: int | DataFrame = 7) -> DataFrame:
    """'trend' member: least-squares line of each measure on position 1..m over the last `history`
    rows, extrapolated to m+1..m+steps; variance = residual sum of squares of leads / (m - 2)."""
    recent = last_rows(rows.select("partner", *DEFAULT_ORDER, *MEASURES), ["partner"], history)
    per = Window.partitionBy("partner")
    m = F.count(F.lit(1)).over(per)
    pos = recent.withColumn("m", m).withColumn("i", (F.col("m") - F.col("position") + 1).cast("double"))
    fit = pos.select(
        "partner", "m", "i", "leads",
        *[F.regr_slope(x, "i").over(per).alias(f"b_{x}") for x in MEASURES],
        *[F.regr_intercept(x, "i").over(per).alias(f"a_{x}") for x in MEASURES],
    ).filter(F.col("m") >= 2)
    resid = F.pow(F.col("leads") - (F.col("a_leads") + F.col("b_leads") * F.col("i")), 2)
    agg = fit.groupBy("partner").agg(
        F.first("m").alias("m"), *[F.first(f"a_{x}").alias(f"a_{x}") for x in MEASURES],
        *[F.first(f"b_{x}").alias(f"b_{x}") for x in MEASURES], F.sum(resid).alias("rss"),
    )
    out = with_steps(agg, steps)
    at = F.col("m") + F.col("step")
    return out.select(
        "partner", F.lit("trend").alias("model"), "step",
        *[(F.col(f"a_{x}") + F.col(f"b_{x}") * at).alias(x) for x in MEASURES],
        F.when(F.col("m") >= 3, F.col("rss") / (F.col("m") - 2)).alias("variance"),
        F.array(F.lit("linear trend"), F.concat(F.lit("last "), F.col("m").cast("string"), F.lit(" rows"))).alias("factors"),
    )


def pattern_members(rows: DataFrame, steps: int | DataFrame = 7) -> DataFrame:
    """'pattern' member: per step, the advertiser's mean of each measure over all rows on the
    weekday of (latest date + step), 0 when none; variance = sample variance of those leads."""
    by_day = rows.groupBy("partner", F.weekday("date").alias("wd")).agg(
        *[stable_avg(x).alias(f"mean_{x}") for x in MEASURES], F.var_samp("leads").alias("var_leads")
    )
    latest = rows.groupBy("partner").agg(F.max("date").alias("d"))
    wanted = with_steps(latest, steps).withColumn("wd", F.weekday(F.date_add("d", F.col("step"))))
    j = wanted.join(by_day, ["partner", "wd"], "left")
    return j.select(
        "partner", F.lit("pattern").alias("model"), "step",
        *[F.coalesce(F.col(f"mean_{x}"), F.lit(0.0)).alias(x) for x in MEASURES],
        F.col("var_leads").alias("variance"),
        F.array(F.lit("weekday pattern"), F.concat(F.lit("weekday "), F.col("wd").cast("string"))).alias("factors"),
    )
