"""Ordered time-series operators: trends, rolling frames, seasonality, anomalies, backtests.

All of them count rows, not days, in the order ``(date, line_id)`` within a
group (by default an advertiser) and run through `sequence.with_lookback`, so
a hot group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import (
    extended_mean_parts,
    extended_ratio,
    mean_of_extended,
    stable_avg,
)
from leadlens.operators import sequence
from leadlens.operators.sequence import DEFAULT_ORDER, with_lookback

MEASURES = ("leads", "spend", "goals")
ROLLING_WINDOWS = (3, 7, 14, 30)
SEASONAL_LAGS = (7, 14, 30)


def step_term(x: Column | str, prev: Column | str) -> Column:
    """x / previous - 1 with x/0 = +-infinity; 0/0 and a missing previous row are undefined (null)."""
    return extended_ratio(x, prev) - F.lit(1.0)


def with_previous(rows: DataFrame, keys: Sequence[str], measures=MEASURES, order=DEFAULT_ORDER,
                  split: str = "line_id") -> DataFrame:
    """Add prev_<m>, the value of the preceding row of the group, for each measure."""
    return sequence.with_previous(rows, keys, measures, order=order, split=split)


def mean_steps(rows: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES, order=DEFAULT_ORDER,
               split: str = "line_id") -> DataFrame:
    """Mean row-to-row change of each measure per group, as `<m>_step` (see `step_term`).

    Changes are summed up within each day, and within ranges of line ids for a
    very large day; the changes from one such piece to the next only need its
    first and last row. So the rows are read and sorted once, however many of
    them a group has. `split` must come second in `order`.
    """
    keys, day = list(keys), order[0]
    piece = [*keys, day, "_piece"]
    w = Window.partitionBy(*piece).orderBy(*order[1:])
    lagged = rows.select(*keys, *order, *measures, F.floor(F.col(split) / F.lit(sequence.SPLIT_SPAN)).alias("_piece")).select(
        *piece, *measures, *[F.lag(m).over(w).alias(f"prev_{m}") for m in measures],
        F.lag(F.lit(1)).over(w).isNull().alias("_first"), F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    inside = lagged.groupBy(*piece).agg(*[c for m in measures for c in (
        *extended_mean_parts(step_term(m, f"prev_{m}"), m),
        F.max(F.when(F.col("_first"), F.col(m))).alias(f"first_{m}"), F.max(F.when(F.col("_last"), F.col(m))).alias(f"last_{m}"))])
    before = Window.partitionBy(*keys).orderBy(day, "_piece")
    edges = inside.select("*", *[F.lag(f"last_{m}").over(before).alias(f"prev_{m}") for m in measures])
    parts = ("sum", "n", "pinf", "ninf")
    sums = edges.groupBy(*keys).agg(*[c for m in measures for c in (
        *[F.sum(f"{m}_{p}").alias(f"{m}_{p}") for p in parts],
        *extended_mean_parts(step_term(f"first_{m}", f"prev_{m}"), f"edge_{m}"))])
    both = lambda m, p: F.coalesce(F.col(f"{m}_{p}"), F.lit(0)) + F.coalesce(F.col(f"edge_{m}_{p}"), F.lit(0))
    return sums.select(*keys, *[mean_of_extended(*[both(m, p) for p in parts]).alias(f"{m}_step") for m in measures])


def measure_trends(rows: DataFrame, keys: Sequence[str] = ("partner",), order=DEFAULT_ORDER,
                   split: str = "line_id") -> DataFrame:
    """100 x mean of row-to-row changes per group for leads, spend and goals.

    0/0 steps are skipped, infinite steps are kept; no defined step or both
    infinities give null.
    """
    steps = mean_steps(rows, keys, order=order, split=split)
    return steps.select(*keys, *[(F.lit(100.0) * F.col(f"{m}_step")).alias(f"{m}_trend") for m in MEASURES])


def rolling_columns(w: Window, n: int) -> dict[str, Column]:
    """Trailing n-row statistics; 0 until the frame is full, ratio means 0 when a frame row has no leads."""
    frame = w.rowsBetween(-(n - 1), 0)
    full = F.count(F.lit(1)).over(frame) == n
    cpl = F.when(F.col("leads") != 0, F.col("spend") / F.col("leads"))
    rate = F.when(F.col("leads") != 0, F.col("goals") / F.col("leads"))

    def ratio_mean(r: Column) -> Column:
        return F.when(full & (F.count(r).over(frame) == n), F.avg(r).over(frame)).otherwise(F.lit(0.0))

    return {
        f"leads_ma_{n}": F.when(full, F.avg("leads").over(frame)).otherwise(F.lit(0.0)),
        f"leads_std_{n}": F.when(full, F.stddev_samp("leads").over(frame)).otherwise(F.lit(0.0)),
        f"cost_per_lead_ma_{n}": ratio_mean(cpl),
        f"goal_rate_ma_{n}": ratio_mean(rate),
    }


def rolling_features(rows: DataFrame, keys: Sequence[str] = ("partner",), windows=ROLLING_WINDOWS,
                     order=DEFAULT_ORDER) -> DataFrame:
    """Per row: leads_ma_n, leads_std_n, cost_per_lead_ma_n, goal_rate_ma_n for each n."""

    def cols(w):
        out = {}
        for n in windows:
            out.update(rolling_columns(w, n))
        return out

    return with_lookback(rows, keys, cols, lookback=max(windows) - 1, order=order)


def seasonality(rows: DataFrame, keys: Sequence[str] = ("partner",), lags=SEASONAL_LAGS,
                threshold: float = 0.3, order=DEFAULT_ORDER) -> DataFrame:
    """Pearson autocorrelation of leads at each row lag, and whether its magnitude exceeds `threshold`.

    One row per (group, lag), also where the history is too short for a pair. Computed as covar_samp / (stddev_samp x stddev_samp)
    over the complete pairs - mergeable aggregates, so no group is collected.
    Fewer than two pairs or a constant side gives a null correlation.
    """
    keys = list(keys)
    lagged = with_lookback(
        rows.select(*keys, *order, "leads"), keys,
        lambda w: {f"lag_{k}": F.lag("leads", k).over(w) for k in lags},
        lookback=max(lags), order=order,
    )
    pairs = lagged.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(k).cast("int").alias("lag"), F.when(F.col(f"lag_{k}").isNotNull(), F.col("leads")).alias("x"),
                     F.col(f"lag_{k}").alias("y"))
            for k in lags
        ])).alias("p"),
    ).select(*keys, "p.lag", "p.x", "p.y")
    stats = pairs.groupBy(*keys, "lag").agg(
        F.covar_samp("x", "y").alias("cov"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy")
    )
    corr = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return stats.select(*keys, "lag", corr.alias("correlation")).withColumn(
        "seasonal", F.coalesce(F.abs("correlation") > threshold, F.lit(False))
    )


def anomalies(rows: DataFrame, keys: Sequence[str] = ("partner",), sigmas: float = 2.0) -> DataFrame:
    """Rows whose leads differ from their group's mean by more than `sigmas` sample deviations.

    Group statistics are a partial aggregate joined back on the keys; adaptive
    execution splits a skewed key's join partition.
    """
    keys = list(keys)
    stats = rows.groupBy(*keys).agg(stable_avg("leads").alias("mean_leads"), F.stddev_samp("leads").alias("stddev_leads"))
    joined = rows.join(stats, keys)
    far = F.abs(F.col("leads") - F.col("mean_leads")) > F.lit(sigmas) * F.col("stddev_leads")
    return joined.filter((F.col("stddev_leads") > 0) & far)


def backtest_mean_band(rows: DataFrame, keys: Sequence[str] = ("partner",), history: int = 30,
                       sigmas: float = 2.0, order=DEFAULT_ORDER) -> DataFrame:
    """Score the flat `history`-row mean forecast with a two-sigma band against each next row."""
    keys = list(keys)

    def cols(w):
        frame = w.rowsBetween(-history, -1)
        full = F.count(F.lit(1)).over(frame) == history
        return {
            "m": F.when(full, F.avg("leads").over(frame)),
            "s": F.when(full, F.stddev_samp("leads").over(frame)),
        }

    scored = with_lookback(rows.select(*keys, *order, "leads"), keys, cols, lookback=history, order=order)
    scored = scored.filter(F.col("m").isNotNull())
    lower = F.greatest(F.lit(0.0), F.col("m") - F.lit(sigmas) * F.col("s"))
    upper = F.col("m") + F.lit(sigmas) * F.col("s")
    inside = ((F.col("leads") >= lower) & (F.col("leads") <= upper)).cast("double")
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(F.col("leads") - F.col("m"))).alias("mae"),
        F.avg(inside).alias("coverage"),
    )
