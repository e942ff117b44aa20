"""Targeting items that an advertiser has never used and that brought similar advertisers cheap leads.

Every advertiser is compared with every other. Advertisers are dealt into
groups, and one task compares two groups by matrix products, so a task's size
stays the same however many advertisers share an item.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import ratio_or_null, stable_sum
from leadlens.operators.attribution import attribute_dimensions
from leadlens.operators.day_totals import usable_rows
from leadlens.operators.ranking import top_n
from leadlens.session import materialize

#: Advertisers in a group, on average.
GROUP = 256
#: An item succeeds when its cost per lead is below this part of the advertiser's own.
CHEAPER_BELOW = 0.99


def _support(part: pd.DataFrame) -> pd.DataFrame:
    """What the advertisers of one group say about items that those of another group lack."""
    item, items = pd.factorize(pd.MultiIndex.from_frame(part[["dimension", "entity"]]))
    asked = part["asked"].to_numpy(bool)

    def table(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pd.Index]:
        at, names = pd.factorize(part.loc[rows, "partner"])
        out = np.zeros((len(names), len(items)))
        out[at, item[rows]] = values[rows]
        return out, names

    ones = np.ones(len(part))
    (mine, partners), (theirs, others) = table(asked, ones), table(~asked, ones)
    succeeds, _ = table(~asked, part["succeeds"].to_numpy(float))
    both = mine @ theirs.T
    similar = both / np.maximum(mine.sum(axis=1)[:, None] + theirs.sum(axis=1) - both, 1)
    similar[np.asarray(partners)[:, None] == np.asarray(others)] = 0.0
    supporters = (similar > 0).astype(float) @ succeeds
    who, what = np.nonzero((mine == 0) & (supporters > 0))
    names = pd.DataFrame(list(items), columns=["dimension", "entity"]).iloc[what].reset_index(drop=True)
    return names.assign(partner=np.asarray(partners)[who], score=(similar @ succeeds)[who, what],
                        supporters=supporters[who, what].astype(int))[["partner", "dimension", "entity", "score", "supporters"]]


def untried_items(rows: DataFrame, n: int = 10) -> DataFrame:
    """The n untried items per advertiser and dimension with the highest summed similarity of those they served well.

    Two advertisers are as similar as the share of their items that both have; case does not matter.
    """
    rows = usable_rows(rows)
    cost = ratio_or_null(stable_sum("spend"), stable_sum("leads"))
    own = rows.groupBy("partner").agg(cost.alias("own_cost"))
    groups = max(1, -(-own.count() // GROUP))
    items = attribute_dimensions(rows).groupBy("partner", "dimension", F.lower("entity").alias("entity")).agg(cost.alias("cost"))
    items = materialize(items.join(own, "partner").select(
        "partner", "dimension", "entity", F.coalesce(F.col("cost") < CHEAPER_BELOW * F.col("own_cost"), F.lit(False)).alias("succeeds"),
        F.pmod(F.xxhash64("partner"), F.lit(groups)).cast("int").alias("group")))
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    asked = items.withColumn("other", every).withColumn("asked", F.lit(True))
    others = items.withColumnRenamed("group", "other").withColumn("group", every).withColumn("asked", F.lit(False))
    found = asked.unionByName(others).groupBy("group", "other").applyInPandas(
        _support, "partner string, dimension string, entity string, score double, supporters long")
    summed = found.groupBy("partner", "dimension", "entity").agg(
        F.round(F.sum("score"), 6).alias("score"), F.sum("supporters").alias("supporters"))
    return top_n(summed, ["partner", "dimension"], [F.desc("score"), F.asc("entity")], n).select(
        "partner", "dimension", "rank", "entity", "score", "supporters")
